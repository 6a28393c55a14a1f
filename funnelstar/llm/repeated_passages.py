"""Passages that occur more than once in a corpus, found by suffix trees over parts of the text.

A repeated passage is a run of at least WINDOW words that also starts somewhere else,
in the same document or another. Suffixes are taken at marked places only: of each
WINDOW words, the place with the lowest hash of its next PREFIX words is marked, so every
repeat holds a mark at the same place in all its copies. Suffixes that begin alike form
a group, and groups of one are left out at once.

Each group's tree comes from its sorted suffixes and the number of words that neighbours
share. An inner node at depth d is a repeat of d words. It is extended to the left of the
mark, within the node's leaves, until it is WINDOW words long. Equal surroundings are one
leaf with a count, so a passage copied very often stays small. A group that is still too
large for one task is divided by longer prefixes: as long as the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved
from funnelstar.llm.words import BLANK_SEPARATED_EXACT, Words, blocks, find_words, list_of, mix, runs, text_bytes, windows

WINDOW = 35
PREFIX = 8
LEFT = WINDOW - PREFIX
#: Different surroundings of one prefix that a single task takes, about 300 bytes each.
GROUP_SUFFIXES = 50_000
#: Suffixes whose trees are built at a time.
BATCH_SUFFIXES = 20_000

MARKS = "prefix long, version long, at int"
SUFFIXES = "prefix long, surroundings long, words binary, version long, at int"


def lowest_of_stretches(values: np.ndarray, length: int) -> np.ndarray:
    """For each start of a stretch the place of its lowest value, the last one of equals."""
    best, reach = np.arange(len(values)), 1
    while reach < length:
        step = min(reach, length - reach)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        reach += step
    return best


def marked_places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word number and prefix hash of every marked place."""
    prefixes, first = windows(words, PREFIX)
    starts, _ = runs(first, LEFT + 1)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    kept = np.unique(lowest_of_stretches(prefixes, LEFT + 1)[starts])
    text = np.searchsorted(first, kept, side="right") - 1
    return text, kept - first[text], prefixes[kept]


def find_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        text, at, prefixes = marked_places(find_words(block.column("text"), BLANK_SEPARATED_EXACT))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefixes.view(np.int64)), block.column("version").take(pa.array(text)), pa.array(at.astype(np.int32))],
            ["prefix", "version", "at"])


def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The WINDOW words from each listed place on, then the LEFT words before it, nearest first, as 32-bit hashes.

    Beyond the ends of the text stand zeros.
    """
    reach = np.concatenate([np.arange(WINDOW), -1 - np.arange(LEFT)])
    for block in blocks(batches):
        words = find_words(block.column("text"), BLANK_SEPARATED_EXACT)
        places = block.column("places")
        text = np.repeat(np.arange(block.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
        at = places.flatten().to_numpy()
        short = np.append((words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
        for i in range(0, len(at), BATCH_SUFFIXES):
            part, its_text = at[i : i + BATCH_SUFFIXES], text[i : i + BATCH_SUFFIXES]
            where = (words.first[its_text] + part)[:, None] + reach
            inside = (where >= words.first[its_text][:, None]) & (where < words.first[its_text + 1][:, None])
            around = short[np.where(inside, where, -1)]
            prefix = np.zeros(len(part), np.uint64)
            surroundings = np.zeros(len(part), np.uint64)
            for k in range(around.shape[1]):
                surroundings = mix(surroundings + around[:, k].astype(np.uint64) + np.uint64(1))
                if k == PREFIX - 1:
                    prefix = surroundings
            width = 4 * around.shape[1]
            cuts = pa.array(np.arange(len(part) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)), pa.array(surroundings.view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(part), [None, cuts.buffers()[1], pa.py_buffer(around.astype(">u4").tobytes())]),
                 block.column("version").take(pa.array(its_text)), pa.array(part.astype(np.int32))],
                ["prefix", "surroundings", "words", "version", "at"])


def left_paths(words: np.ndarray) -> np.ndarray:
    """Column k: a hash of the k words to the left of the mark."""
    paths = np.zeros((len(words), LEFT + 1), np.uint64)
    for k in range(LEFT):
        paths[:, k + 1] = mix(paths[:, k] + words[:, WINDOW + k].astype(np.uint64) + np.uint64(1))
    return paths


def shared_by_two(keys: np.ndarray) -> np.ndarray:
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[which] > 1


def repeats_in_trees(groups: np.ndarray, times: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Bit k of each suffix: the window that starts k words before the mark occurs more than once."""
    suffixes = np.ascontiguousarray(words[:, :WINDOW].astype(">u4")).view(f"S{4 * WINDOW}")[:, 0]
    order = np.lexsort((suffixes, groups))
    groups, times, words = groups[order], times[order], words[order]
    right = (words[:, :WINDOW] != 0).sum(axis=1)
    left = (words[:, WINDOW:] != 0).sum(axis=1)
    #: Words that each suffix shares with the one before it.
    differ = words[1:, :WINDOW] != words[:-1, :WINDOW]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), WINDOW)
    shared = np.minimum(np.where(groups[1:] == groups[:-1], shared, 0), np.minimum(right[1:], right[:-1]))
    paths = left_paths(words)
    found = np.zeros(len(words), np.int64)
    for before in range(LEFT + 1):
        depth = WINDOW - before
        node = np.cumsum(np.concatenate([[0], shared < depth])).astype(np.uint64)
        fits = np.flatnonzero((left >= before) & (right >= depth))
        twice = shared_by_two(mix(paths[fits, before] + mix(node[fits]))) | (times[fits] > 1)
        found[fits[twice]] |= 1 << before
    out = np.empty_like(found)
    out[order] = found
    return out


def word_matrix(column: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.uint32)
    return data.reshape(-1, WINDOW + LEFT)


def build_trees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Takes suffixes sorted by prefix and handles about `size` of them at a time, always whole groups."""
    held, rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if not rows or batch is not None and rows < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        prefixes = table.column("prefix").to_numpy()
        end = len(table) if batch is None else int(np.searchsorted(prefixes, prefixes[-1]))
        whole, rest = table.slice(0, end), table.slice(end)
        held, rows = rest.to_batches(), len(rest)
        if end:
            bits = repeats_in_trees(prefixes[:end], whole.column("times").to_numpy(), word_matrix(whole.column("words").combine_chunks()))
            yield pa.RecordBatch.from_arrays([whole.column("surroundings").combine_chunks(), pa.array(bits)], ["surroundings", "repeats"])


def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per suffix and window around its mark, with a hash of all the window's words."""
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_SUFFIXES):
            part = batch.slice(i, BATCH_SUFFIXES)
            words = word_matrix(part.column("words"))
            right, left = (words[:, :WINDOW] != 0).sum(axis=1), (words[:, WINDOW:] != 0).sum(axis=1)
            paths, ahead = left_paths(words), np.zeros(len(words), np.uint64)
            prefixes = part.column("prefix").to_numpy().view(np.uint64)
            for depth in range(1, WINDOW + 1):
                ahead = mix(ahead + words[:, depth - 1].astype(np.uint64) + np.uint64(1))
                before = WINDOW - depth
                if before > LEFT:
                    continue
                fits = np.flatnonzero((left >= before) & (right >= depth))
                window = mix(prefixes[fits] + mix(ahead[fits] + mix(paths[fits, before] + np.uint64(before))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("surroundings").take(pa.array(fits)), part.column("times").take(pa.array(fits)),
                     pa.array(np.full(len(fits), 1 << before)), pa.array(window.view(np.int64))],
                    ["surroundings", "times", "bit", "window"])


def repeats_by_surroundings(suffixes: DataFrame) -> DataFrame:
    """Columns surroundings and repeats, for all suffixes with a repeat among their windows."""
    leaves = saved(suffixes.groupBy("prefix", "surroundings", "words").agg(F.count(F.lit(1)).alias("times")), "leaves")
    large = leaves.groupBy("prefix").count().where(F.col("count") > GROUP_SUFFIXES).select("prefix")
    large = saved(large, "large-groups")
    found = (leaves.join(large, "prefix", "left_anti").repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(partial(build_trees, size=BATCH_SUFFIXES), "surroundings long, repeats long"))
    if not large.isEmpty():
        places = leaves.join(large, "prefix", "left_semi").mapInArrow(
            whole_windows, "surroundings long, times long, bit long, window long")
        twice = places.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
        found = found.unionByName(places.join(twice, "window", "left_semi")
                                  .groupBy("surroundings").agg(F.bit_or("bit").alias("repeats")))
    return found.where("repeats != 0")


def by_text(places: DataFrame, place: Column) -> DataFrame:
    """One row per text with all its places. Saved, so that Spark can split a text that many documents share."""
    return saved(places.groupBy("version").agg(F.collect_set(place).alias("places")), "places")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """For each text (columns version, a hash of it, and text) the places whose surroundings hold repeated windows.

    Columns: version and places, a list of (at, repeats). Bit k of repeats stands for
    the window that starts k words before word number `at`. Texts without any are absent.
    """
    marks = saved(texts.mapInArrow(find_marks, MARKS), "marks")
    # Saved first, so that Spark can split a very frequent prefix in the join.
    repeated = saved(marks.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("prefix"), "repeated-prefixes")
    listed = by_text(marks.join(repeated, "prefix").select("version", "at"), F.col("at"))
    suffixes = saved(texts.join(listed, "version").select("version", "text", "places").mapInArrow(cut_suffixes, SUFFIXES), "suffixes")
    found = saved(repeats_by_surroundings(suffixes), "repeats")
    return by_text(suffixes.select("version", "at", "surroundings").join(found, "surroundings"), F.struct("at", "repeats"))


def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = find_words(block.column("text"), BLANK_SEPARATED_EXACT)
        places = block.column("places")
        text = np.repeat(np.arange(block.num_rows), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at, repeats = (places.flatten().field(k).to_numpy() for k in (0, 1))
        change = np.zeros(len(words.hashes) + 1, np.int64)
        for before in range(LEFT + 1):
            there = (repeats >> before & 1).astype(bool)
            starts = (words.first[text] + at)[there] - before
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        yield pa.RecordBatch.from_arrays(
            [*(block.column(c) for c in block.schema.names[:-2]), pa.array(np.diff(words.first)), pa.array(np.diff(removed)),
             joined(block.column("text"), words, ~gone)],
            [*block.schema.names[:-2], "n_words", "n_removed", "kept_text"])


def joined(texts: pa.Array, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    data, offsets = text_bytes(texts)
    number = np.flatnonzero(kept)
    starts, ends = words.starts[number], words.ends[number]
    bounds = np.searchsorted(number, words.first)
    last = bounds[1:][np.diff(bounds) > 0] - 1
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    copied = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    spaces = np.delete(ends, last)
    copied[spaces] = True
    out = data.copy()
    out[spaces] = ord(" ")
    cuts = np.concatenate([[0], np.cumsum(copied)])[offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(out[copied])]).cast(pa.string())


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document without its repeated passages: columns id, n_words, n_removed and kept_text.

    All copies of a passage go, the first one too. Each row is a document, so a row that
    stands twice loses everything if it has WINDOW words or more. Null and empty texts
    have no words. In kept_text one space stands between words.
    """
    texts = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("version"), "text")
    found = repeated_windows(texts.select("version", "text"))
    none = F.array().cast(found.schema["places"].dataType)
    schema = f"id {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return (texts.join(found, "version", "left").select("id", "text", F.coalesce("places", none).alias("places"))
            .mapInArrow(removal, schema))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
