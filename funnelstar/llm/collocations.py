"""Phrases whose words stand together far more often than apart, per language.

Texts are cut into shards, and each shard gets an FM-index over word numbers, forwards
and backwards. An occurrence list of a phrase is an interval of the index. The words
before (or after) those places are read off the Burrows-Wheeler transform, and each of
them gives the interval of a phrase one word longer, with its count. So phrases grow to
the left and to the right from single words up to MOST_WORDS. Counts of all shards are
then added up.

Only phrases that occur LEAST times in the whole corpus matter, and all their parts
occur as often. Word counts therefore come first, then pairs of frequent words, then
longer phrases of frequent pairs, all as hashes. The words themselves are written down
for frequent phrases only, and in about one text each. What is frequent is handed to the tasks as a bit map of fixed
size: a bit set by chance costs time only, as all counts are checked in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved
from funnelstar.llm.words import WordRule, blocks, find_words, mix, text_bytes
from funnelstar.session import shuffle_partitions

LEAST = 30
MOST_WORDS = 4
#: A phrase goes if a longer one takes up this share of its occurrences, in percent.
ABSORBED_PERCENT = 80
TOP = 2000
UNKNOWN_LANGUAGE = "und"
#: Words of a shard; its index takes about 200 bytes a word.
SHARD_WORDS = 300_000
#: Bits of a map of frequent words or pairs: 8 MB, however large the corpus.
MAP_BITS = 26

BREAKS = b".,;:!?\n\v\f\r"
PHRASE_WORDS = WordRule("phrase words", b" \t" + BREAKS, True)
#: `home` is a number below HOMES that some text with the phrase has.
COUNTS = "phrase_key long, n long, home int"
HOMES = 1 << 16
SPELLED = "phrase_key long, lang string, phrase string, words array<long>"


class Shard(NamedTuple):
    """Neighbouring words of some texts. `words` are hashes that tell languages apart, `pieces` number the parts of sentences."""

    words: np.ndarray
    pieces: np.ndarray
    homes: np.ndarray
    langs: np.ndarray
    lang_names: list[str]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def language_key(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def read_block(block: pa.RecordBatch) -> Shard:
    words = find_words(block.column("text"), PHRASE_WORDS)
    data, _ = text_bytes(block.column("text"))
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    text = np.repeat(np.arange(block.num_rows), np.diff(words.first))
    pieces = np.cumsum(is_break[data], dtype=np.int64)[words.starts] + text
    langs = block.column("lang").fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    names = langs.dictionary.to_pylist()
    keys = np.array([language_key(n) for n in names], np.uint64)
    lang = langs.indices.to_numpy()[text]
    homes = np.add.reduceat(np.append(words.hashes, np.uint64(0)), words.first[:-1]) % np.uint64(HOMES)
    return Shard(mix(words.hashes ^ keys[lang]), pieces, homes[text].astype(np.int64), lang, names, data, words.starts, words.ends)


def together(parts: list[Shard]) -> Shard:
    names = sorted({n for part in parts for n in part.lang_names})
    langs = [np.array([names.index(n) for n in part.lang_names], np.int64)[part.langs] for part in parts]
    bytes_before = np.cumsum([0, *(len(part.data) for part in parts)])
    pieces_before = np.cumsum([0, *(int(part.pieces[-1]) + 1 if len(part.pieces) else 0 for part in parts)])
    return Shard(
        np.concatenate([p.words for p in parts]), np.concatenate([p.pieces + n for p, n in zip(parts, pieces_before)]),
        np.concatenate([p.homes for p in parts]), np.concatenate(langs), names, np.concatenate([p.data for p in parts]),
        np.concatenate([p.starts + n for p, n in zip(parts, bytes_before)]),
        np.concatenate([p.ends + n for p, n in zip(parts, bytes_before)]))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    held, n = [], 0
    for block in chain(blocks(batches), [None]):
        if block is not None:
            held.append(read_block(block))
            n += len(held[-1].words)
        if n and (block is None or n >= SHARD_WORDS):
            yield together(held)
            held, n = [], 0


class Index:
    """An FM-index of a text of word numbers, whose suffixes are sorted by their first `depth` words.

    That order is enough for the intervals of phrases of up to `depth` words.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text, 1
        while width < depth:
            ahead = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), rank.dtype)])
            rank = np.unique(rank * (int(ahead.max(initial=0)) + 1) + ahead, return_inverse=True)[1]
            width *= 2
        #: Where the suffix with each rank begins.
        self.places = np.argsort(rank, kind="stable")
        #: The word before each suffix: the Burrows-Wheeler transform.
        self.before = text[self.places - 1]
        #: Rank of the suffix that is one word longer.
        self.longer = np.empty(len(text), np.int64)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(text))


class Phrases(NamedTuple):
    """Phrases as intervals: where they start in the index of the text and of the reversed text, and their counts."""

    start: np.ndarray
    reverse_start: np.ndarray
    count: np.ndarray


def single_words(text: np.ndarray) -> Phrases:
    """Words stand at the same ranks in both indexes. Number 0 separates phrases and is none."""
    counts = np.bincount(text)
    start = np.cumsum(counts) - counts
    return Phrases(start[1:], start[1:], counts[1:])


def extend(index: Index, own: np.ndarray, other: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases one word longer on the side that `index` reads; the intervals in both indexes keep in step."""
    phrase = np.repeat(np.arange(len(count)), count)
    rank = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + own[phrase]
    word = index.before[rank]
    order = np.argsort(phrase * (int(word.max(initial=0)) + 1) + word, kind="stable")
    phrase, word, rank = phrase[order], word[order], rank[order]
    new = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])])) if len(order) else order
    counts = np.diff(np.append(new, len(order)))
    within = new - (np.cumsum(count) - count)[phrase[new]]
    real = word[new] > 0
    return index.longer[rank[new]][real], (other[phrase[new]] + within)[real], counts[real]


def phrases_of(text: np.ndarray, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 2 to `most_words` words: where each distinct phrase first stands in the index, and how often it occurs."""
    forward = Index(text, most_words)
    backward = Index(text[::-1], most_words) if most_words > 2 else None
    found = single_words(text)
    for size in range(2, most_words + 1):
        if size % 2 == 0:
            found = Phrases(*extend(forward, found.start, found.reverse_start, found.count))
        else:
            reverse, start, count = extend(backward, found.reverse_start, found.start, found.count)
            found = Phrases(start, reverse, count)
        yield forward.places[found.start], found.count


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash per row of words."""
    keys = words[:, 0]
    for k in range(1, words.shape[1]):
        keys = mix(keys * np.uint64(3) + mix(words[:, k]))
    return keys


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << MAP_BITS) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_links(shard: Shard, words: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
    """Whether a word and the next one can stand in a frequent phrase together."""
    good = is_set(words, shard.words)
    linked = good[1:] & good[:-1] & (shard.pieces[1:] == shard.pieces[:-1])
    if pairs is not None:
        linked[linked] = is_set(pairs, phrase_keys(np.stack([shard.words[:-1][linked], shard.words[1:][linked]], axis=1)))
    return np.append(linked, False)


def frequent_text(shard: Shard, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers with a 0 wherever a frequent phrase must end, and the place of each in the shard (-1 for a 0)."""
    place = np.flatnonzero(linked | np.concatenate([[False], linked[:-1]]))
    ends = ~linked[place]
    numbers = np.unique(shard.words[place], return_inverse=True)[1] + 1
    after = np.cumsum(ends) - ends + np.arange(len(place))
    text = np.zeros(len(place) + int(ends.sum()) + 1, np.int64)
    at = np.full(len(text), -1)
    text[after + 1], at[after + 1] = numbers, place
    return text, at


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, lang, n) per word, and rows with a null word that count all words of a language."""
    for shard in shards(batches):
        words, n = np.unique(shard.words, return_counts=True)
        totals = np.bincount(shard.langs, minlength=len(shard.lang_names))
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(words.view(np.int64)), pa.nulls(len(totals), pa.int64())]),
             pa.concat_arrays([pa.nulls(len(words), pa.string()), pa.array(shard.lang_names, pa.string())]),
             pa.array(np.concatenate([n, totals]))],
            ["word", "lang", "n"])


def count_phrases(words: Broadcast, pairs: Broadcast | None, most_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts pairs of frequent words or, where frequent pairs are given, the longer phrases made of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            text, at = frequent_text(shard, frequent_links(shard, words.value, pairs and pairs.value))
            for size, (places, n) in enumerate(phrases_of(text, most_words), 2):
                if pairs is None or size > 2:
                    keys = phrase_keys(shard.words[at[places[:, None] + np.arange(size)]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(n), pa.array(shard.homes[at[places]].astype(np.int32))], ["phrase_key", "n", "home"])

    return count


def spelled(shard: Shard, places: np.ndarray) -> pa.Array:
    """The words at these places of a shard, in small letters."""
    folded = np.arange(256, dtype=np.uint8)
    folded[ord("A") : ord("Z") + 1] += 32
    size = shard.ends[places] - shard.starts[places]
    cuts = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(cuts[-1]) + np.repeat(shard.starts[places] - cuts[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(folded[shard.data[at]])])


def at_home(keys: np.ndarray, homes: np.ndarray) -> np.ndarray:
    return keys ^ (homes.astype(np.uint64) << np.uint64(8))


def spell_phrases(words: Broadcast, pairs: Broadcast, phrases: Broadcast, most_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes down each frequent phrase where it stands in a text of its home."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            linked = frequent_links(shard, words.value, pairs.value)
            starts = np.flatnonzero(linked)
            for size in range(2, most_words + 1):
                members = starts[:, None] + np.arange(size)
                keys = phrase_keys(shard.words[members])
                chosen = np.flatnonzero(is_set(phrases.value, at_home(keys, shard.homes[starts])))
                keys, first = np.unique(keys[chosen], return_index=True)
                chosen = members[chosen[first]]
                phrase = pc.binary_join_element_wise(*(spelled(shard, chosen[:, k]) for k in range(size)), " ")
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * size),
                                                 pa.array(shard.words[chosen].ravel().view(np.int64)))
                lang = pa.array(shard.lang_names, pa.string()).take(pa.array(shard.langs[chosen[:, 0]]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), lang, phrase, lists], ["phrase_key", "lang", "phrase", "words"])
                starts = starts[linked[np.minimum(starts + size - 1, len(linked) - 1)]]

    return spell


def bit_map(keys: DataFrame, key: str) -> Broadcast:
    """A map of 2 ** MAP_BITS bits, sent to every executor, with a bit set for each key."""
    place = F.col(key).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    cells = (keys.groupBy(F.shiftright(place, 6).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def part(words: Column, start: Column | int, length: Column | int) -> Column:
    """A key for some neighbouring words of a phrase."""
    return F.xxhash64(F.slice(words, start, length))


def collocations(docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, top: int = TOP) -> DataFrame:
    """The `top` phrases of every language: columns lang, rank, phrase, a, l, r, n and score.

    `a` counts the phrase, `l` and `r` the two parts that it falls into most easily, and `n` all
    words of the language. Repeated rows count again, null languages are `und`, null and empty
    texts have no words.
    """
    texts = docs.select("lang", "text")
    words = saved(texts.mapInArrow(count_words, "word long, lang string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
                  .where(F.col("word").isNull() | (F.col("n") >= least)), "frequent-words")
    singles = words.where("word is not null")
    word_bits = bit_map(singles, "word")

    def frequent(pair_bits: Broadcast | None, longest: int) -> DataFrame:
        counts = texts.mapInArrow(count_phrases(word_bits, pair_bits, longest), COUNTS).groupBy("phrase_key").agg(F.sum("n").alias("a"), F.max("home").alias("home"))
        return saved(counts.where(F.col("a") >= least), "frequent-phrases")

    counted = frequent(None, 2)
    pair_bits = bit_map(counted, "phrase_key")
    if most_words > 2:
        counted = counted.unionByName(frequent(pair_bits, most_words))
    homes = bit_map(counted.select(F.col("phrase_key").bitwiseXOR(F.shiftleft(F.col("home").cast("long"), 8)).alias("place")), "place")
    spelling = saved(texts.mapInArrow(spell_phrases(word_bits, pair_bits, homes, most_words), SPELLED).distinct(), "spelled-phrases")
    phrases = saved(counted.join(spelling, "phrase_key").select("lang", "phrase", "words", "a"), "phrases")

    size = F.size("words")
    longer = phrases.where(size > 2).select(
        F.explode(F.array(part("words", 1, size - 1), part("words", 2, size - 1))).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longest"))
    absorbed = F.lit(100).cast("decimal(3,0)") * F.col("longest") >= F.lit(ABSORBED_PERCENT).cast("decimal(3,0)") * F.col("a")
    alone = (phrases.withColumn("key", F.xxhash64("words")).join(longer, "key", "left")
             .where(~F.coalesce(absorbed, F.lit(False))).drop("longest"))

    counts = (phrases.select(F.xxhash64("words").alias("part"), F.col("a").alias("f"))
              .unionByName(singles.select(F.xxhash64(F.array("word")).alias("part"), F.col("n").alias("f"))))
    cuts = alone.select("key", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "words", "a")
    sides = (cuts.select("key", "k", "a", F.posexplode(F.array(part("words", F.lit(1), F.col("k")), part("words", F.col("k") + 1, size - F.col("k")))).alias("side", "part"))
             .join(counts, "part").groupBy("key", "k", "a")
             .agg(F.sum(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.sum(F.when(F.col("side") == 1, F.col("f"))).alias("r")))
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * a) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = sides.groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    totals = words.where("word is null").select("lang", "n")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Parts of a language are ranked first, so that no task sorts all its phrases.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    rows = (alone.join(weakest, "key").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", part_of.alias("part"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most closely tied phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn("rank", F.col("rank").cast("long"))
