"""Words of many texts as hashes, computed with numpy over whole Arrow batches.

A word is a maximal run of word bytes of the UTF-8 text. Both word rules used
here only ever split at ASCII characters, so working on bytes is exact.
Equal words have equal 64-bit hashes wherever they stand; texts are cut into
blocks so that the scratch arrays stay small however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
SEED = 0x5EED
FACTOR = 0x9E3779B97F4A7C15


class WordRule(NamedTuple):
    """Which bytes belong to words, and whether A-Z count as a-z."""

    name: str
    separators: bytes
    fold_case: bool


#: Letters, digits and everything beyond ASCII; case is ignored.
ALPHANUMERIC = WordRule("alphanumeric", bytes(b for b in range(128) if not chr(b).isalnum()), True)
#: Everything between blanks; case is ignored.
BLANK_SEPARATED = WordRule("blank separated", b" \t\n\v\f\r", True)
#: Everything between blanks, as written.
BLANK_SEPARATED_EXACT = WordRule("blank separated, exact", b" \t\n\v\f\r", False)


class Words(NamedTuple):
    """Words of a block of texts; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    #: Running total of the weighted bytes, from which hashes of parts of words follow.
    total: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables(rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    is_word = np.ones(256, bool)
    is_word[list(rule.separators)] = False
    values = mix(np.arange(256, dtype=np.uint64) + np.uint64(SEED))
    if rule.fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return is_word, values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(FACTOR, BLOCK_BYTES), _powers(pow(FACTOR, -1, 2**64), BLOCK_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash factor and of its inverse."""
    if n <= BLOCK_BYTES:
        up, down = _usual_powers()
        return up[:n], down[:n]
    return _powers(FACTOR, n), _powers(pow(FACTOR, -1, 2**64), n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array and the offsets between texts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BLOCK_BYTES of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def find_words(texts: pa.Array, rule: WordRule) -> Words:
    """Every word of every text with its hash and byte range in the block."""
    data, offsets = text_bytes(texts)
    is_word, values = _tables(rule)
    inside = is_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, _ = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up, out=total[1:])
    return Words(range_hashes(total, starts, ends), starts, ends, np.searchsorted(starts, offsets), total)


def range_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges from the running total of weighted byte values."""
    _, down = powers(len(total) - 1)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def beginnings(words: Words, size: int) -> np.ndarray:
    """Hash of each word's first `size` bytes; words that are no longer than that have their own hash."""
    return range_hashes(words.total, words.starts, np.minimum(words.starts + size, words.ends))


def runs(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `size` neighbours within one text start in a flat array, and each text's first run."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    new = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(new[-1]) + np.repeat(first[:-1] - new[:-1], counts), new


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and each text's first run."""
    n = max(len(words.hashes) - size + 1, 0)
    combined = np.zeros(n, np.uint64)
    for k in range(size):
        combined = combined * np.uint64(FACTOR) + words.hashes[k : k + n]
    at, first = runs(words.first, size)
    return mix(combined[at]), first


def list_of(values: pa.Array | np.ndarray, first: np.ndarray) -> pa.ListArray:
    """One list per text from a flat array."""
    if isinstance(values, np.ndarray):
        values = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)


def identified(table: DataFrame, key: str) -> DataFrame:
    """Columns id, version and text; version is a hash of the text and tells rows that repeat a key apart."""
    return table.select(F.col(key).cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")


def count_words(texts: DataFrame, rule: WordRule) -> DataFrame:
    """Columns id, version and n_words; rows equal in id and text are one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = pa.array(np.diff(find_words(block.column("text"), rule).first))
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("version"), counts], ["id", "version", "n_words"])

    return texts.mapInArrow(count, "id long, version long, n_words long").distinct()


def join_found(counts: DataFrame, found: DataFrame) -> DataFrame:
    """Left join of what was found in some texts to all of them by id and version; null ids match."""
    found = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return counts.join(found, same, "left").drop("found_id", "found_version")
