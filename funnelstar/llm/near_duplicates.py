"""Near-duplicate documents by b-bit MinHash.

Documents are compared as sets of word 5-grams. Of each of 128 permutations'
minima only two bits are kept and packed into four numbers; whole minima serve
once, to put documents into 25 bands of buckets. Documents that share a bucket
are candidates. Counting equal bits estimates their similarity after correction
for minima that agree in two bits by chance, and what passes is confirmed on the
full sets.

Groups of copies can be very large, so pairs are never listed within a group:

* equal sets become one text before anything else;
* grams that no other candidate has limit how similar a text can be to any
  other; most loose variants drop out by that bound alone;
* a bit per bin of grams, set if the bin holds an odd number of them, shows how
  many grams two texts must differ in at least;
* every text is first confirmed against the most central text of its buckets;
* only texts that are still apart after that are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved, small
from funnelstar.llm.words import BLANK_SEPARATED, FACTOR, Words, blocks, find_words, identified, list_of, mix, runs

SHINGLE = 5
#: Documents are linked from this similarity on, unless the caller wants another one.
SIMILAR_PERCENT = 85
HASHES = 128
BANDS, BAND_ROWS = 25, 5
PARITY_BITS = 1024

_numbers = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(FACTOR))
FLIPS = _numbers[:HASHES].astype(np.uint32)
FACTORS = _numbers[HASHES:].astype(np.uint32) | np.uint32(1)

SKETCH = "id long, version long, n_shingles long, set_id long, bits array<long>, buckets array<long>"


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word 5-grams; a shorter text is one gram of all its words."""
    counts = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(counts - SHINGLE + 1, counts > 0))])
    out = np.zeros(first[-1], np.uint64)
    at, begin = runs(words.first, SHINGLE)
    long = np.repeat(counts >= SHINGLE, np.diff(first))
    for k in range(SHINGLE):
        out[long] = out[long] * np.uint64(FACTOR) + words.hashes[at + k]
        brief = (counts > k) & (counts < SHINGLE)
        out[first[:-1][brief]] = out[first[:-1][brief]] * np.uint64(FACTOR) + words.hashes[words.first[:-1][brief] + k]
    return mix(out), first


def distinct_shingles(block: pa.RecordBatch) -> list[np.ndarray]:
    values, first = shingles(find_words(block.column("text"), BLANK_SEPARATED))
    return [np.unique(values[a:b]) for a, b in zip(first, first[1:])]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return mix(np.array([np.sum(mix(s ^ np.uint64(FACTOR)), dtype=np.uint64) for s in sets], np.uint64))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest permuted gram hash per set and permutation; all sets must have grams."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((values ^ flip) * factor, starts) for flip, factor in zip(FLIPS, FACTORS)], axis=1)


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to a 64-bit number."""
    two = (mix(lowest.astype(np.uint64)) & np.uint64(3)).reshape(len(lowest), HASHES // 32, 32)
    return np.bitwise_or.reduce(two << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2)


def bucket_keys(lowest: np.ndarray) -> np.ndarray:
    """One hash per band of whole minima."""
    banded = lowest[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(len(lowest), BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(lowest), 1), np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(FACTOR) + banded[:, :, row])
    return keys


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = distinct_shingles(block)
        sizes = np.array([len(s) for s in sets])
        filled = np.concatenate([[0], np.cumsum(sizes > 0)])
        lowest = minima([s for s in sets if len(s)]) if filled[-1] else np.zeros((0, HASHES), np.uint32)
        bits, keys = packed_bits(lowest), bucket_keys(lowest)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id"), block.column("version"), pa.array(sizes), pa.array(set_ids(sets).view(np.int64)),
                list_of(bits.ravel(), filled * bits.shape[1]), list_of(keys.ravel(), filled * BANDS),
            ],
            ["id", "version", "n_shingles", "set_id", "bits", "buckets"],
        )


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the parity of the number of its grams in each of PARITY_BITS bins, packed."""
    bins = [np.bincount((s >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1 for s in sets]
    return np.packbits(np.array(bins, np.uint8), axis=1).view(np.int64)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = distinct_shingles(block)
        values = list_of(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        parity = list_of(parities(sets).ravel(), np.arange(len(sets) + 1) * (PARITY_BITS // 64))
        yield pa.RecordBatch.from_arrays([pa.array(set_ids(sets).view(np.int64)), parity, values], ["set_id", "parity", "shingles"])


def estimated_similarity(bits: Column, other: Column) -> Column:
    """Similarity from the share of equal two-bit fields, of which a quarter agree by chance."""
    different = F.lit(0)
    for i in range(HASHES // 32):
        x = F.get(bits, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
        different += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return ((1 - different / HASHES) - 0.25) / 0.75


def least_estimate(percent: int) -> float:
    """Five standard deviations of the estimate, in whole hundredths, below the wanted similarity."""
    equal = 0.25 + 0.75 * percent / 100
    return (percent - math.ceil(500 * math.sqrt(equal * (1 - equal) / HASHES) / 0.75)) / 100


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Keep a pair of texts unless the shared grams cannot suffice or the estimate is far too low."""
    different = F.lit(0)
    for i in range(PARITY_BITS // 64):
        different += F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i))))
    grams = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    shared = F.least(f"{a}.solid", f"{b}.solid", ((grams - different) / 2).cast("long"))
    enough = 100 * shared >= percent * (grams - shared)
    return enough & (estimated_similarity(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= least_estimate(percent))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node and component."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = labels.select(F.col("node").alias("b"), "component")
        lowest = both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(lowest, "node").select("node", F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        labels = saved(
            nearer.join(jump, "via", "left").select("node", F.least("via", "beyond").alias("component")), "labels"
        )


def candidates(texts: DataFrame, sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buckets with several different texts (bucket, node), and those texts with their full sets.

    A node is the smallest id among the documents with the same set.
    """
    different = sketched.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"), F.first("buckets").alias("buckets"),
    )
    different = saved(different, "different-texts")
    places = different.select("node", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = saved(places.join(shared, "bucket", "left_semi"), "bucket-members")
    wanted = saved(
        different.join(members.select("node").distinct(), "node", "left_semi").select("node", "set_id", "n_shingles", "bits"),
        "candidates",
    )
    sources = texts.join(small(wanted.select(F.col("node").alias("id")).distinct()), "id", "left_semi")
    sets = sources.mapInArrow(full_sets, "set_id long, parity array<long>, shingles array<long>").dropDuplicates(["set_id"])
    return members, saved(wanted.join(sets, "set_id"), "candidate-sets")


def solid_texts(sets: DataFrame, percent: int) -> DataFrame:
    """Candidates that can be similar to some other one: `solid` counts their grams that another one has."""
    rare = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("texts"), F.first("node").alias("node")).where("texts = 1")
        .groupBy("node").agg(F.count("*").alias("rare"))
    )
    solid = F.col("n_shingles") - F.coalesce("rare", F.lit(0))
    return (
        sets.select("node", "n_shingles", "bits", "parity").join(rare, "node", "left").withColumn("solid", solid).drop("rare")
        .where(100 * F.col("solid") >= percent * F.col("n_shingles"))
    )


def similar_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed pairs (a, b) that connect every group of similar texts."""
    solid = saved(solid_texts(sets, percent), "solid-texts")
    inside = saved(members.join(solid, "node"), "solid-members")
    text = F.struct("node", "n_shingles", "solid", "bits", "parity")
    rank = F.struct((-F.col("solid") / F.col("n_shingles")).alias("looseness"), text.alias("text"))
    central = inside.groupBy("bucket").agg(F.min(rank)["text"].alias("centre"))
    closest = F.struct(
        estimated_similarity(F.col("text.bits"), F.col("centre.bits")).alias("estimate"), F.col("centre.node").alias("centre")
    )
    first = (
        inside.select("bucket", text.alias("text")).join(central, "bucket")
        .where((F.col("text.node") != F.col("centre.node")) & may_be_similar("text", "centre", percent))
        .groupBy(F.col("text.node").alias("a")).agg(F.max(closest)["centre"].alias("b"))
    )
    links = saved(confirmed(first, sets, percent), "first-links")
    groups = components(links)
    grouped = saved(
        inside.join(groups, "node", "left")
        .select("bucket", F.coalesce("component", "node").alias("component"), text.alias("text")),
        "grouped-members",
    )
    spread = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = saved(grouped.join(spread.select("bucket"), "bucket", "left_semi"), "still-apart")
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component"))
        & may_be_similar("x.text", "y.text", percent),
    ).select(F.col("x.text.node").alias("a"), F.col("y.text.node").alias("b")).distinct()
    return links.union(confirmed(rest, sets, percent))


def near_duplicates(docs: DataFrame, key: str = "doc_id", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: id, version (a hash of the text), n_shingles, component_id and kept.

    Documents are similar if their sets share `percent` of all their grams or more.
    component_id is the smallest id that can be reached over similar documents,
    the document's own included; the document with that id is kept. Null and
    empty texts are similar to nothing. Rows that repeat an id count as one
    document with several texts. Rows without an id are kept and have no component.
    """
    texts = identified(docs, key)
    sketched = saved(texts.mapInArrow(sketches, SKETCH), "sketches")
    members, sets = candidates(texts, sketched)
    groups = components(similar_links(members, sets, percent))
    same = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("node"))
    found = sketched.select("id", "version", "n_shingles", "set_id").join(same, "set_id", "left").join(groups, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node", "id")).otherwise(F.col("id"))
    return found.select("id", "version", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether the document stands for its group."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id").drop("version")
