"""Reproducible shuffle of documents into equal shards.

Every row gets a global number from 0 to n - 1, and a keyed permutation of those
numbers places it: the permuted number modulo the shard count is the shard, the
quotient is the slot. Shards therefore differ by one row at most, slots have no
gaps, and anyone who knows n, the shard count and the seed can compute where a
row went (`shard_and_slot`) without reading any shard.

The permutation is a Feistel network over a square grid of at least n cells.
Numbers that leave the range are permuted again until they are back in it (cycle
walking). The grid has at most 2 * sqrt(n) + 1 cells too many, so the longest
walk is measured over those cells alone before the rows are placed.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROUNDS = 6
ROWS_PER_BUCKET = 200_000
LEAST_BUCKETS = 512
COPIES_PER_CHUNK = 10_000


def feistel(number: Column, side: int, seed: int) -> Column:
    """Permute 0 .. side^2 - 1: each half in turn is shifted by a hash of the other."""
    high, low = F.floor(number / F.lit(side)), F.pmod(number, F.lit(side))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")),
        lambda x, turn: F.struct(
            x["low"].alias("high"),
            F.pmod(x["high"] + F.pmod(F.xxhash64(x["low"], turn, F.lit(seed)), F.lit(side)), F.lit(side)).alias("low"),
        ),
        lambda x: x["high"] * F.lit(side) + x["low"],
    )


def _walk(number: Column, rows: int, side: int, seed: int, steps: int) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        number.cast("long"),
        lambda x, _: F.when(x < rows, x).otherwise(feistel(x, side, seed)),
    )


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """Steps after which every cell beyond the last row number is back in range."""
    side = isqrt(max(rows - 1, 0)) + 1
    outside = spark.range(rows, side * side).select("id")
    steps = 1
    while outside.where(_walk(F.col("id"), rows, side, seed, steps) >= rows).limit(1).count():
        steps *= 2
    return steps


def shard_and_slot(number: Column, rows: int, shards: int, seed: int, steps: int) -> tuple[Column, Column]:
    """Where the row with this global number lies; `steps` comes from `longest_walk`."""
    side = isqrt(max(rows - 1, 0)) + 1
    placed = _walk(feistel(number, side, seed), rows, side, seed, steps)
    return F.pmod(placed, F.lit(shards)).cast("int"), F.floor(placed / F.lit(shards)).cast("long")


def number_rows(rows: DataFrame, total: int) -> DataFrame:
    """Add `row_number`, 0 to total - 1, the same on every run.

    Rows are ordered within hash buckets, and each bucket starts where the one
    before ends. Equal rows are counted before the shuffle and get adjacent
    numbers, so a row repeated any number of times never fills one task.
    """
    names = rows.columns
    buckets = max(LEAST_BUCKETS, total // ROWS_PER_BUCKET)
    counted = (
        rows.groupBy(*names).agg(F.count("*").alias("__copies"))
        .withColumn("__bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    )
    starts = (
        counted.groupBy("__bucket").agg(F.sum("__copies").alias("__size"))
        .withColumn("__start", F.sum("__size").over(Window.orderBy("__bucket")) - F.col("__size"))
        .select("__bucket", "__start")
    )
    before = Window.partitionBy("__bucket").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in names])
    first = F.sum("__copies").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__copies")
    chunk = F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1, F.lit(COPIES_PER_CHUNK).cast("long"))
    last = F.least(F.col("__copies"), F.col("__from") + COPIES_PER_CHUNK) - 1
    return (
        counted.withColumn("__first", first)
        .join(F.broadcast(starts), "__bucket")
        .select(*names, "__copies", (F.col("__start") + F.col("__first")).alias("__first"), F.explode(chunk).alias("__from"))
        .select(*names, "__first", F.explode(F.sequence("__from", last)).alias("__copy"))
        .select(*names, (F.col("__first") + F.col("__copy")).alias("row_number"))
    )


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add row_number, shard and slot to each row.

    Pass the identifying columns only and join the rest by key: all columns
    take part in the numbering. Nulls are ordinary values. Equal rows are
    interchangeable and each gets a slot of its own. An empty table stays empty.
    """
    total = rows.count()
    numbered = number_rows(rows, total)
    if not total:
        return numbered.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shard, slot = shard_and_slot(F.col("row_number"), total, shards, seed, longest_walk(rows.sparkSession, total, seed))
    return numbered.select("*", shard.alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 16, seed: int = 17) -> DataFrame:
    """Shard, slot, size and checksum of every document; shards hold equally many rows, give or take one."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shard_rows(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
