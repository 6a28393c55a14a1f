"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.plans.store import new_version
from funnelstar.session import checkpoint_dir

#: Keys and a few numbers each: some 50 MB on every executor at most.
BROADCAST_ROWS = 1_000_000


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder and read it back: its lineage ends there and survives lost executors."""
    spark = table.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{new_version()}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """Hint a broadcast if a saved table of narrow rows is short enough; else leave the join to Spark."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for those listed in `rejected` by id and version (a hash of the text)."""
    listed = saved(rejected.select(F.col("id").alias("__id"), F.col("version").alias("__version")).distinct(), "rejected")
    same = F.col(key).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__version"))
    return docs.join(small(listed), same, "left_anti")
