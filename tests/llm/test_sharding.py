from funnelstar.llm.sharding import longest_walk, shard_and_slot, shard_rows
from pyspark.sql import functions as F


def test_shards_are_equal_gapless_and_reproducible(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"))
    first, again = (shard_rows(rows, 7, seed=3).toPandas().sort_values("doc_id").reset_index(drop=True) for _ in range(2))
    assert first.equals(again)
    sizes = first.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert set(sizes["count"]) == {143, 144} and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert first.row_number.corr(first.slot) < 0.2


def test_shard_and_slot_follow_from_the_row_number_alone(spark):
    placed = shard_rows(spark.range(50).toDF("doc_id"), 4, seed=1)
    shard, slot = shard_and_slot(F.col("row_number"), 50, 4, 1, longest_walk(spark, 50, 1))
    assert placed.where((shard != F.col("shard")) | (slot != F.col("slot"))).count() == 0


def test_repeated_rows_and_nulls_get_slots_of_their_own(spark):
    rows = spark.createDataFrame([(1,)] * 25_000 + [(None,), (2,)], "doc_id long")
    placed = shard_rows(rows, 3).toPandas()
    assert len(placed) == 25_002 and placed.row_number.nunique() == 25_002
    assert shard_rows(rows.where("false"), 3).count() == 0
    assert shard_rows(rows.where("doc_id = 2"), 3).first().slot == 0
