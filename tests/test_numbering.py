"""Dense numbering by key against a brute-force global row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelstar.operators.dimensions import number_by_key


def test_number_by_key_matches_global_row_number(spark):
    # Made-up keys for the test: one hot key, nulls, case and space variants.
    keys = ["HCP1"] * 300 + [None] * 20 + [f"HCP{i:04d}" for i in range(500)] + ["hcp1", " HCP1", "ÄHCP"]
    rows = [(k, str(i % 7)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, v string").repartition(7)
    got = number_by_key(df, ["k", "v"], "n")
    w = Window.orderBy(F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last())
    want = df.select("k", "v", F.row_number().over(w).alias("n"))
    as_set = lambda d: sorted((r.n, r.k, r.v) for r in d.collect())
    got_rows, want_rows = as_set(got), as_set(want)
    assert [r[0] for r in got_rows] == list(range(1, len(keys) + 1))
    # Equal (k, v) pairs are interchangeable, so compare the key sequence in number order.
    assert [(r[1], r[2]) for r in got_rows] == [(r[1], r[2]) for r in want_rows]


def test_number_by_key_splits_repeated_rows(spark):
    # Made-up rows: one line repeated so often it holds a third of the data, plus distinct keys and nulls.
    rows = [("HCP7", "x")] * 3_000 + [(f"HCP{i:05d}", "y") for i in range(5_990)] + [(None, None)] * 10
    df = spark.createDataFrame(rows, "k string, v string").repartition(5)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_by_key(df, ["k", "v"], "n").select("k", "v", "n", F.spark_partition_id().alias("p")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    hot = sorted(r.n for r in got if r.k == "HCP7")
    keys_before = sum(1 for k, _ in rows if k is not None and k < "HCP7")
    assert hot == list(range(keys_before + 1, keys_before + 3_001))
    assert len({r.p for r in got if r.k == "HCP7"}) > 1
