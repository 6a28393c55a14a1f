"""Hot groups stay whole and are split across tasks: weighted expansion and the lineage sort."""

from pyspark.sql import functions as F

from funnelstar.operators import dimensions, reports
from funnelstar.operators.funnel import expand


def partitions_holding(df, key, status):
    """How many partitions of ``df`` hold at least one row of (key, status)."""
    def holds(rows):
        yield any(r.subscriber_key == key and r.event_status == status for r in rows)
    return sum(df.rdd.mapPartitions(holds).collect())


def test_expand_keeps_every_copy_and_numbers_them(spark):
    weighted = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 3)], "k string, copies long")
    rows = expand(weighted, chunk=1_000, position="pos")
    counts = {r.k: (r.n, r.lo, r.hi, r.d) for r in rows.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
        F.countDistinct("pos").alias("d")).collect()}
    assert counts == {"a": (25_001, 0, 25_000, 25_001), "b": (1, 0, 0, 1), "c": (3, 0, 2, 3)}


def test_lineage_sort_splits_the_orphan_group(spark):
    # Made-up weighted lineage: one orphan group far larger than every other key.
    lineage = spark.createDataFrame(
        [("UNKNOWN", 1, -1, "ENTERED", 60_000), ("UNKNOWN", 2, 1, "EXCLUDED", 5),
         ("HCP1", 1, -1, "ENTERED", 2), ("HCP0", 2, -1, "PASSED", 1), (None, 1, -1, "ENTERED", 4)],
        "subscriber_key string, checkpoint_key long, reason_key long, event_status string, copies long")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = reports.subscriber_lineage(lineage, dimensions.dim_checkpoint(spark), dimensions.dim_reason(spark))
        rows = out.collect()
        spread = partitions_holding(out, "UNKNOWN", "ENTERED")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(rows) == 60_012
    order = [((r.subscriber_key is None), r.subscriber_key or "", r.step_sequence) for r in rows]
    assert order == sorted(order)
    assert sum(1 for r in rows if r.subscriber_key == "UNKNOWN" and r.event_status == "ENTERED") == 60_000
    assert spread > 1
