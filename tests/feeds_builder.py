"""Builds small feed tables in memory, one dict per delivered line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelstar.sources.feeds import FEEDS, FeedSet

LOAD_TS = dt.datetime(2026, 7, 2, 6, 30, 0)


def feed_frame(spark, feed: str, lines: list[dict]):
    spec = FEEDS[feed]
    cols = list(spec.fields) + ["source_file", "load_ts"]
    rows = []
    for line in lines:
        row = {c: None for c in cols}
        row["source_file"] = f"{feed}_20260702_000.csv"
        row["load_ts"] = LOAD_TS
        row.update(line)
        rows.append(tuple(row[c] for c in cols))
    schema = ", ".join(f"{c} string" for c in spec.fields) + ", source_file string, load_ts timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def feed_set(spark, **lines) -> FeedSet:
    return FeedSet({name: feed_frame(spark, name, lines.get(name, [])) for name in FEEDS})


def counting_reads(lines):
    """The lines, and an accumulator that counts how often one of them is read."""
    reads = lines.sparkSession.sparkContext.accumulator(0)

    @F.udf("string")
    def read(name):
        reads.add(1)
        return name

    return lines.withColumn("source_file", read("source_file")), reads
