"""Questions about deliveries: which files came twice, and which event keys the roster does not know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.operators import funnel
from funnelstar.operators.conform import KEY
from funnelstar.plans.store import stored
from funnelstar.sources.feeds import FEEDS, Feed, FeedSet


def file_contents(lines: DataFrame, feed: Feed) -> DataFrame:
    """One row per file: its number of lines, load time, and a fingerprint that the order of lines does not change.

    The fingerprint sums two 64-bit hashes of each line, so doubled lines count. The halves of
    a hash are summed apart, which cannot overflow. Hashes skip nulls; which fields are null is
    therefore hashed too.
    """
    empty = [F.col(c).isNull() for c in feed.fields]
    first, second = F.xxhash64(*feed.fields, *empty), F.xxhash64(F.lit(feed.name), *empty, *reversed(feed.fields))
    hashed = lines.select("source_file", "load_ts", first.alias("_first"), second.alias("_second"))
    total = [F.sum(half) for h in ("_first", "_second") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return hashed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"), F.min("load_ts").alias("load_timestamp"), F.struct(*total).alias("contents"))


def redelivered_files(feeds: FeedSet) -> DataFrame:
    """Files that hold the same lines as an earlier file of their feed, whatever their names."""
    contents = [file_contents(feeds.lines(feed.name), feed).withColumn("target_table", F.lit(feed.raw_table)) for feed in FEEDS.values()]
    # One row per file is stored, so that the lines are read once.
    files = stored(reduce(DataFrame.unionByName, contents), "file-contents")
    same = ["target_table", "contents", "total_lines"]
    first = files.groupBy(*same).agg(F.min(F.struct("load_timestamp", "source_file")).alias("first"))
    return files.join(first, same).where(F.col("source_file") != F.col("first.source_file")).select(
        "source_file", "target_table", F.col("first.source_file").alias("first_file"), "total_lines", "load_timestamp")


def orphan_key_matches(inputs: funnel.FunnelInputs) -> DataFrame:
    """Event keys that no roster line has, what each costs, and the roster key that it probably stands for.

    Keys match when they are equal without surrounding spaces and in capitals. The
    roster key is given only if there is exactly one candidate.
    """
    sent, bounced = F.col("s_n"), F.col("b_n")
    rows = (F.when(sent > 0, 1).otherwise(0) + bounced + F.when(bounced == 0, sent).otherwise(0)
            + F.col("o_n") + F.col("c_n") + F.col("u_n"))
    known = inputs.roster.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    plain = F.upper(F.trim(KEY)).alias("plain")
    candidates = known.select(KEY, plain).groupBy("plain").agg(F.count(F.lit(1)).alias("candidates"), F.min(KEY).alias("roster_key"))
    orphans = (funnel.event_profile(inputs).where(F.col(KEY).isNotNull()).join(known, KEY, "left_anti")
               .select(KEY, rows.cast("long").alias("orphan_rows"), plain))
    return orphans.join(candidates, "plain", "left").select(
        KEY, "orphan_rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("roster_key")).alias("roster_key"))
