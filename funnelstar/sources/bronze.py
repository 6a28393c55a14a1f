"""Bronze layer: typed raw tables, whole-file rejection and the load audit.

A delivered file is accepted only when every typed field of every line types
cleanly (or is blank); one bad value rejects its whole file while other files
still load. The names of rejected files are stored once per feed before the
lines are filtered by them. The planner then knows how few they are, broadcasts
them, and the feed itself is never shuffled by file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelstar.functions.aggregates import count_where
from funnelstar.functions.parsing import is_invalid, parse_count, parse_time
from funnelstar.plans.store import stored
from funnelstar.sources.feeds import COUNT, FEEDS, TIME, Feed, FeedSet

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"


def typed_value(feed: Feed, name: str) -> Column:
    kind = feed.typed_fields.get(name)
    if kind == TIME:
        return parse_time(name)
    if kind == COUNT:
        return parse_count(F.col(name))
    return F.col(name)


def bad_line(feed: Feed) -> Column:
    """True when any typed field of the line is non-null and invalid."""
    checks = [is_invalid(F.col(name), typed_value(feed, name)) for name in feed.typed_fields]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def file_verdicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """One row per delivered file: total and bad line counts and its load time."""
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 count_where(bad_line(feed)).alias("bad_lines"),
                 F.max("load_ts").alias("load_ts")))


def accepted_lines(lines: DataFrame, feed: Feed, rejected: DataFrame | None = None) -> DataFrame:
    """Lines of accepted files, with their text unchanged.

    A caller that knows the ``rejected`` files already can pass their names.
    """
    if not feed.can_reject:
        return lines
    if rejected is None:
        rejected = stored(lines.where(bad_line(feed)).select("source_file").distinct(), f"rejected-{feed.name}")
    return lines.join(rejected, "source_file", "left_anti").select(*lines.columns)


def raw_table(lines: DataFrame, feed: Feed, rejected: DataFrame | None = None) -> DataFrame:
    """The typed raw table of a feed: accepted lines, typed fields parsed, load time kept."""
    return typed_lines(accepted_lines(lines, feed, rejected), feed)


def typed_lines(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Lines that are known to come from accepted files, as the typed raw table holds them."""
    cols = [typed_value(feed, name).alias(name) for name in feed.fields]
    if feed.keeps_file_name:
        cols.append(F.col("source_file").alias("source_file_name"))
    cols.append(F.col("load_ts").alias("load_timestamp"))
    return accepted.select(*cols)


def raw_columns(lines: DataFrame, feed: Feed, names: tuple[str, ...]) -> DataFrame:
    """Some columns of the typed raw table, for lines of landed files, which are slow to read.

    They are read and typed once: what is kept of them is stored, and their files are judged by that.
    """
    typed = lines.select("*", *[typed_value(feed, name).alias(f"_{name}") for name in feed.typed_fields])
    bad = reduce(lambda a, b: a | b, [is_invalid(F.col(name), F.col(f"_{name}")) for name in feed.typed_fields], F.lit(False))
    kept = [F.col(f"_{name}" if name in feed.typed_fields else name).alias(name) for name in names]
    judged = stored(typed.select(*kept, "source_file", bad.alias("_bad")), f"judged-{feed.name}")
    rejected = stored(judged.where("_bad").select("source_file").distinct(), f"rejected-{feed.name}")
    return judged.join(rejected, "source_file", "left_anti").select(*names)


def feed_audit(lines: DataFrame, feed: Feed) -> DataFrame:
    """One audit row per delivered file of a feed: rows loaded and SUCCESS or SKIPPED."""
    return audit_rows(file_verdicts(lines, feed), feed)


def raw_and_audit(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """The typed raw table of a feed and its audit rows, both from one judgement of the files."""
    verdicts = stored(file_verdicts(lines, feed), f"verdicts-{feed.name}")
    return raw_table(lines, feed, verdicts.where("bad_lines > 0").select("source_file")), audit_rows(verdicts, feed)


def audit_rows(v: DataFrame, feed: Feed) -> DataFrame:
    """The audit rows of judged files (see :func:`file_verdicts`)."""
    ok = v.bad_lines == 0
    return v.select(
        "source_file",
        F.lit(feed.raw_table).alias("target_table"),
        F.when(ok, v.total_lines).otherwise(F.lit(0).cast("long")).alias("rows_loaded"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(SKIPPED)).alias("load_status"),
        F.col("load_ts").alias("load_timestamp"),
    )


def load_audit(feeds: FeedSet) -> DataFrame:
    """The audit rows of all feeds."""
    return reduce(DataFrame.unionByName, [feed_audit(feeds.lines(name), FEEDS[name]) for name in FEEDS])


def rejected_files(feeds: FeedSet) -> DataFrame:
    """Quarantine list: each rejected file with its total and bad line counts."""
    parts = []
    for name in FEEDS:
        feed = FEEDS[name]
        if not feed.can_reject:
            continue
        v = file_verdicts(feeds.lines(name), feed)
        parts.append(v.where(v.bad_lines > 0).select(
            "source_file", F.lit(feed.raw_table).alias("target_table"), "total_lines", "bad_lines",
            F.col("load_ts").alias("load_timestamp")))
    return reduce(DataFrame.unionByName, parts)
