"""Health checks: freshness, refresh lag, quality SLA, cross-checks, usage and contract verdicts.

The clock is always an explicit ``as_of`` argument, and the host's system
views are replaced by log tables the caller supplies (load audit, refresh
history, query history).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelstar.functions.aggregates import count_where
from funnelstar.functions.parsing import ntz_literal
from funnelstar.sources.bronze import SUCCESS
from funnelstar.sources.feeds import FEEDS

DEFAULT_AS_OF = dt.datetime(2027, 1, 7, 7, 0, 0)
DEFAULT_PATTERN = "OUTREACH_DB.%"
SEMANTIC_VIEW_PATTERN = "%SEMANTIC.VW_%"
FRESHNESS_HOURS = 24
# Deprecated objects with the date their retirement was announced.
DEFAULT_DEPRECATIONS = [("FACT_PROGRAM_RECONCILIATION", dt.date(2026, 9, 1)),
                        ("SEMANTICS_ARCHIVE.VW_OLD_FUNNEL", dt.date(2026, 12, 1))]
NOTICE_DAYS = 90
QUIET_DAYS = 30
# Exclusion cross-check: (check_name, checkpoint_key, activity_name).
CROSS_CHECKS = [
    ("Consent & DNC filter", 2, "Consent_DNC_Filter"),
    ("Specialty eligibility filter", 3, "Specialty_Eligibility_Filter"),
    ("Tier / engagement filter", 4, "Tier_Engagement_Filter"),
    ("Final send-ready filter", 5, "Final_Send_Ready_Filter"),
]

_EPOCH = dt.datetime(1970, 1, 1)


def _ts(value) -> Column:
    return ntz_literal(value)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz`` (floor), independent of the session zone."""
    micros = F.timestamp_diff("MICROSECOND", _ts(_EPOCH), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (both truncated to the hour first)."""
    return (F.floor(epoch_seconds(end) / 3600) - F.floor(epoch_seconds(start) / 3600)).cast("long")


def load_freshness(audit: DataFrame, as_of=DEFAULT_AS_OF, hours: int = FRESHNESS_HOURS) -> DataFrame:
    """Last successful load and hours since, per raw table; BREACH beyond ``hours`` or with no load at all."""
    spark = audit.sparkSession
    tables = spark.createDataFrame([(f.raw_table,) for f in FEEDS.values()], "target_table string")
    last = (audit.where(F.col("load_status") == SUCCESS).groupBy("target_table")
            .agg(F.max("load_timestamp").alias("last_loaded")))
    since = hours_between(F.col("last_loaded"), _ts(as_of))
    return (tables.join(last, "target_table", "left")
            .select("target_table", "last_loaded", since.alias("hours_since_load"),
                    F.when(F.coalesce(since > hours, F.lit(True)), F.lit("BREACH")).otherwise(F.lit("OK"))
                    .alias("freshness_status"))
            .orderBy(F.col("hours_since_load").desc_nulls_first()))


def refresh_lag_seconds() -> Column:
    """Whole seconds from data time to refresh end, both truncated to the second; null for failed refreshes."""
    return epoch_seconds(F.col("refresh_end_time")) - epoch_seconds(F.col("data_timestamp"))


def refresh_lag_health(history: DataFrame, as_of=DEFAULT_AS_OF, pattern: str = DEFAULT_PATTERN,
                       days: int = 7) -> DataFrame:
    """Mean and worst lag per derived table over the last ``days``; BREACH above twice the target."""
    recent = history.where(F.col("qualified_name").ilike(pattern)
                           & (F.col("refresh_start_time") > F.timestamp_add("DAY", F.lit(-days), _ts(as_of))))
    per_table = recent.groupBy("qualified_name", "target_lag_sec").agg(
        F.avg(refresh_lag_seconds()).alias("mean_lag_sec"),
        F.max(refresh_lag_seconds()).alias("max_lag_sec"))
    breach = F.coalesce(F.col("max_lag_sec") > F.col("target_lag_sec") * 2, F.lit(False))
    return per_table.select(F.col("qualified_name").alias("dynamic_table_name"), "target_lag_sec",
                            "mean_lag_sec", "max_lag_sec",
                            F.when(breach, F.lit("BREACH")).otherwise(F.lit("OK")).alias("lag_status"))


def sustained_lag_breach(history: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Breaching refreshes that directly follow another breaching refresh of the same table.

    A failed refresh (no end time) breaks a run of breaches. A table refreshed
    very often holds many rows, so the ordering is split by day: the previous
    refresh comes from a window over (table, day), and the first refresh of a
    day takes the last refresh of the table's previous day with refreshes, from
    one row per (table, day).
    """
    lag = refresh_lag_seconds()
    rows = (history.where(F.col("qualified_name").ilike(pattern))
            .select("qualified_name", "refresh_start_time", lag.alias("lag_sec"),
                    F.coalesce(lag > F.col("target_lag_sec") * 2, F.lit(False)).alias("_breach"),
                    F.date_trunc("DAY", F.col("refresh_start_time")).alias("_day")))
    w = Window.partitionBy("qualified_name", "_day").orderBy("refresh_start_time")
    rows = rows.select("*", F.lag(F.lit(True)).over(w).isNull().alias("_first_of_day"),
                       F.lag("_breach").over(w).alias("_prev_breach"), F.lag("lag_sec").over(w).alias("_prev_lag"))
    days = (rows.groupBy("qualified_name", "_day")
            .agg(F.max(F.struct("refresh_start_time", "_breach", "lag_sec")).alias("_last")))
    carried = days.select(F.col("qualified_name").alias("_name"), F.col("_day").alias("_carry_day"),
                          F.lag("_last").over(Window.partitionBy("qualified_name").orderBy("_day")).alias("_carry"))
    joined = rows.join(carried, (rows.qualified_name == carried._name) & rows._day.eqNullSafe(carried._carry_day),
                       "left")
    first = F.col("_first_of_day")
    prev_breach = F.when(first, F.col("_carry._breach")).otherwise(F.col("_prev_breach"))
    prev_lag = F.when(first, F.col("_carry.lag_sec")).otherwise(F.col("_prev_lag"))
    return (joined.where(F.col("_breach") & F.coalesce(prev_breach, F.lit(False)))
            .select("qualified_name", "refresh_start_time", "lag_sec", prev_lag.alias("previous_lag_sec")))


def latest_reported_exclusions(activity: DataFrame) -> DataFrame:
    """Per activity, the excluded count of its latest run (null times ignored; ties take the largest count)."""
    best = (activity.where(F.col("run_timestamp").isNotNull()).groupBy("activity_name")
            .agg(F.max(F.struct("run_timestamp", "excluded_count")).alias("_best")))
    return best.select("activity_name", F.col("_best.excluded_count").alias("reported"))


def exclusion_cross_check(stars: DataFrame, activity: DataFrame) -> DataFrame:
    """Recomputed exclusions at gates 2-5 against the automation platform's latest reported counts."""
    spark = stars.sparkSession
    checks = spark.createDataFrame(CROSS_CHECKS, "check_name string, checkpoint_key long, activity_name string")
    recomputed = (stars.where(F.col("excluded_flag")).groupBy("checkpoint_key")
                  .agg(F.sum("fact_rows").alias("recomputed")))
    joined = (checks.join(F.broadcast(recomputed), "checkpoint_key", "left")
              .join(latest_reported_exclusions(activity), "activity_name", "left"))
    recomputed_count = F.coalesce(F.col("recomputed"), F.lit(0).cast("long"))
    return joined.select(
        "check_name", recomputed_count.alias("recomputed_count"),
        F.col("reported").alias("automation_studio_reported_count"),
        F.coalesce(recomputed_count == F.col("reported"), F.lit(False)).alias("matches"))


def layer_row_counts(gates: DataFrame) -> DataFrame:
    """Subscriber rows in the raw, conformed and dimension layers (without the unknown member), one row.

    Takes the per-key gate counts: a key's conformed rows are its roster lines
    times its account lines, and the dimension holds one row for each of them.
    """
    layers = {"bronze_row_count": "r_n", "silver_row_count": "conformed", "gold_row_count": "conformed"}
    return gates.agg(*[F.coalesce(F.sum(n), F.lit(0).cast("long")).alias(layer) for layer, n in layers.items()])


def view_usage(query_log: DataFrame, as_of=DEFAULT_AS_OF, days: int = QUIET_DAYS, n: int = 200) -> DataFrame:
    """The newest ``n`` queries of the last ``days`` that read a semantic view."""
    recent = query_log.where(F.col("query_text").ilike(SEMANTIC_VIEW_PATTERN)
                             & (F.col("start_time") > F.timestamp_add("DAY", F.lit(-days), _ts(as_of))))
    return (recent.orderBy(F.col("start_time").desc(), F.col("query_id").asc())
            .limit(n)
            .select("query_id", "query_text", "user_name", "start_time", "total_elapsed_time"))


def retirement_gate(query_log: DataFrame, deprecations: Iterable[tuple[str, dt.date]] = DEFAULT_DEPRECATIONS,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per deprecated object: recent queries naming it, and whether it may be retired.

    One pass over the query log counts every object at once (one conditional
    count per object), so the log is never joined or scanned per object.
    """
    deps = list(deprecations)
    since = F.timestamp_add("DAY", F.lit(-QUIET_DAYS), _ts(as_of))
    text = F.lower(F.col("query_text"))
    recent = query_log.where(F.col("start_time") > since)
    counts = recent.agg(*[count_where(text.contains(F.lower(F.lit(name)))).alias(f"_n{i}")
                          for i, (name, _) in enumerate(deps)])
    rows = F.array(*[F.struct(F.lit(name).alias("object_name"), F.lit(notice).cast("date").alias("notice_date"),
                              F.col(f"_n{i}").alias("recent_queries"))
                     for i, (name, notice) in enumerate(deps)])
    out = counts.select(F.inline(rows))
    notice_over = _ts(as_of) >= F.date_add(F.col("notice_date"), NOTICE_DAYS).cast("timestamp_ntz")
    return out.select("object_name", "notice_date", "recent_queries",
                      (notice_over & (F.col("recent_queries") == 0)).alias("may_retire"))


def status_rows(df: DataFrame, check_name: str, subject: Column, status: Column) -> DataFrame:
    return df.select(F.lit(check_name).alias("check_name"), subject.alias("subject"), status.alias("status"))


def health_check_suite(freshness: DataFrame, lag: DataFrame, sla: DataFrame, cross: DataFrame) -> DataFrame:
    """One status row per subject of the four daily checks."""
    return reduce(DataFrame.unionByName, [
        status_rows(freshness, "load_freshness", F.col("target_table"), F.col("freshness_status")),
        status_rows(lag, "refresh_lag", F.col("dynamic_table_name"), F.col("lag_status")),
        status_rows(sla, "quality_sla",
                    F.concat(F.col("from_checkpoint_name"), F.lit(" -> "), F.col("to_checkpoint_name")),
                    F.col("quality_status")),
        status_rows(cross, "exclusion_cross_check", F.col("check_name"),
                    F.when(F.col("matches"), F.lit("OK")).otherwise(F.lit("BREACH"))),
    ])


def contract_compliance_report(spark: SparkSession, exceptions: DataFrame, cross: DataFrame,
                               coverage: DataFrame, sustained: DataFrame, grain: DataFrame) -> DataFrame:
    """Data-contract verdicts: violations per rule and PASS or FAIL."""
    def missing(table, column, policy):
        hit = ((F.col("table_name") == table) & (F.col("column_name") == column)
               & (F.col("policy_name") == policy) & F.col("attached"))
        return coverage.agg(F.when(count_where(hit) > 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("v"))

    def count(df):
        return df.agg(F.count(F.lit(1)).alias("v"))

    parts = [
        ("zero_unexplained_loss", count(exceptions)),
        ("exclusions_match_platform", count(cross.where(~F.col("matches")))),
        ("npi_mask_attached", missing("subscriber", "npi", "MASK_NPI")),
        ("row_filter_attached", missing("subscriber", "business_unit_id", "RAP_BUSINESS_UNIT")),
        ("no_sustained_lag_breach", count(sustained)),
        ("one_row_per_hcp_checkpoint", count(grain)),
    ]
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(rule).alias("rule"), F.col("v").alias("violations"))
                                          for rule, df in parts])
    return rows.select("rule", "violations",
                       F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("load_status", T.StringType()),
    T.StructField("load_timestamp", T.TimestampNTZType()),
])
