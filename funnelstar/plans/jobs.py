"""The daily jobs: load bronze, refresh silver, rebuild the star, publish reconciliation, run health checks.

Each job reads the previous layer from a :class:`TableStore` and publishes its
own layer there, so a failing stage stops the later ones and a rerun (or a
resume after a stop) leaves the same tables as one clean run. Written tables
also cut the lineage between stages.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.functions.aggregates import count_where
from funnelstar.functions.parsing import ntz_literal
from funnelstar.operators import conform, dimensions, funnel, governance, health, reports, star
from funnelstar.plans.store import TableStore, new_version, side_by_side, stored
from funnelstar.sources import bronze
from funnelstar.sources.feeds import FEEDS, FeedSet, landed_files, read_landed_files
from funnelstar.spec import DEFAULT_SPEC, FunnelSpec

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
AUDIT, LANDING_AUDIT = "load_audit", "landing_audit"
SILVER_TABLES = ("subscriber", "automation_activity_log", "journey_status", "suppression_state", "outreach_attempt",
                 "outreach_event")
GOLD_TABLES = ("dim_checkpoint", "dim_reason", "dim_bu_brand", "dim_subscriber", "fact_subscriber_checkpoint")


def _row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def new_files(store: TableStore, feeds: FeedSet) -> FeedSet:
    """Only the lines of files no committed load has audited yet (accepted or skipped)."""
    audit = store.read_appended(BRONZE, AUDIT)
    if audit is None:
        return feeds

    def unseen(name: str, lines: DataFrame) -> DataFrame:
        seen = audit.where(F.col("target_table") == FEEDS[name].raw_table).select("source_file")
        return lines.join(seen, "source_file", "left_anti")
    return feeds.map(unseen)


def load_bronze(store: TableStore, feeds: FeedSet, batch_key: str | None = None) -> DataFrame:
    """Append every not-yet-loaded file: accepted files' typed lines, and one audit row per file.

    Returns the audit of every file loaded so far.
    """
    fresh = new_files(store, feeds)
    loads = side_by_side(store.spark, lambda name: bronze.raw_and_audit(fresh.lines(name), FEEDS[name]), FEEDS)
    tables = {feed.raw_table: table for feed, (table, _) in zip(FEEDS.values(), loads)}
    tables[AUDIT] = reduce(DataFrame.unionByName, [audit for _, audit in loads])
    key = batch_key or new_version()
    if not store.append(BRONZE, key, tables) and tables[AUDIT].limit(1).count():
        # The batch was committed before, but more of its files have landed since.
        store.append(BRONZE, f"{key}-{new_version()}", tables)
    return store.read_appended(BRONZE, AUDIT)


def read_landed(store: TableStore, landing_dir: str, feed: str, load_ts: dt.datetime) -> tuple[DataFrame | None, list[str]]:
    """Lines and names of a feed's landed files that no committed load has audited yet."""
    spark, spec = store.spark, FEEDS[feed]
    try:
        files = landed_files(spark, f"{landing_dir.rstrip('/')}/{feed}")
    except AnalysisException:  # nothing of this feed has landed yet
        return None, []
    audit = store.read_appended(BRONZE, AUDIT)
    if audit is not None:
        files = files.join(audit.where(F.col("target_table") == spec.raw_table).select("source_file"), "source_file", "left_anti")
    new = files.collect()
    lines = read_landed_files(spark, new, feed, load_ts)
    return (None, []) if lines is None else (stored(lines, f"landed-{feed}"), [f.source_file for f in new])


def load_landed(store: TableStore, landing_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Load the delivered CSV files of all feeds from ``<landing_dir>/<feed>/`` into the typed raw tables.

    A file with an invalid typed value is skipped whole. Files loaded or skipped before
    are left alone, so the job can run again at any time. Returns one audit row per landed
    file, with the number of its values that were filled.
    """
    stamp = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables, audits = {}, []
    landed = side_by_side(store.spark, lambda name: read_landed(store, landing_dir, name, stamp), FEEDS)
    for (name, spec), (lines, names) in zip(FEEDS.items(), landed):
        if lines is None:
            continue
        filled = sum((F.col(c).isNotNull().cast("long") for c in spec.fields), F.lit(0).cast("long"))
        values = lines.groupBy("source_file").agg(F.sum(filled).alias("filled"))
        tables[spec.raw_table], verdicts = bronze.raw_and_audit(lines, spec)
        listed = store.spark.createDataFrame([(n,) for n in names], "source_file string")
        loaded = F.coalesce(F.col("load_status") != bronze.SKIPPED, F.lit(True))
        audits.append(listed.join(verdicts, "source_file", "left").join(values, "source_file", "left").select(
            "source_file", F.lit(spec.raw_table).alias("target_table"), F.coalesce("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded"),
            F.when(loaded, F.coalesce("filled", F.lit(0))).otherwise(0).cast("long").alias("filled_values"),
            F.coalesce("load_status", F.lit(bronze.SUCCESS)).alias("load_status"), ntz_literal(stamp).alias("load_timestamp")))
    if audits:
        audit = stored(reduce(DataFrame.unionByName, audits), "landing-audit")
        store.append(BRONZE, new_version(), {**tables, AUDIT: audit.drop("filled_values"), LANDING_AUDIT: audit})
    return store.read_appended(BRONZE, LANDING_AUDIT)


def load_feed(store: TableStore, feeds: FeedSet, name: str) -> DataFrame:
    """Append one feed's not-yet-loaded files to its raw table; returns the raw table."""
    lines, spec, audit = feeds.lines(name), FEEDS[name], store.read_appended(BRONZE, AUDIT)
    if audit is not None:
        seen = audit.where(F.col("target_table") == spec.raw_table).select("source_file")
        lines = lines.join(seen, "source_file", "left_anti")
    table, verdicts = bronze.raw_and_audit(lines, spec)
    store.append(BRONZE, new_version(), {spec.raw_table: table, AUDIT: verdicts})
    return raw(store, name)


def write_quarantine(store: TableStore, feeds: FeedSet) -> DataFrame:
    """Write the list of rejected files and return it."""
    store.publish("quarantine", {"rejected_files": bronze.rejected_files(feeds)})
    return store.read("quarantine", "rejected_files")


def raw(store: TableStore, feed: str) -> DataFrame:
    table = store.read_appended(BRONZE, FEEDS[feed].raw_table)
    if table is None:
        raise RuntimeError(f"no committed bronze load of {feed}; run the bronze load first")
    return table


def anonymize_bronze_roster(store: TableStore) -> DataFrame:
    """Monthly retention pass: rewrite the stored raw roster with the NPI erased for unsubscribed keys.

    The new roster version replaces the loaded batches it was made from, so
    every later silver and gold refresh reads the anonymised lines. Running
    it again changes nothing.
    """
    accounts = raw(store, "email_accounts")
    return store.rewrite(BRONZE, FEEDS["hcp_roster"].raw_table,
                         lambda roster: governance.anonymize_unsubscribed(roster, accounts))


def publish_extracts(store: TableStore, tables: dict[str, tuple[DataFrame, str]], role: str) -> DataFrame:
    """Write the governed tables of a role; per table its rows and how many values the masks changed."""
    kept = {name: (stored(table, f"governed-{name}"), column) for name, (table, column) in tables.items()}
    store.publish(f"extracts_{role}", {name: table.drop("_stored") for name, (table, _) in kept.items()})
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("visible_rows"), count_where(~F.col(column).eqNullSafe(F.col("_stored"))).alias("masked_values"))
        .select(F.lit(name).alias("table_name"), "visible_rows", "masked_values") for name, (table, column) in kept.items()])


def refresh_silver(store: TableStore, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rebuild the six conformed tables from the committed raw tables; row count per table."""
    sends, bounces = raw(store, "send_log"), raw(store, "bounce_log")
    tables = {
        "subscriber": conform.conform_subscriber(raw(store, "hcp_roster"), raw(store, "email_accounts"), spec),
        "automation_activity_log": conform.conform_activity_log(raw(store, "automation_runs")),
        "journey_status": conform.conform_journey_status(raw(store, "journey_entries")),
        "suppression_state": conform.suppression_state(raw(store, "list_memberships")),
        "outreach_attempt": conform.outreach_attempts(sends),
        "outreach_event": conform.outreach_event_stream_rows(
            bounces, raw(store, "unsub_log"), raw(store, "open_log"), raw(store, "click_log"))
        .unionByName(conform.reached_sends(sends, bounces)),
    }
    store.publish(SILVER, tables)
    return _row_counts(store.spark, {n: store.read(SILVER, n).count() for n in SILVER_TABLES})


def silver_inputs(store: TableStore) -> funnel.FunnelInputs:
    def table(name):
        df = store.read(SILVER, name)
        if df is None:
            raise RuntimeError("no committed silver refresh; run it first")
        return df
    return funnel.FunnelInputs.from_silver(table("subscriber"), table("suppression_state"), table("journey_status"),
                                           table("outreach_attempt"), table("outreach_event"))


def refresh_gold(store: TableStore, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Seed the small dimensions (missing keys only), number subscribers, build the fact; publish all together."""
    spark = store.spark
    seeds = {"dim_checkpoint": (dimensions.dim_checkpoint(spark, spec), "checkpoint_key"),
             "dim_reason": (dimensions.dim_reason(spark, spec), "reason_key"),
             "dim_bu_brand": (dimensions.dim_bu_brand(spark, spec), "bu_brand_key")}
    tables = {name: dimensions.seeded(store.read(GOLD, name), seed, key) for name, (seed, key) in seeds.items()}
    inputs = silver_inputs(store)
    dim_sub = dimensions.dim_subscriber(inputs.roster)
    weighted = funnel.weighted_checkpoint_rows(inputs, tables["dim_bu_brand"], spec)
    resolver = star.subscriber_resolver(dim_sub, inputs, tables["dim_bu_brand"])
    tables["dim_subscriber"] = dim_sub
    tables["fact_subscriber_checkpoint"] = star.fact_checkpoint(weighted, resolver)
    store.publish(GOLD, tables)
    return _row_counts(spark, {n: store.read(GOLD, n).count() for n in GOLD_TABLES})


def stars_from_fact(fact: DataFrame) -> DataFrame:
    """Report input from a stored fact: rows per checkpoint, reason and status."""
    return fact.groupBy("checkpoint_key", "reason_key", "event_status", "passed_flag", "excluded_flag",
                        "failed_flag").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        count_where(F.col("subscriber_sk") == -1).alias("unknown_subscriber_rows"),
        count_where(F.col("bu_brand_key") == -1).alias("unknown_brand_rows"))


def stored_reconciliation(store: TableStore) -> DataFrame:
    """Step-to-step reconciliation over the published star."""
    fact = store.read(GOLD, "fact_subscriber_checkpoint")
    if fact is None:
        raise RuntimeError("no published star; run the gold refresh first")
    summary = reports.checkpoint_summary(stars_from_fact(fact), store.read(GOLD, "dim_checkpoint"))
    return reports.funnel_reconciliation(summary)


def publish_reconciliation(store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Store the reconciliation stamped with ``as_of``, replacing the previous version as a whole."""
    recon = stored_reconciliation(store).withColumn("computed_timestamp", ntz_literal(as_of))
    store.publish("reconciliation", {"funnel_reconciliation": recon})
    return store.read("reconciliation", "funnel_reconciliation")


def run_health_checks(store: TableStore, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Freshness, refresh lag, quality SLA and cross-check verdicts over the stored layers; written with as_of."""
    fact = store.read(GOLD, "fact_subscriber_checkpoint")
    freshness = health.load_freshness(store.read_appended(BRONZE, AUDIT), as_of)
    lag = health.refresh_lag_health(history, as_of)
    sla = reports.quality_sla(stored_reconciliation(store))
    cross = health.exclusion_cross_check(stars_from_fact(fact), store.read(SILVER, "automation_activity_log"))
    return write_health_checks(store, health.health_check_suite(freshness, lag, sla, cross), as_of)


def write_health_checks(store: TableStore, rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Write the status rows of a health run with its time and return them."""
    store.publish("health", {"health_checks": rows.withColumn("as_of", ntz_literal(as_of))})
    return store.read("health", "health_checks").select("check_name", "subject", "status")


def daily_refresh(store: TableStore, feeds: FeedSet, history: DataFrame, as_of: dt.datetime,
                  spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Load, conform, star, reconciliation and health checks in order; returns the fresh reconciliation."""
    load_bronze(store, feeds)
    refresh_silver(store, spec)
    refresh_gold(store, spec)
    publish_reconciliation(store, as_of)
    run_health_checks(store, history, as_of)
    return store.read("reconciliation", "funnel_reconciliation").drop("computed_timestamp")
