"""Named funnel queries over a folder of feed tables.

Each function takes a session and the folder holding the feed tables
(``<folder>/<feed>.parquet``) and returns a DataFrame; the caller decides when to
collect or write it. Building one can already run small jobs, which write lists of
rejected files and other intermediate tables to the session's checkpoint folder. Parameters (role, key, as_of, ...) have the
defaults the product uses every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.operators import (conform, deliveries, eligibility, funnel, governance, health, insights, providers,
                                  reports, star)
from funnelstar.operators.conform import KEY
from funnelstar.plans import history, jobs, recall, semantic
from funnelstar.plans.funnel_plan import FunnelPlan
from funnelstar.plans.store import TableStore
from funnelstar.sources import bronze
from funnelstar.sources.feeds import EVENT_FEEDS, FEEDS, FeedSet
from funnelstar.spec import UNKNOWN_MEMBER


def _feeds(spark: SparkSession, base_dir: str) -> FeedSet:
    return FeedSet.from_dir(spark, base_dir)


def _plan(spark: SparkSession, base_dir: str, **kw) -> FunnelPlan:
    return FunnelPlan(spark, _feeds(spark, base_dir), **kw)


# Bronze -----------------------------------------------------------------------------------

def _load(feed: str):
    def load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
        return jobs.load_feed(_store(spark, store_root), _feeds(spark, base_dir), feed)
    load.__name__ = f"load_{feed}"
    load.__doc__ = f"Append the {feed} feed's new accepted files to its typed raw table; returns that table."
    return load


load_subscribers = _load("hcp_roster")
load_accounts = _load("email_accounts")
load_list_members = _load("list_memberships")
load_journey_status = _load("journey_entries")
load_sends = _load("send_log")
load_bounces = _load("bounce_log")
load_unsubscribes = _load("unsub_log")
load_opens = _load("open_log")
load_clicks = _load("click_log")
load_activity_log = _load("automation_runs")


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per delivered file: rows loaded and SUCCESS or SKIPPED."""
    return bronze.load_audit(_feeds(spark, base_dir))


def rejected_files(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write and return the list of delivered files rejected for an invalid typed value, with line counts."""
    return jobs.write_quarantine(_store(spark, store_root), _feeds(spark, base_dir))


# Silver -----------------------------------------------------------------------------------

def conform_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster lines joined to account status, do-not-contact flag parsed."""
    return _plan(spark, base_dir).subscriber


def conform_activity_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted automation activity lines, counts and run time typed."""
    return conform.conform_activity_log(_feeds(spark, base_dir).raw("automation_runs"))


def conform_journey_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted journey lines, entry time typed."""
    return conform.conform_journey_status(_feeds(spark, base_dir).raw("journey_entries"))


def suppression_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every list membership line: key, list, status, reason."""
    return conform.suppression_state(_feeds(spark, base_dir).lines("list_memberships"))


def outreach_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One email attempt per accepted send line."""
    return conform.outreach_attempts(_feeds(spark, base_dir).accepted("send_log"))


def reached_sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted sends to keys that never bounced, as REACHED events."""
    feeds = _feeds(spark, base_dir)
    return conform.reached_sends(feeds.accepted("send_log"), feeds.accepted("bounce_log"))


def outreach_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed, opted-out, opened, clicked and reached events in one log."""
    return conform.outreach_events(_feeds(spark, base_dir))


def dedupe_latest_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest roster line per non-null key."""
    return conform.dedupe_latest(_feeds(spark, base_dir).lines("hcp_roster"))


# Dimensions -------------------------------------------------------------------------------

def dim_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine checkpoints plus the unknown member."""
    return _plan(spark, base_dir).dim_checkpoint


def dim_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven loss reasons with owners plus the unknown member."""
    return _plan(spark, base_dir).dim_reason


def dim_bu_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business unit and brand pairs plus the unknown member."""
    return _plan(spark, base_dir).dim_bu_brand


def dim_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed subscriber rows numbered densely by key, plus the unknown member."""
    return _plan(spark, base_dir).dim_subscriber


# Checkpoints and fact ---------------------------------------------------------------------

def _at(checkpoint: int, doc: str):
    def rows(spark: SparkSession, base_dir: str) -> DataFrame:
        return _plan(spark, base_dir).checkpoint_rows_at(checkpoint)
    rows.__doc__ = doc
    return rows


checkpoint_entry = _at(1, "Checkpoint 1: every conformed subscriber row enters.")
gate_consent = _at(2, "Checkpoint 2: consent and do-not-contact gate with its reason.")
gate_specialty = _at(3, "Checkpoint 3: specialty gate for rows that passed consent.")
gate_tier = _at(4, "Checkpoint 4: tier gate for rows that passed the specialty gate.")
gate_suppression = _at(5, "Checkpoint 5: send-ready gate, one row per list row.")
checkpoint_journey = _at(6, "Checkpoint 6: journey lines of send-ready subscribers.")
checkpoint_attempt = _at(7, "Checkpoint 7: one SENT row per distinct key sent to.")
checkpoint_contact = _at(8, "Checkpoint 8: FAILED per bounce, REACHED per send to a never-bounced key.")
checkpoint_engagement = _at(9, "Checkpoint 9: one row per open, click and unsubscribe.")


def checkpoint_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All checkpoint rows stacked, with outcome flags."""
    return _plan(spark, base_dir).checkpoint_rows()


def fact_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The factless checkpoint fact with surrogate keys resolved (unknowns -1)."""
    return _plan(spark, base_dir).fact_checkpoint()


def unresolved_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checkpoint, fact rows that fell to the unknown subscriber or brand."""
    return reports.unresolved_members(_plan(spark, base_dir).stars)


def grain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (key, checkpoint) groups and null-key groups of the checkpoint rows."""
    return funnel.grain_violations(_plan(spark, base_dir).weighted)


# Reports ----------------------------------------------------------------------------------

def funnel_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, exclusions and failures per checkpoint in step order."""
    return _plan(spark, base_dir).funnel_by_stage()


def funnel_by_stage_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel built from the newest roster and account line per key; keys are checked for repeats first."""
    feeds = _feeds(spark, base_dir)
    repeated = any(conform.has_repeated_keys(feeds.lines(name)) for name in ("hcp_roster", "email_accounts"))
    return FunnelPlan(spark, feeds, newest_subscriber_lines=repeated).funnel_by_stage()


def loss_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-reason losses by checkpoint, reason and owner."""
    p = _plan(spark, base_dir)
    return reports.loss_by_reason(p.stars, p.dim_checkpoint, p.dim_reason)


def compliance_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses owned by the compliance team."""
    p = _plan(spark, base_dir)
    return reports.compliance_loss(p.stars, p.dim_checkpoint, p.dim_reason)


def brand_ops_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses owned by brand operations."""
    p = _plan(spark, base_dir)
    return reports.brand_ops_loss(p.stars, p.dim_checkpoint, p.dim_reason)


def loss_by_owner_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-reason losses per owner type."""
    p = _plan(spark, base_dir)
    return reports.loss_by_owner_type(p.stars, p.dim_reason)


def loss_without_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses with no reason captured, per checkpoint."""
    p = _plan(spark, base_dir)
    return reports.loss_without_reason(p.stars, p.dim_checkpoint)


def subscriber_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row with key, step, status, reason and owner."""
    return _plan(spark, base_dir).lineage()


def lineage_lookup(spark: SparkSession, base_dir: str, key: str = "HCP0000000001") -> DataFrame:
    """Lineage of one business key typed by a user (trimmed, compared exactly, never spliced into SQL).

    For any key but 'UNKNOWN' (which collects every orphan row) only that
    key's lines can contribute, so every feed is filtered to it at the scan.
    """
    wanted = key.strip()
    plan = _plan(spark, base_dir, only_key=None if wanted == UNKNOWN_MEMBER else wanted)
    lineage = star.lineage_counts(plan.stars).where(F.col(KEY) == F.lit(wanted))
    # Already ordered by key then step; one key's rows are therefore ordered by step.
    return reports.subscriber_lineage(lineage, plan.dim_checkpoint, plan.dim_reason)


def checkpoint_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per real checkpoint: total fact rows and rows lost."""
    return _plan(spark, base_dir).checkpoint_summary()


def funnel_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input, output, explained and unexplained loss for each consecutive pair of steps."""
    return _plan(spark, base_dir).reconciliation


def reconciliation_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transitions with non-zero unexplained loss."""
    return reports.reconciliation_exceptions(_plan(spark, base_dir).reconciliation)


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sentence per transition with counts, percent and SLA verdict."""
    return reports.executive_summary(_plan(spark, base_dir).reconciliation)


def quality_sla(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unexplained percent per transition with its SLA verdict."""
    return reports.quality_sla(_plan(spark, base_dir).reconciliation)


# Questions the funnel raises ------------------------------------------------------------

def loss_by_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclusions at the send-ready gate per suppression list and status reason."""
    p = _plan(spark, base_dir)
    return insights.loss_by_list(p.inputs, p.dim_bu_brand, p.spec)


def journey_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journey entries per journey version and status."""
    return insights.journey_status_mix(_feeds(spark, base_dir).raw("journey_entries"))


def engagement_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opens, clicks and unsubscribes of each send job against the emails it sent."""
    feeds = _feeds(spark, base_dir)
    return insights.engagement_by_job(*[feeds.raw(name) for name in ("send_log", "open_log", "click_log", "unsub_log")])


def deliverability_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which mail domains bounce, how hard, and how many subscribers that loses."""
    feeds = _feeds(spark, base_dir)
    return insights.deliverability_by_domain(feeds.lines("email_accounts"), feeds.raw("send_log"), feeds.raw("bounce_log"))


def subscriber_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each provider got, where it was first lost, why, and which team owns the loss."""
    p = _plan(spark, base_dir)
    return insights.subscriber_outcome(p.weighted, p.dim_checkpoint, p.dim_reason)


def roster_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write and return every version of a provider's roster line with its period of validity.

    Made from the stored raw roster, so NPIs that a retention pass erased there stay erased in every version.
    """
    store = _store(spark, store_root)
    history = insights.roster_history(jobs.load_feed(store, _feeds(spark, base_dir), "hcp_roster"))
    store.publish("history", {"roster_history": history})
    return store.read("history", "roster_history")


def _history_of(feeds: FeedSet) -> DataFrame:
    return insights.roster_history(feeds.raw("hcp_roster"))


def gate_replay(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 10, 1)) -> DataFrame:
    """The eligibility gates as they stood for every provider at ``as_of``."""
    feeds = _feeds(spark, base_dir)
    return eligibility.gate_replay(_history_of(feeds), feeds.lines("list_memberships"), as_of)


def eligibility_movement(spark: SparkSession, base_dir: str, dates=eligibility.MONTH_STARTS) -> DataFrame:
    """How many providers moved from which eligibility state to which between dates."""
    feeds = _feeds(spark, base_dir)
    return eligibility.eligibility_movement(_history_of(feeds), feeds.lines("list_memberships"), dates)


def eligibility_rule_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which eligibility rules exclude the same providers."""
    feeds = _feeds(spark, base_dir)
    return eligibility.eligibility_rule_overlap(feeds.lines("hcp_roster"), feeds.lines("list_memberships"))


def sends_against_consent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails sent to providers who at that time must not have been contacted."""
    feeds = _feeds(spark, base_dir)
    return eligibility.sends_against_consent(_history_of(feeds), feeds.raw("send_log"), feeds.raw("unsub_log"))


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that were delivered before under another name."""
    return deliveries.redelivered_files(_feeds(spark, base_dir))


def orphan_key_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys unknown to the roster, their cost and the roster key each probably stands for."""
    return deliveries.orphan_key_matches(_plan(spark, base_dir).inputs)


def duplicate_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers on the roster under several keys, so that an opt-out under one is honoured under all."""
    feeds = _feeds(spark, base_dir)
    return providers.duplicate_providers(feeds.lines("hcp_roster"), feeds.accepted("unsub_log"))


def unexplained_loss_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """The providers behind each unexplained difference between funnel steps."""
    p = _plan(spark, base_dir)
    return reports.unexplained_loss_by_provider(p.stars, p.dim_checkpoint)


# Governance -------------------------------------------------------------------------------

def mask_npi(spark: SparkSession, base_dir: str, role: str = "DATA_ANALYST") -> DataFrame:
    """Roster keys with the NPI as ``role`` sees it."""
    return governance.masked_roster(_feeds(spark, base_dir).lines("hcp_roster"), role)


def mask_email(spark: SparkSession, base_dir: str, role: str = "DATA_ANALYST") -> DataFrame:
    """Account keys with the email address as ``role`` sees it."""
    return governance.masked_accounts(_feeds(spark, base_dir).lines("email_accounts"), role)


def filter_by_grants(spark: SparkSession, base_dir: str, role: str = "BRAND_OPS_ADMIN",
                     grants=governance.DEFAULT_GRANTS) -> DataFrame:
    """Conformed subscribers visible to ``role`` under the business-unit grants."""
    return governance.filter_by_grants(_plan(spark, base_dir).subscriber, role, grants)


def governed_subscriber_view(spark: SparkSession, base_dir: str, role: str = "BRAND_OPS_ADMIN",
                             grants=governance.DEFAULT_GRANTS) -> DataFrame:
    """Row filter then NPI mask over conformed subscribers, NPI tagged as personal data."""
    return governance.governed_subscriber_view(_plan(spark, base_dir).subscriber, role, grants)


def governed_extracts(spark: SparkSession, base_dir: str, role: str = "DATA_ANALYST", grants=governance.DEFAULT_GRANTS,
                      store_root: str | None = None) -> DataFrame:
    """Write every policy-bound table as ``role`` may see it; rows and masked values per table."""
    p = _plan(spark, base_dir)
    tables = governance.governed_tables(p.feeds.raw("hcp_roster"), p.feeds.raw("email_accounts"), p.subscriber, p.dim_subscriber, role, grants)
    return jobs.publish_extracts(_store(spark, store_root), tables, role)


def policy_coverage(spark: SparkSession, base_dir: str, bindings=governance.DEFAULT_BINDINGS,
                    required=governance.REQUIRED_BINDINGS) -> DataFrame:
    """Policy bindings in force and whether each required one is attached."""
    return governance.policy_coverage(spark, bindings, required)


def monthly_anonymization(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the next roster version, NPI replaced where the key has an Unsubscribed account line, and return it."""
    store, feeds = _store(spark, store_root), _feeds(spark, base_dir)
    jobs.load_feed(store, feeds, "hcp_roster")
    jobs.load_feed(store, feeds, "email_accounts")
    return jobs.anonymize_bronze_roster(store).withColumnsRenamed(
        {"source_file_name": "source_file", "load_timestamp": "load_ts"})


# Health -----------------------------------------------------------------------------------

def load_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF) -> DataFrame:
    """Last successful load and hours since, per raw table."""
    return health.load_freshness(bronze.load_audit(_feeds(spark, base_dir)), as_of)


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/refresh_history.parquet")


def _query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/query_log.parquet")


def refresh_lag_health(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF,
                       pattern: str = health.DEFAULT_PATTERN) -> DataFrame:
    """Mean and worst refresh lag per derived table over the last week."""
    return health.refresh_lag_health(_history(spark, base_dir), as_of, pattern)


def sustained_lag_breach(spark: SparkSession, base_dir: str, pattern: str = health.DEFAULT_PATTERN) -> DataFrame:
    """Breaching refreshes right after another breaching refresh of the same table."""
    return health.sustained_lag_breach(_history(spark, base_dir), pattern)


def exclusion_cross_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed gate exclusions against the platform's latest reported counts."""
    p = _plan(spark, base_dir)
    activity = conform.conform_activity_log(p.feeds.raw("automation_runs"))
    return health.exclusion_cross_check(p.gate_stars, activity)


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber rows in raw, conformed and dimension layers."""
    return health.layer_row_counts(_plan(spark, base_dir).gate_profile)


def view_usage(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF) -> DataFrame:
    """Newest 200 queries of the last 30 days that read a semantic view."""
    return health.view_usage(_query_log(spark, base_dir), as_of)


def retirement_gate(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF,
                    deprecations=health.DEFAULT_DEPRECATIONS) -> DataFrame:
    """Whether each deprecated object may be dropped."""
    return health.retirement_gate(_query_log(spark, base_dir), deprecations, as_of)


def quality_checks(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF):
    """The four daily checks over one funnel build: freshness, lag, SLA, cross-check."""
    p = _plan(spark, base_dir)
    freshness = health.load_freshness(bronze.load_audit(p.feeds), as_of)
    lag = health.refresh_lag_health(_history(spark, base_dir), as_of)
    sla = reports.quality_sla(p.reconciliation)
    activity = conform.conform_activity_log(p.feeds.raw("automation_runs"))
    cross = health.exclusion_cross_check(p.stars, activity)
    return p, freshness, lag, sla, cross


def health_check_suite(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF,
                       store_root: str | None = None) -> DataFrame:
    """Write and return one status row per subject of freshness, refresh lag, quality SLA and exclusion cross-check."""
    _, freshness, lag, sla, cross = quality_checks(spark, base_dir, as_of)
    return jobs.write_health_checks(_store(spark, store_root), health.health_check_suite(freshness, lag, sla, cross), as_of)


def contract_compliance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-contract verdicts: reconciliation, cross-check, policies, refresh lag and grain."""
    p = _plan(spark, base_dir)
    activity = conform.conform_activity_log(p.feeds.raw("automation_runs"))
    return health.contract_compliance_report(
        spark,
        reports.reconciliation_exceptions(p.reconciliation),
        health.exclusion_cross_check(p.stars, activity),
        governance.policy_coverage(spark),
        health.sustained_lag_breach(_history(spark, base_dir)),
        funnel.grain_violations(p.weighted),
    )


# Jobs over a table store ------------------------------------------------------------------
# Each takes an optional store folder; without one, a new store inside the session's
# checkpoint folder is used, so the call is a clean first run.

def _store(spark: SparkSession, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root) if store_root else TableStore.scratch(spark)


def bronze_daily_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed file not loaded before into the typed raw tables; the audit of all loaded files."""
    return jobs.load_bronze(_store(spark, store_root), _feeds(spark, base_dir))


def silver_refresh(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """After the bronze load, rebuild the six conformed tables; row count per written table."""
    store = _store(spark, store_root)
    jobs.load_bronze(store, _feeds(spark, base_dir))
    return jobs.refresh_silver(store)


def gold_star_refresh(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """After bronze and silver, rebuild and publish the star together; row count per written table."""
    store = _store(spark, store_root)
    jobs.load_bronze(store, _feeds(spark, base_dir))
    jobs.refresh_silver(store)
    return jobs.refresh_gold(store)


def _star_store(spark: SparkSession, base_dir: str, store_root: str | None) -> TableStore:
    """The given store, or a new one with the star built from the feeds."""
    store = _store(spark, store_root)
    if store.read(jobs.GOLD, semantic.FACT) is None:
        jobs.load_bronze(store, _feeds(spark, base_dir))
        jobs.refresh_silver(store)
        jobs.refresh_gold(store)
    return store


def semantic_refresh(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the nine business reports from the stored star; row count per report."""
    return semantic.publish_reports(_star_store(spark, base_dir, store_root))


def lineage_publish(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Store every provider's lineage for quick lookups; lineage rows per provider."""
    return semantic.publish_lineage(_star_store(spark, base_dir, store_root))


def historical_star_refresh(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load new roster and event files, then publish the star that keeps history; returns its fact."""
    store, feeds = _store(spark, store_root), _feeds(spark, base_dir)
    for feed in ("hcp_roster", *EVENT_FEEDS):
        jobs.load_feed(store, feeds, feed)
    return history.publish_historical_star(store)


def delivery_recall(spark: SparkSession, base_dir: str, files: list[str] | None = None, store_root: str | None = None) -> DataFrame:
    """Take delivered files, by default those delivered twice, back out of every stored layer; rows per table."""
    feeds = _feeds(spark, base_dir)
    names = deliveries.redelivered_files(feeds) if files is None else spark.createDataFrame([(f,) for f in files], "source_file string")
    return recall.recall_files(_star_store(spark, base_dir, store_root), feeds, names)


def reconciliation_publish(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF,
                           store_root: str | None = None) -> DataFrame:
    """Store the step-to-step reconciliation of the current star, stamped with ``as_of``."""
    return jobs.publish_reconciliation(_star_store(spark, base_dir, store_root), as_of)


def monthly_retention_pass(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load any new files, then rewrite the stored raw roster with unsubscribed keys' NPI erased.

    Returns the stored raw roster as later refreshes read it.
    """
    store = _store(spark, store_root)
    jobs.load_bronze(store, _feeds(spark, base_dir))
    return jobs.anonymize_bronze_roster(store)


def daily_end_to_end_refresh(spark: SparkSession, base_dir: str, as_of: dt.datetime = health.DEFAULT_AS_OF,
                             store_root: str | None = None) -> DataFrame:
    """Landed files to published star, reconciliation and health checks; returns the reconciliation."""
    return jobs.daily_refresh(_store(spark, store_root), _feeds(spark, base_dir), _history(spark, base_dir), as_of)
