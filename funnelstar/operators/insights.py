"""Questions the funnel raises: which lists, jobs and mail domains cost subscribers, and where each provider got to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelstar.functions.aggregates import count_where
from funnelstar.operators import funnel
from funnelstar.operators.asof import latest_state
from funnelstar.operators.conform import KEY, latest_per_key
from funnelstar.sources.feeds import FEEDS
from funnelstar.spec import DEFAULT_SPEC, EXCLUDED_STATUSES, FAILED_STATUSES, PASSED_STATUSES, FunnelSpec

ROSTER_FIELDS = FEEDS["hcp_roster"].fields[:12]


def loss_by_list(inputs: funnel.FunnelInputs, bu_brand_dim: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exclusions at the send-ready gate per suppression list and status reason, costliest first."""
    gates = funnel.gate_counts(funnel.roster_profile(inputs, bu_brand_dim, spec)).where("p4 > 0").select(KEY, "p4", "p5")
    held = (inputs.lists.where(F.col("list_status") == spec.rules.held_status)
            .groupBy(KEY, "list_id", "status_reason").agg(F.count(F.lit(1)).alias("lines")))
    return (held.join(gates, KEY).groupBy("list_id", "status_reason")
            .agg(F.sum(F.col("lines") * F.col("p4")).alias("excluded_rows"), F.count(F.lit(1)).alias("subscribers"),
                 count_where(F.col("p5") == 0).alias("subscribers_lost"))
            .orderBy(F.desc("subscribers_lost")))


def journey_status_mix(journeys: DataFrame) -> DataFrame:
    """Journey entries per journey version and status, and whether the status sets a flag in the funnel."""
    flagged = F.col("journey_status").isin(*PASSED_STATUSES, *EXCLUDED_STATUSES, *FAILED_STATUSES)
    return (journeys.groupBy("journey_name", "journey_version", "journey_status")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct(KEY).alias("subscribers"))
            .withColumn("sets_flag", F.coalesce(flagged, F.lit(False))))


def distinct_events(raw: DataFrame, feed: str) -> DataFrame:
    """Typed lines of an event feed, those alike in all business fields once."""
    return raw.select(*FEEDS[feed].fields).distinct()


def jobs_of_unsubscribes(unsubs: DataFrame, sends: DataFrame) -> DataFrame:
    """Each unsubscribe with the job of the latest send to its key at or before its time.

    Only sends to keys that unsubscribed are looked at. The QA inbox is one of them and
    has a copy of every send, so no key's sends are ordered in one task.
    """
    wanted = unsubs.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    sent = sends.join(wanted, KEY, "left_semi").select(KEY, "event_date", "job_id")
    return latest_state(unsubs, "unsub_date_utc", sent, "event_date", KEY).select(KEY, F.col("state.job_id").alias("job_id"))


def engagement_by_job(sends: DataFrame, opens: DataFrame, clicks: DataFrame, unsubs: DataFrame) -> DataFrame:
    """Unique and repeated opens, clicks and unsubscribes of each send job against the emails it sent.

    Takes the feeds' typed raw tables. A file delivered twice changes nothing.
    """
    events = {
        "sends": distinct_events(sends, "send_log"), "opens": distinct_events(opens, "open_log"),
        "clicks": distinct_events(clicks, "click_log"),
    }
    events["unsubscribes"] = jobs_of_unsubscribes(distinct_events(unsubs, "unsub_log"), events["sends"])
    stacked = None
    for kind, rows in events.items():
        rows = rows.select("job_id", KEY, F.lit(kind).alias("kind"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    per_key = stacked.groupBy("job_id", "kind", KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = []
    for kind in ("opens", "clicks", "unsubscribes"):
        here = F.col("kind") == kind
        counts += [count_where(here).alias(f"unique_{kind}"),
                   F.coalesce(F.sum(F.when(here, F.col("n") - 1)), F.lit(0)).alias(f"repeat_{kind}")]
    jobs = per_key.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "sends", F.col("n"))), F.lit(0)).alias("sends"), *counts)
    return jobs.select("*", *[
        F.when(F.col("sends") > 0, F.col(f"unique_{kind}s") / F.col("sends")).alias(f"{kind}_rate")
        for kind in ("open", "click", "unsubscribe")])


def deliverability_by_domain(accounts: DataFrame, sends: DataFrame, bounces: DataFrame) -> DataFrame:
    """Sends, bounces and bounced subscribers per mail domain of the newest account line."""
    address = F.col("email_address")
    domain = F.when(address.contains("@"), F.lower(F.trim(F.substring_index(address, "@", -1))))
    domains = latest_per_key(accounts).select(KEY, domain.alias("email_domain"))
    sent = distinct_events(sends, "send_log").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("sends"), F.lit(0).alias("bounces"), F.lit(0).alias("hard"))
    failed = distinct_events(bounces, "bounce_log").groupBy(KEY).agg(
        F.lit(0).alias("sends"), F.count(F.lit(1)).alias("bounces"), count_where(F.col("bounce_category") == "Hard bounce").alias("hard"))
    return (sent.unionByName(failed).join(domains, KEY, "left").groupBy("email_domain")
            .agg(F.sum("sends").alias("sends"), F.sum("bounces").alias("bounces"), F.sum("hard").alias("hard_bounces"),
                 count_where((F.col("bounces") > 0) & F.col(KEY).isNotNull()).alias("subscribers_lost"))
            .withColumn("bounce_rate", F.when(F.col("sends") > 0, F.col("bounces") / F.col("sends"))))


def subscriber_outcome(weighted: DataFrame, checkpoints: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per roster key: the furthest checkpoint passed, and where, why and by whom it was first lost.

    A key held on one list but passed on another is not lost there.
    """
    passed, excluded, failed = funnel.outcome_flags(F.col("event_status"))
    known = F.when(F.col("reason_key") != -1, F.col("reason_key"))
    at = (weighted.where(F.col(KEY).isNotNull()).select(KEY, "checkpoint_key", "event_status", known.alias("reason"), passed, excluded, failed)
          .groupBy(KEY, "checkpoint_key")
          .agg(F.max("passed_flag").alias("passed"), F.max(F.col("event_status") == "PASSED").alias("through"),
               F.max("failed_flag").alias("failed"), F.max("excluded_flag").alias("excluded"),
               F.min(F.when(F.col("failed_flag"), F.col("reason"))).alias("failure"),
               F.min(F.when(F.col("excluded_flag"), F.col("reason"))).alias("exclusion")))
    shut_out = F.col("excluded") & ~F.col("through")
    reason = F.coalesce(F.least("failure", F.when(shut_out, F.col("exclusion"))), F.lit(-1).cast("long"))
    keys = at.groupBy(KEY).agg(
        F.min("checkpoint_key").alias("entered"), F.max(F.when(F.col("passed"), F.col("checkpoint_key"))).alias("furthest"),
        F.min(F.when(F.col("failed") | shut_out, F.struct("checkpoint_key", reason.alias("reason_key")))).alias("lost"))
    name = checkpoints.select("checkpoint_key", "checkpoint_name")
    furthest = F.broadcast(name.toDF("furthest", "furthest_checkpoint"))
    lost_at = F.broadcast(name.toDF("lost_key", "lost_at"))
    why = F.broadcast(reasons.select(F.col("reason_key").alias("why"), "reason_description", "responsible_party"))
    return (keys.where("entered = 1")
            .select(KEY, "furthest", F.col("lost.checkpoint_key").alias("lost_key"), F.col("lost.reason_key").alias("why"))
            .join(furthest, "furthest", "left").join(lost_at, "lost_key", "left").join(why, "why", "left")
            .select(KEY, "furthest_checkpoint", "lost_at", "reason_description", "responsible_party"))


def roster_history(roster: DataFrame) -> DataFrame:
    """Every version of each provider's roster line with its period of validity.

    Takes the stored raw roster (with source_file_name and load_timestamp). Of
    several lines landed at one time the newest by file name and values counts.
    """
    rest = [c for c in roster.columns if c not in ("load_timestamp", "source_file_name")]
    line = F.struct("source_file_name", *rest)
    landed = roster.where(F.col(KEY).isNotNull()).groupBy(KEY, "load_timestamp").agg(F.max(line).alias("line"))
    fields = F.struct(*[F.col(f"line.{c}").alias(c) for c in ROSTER_FIELDS])
    in_time = Window.partitionBy(KEY).orderBy("load_timestamp")
    versions = (landed.select(KEY, "load_timestamp", fields.alias("fields"))
                .withColumn("before", F.lag("fields").over(in_time))
                .where(~F.col("fields").eqNullSafe(F.col("before"))))
    return versions.select("fields.*", F.col("load_timestamp").alias("valid_from"),
                           F.lead("load_timestamp").over(in_time).alias("valid_to"))
