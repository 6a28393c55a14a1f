"""A star that keeps history: events described by the provider's attributes at their time.

The dimension has one row per version of a roster line. A version keeps its surrogate key for
good, so facts published earlier stay comparable with later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.operators import conform, insights
from funnelstar.operators.asof import latest_state
from funnelstar.operators.conform import KEY
from funnelstar.operators.dimensions import number_by_key
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore, stored
from funnelstar.spec import UNKNOWN_KEY

LAYER, VERSIONS, FACT, ASSIGNED = "historical_star", "dim_subscriber_version", "fact_outreach_event", "assigned_keys"
VERSION = [KEY, "valid_from"]


def assigned_keys(before: DataFrame | None, history: DataFrame) -> DataFrame:
    """Surrogate keys of all versions ever seen; new versions are numbered after the greatest key in use."""
    if before is None:
        return number_by_key(history.select(*VERSION), VERSION, "subscriber_sk")
    last = before.agg(F.max("subscriber_sk")).first()[0] or 0
    added = number_by_key(history.select(*VERSION).join(before, VERSION, "left_anti"), VERSION, "subscriber_sk")
    return before.unionByName(added.withColumn("subscriber_sk", F.col("subscriber_sk") + last))


def described_events(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Outreach events with the key and attributes of the provider's version valid at their time.

    Events without a key or time, off the roster or before the provider's first version get the unknown key.
    """
    attributes = versions.select(*VERSION, "subscriber_sk", "specialty", "hcp_tier")
    found = latest_state(events.select(KEY, "event_type", "event_timestamp"), "event_timestamp", attributes, "valid_from", KEY)
    return found.select(
        F.coalesce("state.subscriber_sk", F.lit(UNKNOWN_KEY).cast("long")).alias("subscriber_sk"), KEY, "event_type", "event_timestamp",
        F.col("state.since").alias("valid_from"), F.col("state.specialty").alias("specialty"), F.col("state.hcp_tier").alias("hcp_tier"))


def publish_historical_star(store: TableStore) -> DataFrame:
    """Publish the version dimension and the event fact from the stored raw tables; returns the fact."""
    history = stored(insights.roster_history(jobs.raw(store, "hcp_roster")), "roster-history")
    keys = stored(assigned_keys(store.read(LAYER, ASSIGNED), history), "assigned-keys")
    versions = stored(history.join(keys, VERSION), "roster-versions")
    sends, bounces, unsubs, opens, clicks = (jobs.raw(store, feed) for feed in ("send_log", "bounce_log", "unsub_log", "open_log", "click_log"))
    events = conform.outreach_event_stream_rows(bounces, unsubs, opens, clicks).unionByName(conform.reached_sends(sends, bounces))
    unknown = store.spark.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias("subscriber_sk"))
    store.publish(LAYER, {VERSIONS: versions.unionByName(unknown, allowMissingColumns=True), FACT: described_events(events, versions), ASSIGNED: keys})
    return store.read(LAYER, FACT)
