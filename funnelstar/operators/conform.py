"""Silver layer: conformed subscribers, activity, journeys, suppression and outreach events.

Nothing here deduplicates: every accepted line counts, as the funnel's row
counts expect. :func:`dedupe_latest` is the opt-in way to keep only the newest
line per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelstar.functions.parsing import parse_do_not_contact, parse_time
from funnelstar.sources.feeds import FEEDS, FeedSet
from funnelstar.spec import DEFAULT_SPEC, FunnelSpec

KEY = "subscriber_key"
EVENT_COLUMNS = ("subscriber_key", "event_type", "event_detail", "event_timestamp")
SUBSCRIBER_COLUMNS = ("subscriber_key", "npi", "first_name", "last_name", "specialty", "hcp_tier",
                      "license_state", "institution_name", "consent_status", "do_not_contact_flag",
                      "business_unit_id", "brand_id")
ACTIVE = "Active"


def conform_subscriber(roster: DataFrame, accounts: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Roster lines joined to every account line of the same key.

    A roster line without an account line (or with a null key) gives one row
    with status 'Active'; a null account status is 'Active' too.
    """
    acct = (accounts.where(F.col(KEY).isNotNull())
            .select(F.col(KEY).alias("_acct_key"), F.col("subscriber_status").alias("_status")))
    joined = roster.join(acct, roster[KEY] == acct["_acct_key"], "left")
    cols = [F.col(c) for c in SUBSCRIBER_COLUMNS]
    cols[SUBSCRIBER_COLUMNS.index("do_not_contact_flag")] = parse_do_not_contact(
        F.col("do_not_contact_flag"), spec.rules.do_not_contact_text).alias("do_not_contact_flag")
    return joined.select(*cols, F.coalesce(F.col("_status"), F.lit(ACTIVE)).alias("subscriber_status"))


def latest_per_key(df: DataFrame, key: str = KEY, order: tuple[str, ...] = ("load_ts", "source_file")) -> DataFrame:
    """Newest line per non-null key: greatest ``order`` columns, then the other columns in table order.

    Uses a ``max`` over a struct, which combines map-side, so a key with very
    many lines is reduced inside each task before anything is shuffled.
    """
    rest = [c for c in df.columns if c not in order]
    ranked = F.struct(*[F.col(c) for c in (*order, *rest)])
    best = (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(ranked).alias("_best")))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def has_repeated_keys(df: DataFrame, key: str = KEY) -> bool:
    """Whether any non-null key has more than one line."""
    lines = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return not lines.where("lines > 1").isEmpty()


def dedupe_latest(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep the newest line per key (latest load time, then greatest file name and values)."""
    return latest_per_key(df, key)


def as_time(df: DataFrame, name: str) -> Column:
    """A time field typed: parsed when it is still text, as it is when the raw table already typed it."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_time(name)
    return F.col(name)


def conform_activity_log(raw_activity: DataFrame) -> DataFrame:
    """The ten business fields of accepted automation activity lines, counts and run time typed."""
    return raw_activity.select(*FEEDS["automation_runs"].fields)


def conform_journey_status(raw_journeys: DataFrame) -> DataFrame:
    """The five journey fields of accepted journey lines, entry time typed."""
    return raw_journeys.select(*FEEDS["journey_entries"].fields)


def suppression_state(lists: DataFrame) -> DataFrame:
    """Key, list, status and reason of every list membership line."""
    return lists.select(KEY, "list_id", "list_status", "status_reason")


def outreach_attempts(accepted_sends: DataFrame) -> DataFrame:
    """One email attempt per accepted send line."""
    return accepted_sends.select("job_id", KEY, F.lit("EMAIL").alias("channel"),
                                 as_time(accepted_sends, "event_date").alias("attempt_timestamp"))


def _events(df: DataFrame, event_type: str, detail: Column | None, time_col: str) -> DataFrame:
    return df.select(F.col(KEY), F.lit(event_type).alias("event_type"),
                     (detail if detail is not None else F.lit(None).cast("string")).alias("event_detail"),
                     as_time(df, time_col).alias("event_timestamp"))


def bounced_keys(accepted_bounces: DataFrame) -> DataFrame:
    """Non-null keys with any accepted bounce, repeats included.

    An anti join needs no distinct keys, and without that step adaptive
    execution can split a key that holds a large share of the sends.
    """
    return accepted_bounces.where(F.col(KEY).isNotNull()).select(KEY)


def reached_sends(accepted_sends: DataFrame, accepted_bounces: DataFrame) -> DataFrame:
    """Sends whose key never bounced, as REACHED events; a null-key send is always reached."""
    kept = accepted_sends.join(bounced_keys(accepted_bounces), KEY, "left_anti")
    return _events(kept, "REACHED", None, "event_date")


# Event feeds: (event type, detail column or None, time column).
EVENT_SOURCES = {
    "bounce_log": ("FAILED", "bounce_category", "event_date"),
    "unsub_log": ("OPTED_OUT", "unsub_reason", "unsub_date_utc"),
    "open_log": ("OPENED", None, "event_date"),
    "click_log": ("CLICKED", "link_name", "event_date"),
}


def events_of(feed: str, lines: DataFrame) -> DataFrame:
    """One outreach event per accepted line of an event feed."""
    event_type, detail, time_col = EVENT_SOURCES[feed]
    return _events(lines, event_type, F.col(detail) if detail else None, time_col)


def outreach_event_stream_rows(bounces: DataFrame, unsubs: DataFrame, opens: DataFrame,
                               clicks: DataFrame) -> DataFrame:
    """The append-only outreach events: FAILED, OPTED_OUT, OPENED and CLICKED, one per line."""
    return reduce(DataFrame.unionByName, [events_of(feed, df) for feed, df in zip(
        ("bounce_log", "unsub_log", "open_log", "click_log"), (bounces, unsubs, opens, clicks))])


def outreach_events(feeds: FeedSet) -> DataFrame:
    """The full outreach event log: the append-only events plus REACHED sends."""
    return outreach_event_stream_rows(
        feeds.accepted("bounce_log"), feeds.accepted("unsub_log"),
        feeds.accepted("open_log"), feeds.accepted("click_log"),
    ).unionByName(reached_sends(feeds.accepted("send_log"), feeds.accepted("bounce_log")))
