"""Eligibility over time: the gates applied to what was known at a given date.

A provider enters with the roster version valid at the date (see
:func:`funnelstar.operators.insights.roster_history`) and the list memberships landed
by then. Accounts play no part. So files landing later never change an earlier verdict.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelstar.functions.aggregates import count_where
from funnelstar.functions.parsing import ntz_literal, parse_do_not_contact
from funnelstar.operators.asof import latest_state
from funnelstar.operators.conform import KEY, latest_per_key
from funnelstar.plans.store import stored
from funnelstar.spec import DEFAULT_SPEC, UNKNOWN_KEY, FunnelSpec

ABSENT, SEND_READY = "ABSENT", "SEND_READY"
MONTH_STARTS = (dt.datetime(2026, 7, 2), *(dt.datetime(2026, month, 1) for month in range(8, 13)), dt.datetime(2027, 1, 1))


def rule_breaches(spec: FunnelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Each roster rule on its own, over the text columns of a roster line; never null."""
    rules = spec.rules
    return {
        "no_consent": ~F.col("consent_status").eqNullSafe(rules.consent_value),
        "do_not_contact": parse_do_not_contact(F.col("do_not_contact_flag"), rules.do_not_contact_text),
        "specialty_ineligible": ~F.coalesce(F.col("specialty").isin(*rules.allowed_specialties), F.lit(False)),
        "low_tier": F.col("hcp_tier").eqNullSafe(rules.blocked_tier),
    }


def gate_reasons(spec: FunnelSpec = DEFAULT_SPEC) -> list[tuple[int, Column]]:
    """Per roster gate its checkpoint and why it excludes the line; null if the line passes."""
    broken = rule_breaches(spec)
    consent = (F.when(broken["no_consent"] & F.col("consent_status").isNotNull(), 1).when(broken["do_not_contact"], 2)
               .when(broken["no_consent"], UNKNOWN_KEY))
    return [(2, consent), (3, F.when(broken["specialty_ineligible"], 3)), (4, F.when(broken["low_tier"], 4))]


def open_lists(lists: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per key when its first list line landed, and its first line that is not held."""
    held = F.col("list_status").eqNullSafe(spec.rules.held_status)
    return lists.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min("load_ts").alias("listed"), F.min(F.when(~held, F.col("load_ts"))).alias("open"))


def suppressed_at(date: Column) -> Column:
    """Whether a key has list lines by then and all of them are held."""
    return F.coalesce(F.col("listed") <= date, F.lit(False)) & ~F.coalesce(F.col("open") <= date, F.lit(False))


def valid_at(date: Column) -> Column:
    return (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))


def gate_replay(history: DataFrame, lists: DataFrame, as_of: dt.datetime, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per provider and gate reached at ``as_of``, with the gate's verdict and reason."""
    date = ntz_literal(as_of)
    reached, rows = F.lit(True), []
    for checkpoint, reason in [*gate_reasons(spec), (5, F.when(suppressed_at(date), 5))]:
        rows.append(F.when(reached, F.struct(
            F.lit(checkpoint).cast("long").alias("checkpoint_key"), F.coalesce(reason, F.lit(UNKNOWN_KEY)).cast("long").alias("reason_key"),
            F.when(reason.isNull(), "PASSED").otherwise("EXCLUDED").alias("event_status"))))
        reached = reached & reason.isNull()
    return (history.where(valid_at(date)).join(open_lists(lists, spec), KEY, "left")
            .select(date.alias("as_of"), KEY, F.inline(F.array_compact(F.array(*rows)))))


def eligibility_movement(history: DataFrame, lists: DataFrame, dates: Sequence[dt.datetime] = MONTH_STARTS,
                         spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """How many providers moved from which eligibility state to which between each date and the one before.

    All dates are replayed in one pass: each roster version counts for the dates it was valid at.
    """
    dates = sorted(set(dates))
    code = {row[0]: row[1] for row in spec.reasons}
    names = F.create_map(*[F.lit(x) for item in code.items() for x in item])
    excluded = F.coalesce(*[reason for _, reason in gate_reasons(spec)])
    at = F.filter(F.array(*[F.struct(F.lit(i).alias("i"), ntz_literal(d).alias("date")) for i, d in enumerate(dates)]),
                  lambda x: (F.col("valid_from") <= x["date"]) & (F.col("valid_to").isNull() | (F.col("valid_to") > x["date"])))
    states = (history.select(KEY, excluded.alias("reason"), F.inline(at)).join(open_lists(lists, spec), KEY, "left")
              .withColumn("reason", F.coalesce("reason", F.when(suppressed_at(F.col("date")), 5)))
              .groupBy(KEY).agg(*[F.max(F.when(F.col("i") == i, F.coalesce(names[F.col("reason")], F.lit(SEND_READY)))).alias(f"state_{i}")
                                  for i in range(len(dates))]))
    state = [F.lit(ABSENT), *[F.coalesce(f"state_{i}", F.lit(ABSENT)) for i in range(len(dates))]]
    moves = F.array(*[F.struct(ntz_literal(d).alias("as_of"), state[i].alias("from_state"), state[i + 1].alias("to_state"))
                      for i, d in enumerate(dates)])
    return (states.select(F.inline(moves)).where((F.col("from_state") != ABSENT) | (F.col("to_state") != ABSENT))
            .groupBy("as_of", "from_state", "to_state").agg(F.count(F.lit(1)).alias("providers")))


def eligibility_rule_overlap(roster: DataFrame, lists: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Providers per combination of eligibility rules that their newest roster line breaks.

    A row with a single true tells what dropping that rule alone would add to the audience.
    """
    broken = rule_breaches(spec)
    rows = latest_per_key(roster).join(open_lists(lists, spec), KEY, "left").select(
        *[breach.alias(name) for name, breach in broken.items()],
        (F.col("listed").isNotNull() & F.col("open").isNull()).alias("suppressed"))
    return rows.groupBy(*broken, "suppressed").agg(F.count(F.lit(1)).alias("providers"))


def sends_against_consent(history: DataFrame, sends: DataFrame, unsubs: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Emails sent to roster providers who had not opted in, were flagged do-not-contact or had left at that time.

    Takes the typed raw sends and unsubscribes. A send delivered twice is one send.
    Sends before a provider's first roster line are judged by unsubscribes alone.
    """
    left = unsubs.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("unsub_date_utc").alias("left_at"))
    on_roster = history.select(KEY).distinct().join(left, KEY, "left")
    # A key outside the roster can hold a large share of all sends. Looked up in a hash table of the
    # roster's keys, they pass one by one and are never sorted. What is left is stored, as it is read twice.
    sent = stored(sends.where(F.col(KEY).isNotNull() & F.col("event_date").isNotNull())
                  .select("job_id", KEY, F.col("event_date").alias("sent_at")).distinct()
                  .join(on_roster.hint("shuffle_hash"), KEY), "sends-on-roster")
    broken = rule_breaches(spec)
    versions = history.select(KEY, "valid_from", broken["no_consent"].alias("no_consent"), broken["do_not_contact"].alias("do_not_contact"))
    judged = latest_state(sent, "sent_at", versions, "valid_from", KEY)
    verdicts = {
        "no_consent": F.coalesce("state.no_consent", F.lit(False)), "do_not_contact": F.coalesce("state.do_not_contact", F.lit(False)),
        "opted_out": F.coalesce(F.col("left_at") < F.col("sent_at"), F.lit(False))}
    return (judged.select("job_id", KEY, "sent_at", *[v.alias(name) for name, v in verdicts.items()])
            .where("no_consent or do_not_contact or opted_out"))
