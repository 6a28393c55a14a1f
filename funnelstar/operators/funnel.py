"""Funnel checkpoints, evaluated per subscriber key with row multiplicities.

The checkpoint rows follow the relational definition of the funnel exactly:
gate 3 pairs every conformed row of a key with every row of that key that
passed gate 2, gate 4 pairs again with gate 3's passes, gate 5 fans out per
list row and gate 6 per journey line, and events count once per line. Every
one of those rows depends only on its own key's lines, so instead of running
the self-joins we aggregate each feed once per key (map-side combined, so a
key holding millions of lines becomes one row per task before the shuffle)
and compute, per key, how many copies of each distinct checkpoint row the
joins would produce. The result is a *weighted* row set::

    subscriber_key, checkpoint_key, reason_key, event_status, copies

which reports sum directly and which :func:`expand` turns into the literal
rows only where a query has to return them. Per-key aggregates are joined on
the key only, so they stay co-partitioned and nothing fans out before the
final expansion.

Each weighted row also carries the key's star multiplicities (how many fact
rows one checkpoint row becomes once subscriber and brand surrogate keys are
resolved, and how many of those fall to the unknown members), so reports never
need the numbered subscriber dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelstar.functions.aggregates import count_where
from funnelstar.operators.conform import KEY, latest_per_key
from funnelstar.sources.feeds import FeedSet
from funnelstar.spec import (DEFAULT_SPEC, EXCLUDED_STATUSES, FAILED_STATUSES, PASSED_STATUSES, UNKNOWN_MEMBER,
                             FunnelSpec)

WEIGHTED = (KEY, "checkpoint_key", "reason_key", "event_status", "copies")
ROW_COLUMNS = (KEY, "checkpoint_key", "reason_key", "event_status")
STAR_WEIGHTS = ("w_all", "w_unknown_subscriber", "w_unknown_brand")
EXPAND_CHUNK = 10_000


@dataclass(frozen=True)
class FunnelInputs:
    """Conformed inputs of the funnel: roster, accounts and lists as delivered,
    journeys and events from accepted files only."""

    roster: DataFrame
    accounts: DataFrame | None
    lists: DataFrame
    journeys: DataFrame
    sends: DataFrame
    bounces: DataFrame
    opens: DataFrame
    clicks: DataFrame
    unsubs: DataFrame

    @classmethod
    def from_feeds(cls, feeds: FeedSet) -> "FunnelInputs":
        return cls(
            roster=feeds.lines("hcp_roster"),
            accounts=feeds.lines("email_accounts"),
            lists=feeds.lines("list_memberships"),
            journeys=feeds.accepted("journey_entries"),
            sends=feeds.accepted("send_log"),
            bounces=feeds.accepted("bounce_log"),
            opens=feeds.accepted("open_log"),
            clicks=feeds.accepted("click_log"),
            unsubs=feeds.accepted("unsub_log"),
        )

    @classmethod
    def from_silver(cls, subscriber: DataFrame, suppression: DataFrame, journeys: DataFrame, attempts: DataFrame,
                    events: DataFrame) -> "FunnelInputs":
        """Inputs from the conformed tables: subscriber rows already carry their account pairing."""
        kind = F.col("event_type")
        return cls(roster=subscriber, accounts=None, lists=suppression, journeys=journeys, sends=attempts,
                   bounces=events.where(kind == "FAILED"), opens=events.where(kind == "OPENED"),
                   clicks=events.where(kind == "CLICKED"), unsubs=events.where(kind == "OPTED_OUT"))

    def newest_subscriber_lines(self) -> "FunnelInputs":
        """Only the newest roster and account line per non-null key."""
        return replace(self, roster=latest_per_key(self.roster), accounts=latest_per_key(self.accounts))

    def for_key(self, key: str) -> "FunnelInputs":
        """Only the lines of one key; exact for every checkpoint of that key."""
        cond = F.col(KEY) == F.lit(key)
        return FunnelInputs(*(None if df is None else df.where(cond) for df in (
            self.roster, self.accounts, self.lists, self.journeys, self.sends, self.bounces, self.opens,
            self.clicks, self.unsubs)))


def bu_brand_key(df: DataFrame, bu_brand_dim: DataFrame) -> DataFrame:
    """Adds ``bu_brand_key``: the dimension key of the row's exact (unit, brand) pair, else -1.

    The brand dimension is a seeded table of a few rows, so it is broadcast.
    """
    dim = bu_brand_dim.select(F.col("business_unit_id").alias("_bu"), F.col("brand_id").alias("_brand"),
                              F.col("bu_brand_key").alias("_bbk"))
    joined = df.join(F.broadcast(dim), (df.business_unit_id == dim._bu) & (df.brand_id == dim._brand), "left")
    return joined.select(*df.columns, F.coalesce(F.col("_bbk"), F.lit(-1).cast("long")).alias("bu_brand_key"))


def account_counts(accounts: DataFrame | None) -> DataFrame | None:
    """Account lines per non-null key (None when subscriber rows are already paired with accounts)."""
    if accounts is None:
        return None
    return accounts.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("a_n"))


def roster_profile(inputs: FunnelInputs, bu_brand_dim: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                   with_lists: bool = True) -> DataFrame:
    """Per roster key (the null key is one group): line counts by gate outcome.

    The list memberships matter from the send-ready gate on; earlier gates can
    leave them out, and their counts are then 0.
    """
    rules = spec.rules
    flag = F.col("do_not_contact_flag")
    if isinstance(inputs.roster.schema["do_not_contact_flag"].dataType, T.BooleanType):
        dnc = F.coalesce(flag, F.lit(False))
    else:
        dnc = F.coalesce(F.upper(flag) == F.lit(rules.do_not_contact_text), F.lit(False))
    consent = F.col("consent_status")
    consent_ok = consent.eqNullSafe(rules.consent_value)
    no_consent = consent.isNotNull() & ~consent_ok
    passed = consent_ok & ~dnc
    roster = bu_brand_key(inputs.roster.select(KEY, "consent_status", "do_not_contact_flag", "specialty",
                                               "hcp_tier", "business_unit_id", "brand_id"), bu_brand_dim)
    by_key = roster.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("r_n"),
        count_where(passed).alias("r_pass"),
        count_where(no_consent).alias("r_ex_consent"),
        count_where(~passed & ~no_consent & dnc).alias("r_ex_dnc"),
        count_where(~passed & ~no_consent & ~dnc).alias("r_ex_unknown"),
        count_where(F.coalesce(F.col("specialty").isin(*rules.allowed_specialties), F.lit(False))).alias("r_spec"),
        count_where(~F.col("hcp_tier").eqNullSafe(rules.blocked_tier)).alias("r_tier"),
        count_where(F.col("bu_brand_key") == -1).alias("r_bb_unknown"),
    )
    accounts = account_counts(inputs.accounts)
    if accounts is None:
        by_key = by_key.withColumn("a_n", F.lit(0).cast("long"))
    else:
        by_key = by_key.join(accounts, KEY, "left")
    zero = F.lit(0).cast("long")
    if with_lists:
        lists = (inputs.lists.where(F.col(KEY).isNotNull()).groupBy(KEY)
                 .agg(F.count(F.lit(1)).alias("l_n"),
                      count_where(F.col("list_status").eqNullSafe(rules.held_status)).alias("l_held")))
        by_key = by_key.join(lists, KEY, "left")
    else:
        by_key = by_key.select("*", zero.alias("l_n"), zero.alias("l_held"))
    return by_key.select(*[F.coalesce(F.col(c), zero).alias(c) if c in ("a_n", "l_n", "l_held") else c
                           for c in by_key.columns])


EVENT_INPUTS = {"s": "sends", "b": "bounces", "o": "opens", "c": "clicks", "u": "unsubs"}


def event_profile(inputs: FunnelInputs, only: str = "sbocu") -> DataFrame:
    """Per key (the null key is one group): accepted send, bounce, open, click and unsubscribe lines, or some of these."""
    kinds = [(getattr(inputs, EVENT_INPUTS[kind]), kind) for kind in only]
    union = None
    for df, kind in kinds:
        part = df.select(KEY, F.lit(kind).alias("_kind"))
        union = part if union is None else union.unionByName(part)
    return union.groupBy(KEY).agg(*[count_where(F.col("_kind") == k).alias(f"{k}_n") for _, k in kinds])


GATE_COUNTS = ("r_n", "r_pass", "r_ex_consent", "r_ex_dnc", "r_ex_unknown", "r_spec", "r_tier", "r_bb_unknown",
               "a_n", "l_n", "l_held")
EVENT_COUNTS = ("s_n", "b_n", "o_n", "c_n", "u_n")


def gate_counts(prof: DataFrame) -> DataFrame:
    """Adds the rows passing each gate and the key's star weights to per-key line counts.

    Only roster, account and list counts are read, so this applies to the
    roster-side profile alone as well as to the full key profile.
    """
    zero = F.lit(0).cast("long")
    keyed = F.col(KEY).isNotNull()
    m_a = F.greatest(F.col("a_n"), F.lit(1))
    # Conformed rows of the key: each roster line times its account lines (at least one).
    conformed = F.col("r_n") * m_a
    # Rows passing each gate; gates 3 onwards only ever join non-null keys.
    p2 = F.when(keyed, F.col("r_pass") * m_a).otherwise(zero)
    p3 = F.col("r_spec") * m_a * p2
    p4 = F.col("r_tier") * m_a * p3
    p5 = F.when(F.col("l_n") == 0, p4).otherwise(p4 * (F.col("l_n") - F.col("l_held")))
    prof = prof.select("*", m_a.alias("m_a"), conformed.alias("conformed"), p2.alias("p2"), p3.alias("p3"),
                       p4.alias("p4"), p5.alias("p5"))
    return prof.select("*", *star_weights(F.col(KEY), F.col("conformed"), F.col("r_bb_unknown") * F.col("m_a")))


def key_profile(inputs: FunnelInputs, bu_brand_dim: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per key seen in the roster or the events, with every count the funnel needs.

    The full outer join matches non-null keys only, so the roster's and the
    events' null-key groups stay separate rows, as null keys never join.
    """
    prof = roster_profile(inputs, bu_brand_dim, spec).join(event_profile(inputs), KEY, "full_outer")
    zero = F.lit(0).cast("long")
    prof = prof.select(KEY, *[F.coalesce(F.col(c), zero).alias(c) for c in GATE_COUNTS + EVENT_COUNTS])
    return gate_counts(prof)


def star_weights(key: Column, conformed: Column, conformed_unknown_brand: Column) -> list[Column]:
    """How many fact rows one checkpoint row of this key becomes, and how many fall to unknown members.

    A fact row pairs each subscriber-dimension row of the key with each
    conformed row of the key (a side with no match counts once). The
    dimension holds one row per conformed row, plus the unknown member under
    the literal key 'UNKNOWN'.
    """
    c = F.when(key.isNotNull(), conformed).otherwise(F.lit(0).cast("long"))
    is_unknown = F.coalesce(key == F.lit(UNKNOWN_MEMBER), F.lit(False))
    d = c + F.when(is_unknown, 1).otherwise(0)
    one = F.lit(1).cast("long")
    w_all = F.greatest(d, one) * F.greatest(c, one)
    w_unknown_sub = F.when(d == 0, one).when(is_unknown, F.greatest(c, one)).otherwise(F.lit(0).cast("long"))
    bb_unknown = F.when(key.isNotNull(), conformed_unknown_brand).otherwise(F.lit(0).cast("long"))
    w_unknown_brand = F.when(c == 0, F.greatest(d, one)).otherwise(d * bb_unknown)
    return [w_all.alias("w_all"), w_unknown_sub.alias("w_unknown_subscriber"),
            w_unknown_brand.alias("w_unknown_brand")]


# The checkpoint rows one key contributes (gate 6 is added per journey line
# below): checkpoint, reason, status, and how many copies, as SQL over the
# key's profile columns.
KEY_ROWS = (
    (1, -1, "ENTERED", "conformed"),
    (2, -1, "PASSED", "r_pass * m_a"),
    (2, 1, "EXCLUDED", "r_ex_consent * m_a"),
    (2, 2, "EXCLUDED", "r_ex_dnc * m_a"),
    (2, -1, "EXCLUDED", "r_ex_unknown * m_a"),
    (3, -1, "PASSED", "r_spec * m_a * p2"),
    (3, 3, "EXCLUDED", "(r_n - r_spec) * m_a * p2"),
    (4, -1, "PASSED", "p4"),
    (4, 4, "EXCLUDED", "(r_n - r_tier) * m_a * p3"),
    (5, 5, "EXCLUDED", "p4 * l_held"),
    (5, -1, "PASSED", "p5"),
    (7, -1, "SENT", "CASE WHEN s_n > 0 THEN 1 ELSE 0 END"),
    (8, 6, "FAILED", "b_n"),
    (8, -1, "REACHED", "CASE WHEN subscriber_key IS NULL OR b_n = 0 THEN s_n ELSE 0 END"),
    (9, -1, "OPENED", "o_n"),
    (9, -1, "CLICKED", "c_n"),
    (9, 7, "OPTED_OUT", "u_n"),
)


def key_rows(checkpoints: range = range(1, 10)) -> Column:
    """A generator of the :data:`KEY_ROWS` of one profile row at these checkpoints, as one SQL expression."""
    structs = ", ".join(
        f"named_struct('checkpoint_key', CAST({cp} AS BIGINT), 'reason_key', CAST({reason} AS BIGINT), "
        f"'event_status', '{status}', 'copies', CAST({copies} AS BIGINT))"
        for cp, reason, status, copies in KEY_ROWS if cp in checkpoints)
    return F.expr(f"inline(array({structs}))")


def weighted_checkpoint_rows(inputs: FunnelInputs, bu_brand_dim: DataFrame,
                             spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """All checkpoint rows as (key, checkpoint, reason, status, copies) plus the key's star weights."""
    prof = key_profile(inputs, bu_brand_dim, spec)
    base = (prof.select(KEY, *STAR_WEIGHTS, key_rows())
            .where(F.col("copies") > 0))
    return base.unionByName(journey_rows(inputs, bu_brand_dim, spec))


def gate_rows(inputs: FunnelInputs, bu_brand_dim: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
              checkpoints: range = range(1, 6)) -> DataFrame:
    """Weighted rows of the gates alone, from roster, accounts and, for the last gate, lists."""
    profile = gate_counts(roster_profile(inputs, bu_brand_dim, spec, with_lists=5 in checkpoints))
    return profile.select(KEY, *STAR_WEIGHTS, key_rows(checkpoints)).where(F.col("copies") > 0)


#: Events that the checkpoints after the journey are computed from.
CHECKPOINT_EVENTS = {7: "s", 8: "sb", 9: "ocu"}


def rows_of_checkpoint(inputs: FunnelInputs, bu_brand_dim: DataFrame, checkpoint: int,
                       spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted rows of one checkpoint, reading only the feeds it depends on."""
    here = range(checkpoint, checkpoint + 1)
    if checkpoint in CHECKPOINT_EVENTS:
        events = event_profile(inputs, CHECKPOINT_EVENTS[checkpoint])
        return events.select(KEY, key_rows(here)).where(F.col("copies") > 0)
    if checkpoint == 6:
        return journey_rows(inputs, bu_brand_dim, spec)
    return gate_rows(inputs, bu_brand_dim, spec, here)


def journey_rows(inputs: FunnelInputs, bu_brand_dim: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted rows of checkpoint 6: the journey lines of keys that passed the send-ready gate."""
    passed_lists = gate_counts(roster_profile(inputs, bu_brand_dim, spec)).where(F.col("p5") > 0)
    journeys = (inputs.journeys.where(F.col(KEY).isNotNull())
                .groupBy(KEY, F.col("journey_status").alias("event_status"))
                .agg(F.count(F.lit(1)).alias("j_n")))
    return (passed_lists.select(KEY, "p5", *STAR_WEIGHTS)
            .join(journeys, KEY)
            .select(KEY, *STAR_WEIGHTS, F.lit(6).cast("long").alias("checkpoint_key"),
                    F.lit(-1).cast("long").alias("reason_key"), "event_status",
                    (F.col("p5") * F.col("j_n")).alias("copies")))


def outcome_flags(status: Column) -> list[Column]:
    """passed, excluded and failed flags; exact matching, never null."""
    def flag(values):
        return F.coalesce(status.isin(*values), F.lit(False))
    return [flag(PASSED_STATUSES).alias("passed_flag"), flag(EXCLUDED_STATUSES).alias("excluded_flag"),
            flag(FAILED_STATUSES).alias("failed_flag")]


def expand(weighted: DataFrame, copies: str = "copies", partitions: int | None = None,
           chunk: int = EXPAND_CHUNK, position: str | None = None) -> DataFrame:
    """Turn weighted rows into that many literal rows.

    Large counts are cut into chunks of at most ``chunk`` copies, and chunks
    are hash-distributed before they are expanded, so one very large count is
    written by many tasks, and no task holds more than one chunk at a time.
    With ``position``, each copy also gets its index 0..copies-1 within its
    weighted row, which tells otherwise identical rows apart (for example to
    spread them when sorting).
    """
    out_cols = [col for col in weighted.columns if col != copies]
    spark = weighted.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    chunked = (weighted
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((F.col(copies) - 1) / chunk).cast("long"))))
               .withColumn("_n", F.least(F.lit(chunk).cast("long"), F.col(copies) - F.col("_chunk") * chunk)))
    spread = chunked.repartition(n, F.xxhash64(*[F.col(c) for c in out_cols], F.col("_chunk")))
    copies_of = F.array_repeat(F.lit(0), F.col("_n").cast("int"))
    if position is None:
        return spread.select(*out_cols, F.explode(copies_of).alias("_i")).drop("_i")
    rows = spread.select(*out_cols, "_chunk", F.posexplode(copies_of).alias("_i", "_v"))
    return rows.select(*out_cols, (F.col("_chunk") * chunk + F.col("_i")).alias(position))


def checkpoint_rows_from(weighted: DataFrame) -> DataFrame:
    """Literal checkpoint rows with their outcome flags."""
    rows = expand(weighted.select(*WEIGHTED))
    return rows.select(*ROW_COLUMNS, *outcome_flags(F.col("event_status")))


def plain_rows(weighted: DataFrame) -> DataFrame:
    """Literal checkpoint rows without flags."""
    return expand(weighted.select(*WEIGHTED)).select(*ROW_COLUMNS)


def grain_violations(weighted: DataFrame) -> DataFrame:
    """(key, checkpoint) groups with more than one row, and every null-key group."""
    groups = weighted.groupBy(KEY, "checkpoint_key").agg(F.sum("copies").alias("row_count"))
    return groups.where(F.col(KEY).isNull() | (F.col("row_count") > 1)).select(KEY, "checkpoint_key", "row_count")
