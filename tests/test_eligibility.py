"""Eligibility at given dates against a replay in plain Python, over rows with nulls, repeats and late changes."""

import datetime as dt
from collections import Counter

import pytest

from compare import data_dir, rows
from feeds_builder import feed_set
from funnelstar import queries
from funnelstar.operators import eligibility, insights
from funnelstar.operators.asof import latest_state
from funnelstar.sources.feeds import FeedSet

ALLOWED = {"Oncology", "Cardiology", "Endocrinology"}
DATES = [dt.datetime(2026, 7, 2), dt.datetime(2026, 9, 1), dt.datetime(2026, 12, 1), dt.datetime(2027, 1, 10)]


@pytest.fixture(scope="module")
def odd(spark):
    """Versions, list lines, sends and unsubscribes of the odd tables, as DataFrames and as lists."""
    feeds = FeedSet.from_dir(spark, data_dir("odd"))
    frames = {"history": insights.roster_history(feeds.raw("hcp_roster")), "lists": feeds.lines("list_memberships"),
              "sends": feeds.raw("send_log"), "unsubs": feeds.raw("unsub_log")}
    return frames, {name: df.collect() for name, df in frames.items()}


def version_at(history, key, time):
    found = [v for v in history if v.subscriber_key == key and v.valid_from <= time and (v.valid_to is None or v.valid_to > time)]
    assert len(found) <= 1
    return found[0] if found else None


def gates(version, lists, date):
    """(checkpoint, reason, status) of each gate reached."""
    out, dnc = [], (version.do_not_contact_flag or "").upper() == "TRUE"
    consent = version.consent_status
    reason = None if consent == "Opted-In" and not dnc else 1 if consent not in (None, "Opted-In") else 2 if dnc else -1
    landed = [line.list_status for line in lists if line.subscriber_key == version.subscriber_key and line.load_ts <= date]
    for checkpoint, why in ((2, reason), (3, None if version.specialty in ALLOWED else 3), (4, 4 if version.hcp_tier == "Tier3" else None),
                            (5, 5 if landed and all(s == "Held" for s in landed) else None)):
        out.append((checkpoint, -1 if why is None else why, "PASSED" if why is None else "EXCLUDED"))
        if why is not None:
            break
    return out


def test_gate_replay_and_movement(odd):
    frames, data = odd
    keys = {v.subscriber_key for v in data["history"]}
    code = {r[0]: r[1] for r in eligibility.DEFAULT_SPEC.reasons}
    moves, before = Counter(), dict.fromkeys(keys, "ABSENT")
    for date in DATES:
        want = {key: gates(v, data["lists"], date) for key in keys if (v := version_at(data["history"], key, date))}
        got = rows(eligibility.gate_replay(frames["history"], frames["lists"], date))
        assert got == Counter((date, key, *gate) for key, verdicts in want.items() for gate in verdicts)
        now = {key: "ABSENT" if key not in want else "SEND_READY" if want[key][-1][2] == "PASSED" else code[want[key][-1][1]] for key in keys}
        moves.update((date, before[key], now[key]) for key in keys if {before[key], now[key]} != {"ABSENT"})
        before = now
    assert rows(eligibility.eligibility_movement(frames["history"], frames["lists"], DATES)) == Counter((*m, n) for m, n in moves.items())


def test_sends_against_consent(odd):
    frames, data = odd
    keys = {v.subscriber_key for v in data["history"]}
    want = set()
    for send in {(s.job_id, s.subscriber_key, s.event_date) for s in data["sends"]}:
        _, key, time = send
        if key in keys and time is not None:
            v = version_at(data["history"], key, time)
            verdict = (v is not None and v.consent_status != "Opted-In", v is not None and (v.do_not_contact_flag or "").upper() == "TRUE",
                       any(u.subscriber_key == key and u.unsub_date_utc and u.unsub_date_utc < time for u in data["unsubs"]))
            if any(verdict):
                want.add((*send, *verdict))
    assert want and rows(eligibility.sends_against_consent(frames["history"], frames["sends"], frames["unsubs"])) == Counter(want)


def test_later_roster_changes_alter_no_earlier_verdict(spark):
    first = [{"subscriber_key": "H1", "consent_status": "Opted-In", "load_ts": dt.datetime(2026, 7, 2)}]
    change = [{"subscriber_key": "H1", "consent_status": "Opted-Out", "load_ts": dt.datetime(2026, 8, 2)}]
    sends = [{"job_id": "1", "subscriber_key": "H1", "event_date": "2026-08-01 10:00:00"},
             {"job_id": "2", "subscriber_key": "H1", "event_date": "2026-08-02 00:00:00"}]

    def found(roster):
        feeds = feed_set(spark, hcp_roster=roster, send_log=sends)
        history = insights.roster_history(feeds.raw("hcp_roster"))
        return {r.job_id for r in eligibility.sends_against_consent(history, feeds.raw("send_log"), feeds.raw("unsub_log")).collect()}
    assert found(first) == set() and found(first + change) == {"2"}


def test_sends_outside_the_roster_are_dropped_unsorted(odd, monkeypatch):
    """A key unknown to the roster can hold most sends, so looking it up must not sort them."""
    plans = []
    monkeypatch.setattr(eligibility, "stored", lambda table, name: plans.append(table._jdf.queryExecution().sparkPlan().toString()) or table)
    eligibility.sends_against_consent(odd[0]["history"], odd[0]["sends"], odd[0]["unsubs"])
    assert [line for line in plans[0].splitlines() if "Join" in line][0].count("ShuffledHashJoin")


def test_latest_state_of_a_heavy_key(spark):
    start = dt.datetime(2026, 7, 1)
    events = [("hot", start + dt.timedelta(seconds=37 * i), i) for i in range(400)] + [("cold", start, -1), (None, start, -2), ("hot", None, -3)]
    states = [("hot", start + dt.timedelta(seconds=53 * i), f"s{i:03}") for i in range(1, 300)] + [("cold", start, "same time"), (None, start, "x")]
    found = latest_state(spark.createDataFrame(events, "k string, at timestamp_ntz, n int"), "at",
                         spark.createDataFrame(states, "k string, since timestamp_ntz, v string"), "since", "k")
    got = {r.n: r.state and r.state.v for r in found.collect()}
    want = {n: max((v for key, since, v in states if key == k and k and at and since <= at), default=None) for k, at, n in events}
    assert got == want and len(got) == len(events)


def test_rule_overlap_counts_every_provider_once(spark):
    base = data_dir("odd")
    table = queries.eligibility_rule_overlap(spark, base).collect()
    newest = queries.dedupe_latest_subscriber(spark, base).collect()
    held = {}
    for line in FeedSet.from_dir(spark, base).lines("list_memberships").collect():
        held.setdefault(line.subscriber_key, []).append(line.list_status == "Held")
    want = Counter((r.consent_status != "Opted-In", (r.do_not_contact_flag or "").upper() == "TRUE", r.specialty not in ALLOWED,
                    r.hcp_tier == "Tier3", all(held.get(r.subscriber_key, [False]))) for r in newest)
    assert Counter({tuple(r)[:5]: r.providers for r in table}) == want
