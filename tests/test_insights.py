"""Reports on lists, jobs, mail domains, outcomes and roster versions over rows worked out by hand."""

import datetime as dt

from feeds_builder import feed_set
from funnelstar.operators import insights
from test_golden_funnel import BOUNCES, CLICKS, JOURNEYS, LISTS, OPENS, SENDS, UNSUBS, campaign


def test_loss_by_list(spark):
    held = LISTS + [{"subscriber_key": "H01", "list_id": "LST-2", "list_status": "Held", "status_reason": "spam"},
                    {"subscriber_key": "H01", "list_id": "LST-3", "list_status": "Active"},
                    {"subscriber_key": "H02", "list_id": "LST-2", "list_status": "Held", "status_reason": "spam"}]
    plan = campaign(spark, list_memberships=held)
    rows = [tuple(r) for r in insights.loss_by_list(plan.inputs, plan.dim_bu_brand).collect()]
    # H02 never reached the gate; H01 is held on one list but passes on another.
    assert rows == [("LST-1001", None, 1, 1, 1), ("LST-2", "spam", 1, 1, 0)]


def test_journey_status_mix(spark):
    lines = JOURNEYS + [{"subscriber_key": "H01", "journey_status": "entered"}, {"subscriber_key": None}]
    rows = {r.journey_status: (r.entries, r.subscribers, r.sets_flag) for r in
            insights.journey_status_mix(feed_set(spark, journey_entries=lines).raw("journey_entries")).collect()}
    assert rows == {"ENTERED": (4, 4, True), "entered": (1, 1, False), None: (1, 0, False)}


def test_engagement_counts_a_second_delivery_once(spark):
    sends = SENDS + [{"job_id": "2", "subscriber_key": "H10", "event_date": "2026-07-01 12:00:00"}]
    again = [{**line, "source_file": "again_resend.csv"} for line in sends]
    opens = OPENS + [{"job_id": "1", "subscriber_key": "H01", "event_date": "2026-07-01 11:00:00"}]
    left = UNSUBS + [{"subscriber_key": "H77", "unsub_date_utc": "2026-07-02 10:00:00"}]
    feeds = feed_set(spark, send_log=sends + again, open_log=opens, click_log=CLICKS, unsub_log=left)
    rows = {r.job_id: tuple(r)[1:] for r in insights.engagement_by_job(
        *[feeds.raw(name) for name in ("send_log", "open_log", "click_log", "unsub_log")]).collect()}
    assert rows["1"] == (4, 1, 1, 1, 0, 0, 0, 0.25, 0.25, 0.0)
    assert rows["2"] == (1, 0, 0, 0, 0, 1, 0, 0.0, 0.0, 1.0)
    assert rows[None] == (0, 0, 0, 0, 0, 1, 0, None, None, None)


def test_deliverability_by_domain(spark):
    accounts = [{"subscriber_key": "H09", "email_address": " Jo@Mail.Example "}, {"subscriber_key": "H01", "email_address": "none"}]
    feeds = feed_set(spark, email_accounts=accounts, send_log=SENDS, bounce_log=BOUNCES)
    rows = {r.email_domain: tuple(r)[1:] for r in insights.deliverability_by_domain(
        feeds.lines("email_accounts"), feeds.raw("send_log"), feeds.raw("bounce_log")).collect()}
    assert rows == {"mail.example": (1, 1, 1, 1, 1.0), None: (3, 0, 0, 0, 0.0)}


def test_subscriber_outcome(spark):
    plan = campaign(spark)
    rows = {r.subscriber_key: tuple(r)[1:3] for r in
            insights.subscriber_outcome(plan.weighted, plan.dim_checkpoint, plan.dim_reason).collect()}
    names = {r.checkpoint_key: r.checkpoint_name for r in plan.dim_checkpoint.collect()}
    assert len(rows) == 12 and rows["H02"][1] == names[2] and rows["H05"][1] == names[3] and rows["H08"][1] == names[5]
    assert rows["H01"][1] is None and rows["H09"][1] == names[8]


def test_roster_history(spark):
    def line(day, tier, key="H01", **more):
        return {"subscriber_key": key, "hcp_tier": tier, "load_ts": dt.datetime(2026, 7, day), **more}

    lines = [line(1, "Tier1"), line(2, "Tier1"), line(3, "Tier2"), line(4, "Tier1"), line(1, "Tier3", "H02"), line(1, None, None)]
    rows = sorted((r.subscriber_key, r.valid_from.day, r.valid_to and r.valid_to.day, r.hcp_tier) for r in
                  insights.roster_history(feed_set(spark, hcp_roster=lines).raw("hcp_roster")).collect())
    assert rows == [("H01", 1, 3, "Tier1"), ("H01", 3, 4, "Tier2"), ("H01", 4, None, "Tier1"), ("H02", 1, None, "Tier3")]
