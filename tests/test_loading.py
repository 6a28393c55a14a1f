"""Loading feeds: whole-file rejection, written tables, and plans that read only what they need."""

import os

import pytest

from compare import data_dir, rows
from feeds_builder import feed_set
from funnelstar import queries
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore
from test_golden_funnel import SENDS


def test_a_value_that_ends_in_a_line_break_rejects_its_file(spark, scratch):
    sends = SENDS + [{"subscriber_key": "H01", "event_date": "2026-07-01 10:00:00\n", "source_file": "bad.csv"}]
    runs = [{"input_count": "12\n", "source_file": "runs.csv"}, {"input_count": "12"}]
    feeds = feed_set(spark, send_log=sends, automation_runs=runs)
    listed = jobs.write_quarantine(TableStore(spark, scratch), feeds)
    assert {(r.source_file, r.bad_lines) for r in listed.collect()} == {("bad.csv", 1), ("runs.csv", 1)}
    assert feeds.accepted("send_log").count() == len(SENDS) and feeds.accepted("automation_runs").count() == 1


def test_loading_a_feed_twice_does_not_double_rows(spark, scratch):
    first = rows(queries.load_bounces(spark, data_dir("odd"), scratch))
    assert first and rows(queries.load_bounces(spark, data_dir("odd"), scratch)) == first
    assert rows(TableStore(spark, scratch).read_appended("bronze", "raw_bounce")) == first


def test_written_steps_can_be_read_back(spark, scratch):
    store = TableStore(spark, scratch)
    anonymized = queries.monthly_anonymization(spark, data_dir("odd"), scratch)
    assert anonymized.where("npi = 'ANONYMIZED'").count() == jobs.raw(store, "hcp_roster").where("npi = 'ANONYMIZED'").count() > 0
    history = queries.roster_history(spark, data_dir("odd"), scratch)
    assert history.where("npi = 'ANONYMIZED'").count() > 0
    assert rows(store.read("history", "roster_history")) == rows(history)


def test_accepted_lines_are_not_shuffled_by_file(spark):
    plan = queries.outreach_attempts(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source_file" not in plan


@pytest.mark.parametrize("query,feeds", [
    ("checkpoint_entry", {"hcp_roster", "email_accounts"}), ("gate_tier", {"hcp_roster", "email_accounts"}),
    ("gate_suppression", {"hcp_roster", "email_accounts", "list_memberships"}), ("checkpoint_attempt", {"send_log"}),
    ("checkpoint_journey", {"hcp_roster", "email_accounts", "list_memberships", "journey_entries"}),
    ("checkpoint_contact", {"send_log", "bounce_log"}), ("checkpoint_engagement", {"open_log", "click_log", "unsub_log"}),
    ("exclusion_cross_check", {"hcp_roster", "email_accounts", "list_memberships", "automation_runs"}),
])
def test_each_checkpoint_reads_only_its_own_feeds(spark, query, feeds):
    files = getattr(queries, query)(spark, data_dir("sf0.001")).inputFiles()
    assert {os.path.basename(f).removesuffix(".parquet") for f in files if "/rejected-" not in f} == feeds


def test_single_checkpoints_equal_those_of_the_whole_funnel(spark):
    base = data_dir("odd")
    whole = queries.checkpoint_rows(spark, base).select("subscriber_key", "checkpoint_key", "reason_key", "event_status")
    parts = [queries.checkpoint_entry, queries.gate_consent, queries.gate_specialty, queries.gate_tier, queries.gate_suppression,
             queries.checkpoint_journey, queries.checkpoint_attempt, queries.checkpoint_contact, queries.checkpoint_engagement]
    assert sum((rows(part(spark, base)) for part in parts), rows(whole.where("false"))) == rows(whole)
