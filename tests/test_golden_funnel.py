"""A twelve-subscriber campaign worked out by hand, plus one-change variants of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeds_builder import feed_set
from funnelstar.operators import governance, health, reports, star
from funnelstar.plans.funnel_plan import FunnelPlan

# Providers, NPIs and email addresses below are made up for the test.
PHARMA = {"business_unit_id": "BU_PHARMA", "brand_id": "BRAND_CARDIOMET"}


def roster_line(key, specialty, tier, consent, flag, **extra):
    line = {"subscriber_key": key, "npi": "1234567890", "specialty": specialty, "hcp_tier": tier,
            "consent_status": consent, "do_not_contact_flag": flag, **PHARMA}
    line.update(extra)
    return line


ROSTER = [
    roster_line("H01", "Oncology", "Tier1", "Opted-In", "FALSE"),
    roster_line("H02", "Oncology", "Tier1", "Opted-Out", "TRUE"),
    roster_line("H03", "Cardiology", "Tier1", "Opted-In", "true"),
    roster_line("H04", "Cardiology", "Tier2", None, "FALSE"),
    roster_line("H05", "Dermatology", "Tier1", "Opted-In", "FALSE"),
    roster_line("H06", None, "Tier1", "Opted-In", None),
    roster_line("H07", "Endocrinology", "Tier3", "Opted-In", "FALSE"),
    roster_line("H08", "Oncology", "Tier2", "Opted-In", "FALSE"),
    roster_line("H09", "Cardiology", None, "Opted-In", "Y"),
    roster_line("H10", "Endocrinology", "Tier2", "Opted-In", "FALSE", business_unit_id="BU_OTHER",
                brand_id="BRAND_OTHER"),
    roster_line("H11", "Oncology", "Tier1", "Opted-In", "FALSE"),
    roster_line("H12", "Oncology", "Tier1", "Opted-In", "FALSE"),
]
KEYS = [r["subscriber_key"] for r in ROSTER]
ACCOUNTS = [{"subscriber_key": k, "subscriber_status": "Unsubscribed" if k == "H10" else "Active",
             "email_address": "jane@x.org"} for k in KEYS if k != "H12"]
LISTS = [{"subscriber_key": "H08", "list_id": "LST-1001", "list_status": "Held"}]
JOURNEYS = [{"subscriber_key": k, "journey_status": "ENTERED", "entry_timestamp": "2026-07-01 08:00:00"}
            for k in ("H01", "H09", "H10", "H12")]
SENDS = [{"job_id": "1", "subscriber_key": k, "event_date": "2026-07-01 09:00:00"}
         for k in ("H01", "H09", "H09", "H10", "H99")]
BOUNCES = [{"job_id": "1", "subscriber_key": "H09", "event_date": "2026-07-01 09:05:00",
            "bounce_category": "Hard bounce"}]
OPENS = [{"job_id": "1", "subscriber_key": "H01", "event_date": "2026-07-01 10:00:00"}] * 2
CLICKS = [{"job_id": "1", "subscriber_key": "H01", "event_date": "2026-07-01 10:01:00", "link_name": "x"}]
UNSUBS = [{"subscriber_key": "H10", "unsub_date_utc": "2026-07-02 10:00:00"}]


def campaign(spark, **changes):
    lines = dict(hcp_roster=ROSTER, email_accounts=ACCOUNTS, list_memberships=LISTS, journey_entries=JOURNEYS,
                 send_log=SENDS, bounce_log=BOUNCES, open_log=OPENS, click_log=CLICKS, unsub_log=UNSUBS)
    lines.update(changes)
    return FunnelPlan(spark, feed_set(spark, **lines))


def test_step_totals_and_losses(spark):
    got = [tuple(r) for r in campaign(spark).funnel_by_stage().select(
        "step_sequence", "hcps_at_checkpoint", "excluded", "failed").collect()]
    assert got == [(0, 12, 0, 0), (1, 12, 3, 0), (2, 9, 2, 0), (3, 7, 1, 0), (4, 6, 1, 0), (5, 4, 0, 0),
                   (6, 4, 0, 0), (7, 4, 0, 1), (8, 4, 0, 1)]


def test_fact_rows_per_subscriber(spark):
    plan = campaign(spark)
    fact = plan.fact_checkpoint()
    assert fact.count() == 62
    dim = plan.dim_subscriber.select("subscriber_sk", "subscriber_key")
    per_key = dict(fact.join(dim, "subscriber_sk", "left").groupBy("subscriber_key").count().collect())
    assert per_key == {"H01": 11, "H02": 2, "H03": 2, "H04": 2, "H05": 3, "H06": 3, "H07": 4, "H08": 5,
                       "H09": 8, "H10": 9, "H11": 5, "H12": 6, "UNKNOWN": 2}
    h10 = fact.join(dim.where(F.col("subscriber_key") == "H10"), "subscriber_sk")
    assert {r.bu_brand_key for r in h10.collect()} == {-1}


def test_reconciliation(spark):
    recon = campaign(spark).reconciliation
    got = {r.from_checkpoint_key: (r.unexplained_difference, str(r.unexplained_pct)) for r in recon.collect()}
    assert got == {1: (0, "0.00"), 2: (0, "0.00"), 3: (0, "0.00"), 4: (0, "0.00"), 5: (1, "16.67"),
                   6: (0, "0.00"), 7: (0, "0.00"), 8: (-1, "-25.00")}
    exceptions = reports.reconciliation_exceptions(recon).select("from_checkpoint_key").collect()
    assert sorted(r[0] for r in exceptions) == [5, 8]
    sla = reports.quality_sla(recon).where(F.col("quality_status") == "SLA_BREACH").collect()
    assert [r.from_checkpoint_name for r in sla] == ["Final_Send_Ready_Filter"]
    sentence = reports.executive_summary(recon).collect()[4][0]
    assert sentence == ("Final_Send_Ready_Filter started with 6 HCPs, passed 4 through, explained the loss of 1 via "
                        "known policy/consent reasons, and left 1 (16.67%) unexplained -- this exceeds the quality "
                        "SLA and needs investigation.")


def test_loss_reports(spark):
    plan = campaign(spark)
    owner = dict(reports.loss_by_owner_type(plan.stars, plan.dim_reason).collect())
    assert owner == {"COMPLIANCE_RULE": 3, "BUSINESS_RULE": 3, "DATA_QUALITY": 1, "DELIVERY_BEHAVIOR": 1}
    assert [tuple(r) for r in reports.loss_without_reason(plan.stars, plan.dim_checkpoint).collect()] == [
        ("Consent_DNC_Filter", 1)]
    compliance = reports.compliance_loss(plan.stars, plan.dim_checkpoint, plan.dim_reason).collect()
    assert sum(r.hcps_affected for r in compliance) == 3


def test_every_loss_has_a_reason_or_is_reported_unknown(spark):
    plan = campaign(spark)
    funnel = plan.funnel_by_stage().agg(F.sum(F.col("excluded") + F.col("failed"))).collect()[0][0]
    known = reports.loss_by_reason(plan.stars, plan.dim_checkpoint, plan.dim_reason).agg(
        F.sum("hcps_affected")).collect()[0][0]
    unknown = reports.loss_without_reason(plan.stars, plan.dim_checkpoint).agg(
        F.sum("unknown_hcp_count")).collect()[0][0]
    assert known + unknown == funnel


def test_layer_counts_and_anonymization(spark):
    plan = campaign(spark)
    counts = health.layer_row_counts(plan.gate_profile).collect()[0]
    assert tuple(counts) == (12, 12, 12)
    anon = governance.anonymize_unsubscribed(plan.inputs.roster, plan.inputs.accounts)
    changed = anon.where(F.col("npi") == "ANONYMIZED").select("subscriber_key").collect()
    assert [r[0] for r in changed] == ["H10"]
    twice = governance.anonymize_unsubscribed(anon, plan.inputs.accounts)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, anon.collect()))


@pytest.mark.parametrize("role,visible,npi", [
    ("ACCOUNTADMIN", 12, "1234567890"), ("BRAND_OPS_ADMIN", 11, "1234567890"),
    ("PII_VIEWER", 0, None), ("DATA_ANALYST", 0, None)])
def test_role_matrix(spark, role, visible, npi):
    plan = campaign(spark)
    view = governance.governed_subscriber_view(plan.subscriber, role)
    assert view.count() == visible
    if npi:
        assert {r.npi for r in view.collect()} == {npi}
    assert view.schema["npi"].metadata == {"classification": "PII"}
    masked = governance.masked_roster(plan.inputs.roster, role).select("npi").first()[0]
    assert masked == ("XXXXXXXXXX7890" if role == "DATA_ANALYST" else "1234567890")


def test_without_journeys_step_five_is_absent(spark):
    plan = campaign(spark, journey_entries=[])
    steps = [r.step_sequence for r in plan.funnel_by_stage().collect()]
    assert 5 not in steps
    assert plan.reconciliation.count() == 6


def test_second_active_list_row_passes_and_excludes(spark):
    plan = campaign(spark, list_memberships=LISTS + [{"subscriber_key": "H08", "list_status": "Active"}])
    at5 = plan.checkpoint_rows_at(5).where(F.col("subscriber_key") == "H08").collect()
    assert sorted(r.event_status for r in at5) == ["EXCLUDED", "PASSED"]
    assert plan.checkpoint_rows_at(5).count() == 7


def test_repeated_key_multiplies_and_newest_line_dedupes(spark):
    doubled = ROSTER + [ROSTER[0]]
    plan = campaign(spark, hcp_roster=doubled)
    per_cp = {r.checkpoint_key: r.n for r in plan.checkpoint_rows().where(F.col("subscriber_key") == "H01")
              .groupBy("checkpoint_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_cp[1] == 2 and per_cp[3] == 4 and per_cp[4] == 8
    grain = {(r.subscriber_key, r.checkpoint_key) for r in
             __import__("funnelstar.operators.funnel", fromlist=["x"]).grain_violations(plan.weighted).collect()}
    assert ("H01", 1) in grain
    deduped = FunnelPlan(spark, plan.feeds, newest_subscriber_lines=True)
    assert deduped.fact_checkpoint().count() == 62


def test_late_bounce_turns_reached_into_failed(spark):
    plan = campaign(spark, bounce_log=BOUNCES + [{"subscriber_key": "H01", "event_date": "2026-07-03 00:00:00"}])
    h01 = plan.checkpoint_rows_at(8).where(F.col("subscriber_key") == "H01").collect()
    assert [r.event_status for r in h01] == ["FAILED"]


def test_bad_timestamp_rejects_the_whole_file(spark):
    from funnelstar.sources import bronze
    sends = SENDS + [{"subscriber_key": "H01", "event_date": "#VALUE!", "source_file": "bad.csv"},
                     {"subscriber_key": "H02", "event_date": "2026-07-01 09:00:00", "source_file": "bad.csv"}]
    feeds = feed_set(spark, send_log=sends, hcp_roster=ROSTER)
    audit = {r.source_file: (r.rows_loaded, r.load_status) for r in bronze.load_audit(feeds).collect()
             if r.target_table == "raw_sent"}
    assert audit == {"send_log_20260702_000.csv": (5, "SUCCESS"), "bad.csv": (0, "SKIPPED")}
    assert feeds.accepted("send_log").count() == 5
    rejected = bronze.rejected_files(feeds).collect()
    assert [(r.source_file, r.total_lines, r.bad_lines) for r in rejected] == [("bad.csv", 2, 1)]


def test_unknown_literal_key_matches_the_unknown_member(spark):
    plan = campaign(spark, hcp_roster=ROSTER + [roster_line("UNKNOWN", "Oncology", "Tier1", "Opted-Out", "N")])
    dim = plan.dim_subscriber
    fact = plan.fact_checkpoint()
    unknown_rows = fact.join(dim.where(F.col("subscriber_key") == "UNKNOWN"), "subscriber_sk").groupBy(
        "subscriber_sk").count().collect()
    # The 'UNKNOWN' roster row pairs with the unknown member (-1) and with its own numbered row.
    assert {r.subscriber_sk for r in unknown_rows} >= {-1}
    counts = {r.checkpoint_key: (r.fact_rows, r.unknown_subscriber_rows)
              for r in reports.unresolved_members(plan.stars).collect()}
    brute = {r.checkpoint_key: (r.n, r.u) for r in fact.groupBy("checkpoint_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("subscriber_sk") == -1).alias("u")).collect()}
    assert counts == brute


def test_freshness_counts_hour_boundaries(spark):
    audit = spark.createDataFrame(
        [("f.csv", "raw_sent", 1, "SUCCESS", dt.datetime(2027, 1, 6, 6, 59))], health.AUDIT_SCHEMA)
    rows = {r.target_table: r for r in health.load_freshness(audit, dt.datetime(2027, 1, 7, 7, 1)).collect()}
    assert rows["raw_sent"].hours_since_load == 25 and rows["raw_sent"].freshness_status == "BREACH"
    assert rows["raw_bounce"].last_loaded is None and rows["raw_bounce"].freshness_status == "BREACH"
    assert len(rows) == 10
