"""Streams over a few landed files, stopped and resumed, against what the feeds hold."""

import datetime as dt
import os

import pytest

from compare import rows
from feeds_builder import  feed_set
from funnelstar.operators import conform, governance
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore
from test_deliveries import land

SENDS = [[("1", "H1"), ("1", "H2"), ("1", None)], [("2", "H1"), ("2", "H3")], [("3", "H2"), ("3", "H2")]]
BOUNCES = [["H3"], ["h2", None], ["H2"]]
TIME = "2026-07-01 10:00:00"


@pytest.fixture()
def folders(scratch):
    """A landing folder with three files of sends and bounces, one of each with a made-up bad time, and lists."""
    landing = os.path.join(scratch, "landing")
    for i, (sent, bounced) in enumerate(zip(SENDS, BOUNCES)):
        land(landing, "send_log", f"s{i}.csv", [[job, "", "", "", key, TIME] for job, key in sent])
        land(landing, "bounce_log", f"b{i}.csv", [["1", key, TIME, "Hard bounce", "", "", ""] for key in bounced])
        for feed in ("send_log", "bounce_log"):
            os.utime(os.path.join(landing, feed, f"{feed[0]}{i}.csv"), (i, i))
    land(landing, "bounce_log", "bad.csv", [["1", "H1", "N/A", "", "", "", ""]])
    land(landing, "list_memberships", "l.csv", [["H1", "L1", "Held", ""], ["H2", "L1", "", ""]])
    for feed in ("automation_runs", "journey_entries", "unsub_log", "open_log", "click_log", "hcp_roster", "email_accounts"):
        land(landing, feed, "none.csv", [])
    return landing, scratch


def test_governed_extracts(spark, scratch):
    feeds = feed_set(spark, hcp_roster=[{"subscriber_key": "H1", "npi": "1234567890", "business_unit_id": "BU_PHARMA"}, {"subscriber_key": "H2"}],
                     email_accounts=[{"subscriber_key": "H1", "email_address": "jo@mail.example"}, {"subscriber_key": "H2", "email_address": "none"}])
    subscriber = conform.conform_subscriber(feeds.lines("hcp_roster"), feeds.lines("email_accounts"))
    dim = subscriber.select("subscriber_key", "npi")
    for role, visible, masked in (("DATA_ANALYST", 0, 1), ("BRAND_OPS_ADMIN", 1, 0), ("ACCOUNTADMIN", 2, 0)):
        store = TableStore(spark, scratch)
        tables = governance.governed_tables(feeds.raw("hcp_roster"), feeds.raw("email_accounts"), subscriber, dim, role)
        counts = rows(jobs.publish_extracts(store, tables, role))
        assert set(counts) == {("raw_hcp_subscriber", 2, masked), ("raw_subscribers", 2, masked), ("subscriber", visible, 0), ("dim_subscriber", 2, masked)}
        written = store.read(f"extracts_{role}", "subscriber")
        assert written.schema["npi"].metadata == {"classification": "PII"} and "_stored" not in written.columns
