"""The committed table store: whole-table rewrites of appended tables and the monthly retention pass."""

from pyspark.sql import functions as F

from compare import data_dir
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore
from funnelstar.sources.feeds import FEEDS, FeedSet


def test_rewrite_supersedes_only_the_versions_it_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("bronze", "b1", {"t": spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")})
    store.append("bronze", "b2", {"t": spark.createDataFrame([(3, "c")], "id int, v string"),
                                  "other": spark.createDataFrame([(9,)], "id int")})

    def change(current):
        # Another load commits a batch while the rewrite runs; it must stay visible.
        store.append("bronze", "b3", {"t": spark.createDataFrame([(4, "d")], "id int, v string")})
        return current.withColumn("v", F.upper("v"))

    after = store.rewrite("bronze", "t", change)
    assert sorted(tuple(r) for r in after.collect()) == [(1, "A"), (2, "B"), (3, "C"), (4, "d")]
    # Other tables written in a superseded batch are untouched.
    assert [tuple(r) for r in store.read_appended("bronze", "other").collect()] == [(9,)]
    # A replayed batch key is still refused after a rewrite.
    assert not store.append("bronze", "b1", {"t": spark.createDataFrame([(1, "a")], "id int, v string")})
    again = store.rewrite("bronze", "t", lambda current: current.withColumn("v", F.lower("v")))
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_retention_pass_rewrites_the_stored_roster_for_later_refreshes(spark, scratch):
    base = data_dir("odd")
    store = TableStore(spark, scratch)
    feeds = FeedSet.from_dir(spark, base)
    jobs.load_bronze(store, feeds)
    before = store.read_appended("bronze", FEEDS["hcp_roster"].raw_table).collect()

    accounts = feeds.lines("email_accounts").collect()
    unsubscribed = {a.subscriber_key for a in accounts
                    if a.subscriber_key is not None and a.subscriber_status == "Unsubscribed"}
    want = sorted((r.subscriber_key or "", "ANONYMIZED" if r.subscriber_key in unsubscribed else (r.npi or ""),
                   r.first_name or "") for r in before)
    assert unsubscribed and any(r.subscriber_key in unsubscribed for r in before)

    def stored(rows):
        return sorted((r.subscriber_key or "", r.npi or "", r.first_name or "") for r in rows)

    first = jobs.anonymize_bronze_roster(store).collect()
    assert stored(first) == want
    assert stored(jobs.anonymize_bronze_roster(store).collect()) == want

    jobs.refresh_silver(store)
    silver = store.read("silver", "subscriber")
    leaked = silver.where(F.col("subscriber_key").isin(*unsubscribed) & (F.col("npi") != "ANONYMIZED"))
    assert leaked.count() == 0
