"""The star that keeps history, and recalled files."""

import os
from collections import Counter

from compare import data_dir, rows
from funnelstar import queries
from funnelstar.operators import conform
from funnelstar.plans import history, jobs, recall
from funnelstar.plans.store import TableStore
from funnelstar.sources.feeds import FEEDS, FeedSet
from pyspark.sql import functions as F


def landed_by(feeds, time):
    return feeds.map(lambda name, lines: lines.where(F.col("load_ts") <= F.lit(time)))


def test_versions_keep_their_keys_as_files_arrive(spark, scratch):
    feeds, store = FeedSet.from_dir(spark, data_dir("odd")), TableStore(spark, os.path.join(scratch, "store"))
    times = sorted(r.load_ts for r in feeds.lines("hcp_roster").select("load_ts").distinct().collect())
    middle = times[len(times) // 2 - 1]
    seen = {}
    for part in (landed_by(feeds, middle), feeds):
        for feed in ("hcp_roster", "send_log", "bounce_log", "unsub_log", "open_log", "click_log"):
            jobs.load_feed(store, part, feed)
        fact = history.publish_historical_star(store)
        versions = store.read(history.LAYER, history.VERSIONS).collect()
        keys = {(v.subscriber_key, v.valid_from): v.subscriber_sk for v in versions if v.subscriber_sk != -1}
        assert len(set(keys.values())) == len(keys) == len(versions) - 1 and min(keys.values()) > 0
        assert seen.items() <= keys.items() and len(keys) > len(seen)
        seen = keys

    by_key = {}
    for v in versions:
        by_key.setdefault(v.subscriber_key, []).append(v)
    want = Counter()
    for e in conform.outreach_events(feeds).collect():
        known = [v for v in by_key.get(e.subscriber_key, ()) if v.valid_from and e.event_timestamp and v.valid_from <= e.event_timestamp]
        v = max(known, key=lambda v: v.valid_from) if known and e.subscriber_key is not None else None
        described = (v.valid_from, v.specialty, v.hcp_tier) if v else (None, None, None)
        want[(v.subscriber_sk if v else -1, e.subscriber_key, e.event_type, e.event_timestamp, *described)] += 1
    assert rows(fact) == want and len({r[0] for r in want}) > 2


def test_recalled_files_leave_no_trace(spark, scratch):
    base = data_dir("odd")
    feeds, store = FeedSet.from_dir(spark, base), TableStore(spark, os.path.join(scratch, "store"))
    files = [feeds.lines(feed).agg(F.min("source_file")).first()[0] for feed in ("hcp_roster", "bounce_log")]
    files += [r.source_file for r in queries.redelivered_files(spark, base).collect()] + ["never-delivered.csv"]
    names = spark.createDataFrame([(f,) for f in files], "source_file string")
    jobs.load_bronze(store, feeds)
    jobs.refresh_silver(store)
    jobs.refresh_gold(store)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in recall.recall_files(store, feeds, names).collect()}

    clean, without = TableStore(spark, os.path.join(scratch, "clean")), feeds.map(lambda name, lines: lines.where(~F.col("source_file").isin(files)))
    jobs.load_bronze(clean, without)
    for name in FEEDS:
        assert rows(jobs.raw(store, name)) == rows(jobs.raw(clean, name)), name
    jobs.refresh_silver(clean)
    jobs.refresh_gold(clean)
    assert {name: after for name, (_, after) in counts.items()} == recall.row_counts(clean)
    assert counts["raw_bounce"][1] < counts["raw_bounce"][0] and len(counts) == 18
    for name in recall.STAR_TABLES:
        assert rows(store.read(jobs.GOLD, name)) == rows(clean.read(jobs.GOLD, name))

    jobs.load_bronze(store, feeds)
    recall.recall_raw(store, feeds, names)
    assert {FEEDS[name].raw_table: jobs.raw(store, name).count() for name in FEEDS}.items() <= recall.row_counts(clean).items()
