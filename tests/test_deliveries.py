"""Redelivered files, orphan keys, and loading landed CSV files."""

import csv
import datetime as dt
import os
from collections import Counter

from compare import data_dir, rows
from feeds_builder import counting_reads, feed_set
from funnelstar import queries
from funnelstar.operators import deliveries
from funnelstar.operators.funnel import FunnelInputs
from funnelstar.plans import jobs
from funnelstar.plans.store import TableStore
from funnelstar.sources.feeds import FEEDS, FeedSet, landed_files


def test_redelivered_files_equal_comparing_all_lines(spark):
    feeds = FeedSet.from_dir(spark, data_dir("odd"))
    want = set()
    for feed in FEEDS.values():
        files = {}
        for line in feeds.lines(feed.name).collect():
            files.setdefault(line.source_file, []).append(line)
        first = {}
        for name, lines in sorted(files.items(), key=lambda f: (min(x.load_ts for x in f[1]), f[0].encode())):
            contents = frozenset(Counter(tuple(x)[: len(feed.fields)] for x in lines).items())
            earlier = first.setdefault(contents, name)
            if earlier != name:
                want.add((name, feed.raw_table, earlier, len(lines), min(x.load_ts for x in lines)))
    assert rows(deliveries.redelivered_files(feeds)) == Counter(want)


def test_nulls_and_doubled_lines_tell_files_apart(spark):
    lines = [{"subscriber_key": "a", "list_id": None, "list_status": "b"}, {"subscriber_key": "a", "list_id": "b", "list_status": None},
             {"subscriber_key": "a", "list_id": "b", "list_status": None}]
    files = [{**line, "source_file": f"f{i}"} for i, line in enumerate(lines)] + [{**lines[1], "source_file": "f3"}] * 2
    found = deliveries.redelivered_files(feed_set(spark, list_memberships=files)).collect()
    assert [(r.source_file, r.first_file) for r in found] == [("f2", "f1")]


def test_lines_are_read_once_to_compare_files(spark):
    feeds = feed_set(spark, list_memberships=[{"subscriber_key": key, "source_file": name} for name in ("f1", "f2") for key in "abc"])
    lines, reads = counting_reads(feeds.lines("list_memberships"))
    found = deliveries.redelivered_files(feeds.replace(list_memberships=lines)).select("source_file").collect()
    assert [r.source_file for r in found] == ["f2"] and reads.value == 6


def test_orphan_keys(spark):
    feeds = feed_set(spark, hcp_roster=[{"subscriber_key": k} for k in ("H1", "H1", "h2", "H2 ", "H 3", None)],
                     send_log=[{"subscriber_key": k, "event_date": "2026-07-01 10:00:00"} for k in (" h1", " h1", "H1", "H2", "H3", None)],
                     bounce_log=[{"subscriber_key": "H2", "event_date": "2026-07-01 11:00:00"}],
                     open_log=[{"subscriber_key": " h1", "event_date": "2026-07-01 12:00:00"}])
    found = {tuple(r) for r in deliveries.orphan_key_matches(FunnelInputs.from_feeds(feeds)).collect()}
    assert found == {(" h1", 4, 1, "H1"), ("H2", 2, 2, None), ("H3", 2, 0, None)}


def test_unexplained_rows_of_providers_add_up(spark):
    base = data_dir("odd")
    found = queries.unexplained_loss_by_provider(spark, base).collect()
    sums = Counter()
    for r in found:
        sums[r.from_checkpoint_key] += r.unexplained_rows
        assert r.cause == ("VANISHED" if r.output_rows == 0 else "APPEARED" if r.input_rows == r.lost_rows else "REPEATED")
    assert len({(r.from_checkpoint_key, r.subscriber_key) for r in found}) == len(found) > 0
    for r in queries.funnel_reconciliation(spark, base).collect():
        assert sums[r.from_checkpoint_key] == r.unexplained_difference


def land(folder, feed, name, lines):
    os.makedirs(os.path.join(folder, feed), exist_ok=True)
    with open(os.path.join(folder, feed, name), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(FEEDS[feed].fields)
        writer.writerows(lines)


def test_landed_files_load_once(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    statement = 'SELECT "a", b\nFROM t -- it\'s,\n\nWHERE c = ""'
    run = ["A", "DE_Entry", "SQL", None, statement, "RUN-1", "5", "4", "", "2026-07-01 07:00:00"]
    land(landing, "automation_runs", "runs.csv", [run, run[:7] + ["12"] + run[8:]])
    land(landing, "automation_runs", "bad.csv", [run[:6] + ["12,345"] + run[7:]])
    land(landing, "send_log", "sends.csv", [["1", "L", "B", "9", " H1 ", "07/01/2026 01:00:00 PM"], ["2", "L"], ["3", "", "", "", "H,2", "2026-07-01 10:00:00", "surplus"]])
    land(landing, "unsub_log", "none.csv", [])
    breaks = {r.source_file: r.multi_line for r in landed_files(spark, f"{landing}/automation_runs").collect()}
    assert breaks == {"runs.csv": True, "bad.csv": True}
    assert not landed_files(spark, f"{landing}/send_log").first().multi_line

    stamp = dt.datetime(2026, 7, 2, 6)
    want = {("runs.csv", "raw_automation_activity_log", 2, 16, "SUCCESS", stamp), ("bad.csv", "raw_automation_activity_log", 0, 0, "SKIPPED", stamp),
            ("sends.csv", "raw_sent", 3, 11, "SUCCESS", stamp), ("none.csv", "raw_unsubscribe", 0, 0, "SUCCESS", stamp)}
    assert set(rows(jobs.load_landed(store, landing, stamp))) == want
    assert {r.sql_text for r in jobs.raw(store, "automation_runs").collect()} == {statement}
    sends = {r.job_id: (r.subscriber_key, r.event_date) for r in jobs.raw(store, "send_log").collect()}
    assert sends == {"1": (" H1 ", dt.datetime(2026, 7, 1, 13)), "2": (None, None), "3": ("H,2", dt.datetime(2026, 7, 1, 10))}

    land(landing, "send_log", "more.csv", [["4", "", "", "", "H1", ""]])
    again = rows(jobs.load_landed(store, landing, stamp))
    assert set(again) == want | {("more.csv", "raw_sent", 1, 2, "SUCCESS", stamp)} and max(again.values()) == 1
    assert jobs.raw(store, "send_log").count() == 4
