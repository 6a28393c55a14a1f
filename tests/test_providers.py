"""Providers under several keys."""

import random
import re

from compare import data_dir
from feeds_builder import feed_set
from funnelstar import queries
from funnelstar.operators.providers import connected, duplicate_providers
from funnelstar.sources.feeds import FeedSet


def grouped(pairs):
    """Brute-force groups: relabel until nothing changes."""
    group = {x: x for pair in pairs for x in pair}
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            low = min(group[a], group[b])
            moved |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_equals_relabelling(spark):
    random.seed(4)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    pairs = chain + [(f"n{random.randrange(80)}", f"n{random.randrange(80)}") for _ in range(50)] + [("hub", f"h{i}") for i in range(40)]
    random.shuffle(pairs)
    found = {r.node: r.group for r in connected(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert found == grouped(pairs)
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_keys_chain_over_spelling_and_npi(spark):
    roster = [("H1", "1000000001"), (" h1", None), ("H2", " 100-0000001 "), ("h2 ", "1000000002"), ("H3", "12345"), ("H4", "12345"),
              ("H5", "1000000005"), ("H5", "1000000005"), (None, "1000000001"), ("H6", "1000000006\n"), ("H7", "1000000006")]
    feeds = feed_set(spark, hcp_roster=[{"subscriber_key": k, "npi": n} for k, n in roster],
                     unsub_log=[{"subscriber_key": k} for k in ("H2", "H2", "H5", None)])
    found = duplicate_providers(feeds.lines("hcp_roster"), feeds.accepted("unsub_log")).collect()
    assert sorted(map(tuple, found)) == [(" h1", " h1", False, True), (" h1", "H1", False, True), (" h1", "H2", True, False), (" h1", "h2 ", False, True)]


def test_duplicate_providers_equal_brute_force(spark):
    base = data_dir("odd")
    feeds, pairs = FeedSet.from_dir(spark, base), []
    for line in feeds.lines("hcp_roster").where("subscriber_key is not null").collect():
        key, npi = line.subscriber_key, (line.npi or "").strip(" ").replace("-", "")
        pairs.append((key, "￿key" + key.strip(" ").upper()))
        if re.fullmatch("[0-9]{10}", npi):
            pairs.append((key, "￿npi" + npi))
    left = {r.subscriber_key for r in feeds.accepted("unsub_log").collect()}
    members = {}
    for key, low in grouped(pairs).items():
        if not key.startswith("￿"):
            members.setdefault(low, set()).add(key)
    want = {(low, key, key in left, bool((keys - {key}) & left)) for low, keys in members.items() if len(keys) > 1 for key in keys}
    found = queries.duplicate_providers(spark, base).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want
