import math
import re
from collections import Counter

import pytest

from funnelstar.llm import lexical_search
from funnelstar.llm.lexical_search import search

from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top=10):
    """Scores every document for every item."""
    bags = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, n_words = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    rows = set()
    for item, text in items:
        scores = []
        for key, bag in bags:
            size = 10 + 90 * sum(bag.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 8 * size))
                        for t in set(terms(text)) if bag[t])
            if score > 0:
                scores.append((-score, key))
        rows |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize("entries", [1_000_000, 300])
def test_rankings_equal_scoring_all_documents(spark, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", entries)
    docs = [(i, prose(5 + i * 7 % 60, i * 13 % 71) + (" É Mango-Mango" if i % 9 == 0 else "")) for i in range(150)]
    docs += [(500 + i, docs[3][1]) for i in range(12)] + [(700, None), (701, ""), (702, "?!")]
    items = [(1, prose(12, 5)), (2, "mango É é"), (3, docs[3][1].upper()), (4, None), (5, "unheard"), (6, "amber0 amber0 birch1")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(docs, items)


def test_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text", "word as item", "version")
    found = search(odd_docs, items).collect()
    assert [(r.rank, r.id) for r in found if r.item == 1][:3] == [(1, 1), (2, 6), (3, 6)]
    assert {r.item for r in found} >= {1, 5, 6, 8, 9, None} and not {r.item for r in found} & {2, 3, 4}
    assert search(no_docs, items).count() == 0 and search(odd_docs, items.where("false")).count() == 0
