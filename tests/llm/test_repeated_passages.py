import random
import re
from collections import Counter

import pytest

from funnelstar.llm import repeated_passages
from funnelstar.llm.repeated_passages import WINDOW, remove_repeats

from tests.llm.conftest import prose


def expected(docs):
    """Counts every window of every document."""
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in docs}
    counts = Counter(tuple(w[i : i + WINDOW]) for w in words.values() for i in range(len(w) - WINDOW + 1))
    rows = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - WINDOW + 1) if counts[tuple(w[i : i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        rows[key] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return rows


def made_up_docs():
    """Unique words with passages of many lengths pasted in, some edited, some overlapping themselves."""
    rng = random.Random(5)
    passages = [[f"p{k}x{i}" for i in range(n)] for k, n in enumerate([34, 35, 36, 50, 90, 200])]
    docs = []
    for key in range(60):
        words = [f"u{key}y{i}" for i in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            start = rng.randrange(max(1, len(passage) - 33))
            passage = passage[start:]
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edited"
            words += passage + [f"v{key}"] * rng.randrange(2)
        docs.append((key, " \n".join(words)))
    return docs + [(100, "so " * 80), (101, "ab ba " * 40), (102, "über\tden " + "Fluss " * 36), (103, None), (104, ""), (105, " \n")]


@pytest.mark.parametrize("group,batch", [(50_000, 20_000), (3, 20_000), (50_000, 7)])
def test_equals_counting_all_windows(spark, monkeypatch, group, batch):
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(repeated_passages, "BATCH_SUFFIXES", batch)
    docs = made_up_docs()
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected(docs)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = [(r.id, r.n_words, r.n_removed) for r in remove_repeats(odd_docs).collect()]
    assert rows.count((6, 80, 80)) == 2 and (1, 80, 80) in rows and (2, 0, 0) in rows and (9, 1, 0) in rows
    assert len(rows) == 10 and remove_repeats(no_docs).count() == 0
