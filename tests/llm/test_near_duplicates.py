import random

import pytest
from funnelstar.llm.near_duplicates import near_duplicates

from tests.llm.conftest import WORDS


def groups(texts, percent):
    """Components of texts whose sets of word 5-grams are at least so similar, by comparing all pairs."""
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: grams(t) for i, t in texts}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[b] = component[a]
                    changed = True
    return component


@pytest.mark.parametrize("wanted", [{}, {"percent": 80}])
def test_groups_equal_those_of_all_pairs(spark, wanted):
    random.seed(5)
    docs = []
    for _ in range(6):
        base = [random.choice(WORDS) + str(random.randint(0, 50)) for _ in range(random.choice([40, 150]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 1, 2, 4, 8])):
                copy[random.randrange(len(copy))] = "edit" + str(random.randint(0, 9))
            docs.append((len(docs), " ".join(copy)))
    docs += [(900, None), (901, ""), (902, "One two"), (903, "one  TWO"), (904, "two one")]
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), **wanted).collect()
    assert {r.id: r.component_id for r in rows} == groups(docs, wanted.get("percent", 85))
    assert all(r.kept == (r.id == r.component_id) for r in rows)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.component_id for r in rows if r.id == 6} == {1}
    assert all(r.kept and r.component_id is None for r in rows if r.id is None)
    assert near_duplicates(no_docs).count() == 0
