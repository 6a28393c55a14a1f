import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch marsh north ocean perch quill ridge slate tidal".split()


def prose(n, start=0):
    """n made-up words that do not repeat in short runs."""
    return " ".join(WORDS[(i * i + 3 * i // 7 + start) % len(WORDS)] + str((i + start) % 97) for i in range(n))


@pytest.fixture()
def odd_docs(spark):
    """Rows that every operator must take: nulls, blanks, a very long text, repeats and columns with clashing names."""
    rows = [
        (1, prose(80), "a"), (2, None, None), (3, "", "b"), (4, " \n\t ", "b"), (5, prose(60_000, 5), "c"),
        (6, prose(80), "a"), (6, prose(80), "a"), (None, prose(30, 9), "d"), (8, "é" * 5000, "e"), (9, "one", "f"),
    ]
    return spark.createDataFrame([(*r, 0.5, 7) for r in rows], "doc_id long, text string, word string, score double, version int")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
