from funnelstar.llm.license_scan import licenses
from funnelstar.llm.license_texts import PASSAGES


def test_phrases_and_changed_passages(spark, odd_docs, no_docs):
    mit = next(text for label, text in PASSAGES if label == "mit")
    changed = "intro words " + mit.replace("without restriction", "with no restriction at all")
    docs = [
        (1, "Released under the MIT License. Yes, under the mit license!"), (2, "Apache License, Version 2.0; CC BY-NC 4.0"),
        (3, changed), (4, "under the old MIT license"), (5, "GNU General Public License, version 3."), (6, None),
    ]
    rows = {r.id: r for r in licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (rows[1].n_named, rows[1].first_word, rows[1].last_word, rows[1]["labels"]) == (2, 1, 6, ["mit"])
    assert (rows[2].n_named, rows[2].named) == (2, ["apache-2", "cc-by-nc"])
    assert (rows[3].n_named, rows[3]["labels"]) == (0, ["mit"]) and 0.8 <= rows[3].score < 1
    assert (rows[4].n_named, rows[4]["labels"], rows[5]["labels"]) == (0, [], ["gpl-3"])
    assert (rows[6].n_words, rows[6].n_named, rows[6].first_word, rows[6].score) == (0, 0, None, 0.0)
    assert licenses(odd_docs).where("n_named > 0").count() == 0 and licenses(no_docs).count() == 0


def test_edited_licences(spark):
    """A notice that lost words here and there is still found; another version's short name is not."""
    mit = next(text for label, text in PASSAGES if label == "mit").split()
    docs = [
        (1, " ".join(w for i, w in enumerate(mit) if i % 12 != 5)), (2, " ".join(mit[: len(mit) // 2])),
        (3, "GNU General Public License, version 4"), (4, "licensed under CC BY-ND"),
        (5, " filler words between ".join(" ".join(mit[i : i + 4]) for i in range(0, len(mit), 4))),
    ]
    rows = {r.id: r for r in licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: r["labels"] for i, r in rows.items()} == {1: ["mit"], 2: [], 3: [], 4: [], 5: []}
    assert rows[1].score == rows[1].n_words / 67  # the whole passage has 67 words
