from funnelstar.llm.decontamination import contamination

from tests.llm.conftest import prose


def test_shared_windows_are_found_and_shorter_overlaps_are_not(spark):
    item = prose(30, 40).split()
    docs = [
        (1, f"{prose(15, 3)} {' '.join(item[4:14])} {prose(9, 71)}"),
        (2, f"{prose(15, 3)} {' '.join(item[4:13])} {prose(9, 71)}"),
        (3, " ".join(item[:12]).upper().replace(" ", ", ")),
        (4, "see the Red Fox here, the red fox"),
        (5, None),
    ]
    items = [(10, " ".join(item)), (11, "the red fox"), (12, None), (13, ""), (14, "Red fox")]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert rows == {1: (34, 10, ["10"]), 2: (33, 0, []), 3: (12, 12, ["10"]), 4: (8, 6, ["11", "14"]), 5: (0, 0, [])}


def test_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text").where("doc_id = 1")
    rows = {r.id: r.n_hit for r in contamination(odd_docs, items).collect()}
    assert rows[1] == rows[6] == 80 and rows[2] == rows[3] == rows[4] == rows[9] == 0 and None in rows
    assert contamination(no_docs, items).count() == 0
    assert contamination(odd_docs, items.where("false")).where("n_hit > 0").count() == 0
