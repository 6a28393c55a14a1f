import os

import corpus_pipeline
import pytest

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages_keep_clean_documents(spark, folder):
    sf_dir = f"{DATA}/{folder}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = corpus_pipeline.run(spark, sf_dir)
    assert coded.where("not exact").count() == 0
    assert 0.6 * docs.count() < coded.count() < docs.count()


def test_one_of_two_loose_copies_stays(spark):
    words = [f"word{i}" for i in range(100)]
    # Each changed word changes five of 96 grams: two leave 86 of 106 in common, three 81 of 111.
    texts = [" ".join("edit" if i in edits else word for i, word in enumerate(words)) for edits in ((), (30, 60), (20, 45, 75))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, docs, DATA).collect()} == {0, 2}


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        table = docs.selectExpr("doc_id", "text", "word as lang", "word as source", "cast(null as long) as n_chars", "score", "version")
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, f"{DATA}/sf0.001")
        assert (table.count() == 0) == (docs is no_docs)
