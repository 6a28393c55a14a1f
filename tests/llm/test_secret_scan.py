import pytest
from funnelstar.llm.secret_examples import labelled_findings
from funnelstar.llm.secret_scan import findings, judged, mask_secrets, train
from funnelstar.llm.words import identified
from pyspark.sql import functions as F

#: Made up for the tests; no real credential.
TOKEN = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


@pytest.fixture(scope="module")
def model(spark):
    return train(labelled_findings(spark, 3000))


def test_held_out_accuracy(spark, model):
    held_out = labelled_findings(spark, 6000).withColumn("truth", F.col("secret")).subtract(
        labelled_findings(spark, 3000).withColumn("truth", F.col("secret"))
    )
    rows = judged(held_out, model).toPandas()
    assert len(rows) > 1000 and (rows.secret == rows.truth).mean() > 0.97


def test_names_belong_to_the_context(spark, model):
    # Made-up values.
    texts = {f"commit={TOKEN}": f"commit={TOKEN}", f"git commit {TOKEN}": f"git commit {TOKEN}", f"export GITHUB_TOKEN={TOKEN}": "export GITHUB_TOKEN=[SECRET]",
             "password = hunter22": "password = [SECRET]", 'set "password": "hunter22", then': 'set "password": "[SECRET]", then',
             "the password: required": "the password: required", "Token: optional": "Token: optional"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in mask_secrets(docs, model).orderBy("doc_id").collect()] == list(texts.values())


def test_secrets_are_masked_and_look_alikes_stay(spark, model, odd_docs, no_docs):
    docs = [(1, f'call token = "{TOKEN}" twice {TOKEN}.'), (2, f"merged in commit {TOKEN} today"), (3, "see file src/main/config/index12"), (4, None)]
    masked = {r.doc_id: r.text for r in mask_secrets(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert masked == {1: 'call token = "[SECRET]" twice [SECRET].', 2: docs[1][1], 3: docs[2][1], 4: None}
    assert findings(identified(no_docs, "doc_id")).count() == 0
    assert mask_secrets(odd_docs, model).exceptAll(odd_docs).count() == 0 and mask_secrets(odd_docs, model).count() == odd_docs.count()
