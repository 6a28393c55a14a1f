"""Training corpus from raw documents: five stages, each written and read again.

Toxic documents go, one document of each group of near-duplicates stays, documents
with benchmark passages go, credentials are masked, and what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.byte_pair_codec import round_trip
from funnelstar.llm.decontamination import shared_windows
from funnelstar.llm.near_duplicates import near_duplicates
from funnelstar.llm.saved import saved, without
from funnelstar.llm.secret_examples import labelled_findings
from funnelstar.llm.secret_scan import mask_secrets, train
from funnelstar.llm.toxicity import add_severity, fit_labels


#: Rows handed to Python at a time. Documents are long, and Spark's usual 10,000 would take much memory.
BATCH_ROWS = "200"
#: Of documents that share this part of their word 5-grams or more, in percent, the corpus needs only one.
REDUNDANT_PERCENT = 80
#: States the encoder keeps. Its Python processes serve the other stages too, so it takes a third of its usual memory.
ENCODER_STATES = 60_000


def long_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the labelled ones among them, calls clean."""
    long_rows(spark)
    model = fit_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return add_severity(docs, model).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all that have none."""
    long_rows(spark)
    return without(docs, near_duplicates(docs, percent=REDUNDANT_PERCENT).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    long_rows(spark)
    return without(docs, shared_windows(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in the text replaced and the length brought up to date."""
    masked = mask_secrets(docs, train(labelled_findings(spark)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    long_rows(spark)
    coded = round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), kept=ENCODER_STATES)
    return coded.select(
        "doc_id", "lang", "source", F.col("coded.ids").alias("ids"), F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir` and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
