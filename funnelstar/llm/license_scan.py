"""Licence wording in documents, found by diagonal voting.

Every run of three words of a document is joined to the places where a template
has the same run. A copy of the template shows as many such hits with the same
offset between document and template, its diagonal. Inserted or missing words
move a copy to a neighbouring diagonal, so near ones are merged. A merged group is
then judged word by word: enough of the template's words must stand in matching
runs, within a span of about the template's length. One changed word thus costs one
word, not the three runs it breaks. Short wordings must match whole, as a single
word tells their licences apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelstar.llm.license_texts import NAMING_PHRASES, PASSAGES
from funnelstar.llm.saved import saved
from funnelstar.llm.words import ALPHANUMERIC, blocks, count_words, find_words, identified, join_found, list_of, windows

GRAM = 3
#: Diagonals of one copy may differ by a tenth of the template's words, but by no more than this.
MOST_SLIP = 8
LEAST_COVER = 0.8
#: Templates of fewer words must match whole.
SHORT_WORDS = 10
MOST_STRETCH = 1.25


def gram_lists(texts: DataFrame) -> DataFrame:
    """Columns id, version and grams: the hashes of all word 3-grams in order."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lists = list_of(*windows(find_words(block.column("text"), ALPHANUMERIC), GRAM))
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("version"), lists], ["id", "version", "grams"])

    return texts.mapInArrow(grams, "id long, version long, grams array<long>")


def template_grams(spark: SparkSession, phrases: dict[str, str], passages: list[tuple[str, str]]) -> DataFrame:
    """One row per template and gram: template, label, naming, size (its grams), place, gram."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *((t, k) for k, t in passages)])]
    templates = spark.createDataFrame(rows, "template long, text string, label string, naming boolean")
    grams = gram_lists(identified(templates, "template")).withColumnRenamed("id", "template")
    return templates.join(grams, "template").select(
        "template", "label", "naming", F.size("grams").alias("size"), F.posexplode("grams").alias("place", "gram")
    )


def diagonals(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Votes: for each text, template and diagonal the template places that match."""
    grams = gram_lists(texts).select("id", "version", F.posexplode("grams").alias("at", "gram"))
    return (
        grams.join(F.broadcast(templates), "gram")
        .groupBy("id", "version", "template", "label", "naming", "size", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )


def copies(votes: DataFrame) -> DataFrame:
    """Copies of templates: neighbouring diagonals merged, with the share of the template's words found in them."""
    along = Window.partitionBy("id", "version", "template").orderBy("diagonal")
    words = F.col("size") + GRAM - 1
    slip = F.least(F.floor(words / 10), F.lit(MOST_SLIP))
    matched = F.flatten(F.transform(F.flatten(F.collect_set("places")), lambda place: F.sequence(place, place + GRAM - 1)))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slip, F.lit(True))
    return (
        votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
        .groupBy("id", "version", "template", "label", "size", "copy")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("end"),
            F.size(F.array_distinct(matched)).alias("found"),
        )
        .withColumn("cover", F.col("found") / words)
        .withColumn(
            "accepted",
            (F.col("cover") >= F.when(words < SHORT_WORDS, 1.0).otherwise(LEAST_COVER))
            & (F.col("end") - F.col("start") <= MOST_STRETCH * words),
        )
    )


def licenses(docs: DataFrame, key: str = "doc_id", phrases: dict = NAMING_PHRASES, passages: list = PASSAGES) -> DataFrame:
    """One row per document with the licence phrases and passages found in it.

    Columns: id, version, n_words, n_named (places of naming phrases),
    first_word and last_word (their smallest and largest first word), named and
    labels (sorted), score (the best share of a template found). Null and empty
    texts have no words and no licence. Rows equal in key and text are one.
    """
    texts = identified(docs, key)
    votes = saved(diagonals(texts, template_grams(docs.sparkSession, phrases, passages)), "licence-votes")
    named = F.col("naming") & (F.size("places") == F.col("size"))
    places = votes.where(named).groupBy("id", "version").agg(
        F.count("*").alias("n_named"), F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"),
        F.collect_set("label").alias("named"),
    )
    spans = copies(votes).groupBy("id", "version").agg(
        F.collect_set(F.when(F.col("accepted"), F.col("label"))).alias("copied"), F.max("cover").alias("score")
    )
    none = F.array().cast("array<string>")
    found = join_found(join_found(count_words(texts, ALPHANUMERIC), spans), places)
    return found.select(
        "id", "version", "n_words",
        F.coalesce("n_named", F.lit(0)).cast("long").alias("n_named"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.array_sort(F.coalesce("named", none)).alias("named"),
        F.array_sort(F.array_union(F.coalesce("named", none), F.coalesce("copied", none))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return licenses(docs).select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
