"""Benchmark passages inside training documents, found by winnowed fingerprints.

A window is ten consecutive words of a benchmark item, or a whole shorter item.
Of the word 5-grams in each stretch as long as a window, both sides keep the one
with the smallest hash. A shared window therefore always has a fingerprint in
common, while only about two in seven 5-grams are joined. Each hit is then
extended to the windows around it, which must agree word for word (by 64-bit
hashes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.words import ALPHANUMERIC, blocks, count_words, find_words, identified, join_found, list_of, runs, windows

WINDOW = 10
GRAM = 5
#: Up to so many fingerprints (about 100 bytes each) the benchmark side is sent to every executor.
BROADCAST_FINGERPRINTS = 500_000

FINGERPRINTS = "id long, version long, n_words long, windows array<long>, marks array<struct<at:int,gram:long>>"


def lowest_grams(grams: np.ndarray, first: np.ndarray, stretch: int) -> np.ndarray:
    """Flat positions of the smallest gram of each stretch, the rightmost one if several are equal."""
    at, _ = runs(first, stretch)
    lowest = at.copy()
    for k in range(1, stretch):
        lowest = np.where(grams[at + k] <= grams[lowest], at + k, lowest)
    return np.unique(lowest)


def fingerprints(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word count, window hashes and kept grams of each text."""
    gram = min(GRAM, window)
    for block in blocks(batches):
        words = find_words(block.column("text"), ALPHANUMERIC)
        hashes, first_window = windows(words, window)
        grams, first_gram = windows(words, gram)
        kept = lowest_grams(grams, first_gram, window - gram + 1)
        texts = np.searchsorted(first_gram, kept, side="right") - 1
        marks = pa.StructArray.from_arrays(
            [pa.array((kept - first_gram[texts]).astype(np.int32)), pa.array(grams[kept].view(np.int64))], ["at", "gram"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id"), block.column("version"), pa.array(np.diff(words.first)),
                list_of(hashes, first_window), list_of(marks, np.searchsorted(kept, first_gram)),
            ],
            ["id", "version", "n_words", "windows", "marks"],
        )


def _marks(texts: DataFrame, window: int) -> DataFrame:
    """One row per kept gram with the windows that hold it; number j starts j words before the gram."""
    reach = window - min(GRAM, window) + 1
    around = F.array(*[F.get("windows", F.col("mark.at") - j) for j in range(reach)])
    return (
        texts.mapInArrow(lambda batches: fingerprints(batches, window), FINGERPRINTS)
        .select("id", "version", "n_words", "windows", F.explode("marks").alias("mark"))
        .select("id", "version", "n_words", "mark.at", "mark.gram", around.alias("around"))
    )


def shared_windows(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """Rows (id, version, item, start, length) for each place where a window of an item occurs in a document.

    A place may be listed more than once. Null and empty texts have no windows.
    Item texts shorter than a window match as a whole; each such length takes
    one more pass over the documents.
    """
    item_texts, doc_texts = identified(items, item_key), identified(docs, doc_key)
    lengths = (
        count_words(item_texts, ALPHANUMERIC).where("n_words > 0")
        .select(F.least("n_words", F.lit(WINDOW)).alias("length")).distinct()
    )
    found = None
    for length in sorted(row.length for row in lengths.collect()) or [WINDOW]:
        marks = _marks(item_texts, length).where(F.least("n_words", F.lit(WINDOW)) == length)
        marks = marks.select(F.col("id").alias("item"), "gram", F.col("around").alias("item_around"))
        if marks.limit(BROADCAST_FINGERPRINTS + 1).count() <= BROADCAST_FINGERPRINTS:
            marks = F.broadcast(marks)
        hits = _marks(doc_texts, length).join(marks, "gram")
        starts = [
            F.when(F.get("around", F.lit(j)) == F.get("item_around", F.lit(j)), F.col("at") - j)
            for j in range(length - min(GRAM, length) + 1)
        ]
        places = hits.select("id", "version", "item", F.explode(F.array(*starts)).alias("start"), F.lit(length).alias("length"))
        places = places.where("start is not null")
        found = places if found is None else found.unionByName(places)
    return found


def covered(spans: Column) -> Column:
    """Number of words in the union of (start, length) spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda x, span: F.struct(
            (x["words"] + F.greatest(span["start"] + span["length"] - F.greatest(x["end"], span["start"]), F.lit(0))).alias("words"),
            F.greatest(x["end"], span["start"] + span["length"]).alias("end"),
        ),
        lambda x: x["words"],
    )


def contamination(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and the items they come from.

    Columns: id, version, n_words, n_hit, items (sorted strings). Documents
    that repeat a key are told apart by their text; rows that repeat both are
    one document here. Items without a key count for the hit words only.
    """
    hits = shared_windows(docs, items, doc_key, item_key).groupBy("id", "version").agg(
        covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    counts = count_words(identified(docs, doc_key), ALPHANUMERIC)
    return join_found(counts, hits).select(
        "id", "version", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    return contamination(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
