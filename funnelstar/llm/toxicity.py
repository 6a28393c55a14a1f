"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered: 0 is clean, higher is worse. One weight per feature
moves a text along a single scale, and ordered thresholds cut that scale into
grades, so all grades learn from all labelled texts. A text's severity is the
grade expected under the model.

Features are whole words and beginnings of words, which catch inflected forms.
Only those that mark toxic texts in the labelled sample are used, so ordinary
text scores nothing however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved, small
from funnelstar.llm.words import ALPHANUMERIC, Words, beginnings, blocks, find_words, mix

GRADES = 4
#: Labelled texts used for fitting, of clean and of toxic ones each.
SAMPLE_ROWS = 10_000
#: A feature must mark this many toxic texts, and be so many times more common in them than in clean ones.
LEAST_TEXTS, LEAST_RATIO = 3, 30
#: The model takes the features that mark most toxic texts, up to so many. 4,000 labelled texts gave 185.
MOST_FEATURES = 4_000
BEGINNINGS = (4, 5, 6)
STEPS, STEP_SIZE, SHRINK = 1500, 0.05, 1e-5
#: A text is toxic from this chance of any grade above clean on.
TOXIC_CHANCE = 0.3


class Model(NamedTuple):
    """Sorted feature hashes with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability that the grade lies above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def features(words: Words) -> np.ndarray:
    """Feature hashes, one row per word: the word itself and its beginnings."""
    parts = [mix(beginnings(words, size) + np.uint64(size)) for size in BEGINNINGS]
    return np.stack([words.hashes, *parts], axis=1)


def marked(block: pa.RecordBatch, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known features in a block: their texts, places in `known`, and how often each occurs."""
    words = find_words(block.column("text"), ALPHANUMERIC)
    found = features(words).ravel()
    quick = np.zeros(1 << 16, bool)
    quick[(known >> np.uint64(48)).astype(np.int64)] = True
    at = np.flatnonzero(quick[(found >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, found[at]), max(len(known) - 1, 0))
    at, place = (x[known[place] == found[at]] for x in (at, place)) if len(known) else (at[:0], place[:0])
    text = np.searchsorted(words.first, at // (1 + len(BEGINNINGS)), side="right") - 1
    pairs, counts = np.unique(text * max(len(known), 1) + place, return_counts=True)
    return pairs // max(len(known), 1), pairs % max(len(known), 1), counts


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and grades of up to `rows` clean and `rows` toxic documents, picked by a hash of their id."""
    known = labels.where("id is not null and grade is not null")
    picked = [known.where(side).orderBy(F.xxhash64("id"), "id").limit(rows) for side in ("grade = 0", "grade > 0")]
    chosen = saved(picked[0].union(picked[1]), "labels")
    return saved(docs.select("id", "text").join(small(chosen), "id").select("text", "grade"), "labelled-texts")


def class_weights(labels: DataFrame, y: np.ndarray) -> np.ndarray:
    """Weight of each sampled text, so that clean and toxic ones count by their share of all labels.

    Both sides are sampled up to the same bound. With these weights a chance means the same
    however many labels there are.
    """
    counts = labels.agg(F.count_if(F.col("grade") == 0), F.count_if(F.col("grade") > 0)).first()
    toxic = y > 0
    weights = np.where(toxic, counts[1] / max(toxic.sum(), 1), counts[0] / max((~toxic).sum(), 1))
    return weights / weights.sum()


def marking_features(sample: DataFrame) -> np.ndarray:
    """Hashes of the features that are far more common in toxic than in clean texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"), ALPHANUMERIC)
            found = features(words)
            text = np.repeat(np.arange(block.num_rows), np.diff(words.first))
            toxic = block.column("grade").to_numpy()[text] > 0
            for side in (False, True):
                rows = toxic == side
                once = np.unique(np.stack([found[rows].ravel(), np.repeat(text[rows], found.shape[1]).astype(np.uint64)]), axis=1)
                feature, texts = np.unique(once[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature.view(np.int64)), pa.array(texts * side), pa.array(texts * (not side))],
                    ["feature", "toxic", "clean"],
                )

    n_toxic, n_clean = sample.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)).first()
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    found = (
        sample.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .orderBy(F.desc("toxic"), "clean", "feature").limit(MOST_FEATURES).select("feature")
    )
    return np.sort(np.array([row.feature for row in found.collect()], np.int64).view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame, grades: int = GRADES) -> Model:
    """Fit the model to documents (id, text) with labels (id, grade).

    Labels that only tell clean (0) from toxic (1) are spread over the grades:
    toxic texts are ranked by how many marking words they hold and cut into
    equal parts. Without toxic or clean labels every text is clean.
    """
    sample = labelled_sample(docs, labels)
    known = marking_features(sample)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, place, counts = marked(block, known)
            cuts = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("grade"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(place)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(counts)),
                ],
                ["grade", "places", "counts"],
            )

    rows = sample.mapInArrow(find, "grade int, places array<long>, counts array<long>").collect()
    if not len(known) or not rows:
        return Model(known[:0], np.zeros(0), np.full(grades - 1, 50.0))
    y = np.array([row.grade for row in rows])
    weights = class_weights(labels.where("id is not null"), y)
    text = np.repeat(np.arange(len(rows)), [len(row.places) for row in rows])
    place = np.array([p for row in rows for p in row.places], np.int64)
    value = np.log1p(np.array([c for row in rows for c in row.counts], float))
    if y.max() == 1:
        amount = np.bincount(text, value, len(rows))
        cuts = np.quantile(amount[y == 1], np.arange(1, grades - 1) / (grades - 1))
        y = np.where(y == 1, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    return descend(text, place, value, np.minimum(y, grades - 1), weights, known, grades)


def fit_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to documents (doc_id, text) and labels (doc_id, toxic)."""
    grades = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("grade"))
    return fit(docs.select(F.col("doc_id").alias("id"), "text"), grades)


def descend(
    text: np.ndarray, place: np.ndarray, value: np.ndarray, y: np.ndarray, weights: np.ndarray, known: np.ndarray, grades: int
) -> Model:
    """Minimise the weighted ordinal log loss by gradient steps of adaptive size."""
    n = len(known)
    state = np.concatenate([np.full(n, 0.1), np.arange(1, grades, dtype=float)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        score = np.bincount(text, value * state[place], len(y))
        edges = np.concatenate([[-50.0], state[n:], [50.0]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[y + k], -50, 50))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        by_weight = np.bincount(place, value * (weights * (1 - upper - lower))[text], n) + SHRINK * state[:n]
        by_edge = (
            np.bincount(y, weights * lower * (1 - lower) / chance, grades)[1:]
            - np.bincount(y, weights * upper * (1 - upper) / chance, grades)[:-1]
        )
        slope = np.concatenate([by_weight, by_edge])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        state[:n] = np.maximum(state[:n], 0)
        state[n:] = np.maximum.accumulate(state[n:])
    return Model(known, state[:n], state[n:])


def add_severity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add severity (expected grade), grade (most likely) and toxic; columns of these names are replaced.

    Null and empty texts have no features and count as clean.
    """

    def score(block: pa.RecordBatch) -> pa.StructArray:
        text, place, counts = marked(block, model.features)
        above = model.above(np.bincount(text, np.log1p(counts) * model.weights[place], block.num_rows))
        edge = np.ones((block.num_rows, 1))
        grade = np.argmax(np.hstack([edge, above]) - np.hstack([above, 0 * edge]), axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(above[:, 0] >= TOXIC_CHANCE)], ["severity", "grade", "toxic"]
        )

    @F.arrow_udf("struct<severity:double,grade:int,toxic:boolean>")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score(block) for block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])])])

    names = ("severity", "grade", "toxic")
    judged = docs.withColumn("__judged", scored(F.col(text)))
    return judged.withColumns({name: F.col(f"__judged.{name}") for name in names}).drop("__judged")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxic severity of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return add_severity(docs, fit_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))).drop("text")
