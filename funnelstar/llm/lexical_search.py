"""Ranked search for the documents that share the most telling terms with each query text.

Documents are searched in shards. A shard holds one list per term, highest impact
first, and is searched by the Best Position Algorithm: all lists of a query are read
downwards together, and every document met is looked up in the other lists at once.
Each list remembers up to which position all its entries have been seen, by reading
or by lookup. No document unseen so far can score more than the impacts at those
positions add up to, so reading stops as soon as that sum lies below the worst of the
best documents. The best ones of all shards are ranked together in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved
from funnelstar.llm.words import ALPHANUMERIC, blocks, find_words, list_of

TOP = 10
#: Queries are searched in blocks of about so many (query, term) pairs, which every executor holds.
BLOCK_PAIRS = 1_000_000
#: Entries of all lists of a shard together.
SHARD_ENTRIES = 1_000_000
FIRST_STEP = 32
NO_ID = np.iinfo(np.int64).max


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per query text and distinct term."""
    for block in blocks(batches):
        words = find_words(block.column("text"), ALPHANUMERIC)
        rows = np.repeat(np.arange(block.num_rows), np.diff(words.first))
        pairs = np.unique(np.stack([rows.astype(np.uint64), words.hashes]), axis=1)
        of = pa.array(pairs[0].astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [block.column("item").take(of), block.column("version").take(of), pa.array(pairs[1].view(np.int64))],
            ["item", "version", "term"])


def term_counts(terms: np.ndarray):
    """A function that turns texts into their length in terms and how often each query term occurs."""
    vocabulary = np.sort(terms.view(np.uint64))
    size = np.uint64(len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == words.hashes
            rows = np.repeat(np.arange(block.num_rows, dtype=np.uint64), np.diff(words.first))
            found, times = np.unique(rows[known] * size + at[known].astype(np.uint64), return_counts=True)
            first = np.searchsorted(found, np.arange(block.num_rows + 1, dtype=np.uint64) * size)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(words.first)), list_of((found % size).astype(np.int32), first),
                 list_of(times.astype(np.int32), first)],
                ["id", "n", "terms", "times"])

    return count


class Shard:
    """The impact lists of some documents, with each entry's place found by document as well."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        self.first = np.searchsorted(terms, np.arange(n_terms + 1))
        #: Entries by list and falling impact, and the position of each entry in its list.
        self.ranked = np.lexsort((-self.impacts, terms))
        self.position = np.empty(len(order), np.int64)
        self.position[self.ranked] = np.arange(len(order)) - self.first[terms]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer `best` every document of this shard that can still be among the best for the query."""
        lists = [(self.first[t], self.first[t + 1], w) for t, w in zip(terms, weights) if self.first[t] < self.first[t + 1]]
        met = np.zeros(len(self.ids), bool)
        seen = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        reached = [0] * len(lists)
        depth, step = 0, FIRST_STEP
        while lists:
            read = np.concatenate([self.docs[self.ranked[start + depth : min(start + depth + step, end)]] for start, end, _ in lists])
            new = np.unique(read[~met[read]])
            met[new] = True
            scores = np.zeros(len(new), np.int64)
            for (start, end, weight), marks in zip(lists, seen):
                at = np.minimum(start + np.searchsorted(self.docs[start:end], new), end - 1)
                there = self.docs[at] == new
                at = at[there]
                scores[there] += weight * self.impacts[at]
                marks[self.position[at]] = True
            best.offer(self.ids[new], scores)
            most = 0
            for i, (start, end, weight) in enumerate(lists):
                reached[i] += int(np.argmin(seen[i][reached[i] :]))
                if reached[i] < end - start:
                    most += weight * self.impacts[self.ranked[start + reached[i] - 1]]
            if most < best.worst() or most == 0:
                return
            depth, step = depth + step, 2 * step


class Best:
    """The best documents for one query so far: highest score first, equal scores by id."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def worst(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.top else 0

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.worst())
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


def shards(batches: Iterator[pa.RecordBatch], n_docs: int, n_words: int, n_terms: int,
           most_entries: int) -> Iterator[Shard]:
    """Shards of neighbouring documents; an entry's impact falls with the length of its document."""
    held, entries = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
        if held and (batch is None or entries >= most_entries):
            table = pa.Table.from_batches(held).combine_chunks()
            terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
            lengths = table.column("n").to_numpy()
            docs = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy(zero_copy_only=False))
            size = 10 + 90 * lengths * n_docs // max(n_words, 1)
            tf = times.flatten().to_numpy().astype(np.int64)
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * size[docs])
            ids = table.column("id").combine_chunks().fill_null(NO_ID).to_numpy()
            yield Shard(ids, docs, terms.flatten().to_numpy(), impacts, n_terms)
            held, entries = [], 0


def search_block(texts: DataFrame, queries: pa.Table, top: int, shard_entries: int) -> DataFrame:
    """Rows (query, id, score): each task's best documents for every query of one block."""
    vocabulary = np.unique(queries.column("term").to_numpy().view(np.uint64)).view(np.int64)
    counted = saved(texts.mapInArrow(term_counts(vocabulary), "id long, n long, terms array<int>, times array<int>"), "term-counts")
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)
    query = queries.column("query").to_numpy()
    order = np.argsort(query, kind="stable")
    terms = np.searchsorted(vocabulary.view(np.uint64), queries.column("term").to_numpy()[order].view(np.uint64))
    numbers, first = np.unique(query[order], return_index=True)
    wanted = [t[weights[t] > 0] for t in np.split(terms, first[1:])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in numbers]
        for shard in shards(batches, n_docs, n_words, len(vocabulary), shard_entries):
            for its_terms, its_best in zip(wanted, best):
                shard.search(its_terms, weights[its_terms], its_best)
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(numbers, [len(b.ids) for b in best])), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "id", "score"])

    return counted.mapInArrow(search, "query long, id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The `top` documents for each item: columns item, rank, id, score.

    Every row of `docs` is a document, also if it repeats another; ids must be whole
    numbers, and a null id comes last among equal scores. Items equal in key and text
    are one; items that share only a key have a ranking each. Null and empty texts find
    nothing and are never found.
    """
    texts = docs.select(F.col(doc_key).cast("long").alias("id"), "text")
    queries = items.select(F.col(item_key).alias("item"), F.xxhash64("text").alias("version"), "text")
    schema = f"item {items.schema[item_key].dataType.simpleString()}, version long, term long"
    pairs = saved(queries.mapInArrow(query_terms, schema).distinct(), "query-terms")
    pairs = pairs.withColumn("query", F.xxhash64("item", "version"))
    n_blocks = pairs.count() // BLOCK_PAIRS + 1
    found = None
    for block in range(n_blocks):
        chosen = pairs.where(F.pmod("query", F.lit(n_blocks)) == block).select("query", "term").toArrow()
        if chosen.num_rows:
            rows = search_block(texts, chosen, top, SHARD_ENTRIES)
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        return pairs.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(pairs.select("query", "item").distinct(), "query").select("item", "rank", "id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item, which show where a corpus covers a benchmark's subjects."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    return search(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
