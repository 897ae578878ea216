"""Exact ranked search by words, over posting lists cut into blocks of similar documents.

A document scores the sum of ``weight(term) * impact(term, document)`` over a query's
distinct terms, all whole numbers. Every task holds some documents at a time and keeps,
for each term, the documents with that term in blocks of similar ones. A block's summary
is the largest impact of each term among its documents, so no document of the block
scores more than the summary does: where that is below the scores already found, the
block is skipped, and nothing else ever is.

Queries are taken in sets of a bounded number of terms, which every task gets whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.common import short_batches, staged

# Bytes that belong to terms, A-Z lower-cased; every other byte separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Distinct terms of the queries that are answered together.
SET_TERMS = 8192
# Cells of the table of impacts (documents by terms) that a task holds.
CELLS = 1 << 24
# Documents of a term up to which they are scored without asking a summary.
SHORT_LIST = 64
# Numbers that stand for a document where similar ones are sought.
SKETCH = 32

NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """A text's terms in order: runs of letters and digits, and of any non-ASCII characters."""
    return text.translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which of ``numbers`` it holds how often."""
    for batch in batches:
        sizes, found, often = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for text in batch["text"].to_pylist():
            words = terms(text)
            at, times = np.unique(np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)),
                                  return_counts=True)
            known = at >= 0
            sizes.append(len(words))
            found.append(at[known])
            often.append(times[known])
        ends = np.cumsum([len(f) for f in found], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(often), pa.int32()))],
            ["doc_id", "size", "terms", "times"])


class Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class BlockedPostings:
    """Posting lists of some documents, cut into blocks when a query first needs them.

    ``impacts`` has a row per document and a column per term; ``partners[t]`` lists the
    terms that occur in a query together with ``t``, which are all that summaries need.
    """

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, partners: list[np.ndarray]):
        self.ids, self.impacts, self.partners = ids, impacts, partners
        self.highest = impacts.max(axis=0)
        self.blocks = {}
        mix = np.random.default_rng(0).standard_normal((impacts.shape[1], SKETCH), np.float32)
        sketches = impacts.astype(np.float32) @ mix
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)

    def cut(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """The term's documents by block, each one's block, and the blocks' summaries.

        Documents gather around a few of their own list, each joining the most similar.
        """
        if term not in self.blocks:
            docs = np.flatnonzero(self.impacts[:, term])
            nearest, summary = np.zeros(len(docs), np.int64), None
            if len(docs) > SHORT_LIST:
                centres = docs[::math.isqrt(len(docs))]
                nearest = (self.sketches[docs] @ self.sketches[centres].T).argmax(axis=1)
                order = np.argsort(nearest, kind="stable")
                docs = docs[order]
                starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
                nearest = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(docs)))
                summary = np.maximum.reduceat(self.impacts[np.ix_(docs, self.partners[term])], starts)
            self.blocks[term] = docs, nearest, summary
        return self.blocks[term]

    def search(self, query: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add to ``best`` what these documents hold for a query of sorted term numbers."""
        reach = weights * self.highest[query]
        order = np.argsort(-reach)
        # What a document can score that has none of the terms before.
        left = np.cumsum(reach[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, most in zip(query[order].tolist(), left.tolist()):
            if most < best.least:
                return
            docs, block, summary = self.cut(term)
            if summary is not None:
                bounds = summary[:, np.searchsorted(self.partners[term], query)] @ weights
                docs = docs[(bounds >= best.least)[block]]
            docs = docs[~seen[docs]]
            seen[docs] = True
            best.add(self.impacts[np.ix_(docs, query)] @ weights, self.ids[docs])


def search_batches(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray,
                   documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a task's documents for every query."""
    partners = [np.empty(0, np.int64)] * len(weights)
    for query in queries:
        for term in query.tolist():
            partners[term] = np.union1d(partners[term], query)
    best = [Best(k) for _ in queries]
    room = max(1, CELLS // max(1, len(weights)))
    for batch in batches:
        for start in range(0, len(batch), room):
            part = batch.slice(start, room)
            size = part["size"].to_numpy()
            row = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy(zero_copy_only=False))
            times = part["times"].flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * size * documents // words
            impacts = np.zeros((len(part), len(weights)), np.int64)
            impacts[row, part["terms"].flatten().to_numpy()] = 10 ** 9 * times // (1000 * times + 20 * length[row])
            postings = BlockedPostings(part["doc_id"].fill_null(NO_ID).to_numpy(), impacts, partners)
            for query, found in zip(queries, best):
                postings.search(query, weights[query], found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
         pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
         pa.array(np.concatenate([b.scores for b in best]), pa.int64())], ["query", "doc_id", "score"])


def query_sets(queries: DataFrame, item: str) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The queries with their terms, in sets of up to ``SET_TERMS`` distinct terms (or one query)."""
    chosen, known = [], set()
    for row in queries.select(item, F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        found = set(terms(bytes(row["text"] or b"")))
        if chosen and len(known | found) > SET_TERMS:
            yield chosen
            chosen, known = [], set()
        chosen.append((row[item], found))
        known |= found
    if chosen:
        yield chosen


def answer(docs: DataFrame, asked: list[tuple[object, set[bytes]]], item: T.StructField, k: int) -> DataFrame:
    """The ``k`` best documents for each of a bounded set of queries."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(found for _, found in asked))))}
    counted = staged(docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(
        lambda batches: count_terms(batches, numbers),
        "doc_id long, size long, terms array<int>, times array<int>"), "term-counts")
    total = counted.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("words")).first()
    documents, words = total["documents"], max(1, total["words"] or 0)
    # One row for each term of the set.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    queries = [np.array(sorted(numbers[t] for t in found), np.int64) for _, found in asked]
    best = counted.where("size > 0").mapInArrow(
        lambda batches: search_batches(batches, queries, weights, documents, words, k),
        "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    items = spark.createDataFrame([Row(i, value) for i, (value, _) in enumerate(asked)],
                                  T.StructType([T.StructField("query", T.IntegerType()), item]))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(items, "query")
            .select(item.name, "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, item: str = "item_id") -> DataFrame:
    """``(item, rank, doc_id, score)``: the ``k`` highest-scoring of ``docs (doc_id, text)``
    for each of ``queries (item, text)``, scores above 0 only.

    Equal scores rank by ascending ``doc_id``, documents without an id last. Null texts
    have no terms. Every row of ``docs`` ranks on its own, repeated ones too; repeated
    rows of ``queries`` are one query. Other columns are ignored.
    """
    short_batches(docs.sparkSession, 2048)
    field = T.StructField(item, queries.schema[item].dataType)
    parts = [answer(docs, asked, field, k) for asked in query_sets(queries, item)]
    if not parts:
        return docs.sparkSession.createDataFrame([], T.StructType([
            field, T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()),
            T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionByName, parts)
