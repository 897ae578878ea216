"""Exact top-k search by inner product with M-trees.

An M-tree keeps vectors in pages. A page has a centre, a covering radius and its
distance to the centre of the parent node. For a query q and a node with centre
c and radius r no vector below has an inner product above <q, c> + |q| r, and by
the triangle inequality <q, c> is at most <q, parent> + |q| d(c, parent). The
search opens the most promising page first and stops when no page left can hold
a better result; the stored parent distances rule out many pages before their
own centres are looked at.

The vectors are dealt over trees of a bounded size. Every query visits every tree
in blocks, each visit returns its k best, and the best k of all are kept.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_ROWS = 256
FANOUT = 16

# Vectors of one tree, the least number of trees, and queries of one visit.
TREE_ROWS = 1 << 15
LEAST_TREES = 24
QUERY_ROWS = 1 << 13


class Node:
    """A page of vectors, or a node above up to FANOUT nodes."""

    __slots__ = ("centre", "radius", "to_parent", "children", "rows")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(axis=1).max()))
        self.to_parent = 0.0
        self.children: list[Node] = []
        self.rows = rows
        if len(rows) > PAGE_ROWS:
            for part in _clusters(own, min(FANOUT, -(-len(rows) // PAGE_ROWS))):
                child = Node(vectors, rows[part])
                child.to_parent = float(np.sqrt(((child.centre - self.centre) ** 2).sum()))
                self.children.append(child)


def _clusters(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Rows split by the nearest of ``count`` far-apart vectors, in halves where
    (as with equal vectors) that does not split them."""
    nearest = np.zeros(len(vectors), dtype=np.int64)
    best = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for i in range(1, count):
        distance = ((vectors - vectors[int(best.argmax())]) ** 2).sum(axis=1)
        nearest[distance < best] = i
        best = np.minimum(best, distance)
    parts = [np.flatnonzero(nearest == i) for i in range(count)]
    parts = [p for p in parts if len(p)]
    if max(map(len, parts)) > 0.9 * len(vectors):
        return np.array_split(np.argsort(nearest, kind="stable"), count)
    return parts


def search(root: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray,
           own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors without ``own_id``, best first, equal
    scores by id."""
    norm = float(np.sqrt((query ** 2).sum()))
    slack = 1e-6 * (1.0 + norm)  # covers rounding in centres and radii
    found = np.zeros(0, dtype=np.int64)
    scores = np.zeros(0)
    least = -np.inf
    heap = [(-np.inf, 0, root, float(query @ root.centre))]
    pushed = 1
    while heap:
        bound, _, node, product = heapq.heappop(heap)
        if -bound < least:
            break
        for child in node.children:
            if product + norm * (child.to_parent + child.radius) + slack < least:
                continue
            own = float(query @ child.centre)
            best = own + norm * child.radius + slack
            if best >= least:
                heapq.heappush(heap, (-best, pushed, child, own))
                pushed += 1
        if not node.children:
            score = vectors[node.rows] @ query
            good = (score >= least) & (ids[node.rows] != own_id)
            found = np.concatenate([found, ids[node.rows[good]]])
            scores = np.concatenate([scores, score[good]])
            if len(found) > k:
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
            if len(found) == k:
                least = scores.min()
    order = np.lexsort((found, -scores))
    return found[order], scores[order]


def finite(vector: Column) -> Column:
    """Whether all components are there and finite; null for a null vector."""
    return ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's k highest inner products.

    Both tables hold a long id and an array of whole numbers as doubles; scores
    are exact while they stay below 2^53. Vectors are compared with queries of
    the same length only, never with the query's own id. Ties go to the smaller
    id; a query with fewer than k candidates returns them all. Null vectors and
    vectors with null or non-finite components take no part. Ids are unique.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        return df.where(x.isNotNull() & finite(x)).select(F.col(id_col).alias("id"), x.alias("vector"),
                                                          F.size(x).alias("width"))

    base, asked = usable(vectors), usable(queries)
    trees = max(LEAST_TREES, -(-base.count() // TREE_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = base.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).withColumn(
        "block", everywhere(blocks))
    visits = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "tree", everywhere(trees))

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def visit(tree: pa.Table, asking: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(tree) and len(asking):
            own, ids = matrix(tree), tree["id"].to_numpy()
            root = Node(own, np.arange(len(ids)))
            for query_id, query in zip(asking["id"].to_pylist(), matrix(asking)):
                found, scores = search(root, own, ids, query, query_id, k)
                out.append((np.full(len(found), query_id), found, scores))
        query_id, found, scores = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query_id, "id": found, "score": scores.astype(np.int64)})

    keys = ["width", "tree", "block"]
    found = dealt.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
        visit, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
