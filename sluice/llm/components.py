"""Connected components of an edge list, as repeated joins and minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each vertex's component, for links a[i]-b[i]
    between the vertices 0 to n - 1 of one task."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``: the smallest node
    it is connected with, itself included.

    Each round hooks every node onto the smallest root among its neighbours'
    and its own, then lets roots point to their own roots; the rounds grow with
    the logarithm of a component's length. Self links are allowed, repeated
    links do no harm, and rows with a null end are left out. Every round is
    written to the shared folder.
    """
    edges = staged(edges.select("a", "b").dropna(), "edges")
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        # Where the ends of a link disagree, the larger root learns of the smaller.
        left = labels.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = labels.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        open_links = staged(edges.join(left, "a").join(right, "b").where("root_a != root_b")
                            .select(F.greatest("root_a", "root_b").alias("node"),
                                    F.least("root_a", "root_b").alias("lower")), "links")
        if open_links.isEmpty():
            # Links agree; follow roots until they are their own roots.
            hop = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = labels.join(hop, "root")
            if moved.where("next != root").isEmpty():
                return labels
            labels = staged(moved.select("node", F.col("next").alias("root")), "roots")
            continue
        hooks = open_links.groupBy("node").agg(F.min("lower").alias("lower"))
        hooked = labels.join(hooks, "node", "left").select(
            "node", F.least("root", F.coalesce("lower", "root")).alias("root"))
        hooked = staged(hooked, "roots")
        hop = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = staged(hooked.join(hop, "root").select("node", F.col("next").alias("root")), "roots")
