"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.frames import join_salted
from radlake.llm import corpus


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``parent``.

    The smallest node itself has no output row. The number of iterations is logarithmic in the
    component size. Each iteration is materialized, computes minima by partial aggregation and salts
    its joins, so the neighbours of a high-degree node are never collected in one task.
    """
    edges = corpus.store(edges.select("node", "parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = corpus.store(_small_star(_large_star(edges)), "links")
    return edges


def local_connected_components(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each node ``0 .. num_nodes - 1`` to the smallest node in its component, within a single task."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("has_parent") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_salted(
        edges, _min_parents(edges, "parent"), ["parent"], ["node"], "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = corpus.store(edges.distinct(), "links")
    joined = join_salted(edges, _min_parents(edges, "node"), ["node"], ["parent"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()
