"""Connected components: of a table of links, and of the rows that one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of a link; component is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Both are an aggregate with a map-side
    minimum and a join on the node, whose skewed keys Spark can split. The rounds grow with the logarithm of the
    longest chain, and each is cut from the last by a checkpoint. Links with a null end and
    links of a node to itself add nothing.
    """
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct().checkpoint()
    )
    seen = None
    while (state := _digest(edges)) != seen:
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and the sum of their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return (
        both.where("v > u").join(least, F.col("u") == F.col("node"))
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    moved = (
        edges.join(least, F.col("u") == F.col("node")).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return moved.unionByName(least.select(F.col("node").alias("u"), F.col("m").alias("v"))).distinct()


def find(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first row of each row's component, where ``parent`` holds an earlier row or the row itself."""
    root = parent[rows]
    while not np.array_equal(above := parent[root], root):
        root = above
    return root


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Links rows i with rows j."""
    while len(i):
        i, j = find(parent, i), find(parent, j)
        i, j = np.maximum(i, j)[i != j], np.minimum(i, j)[i != j]
        np.minimum.at(parent, i, j)
