"""Connected components of a graph that is too large for one machine.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which need roughly O(log n) iterations even for long chains. Each
node's minimum neighbour is aggregated and joined back, so no task collects a hub's adjacency list.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from barlake.operators.relational import join_null_safe
from barlake.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = checkpoint(_orient_edges(edges))
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find that labels each component with its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = np.sort([labels[left], labels[right]], axis=0)
        np.minimum.at(labels, roots[1], roots[0])
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return directed_edges.filter(col("node") != col("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if lower."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_null_safe(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return _orient_edges(
        joined.select("node", coalesce("smallest", "via").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbour_edges = join_null_safe(edges, min_neighbours, ["node"]).select(
        "root", "smallest"
    )
    return _orient_edges(min_neighbours.union(neighbour_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        inline(
            array(
                struct(col("node").alias("id"), lit(True).alias("points")),
                struct(col("root").alias("id"), lit(False).alias("points")),
            )
        )
    )
    degrees = endpoints.groupBy("id").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter(col("points") & (col("n") > 1)).isEmpty()
