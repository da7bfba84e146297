"""Connected components for in-memory edge arrays and distributed edge DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from reelwright.distribution.partitioning import lookup_join
from reelwright.sources.folders import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise; return each node's root, its component's smallest node."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has integer columns ``node`` and ``root``, where ``root`` is the smaller endpoint.
    Alternating large-star and small-star steps (Kiveris et al., 2014) converges in few iterations
    even on long paths, never increases the edge count, and never collects a node's adjacency list.
    """
    node = col("node")
    root = col("root")
    min_neighbor = col("lowest")
    edges = materialize(edges.distinct())
    max_edges = edges.count()

    def with_min_neighbor(df: DataFrame, join_key: str) -> DataFrame:
        """Add the minimum of the smaller neighbors of each edge's ``join_key`` endpoint."""
        min_neighbors_df = df.groupBy(node.alias(join_key)).agg(
            F.min(root).alias("lowest")
        )
        return lookup_join(
            df, min_neighbors_df, join_key, "left", at_most_rows=max_edges
        )

    while not _is_star_forest(edges):
        large_star = with_min_neighbor(edges, "root").select(
            node, least(root, min_neighbor).alias("root")
        )
        small_star = with_min_neighbor(materialize(large_star), "node").select(
            when(root == min_neighbor, node).otherwise(root).alias("node"),
            min_neighbor.alias("root"),
        )
        edges = materialize(small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("down"), lit(0).alias("up")).union(
        edges.select("root", lit(0), lit(1))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
