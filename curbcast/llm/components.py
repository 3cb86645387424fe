"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from curbcast.llm.joins import with_group_minimum
from curbcast.runtime import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's components in place. ``roots`` maps each node to its component's minimum, before and after."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (a, b) to its ``root``, the minimum node of its component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). This converges in a few iterations even for long chains and never increases the edge
    count. The edges of a high-degree node are distributed across many tasks.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(links.where(node != root).distinct())
    while not _is_star_forest(links):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        symmetric_links = with_group_minimum(
            links.union(links.select(root, node)), "root", "node", "least"
        )
        links = materialize(
            symmetric_links.where(node > root).select(
                node, least(root, min_neighbour).alias("root")
            )
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        links_with_min = with_group_minimum(links, "node", "root", "least")
        member = when(root == min_neighbour, node).otherwise(root)
        links = materialize(
            links_with_min.select(
                member.alias("node"), min_neighbour.alias("root")
            ).distinct()
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = links.select(posexplode(array("node", "root")).alias("is_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("is_root").alias("is_root"), count("*").alias("links")
    )
    return degrees.where((col("is_root") == 0) & (col("links") > 1)).isEmpty()
