"""Connected components, computed by iterative joins on an edge DataFrame or in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame

from vitalspark.functions.sql import to_columns
from vitalspark.llm.staging import broadcast_if_small, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Edges point from the larger node to the smaller. Each iteration
    moves them one step toward the root, preserving connectivity and halving path lengths, until only star graphs
    remain (algorithm A of Liu and Tarjan, 2019). No iteration adds edges or collects a node's adjacency list.
    """
    oriented_edges = _orient_edges(edges.toDF("one", "other"))
    while not (unconverged := _find_unconverged_nodes(oriented_edges)).isEmpty():
        min_parents = broadcast_if_small(unconverged)
        oriented_edges = _orient_edges(
            oriented_edges.join(
                min_parents.toDF("child", "child_lowest"), "child", "left"
            )
            .join(min_parents.toDF("parent", "parent_lowest"), "parent", "left")
            .selectExpr(
                "IF(child_lowest < parent, child_lowest, child) AS one",
                "coalesce(parent_lowest, parent) AS other",
            )
        )
    return oriented_edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("one <> other").selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    return stage(oriented.distinct(), "component-links")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other edge, each with its smallest parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    nodes = endpoints.groupBy("node").agg(
        *to_columns("min(above) AS lowest", "count(*) AS edges")
    )
    return stage(
        nodes.filter("lowest IS NOT NULL AND edges > 1").drop("edges"),
        "component-nodes",
    )


def min_per_component(
    values: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node, return the minimum of ``values`` over its connected component."""
    roots = np.arange(len(values))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    min_values = values.copy()
    np.minimum.at(min_values, roots, values)
    return min_values[roots]
