"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from panelrisk.llm.skew import with_group_min
from panelrisk.storage import checkpoint


def connected_components(df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``df`` is an edge list with two node columns. No iteration increases the edge count, and
    paths shorten geometrically, so even long chains converge in a few iterations.
    """
    src, dst = df.columns
    ordered_df = df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges_df = checkpoint(ordered_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(
            _apply_small_star(checkpoint(_apply_large_star(edges_df)))
        )
    return edges_df


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest with the same connectivity, within a single task.

    The result has fewer than ``num_nodes`` edges.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def _apply_large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_min(adjacency_df, "centre", "neighbour", "lowest")
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, lowest) AS root")
    )


def _apply_small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_min(edges_df, "node", "root", "lowest")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (centre, has_root)"
    )
    is_inner = expr("max(has_root) AND count(*) > 1 AS is_inner")
    return endpoints_df.groupBy("centre").agg(is_inner).filter("is_inner").count() == 0
