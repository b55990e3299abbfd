"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from roadpulse.llm.frames import materialise, with_group_aggregates
from roadpulse.sources.storage import scratch_folder


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a task-local edge list and, for each, the smallest node in its component.

    Emitting these instead of the edges preserves connectivity with one row per node rather than one per edge.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) as (node, neighbour)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(edges_df), ["node"], "neighbour", smallest=F.min("neighbour")
    )
    return neighbours_df.filter("neighbour > node").selectExpr(
        "neighbour as node", "least(node, smallest) as root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "root", smallest=F.min("root")
    )
    return neighbours_df.selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = expr("min(neighbour) < node and count(*) > 1 as is_unsettled")
    return (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("is_unsettled")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges_df` has two columns holding an edge's endpoints in either order. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in few iterations even on long chains and never increase the edge count. Each
    iteration is materialised, and a node's neighbours are never gathered into a single task.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    with scratch_folder(edges_df.sparkSession) as scratch_dir:
        edges_df = materialise(edges_df.distinct(), scratch_dir)
        while not _is_star_forest(edges_df):
            edges_df = materialise(_small_star(_large_star(edges_df)), scratch_dir)
        return materialise(edges_df)
