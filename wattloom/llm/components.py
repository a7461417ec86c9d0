"""Distributed connected components, computed without collecting the edges on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from wattloom.llm.groups import skew_join_groups, compute_num_partitions
from wattloom.sources.workspace import materialize

LINKS = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def build_spanning_forest(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce edges between int64 nodes to `LINKS` rows in bounded memory, preserving connectivity.

    Each node points to the smallest node it is known to reach, so a clique of n gives n - 1 edges.
    """
    buffered, n_buffered = [], 0
    for left, right in edges:
        buffered.append(np.stack([left, right]))
        n_buffered += len(left)
        if n_buffered > LINKS_PER_TASK:
            buffered = [_contract_to_stars(np.hstack(buffered))]
            n_buffered = buffered[0].shape[1]
            if n_buffered > LINKS_PER_TASK // 2:
                yield pa.record_batch(list(buffered.pop()), ["node", "parent"])
                n_buffered = 0
    if n_buffered:
        yield pa.record_batch(
            list(_contract_to_stars(np.hstack(buffered))), ["node", "parent"]
        )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes != nodes[parent]
    return np.stack([nodes[non_root], nodes[parent[non_root]]])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `root`, the smallest node in its component.

    `edges` must come from `build_spanning_forest`. Each iteration repoints every edge to its
    grandparent (pointer jumping), then merges edges with the same source node. Path lengths halve,
    so the iteration count is logarithmic in path length. To avoid skew, edges are never grouped by
    parent, which may be the root of a huge component. Each iteration is materialized, which also
    truncates the lineage.
    """
    edges = materialize(edges, "links")
    n_partitions = compute_num_partitions(
        edges.sparkSession, edges.count(), LINKS_PER_TASK
    )
    while True:
        node_stats_df = materialize(_aggregate_node_stats(edges), "nodes")
        not_converged = "lowest < highest OR (lowest IS NOT NULL AND n_children > 0)"
        if node_stats_df.filter(not_converged).isEmpty():
            return node_stats_df.select(
                "node", coalesce("lowest", "node").alias("root")
            )
        internal_nodes_df = node_stats_df.filter(
            "lowest IS NOT NULL AND n_children > 0"
        ).select(col("node").alias("parent"), "lowest", "n_children")
        compressed_df = skew_join_groups(
            edges, internal_nodes_df, ["parent"], "n_children", "node", "left"
        ).select("node", coalesce("lowest", "parent").alias("parent"))
        edges = materialize(
            compressed_df.repartition(n_partitions, "node").mapInArrow(
                _merge_links, LINKS
            ),
            "links",
        )


def _aggregate_node_stats(edges: DataFrame) -> DataFrame:
    parents_df = edges.select(col("parent").alias("node"))
    return (
        edges.unionByName(parents_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            count_if(isnull("parent")).alias("n_children"),
        )
    )


def _merge_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_spanning_forest(
        (b["node"].to_numpy(), b["parent"].to_numpy()) for b in batches
    )


def with_component_min(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """For each `node` in `components`, add `group_first`: the minimum `first` in its component."""
    members_df = materialize(nodes.join(components, "node"), "members")
    component_stats_df = members_df.groupBy("root").agg(
        F.min("first").alias("group_first"), count("*").alias("n_nodes")
    )
    joined_df = skew_join_groups(
        members_df,
        materialize(component_stats_df, "groups"),
        ["root"],
        "n_nodes",
        "node",
    )
    return joined_df.drop("root", "n_nodes")
