"""Exact Hamming-distance search with sharded vantage-point trees (Yianilos, 1993).

A node splits its fingerprints at their median distance from a vantage point. By the triangle
inequality, if a query is at distance d from that point, its neighbours within radius r lie between
d - r and d + r, so only the subtrees that overlap this range need to be searched.

Over all 64 bits, a radius of 4 is as wide as the spread of the distances, and two thirds of queries
would search both subtrees. Instead, each bit segment gets its own tree, with small radii chosen so
that near-duplicates still match in at least one segment: 1, 1 and 0 for a distance of 4. When a
segment no longer separates a node's fingerprints, the node falls back to all 64 bits.

The top of each tree is built from a sample, and its leaves define the shards. Every fingerprint is
indexed in one shard per tree and sent as a query to shards that overlap its search radius. A task
builds the subtree over a shard's indexed fingerprints and streams the queries through it.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wattloom.llm.batches import group_sorted_batches
from wattloom.llm.components import LINKS, build_spanning_forest
from wattloom.llm.groups import compute_num_partitions
from wattloom.llm.simhash import hamming_distances

_ROUTED_SCHEMA = "shard int, visits boolean, fingerprint long"
_ALL_BITS = np.uint64(2**64 - 1)
_LEAF_SIZE = 192
_SAMPLES_PER_SHARD = 32
_VANTAGE_TRIALS = 3
_MIN_SPLIT_FRACTION = 0.3
_QUERIES_PER_STEP = 1024
_QUERIES_PER_DESCENT = 250_000


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with its search radius."""

    mask: np.uint64
    radius: int

    def measure(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return each point's distance from the vantage point."""
        return np.bitwise_count((points ^ vantage) & self.mask).view(np.int8)


class SplitNode(NamedTuple):
    """Internal node. Points within `threshold` of `vantage` are in `inner`, the rest in `outer`."""

    metric: HammingMetric
    vantage: np.uint64
    threshold: int
    inner: object
    outer: object


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1_000_000,
    max_sample: int = 2_000_000,
) -> DataFrame:
    """Return `LINKS` with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and unique by `fingerprint`. Up to `max_sample` rows are
    sampled to choose shard boundaries, which affects task sizes but never the result.
    """
    fingerprints = fingerprints.select("fingerprint")
    n_shards = compute_num_partitions(
        fingerprints.sparkSession, fingerprints.count(), shard_size
    )
    n_sampled = min(n_shards * _SAMPLES_PER_SHARD, max_sample)
    sample = _extract_fingerprints(
        fingerprints.orderBy(xxhash64("fingerprint")).limit(n_sampled).toArrow()
    )

    metrics = [
        (segment, HammingMetric(_ALL_BITS, max_distance))
        for segment in build_segment_metrics(max_distance)
    ]
    routing_trees = []
    for tree_idx, tree_metrics in enumerate(metrics):
        shard_ids = count(tree_idx, len(metrics))
        leaf_size = max(len(sample) // n_shards, 1)
        routing_trees.append(
            build_tree(sample, tree_metrics, leaf_size, partial(next, shard_ids))
        )

    return (
        fingerprints.mapInArrow(
            partial(_route_to_shards, routing_trees), _ROUTED_SCHEMA
        )
        .repartition(n_shards * len(routing_trees), "shard")
        .sortWithinPartitions("shard", "visits")
        .mapInArrow(partial(_search_shards, metrics, max_distance), LINKS)
    )


def build_segment_metrics(max_distance: int) -> list[HammingMetric]:
    """Build disjoint bit segments so that any pair within `max_distance` matches at least one."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bit_bounds = [64 * i // len(radii) for i in range(len(radii) + 1)]
    return [
        HammingMetric(np.uint64(2**high - 2**low), radius)
        for (low, high), radius in zip(pairwise(bit_bounds), radii, strict=True)
    ]


def build_tree(
    points: np.ndarray,
    metrics: Iterable[HammingMetric],
    leaf_size: int,
    make_leaf: Callable,
):
    """Build a tree over distinct uint64 points, using the first metric that balances each node."""
    if len(points) <= leaf_size:
        return make_leaf(points)
    best_balance = -1.0
    candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)]
    for metric, vantage in (
        (metric, vantage) for metric in metrics for vantage in candidates
    ):
        distance = metric.measure(points, vantage)
        cdf = np.cumsum(np.bincount(distance)) / len(points)
        balance = np.minimum(cdf, 1 - cdf)
        if balance.max() > best_balance:
            best_balance = balance.max()
            median = int(balance.argmax())
            best_split, is_inner = (metric, vantage, median), distance <= median
        if best_balance >= _MIN_SPLIT_FRACTION:
            break
    children = (
        build_tree(points[mask], metrics, leaf_size, make_leaf)
        for mask in (is_inner, ~is_inner)
    )
    return SplitNode(*best_split, *children)


def traverse_tree(
    tree, queries: np.ndarray, overlap: bool = True
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each leaf with the indices of the queries that may have a neighbour in it.

    If `overlap` is False, a query reaches only the leaf where it would be stored.
    """
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if not isinstance(node, SplitNode):
            yield node, indices
            continue
        distance = node.metric.measure(queries[indices], node.vantage)
        radius = node.metric.radius if overlap else 0
        stack.append((node.inner, indices[distance <= node.threshold + radius]))
        stack.append((node.outer, indices[distance > node.threshold - radius]))


def _extract_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_points(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine points into batches large enough to amortize the cost of a tree traversal."""
    buffer, n_buffered = [], 0
    for points in arrays:
        buffer.append(points)
        n_buffered += len(points)
        if n_buffered >= _QUERIES_PER_DESCENT:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _route_to_shards(
    tops: list, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in _rebatch_points(map(_extract_fingerprints, batches)):
        for routing_tree in tops:
            primary_shards = np.empty(len(points), np.int32)
            for shard, indices in traverse_tree(routing_tree, points, overlap=False):
                primary_shards[indices] = shard
            for shard, indices in traverse_tree(routing_tree, points):
                # Neighbours overlap each other's shards, so routing in one direction is enough.
                # Alternate the direction by shard id to balance the query load across shards.
                deltas = (primary_shards[indices] - shard) // len(tops)
                routed_idx = indices[
                    (deltas == 0) | ((deltas > 0) == (deltas % 2 == 0))
                ]
                yield pa.record_batch(
                    {
                        "shard": np.full(len(routed_idx), shard, np.int32),
                        "visits": primary_shards[routed_idx] != shard,
                        "fingerprint": points[routed_idx].view(np.int64),
                    }
                )


def _search_shards(
    metrics: list, max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_pairs = (
        _search_shard(metrics, max_distance, rows)
        for rows in group_sorted_batches(batches, "shard")
    )
    return build_spanning_forest(chain.from_iterable(shard_pairs))


def _search_shard(
    metrics: list, max_distance: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one shard's near-duplicate pairs. Rows to index must precede query-only rows."""
    buffered_points, local_points = [], []
    for batch in rows:
        is_query_only = batch["visits"].to_numpy(zero_copy_only=False)
        buffered_points.append(_extract_fingerprints(batch))
        local_points.append(buffered_points[-1][~is_query_only])
        if is_query_only[-1]:
            break
    tree_metrics = metrics[batch["shard"][0].as_py() % len(metrics)]
    tree = build_tree(
        np.concatenate(local_points), tree_metrics, _LEAF_SIZE, lambda points: points
    )
    for queries in _rebatch_points(
        chain(buffered_points, map(_extract_fingerprints, rows))
    ):
        for leaf, indices in traverse_tree(tree, queries):
            for start in range(0, len(indices) if len(leaf) else 0, _QUERIES_PER_STEP):
                query_batch = queries[indices[start : start + _QUERIES_PER_STEP]]
                matches = np.flatnonzero(
                    hamming_distances(query_batch, leaf) <= max_distance
                )
                query_idx, leaf_idx = np.divmod(matches, len(leaf))
                yield query_batch[query_idx].view(np.int64), leaf[leaf_idx].view(
                    np.int64
                )
