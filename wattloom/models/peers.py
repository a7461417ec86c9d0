"""Approximate nearest-neighbour search over buildings' daily load shapes.

Shapes are sorted along a randomly rotated Z-order curve, which keeps similar shapes close, and
split into blocks of equal size. Neighbours are searched within each block. A single curve
separates some true neighbours, so each round adds a few curves and doubles the block size, until
recall reaches the target on a sample of buildings whose exact neighbours are known.

The method is the same for any number of buildings, and the work per building is bounded by the
number of rounds. Blocks stay balanced even if a third of all buildings share one shape.
"""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    posexplode,
    row_number,
    sort_array,
)

from wattloom.functions.times import HOURS_PER_DAY, utc_hour
from wattloom.functions.values import is_finite
from wattloom.models.vectors import (
    as_arrow,
    as_matrix,
    assemble_vectors,
    squared_distances,
    deterministic_sample,
    normalize_to_shapes,
)
from wattloom.operators.skew import with_row_number
from wattloom.sources.tables import create_empty_df
from wattloom.sources.workspace import cached, materialize

logger = logging.getLogger(__name__)

PEERS_SCHEMA = "building_id bigint, peer_no int, peer_id bigint, distance double"
BLOCK_SIZE = 64
_RECALL_SAMPLE_SIZE = 512
_CURVES_PER_ROUND = 8
_QUERIES_PER_STEP = 256
_CURVE_BITS = 14


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each building's `shape`: its normalized mean main-meter value by UTC hour of day."""
    hourly_means = (
        readings.filter(is_finite("gen"))
        .groupBy("building_id", utc_hour("reading_ts").alias("place"))
        .agg(avg("gen").alias("value"))
    )
    return normalize_to_shapes(
        assemble_vectors(hourly_means, ["building_id"], HOURS_PER_DAY)
    ).drop("mean_wh")


def find_nearest_peers(
    profiles: DataFrame,
    k: int = 5,
    target_recall: float = 0.96,
    block_size: int = BLOCK_SIZE,
    max_rounds: int = 10,
) -> DataFrame:
    """Return `(building_id, peer_no, peer_id, distance)` for `k` peers of each building.

    Distances are exact. About `target_recall` of the peers, or more, are among the true `k`
    nearest. If that is not reached in `max_rounds`, log a warning and return the best peers found.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(f"blocks of {block_size} are too small to find {k} peers")
    profiles = materialize(profiles, "profiles")
    n_buildings = profiles.count()
    if n_buildings < 2:
        return create_empty_df(profiles.sparkSession, PEERS_SCHEMA)
    k = min(k, n_buildings - 1)
    kth_distances = materialize(
        _exact_kth_distances(profiles, n_buildings, k), "peer-probes"
    )
    top_k_peers = F.slice(
        sort_array(array_distinct(flatten(collect_list("peers")))), 1, k
    )
    n_true_peers = expr("size(filter(peers, peer -> peer.distance <= radius + 1e-9))")

    peers = None
    for round_index in range(max_rounds):
        curves = range(
            round_index * _CURVES_PER_ROUND, (round_index + 1) * _CURVES_PER_ROUND
        )
        n_blocks = math.ceil(n_buildings / (block_size << round_index))
        block_id = floor((col("row_no") - 1) / (n_buildings / n_blocks))
        with cached(_with_curve_positions(profiles, curves)) as curve_positions:
            ordered = with_row_number(
                curve_positions, ["curve"], ["position", "building_id"]
            )
            block_peers = _search_blocks(
                ordered.withColumn("block", block_id), ["curve", "block"], k
            )
            candidates = block_peers if peers is None else block_peers.union(peers)
            nearest = candidates.groupBy("building_id").agg(top_k_peers.alias("peers"))
            peers = materialize(nearest, "peers")
        estimated_recall = (
            peers.join(kth_distances, "building_id")
            .agg(avg(n_true_peers) / k)
            .first()[0]
        )
        logger.info(
            "%d curves found %.3f of the probes' peers", curves.stop, estimated_recall
        )
        if estimated_recall >= target_recall:
            break
    else:
        logger.warning(
            "recall is about %.3f, below %s: allow more rounds",
            estimated_recall,
            target_recall,
        )
    return peers.select("building_id", posexplode("peers")).selectExpr(
        "building_id", "pos + 1 AS peer_no", "col.peer_id", "col.distance"
    )


def _with_curve_positions(profiles: DataFrame, curves: range) -> DataFrame:
    """Return one row per profile and `curve`, with its Z-order `position`."""

    def add_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = as_matrix(batch["shape"])
            for curve in curves:
                curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield curve_batch.append_column("position", _z_order(shapes, curve))

    schema = "building_id bigint, shape array<double>, curve bigint, position binary"
    return profiles.select("building_id", "shape").mapInArrow(add_positions, schema)


def _z_order(shapes: np.ndarray, seed: int) -> pa.Array:
    """Compute Z-order (Morton) codes for unit vectors on a randomly rotated and shifted grid."""
    rng = np.random.default_rng(seed)
    n_dims = shapes.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q
    unit_cube = (shapes @ rotation + 1 + rng.uniform(0, 2, n_dims)) / 4
    grid_coords = (unit_cube * 2**_CURVE_BITS).astype(np.uint16)
    bit_planes = [
        np.packbits(grid_coords >> bit & 1, axis=1)
        for bit in reversed(range(_CURVE_BITS))
    ]
    return pa.array(map(bytes, np.hstack(bit_planes)), pa.binary())


def _search_blocks(profiles: DataFrame, block_key: list[str], k: int) -> DataFrame:
    """Find each building's nearest `peers` within its block, as sorted (distance, peer_id)."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("building_id")
        ids = block["building_id"].to_numpy()
        shapes = as_matrix(block["shape"])
        nearest, distances = _find_k_nearest(
            shapes, ids, shapes, ids, min(k, len(ids) - 1)
        )
        peer_columns = {
            "distance": as_arrow(distances),
            "peer_id": as_arrow(ids[nearest]),
        }
        return pa.table({"building_id": ids, **peer_columns})

    return (
        profiles.select(*block_key, "building_id", "shape")
        .groupBy(*block_key)
        .applyInArrow(
            search_block,
            "building_id bigint, distance array<double>, peer_id array<bigint>",
        )
        .select(
            "building_id", sort_array(arrays_zip("distance", "peer_id")).alias("peers")
        )
    )


def _exact_kth_distances(profiles: DataFrame, n_buildings: int, k: int) -> DataFrame:
    """Compute exact k-th nearest-neighbour distances for a fixed-size sample, in one scan."""
    sample = deterministic_sample(
        profiles, ["building_id"], n_buildings, _RECALL_SAMPLE_SIZE
    )
    sample_ids = sample["building_id"].to_numpy()
    sample_shapes = as_matrix(sample["shape"])

    def compute_distances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["building_id"].to_numpy()
            shapes = as_matrix(batch["shape"])
            nearest, distances = _find_k_nearest(
                sample_shapes, sample_ids, shapes, ids, min(k, len(ids))
            )
            sample_indices, _ = non_self = np.nonzero(
                ids[nearest] != sample_ids[:, None]
            )
            yield pa.record_batch(
                {
                    "building_id": sample_ids[sample_indices],
                    "radius": distances[non_self],
                }
            )

    candidates = profiles.mapInArrow(
        compute_distances, "building_id bigint, radius double"
    )
    rank = row_number().over(Window.partitionBy("building_id").orderBy("radius"))
    return candidates.withColumn("place", rank).filter(col("place") == k).drop("place")


def _find_k_nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    shapes: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's `k` nearest shapes. Self-matches rank last."""
    nearest = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        chunk = slice(start, start + _QUERIES_PER_STEP)
        sq_distances = squared_distances(queries[chunk], shapes)
        sq_distances[query_ids[chunk, None] == ids] = np.inf
        nearest[chunk] = np.argpartition(sq_distances, max(k - 1, 0), axis=1)[:, :k]
    return nearest, np.linalg.norm(queries[:, None] - shapes[nearest], axis=2)
