"""K-means whose result does not depend on how the input is partitioned or ordered.

MLlib initializes centroids by sampling per partition, so the same data can give different clusters
across runs. Here sampling is based on a hash of the row's key. Initialization follows k-means||
(Bahmani et al., 2012): a few passes over all rows each sample candidates in proportion to their
squared distance from earlier ones, so even tiny outlier groups are found. Lloyd's algorithm follows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from wattloom.models.vectors import (
    as_matrix,
    squared_distances,
    sum_vector_summaries,
    with_computed_columns,
)

logger = logging.getLogger(__name__)

_DRAWING_PASSES = 3
_DRAWS_PER_CLUSTER = 16
# Squared distances below this are rounding error.
_NEGLIGIBLE = 1e-13
_SEED_TRIALS = 12
_MAX_PASSES = 100
# Convergence threshold: stop once at most this fraction of rows would change cluster.
_SETTLED = 0.01


@dataclass(frozen=True)
class Clusters:
    """A fitted model: shapes map to the nearest of `centres`; `means` are exact cluster means."""

    centres: np.ndarray
    means: np.ndarray

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Add each `shape`'s `cluster_id` and its `distance` from that cluster's mean."""

        def assign_batch(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            labels = _assign_clusters(matrix, self.centres)
            return labels.astype(np.int32), np.linalg.norm(
                matrix - self.means[labels], axis=1
            )

        return with_computed_columns(
            shapes, "shape", assign_batch, "cluster_id int, distance double"
        )


def fit_clusters(shapes: DataFrame, key: Sequence[str], k: int) -> Clusters:
    """Fit at most `k` clusters to the `shape` column. The input is scanned several times.

    If the fit does not converge within the iteration limit, log a warning and return it as is.
    """
    n_rows = shapes.count()
    if not n_rows:
        return Clusters(np.empty((0, 0)), np.empty((0, 0)))

    def run_iteration(
        current: np.ndarray, previous: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        compute_stats = partial(
            _compute_cluster_stats, centres=current, previous=previous
        )
        totals = sum_vector_summaries(
            shapes, "shape", compute_stats, (len(current), current.shape[1] + 2)
        )
        return _compute_centroids(totals, current), totals[:, 0], totals[:, 1].sum()

    candidates = _sample_candidates(shapes, key, k * _DRAWS_PER_CLUSTER)
    centres = _init_centroids(*run_iteration(candidates, candidates)[:2], k)
    means, *_ = run_iteration(centres, centres)
    for _ in range(_MAX_PASSES):
        next_means, _, n_reassigned = run_iteration(means, centres)
        if n_reassigned <= _SETTLED * n_rows:
            break
        centres, means = means, next_means
    else:
        logger.warning(
            "k-means has not settled: %d of %d rows still move", n_reassigned, n_rows
        )
    return Clusters(centres, means)


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def _compute_cluster_stats(
    points: np.ndarray, centres: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return each cluster's size, count of points reassigned since `previous`, and vector sum."""
    labels = _assign_clusters(points, centres)
    terms = np.column_stack(
        [np.ones(len(points)), labels != _assign_clusters(points, previous), points]
    )
    return np.eye(len(centres))[labels].T @ terms


def _compute_centroids(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    counts = stats[:, :1]
    return np.where(counts > 0, stats[:, 2:] / np.maximum(counts, 1), centres)


def _sample_candidates(
    shapes: DataFrame, key: Sequence[str], samples_per_pass: int
) -> np.ndarray:
    """Select candidate centroids by weighted sampling, keeping the smallest exponential keys."""
    candidates = []
    weighted = shapes.withColumn("_gap", lit(1.0))
    for pass_index in range(_DRAWING_PASSES):
        uniform = (
            shiftrightunsigned(xxhash64(*key, lit(pass_index)), 12) + 0.5
        ) / 2.0**52
        sampling_key = -log(uniform) / col("_gap")
        ranked = weighted.filter(col("_gap") > _NEGLIGIBLE).orderBy(sampling_key, *key)
        sampled = ranked.limit(samples_per_pass).select("shape").toArrow()
        if not sampled.num_rows:
            break
        candidates.append(as_matrix(sampled["shape"]))
        weighted = with_computed_columns(
            shapes,
            "shape",
            partial(_min_squared_distances, np.vstack(candidates)),
            "_gap double",
        )
    return np.unique(np.vstack(candidates).round(12), axis=0)


def _min_squared_distances(centres: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    return [squared_distances(points, centres).min(axis=1)]


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids of several k-means++ runs. `weights` are row counts."""
    rng = np.random.default_rng(0)

    def run_trial() -> np.ndarray:
        centres, sampling_weights = [], weights
        while len(centres) < k and sampling_weights.max() > _NEGLIGIBLE:
            centres.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * np.min(
                [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0
            )
        centres = np.array(centres)
        for _ in range(_MAX_PASSES):
            member_weights = (
                np.eye(len(centres))[_assign_clusters(points, centres)].T * weights
            )
            stats = np.column_stack(
                [
                    member_weights.sum(axis=1),
                    np.zeros(len(centres)),
                    member_weights @ points,
                ]
            )
            previous, centres = centres, _compute_centroids(stats, centres)
            if np.array_equal(previous, centres):
                break
        return centres

    trials = [run_trial() for _ in range(_SEED_TRIALS)]
    # Round the costs so that ties go to the first trial regardless of floating-point noise.
    costs = [
        round(np.average(*_min_squared_distances(centres, points), weights=weights), 12)
        for centres in trials
    ]
    return trials[int(np.argmin(costs))]
