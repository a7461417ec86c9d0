"""Pearson correlations between the meters of each building.

A reading with 90 meters has about 4,000 pairs, so pairs are never exploded per reading. Tasks
pre-aggregate each batch into partial moments per building and meter pair, which Spark then merges.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wattloom.functions.values import all_meters
from wattloom.operators.skew import tiebreaker

_METER_PAIR_KEYS = ["building_id", "meter_a", "meter_b"]
# Computed over readings that have both meters: the count, then each meter's min, max, mean
# and sum of squared deviations, then the sum of products of deviations.
_MOMENT_COLUMNS = [
    "n",
    *("min_a", "max_a", "mean_a", "squares_a"),
    *("min_b", "max_b", "mean_b", "squares_b"),
    "products",
]
_MOMENTS_SCHEMA = "building_id bigint, meter_a string, meter_b string, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)


def meter_correlations(readings: DataFrame) -> DataFrame:
    """Compute `n_pairs` and `correlation` for each pair of co-occurring meters in a building.

    The correlation is null if either meter is constant across their shared readings.
    """
    # Range partitioning co-locates a building's readings but can still split a skewed building.
    moments = (
        readings.filter("size(subs) > 0")
        .repartitionByRange("building_id", tiebreaker(readings, "reading_ts", "gen"))
        .sortWithinPartitions("building_id")
        .select("building_id", all_meters().alias("entries"))
        .mapInArrow(_compute_batch_moments, _MOMENTS_SCHEMA)
    )
    pair_window = Window.partitionBy(*_METER_PAIR_KEYS)
    n = col("n")
    shift_a, shift_b = (
        col(mean) - F.sum(n * col(mean)).over(pair_window) / F.sum(n).over(pair_window)
        for mean in ("mean_a", "mean_b")
    )
    correlation = expr("""
        CASE WHEN min(min_a) < max(max_a) AND min(min_b) < max(max_b) THEN try_divide(
            sum(products + n * shift_a * shift_b),
            sqrt(sum(squares_a + n * shift_a * shift_a))
                * sqrt(sum(squares_b + n * shift_b * shift_b))
        ) END
        """)
    return (
        moments.withColumns({"shift_a": shift_a, "shift_b": shift_b})
        .groupBy(*_METER_PAIR_KEYS)
        .agg(F.sum(n).cast("long").alias("n_pairs"), correlation.alias("correlation"))
    )


def _compute_batch_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = pc.list_flatten(batch["entries"])
        reading_idx = pc.list_parent_indices(batch["entries"]).to_numpy()
        wh = entries.field("wh").to_numpy(zero_copy_only=False)
        names = entries.field("meter").unique().sort()
        meter_idx = pc.index_in(entries.field("meter"), names).to_numpy()
        buildings, starts = np.unique(
            batch["building_id"].to_numpy()[reading_idx], return_index=True
        )

        keys, moments = [], []
        for building, start, stop in zip(
            buildings, starts, [*starts[1:], len(reading_idx)]
        ):
            meters, row_idx = np.unique(meter_idx[start:stop], return_inverse=True)
            col_idx = reading_idx[start:stop] - reading_idx[start]
            values = np.full((len(meters), col_idx[-1] + 1), np.nan)
            values[row_idx, col_idx] = wh[start:stop]
            for a in range(len(meters) - 1):
                keys.append(
                    np.stack(np.broadcast_arrays(building, meters[a], meters[a + 1 :]))
                )
                moments.append(_compute_pairwise_moments(values[a], values[a + 1 :]))

        building_id, meter_a, meter_b = np.hstack(keys)
        columns = [
            building_id,
            names.take(meter_a),
            names.take(meter_b),
            *np.hstack(moments),
        ]
        result = pa.record_batch(columns, names=_METER_PAIR_KEYS + _MOMENT_COLUMNS)
        yield result.filter(pc.greater(result["n"], 0))


def _compute_pairwise_moments(values_a: np.ndarray, values_b: np.ndarray) -> np.ndarray:
    """Compute moments of `values_a` paired with each row of `values_b`, one column per pair."""
    both_finite = np.isfinite(values_a) & np.isfinite(values_b)
    n = both_finite.sum(axis=1)
    moments, deviations = [n], []
    for values in (values_a, values_b):
        masked = np.where(both_finite, values, np.nan)
        mean = np.nansum(masked, axis=1) / np.maximum(n, 1)
        deviation = np.where(both_finite, masked - mean[:, None], 0.0)
        minimum = np.fmin.reduce(masked, axis=1)
        maximum = np.fmax.reduce(masked, axis=1)
        moments += [minimum, maximum, mean, np.einsum("ij,ij->i", deviation, deviation)]
        deviations.append(deviation)
    return np.stack([*moments, np.einsum("ij,ij->i", *deviations)])
