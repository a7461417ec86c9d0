"""Sigma-clipped mean and standard deviation of each building's main-meter readings.

Clipping runs up to 20 iterations, but normally scans the history only once. Spark aggregates each
building's values into a bounded histogram with exact counts, sums and sums of squares per bin, and
all iterations run on that histogram. A building is re-binned, excluding already clipped values,
only if a clipping bound splits a bin. All comparisons use exact integer arithmetic.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wattloom.models.buildings import map_buildings
from wattloom.operators.averages import valid_main_meter_readings
from wattloom.operators.skew import join_dimension
from wattloom.sources.workspace import materialize

# Values share a bin if this many leading bits match. Below 2^16 Wh each value has its own bin,
# and no building can have more than 2.4 million bins.
BIN_BITS = 16

_CLIP_STATE_SCHEMA = (
    "n_values bigint, n_kept bigint, n_rounds int, mean_wh double, stddev_wh double, "
    "low bigint, high bigint, settled boolean"
)


def sigma_clipped_baseline(
    readings: DataFrame,
    n_sigma: int = 3,
    max_rounds: int = 20,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Iteratively remove values over `n_sigma` standard deviations from each building's mean.

    Returns `n_values`, `n_kept`, `n_rounds`, and the `mean_wh` and `stddev_wh` after clipping.
    """

    def clip_building(**bins: np.ndarray) -> list:
        return [[value] for value in _clip_bins(bins, n_sigma, max_rounds)]

    def run_clipping_pass(remaining: DataFrame) -> DataFrame:
        bins = _histogram(remaining, bin_bits)
        return materialize(
            map_buildings(bins, "least", clip_building, _CLIP_STATE_SCHEMA), "clipping"
        )

    values = valid_main_meter_readings(readings).select("building_id", "gen")
    results = state = run_clipping_pass(
        values.withColumns({"n_values": lit(0), "n_rounds": lit(0)})
    )
    while not (unconverged := state.filter("NOT settled")).isEmpty():
        bounds = unconverged.select(
            "building_id", "n_values", "n_rounds", "low", "high"
        )
        with_bounds = join_dimension(
            values, bounds, "building_id", spread_by="gen", how="inner"
        )
        state = run_clipping_pass(with_bounds.filter("gen BETWEEN low AND high"))
        results = results.union(state)
    return results.filter("settled").drop("low", "high", "settled")


def _histogram(values: DataFrame, bin_bits: int) -> DataFrame:
    """Aggregate `gen` into bins. Sums use offsets from the bin's `base`, and are null if all are 0."""
    overflow = f"shiftright(IF(gen < 0, ~gen, gen), {bin_bits:d})"
    dropped_bits = f"IF({overflow} = 0, 0, length(bin({overflow})))"
    binned = values.selectExpr("*", f"gen & shiftleft(-1L, {dropped_bits}) AS base")
    offset = expr("CAST(nullif(gen - base, 0) AS decimal(16, 0))")
    return binned.groupBy("building_id", "n_values", "n_rounds", "base").agg(
        F.count("*").alias("count"),
        F.min("gen").alias("least"),
        F.max("gen").alias("greatest"),
        F.sum(offset).alias("excess"),
        F.sum(offset * offset).alias("excess_squares"),
    )


def _clip_bins(bins: dict[str, np.ndarray], n_sigma: int, max_rounds: int) -> tuple:
    """Sigma-clip one building's sorted bins, stopping early if a clipping bound splits a bin.

    In that case `settled` is false, and `low` and `high` give the range of the remaining values.
    """
    bin_min, bin_max = bins["least"], bins["greatest"]
    count, base, offset_sums, offset_sq_sums = (
        _to_python_ints(bins[name])
        for name in ("count", "base", "excess", "excess_squares")
    )
    sums = count * base + offset_sums
    bin_moments = np.stack([count, sums, (sums + offset_sums) * base + offset_sq_sums])

    start = 0
    stop = len(bin_min)
    n_rounds = int(bins["n_rounds"][0])
    moments = bin_moments.sum(axis=1)
    n_values = int(bins["n_values"][0]) or moments[0]
    while True:
        # Scale the inlier test by n to keep it in integers: |n * x - total| <= threshold.
        n, total, sum_squares = moments
        scaled_variance = n * sum_squares - total * total
        threshold = math.isqrt(n_sigma**2 * scaled_variance)
        min_value = int(bin_min[start])
        max_value = int(bin_max[stop - 1])
        low = max(-((threshold - total) // n), min_value)
        high = min((total + threshold) // n, max_value)
        is_done = (low, high) == (min_value, max_value) or n_rounds == max_rounds
        if is_done:
            break
        n_rounds += 1
        new_start = bin_max.searchsorted(low)
        new_stop = bin_min.searchsorted(high, side="right")
        if bin_min[new_start] < low or bin_max[new_stop - 1] > high:
            break
        moments = moments - bin_moments[:, np.r_[start:new_start, new_stop:stop]].sum(
            axis=1
        )
        start, stop = new_start, new_stop
    stddev = math.sqrt(scaled_variance / n**2)
    return n_values, n, n_rounds, total / n, stddev, low, high, is_done


def _to_python_ints(column: np.ndarray) -> np.ndarray:
    """Convert to Python integers to avoid overflow, replacing nulls with 0."""
    if column.dtype != object:
        return column.astype(object)
    return np.array([int(value) if value else 0 for value in column], dtype=object)
