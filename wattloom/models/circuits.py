"""Infer circuit types by clustering the weekly load profiles of sub-meters.

Sub-meter numbers are not consistent across buildings: `Sub_3` may be lighting in one and a kitchen
in another. Weekly load shapes are comparable, so their clusters serve as common labels.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
    zip_with,
)

from wattloom.functions.times import HOURS_PER_DAY, hour_by_day_type
from wattloom.functions.values import MAIN_METER
from wattloom.models.kmeans import fit_clusters
from wattloom.models.vectors import (
    assemble_vectors,
    mean_and_scatter,
    normalize_to_shapes,
    with_computed_columns,
)
from wattloom.operators.reshape import meter_values
from wattloom.sources.workspace import materialize

DEFAULT_KINDS = 8

# Labels for meters without a load shape, and for load not covered by any labelled sub-meter.
NO_DATA = "no_data"
IDLE = "idle"
TOO_LITTLE_DATA = "too_little_data"
OTHER = "other"

# A weekly profile consists of 24 workday hours followed by 24 weekend hours.
_PROFILE_LENGTH = 2 * HOURS_PER_DAY
_METER_KEY = ["building_id", "meter"]
# The ridge penalty, as a pseudo-count of buildings whose shape is uncorrelated with their shares.
_PRIOR_BUILDINGS = 2.0


def unify_submeter_labels(
    readings: DataFrame, layouts: DataFrame, n_kinds: int = DEFAULT_KINDS
) -> DataFrame:
    """Assign a common `label` to every sub-meter that is registered or has reported a value.

    A label describes its cluster's load shape, such as `kind3_workdays_peak_14h` (UTC).
    `unified_meter` appends a rank by mean load, so it can replace the meter's name within its
    building. `distance` is the distance from the meter's shape to its cluster centroid.
    """
    profiles = weekly_profiles(readings).filter(col("meter") != MAIN_METER)
    assignments, labels = _cluster_submeters(profiles, n_kinds)
    registered = layouts.select(
        "building_id", posexplode("meters").alias("meter_no", "meter")
    )
    meters = (
        profiles.select(
            *_METER_KEY, expr("exists(vector, x -> x != 0) IS TRUE AS in_use")
        )
        .join(assignments.drop("shape"), _METER_KEY, "left")
        .join(registered.filter("meter_no > 0"), _METER_KEY, "full")
    )
    label = (
        when(isnotnull("cluster_id"), _lookup_label(labels, "cluster_id"))
        .when(isnull("in_use"), NO_DATA)
        .when(col("in_use"), TOO_LITTLE_DATA)
        .otherwise(IDLE)
    )
    rank_window = Window.partitionBy("building_id", "label").orderBy(
        desc("mean_wh"), "meter"
    )
    unified_name = concat_ws(
        "_", "label", row_number().over(rank_window).cast("string")
    )
    return meters.withColumn("label", label).select(
        *_METER_KEY,
        "meter_no",
        "label",
        unified_name.alias("unified_meter"),
        "mean_wh",
        "distance",
    )


def disaggregate_main_meter(
    readings: DataFrame, layouts: DataFrame, n_kinds: int = DEFAULT_KINDS
) -> DataFrame:
    """Estimate the `share` and `mean_wh` of each `label` for buildings without sub-meters.

    A ridge regression trained on all sub-metered buildings predicts circuit type shares from the
    main-meter load shape. A building's shares sum to 1; `other` is the load that sub-meters would
    probably not cover. A building with too few main-meter values to compute a shape falls back to
    the average shares.
    """
    profiles = weekly_profiles(readings)
    is_main = col("meter") == MAIN_METER
    assignments, labels = _cluster_submeters(profiles.filter(~is_main), n_kinds)
    predict = _fit_share_model(
        normalize_to_shapes(profiles.filter(is_main)), assignments, len(labels)
    )

    # A few isolated values from an unregistered meter don't make a building sub-metered.
    registered = layouts.filter("size(meters) > 1").select("building_id")
    reporting = assignments.select("building_id")
    targets = profiles.filter(is_main).join(
        registered.union(reporting), "building_id", "left_anti"
    )
    predictions = with_computed_columns(
        targets, "vector", predict, "main_wh double, shares array<double>"
    )
    return predictions.select("*", posexplode("shares").alias("kind", "share")).select(
        "building_id",
        _lookup_label([*labels, OTHER], "kind").alias("label"),
        "share",
        (col("share") * col("main_wh")).alias("mean_wh"),
    )


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Build each meter's `vector` of hourly means, for workdays followed by weekends.

    An hour observed for only one day type uses that value for both.
    """
    values = meter_values(readings.withColumn("place", hour_by_day_type("reading_ts")))
    hourly_means = values.groupBy(*_METER_KEY, "place").agg(avg("wh").alias("value"))
    swapped = concat(
        F.slice("vector", HOURS_PER_DAY + 1, HOURS_PER_DAY),
        F.slice("vector", 1, HOURS_PER_DAY),
    )
    filled = zip_with(
        "vector", swapped, lambda value, fallback: coalesce(value, fallback)
    )
    profiles = assemble_vectors(hourly_means, _METER_KEY, _PROFILE_LENGTH).withColumn(
        "vector", filled
    )
    return materialize(profiles, "weekly-profiles")


def _cluster_submeters(
    profiles: DataFrame, n_kinds: int
) -> tuple[DataFrame, list[str]]:
    """Cluster sub-meters that have a load shape. Return the assignments and cluster labels."""
    shapes = normalize_to_shapes(profiles)
    clusters = fit_clusters(shapes, _METER_KEY, n_kinds)
    labels = [
        f"kind{i}_{_describe_shape(centroid)}"
        for i, centroid in enumerate(clusters.means, 1)
    ]
    return clusters.assign(shapes), labels


def _describe_shape(shape: np.ndarray) -> str:
    workday, weekend = np.split(shape, 2)
    if shape.mean() < 0:
        return f"generation_peak_{workday.argmin():02d}h"
    if np.ptp(shape) < 0.3 * shape.mean():
        return "constant"
    schedule = "workdays" if weekend.mean() < 0.8 * workday.mean() else "daily"
    return f"{schedule}_peak_{workday.argmax():02d}h"


def _lookup_label(labels: list[str], index_column: str) -> Column:
    return get(lit(labels).cast("array<string>"), index_column)


def _fit_share_model(
    main_shapes: DataFrame, assignments: DataFrame, n_kinds: int
) -> Callable:
    """Fit a ridge model that maps main-meter profiles to mean loads and shares (`other` last)."""
    cluster_loads = assignments.groupBy(
        "building_id", col("cluster_id").alias("place")
    ).agg(F.sum("mean_wh").alias("value"))
    load_vectors = assemble_vectors(cluster_loads, ["building_id"], n_kinds)
    submetered = main_shapes.filter("mean_wh > 0").join(load_vectors, "building_id")
    examples = submetered.selectExpr(
        "concat(shape, transform(vector, wh -> least(greatest(wh / mean_wh, 0), 1))) AS example"
    )
    count, mean, scatter = mean_and_scatter(
        examples, "example", _PROFILE_LENGTH + n_kinds
    )
    mean_shape, mean_shares = np.split(mean, [_PROFILE_LENGTH])
    scatter_xx, scatter_xy = np.hsplit(scatter[:_PROFILE_LENGTH], [_PROFILE_LENGTH])
    penalty = _PRIOR_BUILDINGS * np.trace(scatter_xx) / max(count, 1) + 1e-9
    coefficients = np.linalg.solve(
        scatter_xx + penalty * np.eye(_PROFILE_LENGTH), scatter_xy
    )

    def predict(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        shapes = np.tile(mean_shape, (len(profiles), 1))
        np.divide(profiles, norms, out=shapes, where=norms > 0)
        shares = np.maximum(mean_shares + (shapes - mean_shape) @ coefficients, 0)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
        other_share = np.maximum(1 - shares.sum(axis=1), 0)
        return np.nanmean(profiles, axis=1), np.column_stack([shares, other_share])

    return predict
