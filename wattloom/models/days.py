"""Clustering and anomaly detection for daily load shapes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.times import HOURS_PER_DAY, utc_date, utc_hour
from wattloom.models.kmeans import fit_clusters
from wattloom.models.vectors import (
    assemble_vectors,
    mean_and_scatter,
    normalize_to_shapes,
    with_computed_columns,
)
from wattloom.operators.loads import hourly_loads
from wattloom.sources.tables import Table
from wattloom.sources.workspace import materialize

CLUSTER_SHAPES_SCHEMA = "cluster_id int, shape array<double>"

_DAY_KEY = ["building_id", "reading_date"]
# Scores below this are treated as rounding error.
_EPSILON = 1e-12


def day_shapes(readings: DataFrame) -> DataFrame:
    """Compute `mean_wh` and `shape` for each building and day with all 24 hourly loads."""
    loads = hourly_loads(readings).select(
        "building_id",
        utc_date("hour_start").alias("reading_date"),
        utc_hour("hour_start").alias("place"),
        col("load_wh").alias("value"),
    )
    return normalize_to_shapes(assemble_vectors(loads, _DAY_KEY, HOURS_PER_DAY))


def cluster_day_shapes(
    readings: DataFrame, centroid_table: Table, k: int = 6
) -> DataFrame:
    """Assign each day a `cluster_id` and `distance`, and save the cluster centroids."""
    days = materialize(day_shapes(readings), "day-shapes")
    clusters = fit_clusters(days, _DAY_KEY, k)
    centroids = pa.table(
        {"cluster_id": range(len(clusters.means)), "shape": clusters.means.tolist()}
    )
    centroid_table.replace(
        readings.sparkSession.createDataFrame(
            centroids, CLUSTER_SHAPES_SCHEMA
        ).coalesce(1)
    )
    return clusters.assign(days).drop("shape")


def score_unusual_days(readings: DataFrame, n_components: int = 3) -> DataFrame:
    """Compute each day's anomaly `score` as the squared PCA reconstruction error of its shape."""
    days = materialize(day_shapes(readings), "day-shapes")
    _, mean, scatter = mean_and_scatter(days, "shape", HOURS_PER_DAY)
    minor_components = np.linalg.eigh(scatter).eigenvectors[
        :, : HOURS_PER_DAY - n_components
    ]

    def score(shapes: np.ndarray) -> list[np.ndarray]:
        squared_error = (((shapes - mean) @ minor_components) ** 2).sum(axis=1)
        return [np.where(squared_error < _EPSILON, 0.0, squared_error)]

    return with_computed_columns(days, "shape", score, "score double").drop("shape")
