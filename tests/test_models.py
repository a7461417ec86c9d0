"""Test models against brute-force reference implementations or by their error on held-out data."""

from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tests.builders import make_timestamp, make_df, layout, reading, collect_sorted_rows
from wattloom.functions.times import timestamp_literal
from wattloom.models import (
    baseline,
    circuits,
    days,
    forecast,
    imputation,
    kmeans,
    peers,
)
from wattloom.operators.catalog import catalog_to_layouts
from wattloom.plans import models
from wattloom.sources.dataset import Dataset
from wattloom.sources.tables import Table

LAST_DAY = date(2024, 11, 3)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_finite_readings(data_dir) -> pd.DataFrame:
    readings_pdf = pd.read_parquet(f"{data_dir}/meter_readings.parquet")
    return readings_pdf[np.isfinite(readings_pdf.gen)]


def hourly(data_dir) -> pd.Series:
    readings_pdf = load_finite_readings(data_dir)
    return readings_pdf.groupby(
        ["building_id", readings_pdf.reading_ts.dt.floor("h")]
    ).gen.mean()


def l2_normalize_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna()
    pdf = pdf[pdf.any(axis=1)]
    return pdf.div(np.linalg.norm(pdf, axis=1), axis=0)


def day_shapes(data_dir) -> pd.DataFrame:
    loads_pdf = hourly(data_dir).reset_index()
    times = loads_pdf.reading_ts.dt
    return l2_normalize_rows(
        loads_pdf.pivot_table(
            "gen", ["building_id", times.date.rename("day")], times.hour
        )
    )


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def test_exponential_smoothing_matches_reference_recurrence(spark, data_dir):
    expected = []
    for building_id, series in hourly(data_dir).groupby("building_id"):
        level, seasonal = None, np.zeros(24)
        for (_, hour), load in series.items():
            prediction = None if level is None else level + seasonal[hour.hour]
            if prediction is None:
                level = load
            else:
                level += 0.1 * (load - prediction)
                seasonal[hour.hour] += 0.3 * (load - prediction)
            expected.append(
                ((building_id, hour), pytest.approx((load, prediction, level)))
            )
    result = collect_sorted_rows(models.smoothed_load_level(spark, data_dir))
    assert [(row[:2], row[2:]) for row in result] == expected


def test_smoothing_is_independent_of_arrow_batch_size(spark, awkward_data):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    expected = collect_sorted_rows(models.smoothed_load_level(spark, awkward_data))
    assert (
        collect_sorted_rows(models.smoothed_load_level(session, awkward_data))
        == expected
    )


def test_segments_match_brute_force_binary_segmentation(spark, data_dir):
    def compute_sse(loads):
        return np.var(loads.to_numpy()) * len(loads)

    def split_segments(loads):
        candidates = range(72, len(loads) - 71)
        min_sse, best_split = min(
            ((compute_sse(loads[:i]) + compute_sse(loads[i:]), i) for i in candidates),
            default=(np.inf, 0),
        )
        if compute_sse(loads) - min_sse > max(1, 0.1 * compute_sse(loads)):
            return split_segments(loads[:best_split]) + split_segments(
                loads[best_split:]
            )
        return [loads]

    expected = [
        (
            building_id,
            n,
            segment.index[0][1],
            segment.index[-1][1],
            len(segment),
            pytest.approx(segment.mean()),
        )
        for building_id, loads in hourly(data_dir).groupby("building_id")
        for n, segment in enumerate(split_segments(loads), 1)
    ]
    assert any(row[1] > 1 for row in expected)
    assert collect_sorted_rows(models.level_shift_segments(spark, data_dir)) == expected


@pytest.mark.parametrize(("bin_bits", "max_rounds"), [(16, 20), (1, 20), (2, 3)])
def test_sigma_clipping_is_exact_when_thresholds_fall_inside_bins(
    spark, bin_bits, max_rounds
):
    rng = np.random.default_rng(1)
    samples = {
        1: (rng.standard_t(2, 500) * 1_000).astype(int).tolist(),
        2: (10**14 + rng.standard_t(3, 300) * 50).astype(int).tolist(),
        3: [0] * 9 + [10],
        4: [-7] * 3,
        5: [2**17 - 4, 2**17 - 2] + [2**17 - 1] * 400 + [2**17] * 3,
    }
    expected = []
    for building_id, values in samples.items():
        inliers = values
        for n_rounds in range(max_rounds + 1):
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
            next_inliers = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
            if next_inliers == inliers or n_rounds == max_rounds:
                break
            inliers = next_inliers
        stddev = pytest.approx(float(variance) ** 0.5)
        expected.append(
            (building_id, len(values), len(inliers), n_rounds, float(mean), stddev)
        )

    rows = [
        reading(b, make_timestamp("00:00"), float(value))
        for b in samples
        for value in samples[b]
    ]
    result_df = baseline.sigma_clipped_baseline(
        make_df(spark, "meter_readings", rows), 3, max_rounds, bin_bits
    )
    assert collect_sorted_rows(result_df) == expected


def test_unusual_day_scores_match_svd_reconstruction_error(spark, data_dir):
    shapes_pdf = day_shapes(data_dir)
    centred = (shapes_pdf - shapes_pdf.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]
    expected = ((centred - centred @ components.T @ components) ** 2).sum(axis=1)
    result = collect_sorted_rows(models.score_unusual_days(spark, data_dir))
    assert [row[:2] for row in result] == list(shapes_pdf.index)
    assert [row[3] for row in result] == pytest.approx(expected, abs=1e-10)


def test_clusters_are_compact_converged_saved_and_deterministic(
    spark, data_dir, tmp_path
):
    shapes_pdf = day_shapes(data_dir)
    readings_df = Dataset(spark, data_dir).readings()
    centroids_table = Table(spark, str(tmp_path), days.CLUSTER_SHAPES_SCHEMA)
    result = collect_sorted_rows(days.cluster_day_shapes(readings_df, centroids_table))
    assert [row[:2] for row in result] == list(shapes_pdf.index)

    labels = np.array([row[3] for row in result])
    distances = np.array([row[4] for row in result])
    centroids = shapes_pdf.groupby(labels).mean().to_numpy()
    centroid_distances = np.linalg.norm(
        shapes_pdf.to_numpy()[:, None] - centroids, axis=2
    )
    assert len(centroids) <= 6
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.45 * (
        (shapes_pdf - shapes_pdf.mean()) ** 2
    ).to_numpy().sum()
    assert np.array(
        [shape for _, shape in collect_sorted_rows(centroids_table.read())]
    ) == pytest.approx(centroids)

    repartitioned_result = collect_sorted_rows(
        days.cluster_day_shapes(readings_df.repartition(7), centroids_table)
    )
    assert [row[3] for row in repartitioned_result] == list(labels)


def test_rare_shapes_get_their_own_clusters(spark):
    rare_shape_sql = (
        "CASE WHEN id < 5 THEN array(1D, 0, 0) WHEN id < 10 THEN array(0, 1D, 0) END"
    )
    shapes_df = spark.range(100_000).selectExpr(
        "id", f"coalesce({rare_shape_sql}, array(0, 0, 1D)) AS shape"
    )
    centroids = kmeans.fit_clusters(shapes_df, ["id"], 6).means
    assert sorted(centroids.tolist()) == np.eye(3)[::-1].tolist()


def test_kmeans_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "_SETTLED", -1)
    kmeans.fit_clusters(
        spark.range(9).selectExpr("id", "array(double(id)) AS shape"), ["id"], 2
    )
    assert "not settled" in caplog.text


def test_peer_search_has_high_recall_across_blocks(spark, medium_data):
    profiles_df = peers.daily_profiles(Dataset(spark, medium_data).readings())
    ids, shapes = zip(*collect_sorted_rows(profiles_df), strict=True)
    kth_distances = dict(
        zip(
            ids,
            np.sort(compute_pairwise_distances(np.array(shapes)), axis=1)[:, 4],
            strict=True,
        )
    )
    peer_rows = collect_sorted_rows(
        peers.find_nearest_peers(profiles_df, block_size=12), "building_id", "distance"
    )
    assert len(peer_rows) == 5 * len(ids) > 5 * 2 * 12
    assert (
        np.mean(
            [
                distance <= kth_distances[building_id] + 1e-12
                for building_id, distance in peer_rows
            ]
        )
        >= 0.9
    )


def test_peers_match_exhaustive_search_for_few_buildings(spark, data_dir):
    readings_pdf = load_finite_readings(data_dir)
    profiles_pdf = l2_normalize_rows(
        readings_pdf.pivot_table("gen", "building_id", readings_pdf.reading_ts.dt.hour)
    )
    expected = [
        (building_id, rank, peer_id, pytest.approx(distance))
        for building_id, row in zip(
            profiles_pdf.index, compute_pairwise_distances(profiles_pdf.to_numpy())
        )
        for rank, (distance, peer_id) in enumerate(
            sorted(zip(row, profiles_pdf.index))[:-1][:5], 1
        )
    ]
    assert (
        collect_sorted_rows(models.approx_peer_buildings(spark, data_dir)) == expected
    )


def test_peer_search_has_high_recall_across_blocks_with_duplicate_profiles(spark):
    rng = np.random.default_rng(2)
    points = rng.uniform(1, 3, (12, 24))[rng.integers(12, size=3_000)]
    points += rng.normal(0, 0.25, points.shape)
    points[:1_000] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    profiles_df = spark.createDataFrame(
        pa.table({"building_id": range(3_000), "shape": points.tolist()})
    )

    peers_pdf = (
        peers.find_nearest_peers(profiles_df, block_size=200).toArrow().to_pandas()
    )
    distances = compute_pairwise_distances(points)
    assert (peers_pdf.groupby("building_id").peer_id.nunique() == 5).sum() == 3_000
    assert peers_pdf.distance.to_numpy() == pytest.approx(
        distances[peers_pdf.building_id, peers_pdf.peer_id]
    )
    kth_distances = np.sort(distances, axis=1)[peers_pdf.building_id, 4]
    assert (peers_pdf.distance <= kth_distances + 1e-12).mean() >= 0.9


def error_ratio(result_df, estimate_col: str) -> float:
    errors = (
        F.sum(F.abs(col(name) - col("actual_wh")))
        for name in (estimate_col, "baseline_wh")
    )
    return result_df.agg(try_divide(*errors)).first()[0]


def scale_last_day(readings_df):
    is_last_day = col("reading_ts").between(
        timestamp_literal("2024-11-03"), timestamp_literal("2024-11-03 23:59:59.999999")
    )
    return readings_df.withColumn("gen", col("gen") * when(is_last_day, 5).otherwise(1))


def test_forecasts_cover_target_day_without_data_leakage(spark, data_dir):
    loads = hourly(data_dir)
    training_loads = loads[loads.index.get_level_values(1).date < LAST_DAY].groupby(
        "building_id"
    )
    hours = pd.date_range(LAST_DAY, periods=24, freq="h", tz="UTC")
    expected = [
        (
            building_id,
            hour,
            pytest.approx(loads.get((building_id, hour))),
            pytest.approx(mean),
        )
        for building_id, mean in training_loads.mean()[
            training_loads.size() >= 48
        ].items()
        for hour in hours
    ]
    result = collect_sorted_rows(models.forecast_day_ahead(spark, data_dir))
    assert [row[:4] for row in result] == expected
    assert np.isfinite([row[4] for row in result]).all()

    perturbed_df = scale_last_day(Dataset(spark, data_dir).readings())
    perturbed_result = collect_sorted_rows(
        forecast.forecast_day_ahead(perturbed_df, LAST_DAY)
    )
    assert [row[4] for row in perturbed_result] == [row[4] for row in result]


def test_imputation_covers_all_targets_without_data_leakage(spark, data_dir):
    readings_pdf = pd.read_parquet(f"{data_dir}/meter_readings.parquet").dropna(
        subset="subs"
    )
    valid_pdf = readings_pdf[
        [
            np.isfinite(np.array([s["wh"] for s in subs], float)).any()
            for subs in readings_pdf.subs
        ]
    ]
    is_training = np.isfinite(valid_pdf.gen) & (
        valid_pdf.reading_ts.dt.date != LAST_DAY
    )
    training_loads = valid_pdf[is_training].groupby("building_id").gen
    targets_pdf = valid_pdf[~is_training].join(
        training_loads.mean()[training_loads.size() >= 96].rename("mean"),
        "building_id",
        "inner",
    )
    expected = sorted(
        zip(targets_pdf.building_id, targets_pdf.reading_ts, targets_pdf["mean"])
    )

    columns = ["building_id", "reading_ts", "baseline_wh", "estimate_wh"]
    result = collect_sorted_rows(models.impute_main_meter(spark, data_dir), *columns)
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert [row[2] for row in result] == pytest.approx([row[2] for row in expected])
    assert np.isfinite([row[3] for row in result]).all()

    perturbed_df = scale_last_day(Dataset(spark, data_dir).readings())
    perturbed_result = collect_sorted_rows(
        imputation.impute_main_meter(perturbed_df, LAST_DAY), *columns
    )
    assert [row[3] for row in perturbed_result] == pytest.approx(
        [row[3] for row in result], rel=1e-12
    )


def test_forecast_and_imputation_outperform_mean_baseline(spark, medium_data):
    assert (
        error_ratio(models.forecast_day_ahead(spark, medium_data), "forecast_wh") <= 0.5
    )
    assert (
        error_ratio(models.impute_main_meter(spark, medium_data), "estimate_wh") <= 0.3
    )


@pytest.fixture(scope="module")
def two_kinds_of_circuit(spark):
    """Generate buildings that mix night lighting and office load. IDs >= 100 have no sub-meters."""
    rng = np.random.default_rng(3)
    night_shares = dict(enumerate(rng.uniform(0.1, 0.9, 30))) | {100: 0.2, 101: 0.8}
    rows = []
    for building_id, share in night_shares.items():
        for hour in range(7 * 24):
            night_load = 2 * share * (hour % 24 < 12) * rng.uniform(950, 1050)
            office_load = 2 * (1 - share) * (hour % 24 >= 12) * rng.uniform(950, 1050)
            meter_names = ["Sub_1", "Sub_2"][:: 1 if building_id % 2 else -1]
            subs = (
                dict(zip(meter_names, (night_load, office_load)))
                if building_id < 100
                else {}
            )
            rows.append(
                reading(
                    building_id,
                    make_timestamp("00:00") + timedelta(hours=hour),
                    night_load + office_load,
                    **subs,
                )
            )
    rows += [
        reading(0, make_timestamp("00:00"), None, Sub_3=0.0, Sub_4=5.0),
        reading(102, make_timestamp("00:00"), 40.0),
    ]
    catalog_df = make_df(
        spark, "building_layouts", [layout(0, "Sub_1", "Sub_9"), layout(100)]
    )
    return make_df(spark, "meter_readings", rows), catalog_to_layouts(catalog_df)


def test_labels_depend_on_load_profile_not_meter_number(two_kinds_of_circuit):
    result_df = circuits.unify_submeter_labels(*two_kinds_of_circuit, n_kinds=2)
    labels = {
        row[:2]: row[2]
        for row in collect_sorted_rows(result_df, "building_id", "meter", "label")
    }
    (night_label,) = {labels[b, "Sub_1" if b % 2 else "Sub_2"] for b in range(30)}
    (office_label,) = {labels[b, "Sub_2" if b % 2 else "Sub_1"] for b in range(30)}
    assert night_label != office_label
    assert [labels[0, f"Sub_{n}"] for n in (3, 4, 9)] == [
        "idle",
        "too_little_data",
        "no_data",
    ]


def test_disaggregation_recovers_load_shares_of_unseen_buildings(two_kinds_of_circuit):
    result_pdf = circuits.disaggregate_main_meter(
        *two_kinds_of_circuit, n_kinds=2
    ).toPandas()
    assert result_pdf.groupby("building_id").share.sum().to_dict() == pytest.approx(
        {100: 1, 101: 1, 102: 1}
    )
    peak_hour = result_pdf.label.str.extract(r"(\d+)h")[0].astype(float)
    night_shares = result_pdf[peak_hour < 12].set_index("building_id").share
    assert night_shares.to_dict() == pytest.approx(
        {100: 0.2, 101: 0.8, 102: 0.5}, abs=0.06
    )
