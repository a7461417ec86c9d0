"""Tests that compare approximate aggregations with exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.builders import make_timestamp, collect_sorted_rows
from tests.comparison import run_sql
from wattloom.analytics import sketches
from wattloom.plans import energy
from wattloom.plans.common_sql import MESSAGES, METER_VALUES, query


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def values(data_dir):
    return run_sql(query(METER_VALUES, "FROM meter_values"), data_dir).to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, values
):
    exact = {
        key: np.sort(group.wh)
        for key, group in values.groupby(["building_id", "meter"])
    }
    estimates = collect_sorted_rows(energy.approx_meter_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == set(exact)
    for building_id, meter, n, *quantiles in estimates:
        sorted_values = exact[building_id, meter]
        assert n == len(sorted_values)
        assert quantiles == sorted(quantiles)
        for percentile, value in zip((50, 95, 99), quantiles):
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert np.abs(ranks - percentile * n / 100).min() <= n / 200 + 1


def test_approx_active_meters_are_within_five_percent(spark, data_dir, values):
    reading_dates = values.reading_ts.dt.date
    period_starts = {
        "day": reading_dates,
        "week": reading_dates.map(lambda d: d - timedelta(d.weekday())),
    }
    exact = {
        (grain, start): (
            len(group),
            group.building_id.nunique(),
            group.groupby(["building_id", "meter"]).ngroups,
        )
        for grain in period_starts
        for start, group in values.groupby(period_starts[grain])
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(energy.approx_active_meters(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for period, (n_values, *distinct_counts) in estimates.items():
        assert n_values == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)


def test_approx_distinct_count_is_accurate_at_high_cardinality(spark):
    readings_df = spark.range(300_000).select(
        (col("id") % 200_000).alias("building_id"),
        lit(make_timestamp("00:00")).alias("reading_ts"),
        lit(1.0).alias("gen"),
        expr("array(struct('Sub_1' AS meter, 1d AS wh)) AS subs"),
    )
    for *_, n_buildings, n_meters in collect_sorted_rows(
        sketches.active_meters(readings_df)
    ):
        assert (n_buildings, n_meters) == pytest.approx((200_000, 400_000), rel=0.05)


def test_frequent_senders_match_exact_counts(spark, data_dir):
    sql = query(
        MESSAGES, "SELECT building_id FROM messages WHERE building_id IS NOT NULL"
    )
    counts = run_sql(sql, data_dir).to_pandas().building_id.value_counts()
    total = counts.sum()
    expected = sorted(
        (b, n, total) for b, n in counts.items() if n >= math.ceil(total / 100)
    )
    assert (
        collect_sorted_rows(energy.approx_frequent_senders(spark, data_dir)) == expected
    )


def test_frequent_sender_is_detected_among_many_infrequent_senders(spark):
    messages_df = spark.range(100_000, numPartitions=16).selectExpr(
        "binary(concat('x,', IF(id % 100 = 0, 0, id))) AS payload"
    )
    assert collect_sorted_rows(sketches.chatty_senders(messages_df)) == [
        (0, 1_000, 100_000)
    ]
