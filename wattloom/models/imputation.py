"""Imputation of missing main-meter values.

Each sub-meter predicts the main meter through its own linear regression, and the building's mean
load at that hour is an additional predictor. The estimate is the mean of these predictions, each
weighted by its ratio of explained to unexplained variance. This works with any subset of
sub-meters, and the hourly mean dominates when the sub-meters are weak predictors.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from wattloom.functions.times import hour_by_day_type, utc_date
from wattloom.functions.values import array_sum, finite_or_null, is_finite
from wattloom.operators.reshape import meter_values
from wattloom.operators.skew import join_dimension

# Minimum sample size for a regression. Small samples overfit, so `_SMALL_SAMPLE_PENALTY / n` is
# also added to the fraction of unexplained variance.
_SMALL_SAMPLE_PENALTY = 10


def impute_main_meter(
    readings: DataFrame, holdout_date: date | None = None, min_rows: int = 96
) -> DataFrame:
    """Compute `estimate_wh` for each reading that has sub-meter values but no main-meter value.

    Readings on `holdout_date` are excluded from training and also estimated, so the error can be
    measured against `actual_wh`. `baseline_wh` is the mean of the training rows. Buildings with
    fewer than `min_rows` training rows are excluded.
    """
    usable = readings.filter(exists("subs.wh", lambda wh: is_finite(wh))).withColumns(
        {"actual_wh": finite_or_null("gen"), "hour": hour_by_day_type("reading_ts")}
    )
    is_training = isnotnull("actual_wh")
    if holdout_date:
        is_training &= utc_date("reading_ts") != holdout_date
    models = _fit_predictors(usable.filter(is_training)).filter(col("n") >= min_rows)
    targets = join_dimension(
        usable.filter(~is_training), models, "building_id", "reading_ts", how="inner"
    )

    def predict_from_submeter(submeter: Column) -> Column:
        fit = try_element_at("lines", submeter["meter"])
        return _weighted_prediction(
            fit["weight"], fit["intercept"] + fit["slope"] * submeter["wh"]
        )

    hourly_prediction = _weighted_prediction(
        col("usual_weight"), try_element_at("usual_wh", "hour")
    )
    estimate = try_divide(array_sum("votes.weighted_wh"), array_sum("votes.weight"))
    return targets.withColumn(
        "votes",
        array_append(transform("subs", predict_from_submeter), hourly_prediction),
    ).select(
        "building_id",
        "reading_ts",
        "actual_wh",
        "baseline_wh",
        coalesce(
            finite_or_null(estimate), finite_or_null("baseline_wh"), lit(0.0)
        ).alias("estimate_wh"),
    )


def _weighted_prediction(weight: Column, prediction: Column) -> Column:
    weighted = (weight * prediction).alias("weighted_wh")
    return when(is_finite(weighted), struct(weight.alias("weight"), weighted))


def _predictor_weight(r2: Column) -> Column:
    clamped_r2 = least(greatest(r2, lit(0.0)), lit(1.0))
    return clamped_r2 / (1 - clamped_r2 + _SMALL_SAMPLE_PENALTY / col("n"))


def _fit_predictors(training: DataFrame) -> DataFrame:
    """Fit each building's sub-meter regressions (`lines`), hourly means (`usual_wh`) and weights.

    A single aggregation covers both predictors, with one group per sub-meter or main-meter hour.
    """
    y, x, n = "actual_wh", "wh", col("n")
    main_meter_hour = when(col("meter_no") == 0, col("hour")).alias("hour")
    group_stats = (
        meter_values(training)
        .groupBy("building_id", "meter", main_meter_hour)
        .agg(
            count("*").alias("n"),
            avg(y).alias("mean"),
            var_pop(y).alias("variance"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            regr_r2(y, x).alias("r2"),
        )
    )
    is_hour_group = isnotnull("hour")
    fit = struct("intercept", "slope", _predictor_weight(col("r2")).alias("weight"))

    def collect_map(condition: Column, key: str, value: Column | str) -> Column:
        return map_from_entries(collect_list(when(condition, struct(key, value))))

    def mean_over_hours(value: Column) -> Column:
        return F.sum(when(is_hour_group, n * value)) / F.sum(when(is_hour_group, n))

    building_stats = group_stats.groupBy("building_id").agg(
        F.sum(when(is_hour_group, n)).alias("n"),
        mean_over_hours(col("mean")).alias("baseline_wh"),
        mean_over_hours(col("mean") ** 2).alias("mean_square"),
        mean_over_hours(col("variance")).alias("within_hours"),
        collect_map(is_hour_group, "hour", "mean").alias("usual_wh"),
        collect_map(~is_hour_group & (n >= _SMALL_SAMPLE_PENALTY), "meter", fit).alias(
            "lines"
        ),
    )
    between_hour_variance = col("mean_square") - col("baseline_wh") ** 2
    hourly_r2 = try_divide(
        between_hour_variance, between_hour_variance + col("within_hours")
    )
    return building_stats.withColumn("usual_weight", _predictor_weight(hourly_r2))
