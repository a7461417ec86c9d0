"""Day-ahead forecasts of each building's hourly load."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    HOURS_PER_DAY,
    add_seconds,
    timestamp_literal,
    is_weekend,
    utc_date,
    utc_hour,
)
from wattloom.functions.values import finite_or_null
from wattloom.operators.loads import hourly_loads

# The weight of a past day decays exponentially with a one-week half-life, and is reduced further
# if its day type (workday or weekend) differs from that of the forecast day.
_HALF_LIFE_DAYS = 7
_OTHER_DAY_TYPE_WEIGHT = 0.05
_MIN_WEIGHT = 1e-9
# Fraction of the total weight trimmed from each tail to exclude spikes and outages.
_TRIM_FRACTION = 0.25


def forecast_day_ahead(
    readings: DataFrame, day: date, min_hours: int = 48
) -> DataFrame:
    """Forecast the 24 hourly loads of a UTC day from earlier readings.

    `forecast_wh` is a trimmed, weighted mean of the building's loads at the same hour on earlier
    days. For evaluation, the output includes `baseline_wh`, the mean of all earlier hourly loads,
    and `actual_wh`, if known. Buildings with fewer than `min_hours` earlier loads are excluded.
    """
    day_start = timestamp_literal(datetime.combine(day, time()))
    in_range = readings.filter(
        col("reading_ts") < add_seconds(day_start, HOURS_PER_DAY * SECONDS_PER_HOUR)
    )
    hourly_stats = _aggregate_by_hour_of_day(hourly_loads(in_range), day_start)

    entry = struct("hour", struct("actual_wh", "forecast_wh"))
    building_stats = hourly_stats.groupBy("building_id").agg(
        F.sum("n_past").alias("n_past"),
        try_divide(F.sum("past_wh"), F.sum("n_past")).alias("baseline_wh"),
        map_from_entries(collect_list(entry)).alias("by_hour"),
    )
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    hour_values = try_element_at("by_hour", "hour")
    forecast = coalesce(
        finite_or_null(hour_values["forecast_wh"]),
        finite_or_null("baseline_wh"),
        lit(0.0),
    )
    return (
        building_stats.filter(col("n_past") >= min_hours)
        .withColumn("hour", all_hours)
        .select(
            "building_id",
            add_seconds(day_start, col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            hour_values["actual_wh"].alias("actual_wh"),
            "baseline_wh",
            forecast.alias("forecast_wh"),
        )
    )


def _aggregate_by_hour_of_day(loads: DataFrame, day_start: Column) -> DataFrame:
    """Compute past load totals, the actual load and the forecast per building and `hour`."""
    is_past = col("hour_start") < day_start
    load = col("load_wh")
    weight = col("weight")

    recency_weight = F.pow(
        0.5, datediff(utc_date(day_start), utc_date("hour_start")) / _HALF_LIFE_DAYS
    )
    same_day_type = is_weekend("hour_start") == is_weekend(day_start)
    day_type_weight = when(same_day_type, 1).otherwise(_OTHER_DAY_TYPE_WEIGHT)
    weighted = loads.withColumns(
        {
            "hour": utc_hour("hour_start"),
            "weight": when(
                is_past, greatest(recency_weight, lit(_MIN_WEIGHT)) * day_type_weight
            ),
        }
    )

    running_window = Window.partitionBy("building_id", "hour").orderBy(
        "load_wh", "hour_start"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition by building so the window and all later aggregations share one shuffle.
    ranked = weighted.repartition("building_id").withColumns(
        {
            "reached": F.sum(weight).over(running_window),
            "total": F.sum(weight).over(full_window),
        }
    )
    upper = least("reached", col("total") * (1 - _TRIM_FRACTION))
    lower = greatest(col("reached") - weight, col("total") * _TRIM_FRACTION)
    trimmed_weight = when(is_past & (upper > lower), upper - lower)
    return ranked.groupBy("building_id", "hour").agg(
        count(weight).alias("n_past"),
        F.sum(when(is_past, load)).alias("past_wh"),
        F.max(when(~is_past, load)).alias("actual_wh"),
        try_divide(F.sum(trimmed_weight * load), F.sum(trimmed_weight)).alias(
            "forecast_wh"
        ),
    )
