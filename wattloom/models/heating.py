"""Linear regression of each building's load on heating degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from wattloom.functions.times import utc_date, utc_hour
from wattloom.functions.values import is_finite
from wattloom.operators.loads import valid_temperatures

# The outdoor temperature, in degrees Celsius, below which buildings need heating.
HEATING_THRESHOLD = 15.5
# A variable whose range is below this is treated as constant.
_FLAT_TOLERANCE = 0.001


def temperature_response(
    readings: DataFrame,
    weather_samples: DataFrame,
    min_hours: int = 18,
    min_days: int = 3,
) -> DataFrame:
    """Fit daily mean load = `base_wh` + `wh_per_degree` * heating degrees, for each building.

    A day is included if loads and temperatures each cover at least `min_hours` hours. The fit is
    null if heating degrees are constant, and `r_squared` is null if the load is constant.
    """

    def compute_daily_means(
        df: DataFrame, time_column: str, value_column: str
    ) -> DataFrame:
        hour_bit = call_function("shiftleft", lit(1), utc_hour(time_column))
        daily_stats = df.groupBy("building_id", utc_date(time_column).alias("day")).agg(
            avg(value_column).alias(value_column),
            bit_count(bit_or(hour_bit)).alias("n_hours"),
        )
        return daily_stats.filter(col("n_hours") >= min_hours).drop("n_hours")

    loads = compute_daily_means(readings.filter(is_finite("gen")), "reading_ts", "gen")
    weather = compute_daily_means(
        valid_temperatures(weather_samples), "sample_ts", "temperature"
    )
    y = col("gen")
    x = greatest(HEATING_THRESHOLD - col("temperature"), lit(0.0))

    def guard_degenerate_fit(
        statistic: Column, constant_load_fallback: Column | None
    ) -> Column:
        x_varies, y_varies = (
            F.max(value) - F.min(value) >= _FLAT_TOLERANCE for value in (x, y)
        )
        return when(x_varies & y_varies, statistic).when(
            x_varies, constant_load_fallback
        )

    fits = (
        loads.join(weather, ["building_id", "day"])
        .groupBy("building_id")
        .agg(
            count("*").cast("int").alias("n_days"),
            guard_degenerate_fit(regr_intercept(y, x), avg(y)).alias("base_wh"),
            guard_degenerate_fit(regr_slope(y, x), lit(0.0)).alias("wh_per_degree"),
            guard_degenerate_fit(regr_r2(y, x), None).alias("r_squared"),
        )
    )
    return fits.filter(col("n_days") >= min_days)
