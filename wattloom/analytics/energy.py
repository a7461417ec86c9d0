"""Energy and demand reports.

Most start from 15-minute slot loads, so a per-building window has at most 96 rows per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_seconds,
    var_pop,
    when,
    zeroifnull,
)

from wattloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_SLOT,
    SLOTS_PER_DAY,
    SECONDS_PER_WEEK,
    add_seconds,
    iso_weekday,
    period_index,
    utc_date,
    utc_hour,
)
from wattloom.functions.values import finite_or_null, is_finite, whole_wh
from wattloom.operators.history import first_observation
from wattloom.operators.loads import (
    daily_energy,
    slot_loads,
    valid_temperatures,
    integer_slot_loads,
)
from wattloom.operators.reshape import meter_values
from wattloom.operators.skew import (
    is_percentile_rank,
    with_row_number,
    with_running_aggregates,
    tiebreaker,
)

UNMETERED = "Unmetered"


def _safe_ratio(numerator: Column | str, denominator: str) -> Column:
    return when(col(denominator) > 0, try_divide(numerator, denominator))


def _slot_wh_to_kw(slot_wh: Column) -> Column:
    return slot_wh * (SECONDS_PER_HOUR // SECONDS_PER_SLOT) / 1000


def building_summary(readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute counts, mean and time range for every building that has readings or a layout."""
    values = readings.select("building_id", "reading_ts", whole_wh("gen").alias("gen"))
    summary = (
        values.unionByName(layouts.select("building_id"), allowMissingColumns=True)
        .groupBy("building_id")
        .agg(
            count("reading_ts").alias("n_readings"),
            count("gen").alias("n_values"),
            avg("gen").alias("gen_mean"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
        )
    )
    return summary.withColumn("history_start", first_observation(readings).scalar())


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Roll up energy per building by day, week and month, with overall totals under a null id."""
    periods = create_map(
        *(lit("day"), col("reading_date")),
        *(lit("week"), trunc("reading_date", "week")),
        *(lit("month"), trunc("reading_date", "month")),
    )
    keys = ["grain", "period_start", "building_id"]
    per_building = (
        daily_energy(slot_loads(readings))
        .select("*", explode(periods).alias("grain", "period_start"))
        .groupBy(*keys)
        .agg(F.sum("n_slots").alias("n_slots"), F.sum("energy_wh").alias("energy_wh"))
    )
    return per_building.groupingSets([keys, keys[:2]], *keys).agg(
        count("*").alias("n_buildings"),
        F.sum("n_slots").alias("n_slots"),
        (F.sum("energy_wh") / 1000).alias("energy_kwh"),
    )


def submeter_breakdown(readings: DataFrame) -> DataFrame:
    """Compute the mean and main-meter share of each sub-meter and the unmetered remainder."""
    totals = (
        meter_values(readings.filter(is_finite("gen")))
        .groupBy("building_id", "meter", (col("meter_no") == 0).alias("is_main"))
        .agg(count("*").alias("n_values"), F.sum("wh").alias("total"))
    )
    window = Window.partitionBy("building_id")
    is_main = col("is_main")
    total = col("total")
    with_building_totals = totals.withColumns(
        {
            "n_readings": F.max("n_values").over(window),
            "main_total": F.sum(when(is_main, total)).over(window),
            "sub_total": F.sum(when(is_main, 0.0).otherwise(total)).over(window),
        }
    )
    component_wh = when(is_main, total - col("sub_total")).otherwise(total)
    return with_building_totals.select(
        "building_id",
        when(is_main, UNMETERED).otherwise(col("meter")).alias("meter"),
        (component_wh / col("n_readings")).alias("mean_wh"),
        _safe_ratio(component_wh, "main_total").alias("share"),
    )


def daily_peak_demand(readings: DataFrame) -> DataFrame:
    """Compute peak and base power, load factor and month-to-date peak per building and day."""
    peak = F.min(struct(-col("load_wh"), "slot_start"))
    daily_demand = (
        slot_loads(readings)
        .groupBy("building_id", utc_date("slot_start").alias("reading_date"))
        .agg(
            count("*").cast("int").alias("n_slots"),
            _slot_wh_to_kw(F.max("load_wh")).alias("peak_kw"),
            peak["slot_start"].alias("peak_start"),
            _slot_wh_to_kw(F.min("load_wh")).alias("base_kw"),
            _slot_wh_to_kw(avg("load_wh")).alias("mean_kw"),
        )
    )
    month_window = Window.partitionBy("building_id", trunc("reading_date", "month"))
    return daily_demand.withColumns(
        {
            "load_factor": _safe_ratio("mean_kw", "peak_kw"),
            "month_peak_kw": F.max("peak_kw").over(
                month_window.orderBy("reading_date")
            ),
        }
    ).drop("mean_kw")


def coincident_peak(readings: DataFrame) -> DataFrame:
    """Compute each building's share of the slot with the highest combined load on each day."""
    # The join infers this filter for only one branch. Making it explicit lets both share one scan.
    loads = integer_slot_loads(readings).filter("slot_start IS NOT NULL")
    totals = loads.groupBy("slot_start").agg(F.sum("load_wh").alias("total_wh"))
    window = Window.partitionBy(utc_date("slot_start")).orderBy(
        desc("total_wh"), "slot_start"
    )
    peaks = totals.withColumn("place", row_number().over(window)).filter("place = 1")
    return loads.join(peaks, "slot_start").select(
        utc_date("slot_start").alias("reading_date"),
        "building_id",
        col("slot_start").alias("peak_start"),
        "total_wh",
        "load_wh",
        _safe_ratio("load_wh", "total_wh").alias("share"),
    )


def top_consumers(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` buildings by energy use, with the total across all buildings."""
    daily = daily_energy(integer_slot_loads(readings))
    # Rank separately from the totals so that each task shuffles only its local top N rows.
    window = Window.partitionBy("reading_date").orderBy(
        desc("energy_wh"), "building_id"
    )
    top = daily.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    totals = daily.groupBy("reading_date").agg(F.sum("energy_wh").alias("day_total_wh"))
    return top.join(totals, "reading_date").select(
        "reading_date", "place", "building_id", "energy_wh", "n_slots", "day_total_wh"
    )


def weekly_load_profile(readings: DataFrame) -> DataFrame:
    """Compute slot load statistics per building, UTC weekday and hour.

    A group grows by four loads a week, so it is small enough to collect for an exact median.
    """
    weekday = iso_weekday("slot_start")
    hour = utc_hour("slot_start")
    hourly_stats = (
        slot_loads(readings)
        .groupBy("building_id", weekday.alias("iso_weekday"), hour.alias("hour_of_day"))
        .agg(
            count("*").alias("n_slots"),
            avg("load_wh").alias("mean_wh"),
            sort_array(collect_list("load_wh")).alias("loads"),
        )
    )
    return hourly_stats.selectExpr(
        "* EXCEPT (loads)",
        "(loads[(n_slots - 1) div 2] + loads[n_slots div 2]) / 2 AS median_wh",
        "loads[0] AS min_wh",
        "loads[n_slots - 1] AS max_wh",
    )


def week_over_week_energy(readings: DataFrame) -> DataFrame:
    """Compare each building's daily energy with a week earlier, over slots present on both days."""
    window = Window.partitionBy(
        "building_id", pmod(unix_seconds("slot_start"), SECONDS_PER_WEEK)
    )
    prior = lag(struct("slot_start", "load_wh")).over(window.orderBy("slot_start"))
    matched = (
        slot_loads(readings)
        .withColumn("prior", prior)
        .filter(add_seconds("prior.slot_start", SECONDS_PER_WEEK) == col("slot_start"))
    )
    daily = matched.groupBy(
        "building_id", utc_date("slot_start").alias("reading_date")
    ).agg(
        count("*").cast("int").alias("n_slots"),
        F.sum("load_wh").alias("energy_wh"),
        F.sum("prior.load_wh").alias("prior_wh"),
    )
    return daily.withColumn("ratio", _safe_ratio("energy_wh", "prior_wh"))


def load_duration_curve(readings: DataFrame, step_percent: int = 5) -> DataFrame:
    """Return the load each building reaches or exceeds for 0, 5, ..., 100 percent of the time."""
    rank_window = Window.partitionBy("building_id").orderBy(desc("load_wh"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = slot_loads(readings).withColumns(
        {
            "rank": row_number().over(rank_window),
            "n_slots": count("*").over(full_window),
        }
    )
    # Rank r covers the percentages p with r - 1 < p * n / 100 <= r, and rank 1 also covers 0.
    step = f"{step_percent:d}"
    percent_ranges = ranked.selectExpr(
        "*",
        f"IF(rank = 1, 0, (rank - 1) * 100L div (n_slots * {step}) + 1) * {step} AS lowest",
        "rank * 100L div n_slots AS highest",
    ).filter("lowest <= highest")
    return percent_ranges.selectExpr(
        "building_id",
        f"explode(sequence(int(lowest), int(highest), {step})) AS time_percent",
        "n_slots",
        "load_wh",
    )


def load_spikes(
    readings: DataFrame, threshold: float = 4.0, min_periods: int = 48
) -> DataFrame:
    """Find slots more than `threshold` standard deviations from the building's prior 24-hour mean.

    The standard deviation is floored at 1 Wh, so small changes after a flat day aren't flagged.
    """
    eligible = _with_trailing_24h_stats(slot_loads(readings)).filter(
        col("n_context") >= min_periods
    )
    z_score = expr("(load_wh - context_mean) / greatest(context_stddev, 1)")
    spikes = eligible.withColumn("score", z_score).filter(F.abs("score") > threshold)
    return spikes.drop("context_stddev")


def _with_trailing_24h_stats(loads: DataFrame) -> DataFrame:
    """Add the count, mean and sample standard deviation of the building's prior 24 hours of loads.

    Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    The last 24 hours are split into two expanding frames, today so far and the rest of yesterday,
    whose moments are then merged. Values are never subtracted from a running total, so a huge
    spike cannot cause precision loss in later results.
    """
    slot = period_index("slot_start", SECONDS_PER_SLOT)
    exploded = loads.withColumn("days_ago", explode(lit([0, 1]))).withColumns(
        {
            "day": period_index("slot_start", SECONDS_PER_DAY) + col("days_ago"),
            "turn": pmod(slot, SLOTS_PER_DAY) * 2 + col("days_ago"),
        }
    )
    for days_ago, sort_order in enumerate([asc("turn"), desc("turn")]):
        window = Window.partitionBy("building_id", "day").orderBy(sort_order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        load = when(col("days_ago") == days_ago, col("load_wh"))
        moments = {"n": count(load), "sum": F.sum(load), "variance": var_pop(load)}
        exploded = exploded.withColumns(
            {
                f"{name}{days_ago}": zeroifnull(m.over(window))
                for name, m in moments.items()
            }
        )
    between_group_ss = (
        "zeroifnull(try_divide(pow(sum0 * n1 - sum1 * n0, 2), n0 * n1 * (n0 + n1)))"
    )
    sum_of_squares = f"n0 * variance0 + n1 * variance1 + {between_group_ss}"
    return exploded.filter("days_ago = 0").selectExpr(
        *loads.columns,
        "int(n0 + n1) AS n_context",
        "try_divide(sum0 + sum1, n0 + n1) AS context_mean",
        f"sqrt(try_divide({sum_of_squares}, n0 + n1 - 1)) AS context_stddev",
    )


def percentile_limits(readings: DataFrame, percent: int = 99) -> DataFrame:
    """Compute `limit_wh`, an exact nearest-rank percentile of each building's main-meter values."""
    values = readings.filter(is_finite("gen")).select(
        "building_id", "gen", tiebreaker(readings, "reading_ts").alias("copy")
    )
    ranked = with_row_number(values, ["building_id"], ["gen", "copy"], "n_values")
    percentile_rows = ranked.filter(is_percentile_rank(percent, "n_values"))
    return percentile_rows.select("building_id", col("gen").alias("limit_wh"))


def readings_with_temperature(
    readings: DataFrame, samples: DataFrame, max_age: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """As-of join each reading to its building's latest temperature, at most `max_age` seconds old.

    Readings and samples are unioned, and the latest sample is forward-filled. This takes one sort
    regardless of either side's sampling rate, whereas a range join would produce every pair.
    """
    sample_events = valid_temperatures(samples).select(
        "building_id",
        col("sample_ts").alias("reading_ts"),
        lit(False).alias("is_reading"),
        tiebreaker(samples, "temperature").alias("copy"),
        struct("sample_ts", "temperature").alias("sample"),
    )
    reading_events = readings.select(
        "building_id",
        "reading_ts",
        lit(True).alias("is_reading"),
        tiebreaker(readings, "gen").alias("copy"),
        finite_or_null("gen").alias("gen"),
    )
    events = sample_events.unionByName(reading_events, allowMissingColumns=True)
    sort_keys = ["reading_ts", "is_reading", "copy"]
    filled = with_running_aggregates(
        events, ["building_id"], sort_keys, maxima={"latest": col("sample")}
    )
    is_fresh = col("reading_ts") <= add_seconds("latest.sample_ts", max_age)
    enriched = filled.filter("is_reading").withColumn(
        "latest", when(is_fresh, col("latest"))
    )
    return enriched.select("building_id", "reading_ts", "gen", "latest.*")
