"""Data quality checks for missing, stuck, implausible and unregistered meter values."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from wattloom.functions.times import (
    SECONDS_PER_SLOT,
    SLOTS_PER_DAY,
    add_seconds,
    period_index,
    utc_date,
)
from wattloom.functions.values import array_sum, finite_or_null, is_finite, whole_wh
from wattloom.operators import wide
from wattloom.operators.history import READING_KEY
from wattloom.operators.loads import slot_loads
from wattloom.operators.reshape import unpivot_meters
from wattloom.operators.skew import TASK_BYTES, bounded_tasks
from wattloom.sources.workspace import materialize


def validate_exports(exports: DataFrame) -> DataFrame:
    """Report each file's header validity, data line counts by error type, and time range."""
    is_data = expr(wide.IS_DATA)
    reason = col("reason")
    is_valid = is_data & reason.isNull()
    count_conditions = {
        "n_bad_width": reason == "bad_width",
        "n_bad_time": reason == "bad_time",
        "n_bad_value": reason == "bad_value",
        "n_good": is_valid,
    }
    per_timestamp = (
        wide.normalize_export(exports)
        .groupBy(
            "file_id",
            expr("header_ok IS TRUE").alias("header_ok"),
            when(is_valid, col("reading_ts")).alias("good_ts"),
        )
        .agg(
            count_if(is_data).alias("n_lines"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    metrics = {name: F.sum(name) for name in count_conditions} | {
        "n_repeated": F.sum("n_good") - count("good_ts"),
        "first_ts": F.min("good_ts"),
        "last_ts": F.max("good_ts"),
    }
    return per_timestamp.groupBy("file_id", "header_ok").agg(
        F.sum("n_lines").alias("n_lines"),
        *(when(col("header_ok"), value).alias(name) for name, value in metrics.items()),
    )


def layout_conformance(readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count readings where each registered or observed sub-meter is populated, blank or absent.

    `meter_no` is null for unregistered meters.
    """
    # Every reading has exactly one main-meter row, kept under a null name to count the readings.
    observed = unpivot_meters(readings).select(
        "building_id",
        when(col("meter_no") > 0, col("meter")).alias("meter"),
        isnotnull(finite_or_null("wh")).alias("has_value"),
    )
    registered = layouts.select(
        "building_id", posexplode("meters").alias("meter_no", "meter")
    )
    meter_counts = (
        observed.unionByName(
            registered.filter("meter_no > 0"), allowMissingColumns=True
        )
        .groupBy("building_id", "meter")
        .agg(
            F.max("meter_no").alias("meter_no"),
            count("has_value").alias("n_listed"),
            count_if("has_value").alias("n_values"),
        )
    )
    n_readings = F.max("n_listed").over(Window.partitionBy("building_id"))
    return meter_counts.select(
        "building_id",
        "meter",
        "meter_no",
        "n_values",
        (col("n_listed") - col("n_values")).alias("n_blank"),
        (n_readings - col("n_listed")).alias("n_absent"),
    ).filter("meter IS NOT NULL")


def daily_completeness(
    readings: DataFrame, layouts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the fraction of each day's 15-minute slots that have a main-meter value.

    Every building in the catalog gets a row for each date from `start_date` to `end_date`, even
    without readings. Populated slots are tracked in two 48-bit masks to avoid a distinct count.
    """
    half_day_slots = SLOTS_PER_DAY // 2
    slot = pmod(period_index("reading_ts", SECONDS_PER_SLOT), SLOTS_PER_DAY).cast("int")
    observed = readings.select(
        "building_id",
        utc_date("reading_ts").alias("reading_date"),
        "reading_ts",
        when(is_finite("gen"), slot).alias("slot"),
    )
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias("reading_date")
    padded = observed.unionByName(
        layouts.select("building_id", date_spine), allowMissingColumns=True
    )

    slot_bit = expr(f"shiftleft(1L, slot % {half_day_slots})")
    n_am_slots, n_pm_slots = (
        bit_count(bit_or(when(in_half, slot_bit).otherwise(0)))
        for in_half in (col("slot") < half_day_slots, col("slot") >= half_day_slots)
    )
    daily_counts = padded.groupBy("building_id", "reading_date").agg(
        count("reading_ts").alias("n_rows"), (n_am_slots + n_pm_slots).alias("n_slots")
    )
    return daily_counts.withColumn("completeness", col("n_slots") / SLOTS_PER_DAY)


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of slots with no main-meter value between two populated slots."""
    populated_slots = readings.filter(is_finite("gen")).select(
        "building_id", period_index("reading_ts", SECONDS_PER_SLOT).alias("slot")
    )
    next_slot = lead("slot").over(Window.partitionBy("building_id").orderBy("slot"))
    return (
        populated_slots.distinct()
        .withColumn("next_slot", next_slot)
        .filter("next_slot > slot + 1")
        .selectExpr(
            "building_id",
            f"timestamp_seconds((slot + 1) * {SECONDS_PER_SLOT}) AS gap_start",
            f"timestamp_seconds(next_slot * {SECONDS_PER_SLOT}) AS gap_end",
            "next_slot - slot - 1 AS n_slots",
        )
    )


def fill_short_gaps(readings: DataFrame, max_slots: int = 8) -> DataFrame:
    """Return slot loads with gaps of up to `max_slots` slots filled by linear interpolation."""
    window = Window.partitionBy("building_id").orderBy("slot_start")
    slot = period_index("slot_start", SECONDS_PER_SLOT)
    loads = slot_loads(readings).withColumns(
        {
            "steps": lead(slot).over(window) - slot,
            "next_wh": lead("load_wh").over(window),
        }
    )
    steps = col("steps")
    step = col("step")
    load = col("load_wh")
    n_to_fill = when(steps <= max_slots + 1, steps - 1).otherwise(0)
    interpolated_load = load + (col("next_wh") - load) * step / steps
    return loads.withColumn("step", explode(sequence(lit(0), n_to_fill))).select(
        "building_id",
        add_seconds("slot_start", step * SECONDS_PER_SLOT).alias("slot_start"),
        when(step > 0, interpolated_load).otherwise(load).alias("load_wh"),
        (step > 0).alias("interpolated"),
    )


def stuck_meter_runs(readings: DataFrame, min_slots: int = 8) -> DataFrame:
    """Find runs of at least `min_slots` consecutive slots with identical load."""
    # Gaps and islands: per building and load, slot index minus row number is constant in a run.
    window = Window.partitionBy("building_id", "load_wh").orderBy("slot_start")
    run_id = period_index("slot_start", SECONDS_PER_SLOT) - row_number().over(window)
    return (
        slot_loads(readings)
        .withColumn("run", run_id)
        .groupBy("building_id", "load_wh", "run")
        .agg(
            F.min("slot_start").alias("run_start"),
            add_seconds(F.max("slot_start"), SECONDS_PER_SLOT).alias("run_end"),
            count("*").alias("n_slots"),
        )
        .filter(col("n_slots") >= min_slots)
        .select("building_id", "run_start", "run_end", "n_slots", "load_wh")
    )


def submeter_balance(readings: DataFrame) -> DataFrame:
    """Find building-days where a reading's sub-meter total exceeds the main meter, in whole Wh."""
    sub_total = array_sum(transform("subs.wh", whole_wh), "long")
    excesses = readings.select(
        "building_id",
        utc_date("reading_ts").alias("reading_date"),
        (sub_total - whole_wh("gen")).alias("excess"),
        (-unix_micros("reading_ts")).alias("earliness"),
    )
    return (
        excesses.groupBy("building_id", "reading_date")
        .agg(
            count("excess").alias("n_checked"),
            count_if(col("excess") > 0).alias("n_violations"),
            F.max(struct("excess", "earliness")).alias("worst"),
        )
        .filter("n_violations > 0")
        .withColumns(
            {
                "worst_excess_wh": col("worst.excess"),
                "worst_ts": timestamp_micros(-col("worst.earliness")),
            }
        )
        .drop("worst")
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Count total rows, and timestamps with conflicting values, per building and UTC date."""
    gen = finite_or_null("gen")
    per_timestamp = readings.groupBy(*READING_KEY).agg(
        count("*").alias("n_rows"), (F.min(gen) < F.max(gen)).alias("in_conflict")
    )
    return per_timestamp.groupBy(
        "building_id", utc_date("reading_ts").alias("reading_date")
    ).agg(F.sum("n_rows").alias("n_rows"), count_if("in_conflict").alias("n_conflicts"))


def reconcile(history: DataFrame, topic_readings: DataFrame) -> DataFrame:
    """Count history-only, topic-only, matching and mismatched readings per building and UTC date.

    A reading matches if both sources have the same set of finite main-meter values for it.
    Grouping keys are nearly unique, so the counts are computed in small tasks and materialized.
    """
    history_flag, topic_flag = 1, 2
    both_flags = history_flag | topic_flag
    history_values, topic_values = (
        df.select(
            *READING_KEY, finite_or_null("gen").alias("gen"), lit(flag).alias("sides")
        )
        for df, flag in ((history, history_flag), (topic_readings, topic_flag))
    )
    source_mask = col("sides")
    per_value = (
        history_values.union(topic_values)
        .groupBy(*READING_KEY, "gen")
        .agg(bit_or(source_mask).alias("sides"))
    )
    per_reading = per_value.groupBy(*READING_KEY).agg(
        bit_or(source_mask).alias("sides"),
        bool_and(isnull("gen") | (source_mask == both_flags)).alias("agree"),
    )
    daily_counts = per_reading.groupBy(
        "building_id", utc_date("reading_ts").alias("reading_date")
    ).agg(
        count_if(source_mask == history_flag).alias("n_history_only"),
        count_if(source_mask == topic_flag).alias("n_topic_only"),
        count_if((source_mask == both_flags) & col("agree")).alias("n_equal"),
        count_if((source_mask == both_flags) & ~col("agree")).alias("n_different"),
    )
    with bounded_tasks(daily_counts, TASK_BYTES):
        return materialize(daily_counts, "reconciled-days")
