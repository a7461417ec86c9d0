"""Deduplication, time rescaling and batching of full reading histories (batch only)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, transform

from wattloom.functions.times import SECONDS_PER_SLOT, SLOTS_PER_DAY, rescale_time
from wattloom.functions.values import finite_or_null
from wattloom.operators.skew import with_row_number, tiebreaker

READING_KEY = ["building_id", "reading_ts"]


def deduplicate_readings(readings: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first row per building and timestamp, sorted by `order_by`.

    Spark also applies the limit before the shuffle, so a heavily duplicated reading is shuffled
    only once per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*READING_KEY).orderBy(*order_by)
    )
    return readings.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest arrival. Null arrival times count as oldest.

    Ties are broken by the higher message id (nulls last), and then by the greater main-meter
    value.
    """
    message_order = [desc("message_id")] if "message_id" in readings.columns else []
    return deduplicate_readings(
        readings, desc("arrival_ts"), *message_order, finite_or_null("gen").desc()
    )


def first_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest arrival."""
    return deduplicate_readings(readings, "arrival_ts", "message_id")


def find_new_readings(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the candidates whose building and timestamp are not in `history`."""
    return candidates.join(
        history.select(*READING_KEY).distinct(), READING_KEY, "left_anti"
    )


def first_observation(readings: DataFrame) -> DataFrame:
    """Return a single row with `history_start`, the earliest reading timestamp."""
    return readings.agg(F.min("reading_ts").alias("history_start"))


def sort_chronologically(df: DataFrame, *tiebreak_columns: str) -> DataFrame:
    """Add `place`, a global 1-based row number ordered by `reading_ts` and `tiebreak_columns`.

    Unlike an unpartitioned window, this distributes the sort across many tasks.
    """
    numbered = with_row_number(
        df.withColumn("_all", lit(0)), ["_all"], ["reading_ts", *tiebreak_columns]
    )
    return numbered.select(*df.columns, col("row_no").alias("place"))


def retime_readings(
    readings: DataFrame, start: datetime | str, step: int, scale_values: bool = False
) -> DataFrame:
    """Add `new_ts`: the history begins at `start` and each quarter hour lasts `step` seconds.

    Gaps are scaled proportionally. With `scale_values`, energy is scaled by the same factor as
    time, so power stays the same.
    """
    origin = first_observation(readings).scalar()
    retimed = readings.withColumn("_origin", origin)
    retimed = retimed.withColumn(
        "new_ts", rescale_time("reading_ts", "_origin", start, step)
    )
    if scale_values:
        factor = step / SECONDS_PER_SLOT
        subs = transform("subs", lambda sub: sub.withField("wh", sub["wh"] * factor))
        retimed = retimed.withColumns({"gen": col("gen") * factor, "subs": subs})
    return retimed.drop("_origin")


def assign_batch_numbers(
    readings: DataFrame, batch_size: int = SLOTS_PER_DAY
) -> DataFrame:
    """Add a 1-based `batch_no` per building, with `batch_size` readings per batch in time order."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one row, not {batch_size}")
    order_by = ["reading_ts", tiebreaker(readings, "arrival_ts", "gen")]
    numbered = with_row_number(readings, ["building_id"], order_by)
    batch_no = expr(f"(row_no - 1) div {batch_size:d} + 1")
    return numbered.withColumn("batch_no", batch_no).drop("row_no")
