"""Recompute averages in batch after a history correction or a window configuration change."""

from pyspark.sql import DataFrame

from wattloom.functions.values import round_half_even, round_half_up, truncate
from wattloom.operators.averages import Windows, windowed_mean
from wattloom.sources import schemas
from wattloom.sources.history import open_averages_by_date
from wattloom.sources.tables import Table

BACKFILLED_AVERAGES_SCHEMA = f"{schemas.MEANS}, gen_avg bigint, gen_avg_half_even bigint, gen_avg_truncated bigint"


def backfill_averages(
    readings: DataFrame, path: str, windows: Windows = Windows()
) -> Table:
    """Overwrite an averages table with the event-time sliding averages of `readings`.

    In addition to `gen_avg`, rows include the unrounded mean and a column per other rounding rule.
    """
    rounded_columns = {
        "gen_avg": round_half_up("gen_mean"),
        "gen_avg_half_even": round_half_even("gen_mean"),
        "gen_avg_truncated": truncate("gen_mean"),
    }
    averages = open_averages_by_date(
        readings.sparkSession, path, BACKFILLED_AVERAGES_SCHEMA
    )
    averages.replace(windowed_mean(readings, windows).withColumns(rounded_columns))
    return averages
