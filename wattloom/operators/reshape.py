"""Reshape readings to wide (column per meter), long (row per meter) and sparse cell formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode

from wattloom.functions.values import MAIN_METER, all_meters, is_finite, sub_meter

# A wide table is impractical with more meter columns than this; use sparse cells instead.
MAX_METER_COLUMNS = 5_000


def select_meter_columns(readings: DataFrame, meters: Sequence[str]) -> DataFrame:
    """Select `reading_ts`, `building_id` and one column per given meter, null where missing."""
    columns = (
        (col("gen") if name == MAIN_METER else sub_meter(name)) for name in meters
    )
    keys = ["reading_ts", "building_id"]
    return readings.select(*keys, *columns).toDF(*keys, *meters)


def filter_building(
    readings: DataFrame, building_id: int, layouts: DataFrame
) -> DataFrame:
    """Return one building's readings with a column for each meter in its layout."""
    is_building = col("building_id") == building_id
    layout = layouts.filter(is_building).first()
    if layout is None:
        raise LookupError(f"building {building_id} has no layout")
    return select_meter_columns(readings.filter(is_building), layout["meters"])


def collect_meter_names(
    layouts: DataFrame, max_columns: int = MAX_METER_COLUMNS
) -> list[str]:
    """Collect the distinct meter names: main meter first, then sub-meters in numeric order."""
    distinct_meters = layouts.select(explode("meters")).distinct()
    names = {MAIN_METER, *(row[0] for row in distinct_meters.take(max_columns + 1))}
    if len(names) > max_columns:
        raise ValueError(f"over {max_columns} meter names: store sparse cells instead")
    return sorted(names, key=lambda name: (name != MAIN_METER, len(name), name))


def unified_history(
    readings: DataFrame, layouts: DataFrame, max_columns: int = MAX_METER_COLUMNS
) -> DataFrame:
    """Return all buildings in one wide table, with a column for every meter name in the catalog.

    Raises `ValueError` rather than dropping columns if there are more than `max_columns` names.
    """
    return select_meter_columns(readings, collect_meter_names(layouts, max_columns))


def unpivot_meters(readings: DataFrame) -> DataFrame:
    """Unpivot `gen` and `subs` to one row per meter: `meter_no` (0 for main), `meter` and `wh`."""
    id_columns = [name for name in readings.columns if name not in ("gen", "subs")]
    exploded = readings.select(
        *id_columns, posexplode(all_meters()).alias("meter_no", "entry")
    )
    return exploded.select(*id_columns, "meter_no", "entry.meter", "entry.wh")


def meter_values(readings: DataFrame) -> DataFrame:
    """Return one row per finite meter value."""
    return unpivot_meters(readings).filter(is_finite("wh"))


def meter_cells(readings: DataFrame) -> DataFrame:
    """Convert each finite meter value to a sparse cell."""
    return meter_values(readings).selectExpr(
        "building_id",
        "reading_ts AS cell_ts",
        "'meter' AS family",
        "meter AS cell_name",
        "wh AS cell_value",
    )


def climate_cells(samples: DataFrame) -> DataFrame:
    """Convert each finite climate sensor value to a sparse cell."""
    return samples.filter(is_finite("reading")).selectExpr(
        "building_id",
        "sample_ts AS cell_ts",
        "'climate' AS family",
        "sensor AS cell_name",
        "reading AS cell_value",
    )
