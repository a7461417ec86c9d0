"""Expose the history and averages tables as typed SQL views for analysts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.operators.reshape import select_meter_columns
from wattloom.sources.history import read_building
from wattloom.sources.tables import Table


def register_tables(
    history: Table,
    averages: Table,
    layouts: DataFrame,
    building_ids: Iterable[int] = (),
    prefix: str = "",
) -> list[str]:
    """Register temporary views in the session and return their names without the `prefix`.

    `history`       timestamp, building_id, Gen, subs, and reading_date if partitioned by date
    `averages`      window_start, building_id, Gen_Avg
    `building<id>`  timestamp, building_id and that building's meter columns, in layout order

    No data is copied: each building view filters the shared history table. A building without
    readings gets an empty view, and a building without a layout is skipped.
    """
    readings = history.read()
    date_cols = [name for name in readings.columns if name == "reading_date"]
    views = {
        "history": readings.selectExpr(
            "reading_ts", "building_id", "gen AS Gen", "subs", *date_cols
        ),
        "averages": averages.read().selectExpr(
            "window_start", "building_id", "gen_avg AS Gen_Avg"
        ),
    }
    requested_layouts = layouts.filter(col("building_id").isin(list(building_ids)))
    for building_id, meters in sorted(
        requested_layouts.select("building_id", "meters").collect()
    ):
        building_readings = read_building(history, building_id, readings)
        views[f"building{building_id}"] = select_meter_columns(
            building_readings, meters
        )
    for name, df in views.items():
        view = df.withColumnRenamed("reading_ts", "timestamp")
        view.createOrReplaceTempView(f"`{prefix}{name}`")
    return list(views)
