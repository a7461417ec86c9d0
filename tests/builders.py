"""Helpers for building test inputs and inspecting results."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattloom.functions.times import as_utc

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_MESSAGE_COLUMNS = {
    "message_id": _LONG,
    "arrival_ts": _TIMESTAMP,
    "payload": pa.binary(),
}
_TABLE_COLUMNS = {
    "meter_readings": {
        "building_id": _LONG,
        "reading_ts": _TIMESTAMP,
        "arrival_ts": _TIMESTAMP,
        "gen": _DOUBLE,
        "subs": pa.list_(pa.struct({"meter": _TEXT, "wh": _DOUBLE})),
    },
    "building_layouts": {
        "building_id": _LONG,
        "schema_fields": pa.list_(
            pa.struct({"name": _TEXT, "type": _TEXT, "mode": _TEXT})
        ),
    },
    "layout_additions": {
        "change_id": _LONG,
        "building_id": _LONG,
        "effective_ts": _TIMESTAMP,
        "meter": _TEXT,
    },
    "meter_messages": _MESSAGE_COLUMNS,
    "mean_messages": _MESSAGE_COLUMNS,
    "export_lines": {"export_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "archive_lines": {
        "archive_id": _LONG,
        "line_no": _LONG,
        "first_building_id": _LONG,
        "line_text": _TEXT,
    },
    "climate_samples": {
        "building_id": _LONG,
        "sample_ts": _TIMESTAMP,
        "sensor": _TEXT,
        "reading": _DOUBLE,
    },
}

DAY = "2024-04-01"


def make_timestamp(time_of_day: str, days: int = 0) -> datetime:
    """Return the UTC timestamp for `time_of_day` (e.g. `00:15`) on `DAY`, offset by `days`."""
    return as_utc(f"{DAY} {time_of_day}") + timedelta(days=days)


def reading(building_id, reading_ts, gen, arrival=None, **subs) -> tuple:
    return building_id, reading_ts, arrival, gen, list(subs.items())


def layout(building_id, *sub_meters) -> tuple:
    key_fields = [
        ("timestamp", "TIMESTAMP", "REQUIRED"),
        ("building_id", "INTEGER", "REQUIRED"),
    ]
    return building_id, key_fields + [
        (name, "FLOAT", "NULLABLE") for name in ("Gen", *sub_meters)
    ]


def export_header(*buildings: tuple) -> str:
    """Build an export header line from `(building_id, *sub_meter_ids)` tuples."""
    columns = ["Timestamp"]
    for building_id, *sub_meter_ids in buildings:
        columns.append(f"{building_id}_Main Meter_Active energy")
        columns += [
            f"{building_id}_Sub Meter Id{n}_Active energy" for n in sub_meter_ids
        ]
    return ";".join(columns)


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = _TABLE_COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def make_df(spark, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_single_column_df(
    spark, values: list, data_type: pa.DataType = _TEXT
) -> DataFrame:
    """Create a DataFrame with a single `value` column."""
    return spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))


def make_file_lines_df(spark, files: dict[int, list[str]]) -> DataFrame:
    rows = [
        (i, n, line) for i, lines in files.items() for n, line in enumerate(lines, 1)
    ]
    return make_df(spark, "export_lines", rows).withColumnRenamed(
        "export_id", "file_id"
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with timestamps converted to UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [
        tuple(as_utc(v) if isinstance(v, datetime) else v for v in record.values())
        for record in records
    ]
    return sorted(rows, key=lambda row: [(v is not None, _to_sortable(v)) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sortable(value):
    return str(value) if isinstance(value, list | dict) else value
