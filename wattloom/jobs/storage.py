"""Write a history in layouts suited to different access patterns. Reruns replace prior output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit

from wattloom.functions.times import SLOTS_PER_DAY
from wattloom.jobs.maintenance import quarantine_new_rejects
from wattloom.operators.catalog import KEY_FIELDS
from wattloom.operators.history import assign_batch_numbers
from wattloom.operators.messages import (
    SEPARATOR,
    filter_accepted,
    encode_readings,
    parse_readings,
    drop_valid_payloads,
)
from wattloom.operators.reshape import (
    MAX_METER_COLUMNS,
    climate_cells,
    meter_cells,
    unified_history,
)
from wattloom.operators.skew import tiebreaker
from wattloom.sources import files, schemas
from wattloom.sources.history import (
    BuildingHistory,
    estimate_bucket_count,
    open_cell_store,
    open_history_by_date,
)
from wattloom.sources.line_files import write_text_lines
from wattloom.sources.tables import Table
from wattloom.sources.workspace import cached


def route_by_building(readings: DataFrame, path: str) -> BuildingHistory:
    """Store readings for lookups by building, in one pass for any number of buildings."""
    history = BuildingHistory(
        readings.sparkSession, path, estimate_bucket_count(readings)
    )
    history.replace(readings)
    return history


def write_building_tables(
    readings: DataFrame, layouts: DataFrame, output_dir: str
) -> str:
    """Write one CSV table per building in the catalog, with only that building's columns.

    All tables are written together, each sorted by time under `building_id=<id>`. Use this layout
    for exports to building owners; `route_by_building` needs far fewer files. Returns the
    directory of the new version.
    """
    header = concat_ws(SEPARATOR, *(lit(name) for name, _, _ in KEY_FIELDS), "meters")
    encoded_df = encode_readings(readings, layouts).filter("has_layout")
    lines_df = layouts.select("building_id", header.alias("line")).unionByName(
        encoded_df.select(
            "building_id",
            "line",
            "reading_ts",
            tiebreaker(readings, "line").alias("copy"),
        ),
        allowMissingColumns=True,
    )
    spark = readings.sparkSession
    version_path = files.get_next_version_path(spark, output_dir)
    with (
        files.publishing(spark, version_path) as staging_path,
        cached(lines_df.withColumnRenamed("line", "line_text")) as lines_df,
    ):
        write_text_lines(lines_df, staging_path, ["building_id", "reading_ts", "copy"])
    return version_path


def partition_by_date(readings: DataFrame, path: str) -> Table:
    """Store readings partitioned by date for time-range queries."""
    history = open_history_by_date(readings.sparkSession, path)
    history.replace(readings)
    return history


def write_bounded_batches(
    readings: DataFrame, path: str, batch_rows: int = SLOTS_PER_DAY
) -> Table:
    """Store readings with a `batch_no`, for a consumer that reads `batch_rows` rows at a time.

    Each batch is stored contiguously, but batches share files to avoid the small files problem.
    """
    sink = Table(readings.sparkSession, path, f"{schemas.READINGS}, batch_no bigint")
    sink.replace(assign_batch_numbers(readings, batch_rows))
    return sink


def write_unified(
    messages: DataFrame,
    layouts: DataFrame,
    path: str,
    rejects: Table,
    max_columns: int = MAX_METER_COLUMNS,
) -> Table:
    """Store messages as one wide table. See `unified_history` for `max_columns`."""
    with cached(drop_valid_payloads(parse_readings(messages, layouts))) as parsed_df:
        wide_df = unified_history(filter_accepted(parsed_df), layouts, max_columns)
        unified_table = Table(messages.sparkSession, path, wide_df.schema.toDDL())
        unified_table.replace(wide_df)
        quarantine_new_rejects(rejects, parsed_df)
    return unified_table


def write_sparse(readings: DataFrame, samples: DataFrame, path: str) -> Table:
    """Store meter values as sparse cells, then append climate values without a schema change."""
    cell_store = open_cell_store(readings.sparkSession, path)
    cell_store.replace(meter_cells(readings))
    cell_store.append(climate_cells(samples))
    return cell_store
