"""Parse wide files: a timestamp column, then one column per meter across buildings (batch only).

    export   Timestamp;7_Main Meter_Active energy;7_Sub Meter Id3_Active energy;9_Main Meter_...
    archive  timestamp,Gen,Sub_3,Gen

Files are read as numbered lines `(file_id, line_no, line_text)`. Each header is parsed once into
`buildings`, a list of `(building_id, first_cell, meters)`, and joined to its file's lines. This
lets one job process any number of files with different schemas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    array_size,
    arrays_zip,
    broadcast,
    col,
    concat,
    exists,
    expr,
    floor,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    when,
    zip_with,
)

from wattloom.functions import text
from wattloom.functions.evaluation import evaluate_once
from wattloom.functions.values import MAIN_METER, name_sub_meters
from wattloom.operators.catalog import derive_catalog
from wattloom.operators.skew import fits_broadcast, repartition_small_input

EXPORT_SEPARATOR = ";"
ARCHIVE_SEPARATOR = ","

# Patterns for export column names and for the full header of each format.
EXPORT_TIME = "Timestamp"
EXPORT_MAIN_METER = rf"({text.ID_PATTERN})_Main Meter_Active energy"
EXPORT_SUB_METER = rf"{text.ID_PATTERN}_Sub Meter Id(\d+)_Active energy"
EXPORT_HEADER = (
    rf"{EXPORT_TIME};{EXPORT_MAIN_METER}(?:;{EXPORT_MAIN_METER}|;{EXPORT_SUB_METER})*+"
)
ARCHIVE_TIME = "timestamp"
ARCHIVE_HEADER = rf"{ARCHIVE_TIME},Gen(?:,Gen|,Sub_\d++)*+"

IS_HEADER = "line_no = 1"
IS_DATA = "line_no != 1"

# To avoid skew, a shuffle join splits a large file into one join key per this many lines.
LINES_PER_BLOCK = 2_000


def export_headers(lines: DataFrame) -> DataFrame:
    """Parse each export header into `header_ok`, an archive-format `short_header` and `buildings`.

    A building's columns must be contiguous, start with the main meter and have no duplicates.
    """
    short_header = regexp_replace("header", rf"\A{EXPORT_TIME}", ARCHIVE_TIME)
    short_header = regexp_replace(short_header, f";{EXPORT_MAIN_METER}", ",Gen")
    short_header = regexp_replace(short_header, f";{EXPORT_SUB_METER}", ",Sub_$1")

    def extract_ids(pattern: str) -> Column:
        return regexp_extract_all("header", lit(pattern)).try_cast("array<long>")

    header_fields = evaluate_once(
        spelled_right=text.matches("header", EXPORT_HEADER),
        short_header=short_header,
        owner=extract_ids(rf";({text.ID_PATTERN})_"),
        building_ids=extract_ids(f";{EXPORT_MAIN_METER}"),
    )
    headers = _header_lines(lines).select("file_id", header_fields)
    headers = headers.withColumns(
        {"meter": _meter_names(), "left_owner": array_prepend("owner", get("owner", 0))}
    )
    has_misplaced_meter = exists(
        F.slice(arrays_zip("meter", "owner", "left_owner"), 1, array_size("owner")),
        lambda column: (column["meter"] != MAIN_METER)
        & (column["owner"] != column["left_owner"]),
    )
    n_distinct = array_size(array_distinct(zip_with("owner", "meter", _qualified_name)))
    header_ok = (
        col("spelled_right")
        & ~has_misplaced_meter
        & (n_distinct == array_size("owner"))
    )
    return _parse_header_layouts(headers, header_ok, col("building_ids"))


def parse_archive_headers(
    lines: DataFrame, building_ids: DataFrame | None = None
) -> DataFrame:
    """Parse each archive header into the `export_headers` schema. Each `Gen` starts a building.

    Archives contain no building IDs. Unless `building_ids` provides them as
    `(file_id, building_ids)`, buildings get 0-based offsets from a line's `first_building_id`.
    """
    headers = _header_lines(lines).withColumnRenamed("header", "short_header")
    header_ok = text.matches("short_header", ARCHIVE_HEADER)
    n_buildings = regexp_count("short_header", lit(",Gen"))
    if building_ids is None:
        return _parse_header_layouts(
            headers, header_ok, sequence(lit(0), n_buildings - 1)
        )
    id_count_matches = array_size("building_ids").eqNullSafe(n_buildings)
    headers_with_ids = headers.join(building_ids, "file_id", "left")
    return _parse_header_layouts(
        headers_with_ids, header_ok & id_count_matches, col("building_ids")
    )


def export_layouts(lines: DataFrame) -> DataFrame:
    """Derive the layout of each building in each valid export header."""
    return derive_catalog(export_headers(lines))


def join_file_metadata(
    lines: DataFrame, file_metadata: DataFrame, how: str = "left"
) -> DataFrame:
    """Join one metadata row per file to its lines, without shuffling a large file to one task."""
    if fits_broadcast(file_metadata):
        return lines.join(broadcast(file_metadata), "file_id", how)
    join_keys = ["file_id", "_block"]
    block_lines = lines.withColumn("_block", floor(col("line_no") / LINES_PER_BLOCK))
    block_metadata = (
        block_lines.select(*join_keys)
        .distinct()
        .join(file_metadata.hint("merge"), "file_id")
    )
    return block_lines.join(block_metadata.hint("merge"), join_keys, how).drop("_block")


def exclude_files(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Drop the lines of the files listed in the single-column DataFrame `file_ids`."""
    return join_file_metadata(lines, file_ids.toDF("file_id").distinct(), "left_anti")


def validate_lines(lines: DataFrame, headers: DataFrame, separator: str) -> DataFrame:
    """Join each line to its header and add `reading_ts`, meter `cells` and a rejection `reason`.

    `reason` is null for valid data lines and headers. If a file's header is invalid or missing,
    all of its lines are rejected.
    """
    parsed_fields = evaluate_once(
        reading_ts=text.parse_time(get("fields", 0)),
        cells_ok=text.cells_are_valid("line", separator, skip=1),
    )
    reason = expr(f"""
        CASE
            WHEN header_ok IS NOT TRUE THEN 'bad_header'
            WHEN {IS_HEADER} THEN NULL
            WHEN size(fields) != n_meters + 1 THEN 'bad_width'
            WHEN reading_ts IS NULL THEN 'bad_time'
            WHEN NOT cells_ok THEN 'bad_value'
        END
        """)
    return (
        join_file_metadata(repartition_small_input(lines), headers)
        .withColumn("line", text.strip_line_ending("line_text"))
        .withColumn("fields", split("line", separator))
        .select("*", parsed_fields)
        .withColumns({"reason": reason, "cells": text.drop_first("fields", 1)})
        .drop("line", "fields", "n_meters", "cells_ok")
    )


def normalize_export(lines: DataFrame) -> DataFrame:
    """Parse export lines and validate each against its file's header."""
    return validate_lines(lines, export_headers(lines), EXPORT_SEPARATOR)


def normalize_archive(
    lines: DataFrame, building_ids: DataFrame | None = None
) -> DataFrame:
    """Parse and validate archive lines, resolving duplicate column names by position."""
    return validate_lines(
        lines, parse_archive_headers(lines, building_ids), ARCHIVE_SEPARATOR
    )


def valid_data_lines(validated: DataFrame) -> DataFrame:
    """Return the data lines that passed validation."""
    return validated.filter(f"{IS_DATA} AND reason IS NULL")


def split_by_building(validated: DataFrame, keep_refused: bool = False) -> DataFrame:
    """Explode each valid data line into one reading per building, without a shuffle.

    Each reading has `gen`, `subs` and its raw string values in `cells`. With `keep_refused`, each
    rejected line produces one row with its `reason` and `line_text`.
    """
    id_offset = "first_building_id" if "first_building_id" in validated.columns else "0"
    lines = (
        validated.filter(f"{IS_DATA} OR isnotnull(reason)")
        if keep_refused
        else valid_data_lines(validated)
    )
    rejection_exprs = (
        ["reason", "IF(reason IS NULL, NULL, line_text) AS line_text"]
        if keep_refused
        else []
    )
    per_building = lines.select(
        "*", inline_outer(when(isnull("reason"), col("buildings")))
    )
    readings = per_building.selectExpr(
        "file_id",
        "line_no",
        f"building_id + {id_offset} AS building_id",
        "reading_ts",
        "meters",
        "slice(cells, first_cell, size(meters)) AS cells",
        *rejection_exprs,
    )
    subs = name_sub_meters("meters", text.parse_cells(text.drop_first("cells", 1)))
    return readings.withColumns(
        {"gen": text.parse_cell(get("cells", 0)), "subs": subs}
    ).drop("meters")


def parse_export_readings(lines: DataFrame) -> DataFrame:
    """Parse export files into readings, each with its source `export_id` and `line_no`."""
    readings = split_by_building(normalize_export(lines))
    return readings.withColumnRenamed("file_id", "export_id").drop("cells")


def to_archive_lines(validated_exports: DataFrame) -> DataFrame:
    """Convert valid export lines to archive format. Field values and rejected lines are unchanged.

    Sort by `reading_ts` and `line_no` to get archive order: the header has a null timestamp and
    sorts first, then data lines follow chronologically. Sorting by the raw text would misorder
    lines across a UTC offset change.
    """
    comma_separated = replace(
        text.strip_line_ending("line_text"),
        lit(EXPORT_SEPARATOR),
        lit(ARCHIVE_SEPARATOR),
    )
    line = (
        when(isnotnull("reason"), col("line_text"))
        .when(expr(IS_HEADER), col("short_header"))
        .otherwise(comma_separated)
    )
    return validated_exports.select(
        "file_id", "line_no", line.alias("line_text"), "reason", "reading_ts"
    )


def _header_lines(lines: DataFrame) -> DataFrame:
    header = text.strip_line_ending("line_text").alias("header")
    return lines.filter(IS_HEADER).select("file_id", header)


def _meter_names() -> Column:
    return text.drop_first(split("short_header", ARCHIVE_SEPARATOR), 1)


def _qualified_name(owner: Column, meter: Column) -> Column:
    return concat(owner.cast("string"), meter)


def _parse_header_layouts(
    headers: DataFrame, header_ok: Column, building_ids: Column
) -> DataFrame:
    """Split each `short_header` into per-building layouts at its main meter columns."""
    start_positions = transform(
        _meter_names(), lambda meter, i: when(meter == MAIN_METER, i + 1)
    )
    groups = text.drop_first(split("short_header", ",(?=Gen)"), 1)
    layouts = transform(groups, lambda group: split(group, ARCHIVE_SEPARATOR))
    buildings = arrays_zip(building_ids, array_compact(start_positions), layouts).cast(
        "array<struct<building_id: bigint, first_cell: int, meters: array<string>>>"
    )
    header_fields = evaluate_once(
        header_ok=header_ok, n_meters=array_size(_meter_names()), buildings=buildings
    )
    return headers.select("file_id", "short_header", header_fields)
