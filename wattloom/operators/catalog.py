"""Meter layouts: each building's meters, in the order their values are sent.

Operators take layouts as `(building_id, meters)`, with the main meter first. Values map to
meters by position, so layouts are append-only and never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from wattloom.operators.skew import Sampler, join_dimension

# The leading (name, type, mode) fields of every history schema, and the type and mode of a meter.
KEY_FIELDS = (
    ("timestamp", "TIMESTAMP", "REQUIRED"),
    ("building_id", "INTEGER", "REQUIRED"),
)
METER_FIELD = ("FLOAT", "NULLABLE")


def catalog_to_layouts(catalog: DataFrame) -> DataFrame:
    """Replace a catalog's `schema_fields` with `meters`."""
    names = col("schema_fields.name")
    meters = F.slice(names, len(KEY_FIELDS) + 1, array_size(names))
    return catalog.withColumn("meters", meters).drop("schema_fields")


def layouts_to_catalog(layouts: DataFrame) -> DataFrame:
    """Replace `meters` with the `schema_fields` of each building's history."""

    def make_schema_field(name: Column | str, data_type: str, mode: str) -> Column:
        return struct(
            lit(name).alias("name"),
            lit(data_type).alias("type"),
            lit(mode).alias("mode"),
        )

    keys = array(*(make_schema_field(*key) for key in KEY_FIELDS))
    meters = transform("meters", lambda meter: make_schema_field(meter, *METER_FIELD))
    return layouts.withColumn("schema_fields", concat(keys, meters)).drop("meters")


def attach_layout(
    df: DataFrame, layouts: DataFrame, sample: Sampler | None = None
) -> DataFrame:
    """Add the `meters` effective at each row's `reading_ts`; null for an unknown building."""
    joined = join_dimension(
        df, layouts, "building_id", spread_by="reading_ts", sample=sample
    )
    if "added_at" not in layouts.columns:
        return joined
    n_pending = array_size(F.filter("added_at", lambda ts: ts > col("reading_ts")))
    effective_meters = F.slice("meters", 1, array_size("meters") - n_pending)
    return joined.withColumn("meters", effective_meters).drop("added_at")


def with_added_meters(layouts: DataFrame, additions: DataFrame) -> DataFrame:
    """Append manually added meters, with their effective timestamps in `added_at`.

    Meters are appended in `effective_ts` order, so the layout at any time is a prefix of the final
    one. Duplicate meter names and buildings without a layout are ignored.
    """
    extended = _append_missing_meters(
        layouts, additions, turn=struct("effective_ts", "change_id")
    )
    added_at = col("added.turn.effective_ts").alias("added_at")
    return extended.filter("had_layout").select("building_id", "meters", added_at)


def derive_catalog(headers: DataFrame) -> DataFrame:
    """Extract layouts from valid headers, one row per file and building.

    `first_cell` is the 1-based index of the building's main meter among the file's meter columns.
    """
    return headers.filter("header_ok").select("file_id", inline("buildings"))


def header_columns(file_layouts: DataFrame) -> DataFrame:
    """Return one row per meter column of each file. `column_no` counts the time column as 1."""
    meters = file_layouts.select("*", posexplode("meters").alias("meter_no", "meter"))
    return meters.selectExpr(
        "file_id",
        "first_cell + meter_no + 1 AS column_no",
        "building_id",
        "meter_no",
        "meter",
    )


def merge_layouts(layouts: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Append new meters from `file_layouts` to `layouts`, in order of first appearance.

    `added_by` is parallel to `meters`: the file that introduced each, null for existing meters.
    """
    merged = _append_missing_meters(
        layouts, header_columns(file_layouts), turn=struct("file_id", "column_no")
    )
    null_padding = array_repeat(lit(None), array_size("meters") - array_size("added"))
    return merged.select(
        "building_id",
        "meters",
        concat(null_padding, "added.turn.file_id").alias("added_by"),
    )


def combine_file_layouts(file_layouts: DataFrame) -> DataFrame:
    """Return one layout per building with the union of its meters across all files."""
    empty_layouts = file_layouts.select("building_id", "meters").limit(0)
    return merge_layouts(empty_layouts, file_layouts).drop("added_by")


def find_missing_layouts(layouts: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Return the latest exported layout for each building missing from `layouts`."""
    latest_layouts = file_layouts.groupBy("building_id").agg(
        max_by("meters", "file_id").alias("meters"), F.max("file_id").alias("export_id")
    )
    return latest_layouts.join(layouts, "building_id", "left_anti")


def detect_layout_drift(layouts: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Compare each file's meters to the stored layout; report `status`, `added` and `removed`."""
    stored = layouts.select("building_id", col("meters").alias("stored"))
    joined = join_dimension(file_layouts, stored, "building_id", spread_by="file_id")
    stored_meters = coalesce("stored", array())
    status = (
        when(isnull("stored"), "new")
        .when(col("meters") == stored_meters, "same")
        .when(sort_array("meters") == sort_array(stored_meters), "reordered")
        .otherwise("changed")
    )
    return joined.select(
        "file_id",
        "building_id",
        status.alias("status"),
        array_join(array_except("meters", stored_meters), ",").alias("added"),
        array_join(array_except(stored_meters, "meters"), ",").alias("removed"),
    )


def _append_missing_meters(
    layouts: DataFrame, candidates: DataFrame, turn: Column
) -> DataFrame:
    """Append each candidate `meter` missing from a layout, ordered by its minimum sort key `turn`.

    `added` lists those meters with their sort keys. The inputs are unioned because a join's size
    estimate would be the product of their sizes, which would prevent broadcasting the result.
    """
    first_seen = candidates.groupBy("building_id", "meter").agg(
        F.min(turn).alias("turn")
    )
    requests = first_seen.select(
        "building_id", struct("turn", "meter").alias("request")
    )
    buildings = (
        layouts.unionByName(requests, allowMissingColumns=True)
        .groupBy("building_id")
        .agg(
            (count("meters") > 0).alias("had_layout"),
            flatten(collect_list("meters")).alias("meters"),
            sort_array(collect_list("request")).alias("requests"),
        )
    )
    added = F.filter(
        "requests", lambda request: ~array_contains("meters", request["meter"])
    )
    extended = buildings.withColumn("added", added)
    return extended.withColumn("meters", concat("meters", "added.meter"))
