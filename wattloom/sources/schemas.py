"""Explicit schemas for all inputs. The library never relies on schema inference."""

READINGS = (
    "building_id bigint, reading_ts timestamp, arrival_ts timestamp, gen double, "
    "subs array<struct<meter: string, wh: double>>"
)
# Stored readings also have lineage columns identifying the source message or export line, if any.
HISTORY = f"{READINGS}, message_id bigint, export_id bigint, line_no bigint"

MESSAGES = "message_id bigint, arrival_ts timestamp, payload binary"
REJECTED_MESSAGES = f"{MESSAGES}, reason string"
PARSED_READINGS = f"{READINGS}, message_id bigint"
PARSED_MEANS = (
    "building_id bigint, window_start timestamp, gen_mean double, arrival_ts timestamp, "
    "message_id bigint"
)

SCHEMA_FIELDS = "array<struct<name: string, type: string, mode: string>>"
CATALOG = f"building_id bigint, schema_fields {SCHEMA_FIELDS}"
CATALOG_AS_JSON = f"building_id bigint, fields {SCHEMA_FIELDS}"
LAYOUTS = "building_id bigint, meters array<string>"
LAYOUT_ADDITIONS = (
    "change_id bigint, building_id bigint, effective_ts timestamp, meter string"
)

EXPORT_LINES = "export_id bigint, line_no bigint, line_text string"
ARCHIVE_LINES = (
    "archive_id bigint, line_no bigint, first_building_id bigint, line_text string"
)
REJECTED_LINES = "file_id bigint, line_no bigint, line_text string, reason string"

CLIMATE_SAMPLES = (
    "building_id bigint, sample_ts timestamp, sensor string, reading double"
)
CELLS = "building_id bigint, cell_ts timestamp, family string, cell_name string, cell_value double"

AVERAGES = "window_start timestamp, building_id bigint, gen_avg bigint"
MEANS = "window_start timestamp, building_id bigint, n_values bigint, gen_mean double"
