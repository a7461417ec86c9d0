"""Parsers and encoders for the message wire formats.

A reading is serialized as `time,building id,value,value,...` and a mean as `window start,building
id,mean`. Parsers never raise: each row gets a rejection `reason`, which is null if it is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    isnull,
    split,
    transform,
    try_validate_utf8,
    when,
)

from wattloom.functions import text
from wattloom.functions.evaluation import evaluate_once
from wattloom.functions.values import name_sub_meters, sub_meter
from wattloom.operators.catalog import attach_layout

SEPARATOR = ","


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `line`, the payload as text without its line ending; null unless it is valid UTF-8."""
    decoded = messages.withColumn(
        "line", try_validate_utf8(col("payload").cast("string"))
    )
    return decoded.withColumn("line", text.strip_line_ending("line"))


def split_fields(messages: DataFrame) -> DataFrame:
    """Add the decoded `line` and its `fields`."""
    return decode_messages(messages).withColumn("fields", split("line", SEPARATOR))


def sender() -> Column:
    """Parse the building id from the second element of `fields`; null if missing or invalid."""
    return text.parse_id(get("fields", 1))


def filter_by_building(messages: DataFrame, building_id: int) -> DataFrame:
    """Filter messages by building id without parsing any other field."""
    with_sender = split_fields(messages).select(
        *messages.columns, evaluate_once(sender=sender())
    )
    return with_sender.filter(col("sender") == building_id).drop("sender")


def parse_readings(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add `building_id`, `reading_ts`, `gen` and `subs`, with meter names from the sender's layout.

    Missing trailing values are null. `reason` is the first validation failure. A query that
    doesn't use `subs` validates the sub-meter values but never converts them.
    """
    # Parse all text to numbers before the join to keep rows narrow if the join shuffles.
    typed_columns = evaluate_once(
        is_text=isnotnull("line"),
        reading_ts=text.parse_time(get("fields", 0)),
        building_id=sender(),
        gen=text.parse_cell(get("fields", 2)),
        n_cells=array_size("fields") - 2,
        cells_ok=text.cells_are_valid("line", SEPARATOR, skip=2),
    )
    sub_values = when(col("cells_ok"), text.parse_cells(text.drop_first("fields", 3)))
    parsed = (
        split_fields(messages)
        .select("*", typed_columns)
        .withColumn("sub_values", sub_values)
    )
    reason = expr("""
        CASE
            WHEN NOT is_text THEN 'bad_encoding'
            WHEN reading_ts IS NULL THEN 'bad_timestamp'
            WHEN meters IS NULL THEN 'unknown_building'
            WHEN n_cells > size(meters) THEN 'too_many_fields'
            WHEN NOT cells_ok THEN 'bad_value'
        END
        """)

    def sample_building_ids(fraction: float) -> DataFrame:
        return split_fields(messages.sample(fraction, seed=0)).select(
            sender().alias("building_id")
        )

    return (
        attach_layout(parsed, layouts, sample_building_ids)
        .withColumn("reason", reason)
        .withColumn(
            "subs", when(isnull("reason"), name_sub_meters("meters", "sub_values"))
        )
        .drop(
            "line", "fields", "is_text", "n_cells", "cells_ok", "sub_values", "meters"
        )
    )


def parse_means(messages: DataFrame) -> DataFrame:
    """Add `window_start`, `building_id`, `gen_mean` and `reason` to messages from a means topic."""
    typed_columns = evaluate_once(
        window_start=text.parse_time(get("fields", 0)),
        building_id=sender(),
        gen_mean=text.parse_number(get("fields", 2)),
    )
    reason = expr("""
        CASE
            WHEN line IS NULL THEN 'bad_encoding'
            WHEN size(fields) != 3 THEN 'bad_width'
            WHEN window_start IS NULL THEN 'bad_timestamp'
            WHEN building_id IS NULL THEN 'bad_id'
            WHEN gen_mean IS NULL THEN 'bad_value'
        END
        """)
    parsed = split_fields(messages).select("*", typed_columns)
    return parsed.withColumn("reason", reason).drop("line", "fields")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without `reason` and `payload`."""
    return parsed.filter("reason IS NULL").drop("reason", "payload")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows, with their rejection reasons and original text."""
    return parsed.filter("reason IS NOT NULL")


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out `payload` on valid rows, before the result is persisted for multiple outputs."""
    return parsed.withColumn("payload", when(isnotnull("reason"), col("payload")))


def valid_readings(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse messages into readings, dropping malformed ones."""
    return filter_accepted(parse_readings(messages, layouts))


def valid_means(messages: DataFrame) -> DataFrame:
    """Parse messages from a means topic, dropping malformed ones."""
    return filter_accepted(parse_means(messages))


def encode_readings(readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add `line`, with one field per meter of the layout. It is complete only if `has_layout`.

    Missing values become empty fields, and sub-meters not in the layout are omitted.
    """
    sub_meters = text.drop_first("meters", 1)
    aligned_values = when(col("subs.meter") == sub_meters, col("subs.wh"))
    ordered_values = concat(
        array("gen"), aligned_values.otherwise(transform(sub_meters, sub_meter))
    )
    with_values = attach_layout(readings, layouts).withColumn("cells", ordered_values)
    with_cells = with_values.withColumn(
        "cells", text.format_numbers(col("cells"), SEPARATOR)
    )
    lines = encode_cells(with_cells).withColumn("has_layout", isnotnull("meters"))
    return lines.drop("cells", "meters")


def encode_cells(readings: DataFrame) -> DataFrame:
    """Add `line` to readings whose `cells` already hold the formatted values in layout order."""
    line = concat_ws(
        SEPARATOR,
        text.format_time("reading_ts"),
        col("building_id").cast("string"),
        "cells",
    )
    return readings.withColumn("line", line)


def encode_averages(means: DataFrame) -> DataFrame:
    """Add `line`, the serialized message with the unrounded mean."""
    numeric_fields = (col(name).cast("string") for name in ("building_id", "gen_mean"))
    line = concat_ws(SEPARATOR, text.format_time("window_start"), *numeric_fields)
    return means.withColumn("line", line)
