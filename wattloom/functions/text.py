"""Text parsing and formatting shared by messages, exports and archives.

Spark's casts are lenient: they read `6443` as a year and `512.0d` or `NaN` as numbers. Every field
is therefore validated against a regex first, and invalid input becomes null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    concat,
    concat_ws,
    format_string,
    java_method,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    repeat,
    rtrim,
    substring_index,
    timestamp_add,
    transform,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from wattloom.functions.values import VALUE_LIMIT, as_column

LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
ID_PATTERN = r"\d{1,18}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
NUMBER_PATTERN = r"[+-]?+\d++(?:\.\d++)?+(?:[Ee][+-]?+\d++)?+"
# The common number format, with too few integer digits to reach the value limit.
_PLAIN_NUMBER_PATTERN = r"\d{1,14}+(?:\.\d++)?+"
# The range of magnitudes that the JVM formats without scientific notation.
_PLAIN_FROM, _PLAIN_BELOW = 1e-3, 1e7


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def strip_line_ending(text: Column | str) -> Column:
    """Strip all trailing CR and LF characters."""
    text = as_column(text)
    has_ending = text.endswith("\n") | text.endswith("\r")
    return when(has_ending, rtrim(text, lit("\r\n"))).otherwise(text)


def drop_first(fields: Column | str, count: int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(fields, count + 1, array_size(fields))


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a `T` or space separator. The offset defaults to UTC."""
    with_offset = when(matches(text, LOCAL_TIMESTAMP_PATTERN), concat(text, lit("Z")))
    return with_offset.when(
        matches(text, LOCAL_TIMESTAMP_PATTERN + UTC_OFFSET_PATTERN), text
    ).try_cast("timestamp")


def parse_id(text: Column) -> Column:
    """Parse a building id, ignoring leading zeros and surrounding spaces."""
    return when(matches(text, f" *+{ID_PATTERN} *+"), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number within the value limit, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return when(
        matches(text, f" *+{NUMBER_PATTERN} *+") & (F.abs(number) < VALUE_LIMIT), number
    )


def parse_cell(cell: Column) -> Column:
    """Cast a field validated by `cells_are_valid` to double, or return null if it is blank."""
    # A failed cast throws internally, which is 100x more expensive than checking for blanks.
    return when(trim(cell) != "", cell.try_cast("double"))


def parse_cells(cells: Column | str) -> Column:
    """Apply `parse_cell` to each field in an array."""
    return transform(cells, parse_cell)


def cells_are_valid(line: Column | str, separator: str, skip: int) -> Column:
    """Return whether each field after the first `skip` is blank or a number within the value limit.

    A single regex match validates most lines. Only lines with other formats need numeric casts.
    """
    prefix_pattern = separator.join([f"[^{separator}]*+"] * skip)
    all_plain = matches(
        line, f"{prefix_pattern}(?:{separator}{_PLAIN_NUMBER_PATTERN})*+"
    )
    is_well_formed = matches(
        line, f"{prefix_pattern}(?:{separator} *+(?:{NUMBER_PATTERN} *+)?+)*+"
    )
    cells = regexp_replace(line, rf"\A{prefix_pattern}", "0")
    magnitudes = regexp_extract_all(cells, lit(rf"\d[^{separator} ]*+"), 0)
    within_limit = array_max(magnitudes.try_cast("array<double>")) < VALUE_LIMIT
    return when(all_plain, True).when(is_well_formed, within_limit).otherwise(False)


def format_time(time: Column | str) -> Column:
    """Format a timestamp as UTC `YYYY-MM-DD HH:MM:SS`, adding `.ffffff` only if it is nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    fraction = pmod(unix_micros(time), 1_000_000)
    return concat_ws(
        ".", datetime_str, when(fraction != 0, lpad(fraction.cast("string"), 6, "0"))
    )


def format_number(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation.

    Null, NaN and infinite values become an empty string.
    """
    magnitude = F.abs(value)
    sign = when(value < 0, "-").otherwise("")
    return (
        when(
            (magnitude >= _PLAIN_FROM) & (magnitude < _PLAIN_BELOW),
            value.cast("string"),
        )
        .when(magnitude == 0, "0.0")
        .when(
            magnitude < float("inf"),
            concat(sign, _expand_scientific_notation(magnitude)),
        )
        .otherwise("")
    )


def format_numbers(values: Column, separator: str) -> Column:
    """Join an array formatted as in `format_number`. Most arrays use a much faster single cast."""
    all_plain = (array_min(values) >= _PLAIN_FROM) & (array_max(values) < _PLAIN_BELOW)
    fast_path = when(all_plain, values.cast("array<string>"))
    return array_join(
        fast_path.otherwise(transform(values, format_number)), separator, ""
    )


def _expand_scientific_notation(magnitude: Column) -> Column:
    """Convert a double that the JVM formats as `d.dddE<n>` to plain decimal notation."""
    # Before Java 19, casting to string can produce extra digits in this range. Jackson, which
    # ships with Spark, produces the shortest representation.
    formatter_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    formatted = java_method(formatter_class, lit("toString"), magnitude, lit(True))
    # Jackson always emits at least two digits, which is one too many for the smallest doubles.
    one_digit = format_string("%.0E", magnitude)
    use_one_digit = (magnitude < 1e-321) & (one_digit.cast("double") == magnitude)
    scientific = when(use_one_digit, one_digit).otherwise(formatted)
    digits = regexp_replace(scientific, r"\.|0*E.*", "")
    decimal_pos = substring_index(scientific, "E", -1).try_cast("int") + 1
    padded = concat(digits, repeat(lit("0"), decimal_pos + 1 - length(digits)))
    return when(
        decimal_pos > 0, overlay(padded, lit("."), decimal_pos + 1, 0)
    ).otherwise(concat(lit("0."), repeat(lit("0"), -decimal_pos), digits))
