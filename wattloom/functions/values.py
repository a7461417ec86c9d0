"""Column expressions for validating, rounding and accessing meter values."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    rint,
    struct,
    when,
)

MAIN_METER = "Gen"

# Values of this magnitude or more are invalid. Below it, a double represents every integer exactly.
VALUE_LIMIT = 1e15


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str, limit: float = math.inf) -> Column:
    """Check that `abs(value) < limit`; never true for null or NaN. Supports Parquet pushdown."""
    value = as_column(value)
    return (value > -limit) & (value < limit)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def finite_values(values: Column | str) -> Column:
    """Return the finite elements of an array, or an empty array if it is null."""
    return coalesce(F.filter(values, lambda value: is_finite(value)), array())


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Sum the non-null elements of an array, or return null if there are none."""
    initial_value = lit(None).cast(data_type)
    return aggregate(
        values, initial_value, lambda acc, value: coalesce(acc + value, acc, value)
    )


def truncate(value: Column | str) -> Column:
    """Truncate toward zero to an integer."""
    return as_column(value).cast("long")


def whole_wh(value: Column | str) -> Column:
    """Truncate to integer watt-hours for averaging. Invalid values become null."""
    return when(is_finite(value, VALUE_LIMIT), truncate(value))


def round_half_up(value: Column | str) -> Column:
    """Round to the nearest integer, ties away from zero, like `round` but without using decimals."""
    integer_part = truncate(value)
    return integer_part + truncate((as_column(value) - integer_part) * 2)


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, ties to even."""
    return rint(value).cast("long")


def get_rounding_rule(name: str) -> Callable[[Column | str], Column]:
    """Return the rounding function for `half_up`, `half_even` or `truncate`."""
    rules = {
        "half_up": round_half_up,
        "half_even": round_half_even,
        "truncate": truncate,
    }
    if name not in rules:
        raise ValueError(f"rounding must be one of {', '.join(rules)}, not {name!r}")
    return rules[name]


def name_sub_meters(meters: Column | str, sub_values: Column | str) -> Column:
    """Zip the layout's sub-meter names with values to build `subs`. Missing values become null."""
    names = F.slice(meters, 2, array_size(meters))
    return arrays_zip(names.alias("meter"), as_column(sub_values).alias("wh"))


def sub_meter(name: Column | str) -> Column:
    """Look up a reading's sub-meter value by name, or return null if it is missing."""
    return get("subs.wh", array_position("subs.meter", lit(name)).cast("int") - 1)


def all_meters() -> Column:
    """Return a reading's main meter and sub-meters as an array of (meter, wh), main meter first."""
    main_meter = struct(lit(MAIN_METER).alias("meter"), col("gen").alias("wh"))
    return concat(array(main_meter), coalesce("subs", array()))
