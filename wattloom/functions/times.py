"""UTC date and time arithmetic.

Everything is computed from seconds since the epoch, so results are independent of the session time
zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROS_PER_SECOND = 1_000_000

# Durations in seconds. A slot is the 15-minute interval covered by one meter value.
SECONDS_PER_SLOT = 900
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

SLOTS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_SLOT
HOURS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def epoch_micros(timestamp: datetime | str) -> int:
    """Convert a timestamp to microseconds since the epoch."""
    return (as_utc(timestamp) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Create a literal timestamp column."""
    return timestamp_micros(lit(epoch_micros(timestamp)))


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing `time`, negative before 1970."""
    return floor(unix_seconds(time) / seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round `time` down to the start of its epoch-aligned period."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to `time`."""
    return timestamp_micros(unix_micros(time) + micros)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to `time`."""
    return add_micros(time, lit(seconds).cast("long") * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(period_index(time, SECONDS_PER_HOUR), HOURS_PER_DAY).cast("int")


def iso_weekday(time: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Monday to 7 for Sunday."""
    return weekday(utc_date(time)) + 1


def is_weekend(time: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return iso_weekday(time) >= 6


def hour_by_day_type(time: Column | str) -> Column:
    """Return the UTC hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return utc_hour(time) + is_weekend(time).cast("int") * HOURS_PER_DAY


def rescale_time(
    time: Column | str, origin: Column | str, start: datetime | str, step: int
) -> Column:
    """Rescale `time` so that `origin` maps to `start` and each 15-minute slot lasts `step` seconds.

    The result is exact, floored to microseconds. Dividing before multiplying avoids 64-bit
    overflow on ranges spanning centuries.
    """
    if step <= 0:
        raise ValueError(f"step must be a positive number of seconds, not {step}")
    elapsed = micros_between(origin, time)
    scaled_quotient = call_function("div", elapsed, lit(SECONDS_PER_SLOT)) * step
    scaled_remainder = call_function(
        "div", elapsed % SECONDS_PER_SLOT * step, lit(SECONDS_PER_SLOT)
    )
    return timestamp_micros(
        unix_micros(timestamp_literal(start)) + scaled_quotient + scaled_remainder
    )
