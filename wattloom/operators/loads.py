"""Resample irregular readings to regular time series.

Meters send duplicates, corrections and off-schedule readings. Analyses therefore start from one
value per building and quarter hour, or hour. This also bounds downstream data volume: however
often a building reports, it has at most 96 slot loads or 24 hourly loads a day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_SLOT,
    floor_time,
    utc_date,
)
from wattloom.functions.values import VALUE_LIMIT, is_finite, truncate

TEMPERATURE = "temperature"


def slot_loads(readings: DataFrame) -> DataFrame:
    """Return `(building_id, slot_start, load_wh)`, the last finite main-meter value per slot.

    Within each 15-minute slot, readings are ordered by reading time, arrival time, then value.
    """
    latest_value = F.max(struct("reading_ts", "arrival_ts", "gen"))["gen"]
    return (
        readings.filter(is_finite("gen"))
        .groupBy(
            "building_id",
            floor_time("reading_ts", SECONDS_PER_SLOT).alias("slot_start"),
        )
        .agg(latest_value.alias("load_wh"))
    )


def integer_slot_loads(readings: DataFrame) -> DataFrame:
    """Return slot loads truncated to whole watt-hours, so their sums are exact and safe to rank."""
    valid_loads = slot_loads(readings).filter(is_finite("load_wh", VALUE_LIMIT))
    return valid_loads.withColumn("load_wh", truncate("load_wh"))


def daily_energy(loads: DataFrame) -> DataFrame:
    """Aggregate slot loads into `n_slots` and `energy_wh` per building and UTC date."""
    return loads.groupBy(
        "building_id", utc_date("slot_start").alias("reading_date")
    ).agg(count("*").cast("int").alias("n_slots"), F.sum("load_wh").alias("energy_wh"))


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Return `(building_id, hour_start, load_wh)`, the mean finite main-meter value per UTC hour."""
    return (
        readings.filter(is_finite("gen"))
        .groupBy(
            "building_id",
            floor_time("reading_ts", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(avg("gen").alias("load_wh"))
    )


def valid_temperatures(samples: DataFrame) -> DataFrame:
    """Return the climate samples with a finite outdoor `temperature`."""
    temperatures = samples.filter((col("sensor") == TEMPERATURE) & is_finite("reading"))
    return temperatures.withColumnRenamed("reading", "temperature").drop("sensor")
