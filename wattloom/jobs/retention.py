"""Retention for a date-partitioned history: downsample old readings to hourly summaries."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wattloom.functions.times import SECONDS_PER_HOUR, floor_time
from wattloom.operators.reshape import meter_values
from wattloom.session import default_settings
from wattloom.sources import files
from wattloom.sources.tables import Table, create_empty_df

SUMMARIES_SCHEMA = (
    "building_id bigint, meter string, hour_start timestamp, n_values bigint, wh_sum double, "
    "wh_min double, wh_max double, reading_date date"
)


@dataclass(frozen=True)
class TieredHistory:
    """A date-partitioned `history` plus a `folder` of hourly summaries for its expired dates.

    Summaries become visible only once their run is recorded in the history's properties. The same
    commit drops the expired partitions, so an interrupted run never loses or double-counts values.
    """

    history: Table
    folder: str

    def retire_before(self, cutoff: date) -> None:
        """Replace readings before `cutoff` with one summary per building, meter and hour.

        Other partitions are untouched. Late-arriving readings for an already retired date are
        merged into its summaries. Nothing is written if no partitions have expired.
        """
        if self.history.partitioning.column != "reading_date":
            raise ValueError(f"{self.history.path} is not stored by date")
        run = f"run={uuid.uuid4().hex}"

        def write_summaries(expired_df: DataFrame) -> DataFrame:
            existing_df = self.summaries().filter(
                col("reading_date").isin(expired_days)
            )
            hourly_df = _merge_summaries(
                _as_summaries(expired_df).unionByName(existing_df), "hour_start"
            )
            rebalanced_df = hourly_df.hint("rebalance", "reading_date")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "reading_date", "building_id", "hour_start"
            )
            with default_settings(self.history.spark):
                sorted_df.write.partitionBy("reading_date").parquet(
                    f"{self.folder}/{run}"
                )
            return expired_df.limit(0)

        # Years after 9999 are formatted with a leading sign, which would sort before any digit.
        days = [
            day for day in self.history.partitions() if not day.startswith(("+", "%2B"))
        ]
        expired_days = [day for day in days if day < cutoff.isoformat()]
        self.history.rewrite_partitions(
            lambda day, _: day in expired_days,
            write_summaries,
            summary_runs=[*self._runs(), run],
        )

    def summaries(self) -> DataFrame:
        """Return the hourly summaries, reading each date from the latest run that wrote it."""
        spark = self.history.spark
        partition_paths = {
            name: f"{self.folder}/{run}/{name}"
            for run in self._runs()
            for name in files.list_names(spark, f"{self.folder}/{run}")
        }
        if not partition_paths:
            return create_empty_df(spark, SUMMARIES_SCHEMA)
        reader = spark.read.schema(f"{SUMMARIES_SCHEMA}, run string").option(
            "basePath", self.folder
        )
        return reader.parquet(*partition_paths.values()).drop("run")

    def daily_totals(self) -> DataFrame:
        """Aggregate each meter's values by date and `tier`, including the stored row count."""
        raw_df = _as_summaries(self.history.read()).withColumn("tier", lit("raw"))
        combined_df = raw_df.unionByName(
            self.summaries().withColumn("tier", lit("hourly"))
        )
        return _merge_summaries(combined_df, "tier", count("*").alias("n_stored"))

    def _runs(self) -> list[str]:
        return self.history.properties().get("summary_runs", [])


def _as_summaries(readings: DataFrame) -> DataFrame:
    """Convert each finite meter value to a single-value summary row."""
    return meter_values(readings).select(
        "building_id",
        "meter",
        "reading_date",
        floor_time("reading_ts", SECONDS_PER_HOUR).alias("hour_start"),
        lit(1).cast("long").alias("n_values"),
        *(col("wh").alias(name) for name in ("wh_sum", "wh_min", "wh_max")),
    )


def _merge_summaries(summaries: DataFrame, group_column: str, *extra_aggs) -> DataFrame:
    return summaries.groupBy("building_id", "meter", "reading_date", group_column).agg(
        *extra_aggs,
        F.sum("n_values").alias("n_values"),
        F.sum("wh_sum").alias("wh_sum"),
        F.min("wh_min").alias("wh_min"),
        F.max("wh_max").alias("wh_max"),
    )
