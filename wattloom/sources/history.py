"""Storage layouts for historical readings: bucketed by building or partitioned by date."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattloom.functions.times import as_utc, timestamp_literal
from wattloom.operators.reshape import filter_building
from wattloom.operators.skew import input_bytes
from wattloom.sources import files, schemas
from wattloom.sources.tables import Partitioning, Table, partition_by_date

DEFAULT_BUCKETS = 8
MAX_BUCKETS = 256
_BUCKET_BYTES = 1 << 30
_BUCKET_METADATA_FILE = "_buckets"
_DATE_PARTITIONED_SUFFIX = " by date"


def estimate_bucket_count(readings: DataFrame, least: int = DEFAULT_BUCKETS) -> int:
    """Estimate a bucket count from the input size, targeting about 1 GiB per bucket."""
    return min(MAX_BUCKETS, max(least, input_bytes(readings) // _BUCKET_BYTES))


class BuildingHistory(Table):
    """Readings for all buildings, written in one pass and optimized for single-building reads.

    Partitioning by building would create millions of small files. Instead, rows are hash-bucketed
    by building and sorted within each file, so a lookup scans one bucket and skips the Parquet
    pages of other buildings. With `dated`, buckets are nested under UTC date partitions, so time
    range queries can prune by date. The first write fixes the storage layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = DEFAULT_BUCKETS,
        dated: bool = False,
    ):
        self._bucket_note = f"{path}/{_BUCKET_METADATA_FILE}"
        self._layout = f"{buckets}{_DATE_PARTITIONED_SUFFIX * dated}"
        if files.exists(spark, self._bucket_note):
            self._layout = files.read_metadata_file(spark, self._bucket_note)
        self.buckets = int(self._layout.removesuffix(_DATE_PARTITIONED_SUFFIX))
        partitioning = Partitioning(
            "bucket",
            "int",
            lambda: self.bucket_of(col("building_id")),
            sort_by=("building_id", "reading_ts"),
        )
        if self._layout.endswith(_DATE_PARTITIONED_SUFFIX):
            partitioning = replace(partition_by_date("reading_ts"), inner=partitioning)
        super().__init__(spark, path, schemas.HISTORY, partitioning)

    def read_building(self, building_id: int) -> DataFrame:
        """Return one building's readings in the stored schema."""
        return read_building(self, building_id, self.read())

    def building_table(self, building_id: int, layouts: DataFrame) -> DataFrame:
        """Return one building's readings with one column per meter, in layout order."""
        return filter_building(self.read_building(building_id), building_id, layouts)

    def bucket_of(self, building_id: Column) -> Column:
        """Return the hash bucket for a building ID."""
        return pmod(xxhash64(building_id.cast("long")), self.buckets).cast("int")

    def _write(self, df: DataFrame, output_path: str) -> None:
        if (
            files.get_or_create_metadata(self.spark, self._bucket_note, self._layout)
            != self._layout
        ):
            raise ValueError(f"{self.path} was given another layout in the meantime")
        super()._write(df, output_path)


def open_history_by_date(spark: SparkSession, path: str) -> Table:
    """Open a readings table partitioned by the UTC date of `reading_ts`."""
    return Table(spark, path, schemas.HISTORY, partition_by_date("reading_ts"))


def open_averages_by_date(
    spark: SparkSession, path: str, schema: str = schemas.AVERAGES
) -> Table:
    """Open an averages table partitioned by the UTC date of `window_start`."""
    return Table(spark, path, schema, partition_by_date("window_start", "window_date"))


def read_building(history: Table, building_id: int, df: DataFrame) -> DataFrame:
    """Filter `df`, read from `history`, to one building, pruning other buckets if bucketed."""
    if isinstance(history, BuildingHistory):
        df = df.filter(col("bucket") == history.bucket_of(lit(building_id))).drop(
            "bucket"
        )
    return df.filter(col("building_id") == building_id)


def open_history(spark: SparkSession, path: str) -> Table:
    """Open a history table in its existing storage layout. New tables are partitioned by date."""
    is_bucketed = files.exists(spark, f"{path}/{_BUCKET_METADATA_FILE}")
    return (
        BuildingHistory(spark, path)
        if is_bucketed
        else open_history_by_date(spark, path)
    )


def open_cell_store(spark: SparkSession, path: str) -> Table:
    """Open a long-format table of meter and sensor values.

    The table is partitioned by date and sorted by building and time.
    """
    return Table(spark, path, schemas.CELLS, partition_by_date("cell_ts", "cell_date"))


def read_range(
    table: Table,
    start: datetime | str,
    end: datetime | str,
    time_column: str = "reading_ts",
) -> DataFrame:
    """Read the rows in `[start, end)` from a date-partitioned table, using partition pruning."""
    start, end = as_utc(start), as_utc(end)
    last_date = (end - timedelta(microseconds=1)).date()
    timestamp = col(time_column)
    return table.read().filter(
        col(table.partitioning.column).between(start.date(), last_date)
        & (timestamp >= timestamp_literal(start))
        & (timestamp < timestamp_literal(end))
    )
