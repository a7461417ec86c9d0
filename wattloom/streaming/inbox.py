"""Staging area that sorts a backlog by arrival time.

Spark's file source splits a backlog into batches by file, oldest first. A topic's files can contain
arbitrary timestamps, so a later batch could include messages that are already behind the watermark.
An inbox stages the rows first, then publishes them as files range-partitioned by arrival time.
Batches are therefore ordered regardless of how those files are grouped.

Each row takes a few bytes on disk, but hundreds in a task that aggregates by window. Files are
therefore limited by row count, and by default a batch reads one file per core.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wattloom.session import default_settings
from wattloom.sources import files
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_folder_stream

_FILE_BYTES = 128 << 20
_FILE_ROWS = 500_000


@dataclass(frozen=True)
class Inbox:
    """Stages rows in `waiting`, renames that to `taken/<n>` and sorts it into `ordered/<n>`."""

    spark: SparkSession
    folder: str
    schema: str
    batch_bytes: int | None

    def add(self, rows: DataFrame, label: str) -> None:
        """Stage rows for the next release, skipping the batch if its label is already pending."""
        Table(self.spark, f"{self.folder}/waiting", self.schema).append(rows, label)

    def release(self, extra_rows: DataFrame | None = None) -> None:
        """Publish all pending rows, plus any `extra_rows`, to downstream queries.

        An interrupted release is completed first.
        """
        releases = files.list_names(self.spark, f"{self.folder}/ordered")
        release_id = int(releases[-1]) + 1 if releases else 0
        if files.exists(self.spark, self._path("taken", release_id)):
            self._sort(release_id, None)
            release_id += 1
        if files.list_names(self.spark, f"{self.folder}/waiting"):
            files.move(
                self.spark, f"{self.folder}/waiting", self._path("taken", release_id)
            )
        elif extra_rows is None:
            return
        self._sort(release_id, extra_rows)

    def follow(self) -> DataFrame:
        """Stream the released rows in batches of `batch_bytes`, or one file per core if unset."""
        ordered_path = f"{self.folder}/ordered"
        n_cores = self.spark.sparkContext.defaultParallelism
        files.make_folder(self.spark, ordered_path)
        return read_folder_stream(
            self.spark, ordered_path, self.schema, self.batch_bytes, n_cores
        )

    def _path(self, stage: str, release_id: int) -> str:
        return f"{self.folder}/{stage}/{release_id:010d}"

    def _sort(self, release_id: int, extra_rows: DataFrame | None) -> None:
        spark = self.spark
        input_path = self._path("taken", release_id)
        rows = Table(spark, input_path, self.schema).read()
        n_rows = rows.count()
        if extra_rows is not None:
            rows = rows.unionByName(extra_rows, allowMissingColumns=True)
        n_bytes = (
            files.get_total_bytes(spark, input_path)
            if files.exists(spark, input_path)
            else 0
        )
        target_file_bytes = min(self.batch_bytes or _FILE_BYTES, _FILE_BYTES)
        n_files = max(n_bytes // target_file_bytes, n_rows // _FILE_ROWS) + 1
        # Salt with the source partition ID to avoid skew when one message is redelivered many times.
        range_keys = ["arrival_ts", "message_id", "_source"]
        salted = rows.withColumn("_source", spark_partition_id())
        partitioned = salted.repartitionByRange(n_files, *range_keys)
        with files.publishing(spark, self._path("ordered", release_id)) as staging_path:
            with default_settings(spark):
                partitioned.drop("_source").write.parquet(staging_path)
            latest_mtime = files.get_latest_mtime(
                spark, self._path("ordered", release_id - 1)
            )
            files.set_mtimes_in_name_order(
                spark, staging_path, max(latest_mtime + 1, int(time.time() * 1_000))
            )
