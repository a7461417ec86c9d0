"""Read and write export and archive files as numbered lines `(file_id, line_no, line_text)`.

Columns differ between files, so a directory cannot be read with a single CSV schema. Files are
read as lines instead, and `wattloom.operators.wide` matches each line to its file's header.

A source is either a Parquet table of lines, or plain or gzipped text. A text file named
`<number>.<suffix>` uses that number as its ID, as do the part files in a `<name>_id=<number>`
directory, which form one logical file. Other files get IDs based on modification time, so newer
files have higher IDs. Text is read and decompressed once and materialized in the working
directory, because jobs read headers and data lines separately.
"""

import gzip
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    dense_rank,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    unix_millis,
    when,
    xxhash64,
)

from wattloom.operators.skew import join_dimension
from wattloom.session import default_settings
from wattloom.sources import files, schemas
from wattloom.sources.workspace import materialize

_BLOCK_METADATA_COLUMNS = [
    "file_path",
    "file_size",
    "file_modification_time",
    "file_block_start",
]
_MTIME_TIEBREAK_BITS = 21
_LISTINGS_PER_CORE = 4
# File suffix and open function for each compression codec that tasks can write directly.
_FORMATS = {
    "gzip": (".txt.gz", partial(gzip.open, compresslevel=6)),
    "none": (".txt", open),
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read semicolon-delimited exports as numbered lines.

    Text sources also get a `file_version` column, which changes with the file's path, size or
    modification time.
    """
    if files.is_parquet(spark, path):
        lines = spark.read.schema(schemas.EXPORT_LINES).parquet(path)
        return lines.withColumnRenamed("export_id", "file_id")
    return _read_numbered_lines(spark, path).drop("first_building_id")


def read_archive(
    spark: SparkSession, path: str, first_building_id: int = 1
) -> DataFrame:
    """Read comma-delimited archives as numbered lines, with the first column's building ID.

    Archives don't contain building IDs. For text files, IDs are sequential, starting from the
    value in a parent `first_building_id=<id>` directory, or from `first_building_id` if there is
    no such directory.
    """
    if files.is_parquet(spark, path):
        lines = spark.read.schema(schemas.ARCHIVE_LINES).parquet(path)
        return lines.withColumnRenamed("archive_id", "file_id")
    first_id = coalesce("first_building_id", lit(first_building_id))
    return _read_numbered_lines(spark, path).withColumn("first_building_id", first_id)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with 1-based line numbers."""
    return _read_numbered_lines(spark, path).select("file_id", "line_no", "line_text")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and assign line numbers without sorting the lines.

    Spark assigns consecutive row IDs within each block as it reads. A line number is the row ID
    plus a per-block offset, joined from a small table of block metadata.
    """
    # By default, Spark launches one listing task per directory and one read task per 32 small files.
    listing_parallelism = _LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.maxPartitionBytes": "64m",
    }
    with default_settings(spark, small_files_conf):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_with_metadata = text_df.select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
        *(col(f"_metadata.{name}").alias(name) for name in _BLOCK_METADATA_COLUMNS),
    )
    with default_settings(spark, small_files_conf):
        materialized_df = materialize(lines_with_metadata, "text-lines")
    blocks = materialized_df.groupBy("block", *_BLOCK_METADATA_COLUMNS).agg(
        F.min("read_order").alias("first_read"), count("*").alias("n_lines")
    )
    lines = materialized_df.select("block", "read_order", "line_text")
    return join_dimension(
        lines, materialize(_place(blocks), "text-blocks"), "block", "read_order"
    ).select(
        "file_id",
        (col("read_order") + col("offset")).alias("line_no"),
        "line_text",
        "first_building_id",
        "file_version",
    )


def _place(blocks: DataFrame) -> DataFrame:
    """Compute each block's file metadata and the `offset` that maps row IDs to line numbers."""
    path = col("file_path")
    mtime = unix_millis("file_modification_time")
    mtime_window = Window.partitionBy(mtime).orderBy(path)
    file_id = coalesce(
        _extract_path_number(path, r"(?<!first_building)_id=(-?\d+)/part-[^/]+$"),
        _extract_path_number(path, r"/(\d+)(?:\.[A-Za-z]\w*)*$"),
        shiftleft(mtime, _MTIME_TIEBREAK_BITS) + dense_rank().over(mtime_window),
    )
    file_window = Window.partitionBy("file_id")
    # Order by path length first, so that part-99999 precedes part-100000.
    cumulative_lines = F.sum("n_lines").over(
        file_window.orderBy(length(path), path, "file_block_start")
    )
    part_version = when(
        col("file_block_start") == 0, xxhash64(path, "file_size", mtime)
    )
    return blocks.withColumn("file_id", file_id).select(
        "block",
        "file_id",
        (cumulative_lines - col("n_lines") + 1 - col("first_read")).alias("offset"),
        _extract_path_number(path, r"/first_building_id=(-?\d+)/").alias(
            "first_building_id"
        ),
        bit_xor(part_version).over(file_window).alias("file_version"),
    )


def _extract_path_number(path: Column, pattern: str) -> Column:
    return regexp_extract(path, pattern, 1).try_cast("long")


def write_text_lines(
    lines: DataFrame,
    path: str,
    sort_cols: list[str],
    compression: str = "gzip",
    partition_depth: int = 1,
) -> None:
    """Write `line_text` sorted by `sort_cols`, partitioned by the first `partition_depth` of them.

    The innermost partition column is the file's `<name>_id`. A single range shuffle sorts all
    files. A large file spans several tasks and is written as multiple part files, which form the
    complete file when concatenated in name order.
    """
    spark = lines.sparkSession
    partition_cols = sort_cols[:partition_depth]
    with default_settings(spark):
        # Data size understates the cost of opening files, so partitions must not be coalesced by size.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = lines.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        if files.get_scheme(spark, path) == "file" and compression in _FORMATS:
            _write_to_mounted_fs(sorted_df, path, partition_cols, compression)
        else:
            writer = sorted_df.select(*partition_cols, "line_text").write.partitionBy(
                *partition_cols
            )
            writer.text(path, compression=compression)


def _write_to_mounted_fs(
    sorted_df: DataFrame, path: str, partition_cols: list[str], compression: str
) -> None:
    """Stream lines directly to a mounted file system, one part file per task and directory.

    Without its native library, Hadoop spawns three `chmod` processes per part file, which takes
    far longer than writing a small file. Each part file is renamed to its final name only once it
    is complete, and a retried task uses the same name.
    """
    spark, (suffix, open_part) = sorted_df.sparkSession, _FORMATS[compression]
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    files.make_folder(spark, path)
    root = re.sub("^file:/+", "/", files.qualify_path(spark, path))

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["folder"])
            lines = batch["line"].to_numpy(zero_copy_only=False)
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for directory, (start, end) in zip(
                runs.values.to_pylist(), bounds, strict=True
            ):
                yield f"{root}/{directory}", b"\n".join([*lines[start:end], b""])

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(root):
            raise FileNotFoundError(f"{root} must be a folder that all executors share")
        task = TaskContext.get()
        for directory, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            os.makedirs(directory, exist_ok=True)
            staging_path = f"{directory}/_draft-{task.taskAttemptId()}"
            with open_part(staging_path, "wb") as part_file:
                part_file.writelines(text for _, text in chunks)
            os.rename(
                staging_path, f"{directory}/part-{task.partitionId():05d}{suffix}"
            )
        return iter(())

    path_segments = [
        concat(
            lit(f"{name}="), coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        )
        for name in partition_cols
    ]
    line = coalesce("line_text", lit("")).cast("binary")
    output_df = sorted_df.select(
        concat_ws("/", *path_segments).alias("folder"), line.alias("line")
    )
    output_df.mapInArrow(write_partition, output_df.schema).write.format("noop").mode(
        "append"
    ).save()
