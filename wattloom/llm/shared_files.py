"""Direct access to shared storage from tasks, and small per-partition side inputs.

Joining results back to the corpus would shuffle the corpus. `Mailboxes` moves only the results:
they are stored by input partition, and each task of a later scan reads those for its partition.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.session import default_settings
from wattloom.sources import files
from wattloom.sources.workspace import new_workspace_path


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing directory's qualified Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        path = re.sub("^file:/+", "/", uri)
    else:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{uri} must be a folder that all executors share")
    return filesystem, path


def with_stable_partition_ids(df: DataFrame) -> DataFrame:
    """Add a `part` column with partition ids that stay stable across jobs.

    Spark replans a scan's input splits for each job based on the executors available. An RDD has
    fixed partitions, so the rows are read through one. Nothing is copied or cached.
    """
    spark = df.sparkSession
    stable_jdf = spark._jsparkSession.createDataFrame(
        df._jdf.javaRDD(), df._jdf.schema()
    )
    return DataFrame(stable_jdf, spark).withColumn("part", spark_partition_id())


@dataclass(frozen=True)
class Mailboxes:
    """A side-input table on shared storage, partitioned by its `part` column."""

    folder: str
    schema: StructType

    @classmethod
    def keep(cls, df: DataFrame, purpose: str) -> "Mailboxes":
        """Write rows that are already partitioned by `part`, without a shuffle."""
        spark = df.sparkSession
        folder = files.qualify_path(spark, new_workspace_path(spark, purpose))
        with default_settings(spark):
            df.write.partitionBy("part").parquet(folder)
        return cls(folder, df.schema)

    @classmethod
    def post(cls, df: DataFrame, purpose: str) -> "Mailboxes":
        """Shuffle rows by `part`, then write them."""
        return cls.keep(df.hint("rebalance", "part"), purpose)

    def all_rows(self, spark: SparkSession) -> DataFrame:
        """Read all partitions as a DataFrame."""
        return spark.read.schema(self.schema).parquet(self.folder)

    def open(self, partition_id: int) -> pa.Table:
        """Read one partition as an Arrow table, for use inside a task."""
        filesystem, path = open_folder(self.folder)
        partition_dir = f"{path}/part={partition_id}"
        if filesystem.get_file_info(partition_dir).type == fs.FileType.NotFound:
            return to_arrow_schema(self.schema).empty_table()
        return pq.read_table(
            partition_dir, filesystem=filesystem, partitioning=None, use_threads=False
        )
