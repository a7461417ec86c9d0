"""Parquet tables with atomic, retry-safe writes.

Spark's `append` mode duplicates rows when a job is retried, and `overwrite` deletes the old data
before the new data is complete. Here, every write is a regular Spark write to a new `part=<name>`
directory, committed with a single rename:

* An appended part is named after its label, which acts as an idempotency key: a second write with
  the same label is skipped.
* A revision replaces existing rows. Its manifest lists the table's active directories, so
  unchanged partitions are not copied.

Concurrent appends are supported, but only one job at a time may commit a revision.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lpad
from pyspark.sql.types import StructType

from wattloom.functions.times import utc_date, utc_hour
from wattloom.operators.skew import bounded_tasks
from wattloom.session import default_settings
from wattloom.sources import files
from wattloom.sources.workspace import cached

_PART_PREFIX = "part="
_REVISION_PREFIX = "part=revision-"
_MANIFEST = "_manifest.json"


def make_batch_label(writer_id: str, batch_id: int) -> str:
    """Build the label for a micro-batch. Each writer must commit batches in ascending order."""
    return f"{writer_id}-{batch_id:010d}"


def split_label(label: str) -> tuple[str, int]:
    """Parse a batch label into `(writer_id, batch_id)`. Other labels return `(label, 0)`."""
    match = re.fullmatch(r"(.*)-(\d{10})", label)
    return (match[1], int(match[2])) if match else (label, 0)


@dataclass(frozen=True)
class Partitioning:
    """A derived partition column and the sort order within each file.

    Rows are shuffled by partition value into tasks of bounded size, then sorted. `inner` adds a
    nested partition level; revisions still replace entire top-level partitions.
    """

    column: str
    data_type: str
    value: Callable[[], Column]
    sort_by: tuple[str, ...]
    inner: "Partitioning | None" = None

    def levels(self) -> list["Partitioning"]:
        """Return all partition levels, outermost first."""
        return [self, *(self.inner.levels() if self.inner else [])]

    def values_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`: one per partition, not per row."""
        return [
            row[0]
            for row in df.select(self.value().cast("string")).distinct().collect()
        ]


def partition_by_date(
    time_column: str, partition_col: str = "reading_date"
) -> Partitioning:
    """Partition by UTC date, sorting each file by building and time."""
    return Partitioning(
        partition_col,
        "date",
        lambda: utc_date(time_column),
        ("building_id", time_column),
    )


def by_hour(time_column: str, partition_col: str) -> Partitioning:
    """Partition by UTC hour, such as `2024-11-03T18`, for frequently updated tables."""

    def format_hour() -> Column:
        day = utc_date(time_column).cast("string")
        return concat_ws("T", day, lpad(utc_hour(time_column).cast("string"), 2, "0"))

    return Partitioning(
        partition_col, "string", format_hour, ("building_id", time_column)
    )


@dataclass
class _Manifest:
    """A table's active directories and the last committed batch ID for each writer."""

    revision: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def holds(self, label: str | None) -> bool:
        writer_id, batch_id = split_label(label or "")
        return batch_id <= self.progress.get(writer_id, -1)

    def record(self, label: str | None) -> None:
        if label:
            self.progress.update([split_label(label)])


@dataclass
class Table:
    """A directory of Parquet parts with a declared schema.

    Schema columns missing from a write are read back as null. `rows_per_file` limits the number of
    rows in each file; 0 leaves file sizing to Spark.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    rows_per_file: int = 0

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._manifest().folders

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on the partition column prune partitions."""
        return self._scan(self._manifest().folders)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions whose values occur in `df`."""
        values = set(self.partitioning.values_in(df))
        return self._scan(
            _split_by_partition(self._leaves(self._manifest().folders), values)[0]
        )

    def properties(self) -> dict:
        """Return the table properties, as set by `replace` or `rewrite_partitions`."""
        return self._manifest().properties

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(
            {
                _get_partition_value(leaf)
                for leaf in self._leaves(self._manifest().folders)
            }
        )

    def writers(self) -> list[str]:
        """Return the IDs of all committed writers: their labels without the batch ID suffix."""
        return list(self._manifest().progress)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append `df` unless `label` was already appended. Return whether a write occurred."""
        target = f"{self.path}/{_PART_PREFIX}{label or 'load-' + uuid.uuid4().hex}"
        if files.exists(self.spark, target):
            return False
        with files.publishing(self.spark, target) as staging_path:
            self._write(df, staging_path)
        return True

    def replace(self, df: DataFrame, label: str | None = None, **properties) -> None:
        """Overwrite the table with `df` and set `properties` in the same commit."""
        manifest = self._manifest()
        if not manifest.holds(label):
            manifest.properties |= properties
            self._revise(manifest, df, [], label)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying `transform`. Concurrent appends are preserved."""
        manifest = self._manifest()
        self._revise(manifest, transform(self._scan(manifest.folders)), [], None)

    def rewrite_partitions(
        self,
        should_rewrite: Callable[[str, int], bool],
        transform: Callable[[DataFrame], DataFrame],
        **properties,
    ) -> None:
        """Like `rewrite`, but only for partitions where `should_rewrite(value, num_parts)` is true.

        `properties` are set in the same commit. If no partition matches, nothing is written.
        """
        manifest = self._manifest()
        leaf_dirs = self._leaves(manifest.folders)
        part_counts = Counter(map(_get_partition_value, leaf_dirs))
        values = {
            value
            for value, num_parts in part_counts.items()
            if should_rewrite(value, num_parts)
        }
        affected_dirs, retained_dirs = _split_by_partition(leaf_dirs, values)
        if affected_dirs:
            manifest.properties |= properties
            self._revise(
                manifest, transform(self._scan(affected_dirs)), retained_dirs, None
            )

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge(existing_rows, changes)`."""
        manifest = self._manifest()
        if manifest.holds(label):
            return
        if not (self.partitioning and manifest.folders):
            self._revise(
                manifest, merge(self._scan(manifest.folders), changes), [], label
            )
            return
        with bounded_tasks(changes), cached(changes):
            if values := set(self.partitioning.values_in(changes)):
                affected_dirs, retained_dirs = _split_by_partition(
                    self._leaves(manifest.folders), values
                )
                self._revise(
                    manifest,
                    merge(self._scan(affected_dirs), changes),
                    retained_dirs,
                    label,
                )

    def replaced_folders(self) -> list[str]:
        """List directories whose data files are superseded, for a retention job to expire."""
        active_dirs = set(self._leaves(self._manifest().folders))
        leaf_dirs = self._leaves(self._parts())
        return [f"{self.path}/{leaf}" for leaf in leaf_dirs if leaf not in active_dirs]

    def _parts(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        if unexpected_names := [
            name for name in names if not name.startswith(_PART_PREFIX)
        ]:
            raise ValueError(
                f"{self.path} is not a table of parts: it holds {unexpected_names[0]}"
            )
        return names

    def _manifest(self) -> _Manifest:
        """Load the latest revision's manifest and add any parts appended since."""
        parts = self._parts()
        revisions = [name for name in parts if name.startswith(_REVISION_PREFIX)]
        manifest = _Manifest()
        if revisions:
            manifest_json = files.read_metadata_file(
                self.spark, f"{self.path}/{revisions[-1]}/{_MANIFEST}"
            )
            manifest = _Manifest(**json.loads(manifest_json))
        for name in sorted(set(parts).difference(revisions)):
            if not manifest.holds(label := name.removeprefix(_PART_PREFIX)):
                manifest.folders.append(name)
                manifest.record(label)
        return manifest

    def _leaves(self, directories: list[str]) -> list[str]:
        """Expand each part directory in the list into its top-level partition directories."""
        leaf_dirs = []
        for directory in directories:
            if "/" in directory or not self.partitioning:
                leaf_dirs.append(directory)
            else:
                names = files.list_names(self.spark, f"{self.path}/{directory}")
                leaf_dirs += [f"{directory}/{name}" for name in names]
        return leaf_dirs

    def _scan(self, directories: list[str]) -> DataFrame:
        schema = self.schema
        for level in self.partitioning.levels() if self.partitioning else []:
            schema += f", {level.column} {level.data_type}"
        if not directories:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, part string").option(
            "basePath", self.path
        )
        with default_settings(self.spark):
            df = reader.parquet(
                *(f"{self.path}/{directory}" for directory in directories)
            )
        return df.select(*StructType.fromDDL(schema).names)

    def _revise(
        self,
        previous: _Manifest,
        df: DataFrame,
        retained_dirs: list[str],
        label: str | None,
    ) -> None:
        revision = previous.revision + 1
        name = f"{_REVISION_PREFIX}{revision:010d}"
        manifest = _Manifest(
            revision, [*retained_dirs, name], previous.progress, previous.properties
        )
        manifest.record(label)
        with files.publishing(
            self.spark, f"{self.path}/{name}"
        ) as staging_path, bounded_tasks(df):
            self._write(df, staging_path)
            files.write_metadata_file(
                self.spark, f"{staging_path}/{_MANIFEST}", json.dumps(asdict(manifest))
            )

    def _write(self, df: DataFrame, output_path: str) -> None:
        input_cols = set(df.columns)
        output_cols = [
            name for name in StructType.fromDDL(self.schema).names if name in input_cols
        ]
        if partitioning := self.partitioning:
            partition_cols = {
                level.column: level.value() for level in partitioning.levels()
            }
            df = df.select(
                *output_cols,
                *(expr.alias(name) for name, expr in partition_cols.items()),
            )
            # Unlike `repartition`, rebalancing splits a skewed partition across as many tasks as needed.
            df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *partitioning.sort_by)
            writer = df.write.partitionBy(*partition_cols)
        else:
            writer = df.select(*output_cols).write
        with default_settings(df.sparkSession):
            writer.option("maxRecordsPerFile", self.rows_per_file).parquet(output_path)


def _get_partition_value(leaf: str) -> str:
    return leaf.rpartition("=")[2]


def _split_by_partition(
    leaf_dirs: list[str], values: set[str]
) -> tuple[list[str], list[str]]:
    """Split directories into those matching the given partition values and the rest."""
    matched_dirs, unmatched_dirs = [], []
    for leaf in leaf_dirs:
        (
            matched_dirs if _get_partition_value(leaf) in values else unmatched_dirs
        ).append(leaf)
    return matched_dirs, unmatched_dirs


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer eliminates from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `path` as the current snapshot of a `Table`, or as plain Parquet files."""
    if files.list_names(spark, path, f"{_PART_PREFIX}*"):
        return Table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(path)
