"""Batch jobs that convert wide-format export files to archives, typed history and averages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnull, sort_array, struct, when

from wattloom.operators import wide
from wattloom.operators.averages import Windows
from wattloom.operators.catalog import (
    layouts_to_catalog,
    combine_file_layouts,
    derive_catalog,
    catalog_to_layouts,
    merge_layouts,
)
from wattloom.operators.messages import (
    filter_accepted,
    encode_readings,
    filter_rejected,
)
from wattloom.sources import files, schemas
from wattloom.sources.catalog_files import read_layouts, write_catalog
from wattloom.sources.history import estimate_bucket_count
from wattloom.sources.ledger import claim_new_files, quarantine_lines
from wattloom.sources.line_files import read_export, read_text_lines, write_text_lines
from wattloom.sources.tables import Table
from wattloom.sources.topics import to_messages, publish
from wattloom.sources.workspace import cached, materialize
from wattloom.streaming.ingest import ingest_meter_stream
from wattloom.streaming.job import TO_THE_END, StreamJob

_FILE_CATALOG_SCHEMA = f"file_id bigint, first_cell int, {schemas.CATALOG_AS_JSON}"


@dataclass(frozen=True)
class PreparedArchives:
    """Reader for the latest output version of `prepare_archives` in a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the `archives`, `catalog` or `quarantine` output."""
        return f"{files.get_current_version_path(self.spark, self.folder)}/{name}"

    def lines(self) -> DataFrame:
        """Read archive lines with line numbers. Each archive keeps its export's `file_id`."""
        return read_text_lines(self.spark, self.path("archives"))

    def layouts(self) -> DataFrame:
        """Read the meter layouts of the buildings in each archive."""
        catalog = self.spark.read.schema(_FILE_CATALOG_SCHEMA).json(
            self.path("catalog"), mode="FAILFAST"
        )
        return catalog_to_layouts(catalog.withColumnRenamed("fields", "schema_fields"))

    def quarantine(self) -> DataFrame:
        """Read the rejected export lines and their rejection reasons."""
        return self.spark.read.schema(schemas.REJECTED_LINES).parquet(
            self.path("quarantine")
        )

    def checked_lines(self) -> DataFrame:
        """Return the parsed archive lines with the building ids from the original exports."""
        sorted_buildings = sort_array(collect_list(struct("first_cell", "building_id")))
        ids = (
            self.layouts()
            .groupBy("file_id")
            .agg(sorted_buildings["building_id"].alias("building_ids"))
        )
        return wide.normalize_archive(
            read_export(self.spark, self.path("archives")), ids
        )


def prepare_archives(
    exports: DataFrame, output_dir: str, compression: str = "gzip"
) -> PreparedArchives:
    """Convert each export to a CSV archive sorted by time, and save its buildings' schemas.

    Every line is either archived or quarantined. The three outputs are published atomically as a
    new version, which supersedes the previous run's output.
    """
    spark = exports.sparkSession
    headers = _materialize_headers(exports)
    catalog = layouts_to_catalog(derive_catalog(headers)).withColumnRenamed(
        "schema_fields", "fields"
    )
    validated_lines = wide.validate_lines(exports, headers, wide.EXPORT_SEPARATOR)
    with (
        files.publishing(
            spark, files.get_next_version_path(spark, output_dir)
        ) as staging_dir,
        cached(wide.to_archive_lines(validated_lines)) as lines,
    ):
        catalog.write.json(f"{staging_dir}/catalog")
        filter_rejected(lines).drop("reading_ts").write.parquet(
            f"{staging_dir}/quarantine"
        )
        archives = filter_accepted(lines).withColumnRenamed("file_id", "export_id")
        sort_columns = ["export_id", "reading_ts", "line_no"]
        write_text_lines(archives, f"{staging_dir}/archives", sort_columns, compression)
    return PreparedArchives(spark, output_dir)


def load_exports(exports: DataFrame, history: Table, quarantine: Table) -> None:
    """Append readings from export files to a history table and quarantine rejected lines.

    Files already loaded are skipped, so reruns create no duplicates. A text file modified since
    it was loaded is treated as a new file.
    """
    new_lines, label = claim_new_files(history, exports)
    validated_lines = wide.validate_lines(
        new_lines, _materialize_headers(exports), wide.EXPORT_SEPARATOR
    )
    with cached(
        wide.split_by_building(validated_lines, keep_refused=True).drop("cells")
    ) as rows:
        # Write the quarantine first so that any file in the history table is fully processed.
        quarantine_lines(quarantine, filter_rejected(rows))
        history.append(
            filter_accepted(rows).withColumnRenamed("file_id", "export_id"), label
        )


def derive_layouts(exports: DataFrame, error_table: Table) -> DataFrame:
    """Return each export's layouts and list files with bad or missing headers in `error_table`."""
    header_lines = materialize(exports.filter(wide.IS_HEADER), "header-lines")
    headers = wide.export_headers(header_lines)
    reason = when(isnull("line_text"), "missing_header").otherwise("bad_header")
    error_table.replace(
        exports.select("file_id")
        .distinct()
        .join(headers.filter("header_ok"), "file_id", "left_anti")
        .join(header_lines, "file_id", "left")
        .withColumn("reason", reason)
    )
    return derive_catalog(headers)


def merge_catalog(
    layouts: DataFrame, exports: DataFrame, catalog_path: str
) -> DataFrame:
    """Merge the layouts from export headers into `layouts` and save a new catalog version.

    Returns the saved layouts, with `added_by` for each meter.
    """
    merged = merge_layouts(layouts, wide.export_layouts(exports))
    merged = materialize(merged, "merged-catalog")
    write_catalog(layouts_to_catalog(merged), catalog_path, "parquet")
    return merged


def export_to_averages(
    exports: DataFrame, output_dir: str, windows: Windows = Windows()
) -> Table:
    """Run the full pipeline: archives, catalog, readings topic, then the main streaming job.

    Timestamps are preserved: the reading time is used both as the arrival time and for windowing.
    Files may list different meters for a building, so messages use one combined layout. Each run
    writes to its own directory and returns its own averages table.
    """
    spark = exports.sparkSession
    run_dir = files.get_next_version_path(spark, output_dir)
    catalog_path = f"{run_dir}/catalog"
    topic = f"{run_dir}/readings_topic"

    archives = prepare_archives(exports, f"{run_dir}/prepared")
    write_catalog(
        layouts_to_catalog(combine_file_layouts(archives.layouts())), catalog_path
    )

    readings = wide.split_by_building(archives.checked_lines())
    lines = encode_readings(readings, read_layouts(spark, catalog_path))
    publish(
        to_messages(lines, col("reading_ts"), ["file_id", "line_no", "building_id"]),
        topic,
    )

    job = StreamJob(spark, run_dir, TO_THE_END)
    averages = ingest_meter_stream(
        job,
        topic,
        catalog_path,
        windows,
        buckets=estimate_bucket_count(exports),
        time_column="reading_ts",
    )
    job.run()
    return averages


def _materialize_headers(exports: DataFrame) -> DataFrame:
    return materialize(wide.export_headers(exports), "export-headers")
