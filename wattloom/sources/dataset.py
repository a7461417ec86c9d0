"""Read the standard tables of a dataset, each a Parquet file or directory named `<table>.parquet`.

Instead of the `export_lines` and `archive_lines` tables, a dataset may contain the raw text files,
plain or gzipped, under `exports/` and `archives/`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.catalog import catalog_to_layouts
from wattloom.operators.skew import repartition_small_input, with_row_id
from wattloom.sources import files, schemas
from wattloom.sources.line_files import read_archive, read_export

TABLES = {
    "meter_readings": schemas.READINGS,
    "building_layouts": schemas.CATALOG,
    "layout_additions": schemas.LAYOUT_ADDITIONS,
    "meter_messages": schemas.MESSAGES,
    "mean_messages": schemas.MESSAGES,
    "export_lines": schemas.EXPORT_LINES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "climate_samples": schemas.CLIMATE_SAMPLES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a data directory with the schemas that the operators expect."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    def tagged(self, table_name: str) -> DataFrame:
        """Read a table with a `row_tag` tiebreaker, so ordered scans can split identical rows."""
        return with_row_id(self.table(table_name))

    def readings(self) -> DataFrame:
        """Read the historical meter readings."""
        return self.table("meter_readings")

    def messages(self, topic: str = "meter_messages") -> DataFrame:
        """Read the stored messages of a topic."""
        return repartition_small_input(self.table(topic))

    def layouts(self) -> DataFrame:
        """Read each building's meters in wire order."""
        return catalog_to_layouts(self.table("building_layouts"))

    def exports(self) -> DataFrame:
        """Read all export files as numbered lines."""
        return read_export(self.spark, self._lines_or_files("export"))

    def archives(self) -> DataFrame:
        """Read all archive files as numbered lines."""
        return read_archive(self.spark, self._lines_or_files("archive"))

    def _lines_or_files(self, source_type: str) -> str:
        table_path = self.path(f"{source_type}_lines")
        return (
            table_path
            if files.exists(self.spark, table_path)
            else f"{self.folder}/{source_type}s"
        )
