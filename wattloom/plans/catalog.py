"""Queries that derive, persist and validate the layout catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, posexplode

from wattloom.analytics import quality
from wattloom.jobs.exports import derive_layouts, merge_catalog
from wattloom.operators.catalog import header_columns, detect_layout_drift
from wattloom.operators.wide import export_layouts
from wattloom.sources import schemas
from wattloom.sources.catalog_files import read_catalog, write_catalog
from wattloom.sources.dataset import Dataset
from wattloom.sources.tables import Table
from wattloom.sources.workspace import new_workspace_path


def derive_meter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export column to its building and meter. Write rejected headers to a report table."""
    exports = Dataset(spark, data_dir).exports()
    rejects_table = Table(
        spark, new_workspace_path(spark, "refused-headers"), schemas.REJECTED_LINES
    )
    return header_columns(derive_layouts(exports, rejects_table)).withColumnRenamed(
        "file_id", "export_id"
    )


def catalog_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as JSON, read it back and return one row per schema field."""
    path = new_workspace_path(spark, "catalog")
    write_catalog(Dataset(spark, data_dir).table("building_layouts"), path)
    fields = read_catalog(spark, path).select(
        "building_id", posexplode("schema_fields")
    )
    return fields.selectExpr(
        "building_id",
        "pos AS field_no",
        "col.name AS field_name",
        "col.type AS field_type",
        "col.mode AS field_mode",
    )


def merge_catalog_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge export headers into the catalog and return each meter with the export that added it."""
    dataset = Dataset(spark, data_dir)
    merged = merge_catalog(
        dataset.layouts(), dataset.exports(), new_workspace_path(spark, "catalog")
    )
    meters = merged.select("building_id", posexplode(arrays_zip("meters", "added_by")))
    return meters.selectExpr(
        "building_id", "col.meters AS meter", "pos AS meter_no", "col.added_by"
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each export's meters and the stored layouts of its buildings."""
    dataset = Dataset(spark, data_dir)
    drift = detect_layout_drift(dataset.layouts(), export_layouts(dataset.exports()))
    return drift.withColumnRenamed("file_id", "export_id")


def layout_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per sub-meter, including unregistered ones and those with no data."""
    dataset = Dataset(spark, data_dir)
    return quality.layout_conformance(dataset.readings(), dataset.layouts())
