"""Read and write the catalog, which stores one history schema per building."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from wattloom.operators.catalog import catalog_to_layouts, with_added_meters
from wattloom.sources import files, schemas
from wattloom.sources.tables import read_rows

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def write_catalog(catalog: DataFrame, path: str, file_format: str = "json") -> None:
    """Write a catalog as the next version under `path`, in `json` (JSON Lines) or `parquet`."""
    if file_format not in ("json", "parquet"):
        raise ValueError(f"a catalog is saved as json or parquet, not {file_format}")
    spark = catalog.sparkSession
    fields = col("schema_fields").alias(
        "fields" if file_format == "json" else "schema_fields"
    )
    with files.publishing(
        spark, files.get_next_version_path(spark, path)
    ) as staging_path:
        catalog.select("building_id", fields).write.format(file_format).save(
            staging_path
        )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read `(building_id, schema_fields)` from any of the three supported catalog formats.

    The formats are Parquet, JSON Lines records like `{"building_id": 7, "fields": [...]}`, and a
    single JSON array of `{"fields": [...]}` whose k-th entry is building k. Malformed files raise
    an error, since skipping them would cause valid messages to be quarantined.
    """
    path = files.get_current_version_path(spark, path)
    if files.is_parquet(spark, path):
        return spark.read.schema(schemas.CATALOG).parquet(path)
    if files.read_leading_bytes(spark, path).lstrip().startswith(b"["):
        entries = from_json(
            "value",
            f"array<struct<fields: {schemas.SCHEMA_FIELDS}>>",
            _FAILFAST_OPTIONS,
        )
        exploded_df = spark.read.text(path, wholetext=True).select(posexplode(entries))
        return exploded_df.selectExpr(
            "pos + 1L AS building_id", "col.fields AS schema_fields"
        )
    reader = spark.read.schema(schemas.CATALOG_AS_JSON)
    return (
        reader.options(**_FAILFAST_OPTIONS)
        .json(path)
        .withColumnRenamed("fields", "schema_fields")
    )


def read_layouts(
    spark: SparkSession, path: str, additions_path: str | None = None
) -> DataFrame:
    """Read a catalog as layouts, optionally extended with a table of manually added meters."""
    layouts = catalog_to_layouts(read_catalog(spark, path))
    if additions_path:
        return with_added_meters(
            layouts, read_rows(spark, additions_path, schemas.LAYOUT_ADDITIONS)
        )
    return layouts
