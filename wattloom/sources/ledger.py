"""Track which files have been ingested into a table, without scanning the table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from wattloom.operators.wide import exclude_files
from wattloom.sources.tables import Table

_LEDGER_SCHEMA = "scope string, file_version bigint, label string"


def claim_new_files(
    target: Table, lines: DataFrame, scope: str = ""
) -> tuple[DataFrame, str]:
    """Return the lines of files not yet ingested into `target` in `scope`, and an append label.

    Files are identified by `file_version` when available, so a modified file counts as new even if
    its name is unchanged. A small ledger stored with the table records the files for each label.
    An entry takes effect only once its label is committed to the table, so files from a failed
    load are picked up again.
    """
    ledger = Table(target.spark, f"{target.path}/_files/entries", _LEDGER_SCHEMA)
    version = col("file_version" if "file_version" in lines.columns else "file_id")
    input_files = lines.select("file_id", version.alias("file_version")).distinct()
    new_files = input_files
    label = f"load-{uuid.uuid4().hex}"
    if not ledger.is_new():
        is_loaded = (col("scope") == scope) & col("label").isin(target.writers())
        loaded_files = ledger.read().filter(is_loaded)
        loaded_ids = input_files.join(loaded_files, "file_version", "left_semi").select(
            "file_id"
        )
        lines = exclude_files(lines, loaded_ids)
        new_files = input_files.join(loaded_files, "file_version", "left_anti")
    ledger.append(
        new_files.withColumns({"scope": lit(scope), "label": lit(label)}), label
    )
    return lines, label


def quarantine_lines(quarantine: Table, rejected_df: DataFrame) -> None:
    """Append rejected lines to the quarantine table, skipping any that it already contains."""
    digest = xxhash64("line_text").alias("_digest")
    existing_df = quarantine.read().select("file_id", "line_no", digest)
    quarantine.append(
        rejected_df.select("*", digest).join(
            existing_df, existing_df.columns, "left_anti"
        )
    )
