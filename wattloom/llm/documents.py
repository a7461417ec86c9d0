"""Helpers for reading documents and filtering the source rows by an operator's results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wattloom.llm.batches import SLICE_BYTES
from wattloom.operators.skew import repartition_small_input

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_KEY_COLUMNS = ["id_or_zero", "row_hash"]


def repartition_for_text(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame of long texts to use idle cores if the input is small.

    Also caps the session's Arrow batch size at `SLICE_BYTES`, unless a limit is already set. By
    default a batch spans most of a partition, and several copies of it are held off-heap.
    """
    if df.sparkSession.conf.get(_ARROW_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BYTES_SETTING, str(SLICE_BYTES))
    return repartition_small_input(df)


def select_id_and_text(documents: DataFrame, valid: bool = False) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string.

    Callers that decode the text should set `valid`, which applies `sanitize_text`.
    """
    text = sanitize_text() if valid else _text_or_empty()
    return repartition_for_text(documents).select(
        col("doc_id").cast("long"), text.alias("text")
    )


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(_text_or_empty(column))


def row_hash() -> Column:
    """Hash `doc_id` and `text` to distinguish rows with duplicate or null ids by their text."""
    return xxhash64(col("doc_id").cast("long"), _text_or_empty()).alias("row_hash")


def doc_id_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts by `doc_id` (nulls last), then by the `tiebreakers` columns."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *tiebreakers)


def keep_rows(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Keep the documents that match `row_keys` on `doc_id` and `row_hash`, one row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("row_hash")
    )
    deduplicated_df = (
        _with_row_keys(documents)
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
    )
    return deduplicated_df.join(
        _select_row_keys(row_keys), _ROW_KEY_COLUMNS, "left_semi"
    ).select("row.*")


def drop_rows(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Drop the documents that match `row_keys` on `doc_id` and `row_hash`."""
    return (
        _with_row_keys(documents)
        .join(_select_row_keys(row_keys), _ROW_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _id_or_zero() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("id_or_zero")


def _with_row_keys(documents: DataFrame) -> DataFrame:
    return documents.select(_id_or_zero(), row_hash(), struct("*").alias("row"))


def _select_row_keys(df: DataFrame) -> DataFrame:
    return df.select(_id_or_zero(), "row_hash")
