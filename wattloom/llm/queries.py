"""Predefined queries, each taking a Spark session and a data directory.

The directory holds Parquet tables named `<table>.parquet`: `documents` (doc_id, text), `pages`
(page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, to_json

from wattloom.llm.decontamination import find_contamination
from wattloom.llm.exact_dedup import find_exact_duplicates
from wattloom.llm.html_extraction import extract_main_text
from wattloom.llm.line_dedup import dedup_lines
from wattloom.llm.near_dedup import find_near_duplicates
from wattloom.llm.packing import chunk_documents, pack_pieces
from wattloom.llm.pii import replace_personal_data
from wattloom.llm.records import read_records, write_records
from wattloom.llm.token_counts import count_tokens, read_vocabulary
from wattloom.llm.tokenizer import Encoding, resolve_tokenizer_path
from wattloom.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    label_tokens,
    sample_examples,
    score_toxicity,
)
from wattloom.sources.workspace import new_workspace_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SURROGATE_KEY_SETTING = "spark.wattloom.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match subword tokens in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "item_ids"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    Set `spark.wattloom.surrogateSecret` for real data. The default key is public.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "preview")
    pseudonymized = replace_personal_data(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.withColumn("kinds", array_join("kinds", ","))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Holds out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as binary records, then read them back as checksums."""
    folder = new_workspace_path(spark, "token-records")
    encoding = Encoding.from_file(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    write_records(read_table(spark, data_dir, "documents"), folder, encoding)
    return read_records(spark, folder, as_checksum=True)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return build_packing_report(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_report(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    encoding = Encoding.from_file(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    chunks = chunk_documents(documents, encoding, SEQUENCE_TOKENS, as_checksum=True)
    return pack_pieces(chunks, SEQUENCE_TOKENS)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on labeled documents, excluding the holdout set."""
    return fit_toxicity(
        label_tokens(sample_examples(documents, labels.filter(~_is_held_out())))
    )


def _is_held_out() -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % 5).eqNullSafe(0)
