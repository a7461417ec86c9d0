"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing
the `documents`, `labels` and `benchmark` tables. Each stage consumes the full output of the
previous one. All stages but the last preserve their input columns, regardless of column names.
See the operator docstrings for the handling of nulls, empty and long texts, ties and duplicate
rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.line_dedup import remove_duplicate_lines
from wattloom.llm.near_dedup import drop_near_duplicates
from wattloom.llm.queries import build_packing_report, read_table, train_toxicity_model
from wattloom.llm.toxicity import drop_toxic
from wattloom.sources.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept.

    The model is trained on the labelled documents in `sf_dir`, so `docs` does not need labels.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_toxicity_model(*training_tables))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars` if present.

    No rows are dropped: a text becomes empty if all its lines are removed. Null texts stay null.
    """
    deduped_df = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. A null or empty text yields one EOS token."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
