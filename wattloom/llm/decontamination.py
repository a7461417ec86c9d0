"""Detect benchmark contamination in a training corpus using a positional index. No Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
)

from wattloom.llm.documents import drop_rows
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.postings import PositionalIndex, words
from wattloom.sources.workspace import materialize


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    `slop` lets a window match with its words displaced by up to that many positions. Returns one
    row per input row: `doc_id`, `n_words`, `n_hit` (words inside a match), `n_items`,
    `items_sha256` (hash of the item ids, sorted as strings and comma-joined), `contaminated` and
    `item_ids`.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null or
    duplicate `doc_id` are evaluated on their own text, and duplicate rows are preserved. Duplicate
    items count once. An item with a null id contributes to `n_hit` but is not listed. An empty
    benchmark leaves every document uncontaminated, and an empty corpus returns no rows.
    """
    return _build_contamination_report(documents, benchmark, window_words, slop).drop(
        "row_hash"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    contaminated_df = _build_contamination_report(
        documents, benchmark, window_words, slop
    ).filter("contaminated")
    return drop_rows(
        documents,
        materialize(contaminated_df.select("doc_id", "row_hash").distinct(), "leaks"),
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Materialize the distinct benchmark windows as `phrase_id`, `terms` and `item_ids`."""
    items_df = benchmark.select(
        col("item_id").cast("string"), words(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows_df = (
        items_df.filter("size(words) > 0")
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("terms"))
        .agg(collect_set("item_id").alias("item_ids"))
    )
    return materialize(
        windows_df.withColumn("phrase_id", monotonically_increasing_id()), "windows"
    )


def _build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    windows_df = build_benchmark_windows(benchmark, window_words)
    index = PositionalIndex.build(
        documents, terms=windows_df.select(explode("terms").alias("term"))
    )
    matches_df = index.search(windows_df, slop)

    phrase_counts_df = (
        matches_df.groupBy("phrase_id")
        .count()
        .join(windows_df.drop("terms"), "phrase_id")
    )
    item_matches_df = skew_join_groups(
        matches_df,
        materialize(phrase_counts_df, "matched"),
        ["phrase_id"],
        "count",
        "doc_no",
    )
    doc_items_df = (
        item_matches_df.select("doc_no", explode("item_ids").alias("item_id"))
        .groupBy("doc_no")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    match_positions = sequence("start", col("start") + col("length") - 1)
    hits_df = (
        matches_df.select("doc_no", explode(match_positions).alias("position"))
        .groupBy("doc_no")
        .agg(collect_set("position").alias("positions"))
    )
    valid_positions = F.filter(
        "positions", lambda position: position.between(0, col("n_words") - 1)
    )
    n_hit = coalesce(array_size(valid_positions), lit(0)).cast("long")
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return (
        index.documents()
        .join(hits_df, "doc_no", "left")
        .join(doc_items_df, "doc_no", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            size(item_ids).cast("long").alias("n_items"),
            sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            item_ids.alias("item_ids"),
            "row_hash",
        )
    )
