"""Near-duplicate document detection using SimHash fingerprints and a vantage-point search."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string

from wattloom.llm.batches import to_byte_strings, slice_text_batches
from wattloom.llm.components import connected_components, with_component_min
from wattloom.llm.documents import (
    doc_id_sort_key,
    select_id_and_text,
    keep_rows,
    row_hash,
)
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.simhash import shingle_fingerprints
from wattloom.llm.vantage import find_near_duplicate_links
from wattloom.sources.workspace import materialize


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents that are connected by fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the
    smallest id in the cluster. The search is exact. Fingerprints are deduplicated and pairs are
    never enumerated, so the cost of a large cluster is linear in its row count.

    Null, empty and blank texts have fingerprint zero and are clustered like any other. Long texts
    are not truncated. `component_id` is null only if all ids in the cluster are null. Rows that
    share an id are clustered by their own texts, and duplicate rows are preserved. Empty input
    produces empty output.
    """
    fingerprints, clusters = _cluster_documents(documents, shingle_words, max_distance)
    return skew_join_groups(
        fingerprints, clusters, ["fingerprint"], "n_copies", "row_hash"
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, with all its columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. If that row has
    exact duplicates, only one copy is kept.
    """
    _, clusters = _cluster_documents(documents, shingle_words, max_distance)
    return keep_rows(documents, clusters.filter("holds_keeper").select("keeper.*"))


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each distinct fingerprint's cluster representative (`keeper`)."""
    texts = select_id_and_text(documents).select("*", row_hash())
    schema = "doc_id long, row_hash long, fingerprint long"
    fingerprints = materialize(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema),
        "simhashes",
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_id_sort_key("row_hash")).alias("first"), count("*").alias("n_copies")
    )
    distinct = materialize(distinct, "distinct-simhashes")

    components = connected_components(find_near_duplicate_links(distinct, max_distance))
    nodes = distinct.select(col("fingerprint").alias("node"), "first")
    component_mins = with_component_min(nodes, components).selectExpr(
        "node AS fingerprint", "group_first"
    )
    representative = coalesce("group_first", "first")
    clusters = distinct.join(component_mins, "fingerprint", "left").select(
        "fingerprint",
        "n_copies",
        representative.alias("keeper"),
        (representative == col("first")).alias("holds_keeper"),
    )
    return fingerprints, materialize(clusters, "simhash-classes")


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = shingle_fingerprints(
            to_byte_strings(batch["text"]), shingle_words
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )
