"""Remove exact and near-duplicate lines across a corpus.

The corpus is never shuffled. It is scanned four times: to fingerprint its lines, to compute band
keys for the distinct ones, to fetch candidates for similarity checks, and to remove duplicates.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from wattloom.llm.batches import (
    to_byte_strings,
    iter_with_memory_cleanup,
    text_ranges,
    slice_text_batches,
)
from wattloom.llm.components import with_component_min
from wattloom.llm.documents import doc_id_sort_key, repartition_for_text, row_hash
from wattloom.llm.line_fingerprints import fingerprint_lines, normalise
from wattloom.llm.line_links import (
    SimilarityConfig,
    find_candidates,
    cluster_similar_lines,
)
from wattloom.llm.shared_files import Mailboxes, with_stable_partition_ids
from wattloom.sources.workspace import materialize

_LINE_LOCATION_COLUMNS = ["row_hash", "part", "copy_no", "line_no"]
_LINE_KEY = ["digest", "simhash"]
_OCCURRENCES_SCHEMA = (
    "doc_id long, row_hash long, part int, copy_no long, line_no long, n_bytes long, "
    "digest long, simhash long, is_copy boolean"
)


def dedup_lines(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one occurrence of each group of identical or similar lines across the corpus.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines` and `n_removed`. Lines
    are split on `\\n` and compared word by word, ignoring case and ASCII punctuation. Two lines are
    near-duplicates if their word-level edit similarity is at least `config.min_similarity`. Such a
    pair is detected with probability at least `config.min_recall`, quickly approaching 1 with fewer
    edits. It is always detected if its SimHashes differ in at most `config.max_distance` bits, and
    changing a few numbers, such as a year or page number, does not affect the SimHash. Similar lines
    are grouped transitively. Each group keeps its first occurrence in the document with the smallest
    `doc_id`, unmodified.

    Lines without words are always kept. Null text stays null and, like empty text, has no lines.
    A text with every line removed becomes empty. Long texts and lines are never truncated. Null ids
    sort last, ties on id are broken by a hash of the text, and among duplicate rows only one keeps
    its lines. Empty input produces empty output.
    """
    return _rewrite_documents(documents.select("doc_id", "text"), config).select(
        "doc_id", "result.*"
    )


def remove_duplicate_lines(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate the lines of `text` as in `dedup_lines`, preserving all rows and columns."""
    rewritten = col("row").withField("text", col("result.text")).alias("row")
    return _rewrite_documents(documents, config).select(rewritten).select("row.*")


def _rewrite_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, the input columns as a `row` struct with null text, and the dedup `result`."""
    row_struct = struct("*").withField("text", lit(None).cast("string")).alias("row")
    partitioned = with_stable_partition_ids(
        repartition_for_text(documents).select(
            col("doc_id").cast("long"),
            row_hash(),
            col("text").cast("binary"),
            row_struct,
        )
    )
    texts = partitioned.drop("row")
    fingerprint_fn = partial(_fingerprint_batches, config.min_similarity)
    occurrences = materialize(
        texts.mapInArrow(fingerprint_fn, _OCCURRENCES_SCHEMA), "line-occurrences"
    )
    dedup_window = Window.partitionBy(*_LINE_KEY).orderBy(
        asc_nulls_last("doc_id"), *_LINE_LOCATION_COLUMNS
    )
    ranked = occurrences.filter("NOT is_copy").withColumn(
        "is_copy", row_number().over(dedup_window) > 1
    )
    numbered = ranked.withColumn("line_id", monotonically_increasing_id()).drop(
        "digest"
    )
    ranked = materialize(numbered, "lines")
    distinct_lines = ranked.filter("NOT is_copy")
    exact_duplicates = occurrences.unionByName(ranked, allowMissingColumns=True).filter(
        "is_copy"
    )

    def scan_words(
        requested_lines: DataFrame, map_fn: Callable, schema: str
    ) -> DataFrame:
        requests = Mailboxes.post(
            requested_lines.select("line_id", *_LINE_LOCATION_COLUMNS), "line-requests"
        )
        return texts.mapInArrow(
            lambda batches: map_fn(_fetch_line_words(requests, batches)), schema
        )

    candidates = find_candidates(distinct_lines, scan_words, config)
    candidate_lines = materialize(
        distinct_lines.drop("simhash").join(candidates, "line_id", "semi"),
        "checked-lines",
    )
    clusters = cluster_similar_lines(candidate_lines, candidates, scan_words, config)
    nodes = candidate_lines.select(
        col("line_id").alias("node"),
        doc_id_sort_key(*_LINE_LOCATION_COLUMNS).alias("first"),
    )
    near_duplicates = (
        with_component_min(nodes, clusters)
        .filter("first != group_first")
        .select("first.*")
    )
    removals = Mailboxes.post(
        exact_duplicates.select(_LINE_LOCATION_COLUMNS).union(
            near_duplicates.select(_LINE_LOCATION_COLUMNS)
        ),
        "lost-lines",
    )

    @arrow_udf("text string, n_lines long, n_removed long")
    def apply_removals(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _remove_lines(removals, batches)

    # The UDF numbers duplicate rows, so Spark must not push filters below it or evaluate it twice.
    result = apply_removals.asNondeterministic()("part", "row_hash", "text")
    return partitioned.select("doc_id", "row", result.alias("result"))


class _RowLookup:
    """Numbers duplicate rows within a partition and looks up the messages for each row.

    Rows are identified by content hash, so their order may differ between scans.
    """

    def __init__(self, mailboxes: Mailboxes | None = None, *columns: str):
        self._mailboxes = mailboxes
        self._columns = columns
        self._part = None

    def copy_no(self, partition_id: int, content_hash: int) -> int:
        """Return the number of earlier rows in the partition with this hash. Call once per row."""
        if partition_id != self._part:
            self._part, self._seen = partition_id, Counter()
            if self._mailboxes:
                self._open(partition_id)
        self._seen[content_hash] += 1
        return self._seen[content_hash] - 1

    def mail(self, partition_id: int, content_hash: int) -> list[list[int]]:
        """Return the selected columns of all messages addressed to the next row."""
        copy_no = self.copy_no(partition_id, content_hash)
        start, end = self._ranges.get((content_hash, copy_no), (0, 0))
        return self._letters[:, start:end].tolist()

    def _open(self, partition_id: int) -> None:
        messages = self._mailboxes.open(partition_id)
        column_names = ["row_hash", "copy_no", *self._columns]
        table = np.stack([messages[name].to_numpy() for name in column_names])
        row_keys, self._letters = np.split(
            table.take(np.lexsort(table[:2]), axis=1), [2]
        )
        starts = np.flatnonzero(np.diff(row_keys, prepend=-1).any(axis=0))
        ranges = pairwise([*starts.tolist(), len(messages)])
        self._ranges = dict(zip(zip(*row_keys[:, starts].tolist()), ranges))


def _rows(
    partition_ids: pa.Array, content_hashes: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, int, bytes]]:
    return zip(
        partition_ids.to_numpy().tolist(),
        content_hashes.to_numpy().tolist(),
        to_byte_strings(texts),
    )


def _fingerprint_batches(
    min_similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup = _RowLookup()
    for batch in slice_text_batches(batches):
        partition_ids, content_hashes = (
            batch[name].to_numpy().tolist() for name in ("part", "row_hash")
        )
        copy_no = pa.array(
            map(lookup.copy_no, partition_ids, content_hashes), pa.int64()
        )
        rows = batch.select(["doc_id", "row_hash", "part"]).append_column(
            "copy_no", copy_no
        )
        row_indices, lines = fingerprint_lines(
            to_byte_strings(batch["text"]), min_similarity
        )
        lines["is_copy"] = _flag_batch_duplicates(
            rows, row_indices, np.stack([lines[name] for name in _LINE_KEY])
        )
        yield pa.record_batch(
            {**dict(zip(rows.column_names, rows.take(row_indices).columns)), **lines}
        )


def _flag_batch_duplicates(
    rows: pa.RecordBatch, row_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Flag duplicate lines within a batch, so a frequent line is ranked only once per batch."""
    row_order = pc.sort_indices(
        rows, [(name, "ascending") for name in rows.column_names]
    )
    line_order = np.lexsort([np.argsort(row_order.to_numpy())[row_indices], *keys])
    is_duplicate = np.zeros(len(row_indices), bool)
    is_duplicate[line_order[1:]] = ~np.diff(keys.take(line_order, axis=1)).any(axis=0)
    return is_duplicate


def _fetch_line_words(
    requests: Mailboxes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup = _RowLookup(requests, "line_id", "line_no")
    for batch in slice_text_batches(batches):
        fetched_ids, words = [], []
        for partition_id, content_hash, text in _rows(
            batch["part"], batch["row_hash"], batch["text"]
        ):
            line_ids, line_numbers = lookup.mail(partition_id, content_hash)
            if line_ids:
                lines = text.split(b"\n")
                fetched_ids += line_ids
                words += [normalise(lines[line_no]) for line_no in line_numbers]
        if fetched_ids:
            yield pa.record_batch({"line_id": fetched_ids, "words": words})


def _remove_lines(
    removals: Mailboxes, batches: Iterable[tuple[pa.Array, ...]]
) -> Iterator[pa.Array]:
    lookup = _RowLookup(removals, "line_no")
    for columns in iter_with_memory_cleanup(batches):
        for start, end in text_ranges(columns[-1]):
            partition_ids, content_hashes, texts = (
                column[start:end] for column in columns
            )
            deduped_texts, n_lines, n_removed = [], [], []
            for partition_id, content_hash, text in _rows(
                partition_ids, content_hashes, texts
            ):
                (to_remove,) = lookup.mail(partition_id, content_hash)
                n_lines.append(text.count(b"\n") + bool(text))
                if to_remove := set(to_remove):
                    lines = enumerate(text.split(b"\n"))
                    text = b"\n".join(
                        [line for line_no, line in lines if line_no not in to_remove]
                    )
                deduped_texts.append(text)
                n_removed.append(len(to_remove))
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            text = pa.array(deduped_texts, pa.binary(), mask=is_null).view(pa.string())
            yield pa.StructArray.from_arrays(
                [text, pa.array(n_lines), pa.array(n_removed)],
                ["text", "n_lines", "n_removed"],
            )
