"""Exact deduplication by exchanging Golomb-coded fingerprints.

Based on Sanders, Schlag and Mueller, "Communication efficient algorithms for fundamental big data
problems" (2013). Most documents are unique, which takes only a few bytes per document to prove:

1. Each partition sorts short hashes of its texts and sends them, Golomb-coded, to their owners.
2. Each owner replies with a bitmap flagging the hashes it received more than once.
3. Only texts with flagged hashes are shuffled and compared byte by byte.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from wattloom.llm import golomb
from wattloom.llm.batches import (
    lengths_to_bounds,
    to_byte_strings,
    group_sorted_batches,
    slice_text_batches,
)
from wattloom.llm.documents import doc_id_sort_key, select_id_and_text
from wattloom.llm.groups import skew_join_groups, compute_num_partitions
from wattloom.llm.shared_files import Mailboxes, with_stable_partition_ids
from wattloom.operators.skew import task_count
from wattloom.sources.workspace import materialize

_WHITE_SPACE = b" \t\n\v\f\r"
_HASHES_PER_TASK = 4_000_000
_SCREENED = "doc_id long, n_chars long, text_sha256 string, body binary"


def find_exact_duplicates(documents: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, and the
    `text_sha256` of the text without whitespace. The row with the most code points in its original
    text is kept, with ties broken by the smallest id. About one in 2^`extra_bits` unique texts is
    shuffled as a false positive, which does not affect the result.

    Null text is treated as empty and matches any blank text. Null ids sort last. Duplicate rows
    are counted individually, and exactly one row per group is `kept`. Texts are compared in full
    regardless of length. Empty input produces empty output.
    """
    spark = documents.sparkSession
    n_rows = documents.count()
    n_owners = compute_num_partitions(spark, n_rows, _HASHES_PER_TASK)
    hashing = _FingerprintScheme(min(n_rows.bit_length() + extra_bits, 64), n_owners)
    texts = with_stable_partition_ids(
        select_id_and_text(documents).coalesce(max(n_owners, task_count(spark)))
    )

    messages = texts.mapInArrow(
        partial(_route_fingerprints, hashing), "part int, owner int, code binary"
    )
    sent = Mailboxes.keep(messages, "fingerprints")
    by_owner = sent.all_rows(spark).repartition(n_owners, "owner").groupBy("owner")
    replies = by_owner.applyInArrow(
        _flag_duplicate_fingerprints, "part int, owner int, bitmap binary"
    )
    received = Mailboxes.post(replies, "bitmaps")

    screened = texts.mapInArrow(
        partial(_mark_candidates, hashing, sent, received), _SCREENED
    )
    numbered = screened.withColumn("row_no", monotonically_increasing_id())
    return _verify(materialize(numbered, "screened"))


@dataclass(frozen=True)
class _FingerprintScheme:
    """Fingerprints of width `bits`, assigned to owners by `fingerprint % n_owners`."""

    bits: int
    n_owners: int

    def fingerprints(self, bodies: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, bodies), np.uint64, len(bodies)
        )
        return hashes & np.uint64((1 << self.bits) - 1)


def _remove_whitespace(batch: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, _WHITE_SPACE) for text in to_byte_strings(batch["text"])
    ]


def _route_fingerprints(
    hashing: _FingerprintScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one message per owner, sending each fingerprint at most twice."""
    fingerprints = []
    for batch in slice_text_batches(batches):
        partition_id = batch["part"][0].as_py()
        fingerprints.append(hashing.fingerprints(_remove_whitespace(batch)))
    if not fingerprints:
        return
    distinct, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
    values, owners = np.divmod(
        distinct.repeat(np.minimum(counts, 2)), np.uint64(hashing.n_owners)
    )
    order = np.argsort(owners, kind="stable")
    distinct_owners, starts = np.unique(owners[order], return_index=True)
    yield pa.record_batch(
        {
            "part": np.full(len(distinct_owners), partition_id, np.int32),
            "owner": distinct_owners.astype(np.int32),
            "code": [
                golomb.encode(chunk) for chunk in np.split(values[order], starts[1:])
            ],
        }
    )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """Return a bitmap per message flagging the fingerprints this owner received more than once."""
    chunks = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(chunks), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, lengths_to_bounds([len(chunk) for chunk in chunks])[1:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.select(["part", "owner"]).append_column("bitmap", bitmaps)


def _get_unique_fingerprints(
    hashing: _FingerprintScheme, messages: pa.Table, replies: pa.Table
) -> np.ndarray:
    bitmaps = {reply["owner"]: reply["bitmap"] for reply in replies.to_pylist()}
    unique_chunks = [np.empty(0, np.uint64)]
    for message in messages.to_pylist():
        owner = message["owner"]
        values = golomb.decode(message["code"])
        is_duplicate = np.unpackbits(
            np.frombuffer(bitmaps[owner], np.uint8), count=len(values)
        )
        unique_chunks.append(
            values[is_duplicate == 0] * np.uint64(hashing.n_owners) + np.uint64(owner)
        )
    return np.sort(np.concatenate(unique_chunks))


def _mark_candidates(
    hashing: _FingerprintScheme,
    sent: Mailboxes,
    received: Mailboxes,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each row's id, length and SHA-256, with `body` set only for duplicate candidates."""
    for partition in group_sorted_batches(batches, "part"):
        unique_hashes = None
        for batch in slice_text_batches(partition):
            if unique_hashes is None:
                partition_id = batch["part"][0].as_py()
                unique_hashes = _get_unique_fingerprints(
                    hashing, sent.open(partition_id), received.open(partition_id)
                )
            bodies = _remove_whitespace(batch)
            hashes = hashing.fingerprints(bodies)
            is_unique = unique_hashes.searchsorted(
                hashes, "right"
            ) > unique_hashes.searchsorted(hashes, "left")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_chars": pc.utf8_length(batch["text"]).cast(pa.int64()),
                    "text_sha256": [
                        hashlib.sha256(body).hexdigest() for body in bodies
                    ],
                    "body": pa.array(bodies, pa.binary(), mask=is_unique),
                }
            )


def _verify(screened: DataFrame) -> DataFrame:
    """Group duplicate candidates by their exact bytes; all other rows form singleton groups."""
    group_keys = ["text_sha256", "body"]
    candidates = screened.filter("body IS NOT NULL")
    sort_key = struct(
        (-col("n_chars")).alias("shortness"), doc_id_sort_key("row_no").alias("row")
    )
    groups = candidates.groupBy(*group_keys).agg(
        F.min(sort_key)["row"].alias("keeper"), count("*").alias("group_size")
    )
    verified = skew_join_groups(
        candidates, materialize(groups, "copies"), group_keys, "group_size", "row_no"
    )
    singletons = screened.filter("body IS NULL").withColumns(
        {"keeper": doc_id_sort_key("row_no"), "group_size": lit(1).cast("long")}
    )
    return verified.unionByName(singletons).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row_no") == col("row_no")).alias("kept"),
        "text_sha256",
    )
