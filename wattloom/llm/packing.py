"""Pack documents into training sequences using best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991). Pieces of equal
length are interchangeable, so the whole corpus is packed as one problem over its length histogram,
whose size depends only on the capacity. Spark computes the histogram, ranks the pieces of each
length and joins them to the planned placements for that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.batches import lengths_to_bounds, slice_text_batches
from wattloom.llm.documents import select_id_and_text
from wattloom.llm.tokenizer import Encoder, Encoding, ids_field, ids_value
from wattloom.operators.skew import task_count
from wattloom.sources.workspace import materialize

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "n_places",
    "per_sequence",
    "first_id",
    "first_offset",
]


def chunk_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    as_checksum: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids` (uint32). Each document
    ends with the EOS token. All its pieces are full except the first, which holds the remainder.
    With `as_checksum`, `ids_crc32` replaces `token_ids`.

    A null or empty text encodes to just the EOS token. Duplicate rows and rows with a null id are
    chunked like any other. Empty input produces empty output.
    """
    texts = select_id_and_text(documents, valid=True)
    schema = from_arrow_schema(_PIECES_SCHEMA.append(ids_field(as_checksum)))
    return texts.mapInArrow(
        partial(_chunk_batches, encoding, capacity, as_checksum), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, overwriting those columns.

    Raises `ValueError` unless every piece has a `length` from 1 to `capacity`. Sequences are
    numbered from 0 and filled without gaps. Ties between pieces of equal length are broken by row
    hash, so the result does not depend on partitioning. Duplicate rows are packed separately.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: a plan has a few patterns per length, regardless of the number of pieces.
    placements = broadcast(
        spark.createDataFrame(_build_placements(plan_sequences(counts)))
    )
    slot = col("rank") - col("first_rank")
    joined = _rank_within_length(materialized).join(placements, "length")
    return joined.where((slot >= 0) & (slot < col("n_places"))).select(
        "row.*",
        (col("first_id") + call_function("div", slot, "per_sequence")).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with `doc_ids`, `lengths` and concatenated `token_ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
        )
    )


def plan_sequences(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Pack `counts[n]` pieces of each length n into sequences of `len(counts) - 1` tokens.

    Returns patterns (length -> piece count) with the number of sequences that use each. The
    published algorithm only swaps in pieces of at least a sixth of the capacity, saving small ones
    for later gaps; unrestricted swaps work better on some corpora. Both are tried, and the plan
    with fewer sequences is returned.
    """
    plans = [
        best_two_fit(counts, min_swap_length)
        for min_swap_length in (-(-(len(counts) - 1) // 6), 1)
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def best_two_fit(counts: np.ndarray, min_swap_length: int) -> list[tuple[Counter, int]]:
    """Fill each sequence longest-first, then swap its shortest piece for a pair that fits better.

    The pattern depends only on which lengths remain, so it is repeated while enough pieces are left.
    """
    unpacked, plan = counts.copy(), []
    while unpacked.any():
        remaining, pattern, free_space = unpacked.copy(), Counter(), len(counts) - 1
        while (fitting_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= pattern[length] * length
        shortest = min(pattern)
        pair = (
            _find_best_fit_pair(remaining, free_space + shortest, min_swap_length)
            if pattern.total() > 1
            else ()
        )
        if sum(pair) > shortest:
            pattern = pattern - Counter([shortest]) + Counter(pair)
        repeats = min(int(unpacked[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            unpacked[length] -= n * repeats
        plan.append((pattern, repeats))
    return plan


def _find_best_fit_pair(
    remaining: np.ndarray, free_space: int, min_length: int
) -> tuple[int, ...]:
    """Return the two remaining lengths that best fill `free_space`, or the most even pair on ties."""
    lengths = np.flatnonzero(remaining[min_length:free_space]) + min_length
    lower = np.arange(lengths.searchsorted(free_space // 2, "right"))
    upper = lengths.searchsorted(free_space - lengths[lower], "right") - 1
    is_available = (upper > lower) | (remaining[lengths[lower]] > 1)
    pairs = np.stack([lengths[lower], lengths[upper]], axis=1)[is_available][::-1]
    return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()


def _build_placements(plan: list[tuple[Counter, int]]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to sequence ids and offsets."""
    rows, next_rank, first_id = [], Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, next_rank[length], n * repeats, n, first_id, offset))
            next_rank[length] += n * repeats
            offset += n * length
        first_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), _PLACEMENT_COLUMNS)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a `row` struct, with its zero-based `rank` among pieces of its `length`.

    Lengths can be heavily skewed, so ranks are computed within ranges of the row hash and then
    offset by the sizes of the preceding ranges.
    """
    range_bits = task_count(pieces.sparkSession).bit_length()
    hashed = pieces.select(
        col("length").cast("long"),
        xxhash64("*").alias("hash"),
        struct("*").alias("row"),
    ).withColumn("range", shiftright("hash", 64 - range_bits))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("range"))
    range_sizes = hashed.groupBy("length", "range").count()
    range_offsets = range_sizes.select(
        "length", "range", (running_total - col("count")).alias("earlier")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "range").orderBy("hash")
    )
    return hashed.join(range_offsets.hint("merge"), ["length", "range"]).select(
        "length", "row", (col("earlier") + local_rank - 1).alias("rank")
    )


def _chunk_batches(
    encoding: Encoding,
    capacity: int,
    as_checksum: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_text_batches(batches):
        encoder = encoder or Encoder(encoding)
        ids, bounds = encoder.encode(batch["text"])
        n_pieces = -(-np.diff(bounds) // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = np.arange(len(doc_index)) - lengths_to_bounds(n_pieces)[doc_index]
        ends = (
            bounds[doc_index + 1] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        )
        piece_bounds = np.concatenate([[0], ends])
        contents = [
            ids_value(token_ids, as_checksum) for token_ids in np.split(ids, ends[:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_bounds[:-1] - bounds[doc_index],
                "length": np.diff(piece_bounds),
                ids_field(as_checksum).name: contents,
            }
        )
