"""Bucket lines that share a MinHash band.

Most band keys belong to a single line, so they are never materialized and are shuffled packed by
shard rather than as individual rows. Only keys that turn out to be shared are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from wattloom.llm.batches import to_byte_strings, run_bounds
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.line_fingerprints import compute_band_keys
from wattloom.llm.minhash import Banding
from wattloom.llm.shards import (
    PACKED_SCHEMA,
    repartition_by_shard,
    pack,
    choose_shard_count,
    unpack,
)
from wattloom.sources.workspace import materialize

# Takes the lines to scan, a function over Arrow batches of their `line_id` and `words`, and that
# function's output schema.
WordScan = Callable[[DataFrame, Callable, str], DataFrame]

_SHARED_KEYS_SCHEMA = "key long, line_id long, least long"


def assign_band_buckets(
    lines: DataFrame, scan_words: WordScan, banding: Banding
) -> DataFrame:
    """Return (`bucket`, `line_id`) rows such that any two lines with a common band share a bucket.

    Similar lines share many bands, so bands with the same minimum line id are merged into one
    bucket to avoid comparing the same lines repeatedly.
    """
    n_keys = lines.count() * banding.n_bands
    shard_fn = partial(
        _shard_band_keys, banding, choose_shard_count(lines.sparkSession, n_keys)
    )
    sharded = repartition_by_shard(scan_words(lines, shard_fn, PACKED_SCHEMA), n_keys)
    shared_keys = materialize(
        sharded.mapInArrow(_find_shared_keys, _SHARED_KEYS_SCHEMA), "shared-bands"
    )
    partial_counts = shared_keys.filter("line_id < 0").groupBy("key", "least")
    hot_keys = materialize(
        partial_counts.agg((-F.sum("line_id")).alias("n")), "frequent-bands"
    )
    hot_key_lines = shared_keys.filter("least IS NULL").drop("least")
    lines_with_min_id = shared_keys.filter("key IS NULL").unionByName(
        skew_join_groups(hot_key_lines, hot_keys, ["key"], "n", "line_id").drop("n")
    )
    return lines_with_min_id.select(
        xxhash64("least").alias("bucket"), "line_id"
    ).distinct()


def _shard_band_keys(
    banding: Banding, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route band keys to their shards, at most twice per key and batch to avoid skew.

    For a hot key with more than two lines, only the minimum line id and the negated line count are
    sent. The lines themselves go to a negative shard id unique to the batch.
    """
    shard_min_keys = np.array(
        [2**64 * shard // n_shards - 2**63 for shard in range(n_shards)]
    )
    for batch in batches:
        keys = compute_band_keys(to_byte_strings(batch["words"]), banding).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        line_ids = batch["line_id"].to_numpy()[order // banding.n_bands]
        if len(hot_indices := _find_repeated_indices(keys, 3)):
            yield pack(
                -1 - line_ids[:1],
                [0, len(hot_indices)],
                keys[hot_indices],
                line_ids[hot_indices],
            )
            bounds = run_bounds(keys[hot_indices])
            starts = bounds[:-1]
            line_ids[hot_indices[starts]] = np.minimum.reduceat(
                line_ids[hot_indices], starts
            )
            line_ids[hot_indices[starts + 1]] = -np.diff(bounds)
            excess_indices = np.delete(hot_indices, np.r_[starts, starts + 1])
            keys = np.delete(keys, excess_indices)
            line_ids = np.delete(line_ids, excess_indices)
        bounds = np.r_[keys.searchsorted(shard_min_keys), len(keys)]
        yield pack(np.arange(n_shards), bounds, keys, line_ids)


def _find_shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each line that shares a key, with the key's minimum line id as `least`.

    Lines in negative shards keep their `key` instead, so they can be joined to the hot key counts.
    """
    for shard, keys, line_ids in unpack(batches):
        if shard < 0:
            min_line_ids = pa.nulls(len(keys), pa.int64())
        else:
            order = np.argsort(keys)
            shared_indices = order[_find_repeated_indices(keys[order], 2)]
            if not len(shared_indices):
                continue
            keys = keys[shared_indices]
            line_ids = line_ids[shared_indices]
            bounds = run_bounds(keys)
            # Compare as unsigned so that the negated counts are larger than any line id.
            min_line_ids = np.minimum.reduceat(line_ids.view(np.uint64), bounds[:-1])
            min_line_ids = min_line_ids.view(np.int64).repeat(np.diff(bounds))
            keys = pa.array(keys, mask=line_ids >= 0)
        yield pa.record_batch({"key": keys, "line_id": line_ids, "least": min_line_ids})


def _find_repeated_indices(sorted_values: np.ndarray, min_count: int) -> np.ndarray:
    """Return the indices of values occurring at least `min_count` times (`min_count` >= 2)."""
    starts = np.flatnonzero(
        sorted_values[min_count - 1 :] == sorted_values[: 1 - min_count]
    )
    is_repeated = np.zeros(len(sorted_values), bool)
    is_repeated[starts + np.arange(min_count)[:, None]] = True
    return np.flatnonzero(is_repeated)
