"""Shuffle (key, id) pairs packed into binary columns by shard, instead of one row per pair."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.batches import (
    iter_with_memory_cleanup,
    concat_text_bytes,
    group_sorted_batches,
    split_bytes,
)
from wattloom.llm.groups import compute_num_partitions
from wattloom.operators.skew import task_count

PACKED_SCHEMA = "shard long, keys binary, ids binary"
_KEYS_PER_SHARD = 500_000
_KEYS_PER_TASK = 3_000_000
_SHARDS_PER_TASK = 4


def choose_shard_count(spark: SparkSession, n_keys: int) -> int:
    """Return a shard count that keeps shards small and balances the load across tasks."""
    return max(
        compute_num_partitions(spark, n_keys, _KEYS_PER_SHARD),
        _SHARDS_PER_TASK * task_count(spark),
    )


def pack(shards, bounds, keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Split int64 (key, id) pairs at `bounds` into one `PACKED_SCHEMA` row per non-empty shard."""
    columns = {"keys": split_bytes(keys, bounds), "ids": split_bytes(ids, bounds)}
    binary_columns = {
        name: column.cast(pa.binary()) for name, column in columns.items()
    }
    return pa.record_batch({"shard": shards, **binary_columns}).filter(
        np.diff(bounds) > 0
    )


def repartition_by_shard(packed: DataFrame, n_keys: int) -> DataFrame:
    """Repartition and sort by shard so that each shard's rows are contiguous."""
    n_partitions = compute_num_partitions(packed.sparkSession, n_keys, _KEYS_PER_TASK)
    return packed.repartition(n_partitions, "shard").sortWithinPartitions("shard")


def unpack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(shard, keys, ids)` for each shard in a partition from `repartition_by_shard`."""
    for shard_batches in group_sorted_batches(
        iter_with_memory_cleanup(batches), "shard"
    ):
        rows = pa.concat_batches(list(shard_batches))
        keys, ids = (
            concat_text_bytes(rows[name])[0].view(np.int64) for name in ("keys", "ids")
        )
        yield rows["shard"][0].as_py(), keys, ids
