"""Task-side Arrow batch utilities: size-bounded slicing, raw byte access and grouping by key."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 20x the size of the input text, so process it in small slices.
SLICE_BYTES = 2 << 20


def iter_with_memory_cleanup[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield a task's input batches, releasing unused worker memory before and after.

    Workers are reused across tasks, and each allocator would retain its own peak allocation. Arrow
    is therefore switched to NumPy's allocator, which is asked to release free pages where possible.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    yield from batches
    pa.default_memory_pool().release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the n + 1 bounds of the n runs of consecutive equal values in a non-empty array."""
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def _run_ranges(values: np.ndarray) -> Iterable[tuple[int, int]]:
    return pairwise(run_bounds(values).tolist()) if len(values) else ()


def text_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Return row ranges of at most `SLICE_BYTES` each, not counting a range's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return _run_ranges((np.cumsum(sizes) - sizes) // SLICE_BYTES)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by the byte size of their `text` column."""
    for batch in iter_with_memory_cleanup(batches):
        for start, end in text_ranges(batch["text"]):
            yield batch[start:end]


def coalesce_batches(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to at least `min_bytes` each. The last may be smaller, but never empty."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def to_byte_strings(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 `bytes`, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 bounds, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `data` at `bounds` into a zero-copy Arrow binary array."""
    offsets = np.asarray(bounds, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert the lengths of n consecutive segments to their n + 1 bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment, returning 0 for empty ones. `bounds` must cover all of `values`."""
    non_empty = bounds[1:] > bounds[:-1]
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = operation.reduceat(values, bounds[:-1][non_empty])
    return result


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a batch iterator per value of the integer column `key`. Rows must be sorted by it."""

    def iter_keyed_slices():
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in _run_ranges(keys):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)
