"""Levenshtein distance between two sequences of words."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import compress, count
from operator import eq, ne

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# With fewer pairs or longer sequences, comparing one pair at a time is faster than vectorizing.
_MIN_VECTORIZED_PAIRS = 16
_LONG_SEQUENCE_WORDS = 1024


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the minimum number of insertions, deletions and substitutions from `left` to `right`.

    Strips the common prefix and suffix, then runs Myers's bit-parallel algorithm (1999). Each
    column of the distance matrix is encoded as two bitmasks: its positive and negative vertical
    deltas.
    """
    for _ in ("from the front", "from the back"):
        prefix_len = next(
            compress(count(), map(ne, left, right)), min(len(left), len(right))
        )
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]

    word_masks = defaultdict(int)
    for row, word in enumerate(left):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in right:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def are_similar(
    left: Sequence[Hashable], right: Sequence[Hashable], threshold: float
) -> bool:
    """Return whether the edit similarity, 1 - distance / max length, is at least `threshold`.

    Two bounds decide most pairs without the exact distance: the cost of any alignment is an upper
    bound, and the number of words missing from the shorter sequence is a lower bound.
    """
    shorter, longer = sorted([left, right], key=len)
    max_len = len(longer)
    if not max_len or sum(map(eq, left, right)) / max_len >= threshold:
        return True
    if (
        min(len(shorter), max_len - len(set(longer).difference(shorter))) / max_len
        < threshold
    ):
        return False
    if (max_len - _count_greedy_edits(left, right)) / max_len >= threshold:
        return True
    return (max_len - edit_distance(left, right)) / max_len >= threshold


def are_similar_batch(
    word_ids: np.ndarray, bounds: np.ndarray, pairs: np.ndarray, threshold: float
) -> np.ndarray:
    """Evaluate `are_similar` for each column of `pairs`, which holds two sequence indices.

    The sequences are the slices of `word_ids` between consecutive `bounds`, and must be non-empty.
    """
    lengths = np.diff(bounds)
    pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
    starts, sizes = bounds[pairs], lengths[pairs]
    is_similar = np.zeros(pairs.shape[1], bool)
    length_buckets = np.ceil(np.log2(sizes[1]))
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        if len(indices) < _MIN_VECTORIZED_PAIRS or 2**bucket > _LONG_SEQUENCE_WORDS:
            for pair in indices:
                left, right = (
                    word_ids[bounds[n] : bounds[n + 1]].tolist() for n in pairs[:, pair]
                )
                is_similar[pair] = are_similar(left, right, threshold)
        else:
            indices = indices[np.argsort(-sizes[:, indices].sum(axis=0))]
            max_lengths = sizes[1, indices]
            max_edits = int(max_lengths.max() * (1 - threshold)) + 1
            distances = _banded_edit_distance(
                word_ids, starts[:, indices], sizes[:, indices], max_edits
            )
            is_similar[indices] = (max_lengths - distances) / max_lengths >= threshold
    return is_similar


def _banded_edit_distance(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return each pair's edit distance if at most `max_edits`, otherwise a value above that limit.

    Alignments within the limit stay in a diagonal band of the distance matrix (Ukkonen, 1985). The
    bands are computed one antidiagonal per step, vectorized across pairs. Each pair must list its
    shorter sequence first, and pairs must be sorted by descending total length so that finished
    ones can be sliced off the end.
    """
    min_diagonal = -(max_edits // 2)
    half_width = (max_edits + max_edits // 2) // 2 + 1
    total_lengths = sizes.sum(axis=0)
    padding = 2 * half_width
    window_size = sizes.max() + 2 * padding
    windows = sliding_window_view(np.pad(word_ids, (padding, window_size)), window_size)
    left, right = (windows[offsets].T.copy() for offsets in starts)
    diagonals = np.arange(
        min_diagonal - 1, min_diagonal + 2 * half_width + 1, dtype=np.int16
    )
    band = np.abs(diagonals)[:, None].repeat(len(total_lengths), axis=1)
    active_counts = (-total_lengths).searchsorted(
        -np.arange(1, total_lengths[0] + 1), "right"
    )
    for step, n_active in enumerate(active_counts.tolist(), 1):
        row, parity = divmod(step - min_diagonal, 2)
        i, j = padding + row, padding + step - row - 1
        cells = band[parity + 1 : -1 : 2, :n_active]
        cells += (
            left[i - half_width : i, :n_active][::-1]
            != right[j : j + half_width, :n_active]
        )
        indel_costs = band[parity::2, :n_active] + 1
        np.minimum(cells, indel_costs[:-1], out=cells)
        np.minimum(cells, indel_costs[1:], out=cells)
    length_diffs = sizes[1] - sizes[0]
    distances = band[
        np.minimum(length_diffs, max_edits) - min_diagonal + 1,
        np.arange(len(total_lengths)),
    ]
    return np.maximum(distances, length_diffs)


def _count_greedy_edits(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Count the edits in a greedy alignment that skips a word only if the next two then match."""
    i = j = n_edits = 0
    n_left, n_right = len(left), len(right)
    while i < n_left and j < n_right:
        if left[i] != right[j]:
            n_edits += 1
            if left[i + 1 : i + 3] == right[j : j + 2]:
                j -= 1
            elif left[i : i + 2] == right[j + 1 : j + 3]:
                i -= 1
        i, j = i + 1, j + 1
    return n_edits + n_left - i + n_right - j
