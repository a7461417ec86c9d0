"""MinHash LSH bands (Broder, 1997): keys that sequences a few edits apart are likely to share.

An edit changes at most two of the n + 1 bigrams in a line of n words, including boundary bigrams.
This gives a lower bound on the Jaccard similarity of similar lines, regardless of edit position,
which determines how many bands they need to collide in at least one with a given probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wattloom.llm.batches import lengths_to_bounds

_MINIMA_PER_BAND = 3
# Below this similarity, edits can change most bigrams, so unigrams need fewer bands.
_BIGRAM_SIMILARITY_THRESHOLD = 0.75
# Chunk sizes small enough to stay in the CPU cache across successive passes.
_BLOCK_FEATURES = 1 << 16
_MIX_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    mixed = np.array(values, order="C")
    for start in range(0, mixed.size, _MIX_CHUNK_SIZE):
        chunk = mixed.reshape(-1)[start : start + _MIX_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= 0xBF58476D1CE4E5B9
        chunk ^= chunk >> 27
        chunk *= 0x94D049BB133111EB
        chunk ^= chunk >> 31
    return mixed


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of bands per line, and whether features are bigrams or unigrams."""

    n_bands: int
    of_pairs: bool

    @classmethod
    def reaching(cls, similarity: float, recall: float) -> "Banding":
        """Return the banding with the fewest bands that achieves `recall` at this edit similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity must be in (0, 1] and the recall in (0, 1)"
            )
        use_bigrams = similarity >= _BIGRAM_SIMILARITY_THRESHOLD
        changed_fraction = (1 + use_bigrams) * (1 - similarity)
        miss_prob = (
            1 - ((1 - changed_fraction) / (1 + changed_fraction)) ** _MINIMA_PER_BAND
        )
        return cls(
            math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, use_bigrams
        )

    def keys(self, hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Compute a row of int64 band keys per line from 32-bit word hashes stored as uint64."""
        features, bounds = self._features(hashes, n_words)
        seeds = np.arange(1, self.n_bands * _MINIMA_PER_BAND + 1, dtype=np.uint64)
        factors = (mix64(seeds) | 1).astype(np.uint32)
        keys = np.empty((len(n_words), self.n_bands), np.uint64)
        for lines, block in _iter_padded_blocks(features, bounds):
            minima = np.empty((len(factors), len(lines)), np.uint32)
            permuted = np.empty_like(block)
            for factor, minima_row in zip(factors, minima, strict=True):
                np.minimum.reduce(
                    np.multiply(block, factor, out=permuted), out=minima_row
                )
            block_keys = np.zeros((self.n_bands, len(lines)), np.uint64)
            for n in range(_MINIMA_PER_BAND):
                block_keys = mix64(
                    block_keys
                    + factors[n::_MINIMA_PER_BAND, None]
                    + minima[n::_MINIMA_PER_BAND]
                )
            keys[lines] = block_keys.T
        return keys.view(np.int64)

    def _features(
        self, hashes: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened features and their line bounds. Repeats get distinct hashes."""
        bounds = lengths_to_bounds(n_words)
        sizes = n_words + self.of_pairs
        if self.of_pairs:
            left = np.insert(hashes, bounds[:-1], 0)
            right = np.insert(hashes, bounds[1:], 0)
            hashes = mix64(left << 32 | right) >> 32
        return rehash_by_occurrence(hashes, sizes), lengths_to_bounds(sizes)


def rehash_by_occurrence(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rehash each 32-bit value with its occurrence index within its segment.

    Input values are stored as uint64. Order within a segment is not preserved.
    """
    ordered = np.sort(
        (np.arange(len(sizes), dtype=np.uint64) << 32).repeat(sizes) | hashes
    )
    duplicate_indices = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    run_starts = np.maximum.accumulate(
        (duplicate_indices - 1) * (np.diff(duplicate_indices, prepend=-1) > 1)
    )
    ordered <<= 32
    ordered[duplicate_indices] |= (duplicate_indices - run_starts).astype(np.uint64)
    return mix64(ordered).astype(np.uint32)


def _iter_padded_blocks(
    features: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar-length lines and a feature matrix with one column per line.

    Shorter lines are padded with their last feature, which does not affect any minimum.
    """
    sizes = np.diff(bounds)
    remaining = np.argsort(-sizes)
    while len(remaining):
        max_size = sizes[remaining[0]]
        lines, remaining = np.split(remaining, [max(1, _BLOCK_FEATURES // max_size)])
        block = features[
            bounds[lines] + np.minimum(np.arange(max_size)[:, None], sizes[lines] - 1)
        ]
        yield lines, np.asfortranarray(block) if max_size > len(lines) else block
