"""SimHash fingerprints (Charikar, 2002): each bit is the majority vote of the features' hashes."""

from itertools import repeat

import numpy as np
import xxhash

from wattloom.llm.batches import lengths_to_bounds

_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of uint64 hashes, as int64."""
    # Count eight bits at once, one per byte lane. Blocks of at most 255 hashes prevent overflow.
    block_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    counts = np.empty((8, len(block_bounds) - 1), np.uint64)
    lanes = np.empty_like(hashes)
    for bit in range(8):
        np.right_shift(hashes, bit, out=lanes)
        lanes &= _LOW_BIT_OF_EACH_BYTE
        np.add.reduceat(lanes, block_bounds[:-1], out=counts[bit])
    prefix_sums = np.zeros((8, 8, len(block_bounds)), np.int32)
    prefix_sums[:, :, 1:] = (
        counts.view(np.uint8).reshape(8, len(block_bounds) - 1, 8).transpose(2, 0, 1)
    )
    prefix_sums = prefix_sums.reshape(64, -1).cumsum(axis=1, dtype=np.int32)
    votes = np.diff(
        prefix_sums.take(block_bounds.searchsorted(bounds), axis=1)
    ).T.copy()
    majority = votes > np.diff(bounds)[:, None] // 2
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def shingle_fingerprints(texts: np.ndarray, shingle_words: int) -> np.ndarray:
    """Compute each UTF-8 text's SimHash from the XXH64 of its shingles, including duplicates.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text without words has fingerprint zero.
    """
    hashes = []
    for text in texts:
        words = text.lower().split()
        shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes.append(
            np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        )
    return majority_bits(
        np.concatenate(hashes),
        lengths_to_bounds([len(text_hashes) for text_hashes in hashes]),
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distance matrix for two small arrays of 64-bit fingerprints."""
    return np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
