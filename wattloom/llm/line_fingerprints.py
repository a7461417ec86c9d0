"""Vectorized line digests, SimHashes and band keys that avoid creating a Python object per word."""

import string
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import xxhash

from wattloom.llm.batches import lengths_to_bounds
from wattloom.llm.minhash import Banding, mix64
from wattloom.llm.simhash import majority_bits

_SEPARATORS = string.punctuation.encode() + bytes(range(32)).replace(b"\n", b"")
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_ASCII_NORMALISED = _TO_SPACE.lower()
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 16
_NUMBER_PLACEHOLDER_HASH = 1


def normalise(text: bytes) -> bytes:
    """Case-fold text and replace ASCII punctuation and non-newline control characters with spaces."""
    if text.isascii():
        return text.translate(_ASCII_NORMALISED)
    return text.decode(errors="replace").casefold().encode().translate(_TO_SPACE)


def fingerprint_lines(
    texts: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the source text index and fingerprint columns for each line that contains words.

    `digest` and `n_bytes` are computed from the line's words joined by spaces, and `simhash` from
    its set of words. For the SimHash, words starting with a digit map to a single placeholder if
    they are so few that changing all of them would still satisfy `min_similarity`. Notices that
    differ in a date or counter therefore always collide, while rows of numeric data keep distinct
    fingerprints.
    """
    normalised = [normalise(text) for text in texts]
    data, in_word, starts, ends, line_breaks = _find_words(normalised)
    n_words = np.diff(starts.searchsorted(line_breaks))
    line_indices = np.flatnonzero(n_words)

    first_lines = line_breaks.searchsorted(
        lengths_to_bounds([len(text) + 1 for text in normalised])
    )
    text_indices = first_lines.searchsorted(line_indices, "right") - 1
    joined_words = data[1:][in_word[1:] | in_word[:-1]].tobytes()
    line_bounds = lengths_to_bounds(ends - starts + 1)[
        lengths_to_bounds(n_words[line_indices])
    ]
    hashes = _hash_words(data, starts, ends)
    hashes[
        _find_maskable_numbers(data[starts], n_words[line_indices], min_similarity)
    ] = _NUMBER_PLACEHOLDER_HASH
    digests = [
        xxhash.xxh3_64_intdigest(joined_words[start : end - 1])
        for start, end in pairwise(line_bounds.tolist())
    ]
    return text_indices, {
        "line_no": line_indices - first_lines[text_indices],
        "n_bytes": np.diff(line_bounds) - 1,
        "digest": np.array(digests, np.uint64).view(np.int64),
        "simhash": _compute_word_set_simhashes(hashes, n_words[line_indices]),
    }


def compute_band_keys(lines: np.ndarray, banding: Banding) -> np.ndarray:
    """Return a row of MinHash band keys per line. Each line must be normalised and contain words."""
    data, _, starts, ends, line_breaks = _find_words(lines)
    return banding.keys(
        _hash_words(data, starts, ends), np.diff(starts.searchsorted(line_breaks))
    )


def _find_words(normalised: Iterable[bytes]) -> tuple[np.ndarray, ...]:
    """Return the joined bytes, an in-word mask, word start and end offsets, and newline offsets."""
    data = np.frombuffer(
        b"\n".join([b"", *normalised, b" " * _SHORT_WORD_BYTES]), np.uint8
    )
    in_word = data > ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    return data, in_word, starts, ends, np.flatnonzero(data == ord("\n"))


def _find_maskable_numbers(
    first_bytes: np.ndarray, n_words: np.ndarray, min_fraction: float
) -> np.ndarray:
    """Return the indices of numbers in lines where at least `min_fraction` of words are non-numeric."""
    number_indices = np.flatnonzero(first_bytes <= ord("9"))
    n_numbers = np.diff(number_indices.searchsorted(lengths_to_bounds(n_words)))
    return number_indices[
        ((n_words - n_numbers) / n_words >= min_fraction).repeat(n_numbers)
    ]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each word. Short words are read as two 8-byte integers."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip")
    tail_indices = np.flatnonzero(lengths > 8)
    tail = uint64_view[starts[tail_indices] + 8] & _LOW_BYTES.take(
        lengths[tail_indices] - 8, mode="clip"
    )
    head[tail_indices] ^= mix64(tail)
    hashes = mix64(head)
    for word_index in tail_indices[lengths[tail_indices] > _SHORT_WORD_BYTES]:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes >> 32


def _compute_word_set_simhashes(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    line_prefixes = np.arange(len(n_words) + 1, dtype=np.uint64) << 32
    pairs = np.sort(line_prefixes[:-1].repeat(n_words) | hashes)
    distinct_pairs = np.delete(pairs, np.flatnonzero(pairs[1:] == pairs[:-1]))
    return majority_bits(
        mix64(distinct_pairs & 0xFFFFFFFF), distinct_pairs.searchsorted(line_prefixes)
    )
