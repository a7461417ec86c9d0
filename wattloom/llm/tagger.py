"""Conditional random field (CRF) token tagging: tokenization, features, training and spans."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import (
    lengths_to_bounds,
    concat_text_bytes,
    reduce_segments,
    split_bytes,
)
from wattloom.llm.crf import forward_backward, minimize

SPANS_TYPE = "array<struct<start:int,end:int>>"

# Features are slices of the lowercased word: the whole word and its prefixes.
FEATURE_SLICES = [(0, None), *((0, length) for length in range(3, 10))]

_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
# UTF-8 prefixes and byte lengths of non-ASCII word separators:
# Latin-1 symbols, general punctuation, and CJK punctuation.
_MULTIBYTE_SEPARATORS = [(b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)]


@dataclass(eq=False)
class TokenSequences:
    """Concatenated token sequences used as CRF input. Token t is `words[word_of[t]]`."""

    words: pa.Array
    word_of: np.ndarray
    follows: np.ndarray

    def features(self) -> list[pa.Array]:
        """Return one array per entry in `FEATURE_SLICES`, with a value for each distinct word."""
        return [
            pc.utf8_slice_codeunits(self.words, start, stop)
            for start, stop in FEATURE_SLICES
        ]


class Tokens(TokenSequences):
    """Word tokens and their offsets for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = concat_text_bytes(texts)
        in_word = _word_byte_mask(self._data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self._text_bounds] = False
        self._starts = np.flatnonzero(in_word > continues_word[:-1])
        self._ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        raw_tokens = split_bytes(
            self._data[in_word], lengths_to_bounds(self._ends - self._starts)
        )
        encoded = raw_tokens.dictionary_encode()

        self.words = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        self.word_of = encoded.indices.to_numpy()
        self.bounds = self._starts.searchsorted(self._text_bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.follows = np.diff(self.text_of, prepend=-1) == 0

    def per_text(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate token values by text, returning 0 for texts without tokens."""
        return reduce_segments(operation, values, self.bounds)

    def spans(self, tagged: np.ndarray) -> pa.Array:
        """Return each text's runs of tagged tokens as half-open code point ranges."""
        continues_span = np.append(tagged & self.follows & np.roll(tagged, 1), False)
        first = np.flatnonzero(tagged & ~continues_span[:-1])
        last = np.flatnonzero(tagged & ~continues_span[1:])
        text_idx = self.text_of[first]
        starts, ends = self._code_points(
            text_idx, self._starts[first], self._ends[last]
        )
        offsets = text_idx.searchsorted(np.arange(len(self.bounds))).astype(np.int32)
        ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.ListArray.from_arrays(offsets, ranges)

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap a span in their text."""
        starts, ends = self._code_points(self.text_of, self._starts, self._ends)
        tagged = np.zeros(len(starts), bool)
        for text_idx, ranges in enumerate(spans.to_pylist()):
            token_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
            for span in filter(
                lambda span: span and None not in span.values(), ranges or []
            ):
                first = ends[token_slice].searchsorted(span["start"], "right")
                tagged[token_slice][
                    first : starts[token_slice].searchsorted(span["end"])
                ] = True
        return tagged

    def _code_points(
        self, text_idx: np.ndarray, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        trailing = np.flatnonzero(self._data.view(np.int8) < -64)
        base = (
            self._text_bounds[text_idx]
            - trailing.searchsorted(self._text_bounds)[text_idx]
        )
        return [
            (pos - trailing.searchsorted(pos) - base).astype(np.int32)
            for pos in byte_offsets
        ]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    in_word = _IS_WORD_BYTE.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    for prefix, length in _MULTIBYTE_SEPARATORS:
        matches = lead_offsets
        for offset, byte in enumerate(prefix):
            matches = matches[data[matches + offset] == byte]
        in_word[matches[:, None] + np.arange(length)] = False
    return in_word


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. `weights` holds the transition weight, the bias, then the feature weights."""

    features: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(cls, tokens: Tokens, tagged: np.ndarray, penalty: float = 1.0) -> "Tagger":
        """Maximize the likelihood of the tags under an L2 penalty.

        A feature gets a weight only if some tagged token has it, which keeps the model small.
        """
        return cls.fit_slices([(tokens, tagged)], penalty)

    @classmethod
    def fit_slices(
        cls, slices: Iterable[tuple[Tokens, np.ndarray]], penalty: float = 1.0
    ) -> "Tagger":
        """Like `fit`, but hold intermediate arrays for only one slice of whole texts at a time."""
        sequences, tagged_counts, n_pairs = [], [], 0
        vocabs = [set() for _ in FEATURE_SLICES]
        for tokens, tagged in slices:
            sequences.append(
                TokenSequences(tokens.words, tokens.word_of, tokens.follows)
            )
            tagged_counts.append(
                np.bincount(tokens.word_of[tagged], minlength=len(tokens.words))
            )
            n_pairs += (tagged & tokens.follows & np.roll(tagged, 1)).sum()
            for vocab, values in zip(vocabs, tokens.features(), strict=True):
                vocab.update(values.filter(tagged_counts[-1] > 0).to_pylist())
        features = [sorted(vocab) for vocab in vocabs]
        designs = [_DesignMatrix(seq, features) for seq in sequences]
        observed, prior = np.zeros((2, 2 + sum(map(len, features))))
        for design, word_counts in zip(designs, tagged_counts, strict=True):
            observed += design.totals(word_counts, 0)
        observed[0] = n_pairs
        prior[1] = np.log(
            (observed[1] + 1) / (sum(len(seq.word_of) for seq in sequences) + 2)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            delta = weights - prior
            loss = penalty * delta @ delta / 2 - weights @ observed
            gradient = penalty * delta - observed
            for seq, design in zip(sequences, designs, strict=True):
                posterior = forward_backward(
                    design.evidence(weights), weights[0], seq.follows
                )
                expected_counts = np.bincount(
                    seq.word_of, posterior.tagged, len(seq.words)
                )
                loss += posterior.log_partition
                gradient += design.totals(expected_counts, posterior.pairs)
            return loss, gradient

        return cls(features, minimize(objective, prior, observed + penalty))

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is tagged, given its whole text."""
        emission_scores = _DesignMatrix(tokens, self.features).evidence(self.weights)
        return forward_backward(emission_scores, self.weights[0], tokens.follows).tagged


class _DesignMatrix:
    """Sparse binary matrix mapping distinct words to the weights that apply to them."""

    def __init__(self, tokens: TokenSequences, features: list[list[str]]):
        self._tokens, self._n_weights = tokens, 2
        rows = [np.arange(len(tokens.words))]
        cols = [np.ones(len(tokens.words), np.int64)]
        for values, vocab in zip(tokens.features(), features, strict=True):
            vocab_idx = (
                pc.index_in(values, pa.array(vocab, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            rows.append(np.flatnonzero(vocab_idx >= 0))
            cols.append(vocab_idx[rows[-1]] + self._n_weights)
            self._n_weights += len(vocab)
        self._words = np.concatenate(rows)
        self._weights = np.concatenate(cols)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        word_scores = np.bincount(
            self._words, weights[self._weights], len(self._tokens.words)
        )
        return word_scores.take(self._tokens.word_of)

    def totals(self, word_counts: np.ndarray, n_pairs: float) -> np.ndarray:
        totals = np.bincount(
            self._weights, word_counts[self._words], self._n_weights
        ).astype(float)
        totals[0] = n_pairs
        return totals
