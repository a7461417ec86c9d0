"""Count WordPiece tokens in linear time without materializing them.

Based on Song et al., "Fast WordPiece Tokenization" (2021). Greedy longest-match tokenization
backtracks after every token, which is quadratic in word length. Here each vocabulary trie node
stores a failure link, where matching resumes when no edge matches the next character, and the
number of tokens emitted by following that link. Each word is scanned once, left to right.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import decoders

from wattloom.llm.batches import reduce_segments, slice_text_batches
from wattloom.llm.documents import select_id_and_text

CONTINUATION_PREFIX = "##"

# ASCII symbols count as punctuation, and each punctuation mark is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_MAX_CACHED_CHARS = 6_000_000
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per row, in one scan with no shuffle.

    Continuation tokens start with `##`, and matching is case-sensitive. A word that cannot be
    tokenized counts as one unknown token. Words and texts are never truncated. Null, empty and
    blank texts have zero counts. Null ids and duplicate rows are preserved, and empty input
    produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in ["doc_id", *_COUNT_COLUMNS])
    texts = select_id_and_text(documents, valid=True)
    return texts.mapInArrow(
        partial(_count_batch_tokens, WordPieceAutomaton(vocabulary)), schema
    )


def read_vocabulary(path: str) -> list[str]:
    """Read WordPiece tokens from a `vocab.txt` (one per line) or a `tokenizer.json`.

    A byte-level vocabulary is converted to WordPiece format: any token may start a word, and
    those without a leading space may also continue one. Tokens with partial characters are dropped.
    """
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    definition = json.loads(content)
    tokens = list(definition["model"]["vocab"])
    if definition["model"].get("type") == "WordPiece":
        return tokens
    if (definition.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{path} holds neither a word-piece nor a byte-level vocabulary"
        )
    decoder = decoders.ByteLevel()
    decoded = [text for token in tokens if "�" not in (text := decoder.decode([token]))]
    start_tokens = {text.removeprefix(" ") for text in decoded}
    pieces = [text for text in sorted(start_tokens) if _WORD.fullmatch(text)]
    return pieces + [
        CONTINUATION_PREFIX + text for text in decoded if _WORD.fullmatch(text)
    ]


class WordPieceAutomaton:
    """A vocabulary trie with failure links and the number of tokens each emits (failure pops)."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_NOWHERE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _INSIDE_WORD, 1
                else:
                    self._failure[node], pops = self._step(
                        self._failure[parent], character
                    )
                    self._pops[node] = self._pops[parent] + pops
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """Consume one character and return the next node and the number of tokens emitted."""
        pops = 0
        while node != _NOWHERE:
            if (child := self._edges[node].get(character)) is not None:
                return child, pops
            node, pops = self._failure[node], pops + self._pops[node]
        return _NOWHERE, pops

    def count(self, word: str) -> int | None:
        """Return a word's greedy longest-match token count, or None if it cannot be tokenized."""
        node, total = _WORD_START, 0
        for character in word:
            node, pops = self._step(node, character)
            total += pops
        while node not in (_INSIDE_WORD, _NOWHERE):
            node, total = self._failure[node], total + self._pops[node]
        return total if node == _INSIDE_WORD else None


class _ChunkCountCache(dict):
    """Cache of counts per whitespace-delimited chunk, computed on first access."""

    def __init__(self, automaton: WordPieceAutomaton):
        super().__init__()
        self._automaton, self._n_chars = automaton, 0

    def __missing__(self, chunk: str) -> tuple[int, int, int]:
        if self._n_chars > _MAX_CACHED_CHARS:
            self.clear()
            self._n_chars = 0
        n_pieces = [self._automaton.count(word) for word in _WORD.findall(chunk)]
        n_unknown = n_pieces.count(None)
        self[chunk] = counts = (
            len(n_pieces),
            sum(filter(None, n_pieces)) + n_unknown,
            n_unknown,
        )
        self._n_chars += len(chunk)
        return counts


def _count_batch_tokens(
    automaton: WordPieceAutomaton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _ChunkCountCache(automaton)
    for batch in slice_text_batches(batches):
        chunk_lists = pc.ascii_split_whitespace(batch["text"])
        chunks = chunk_lists.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([cache[chunk] for chunk in distinct], np.int64).reshape(
            -1, len(_COUNT_COLUMNS)
        )
        indices, bounds = chunks.indices.to_numpy(), chunk_lists.offsets.to_numpy()
        totals = [
            reduce_segments(np.add, column.take(indices), bounds) for column in counts.T
        ]
        yield pa.record_batch([batch["doc_id"], *totals], ["doc_id", *_COUNT_COLUMNS])
