"""Encode whole documents as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import string
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wattloom.llm.batches import (
    lengths_to_bounds,
    to_byte_strings,
    concat_text_bytes,
    split_bytes,
)

# `token_ids` columns store packed arrays of this dtype.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_CHUNKS = 450_000
_REMEMBERED_BYTES = 16 << 20
# Overhead per cache entry: two offsets and a hit count.
_ENTRY_BYTES = 20
_CHUNKS_PER_STRING = 256
_KNOWN = pa.schema(
    {"chunk": pa.large_binary(), "ids": pa.large_binary(), "uses": pa.int32()}
)

_IS_BLANK = np.isin(np.arange(256), list(b" \n"))
# Punctuation, excluding characters that follow a letter in special tokens such as <|endoftext|>.
_IS_STOP = np.isin(
    np.arange(256), list(string.punctuation.encode().translate(None, b"|>]_"))
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def ids_field(as_checksum: bool) -> pa.Field:
    """Return the `token_ids` field, or the `ids_crc32` field used instead in audits and plans."""
    return (
        pa.field("ids_crc32", pa.int64())
        if as_checksum
        else pa.field("token_ids", pa.binary())
    )


def ids_value(ids: np.ndarray, as_checksum: bool) -> bytes | int:
    """Return the ids as packed bytes or a checksum, which saves four bytes per token in the JVM."""
    return zlib.crc32(ids) if as_checksum else ids.tobytes()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition, serialized with the job, and its end-of-document token id.

    `token_bytes` holds each token's byte length, or is None if splitting at word ends is unsafe.
    """

    definition: str
    end_id: int
    token_bytes: np.ndarray | None = field(compare=False)

    @classmethod
    def from_file(cls, path: str, end_id: int = 0) -> "Encoding":
        """Read a `tokenizer.json`. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        parsed = json.loads(definition)
        token_bytes = _token_bytes(parsed) if _splits_at_word_ends(parsed) else None
        return cls(definition, end_id, token_bytes)


class Encoder:
    """Encodes texts inside a task, without special tokens, truncation or padding.

    A byte-level tokenizer never merges across the end of a word, so texts are split there and
    each distinct chunk is encoded once. Other tokenizers receive whole texts. In both cases the
    ids match the `tokenizers` output for the whole text.
    """

    def __init__(self, encoding: Encoding):
        # Disable tokenizer parallelism: each task gets one core, and other tasks use the rest.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = encoding.end_id
        self._token_bytes = encoding.token_bytes
        self._known = pa.RecordBatch.from_pylist([], _KNOWN)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids, with the end id after each text, and the n + 1 text offsets."""
        data, text_bounds = concat_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._token_bytes is not None:
            is_boundary[_find_word_ends(data)] = True
        split_offsets = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, split_offsets).dictionary_encode()
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices)
        id_bytes, chunk_bounds = concat_text_bytes(encoded)
        bounds = (
            chunk_bounds[split_offsets.searchsorted(text_bounds)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(ID_TYPE), bounds[1:], self._end_id)
        return ids, bounds + np.arange(len(bounds))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks, encoding only the cache misses."""
        cache = self._known
        chunk_idx = (
            pc.index_in(cache["chunk"], value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_idx >= 0)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[chunk_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cache) + np.arange(len(misses))

        new_chunks = chunks.take(misses)
        all_chunks = pa.concat_arrays([cache["chunk"], new_chunks])
        ids = pa.concat_arrays([cache["ids"], self._encode_chunks(new_chunks)])
        hit_counts = np.pad(cache["uses"].to_numpy(), (0, len(new_chunks)))
        hit_counts[hits] += 1
        self._known = _trim_cache(
            pa.record_batch([all_chunks, ids, hit_counts], schema=_KNOWN)
        )
        return ids.take(cache_idx)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating them at word ends to reduce per-string overhead."""
        data, bounds = concat_text_bytes(chunks)
        string_bounds = bounds
        if self._token_bytes is not None:
            can_merge = np.isin(bounds, _find_word_ends(data))
            can_merge[::_CHUNKS_PER_STRING] = False
            string_bounds = bounds[~can_merge]
        strings = [
            text.decode() for text in to_byte_strings(split_bytes(data, string_bounds))
        ]
        encoded = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(result.ids for result in encoded), ID_TYPE
        )
        if self._token_bytes is None:
            return split_bytes(
                ids, lengths_to_bounds([len(result) for result in encoded])
            )
        return split_bytes(
            ids, lengths_to_bounds(self._token_bytes[ids]).searchsorted(bounds)
        )


@lru_cache(maxsize=1)
def worker_encoder(encoding: Encoding) -> Encoder:
    """Return a per-worker encoder so that later tasks reuse its chunk cache."""
    return Encoder(encoding)


def _trim_cache(cache: pa.RecordBatch) -> pa.RecordBatch:
    """If the cache exceeds a limit, evict the least frequently used chunks to half capacity."""
    if len(cache) <= _REMEMBERED_CHUNKS and cache.nbytes <= _REMEMBERED_BYTES:
        return cache
    hit_counts = cache["uses"].to_numpy()
    sizes = sum(pc.binary_length(cache[name]).to_numpy() for name in ("chunk", "ids"))
    top_idx = np.argsort(hit_counts, kind="stable")[::-1][: _REMEMBERED_CHUNKS // 2]
    keep_idx = np.sort(
        top_idx[np.cumsum(sizes[top_idx] + _ENTRY_BYTES) <= _REMEMBERED_BYTES // 2]
    )
    # Decay the hit counts so that stale entries are eventually evicted.
    return cache.set_column(2, "uses", pa.array(hit_counts // 2)).take(keep_idx)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word ends.

    A word ends at a space or newline after a visible character, or at punctuation after a letter.
    """
    delimiter_mask = data[2:].tobytes().translate((_IS_BLANK | _IS_STOP).tobytes())
    offsets = np.flatnonzero(np.frombuffer(delimiter_mask, bool)) + 2
    prev = data[offsets - 1]
    is_visible = (prev > 0x20) & (
        (prev < 0x80) | ~_IS_IN_WIDE_SPACE.take(data[offsets - 2])
    )
    return offsets[_IS_LETTER.take(prev) | (is_visible & _IS_BLANK.take(data[offsets]))]


def _splits_at_word_ends(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(map(_may_span_chunk_boundary, definition.get("added_tokens", [])))
    )


def _may_span_chunk_boundary(token: dict) -> bool:
    content = np.frombuffer(b"  " + token["content"].encode(), np.uint8)
    needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        needs_context
        or _IS_BLANK[content[2:]].any()
        or len(_find_word_ends(content)) > 0
    )


def _token_bytes(definition: dict) -> np.ndarray:
    """Return byte lengths by token id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    lengths |= {
        t["id"]: len(t["content"].encode()) for t in definition.get("added_tokens", [])
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )
