import io
import zlib
from collections import Counter
from copy import deepcopy
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    id_order,
    prose,
    read_stored_rows,
)
from wattloom.llm import queries, records, tokenizer
from wattloom.llm.tokenizer import Encoder, Encoding, resolve_tokenizer_path

ROWS = EDGE_CASE_ROWS + [(n, prose(n, n)) for n in range(60)]
FRAGMENTS = [*" \n\t\r.,!?'\x1c\x85\xa0   　éà漢😀7", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(encoding):
    return Encoder(encoding)


@pytest.fixture(scope="module")
def record_set(spark, encoding, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "a set"
    records.write_records(
        documents(spark, ROWS), str(output_dir), encoding, shard_bytes=2_000
    )
    return output_dir


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_chunked_encoding_preserves_token_ids(encoder, plain_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        plain_ids(text) for text in texts
    ]


@pytest.fixture
def encoded_chunks(monkeypatch):
    """Record every chunk passed to the tokenizer library."""
    chunks = []
    original_encode = Encoder._encode_chunks

    def encode_spy(self, new_chunks):
        chunks.extend(new_chunks.to_pylist())
        return original_encode(self, new_chunks)

    monkeypatch.setattr(Encoder, "_encode_chunks", encode_spy)
    return chunks


@pytest.mark.parametrize(
    "limit, room", [("_REMEMBERED_CHUNKS", 40), ("_REMEMBERED_BYTES", 1_500)]
)
def test_full_encoder_cache_evicts_rare_words_and_keeps_common_ones(
    encoding, plain_ids, encoded_chunks, monkeypatch, limit, room
):
    monkeypatch.setattr(tokenizer, limit, room)
    encoder = Encoder(encoding)
    for batch_id in [*range(30), 0]:
        text = "the common " + " ".join(f"rare{batch_id}x{n}" for n in range(5))
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)
    assert encoded_chunks.count(b" common") == 1
    assert encoded_chunks.count(b" rare0x0") == 2


def test_worker_reuses_encoder_cache_across_tasks(encoding, encoded_chunks, tmp_path):
    (tmp_path / "records").mkdir()
    for partition_id in range(2):
        batch = pa.record_batch(
            {"doc_id": [1], "text": ["one recurring word"], "part": [partition_id]}
        )
        list(
            records._write_shards(
                tmp_path.as_uri(), deepcopy(encoding), 2_000, iter([batch])
            )
        )
    first, second = (path.read_bytes() for path in tmp_path.glob("records/*.rec"))
    assert first == second
    assert encoded_chunks.count(b" recurring") == 1


def test_other_tokenizer_types_encode_without_chunking():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "It's  Two WORDS, no more."
    ids, _ = Encoder(Encoding.from_file(path, end_id=7)).encode(pa.array([text]))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False)
    assert ids.tolist() == [*expected.ids, 7]


def test_records_round_trip_in_doc_id_order(without_broadcast, record_set, plain_ids):
    rows = records.read_records(without_broadcast, str(record_set)).collect()
    stored = [(row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4"))) for row in rows]
    assert Counter(stored) == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=id_order
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    shards = sorted(record_set.glob("records/*"))
    scanned = [
        r
        for shard in shards
        for r in records.scan_shard(io.BytesIO(shard.read_bytes()))
    ]
    assert len(shards) > 5
    assert [(doc_id, tuple(ids)) for doc_id, ids in scanned] == stored


def test_seeded_shuffle_is_deterministic(spark, record_set):
    def read_offsets(seed):
        return (
            records.read_records(spark, str(record_set), seed)
            .toArrow()["start"]
            .to_pylist()
        )

    first = read_offsets(1)
    assert first == read_offsets(1) != read_offsets(2)
    assert sorted(first) == read_offsets(None)


def test_detects_corrupt_and_truncated_records():
    record = records.serialize_record(5, np.array([1, 70_000, 0], np.uint32))
    assert records.parse_record(record)[1].tolist() == [1, 70_000, 0]
    for offset in range(1, len(record)):
        # Deliberately corrupted for the test.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(records.CorruptRecordError):
                list(records.scan_shard(io.BytesIO(corrupted)))


def test_existing_record_set_is_not_overwritten(spark, record_set, encoding):
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, ROWS), str(record_set), encoding)


def test_empty_input(spark, encoding, tmp_path):
    records.write_records(documents(spark, []), str(tmp_path), encoding)
    assert not collect_multiset(records.read_records(spark, str(tmp_path)))


def test_query_reports_record_offsets_lengths_and_checksums(
    spark, small_data, plain_ids
):
    expected, start = Counter(), 0
    for doc_id, text in sorted(
        read_stored_rows(small_data, "documents", "doc_id", "text")
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_multiset(queries.token_records(spark, small_data)) == expected
