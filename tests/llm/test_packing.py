import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattloom.llm import packing, queries


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset
            == sum(prev.length for prev in sequence)
            <= capacity - piece.length
        )
        sequence.append(piece)
    return sequences


def test_best_two_fit_saves_a_sequence_by_swapping_one_piece_for_two():
    counts = np.bincount([5, 4, 4, 3, 2, 2], minlength=11)
    assert packing.best_two_fit(counts, 2) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, repeats in packing.plan_sequences(np.array([0, *histogram])):
        assert repeats > 0
        assert sum(length * n for length, n in pattern.items()) <= len(histogram)
        assigned_counts += {length: n * repeats for length, n in pattern.items()}
    assert assigned_counts == Counter(dict(enumerate(histogram, 1)))


def test_packing_preserves_all_tokens(without_broadcast, encoding, plain_ids):
    rows = (
        EDGE_CASE_ROWS
        + [(n, prose(n, n)) for n in range(50)]
        + [(60, " a" * 63), (61, " a" * 127)]
    )
    pieces_df = packing.chunk_documents(
        documents(without_broadcast, rows), encoding, 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(plain_ids(text), "<u4")
        for piece, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end].tobytes()
            ] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, p.token_ids) for p in pieces) == expected
    )
    expected_sequences = {
        (sequence_id, b"".join(piece.token_ids for piece in sequence))
        for sequence_id, sequence in validate_and_group_sequences(pieces, 64).items()
    }
    assert (
        set(
            collect_multiset(
                packing.assemble_sequences(packed_df), "sequence_id", "token_ids"
            )
        )
        == expected_sequences
    )


def test_packing_does_not_depend_on_partitions_or_extra_columns(spark):
    results = []
    for n_partitions in (1, 37):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        base_df = with_conflicting_columns(session.range(0, 500, 1, n_partitions))
        pieces_df = base_df.withColumn("length", base_df.id % 7 + 1)
        results.append(
            collect_multiset(
                packing.pack_pieces(pieces_df, 16), "id", "row", "sequence_id", "offset"
            )
        )
    assert results[0] == results[1]


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(spark.sql("SELECT explode(array(1, 9, NULL)) AS length"), 8)


def test_empty_input(spark):
    assert not collect_multiset(queries.build_packing_report(documents(spark, [])))


def test_query_uses_near_minimal_sequence_count(spark, medium_data, plain_ids):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    assert (
        len(validate_and_group_sequences(pieces, 2048))
        <= 1.005 * sum(p.length for p in pieces) / 2048 + 1
    )
    texts = read_stored_rows(medium_data, "documents", "doc_id", "text")
    ids = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts}
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
