import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    id_order,
    prose,
    run_sql,
)
from wattloom.llm import exact_dedup, golomb, queries, queries_sql
from wattloom.llm.exact_dedup import find_exact_duplicates

UNIQUE_ROWS = [(100 + n, prose(n, 5)) for n in range(300)]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, len(text or "")))
    expected = Counter()
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (-member[1], id_order(member[0])))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1))
def test_golomb_codes_round_trip(values):
    values.sort()
    assert golomb.decode(golomb.encode(np.array(values, np.uint64))).tolist() == values


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(
        np.random.default_rng(0).integers(0, 2**30, 2**14, dtype=np.uint64)
    )
    assert 8 * len(golomb.encode(values)) / len(values) < 16 + 2.1


@pytest.mark.parametrize("spare_bits", [10, -6])
def test_groups_are_exact_despite_fingerprint_collisions(without_broadcast, spare_bits):
    whitespace_rows = [
        (5, "a b"),
        (4, "ab"),
        (7, "a\tb"),
        (6, "a b"),
        (8, "😀 é"),
        (9, "😀\v\fé"),
    ]
    rows = (
        EDGE_CASE_ROWS
        + UNIQUE_ROWS
        + whitespace_rows
        + [(1000 + n, "one of many") for n in range(200)]
    )
    result = find_exact_duplicates(documents(without_broadcast, rows), spare_bits)
    assert collect_multiset(result) == brute_force(rows)


def test_shuffles_text_only_for_duplicate_candidates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_verify", lambda df: df)
    unverified_df = find_exact_duplicates(
        documents(spark, [*UNIQUE_ROWS, (1, "twin"), (2, "tw in")]), 20
    )
    assert set(
        collect_multiset(unverified_df.filter("body IS NOT NULL"), "doc_id")
    ) == {(1,), (2,)}


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(find_exact_duplicates(documents(spark, [])))


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.exact_duplicates(spark, medium_data).toArrow()
    assert_same_rows(result, run_sql(queries_sql.EXACT_DUPLICATES, medium_data))
