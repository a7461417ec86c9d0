import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    brute_force_components,
    id_order,
    bitwise_majority,
    prose,
)
from wattloom.llm import vantage
from wattloom.llm.components import build_spanning_forest
from wattloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates

BASE_TEXT = prose(1, 400)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{BASE_TEXT} {prose(n, n)}") for n in range(1, 25)),
    (30, BASE_TEXT.upper().replace(" ", "\n ")),
    (31, "Two words"),
    (32, "two\tWORDS"),
    (33, "É"),
    (34, "é"),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    return bitwise_majority(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
            for i in shingle_starts
        ]
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    components = brute_force_components(
        [fp for _, fp in fingerprints], lambda a, b: (a ^ b).bit_count() <= 4
    )
    rows = Counter()
    for doc_id, fp in fingerprints:
        min_id = min(
            (
                i
                for i, other_fp in fingerprints
                if components[other_fp] == components[fp]
            ),
            key=id_order,
        )
        rows[doc_id, f"{fp:016x}", min_id] += 1
    canonical_ids = {components[int(fp, 16)]: min_id for _, fp, min_id in rows}
    return rows, Counter((min_id,) for min_id in canonical_ids.values())


def test_duplicate_groups_match_brute_force(without_broadcast, expected):
    assert len({fp for _, fp, min_id in expected[0] if min_id == 1}) > 3
    assert (
        collect_multiset(find_near_duplicates(documents(without_broadcast, ROWS)))
        == expected[0]
    )


def test_keeps_exactly_one_row_per_group(spark, expected):
    input_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_multiset(deduped_df, "doc_id") == expected[1]


def test_empty_input(spark):
    assert not collect_multiset(find_near_duplicates(documents(spark, [])))


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_finds_all_pairs_across_shard_boundaries(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(1_500)]
    values += [flip_bits(value, rng.randint(3, 5)) for value in values]
    values += [flip_bits(values[0], rng.randint(1, 4)) for _ in range(1_000)]
    points = np.unique(np.array(values, np.uint64))
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    points = points.view(np.int64)

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))
    links = vantage.find_near_duplicate_links(
        fingerprints_df, max_distance, shard_size=250
    ).toArrow()
    actual = build_spanning_forest(
        [(links["node"].to_numpy(), links["parent"].to_numpy())]
    )
    reference = build_spanning_forest([(points[left], points[right])])
    assert [b.to_pydict() for b in actual if len(b)] == [
        b.to_pydict() for b in reference if len(b)
    ]


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, dtype=np.uint64)
    tree = vantage.build_tree(
        points, vantage.build_segment_metrics(4)[:1], 64, lambda leaf: leaf
    )
    n_comparisons = sum(
        len(leaf) * len(indices)
        for leaf, indices in vantage.traverse_tree(tree, points)
    )
    assert n_comparisons < 0.05 * len(points) ** 2
