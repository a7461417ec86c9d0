import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    brute_force_components,
    id_order,
    bitwise_majority,
    prose,
)
from wattloom.llm import line_links
from wattloom.llm.batches import lengths_to_bounds
from wattloom.llm.edit_distance import are_similar, edit_distance, are_similar_batch
from wattloom.llm.line_dedup import dedup_lines, remove_duplicate_lines
from wattloom.llm.line_fingerprints import compute_band_keys, fingerprint_lines
from wattloom.llm.line_links import SimilarityConfig, block_masks, find_close_pairs
from wattloom.llm.minhash import Banding
from wattloom.llm.simhash import hamming_distances


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_mix64(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def word_hash(word):
    high, low = divmod(int.from_bytes(word, "little"), 2**64)
    hash64 = (
        reference_mix64(low ^ reference_mix64(high))
        if len(word) <= 16
        else xxhash.xxh3_64_intdigest(word)
    )
    return reference_mix64(hash64 >> 32)


@cache
def simhash(words, min_similarity):
    non_numeric = [word for word in words if not word[:1].isdigit()]
    if min_similarity <= len(non_numeric) / len(words) < 1:
        return bitwise_majority([reference_mix64(1), *map(word_hash, set(non_numeric))])
    return bitwise_majority([word_hash(word) for word in set(words)])


def words_of(line):
    return tuple(re.findall(rb"[0-9a-z\x7f-\xff]+", line.casefold().encode()))


def brute_force(rows, config):
    def is_near_duplicate(a, b):
        max_len = max(len(a), len(b))
        if (Counter(a) & Counter(b)).total() / max_len < config.min_similarity:
            return False
        return (
            max_len - reference_edit_distance(a, b)
        ) / max_len >= config.min_similarity

    split_docs = [
        (doc_id, text, text.split("\n") if text else []) for doc_id, text in rows
    ]
    lines = [
        words
        for *_, doc_lines in split_docs
        for line in doc_lines
        if (words := words_of(line))
    ]
    components = brute_force_components(lines, is_near_duplicate)
    seen = set()
    expected = Counter()
    for doc_id, text, doc_lines in sorted(split_docs, key=lambda row: id_order(row[0])):
        kept_lines = []
        for line in doc_lines:
            label = components.get(words_of(line))
            if label is None or label not in seen:
                kept_lines.append(line)
            seen.add(label)
        expected[
            doc_id,
            text and "\n".join(kept_lines),
            len(doc_lines),
            len(doc_lines) - len(kept_lines),
        ] += 1
    return expected


def generate_line_variants():
    """Generate documents with line variants that replace up to two words or reorder the words."""
    rng, lines = random.Random(0), []
    for cluster_id, size in enumerate([120, 20, 5, 2, 2, 2]):
        words = prose(cluster_id, 60).split()
        for _ in range(size):
            variant = words.copy()
            for pos in rng.sample(range(60), rng.randint(0, 2)):
                variant[pos] = prose(rng.getrandbits(30), 1)
            lines.append(" ".join(variant))
        lines += [" ".join(rng.sample(words, 60)) for _ in range(4)]
        lines += [" ".join([*words[::-1], *words[:n]]) for n in range(4)]
    rng.shuffle(lines)
    return [(n, "\n\n".join(lines[n::40])) for n in range(40)]


@settings(deadline=None, max_examples=300)
@given(st.text("abc"), st.text("abc"))
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@settings(deadline=None, max_examples=1_000)
@given(
    st.text("abcd", min_size=1), st.text("abcd"), st.sampled_from([0, 0.3, 0.5, 0.8, 1])
)
def test_are_similar_matches_reference(left, right, min_similarity):
    max_len = max(len(left), len(right))
    expected = (
        max_len - reference_edit_distance(left, right)
    ) / max_len >= min_similarity
    assert are_similar(left, right, min_similarity) == expected


def test_are_similar_skips_edit_distance_for_clear_matches_and_mismatches(monkeypatch):
    monkeypatch.delattr("wattloom.llm.edit_distance.edit_distance")
    words = list(range(60))
    assert are_similar(words, [-1, *words[:20], -2, *words[21:40], *words[41:]], 0.8)
    assert not are_similar(words, list(range(30, 90)), 0.8)


@pytest.mark.parametrize("least", [0, 0.3, 0.5, 0.8, 1])
def test_are_similar_batch_matches_reference(least):
    rng, sequences = random.Random(0), []
    for _ in range(600):
        words = rng.choices(range(5), k=rng.randint(1, rng.choice([4, 60])))
        variant = words.copy()
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randint(0, 4)] = [rng.randrange(5)] * rng.randint(
                0, 4
            )
        sequences += [words, variant or [0]]
    pairs = [(n, n + 1) for n in range(len(sequences) - 1)]
    expected = []
    for left, right in ((sequences[a], sequences[b]) for a, b in pairs):
        max_len = max(len(left), len(right))
        expected.append(
            (max_len - reference_edit_distance(left, right)) / max_len >= least
        )
    words = np.concatenate(sequences)
    bounds = lengths_to_bounds([*map(len, sequences)])
    assert (
        are_similar_batch(words, bounds, np.array(pairs).T, least).tolist() == expected
    )


def test_slices_of_short_lines_are_verified_in_batches(monkeypatch):
    calls, ids = [], np.arange(2_000)
    monkeypatch.setattr(
        line_links,
        "are_similar",
        lambda *args: calls.append(args) or are_similar(*args),
    )
    lines = [replace_words(prose(n // 20, 40), {n % 20}).encode() for n in ids.tolist()]
    columns = {"key": ids // 20, "visits": ids < 0, "line_id": ids, "simhash": 0 * ids}
    (links,) = line_links._verify(
        SimilarityConfig(), [pa.record_batch(columns | {"words": lines})]
    )
    variants = ids[ids % 20 > 0]
    assert links.to_pydict() == {
        "node": [*variants],
        "parent": [*(variants // 20 * 20)],
    }
    assert len(calls) < 40


@pytest.mark.parametrize("family_size", [1, 3, 600])
def test_find_close_pairs_matches_brute_force(family_size):
    rng, shared_mask = random.Random(0), 2**11 - 1
    centres = [rng.getrandbits(64) | shared_mask for _ in range(600 // family_size)]
    flips = (rng.sample(range(11, 64), rng.randint(0, 5)) for _ in range(600))
    values = [
        c ^ sum(1 << bit for bit in bits)
        for c, bits in zip(centres * family_size, flips)
    ]
    simhashes = np.array(values, np.uint64).view(np.int64)
    actual = {
        pair
        for batch in find_close_pairs(simhashes, 5, shared_mask)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.triu(hamming_distances(simhashes, simhashes) <= 5, 1)))
    )


def test_band_keys_do_not_depend_on_batching():
    lines = [prose(n, n).encode() for n in (1, 2, 7, 300, 70_000, 7, 40)] + [
        b"a a a a b"
    ]
    banding = Banding.reaching(0.8, 0.9)
    unbatched_keys = [compute_band_keys([line], banding)[0].tolist() for line in lines]
    assert compute_band_keys(lines, banding).tolist() == unbatched_keys


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB7 ß.\n\r😀", "longword"])).map("".join),
        min_size=1,
    )
)
def test_fingerprint_lines_matches_per_line_reference(texts):
    expected = []
    for doc_index, text in enumerate(texts):
        for line_no, words in enumerate(map(words_of, text.split("\n"))):
            if normalized := b" ".join(words):
                digest = xxhash.xxh3_64_intdigest(normalized)
                expected.append(
                    (doc_index, line_no, len(normalized), digest, simhash(words, 0.5))
                )
    doc_indices, lines = fingerprint_lines([text.encode() for text in texts], 0.5)
    assert (
        list(zip(doc_indices, *(column.view("u8") for column in lines.values())))
        == expected
    )


@pytest.mark.parametrize("n_lines", [10, 10**7, 10**11])
def test_close_fingerprints_share_a_bucket_at_every_corpus_size(n_lines):
    masks = block_masks(5, n_lines, 2048)
    rng = random.Random(0)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 5))
        assert any(not diff_bits & mask for mask in masks)


@pytest.mark.parametrize("slice_lines", [1024, 2])
def test_dedup_lines_matches_brute_force_for_any_slice_size(
    without_broadcast, slice_lines
):
    rows = EDGE_CASE_ROWS + generate_line_variants()
    config = SimilarityConfig(slice_lines=slice_lines)
    expected = brute_force(rows, config)
    assert expected != brute_force(rows, SimilarityConfig(min_similarity=1))
    assert expected != brute_force(rows, SimilarityConfig(min_similarity=0))
    assert (
        collect_multiset(dedup_lines(documents(without_broadcast, rows), config))
        == expected
    )


def replace_words(line, positions):
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(line.split())
    )


def test_similar_lines_are_removed_regardless_of_simhash_distance(spark):
    edits = [(10, {4}), (20, {7}), (60, {5, 25, 45}), (10, {7, 8, 9})] * 50
    lines = [
        (prose(seed, n_words), positions)
        for seed, (n_words, positions) in enumerate(edits)
    ]
    rows = [
        (n, f"{line}\n{replace_words(line, positions)}")
        for n, (line, positions) in enumerate(lines)
    ]
    result = collect_multiset(
        dedup_lines(documents(spark, rows)), "doc_id", "n_removed"
    )
    assert result == Counter((n, int(n % 4 < 3)) for n in range(len(rows)))


@pytest.mark.parametrize("n_words", [5, 20, 100])
def test_banding_reaches_90_percent_recall_at_similarity_threshold(n_words):
    lines = [prose(seed, n_words) for seed in range(4_000)]
    variants = [replace_words(line, range(2, n_words, 5)) for line in lines]
    banding = Banding.reaching(
        SimilarityConfig().min_similarity, SimilarityConfig().min_recall
    )
    left, right = (
        compute_band_keys([*map(str.encode, batch)], banding)
        for batch in (lines, variants)
    )
    assert (left == right).any(axis=1).mean() >= 0.9


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    rows = [
        (2, "all rights RESERVED\n---\nown line\r\nOwn line."),
        (1, "All rights reserved.\n---"),
    ]
    input_df = documents(spark, [*rows, (3, "own line"), (4, None)])
    result = remove_duplicate_lines(input_df)
    assert result.columns == input_df.columns
    assert set(collect_multiset(result, "doc_id", "text", "part")) == {
        (1, "All rights reserved.\n---", "extra"),
        (2, "---\nown line\r", "extra"),
        (3, "", "extra"),
        (4, None, "extra"),
    }


def test_deduplicates_notices_differing_by_year_but_keeps_numeric_lines(spark):
    notice = "Copyright {} Example Press. All rights reserved."
    numeric_lines = [f"Total {n} {n + 1_000} {n + 2_000}" for n in range(300)]
    rows = [
        (n, f"{line}\n{notice.format(1_700 + n)}")
        for n, line in enumerate(numeric_lines)
    ]
    result = collect_multiset(dedup_lines(documents(spark, rows)), "doc_id", "text")
    assert result == Counter([rows[0], *list(enumerate(numeric_lines))[1:]])


def test_empty_input(spark):
    assert not collect_multiset(dedup_lines(documents(spark, [])))
