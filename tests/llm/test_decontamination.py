import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from wattloom.llm import postings, queries, queries_sql
from wattloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM = prose(1, 25)
LONG_TEXT = EDGE_CASE_ROWS[-1][1]


def benchmark(spark, items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"item_id": i, "text": text} for i, text in items], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        hit_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    hit_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, hit_ids))).encode()
        ).hexdigest()
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(hit_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return expected


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_overlap_matches_brute_force(spark, broadcast_bytes):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(postings.BROADCAST_SETTING, broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    items = [
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM[35:]),
        (10, BENCHMARK_ITEM[35:]),
        (2, "Élan vital"),
        (3, "solo"),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (None, prose(904, 12)),
        (6, LONG_TEXT[-90:]),
        (7, prose(905, 10)),
    ]
    items += [(20 + n, " ".join(rng.choices("ab", k=12))) for n in range(5)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
        (2, BENCHMARK_ITEM[:62]),
        (3, BENCHMARK_ITEM[:69]),
    ]
    rows += [
        (4, "élan vital"),
        (5, "ÉLAN_VITAL, solo solo"),
        (6, BENCHMARK_ITEM.replace(BENCHMARK_ITEM[84:90], "x")),
    ]
    rows += [(20 + n, " ".join(rng.choices("ab", k=200))) for n in range(10)]
    result = find_contamination(documents(session, rows), benchmark(session, items))
    assert collect_multiset(result.drop("item_ids")) == brute_force(rows, items)


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rows = [
        (1, "so the quick fox"),
        (2, "the quick red fox"),
        (3, "the the quick a b fox fox"),
    ]
    postings.PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = postings.PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    phrases_df = spark.sql(
        "SELECT 7L AS phrase_id, array('the', 'quick', 'fox') AS terms"
    )

    def find_matches(slop):
        matches_df = index.search(phrases_df, slop).join(index.documents(), "doc_no")
        return set(collect_multiset(matches_df, "doc_id", "start"))

    assert find_matches(0) == {(1, 1)}
    assert find_matches(1) == {(1, 1), (2, 0)}


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, None),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
    ]
    input_df = documents(spark, rows)
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == input_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        [(1, "clean"), (None, None)]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_handles_empty_documents_or_benchmark_table(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_multiset(result.drop("item_ids")) == brute_force(rows, items)


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.benchmark_overlap(spark, medium_data).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_rows(result, run_sql(queries_sql.BENCHMARK_OVERLAP, medium_data))
