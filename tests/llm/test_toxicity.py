import itertools
import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattloom.llm import queries, toxicity
from wattloom.llm.crf import forward_backward
from wattloom.llm.tagger import SPANS_TYPE, Tagger, Tokens

# Insults made up for the test.
TOXIC_TEXT = "zorblax grumwit"
TRAINING_ROWS = [
    (n, f"{prose(n, 20)} {TOXIC_TEXT if n % 4 == 0 else ''} {prose(n + 500, 20)}")
    for n in range(120)
]


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    table = pa.Table.from_pylist(
        [{"doc_id": i, "toxic": toxic} for i, toxic in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def fit_model(spark, rows, label_rows):
    sample = toxicity.sample_examples(documents(spark, rows), labels(spark, label_rows))
    return toxicity.fit_toxicity(toxicity.label_tokens(sample))


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)]
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, None),
        (905, 0),
        (905, 0),
        (4_000, 1),
    ]
    return fit_model(
        spark, TRAINING_ROWS + EDGE_CASE_ROWS, label_rows + edge_case_labels
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-20, 20), st.booleans()), max_size=8), st.floats(-6, 6)
)
def test_forward_backward_matches_brute_force(tokens, transition_weight):
    emissions = np.array([value for value, _ in tokens])
    has_prev = np.array(
        [pos > 0 and linked for pos, (_, linked) in enumerate(tokens)], bool
    )
    tags = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
    pair_counts = (tags[:, 1:] * tags[:, :-1]) @ has_prev[1:]
    weights = np.exp(tags @ emissions + transition_weight * pair_counts)
    actual = forward_backward(emissions, transition_weight, has_prev)
    assert actual.tagged == pytest.approx(weights @ tags / weights.sum())
    assert actual.pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert actual.log_partition == pytest.approx(math.log(weights.sum()), abs=1e-9)


def test_tagger_uses_adjacent_token_context():
    texts = pa.array(["a rotten egg here", "a boiled egg here", "one egg more"] * 20)
    spans = pa.array([[{"start": 2, "end": 12}], [], None] * 20)
    train_tokens = Tokens(texts)
    tagger = Tagger.fit(train_tokens, train_tokens.inside(spans))
    eval_tokens = Tokens(pa.array(["é—rotten egg", "egg", "more egg"]))
    predicted_spans = eval_tokens.spans(tagger.marginals(eval_tokens) > 0.5)
    assert predicted_spans.to_pylist() == [[{"start": 2, "end": 12}], [], []]


def test_sliced_fit_reduces_peak_memory_and_gives_same_model(spark, monkeypatch):
    rows = [
        (
            (f"{TOXIC_TEXT} {prose(n, 1_000)}", 1, [(0, len(TOXIC_TEXT))])
            if n % 4
            else (prose(n, 1_000), 0, [])
        )
        for n in range(300)
    ]
    examples = spark.createDataFrame(
        rows, f"text string, toxic int, spans {SPANS_TYPE}"
    )
    models, peak_bytes = [], []
    for slice_bytes in (1 << 30, 200_000):
        monkeypatch.setattr("wattloom.llm.batches.SLICE_BYTES", slice_bytes)
        tracemalloc.start()
        try:
            models.append(toxicity.fit_toxicity(examples))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    unsliced, sliced = models
    assert peak_bytes[1] < peak_bytes[0] / 2
    assert sliced.tagger.features == unsliced.tagger.features
    assert sliced.tagger.weights == pytest.approx(unsliced.tagger.weights)
    assert sliced.score_weights == pytest.approx(unsliced.score_weights)


def test_spans_locate_toxic_words_in_unicode_and_long_texts(spark, model):
    toxic_docs = {
        1: f"😀 é “{TOXIC_TEXT.title()}” {prose(1, 20)}",
        2: f"{prose(2, 40_000)} {TOXIC_TEXT}",
    }
    rows = EDGE_CASE_ROWS + list(toxic_docs.items())
    scored = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, score, spans in scored:
        assert 0 <= score <= 1 and (score >= 0.5) == (doc_id in toxic_docs)
        assert [toxic_docs[doc_id][a:b].lower() for a, b in spans] == [TOXIC_TEXT] * (
            doc_id in toxic_docs
        )


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model):
    input_df = documents(spark, [*EDGE_CASE_ROWS, (905, f"so {TOXIC_TEXT}")])
    clean_df = toxicity.drop_toxic(input_df, model)
    assert clean_df.columns == input_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert not collect_multiset(toxicity.drop_toxic(documents(spark, []), model))


def test_model_trained_without_labels_predicts_non_toxic(spark):
    scored = toxicity.score_toxicity(
        documents(spark, TRAINING_ROWS), fit_model(spark, TRAINING_ROWS, [])
    )
    assert scored.filter("score < 0.5 AND size(spans) = 0").count() == len(
        TRAINING_ROWS
    )


def test_sample_includes_both_classes_within_size_limit(spark):
    labels_df = labels(spark, [(n, n % 2) for n in range(120)])
    sample = toxicity.sample_examples(
        documents(spark, TRAINING_ROWS), labels_df, 30, 6_000
    ).collect()
    assert {row.toxic for row in sample} == {True, False}
    assert sum(len(row.text) for row in sample) <= 6_000


def test_held_out_f1_score_meets_threshold(spark, medium_data):
    true_labels = dict(read_stored_rows(medium_data, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data):
    docs_df, labels_df = (
        queries.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", when(held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    first, second = (
        queries.train_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert np.array_equal(first.score_weights, second.score_weights)
