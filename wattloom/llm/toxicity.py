"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels are available, `label_tokens`
derives token labels from them. Forward-backward computes each token's probability of being toxic.
Runs of high-probability tokens form the toxic spans, and logistic regression turns a text's
probabilities into its score. Fitting uses a bounded sample; scoring is one scan without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.batches import (
    iter_with_memory_cleanup,
    text_ranges,
    slice_text_batches,
)
from wattloom.llm.crf import minimize
from wattloom.llm.documents import (
    repartition_for_text,
    select_id_and_text,
    sanitize_text,
)
from wattloom.llm.tagger import SPANS_TYPE, Tagger, Tokens
from wattloom.sources.workspace import materialize

_CUE_COUNTS_SCHEMA = (
    "kind long, cue string, n_uses long, n_toxic_uses long, n_toxic_texts long"
)
# The expected fraction of a true cue's occurrences that are in toxic texts, and the minimum
# log-likelihood ratio of that rate against the base rate needed to select a cue.
_CUE_RATE = 0.9
_CUE_EVIDENCE = 10
# Regularize density the most so that, labels permitting, an insult counts in a text of any length.
_SCORE_REGULARIZATION = np.array([0.1, 0.1, 0.1, 1.0])
_MIN_MARGINAL = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the weights that turn its marginals into a document score."""

    tagger: Tagger
    score_weights: np.ndarray

    def verdict(self, text: Column) -> Column:
        """Return a struct column with each text's `score` and toxic `spans`."""

        @arrow_udf(f"score double, spans {SPANS_TYPE}")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens in _tokenize_batches(batches):
                marginals = self.tagger.marginals(tokens)
                score = _sigmoid(
                    _document_features(tokens, marginals) @ self.score_weights
                )
                spans = tokens.spans(marginals > 0.5)
                yield pa.StructArray.from_arrays(
                    [pa.array(score), spans], ["score", "spans"]
                )

        return predict_toxicity(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `spans` (half-open code point ranges).

    Scores depend only on the text, which is never truncated. Null, empty and wordless texts get
    the baseline score and no spans. Null ids and duplicate rows are preserved, and empty input
    produces empty output.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", model.verdict(sanitize_text()).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    scored = repartition_for_text(documents).select(
        struct("*").alias("row"), model.verdict(sanitize_text())["score"].alias("score")
    )
    return scored.filter(col("score") < threshold).select("row.*")


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_chars: int = 9_000_000,
) -> DataFrame:
    """Materialize a sample of distinct, untruncated `text` values with their `toxic` flag.

    Rows are selected by id hash, up to `max_rows` rows and `max_chars` characters, with a third of
    each limit reserved for toxic texts. `labels` has `doc_id` and `toxic` (0 or 1). Null labels
    and ids are ignored, and a document or text with conflicting labels is treated as toxic.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    labelled = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
    )
    toxic = labelled.filter("toxic").orderBy("draw").limit(max_rows // 3)
    non_toxic = (
        labelled.filter("NOT toxic").orderBy("draw").limit(max_rows - max_rows // 3)
    )
    char_limit = when(col("toxic"), max_chars // 3).otherwise(
        max_chars - max_chars // 3
    )
    cum_chars = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy("draw", "text")
    )
    sample = (
        texts.join(broadcast(toxic.union(non_toxic)), "doc_id")
        .filter(length("text") <= char_limit)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
        .orderBy("draw", "text")
        .limit(max_rows)
        .withColumn("fits", cum_chars <= char_limit)
    )
    return materialize(
        sample.filter("fits").select("text", "toxic"), "toxicity-examples"
    )


def label_tokens(examples: DataFrame) -> DataFrame:
    """Add `spans` to a materialized sample that has only document-level `toxic` labels.

    A cue is a word or prefix that occurs mostly in toxic texts, far more often than expected by
    chance. A token is labelled toxic only if it matches a cue and appears in a toxic text.
    """
    examples = repartition_for_text(examples.select("text", "toxic"))
    toxic_chars, total_chars = examples.agg(
        F.sum(when(col("toxic"), length("text"))), F.sum(length("text"))
    ).first()
    base_rate = ((toxic_chars or 0) + 1) / ((total_chars or 0) + 2)
    counts = examples.mapInArrow(_count_cues, _CUE_COUNTS_SCHEMA).groupBy("kind", "cue")
    n_toxic = F.sum("n_toxic_uses")
    n_total = F.sum("n_uses")
    rate = max(_CUE_RATE, (1 + base_rate) / 2)
    toxic_llr = math.log(rate / base_rate)
    non_toxic_llr = math.log((1 - rate) / (1 - base_rate))
    log_likelihood_ratio = n_toxic * toxic_llr + (n_total - n_toxic) * non_toxic_llr
    is_cue = (F.sum("n_toxic_texts") > 1) & (log_likelihood_ratio >= _CUE_EVIDENCE)
    selected_cues = counts.agg(is_cue.alias("is_cue")).filter("is_cue")
    grouped_cues = selected_cues.groupBy("kind").agg(collect_list("cue"))
    cues_by_kind = dict(grouped_cues.collect())

    @arrow_udf(SPANS_TYPE)
    def find_cue_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in _tokenize_batches(batches):
            has_cue = np.zeros(len(tokens.words), bool)
            for kind, values in enumerate(tokens.features()):
                cues = pa.array(cues_by_kind.get(kind, []), pa.string())
                has_cue |= pc.is_in(values, cues).to_numpy(zero_copy_only=False)
            yield tokens.spans(has_cue[tokens.word_of])

    return examples.withColumn("spans", find_cue_spans(when(col("toxic"), col("text"))))


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Collect a bounded sample of `text`, `toxic` and `spans` to the driver and fit a model.

    Without labelled spans nothing is tagged. Without toxic examples every score is below 0.5.
    """
    sample = examples.select(
        sanitize_text().alias("text"),
        coalesce(col("toxic").cast("int"), lit(0)),
        "spans",
    )
    with _releasing_memory():
        return _fit_model(sample.toArrow().sort_by("text"))


@contextmanager
def _releasing_memory() -> Iterator[None]:
    """Release memory freed in the block to the OS. Arrow's default allocator would retain it."""
    pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(pool)
        pool.release_unused()
        pa.system_memory_pool().release_unused()


def _fit_model(sample: pa.Table) -> ToxicityModel:
    texts, toxic, spans = sample.columns

    def tokenize() -> Iterator[tuple[slice, Tokens]]:
        for start, end in text_ranges(texts):
            yield slice(start, end), Tokens(texts[start:end].combine_chunks())

    tagger = Tagger.fit_slices(
        (tokens, tokens.inside(spans[rows])) for rows, tokens in tokenize()
    )
    features = np.empty((len(sample), len(_SCORE_REGULARIZATION)))
    is_toxic = toxic.to_numpy()
    for rows, tokens in tokenize():
        features[rows] = _document_features(tokens, tagger.marginals(tokens))
    prior = np.array([-1.0, 0, 0, 0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = np.logaddexp(0, logits).sum() - logits @ is_toxic
        gradient = features.T @ (_sigmoid(logits) - is_toxic)
        return (
            loss + _SCORE_REGULARIZATION @ delta**2 / 2,
            gradient + _SCORE_REGULARIZATION * delta,
        )

    curvature = (features**2).sum(axis=0) / 4 + _SCORE_REGULARIZATION
    return ToxicityModel(tagger, minimize(objective, prior, curvature, tolerance=1e-9))


def _document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Compute per-text features: intercept, maximum marginal, and toxic word count and density.

    Each distinct word counts once, weighted by its squared maximum marginal. Low marginals are
    ignored, so neither a repeated ambiguous word nor text length alone makes a text look toxic.
    """
    candidate_idx = np.flatnonzero(marginals > _MIN_MARGINAL)
    text_word_keys = tokens.text_of[candidate_idx] << 32 | tokens.word_of[candidate_idx]
    unique_keys, key_idx = np.unique(text_word_keys, return_inverse=True)
    word_max = np.zeros(len(unique_keys))
    np.maximum.at(word_max, key_idx, marginals[candidate_idx])
    n_tokens = np.diff(tokens.bounds)
    counts = np.bincount(unique_keys >> 32, word_max**2, len(n_tokens))
    density = 100 * counts / np.maximum(n_tokens, 1)
    text_max = tokens.per_text(np.maximum, marginals)
    return np.stack(
        [np.ones(len(counts)), text_max, np.log1p(counts), np.log1p(density)], axis=1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _tokenize_batches(batches: Iterable[pa.Array]) -> Iterator[Tokens]:
    for texts in iter_with_memory_cleanup(batches):
        for start, end in text_ranges(texts):
            yield Tokens(texts[start:end])


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count cue occurrences. Words are deduplicated per text, so a prefix counts once per form."""
    for batch in slice_text_batches(batches):
        tokens = Tokens(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        text_idx, word_idx = _distinct_pairs(tokens.text_of, tokens.word_of)
        for kind, values in enumerate(tokens.features()):
            cues = values.dictionary_encode()
            n_cues = len(cues.dictionary)
            cue_idx = cues.indices.to_numpy()[word_idx]
            _, deduped_cues = _distinct_pairs(
                text_idx[toxic[text_idx]], cue_idx[toxic[text_idx]]
            )
            yield pa.record_batch(
                {
                    "kind": np.full(n_cues, kind),
                    "cue": cues.dictionary,
                    "n_uses": np.bincount(cue_idx, minlength=n_cues),
                    "n_toxic_uses": np.bincount(
                        cue_idx[toxic[text_idx]], minlength=n_cues
                    ),
                    "n_toxic_texts": np.bincount(deduped_cues, minlength=n_cues),
                }
            )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
