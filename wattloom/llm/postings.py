"""A positional inverted index with phrase and proximity search, using only DataFrame functions.

The index is partitioned by document, as in large search engines: each task writes the posting
lists of the documents it scanned. Building it needs no shuffle, and the posting list of a very
frequent term is spread across all files instead of skewing one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from wattloom.llm.documents import select_id_and_text, row_hash
from wattloom.llm.groups import skew_join_groups
from wattloom.session import default_settings
from wattloom.sources.workspace import materialize, new_workspace_path

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are never empty, so the empty term can mark the end of a document.
_END_SENTINEL = ""

BROADCAST_SETTING = "spark.wattloom.searchBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 48


def words(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only."""
    return transform(_extract_raw_words(text), _lowercase_ascii)


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _lowercase_ascii(word: Column) -> Column:
    """Lowercase A-Z only.

    `lower` is much faster than `translate` but also changes non-ASCII letters, so it is only
    used for pure ASCII words.
    """
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return when(is_ascii, lower(word)).otherwise(translated)


def _is_broadcastable(df: DataFrame) -> bool:
    """Scan a materialized table of numbers and terms to check if it fits the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    text_bytes = octet_length("term") if "term" in df.columns else lit(0)
    return (df.agg(F.sum(text_bytes + _BYTES_PER_ROW)).first()[0] or 0) <= limit


def _prefilter_postings(postings: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Semi-join postings to `join_keys` if broadcastable. Does not affect search results."""
    join_keys = materialize(join_keys.distinct(), "wanted")
    if not _is_broadcastable(join_keys):
        return postings
    return postings.join(broadcast(join_keys), join_keys.columns, "left_semi")


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index backed by materialized (`term`, `doc_no`, `position`) postings."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        terms: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index every row. Reload the index with `PositionalIndex(spark.read.parquet(folder))`.

        If the queries are known in advance, pass their `terms`; posting lists for other terms
        may then be omitted.
        """
        spark = documents.sparkSession
        numbered_docs = select_id_and_text(documents).select(
            monotonically_increasing_id().alias("doc_no"), row_hash(), "doc_id", "text"
        )
        terminated_words = array_append(_extract_raw_words(col("text")), _END_SENTINEL)
        is_sentinel = col("word") == _END_SENTINEL
        postings = numbered_docs.select(
            "doc_no",
            "doc_id",
            "row_hash",
            posexplode(terminated_words).alias("position", "word"),
        ).select(
            _lowercase_ascii(col("word")).alias("term"),
            "doc_no",
            "position",
            when(is_sentinel, col("doc_id")).alias("doc_id"),
            when(is_sentinel, col("row_hash")).alias("row_hash"),
        )
        if terms is not None:
            sentinel = spark.range(1).select(lit(_END_SENTINEL).alias("term"))
            postings = _prefilter_postings(
                postings, terms.select("term").union(sentinel)
            )
        folder = folder or new_workspace_path(spark, "postings")
        with default_settings(spark):
            # Sorting by hash clusters each term's postings and allows a fast radix sort.
            postings.sortWithinPartitions(F.hash("term")).write.parquet(folder)
        return cls(spark.read.schema(postings.schema).parquet(folder))

    def documents(self) -> DataFrame:
        """Return `doc_no`, `doc_id`, `row_hash` and `n_words` for each indexed row."""
        n_words = col("position").cast("long").alias("n_words")
        sentinels = self.postings.filter(col("term") == _END_SENTINEL)
        return sentinels.select("doc_no", "doc_id", "row_hash", n_words)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every match of every phrase as `phrase_id`, `doc_no`, `start` and `length`.

        `phrases` is a materialized table of distinct `phrase_id`s with their `terms`. Each term may
        be up to `slop` words from its expected position. Expected positions and `start` are
        derived from the position of the rarest term. A phrase without terms matches nothing.

        Subtracting a term's offset from its positions gives the possible start positions of the
        phrase. The rarest term generates the candidates, the second rarest removes nearly all false
        positives, and only the remaining candidates are checked against the long posting lists.
        """
        term_counts = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        frequencies = materialize(term_counts, "frequencies")
        query_terms = _rank_terms_by_frequency(phrases, frequencies)
        candidates = self._postings_of(
            query_terms.filter("rank = 0"), frequencies
        ).select(
            "phrase_id",
            "doc_no",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
        for rank_filter in ("rank = 1", "rank > 1"):
            candidates = materialize(candidates, "candidates")
            candidates = self._intersect(
                candidates, query_terms.filter(rank_filter), slop
            )
        return materialize(candidates, "matches")

    def _postings_of(self, query_terms: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Join postings to `query_terms` on `term`, using a broadcast join or else a skew join."""
        query_terms = query_terms.select("term", "phrase_id", "offset", "length")
        if _is_broadcastable(query_terms):
            return self.postings.join(broadcast(query_terms), "term")
        all_terms = materialize(
            frequencies.join(query_terms, "term", "left"), "first-steps"
        )
        joined = skew_join_groups(
            self.postings, all_terms, ["term"], "frequency", "position"
        )
        return joined.filter("phrase_id IS NOT NULL")

    def _intersect(
        self, candidates: DataFrame, query_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates whose `query_terms` all occur within `slop` of the expected position."""
        required = query_terms.groupBy("phrase_id", "n_candidates").agg(
            collect_list(struct("offset", "term")).alias("needed")
        )
        joined = skew_join_groups(
            candidates,
            materialize(required, "needs"),
            ["phrase_id"],
            "n_candidates",
            "doc_no",
            "left",
        )
        expected_pos = col("start") + col("offset")
        probes = joined.select(
            *candidates.columns, size("needed").alias("n_needed"), inline("needed")
        ).withColumn(
            "position", explode(sequence(expected_pos - slop, expected_pos + slop))
        )
        postings = self.postings.select("doc_no", "position", "term")
        postings = _prefilter_postings(
            _prefilter_postings(postings, candidates.select("doc_no")),
            query_terms.select("term"),
        )
        matched = (
            probes.join(postings.hint("merge"), ["doc_no", "position", "term"])
            .groupBy(*candidates.columns, "n_needed")
            .agg(count_distinct("offset").alias("n_found"))
            .filter("n_found = n_needed")
        )
        already_matched = joined.filter("needed IS NULL")
        return matched.select(candidates.columns).union(
            already_matched.select(candidates.columns)
        )


def _rank_terms_by_frequency(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each phrase's terms with their `offset` and frequency `rank`, rarest first.

    Phrases with a term that is missing from the index cannot match and are dropped.
    """
    terms = phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
    usage_counts = terms.groupBy("term").agg(count("*").alias("n_uses"))
    term_stats = materialize(
        usage_counts.join(frequencies, "term", "left").fillna(0), "asked-terms"
    )
    sorted_terms = (
        skew_join_groups(terms, term_stats, ["term"], "n_uses", "phrase_id")
        .groupBy("phrase_id")
        .agg(
            sort_array(collect_list(struct("frequency", "offset", "term"))).alias(
                "terms"
            )
        )
        .withColumns(
            {"n_candidates": col("terms")[0]["frequency"], "length": size("terms")}
        )
        .filter("n_candidates > 0")
    )
    query_terms = sorted_terms.select(
        "*", posexplode("terms").alias("rank", "step")
    ).select("phrase_id", "n_candidates", "length", "rank", "step.offset", "step.term")
    return materialize(query_terms, "search-steps")
