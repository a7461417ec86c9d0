from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    read_stored_rows,
)
from wattloom.llm import queries
from wattloom.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from wattloom.llm.tokenizer import resolve_tokenizer_path

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5))


def count_greedy_tokens(word, vocabulary):
    start = total = 0
    while start < len(word):
        prefix = "##" if start else ""
        candidate_ends = range(start + 1, len(word) + 1)
        match_ends = [
            end for end in candidate_ends if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        start, total = match_ends[-1], total + 1
    return total


def reference_token_counts(rows, vocabulary):
    ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return Counter(
        (i, len(set(e.word_ids)), len(e.ids), e.ids.count(0)) for i, e in encoded
    )


@settings(deadline=None, max_examples=500)
@given(
    VOCABULARY_STRATEGY, VOCABULARY_STRATEGY, st.text("abc", min_size=1, max_size=14)
)
def test_automaton_count_matches_greedy_reference(initial_pieces, continuations, word):
    vocabulary = (
        {"a", "##b"} | initial_pieces | {f"##{piece}" for piece in continuations}
    )
    assert WordPieceAutomaton(vocabulary).count(word) == count_greedy_tokens(
        word, vocabulary
    )


def test_automaton_handles_worst_case_backtracking_input():
    assert (
        WordPieceAutomaton(["a", "##a", "##" + "a" * 5_000 + "b"]).count("a" * 200_000)
        == 200_000
    )


def test_edge_case_counts_match_wordpiece_tokenizer(spark, tmp_path):
    letters = "abdefghijklmnoprstuv"
    pieces = [
        *letters,
        *(f"##{letter}" for letter in letters),
        "bade",
        "##limo",
        "#",
        "<",
        "ß",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    vocabulary, rows = read_vocabulary(str(tmp_path / "vocab.txt")), [
        *EDGE_CASE_ROWS,
        (1, "##limo bax"),
    ]
    assert collect_multiset(
        count_tokens(documents(spark, rows), vocabulary)
    ) == reference_token_counts(rows, vocabulary)
    assert not collect_multiset(count_tokens(documents(spark, []), vocabulary))


def test_query_counts_match_wordpiece_tokenizer(spark, small_data):
    vocabulary = read_vocabulary(resolve_tokenizer_path(queries.TOKENIZER))
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    assert collect_multiset(
        queries.token_counts(spark, small_data)
    ) == reference_token_counts(rows, vocabulary)
