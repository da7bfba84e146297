"""Tests for WordPiece counts against a greedy longest-match reference and Hugging Face tokenizers."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from reelwright.llm.queries import PIECE_VOCABULARY, word_piece_counts
from reelwright.llm.token_counts import (
    COUNT_COLUMNS,
    WORD_PATTERN,
    build_automaton,
    count_tokens,
)
from reelwright.llm.vocabularies import WordPieces, read_word_pieces, vocabulary_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import assert_rows, get_physical_plan

MAX_PIECE_LENGTH = 20


@pytest.fixture(scope="module")
def vocabulary():
    return read_word_pieces(vocabulary_path(PIECE_VOCABULARY))


def count_greedy_pieces(word: str, initial: set, continuing: set) -> int:
    num_pieces = offset = 0
    while offset < len(word):
        candidates, min_size = (continuing, 1) if num_pieces else (initial, 0)
        sizes = [
            size
            for size in range(min_size, MAX_PIECE_LENGTH)
            if word[offset : offset + size] in candidates
        ]
        if not sizes:
            return 0
        num_pieces, offset = num_pieces + 1, offset + sizes[-1]
    return num_pieces


def expected_counts(rows: list[tuple], vocabulary: WordPieces) -> list[tuple]:
    words_per_doc = [regex.findall(WORD_PATTERN, text or "") for _, text in rows]
    initial, continuing = map(set, vocabulary)
    piece_counts = {
        word: count_greedy_pieces(word, initial, continuing)
        for word in set().union(*words_per_doc)
    }
    return [
        (
            doc_id,
            len(words),
            sum(piece_counts[w] or 1 for w in words),
            sum(not piece_counts[w] for w in words),
        )
        for (doc_id, _), words in zip(rows, words_per_doc)
    ]


PIECES = st.lists(st.text("abc", max_size=5), max_size=14)


@settings(max_examples=600, deadline=None)
@given(PIECES, PIECES, st.text("abc", min_size=1, max_size=12))
def test_automaton_matches_greedy_reference(initial, continuing, word):
    automaton = build_automaton(WordPieces(initial, continuing))
    assert automaton.count(word) == count_greedy_pieces(
        word, set(initial), set(continuing)
    )


def test_counts_from_vocab_file_match_hugging_face_tokenizer(
    vocabulary, sample_rows, tmp_path
):
    all_pieces = [
        "[UNK]",
        *vocabulary.initial,
        *(f"##{piece}" for piece in vocabulary.continuing),
    ]
    pieces = [piece for piece in all_pieces if piece.split() == [piece]]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    automaton = build_automaton(read_word_pieces(tmp_path / "vocab.txt"))
    tokenizer = WordPiece.from_file(
        str(tmp_path / "vocab.txt"), max_input_chars_per_word=10_000
    )
    for word in {
        word for row in sample_rows for word in regex.findall(WORD_PATTERN, row["text"])
    }:
        assert (automaton.count(word) or 1) == len(tokenizer.tokenize(word))


def test_query_matches_greedy_reference_on_sample(
    spark, sample_dir, sample_rows, vocabulary
):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows]
    assert_rows(word_piece_counts(spark, sample_dir), expected_counts(rows, vocabulary))


def test_counts_tokens_in_edge_case_rows_without_shuffle(odd_documents, vocabulary):
    counts_df = count_tokens(with_clashing_columns(odd_documents), vocabulary)
    expected = expected_counts([row[:2] for row in EDGE_CASE_DOCUMENTS], vocabulary)
    assert_rows(counts_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_counts(no_documents, vocabulary):
    assert count_tokens(no_documents, vocabulary).collect() == []
