"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from reelwright.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    fingerprint_documents,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    to_hex,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, with_clashing_columns
from tests.support import assert_no_python_execution, assert_rows


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_sketch_estimates(table, pairs: list[tuple]) -> list:
    sketches = table(pairs, "a string, b string").select(
        *[sketch(col(n)).alias(n) for n in "ab"]
    )
    a, b = col("a"), col("b")
    return sketches.select(
        estimate_jaccard(a, b),
        estimate_containment(a, b),
        estimate_distinct_shingles(a),
    ).collect()


def make_overlapping_pairs(length: int) -> list[tuple]:
    words = generate_text(length, 3 * length).split()
    offsets = [0, length // 5, length // 2, length]
    return [
        (" ".join(words[:length]), " ".join(words[i : i + 2 * length])) for i in offsets
    ]


def test_estimates_are_exact_for_short_texts(table):
    pairs = [
        *make_overlapping_pairs(40),
        ("One\ttwo", "one  TWO\n"),
        ("one two", "two one"),
        ("one", ""),
    ]
    for (left, right), estimates in zip(pairs, compute_sketch_estimates(table, pairs)):
        a, b = shingles(left), shingles(right)
        assert estimates == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
        )


def test_estimates_are_within_sampling_error_for_long_texts(table):
    pairs = [*make_overlapping_pairs(1000), *make_overlapping_pairs(9000)]
    for (left, right), estimates in zip(pairs, compute_sketch_estimates(table, pairs)):
        a, b = shingles(left), shingles(right)
        assert estimates[0] == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert estimates[1] == pytest.approx(len(a & b) / len(a), abs=0.18)
        assert estimates[2] == pytest.approx(len(a), rel=0.25)


def test_null_and_blank_texts_are_treated_as_identical(table):
    assert compute_sketch_estimates(table, [(None, " "), ("", "word")]) == [
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
    ]


def test_merged_chunk_sketches_match_full_document_sketch(table, texts):
    words = generate_text(1, 10_000).split()
    chunks = [(0, " ".join(words[i : i + 704])) for i in range(0, 10_000, 700)] + [
        (1, None)
    ]
    merged = merge_sketches_by_key(
        fingerprint_documents(table(chunks, "doc_id bigint, text string")), ["doc_id"]
    )
    full_df = texts([" ".join(words)])
    all_hashes, bottom_k = full_df.select(
        sketch(full_df.text, k=10**6), sketch(full_df.text)
    ).first()
    assert len(all_hashes) == len(shingles(" ".join(words)))
    assert bottom_k == sorted(all_hashes)[:128]
    assert_rows(merged, [(0, bottom_k), (1, [])])


def test_sketches_edge_case_rows_without_python_udfs(odd_documents):
    result = fingerprint_documents(with_clashing_columns(odd_documents).repartition(2))
    assert_no_python_execution(result)
    rows = result.withColumn("hex", to_hex(col("sketch"))).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert len(row.sketch) == min(128, len(shingles(row.text)))
        assert row.hex == "".join(f"{value:016x}" for value in row.sketch)


def test_empty_input_returns_no_sketches(no_documents):
    assert (
        merge_sketches_by_key(fingerprint_documents(no_documents), ["source"]).collect()
        == []
    )
