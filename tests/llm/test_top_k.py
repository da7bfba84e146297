"""Tests for exact top-k search against brute-force inner products."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from reelwright.llm.top_k import no_random_access_top_k, quantize, search_top_k
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
VECTORS = st.lists(
    st.lists(st.integers(-4, 4), min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query, candidate))
            for i, candidate in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@settings(deadline=None)
@given(VECTORS, VECTORS, st.integers(1, 6))
def test_top_k_matches_full_sort(queries, vectors, k):
    queries, vectors, k = np.array(queries), np.array(vectors), min(k, len(vectors))
    expected = np.sort(np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k])
    actual = [
        (query_index, neighbours.tolist())
        for _, query_indices, top_indices in no_random_access_top_k(queries, vectors, k)
        for query_index, neighbours in zip(query_indices, top_indices)
    ]
    assert sorted(actual) == list(enumerate(expected.tolist()))


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (6400, 8))
    vectors[[5, 50, 500]] += 40
    ((depth, _, top_indices),) = no_random_access_top_k(
        np.ones((1, 8), int), vectors, 3
    )
    assert depth == 100 and top_indices.tolist() == [[5, 50, 500]]


def test_finds_exact_top_k_for_dense_vectors_without_full_scan():
    vectors = np.random.default_rng(0).normal(0, 8, (4000, 64)).astype(int)
    queries, actual = vectors[:50], {}
    for depth, query_indices, top_indices in no_random_access_top_k(
        queries, vectors, 20
    ):
        assert depth < len(vectors)
        actual |= zip(query_indices.tolist(), top_indices.tolist())
    expected = np.sort(
        np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :20]
    )
    assert actual == dict(enumerate(expected.tolist()))


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(NEAREST_EMBEDDINGS_SQL))
    actual = nearest_embeddings(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_tuples(expected))


def test_matches_brute_force_with_multiple_blocks_and_duplicate_vectors(table):
    rng = random.Random(1)
    vectors = {
        i: rng.choices(range(-9, 10), k=3) if i % 3 else [9, 9, -9] for i in range(150)
    }
    vectors_df = table(list(vectors.items()), "vec_id bigint, vector array<bigint>")
    actual_df = search_top_k(
        vectors_df, vectors_df, 7, candidates_per_block=30, queries_per_block=60
    )
    assert_rows(actual_df, brute_force_top_k(vectors, 7))


def test_handles_edge_case_vectors(table):
    valid_vectors = {
        0: [0.5, -0.01],
        1: [1.0],
        2: [],
        3: [2.0**23 + 1, 0.02],
        4: [2.0**23 - 1, -0.02],
    }
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [3e38, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0]),
        (1, [2.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = quantize(with_clashing_columns(table(rows, EMBEDDINGS_SCHEMA)))
    expected = {
        i: [math.floor(64 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    assert_rows(search_top_k(vectors_df, vectors_df), brute_force_top_k(expected, 20))


def test_empty_input_returns_no_neighbours(table):
    vectors_df = quantize(table([], EMBEDDINGS_SCHEMA))
    assert search_top_k(vectors_df, vectors_df).collect() == []
