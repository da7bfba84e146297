"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin et al., 2001).

Each candidate block is stored as one list per dimension, sorted by descending absolute value so
that the same lists work for query components of either sign. The lists are scanned in lockstep.
Scanned entries give each candidate a partial score, and the last values scanned bound the
remainder. A query terminates once only a shortlist of candidates has an upper bound that reaches
the k-th largest lower bound. Exact scores are then computed for that shortlist only.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, floor, lit, transform

from reelwright.distribution.partitioning import (
    compute_num_blocks,
    hash_block_id,
    explode_block_ids,
)
from reelwright.distribution.ranking import top_n_per_group

_BOUNDS_PER_BATCH = 1 << 19
_MIN_BLOCK_SIZE = 1024

# Bounds cannot separate near-ties without a full scan, so the shortlist leaves room for them.
_SHORTLIST_FACTOR = 4

# Cumulative fraction of the sorted lists scanned at each bounds update.
_SCAN_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 1)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the
    scaled norm is at least 2**31, where a score could overflow 64 bits. Rows are deduplicated by
    id, keeping the lexicographically smallest vector.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    candidates_per_block: int = 32768,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize`. Ranks start at 1, self-matches
    by id are excluded, ties are broken by ascending ``vec_id``, and shorter vectors are
    zero-padded. Every query block is paired with every candidate block to form a tile, and each
    tile emits only its local top hits.
    """
    spark = candidates.sparkSession
    num_candidate_blocks = compute_num_blocks(
        spark, candidates.count(), candidates_per_block, _MIN_BLOCK_SIZE
    )
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def group_by_tile(
        df: DataFrame, name: str, block: Column, query_block: Column
    ) -> GroupedData:
        with_blocks = df.withColumn("block", block).withColumn(
            "query_block", query_block
        )
        tile = (col("block") * num_query_blocks + col("query_block")).alias("tile")
        tiled = with_blocks.select(
            tile, col("vec_id").alias(f"{name}_id"), col("vector").alias(name)
        )
        # Tiles are small but compute-heavy, so give each its own partition.
        return tiled.repartitionById(
            num_candidate_blocks * num_query_blocks, "tile"
        ).groupBy("tile")

    query_tiles = group_by_tile(
        queries,
        "query",
        explode_block_ids(num_candidate_blocks),
        hash_block_id(num_query_blocks, "vec_id"),
    )
    candidate_tiles = group_by_tile(
        candidates,
        "vec",
        hash_block_id(num_candidate_blocks, "vec_id"),
        explode_block_ids(num_query_blocks),
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k + 1),
        "query_id bigint, vec_id bigint, score bigint",
    )
    non_self_hits = hits.filter(col("query_id") != col("vec_id"))
    top_hits = top_n_per_group(
        non_self_hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def no_random_access_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the scan depth, query indices and top ``k`` vector indices as queries terminate.

    Ties are broken by ascending vector index. ``k`` must not exceed the number of vectors.
    """
    num_vectors = len(vectors)
    sorted_indices = np.argsort(-np.abs(vectors), axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    scanned_values = np.zeros_like(vectors)
    is_unscanned = np.ones_like(vectors)
    pending, prev_depth = np.arange(len(queries)), 0
    for depth in sorted(
        {math.ceil(fraction * num_vectors) for fraction in _SCAN_FRACTIONS}
    ):
        np.put_along_axis(
            scanned_values,
            sorted_indices[prev_depth:depth],
            sorted_values[prev_depth:depth],
            axis=0,
        )
        np.put_along_axis(is_unscanned, sorted_indices[prev_depth:depth], 0, axis=0)
        frontier = np.abs(sorted_values[depth - 1])
        next_pending = []
        for batch in np.array_split(
            pending, 1 + len(pending) * num_vectors // _BOUNDS_PER_BATCH
        ):
            partial_scores = queries[batch] @ scanned_values.T
            slack = (np.abs(queries[batch]) * frontier) @ is_unscanned.T
            lower = partial_scores - slack
            upper = partial_scores + slack
            lower.partition(num_vectors - k, axis=1)
            threshold = lower[:, [num_vectors - k]]
            shortlist_mask = (
                upper >= threshold
                if depth < num_vectors
                else _select_top_k(upper, threshold, k)
            )
            is_done = (
                shortlist_mask.sum(axis=1, dtype=np.int32) <= _SHORTLIST_FACTOR * k
            )
            next_pending.append(batch[~is_done])
            yield depth, batch[is_done], _rerank_shortlist(
                queries[batch[is_done]], vectors, shortlist_mask[is_done], k
            )
        pending = np.concatenate(next_pending)
        prev_depth = depth
        if not len(pending):
            return


def _rerank_shortlist(
    queries: np.ndarray, vectors: np.ndarray, shortlist_mask: np.ndarray, k: int
) -> np.ndarray:
    """Score each query's shortlist exactly and return its top ``k`` indices, sorted by index."""
    query_indices, vector_indices = np.nonzero(shortlist_mask)
    num_products = len(query_indices) * vectors.shape[1]
    batches = np.array_split(
        np.arange(len(query_indices)), 1 + num_products // _BOUNDS_PER_BATCH
    )
    scores = np.concatenate(
        [
            (queries[query_indices[batch]] * vectors[vector_indices[batch]]).sum(1)
            for batch in batches
        ]
    )
    by_score = np.argsort(-scores, kind="stable")
    ranked = vector_indices[
        by_score[np.argsort(query_indices[by_score], kind="stable")]
    ]
    query_starts = query_indices.searchsorted(np.arange(len(queries)))
    return np.sort(ranked[query_starts[:, None] + np.arange(k)])


def _select_top_k(scores: np.ndarray, threshold: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of scores above the threshold, plus the earliest ties up to ``k`` per row."""
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True, dtype=np.int32)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _HITS_SCHEMA.empty_table()
    candidate_table, k = candidate_table.sort_by("vec_id"), min(k, len(candidate_table))
    list_arrays = [
        query_table["query"].combine_chunks(),
        candidate_table["vec"].combine_chunks(),
    ]
    num_dims = max(
        array.value_lengths().to_numpy().max(initial=1) for array in list_arrays
    )
    queries, vectors = (_to_matrix(array, num_dims) for array in list_arrays)
    # Compute bounds in the fastest dtype that represents every integer partial sum exactly.
    score_bound = (np.abs(queries).astype(float) @ np.abs(vectors).max(axis=0)).max()
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
    query_ids = query_table["query_id"].to_numpy()
    vec_ids = candidate_table["vec_id"].to_numpy()
    hits = []
    for _, query_indices, top_indices in no_random_access_top_k(
        queries.astype(dtype), vectors.astype(dtype), k
    ):
        scores = np.einsum("qd,qkd->qk", queries[query_indices], vectors[top_indices])
        columns = [
            np.repeat(query_ids[query_indices], k),
            vec_ids[top_indices].ravel(),
            scores.ravel(),
        ]
        hits.append(pa.table(columns, schema=_HITS_SCHEMA))
    return pa.concat_tables(hits).combine_chunks()


def _to_matrix(list_array: pa.ListArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(list_array), num_dims), np.int64)
    has_value = np.arange(num_dims) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix
