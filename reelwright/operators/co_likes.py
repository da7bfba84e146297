"""Exact co-occurrence counts for liked movies, without materializing a row per pair of likes.

The counts are the product of the user-movie matrix's transpose with the matrix. Each task handles a
block of movies whose counts fit in memory. It streams the baskets of users who liked those movies
and emits only each movie's top co-liked movies. A block popular enough to cause a straggler task is
split by user; only its partial counts are shuffled and summed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    size,
    transform,
)

from reelwright.distribution.partitioning import (
    compute_num_blocks,
    hash_block_id,
    lookup_join,
)
from reelwright.distribution.ranking import top_n_per_group
from reelwright.operators.ratings import LIKE_THRESHOLD, liked_ratings
from reelwright.sources.folders import checkpoint

COUNTS_PER_BLOCK = 8_000_000
MIN_ADDITIONS_PER_SPLIT = 50 * COUNTS_PER_BLOCK

_MIN_COUNTS_PER_TASK = 200_000
_LIKES_AT_ONCE = 2_000_000
_HASH_PRIME = 2**31 - 1


def find_co_liked_movies(
    ratings: DataFrame,
    limit: int = 20,
    like_threshold: float = LIKE_THRESHOLD,
    counts_per_block: int = COUNTS_PER_BLOCK,
    additions_worth_a_split: int = MIN_ADDITIONS_PER_SPLIT,
) -> DataFrame:
    """Return each movie's top co-liked movies, ranked by ``common_users``.

    ``confidence`` is the fraction of users who liked ``movie_id`` that also liked ``other_id``.
    """
    by_user = liked_ratings(ratings, like_threshold).groupBy("user_id")
    baskets = checkpoint(by_user.agg(collect_set("movie_id").alias("liked")))
    partial_counts = compute_partial_counts(
        baskets, limit, counts_per_block, additions_worth_a_split
    )
    pair_counts = partial_counts.groupBy("movie_id", "other_id").agg(
        F.sum("count").alias("common_users")
    )
    # The self-pair sorts first; its count is the number of users who liked the movie.
    sort_keys = [col("other_id") != col("movie_id"), desc("common_users"), "other_id"]
    support_count = F.max("common_users").over(Window.partitionBy("movie_id"))
    return (
        top_n_per_group(pair_counts, ["movie_id"], sort_keys, limit + 1, "place")
        .withColumns(
            {
                "rank_pos": col("place") - 1,
                "confidence": col("common_users") / support_count,
            }
        )
        .filter(col("rank_pos") > 0)
        .select("movie_id", "rank_pos", "other_id", "common_users", "confidence")
    )


def compute_partial_counts(
    baskets: DataFrame, limit: int, counts_per_block: int, additions_worth_a_split: int
) -> DataFrame:
    """Compute each task's ``count`` of common users per ``movie_id`` and ``other_id``.

    An unsplit block emits at most ``limit + 1`` rows per movie, while each task of a split block
    emits all of its counts. Split blocks use at most four tasks per core in total, regardless of
    the number of baskets.
    """
    spark = baskets.sparkSession
    likes = baskets.select(
        explode("liked").alias("movie_id"), size("liked").alias("size")
    )
    movie_costs = checkpoint(
        likes.groupBy("movie_id").agg(F.sum("size").alias("additions"))
    )
    max_pairs = (
        movie_costs.agg(F.sum(least("additions", lit(movie_costs.count())))).first()[0]
        or 0
    )
    num_blocks = compute_num_blocks(
        spark, max_pairs, counts_per_block, _MIN_COUNTS_PER_TASK
    )
    block_costs = dict(
        movie_costs.groupBy(_movie_block_id(col("movie_id"), num_blocks))
        .sum("additions")
        .collect()
    )
    balanced_task_cost = sum(block_costs.values()) / (
        2 * spark.sparkContext.defaultParallelism
    )
    target_task_cost = max(additions_worth_a_split, balanced_task_cost)
    splits = np.array(
        [
            math.ceil(block_costs.get(block, 1) / target_task_cost)
            for block in range(num_blocks)
        ]
    )
    layout = {
        "block": np.arange(num_blocks),
        "splits": splits,
        "first": splits.cumsum() - splits,
    }

    def count_co_likes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _BlockCounts(num_blocks)
        for chunk in _chunk_batches(batches):
            counts.add(chunk)
        yield from counts.rows(limit if splits[counts.block] == 1 else None)

    block_ids = array_distinct(
        transform("liked", lambda movie_id: _movie_block_id(movie_id, num_blocks))
    )
    replicated_baskets = baskets.withColumn("block", explode(block_ids))
    block_lookup = spark.createDataFrame(pa.table(layout))
    partition_id = (
        col("first") + hash_block_id(_HASH_PRIME, "user_id") % col("splits")
    ).cast("int")
    return (
        lookup_join(replicated_baskets, block_lookup, "block", at_most_rows=num_blocks)
        .repartitionById(int(splits.sum()), partition_id)
        .select("block", "liked")
        .mapInArrow(count_co_likes, "movie_id bigint, other_id bigint, count bigint")
    )


def _movie_block_id(
    movie_ids: Column | np.ndarray, num_blocks: int
) -> Column | np.ndarray:
    """Map movie ids to block ids using a hash that gives the same result in Spark and NumPy."""
    return (
        (movie_ids % _HASH_PRIME + _HASH_PRIME)
        * 1_583_458_089
        % _HASH_PRIME
        % num_blocks
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_likes = [], 0
    for batch in batches:
        buffer.append(batch)
        num_likes += len(batch["liked"].values)
        if num_likes >= _LIKES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_likes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _BlockCounts:
    """Running co-occurrence counts between one block's movies and their co-liked movies.

    Movies are identified by their index in ``movie_ids``, which grows as new ids are encountered.
    """

    def __init__(self, num_blocks: int):
        self.blocks, self.block = num_blocks, 0
        self.movie_ids = np.zeros(0, np.int64)
        self.partners: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, baskets: pa.Table) -> None:
        """Update the counts from a chunk of baskets, processing the block's movies one at a time."""
        self.block = baskets["block"][0].as_py()
        liked_ids = pc.list_flatten(baskets["liked"])
        self.movie_ids = np.append(
            self.movie_ids, np.setdiff1d(liked_ids.unique(), self.movie_ids)
        )
        liked_indices = pc.index_in(liked_ids, pa.array(self.movie_ids)).to_numpy()
        basket_sizes = pc.list_value_length(baskets["liked"]).to_numpy()
        basket_ends = basket_sizes.cumsum()
        in_block_positions = np.flatnonzero(
            (_movie_block_id(self.movie_ids, self.blocks) == self.block)[liked_indices]
        )
        in_block_positions = in_block_positions[
            np.argsort(liked_indices[in_block_positions])
        ]
        movie_indices, movie_starts = np.unique(
            liked_indices[in_block_positions], return_index=True
        )
        for movie_index, basket_indices in zip(
            movie_indices,
            np.split(
                basket_ends.searchsorted(in_block_positions, "right"), movie_starts[1:]
            ),
        ):
            offsets = np.repeat(
                basket_ends[basket_indices] - basket_sizes[basket_indices].cumsum(),
                basket_sizes[basket_indices],
            )
            co_liked_indices = liked_indices[offsets + np.arange(len(offsets))]
            counts = np.bincount(co_liked_indices, minlength=len(self.movie_ids))
            if movie_index in self.partners:
                other_indices, prev_counts = self.partners[movie_index]
                counts[other_indices] += prev_counts
            other_indices = np.flatnonzero(counts > 0).astype(np.int32)
            self.partners[movie_index] = other_indices, counts[other_indices]

    def rows(self, limit: int | None) -> Iterator[pa.RecordBatch]:
        """Yield each movie's self-pair and top ``limit`` pairs, or all pairs if ``limit`` is None."""
        buffer, num_rows = [], 0
        while self.partners:
            movie_index, (other_indices, counts) = self.partners.popitem()
            if limit is not None and len(other_indices) > limit + 1:
                candidates = np.flatnonzero(
                    counts >= np.partition(counts, -limit - 1)[-limit - 1]
                )
                sort_keys = (
                    self.movie_ids[other_indices[candidates]],
                    -counts[candidates],
                    other_indices[candidates] != movie_index,
                )
                top_positions = candidates[np.lexsort(sort_keys)[: limit + 1]]
                other_indices = other_indices[top_positions]
                counts = counts[top_positions]
            columns = np.broadcast_arrays(
                self.movie_ids[movie_index], self.movie_ids[other_indices], counts
            )
            buffer.append(np.stack(columns))
            num_rows += len(other_indices)
            if num_rows >= _MIN_COUNTS_PER_TASK or not self.partners:
                yield pa.record_batch(
                    list(np.hstack(buffer)), ["movie_id", "other_id", "count"]
                )
                buffer, num_rows = [], 0
