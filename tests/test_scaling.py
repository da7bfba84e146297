"""Tests that large-input code paths return the same results and that query plans stay efficient."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, repeat, right

from reelwright.distribution import ranking, running
from reelwright.distribution.partitioning import (
    BROADCAST_LIMIT_BYTES,
    KeySet,
    broadcast_if_small,
    fits_broadcast,
    filter_by_keys,
    lookup_join,
    salted_join,
    estimate_size_in_bytes,
    repartition_if_small,
)
from reelwright.operators import co_likes
from reelwright.operators.bursts import compute_trend_scores
from reelwright.operators.co_likes import find_co_liked_movies
from reelwright.operators.events import decode_ratings, decode_trends
from reelwright.operators.live_lists import GenrePools
from reelwright.operators.pages import Views, batch_cards
from reelwright.operators.replay import replay_live_lists
from reelwright.operators.search import search_titles
from reelwright.plans import catalog, feed, serving
from reelwright.plans.personal import REPLAYED_LISTS_SQL
from reelwright.plans.ratings import CO_LIKED_MOVIES_SQL
from reelwright.plans.scoring import RECOMMEND_UNSEEN_SQL
from reelwright.plans.trends import TREND_SCORES_SQL
from reelwright.sources.folders import materialize
from reelwright.sources.stores import FolderStore
from reelwright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_no_python_execution,
    assert_rows,
    get_physical_plan,
    count_rows_scanned,
    to_sorted_tuples,
)


def test_co_likes_match_sql_across_many_blocks_and_splits(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings")
    co_liked_df = find_co_liked_movies(
        ratings_df, counts_per_block=300, additions_worth_a_split=1
    )
    assert_matches_sql(co_liked_df, CO_LIKED_MOVIES_SQL, odd_dir)


def test_co_likes_emit_only_top_k_except_for_skewed_block(table, monkeypatch):
    # Skew both keys: every user likes movie -1, and user 0 likes every movie.
    rng, movie_ids = Random(5), range(-1, 199)
    baskets = [list(movie_ids)] + [
        [-1, *rng.sample(movie_ids[1:], 9)] for _ in range(30_000)
    ]
    monkeypatch.setattr(co_likes, "_LIKES_AT_ONCE", 1000)
    baskets_df = table(enumerate(baskets), "user_id bigint, liked array<bigint>")
    partial_counts_df = co_likes.compute_partial_counts(baskets_df, 3, 2000, 300_000)
    assert partial_counts_df.rdd.getNumPartitions() > 20
    # Allow four rows per movie, plus all counts for the hot movie's block from each of its two tasks.
    assert partial_counts_df.count() <= 4 * len(movie_ids) + 2 * 15 * len(movie_ids)

    pair_counts = Counter(
        pair for basket in baskets for pair in product(basket, repeat=2)
    )
    expected = [
        (movie, rank, other, -neg_count, -neg_count / pair_counts[movie, movie])
        for movie in movie_ids
        for rank, (neg_count, other) in enumerate(
            sorted(
                (-pair_counts[movie, other], other)
                for other in movie_ids
                if other != movie
            )[:3],
            1,
        )
    ]
    ratings_df = baskets_df.selectExpr(
        "user_id", "explode(liked) AS movie_id", "5d AS rating"
    )
    assert_rows(find_co_liked_movies(ratings_df, 3, 4.0, 2000, 300_000), expected)


def test_replay_matches_sql_when_users_span_many_slices(spark, odd_dir):
    events_df = decode_ratings(read_table(spark, odd_dir, "topic_messages"))
    pools = GenrePools.of(read_table(spark, odd_dir, "movies"))
    replayed_df = replay_live_lists(events_df, pools, events_per_slice=9)
    assert_matches_sql(replayed_df, REPLAYED_LISTS_SQL, odd_dir)
    assert_no_python_execution(replayed_df)


def test_trend_scores_match_sql_when_movies_span_many_slices(spark, odd_dir):
    events_df = decode_trends(read_table(spark, odd_dir, "topic_messages"))
    assert_matches_sql(
        compute_trend_scores(events_df, events_per_slice=9), TREND_SCORES_SQL, odd_dir
    )


def test_search_does_not_truncate_long_keywords_or_titles(table):
    prefix = "".join(Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    titles = [(1, prefix + "end", 0), (2, prefix + "fin", 0)]
    movies_df = table(titles, "movie_id bigint, title string, num_ratings bigint")
    keywords_df = table(
        [(prefix + "end",), (prefix + "%_n",), (prefix + "x",)], "keyword string"
    )
    matches_df = search_titles(keywords_df, movies_df).select(
        right("keyword", lit(3)), "movie_id"
    )
    assert_rows(matches_df, [("end", 1), ("%_n", 1), ("%_n", 2)])


def test_running_aggregates_accumulate_across_slices_for_skewed_key(table):
    rng = Random(2)
    rows = [
        (0 if step % 2 else rng.randrange(9), step, rng.randrange(50))
        for step in range(400)
    ]
    sliced_df = table(rows, "key int, step int, value int").withColumn(
        "slice", col("step") / 37
    )
    sliced_df = sliced_df.withColumn("slice", floor("slice"))
    result_df = running.with_preceding_sum(
        sliced_df, "total", col("value"), ["key"], ["step"]
    )
    result_df = running.with_preceding_max(
        result_df, "peak", col("value"), ["key"], ["step"]
    )
    expected, preceding_values = [], defaultdict(list)
    for key, step, value in rows:
        expected.append(
            (step, sum(preceding_values[key]), max(preceding_values[key], default=None))
        )
        preceding_values[key].append(value)
    assert_rows(result_df.select("step", "total", "peak"), expected)


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    df = spark.range(9000).withColumn("key", col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["key"], ["id"], 1500)
    assert_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(3000)])


@pytest.mark.parametrize("limit", [0, 10, 700, 2000, 5500, 9000])
def test_smallest_n_rows_handles_nulls_and_many_duplicates(table, limit):
    rng = Random(3)
    values = [None, *range(40)]
    rows = [(rng.choice(values), rng.choice(values)) for _ in range(4000)] + [
        (12, None)
    ] * 2000
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or 0) for value in row]
    )
    assert_rows(
        ranking.smallest_n_rows(table(rows, "a bigint, b bigint"), limit),
        sorted_rows[:limit],
    )


def test_broadcast_if_small_respects_size_limit(spark):
    def is_broadcast(num_rows, bound=None):
        lookup_df = broadcast_if_small(spark.range(num_rows), bound)
        return "Broadcast" in get_physical_plan(
            spark.range(10**10).join(lookup_df, "id")
        )

    assert is_broadcast(BROADCAST_LIMIT_BYTES // 64)
    assert not is_broadcast(BROADCAST_LIMIT_BYTES)
    assert is_broadcast(BROADCAST_LIMIT_BYTES, bound=100)


def test_highly_compressed_large_table_is_not_broadcast(spark):
    padded_df = spark.range(40_000).withColumn("text", repeat(lit("x"), 1000))
    materialized_df = materialize(padded_df)
    assert estimate_size_in_bytes(materialized_df) < BROADCAST_LIMIT_BYTES / 100
    assert not fits_broadcast(materialized_df) and fits_broadcast(
        materialized_df.select("id")
    )
    large_df = spark.range(10**10)
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(materialized_df), "id")
    )
    assert "_salt" in get_physical_plan(
        lookup_join(spark.range(10), materialized_df, "id")
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_top_n_for_keys_handles_small_and_large_key_sets(spark, is_small):
    df = spark.range(90_000).selectExpr("id % 30000 AS key", "id")
    key_set = replace(KeySet.of(df.filter("key % 2 = 1"), "key"), is_small=is_small)
    top_df = ranking.top_n_for_keys(df, key_set, [desc("id")], 1)
    assert_rows(top_df, [(key, key + 60_000, 1) for key in range(1, 30_000, 2)])
    assert "Partial" in get_physical_plan(top_df)


def test_filter_by_keys_avoids_shuffling_large_table_for_few_keys(spark):
    keys_df = spark.range(10**7).filter("id % 1000000 = 0")
    plan = get_physical_plan(filter_by_keys(spark.range(10**10), keys_df, "id"))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") <= 1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 300), 7) AS key", "id"
    )
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS value")
    assert_rows(
        salted_join(skewed_df, lookup_df, "key", how),
        to_sorted_tuples(skewed_df.join(lookup_df, "key", how)),
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(100_000)))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**10))
    )


def test_popular_movies_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(catalog.popular_movies(spark, sample_dir))
    assert "struct<movie_id:bigint,rating:double>" in plan
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "rangepartitioning" not in plan


def test_history_cards_pushes_filter_and_limit_below_shuffle(spark, sample_dir):
    plan = get_physical_plan(serving.history_cards(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan
    assert "rated_at" not in plan
    assert plan.index("row_number(), 10, Partial") < plan.index("LeftSemi")


def test_batch_cards_for_few_users_avoids_full_scan(spark, table, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    recommendations_df = spark.range(1_000_000).selectExpr(
        "id DIV 10 AS user_id", "int(id % 10) AS rank_pos"
    )
    store.replace(
        "user_recommendations",
        recommendations_df.orderBy(F.hash("user_id")).coalesce(4),
    )
    spark.sparkContext.setJobGroup("cards", "three users")
    users_df = table([(5,), (50_000,), (99_999,)], "user_id bigint")
    assert len(batch_cards(Views.load(store), users_df).collect()) == 30
    spark.sparkContext.setJobGroup("tests", "everything else")
    assert 0 < count_rows_scanned(spark, "cards") < 50_000


def test_feed_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(feed.match_feed_titles(spark, sample_dir)).count("from_json")
        == 1
    )
