"""Tests with hand-computed results, to catch errors shared by the code and its reference SQL."""

import json
import shutil

import pytest

from reelwright.operators import affinity, cells, pages, popularity, trends
from reelwright.operators.factor_model import FactorModel, evaluate_model
from reelwright.operators.live_lists import GenrePools, genre_recommendations
from reelwright.operators.ratings import user_history
from reelwright.operators.search import search_titles
from reelwright.plans import serving
from reelwright.sources.tables import table_path
from tests.examples import MOVIES, RATINGS
from tests.support import assert_rows

TREND_EVENTS_SCHEMA = (
    "message_id bigint, received_sec bigint, movie_id bigint, title string"
)


@pytest.fixture(scope="module")
def movies(table):
    return table(MOVIES, "movies")


@pytest.fixture(scope="module")
def ratings(table):
    return table(RATINGS, "ratings")


@pytest.fixture(scope="module")
def totals(ratings):
    return popularity.rating_totals(ratings)


@pytest.fixture(scope="module")
def model(table):
    user_factors = [(1, [1, 0]), (2, [0.5, 2])]
    movie_factors = [(1, [4, 1]), (2, [2, 2]), (3, [1, 0.5]), (5, [9, 9])]
    return FactorModel(
        table(user_factors, "user_factors"), table(movie_factors, "movie_factors")
    )


def test_prior_is_mean_of_per_movie_averages(totals):
    weighted_df = popularity.weighted_ratings(totals, floor=2).filter("eligible")
    expected = [(1, 3.375, 3.75), (2, 3.375, 3.4375), (3, 3.375, 2.4375)]
    assert_rows(weighted_df.select("movie_id", "prior", "weighted"), expected)


def test_avg_rating_rounds_half_up(table):
    ratings_df = table([(None, 1, 0.5, None)] * 199 + [(None, 1, 1.0, None)], "ratings")
    assert_rows(
        popularity.rating_totals(ratings_df).select(popularity.avg_rating()), [(0.503,)]
    )


def test_most_rated_returns_no_rows_without_positive_limit(movies, totals):
    view_df = popularity.movies_view(movies, totals)
    assert_rows(
        popularity.most_rated(view_df, 2).select("rank_pos", "movie_id"),
        [(1, 1), (2, 2)],
    )
    assert_rows(popularity.most_rated(view_df, -1), [])


def test_user_history_contains_highly_rated_movies(ratings):
    expected = [(1, 1, 1, 5.0), (1, 2, 2, 4.0), (2, 1, 1, 4.0), (3, 1, 5, 4.5)]
    assert_rows(user_history(ratings, ratings), expected)


def test_profiles_contain_genre_weights_and_all_seen_movies(ratings, movies):
    expected = [
        (1, 3, [1, 2, 3], ["Drama", "Comedy", "Action"], [3.0, 2.0, 1.0]),
        (2, 2, [1, 2], ["Comedy", "Drama"], [1.0, 1.0]),
        (3, 2, [1, 5], [], []),
        (4, 1, [3], [], []),
    ]
    assert_rows(affinity.build_user_profiles(ratings, movies), expected)


def test_live_list_scores_sum_weights_of_matching_genre_pools(ratings, movies):
    recs_df = genre_recommendations(ratings, GenrePools.of(movies)).drop("title")
    user_1_rows = [(1, 1, 7, 4.0), (1, 2, 4, 3.0), (1, 3, 6, 2.0)]
    assert_rows(recs_df, [*user_1_rows, (2, 1, 4, 1.0), (2, 2, 6, 1.0), (2, 3, 7, 1.0)])


def test_seen_movies_count_toward_pool_size(ratings, movies):
    recs_df = genre_recommendations(ratings, GenrePools.of(movies, pool_size=2))
    assert_rows(recs_df.select("user_id", "movie_id"), [(1, 6), (2, 6)])


@pytest.mark.parametrize(
    ("arrived", "expected"),
    [
        (2, [(1, 1, 1.0), (2, 2, 1.0)]),
        (3, [(1, 2, 2.0), (2, 1, 1.0)]),
        (4, [(1, 2, 2.0), (2, 3, 1.0)]),
    ],
)
def test_trending_window_bounds_are_inclusive(table, arrived, expected):
    events = [(1, 0, 1, ""), (2, 100, 2, ""), (3, 21_600, 2, ""), (4, 21_601, 3, "")]
    window_df = trends.filter_latest_window(
        trends.to_trend_counts(table(events[:arrived], TREND_EVENTS_SCHEMA))
    )
    assert_rows(
        trends.rank_trending_movies(window_df).select("rank_pos", "movie_id", "score"),
        expected,
    )


def test_search_is_case_insensitive_and_supports_wildcards(table, movies, totals):
    keywords_df = table([("ROAD",), (" z_ro ",), ("cafe",), (" ",)], "keyword string")
    view_df = popularity.movies_view(movies, totals)
    expected = [("ROAD", 1, 2), ("ROAD", 2, 4), ("z_ro", 1, 3)]
    columns = ["keyword", "rank_pos", "movie_id"]
    assert_rows(search_titles(keywords_df, view_df).select(columns), expected)
    accent_insensitive_df = search_titles(keywords_df, view_df, ignore_accents=True)
    assert_rows(accent_insensitive_df.select(columns), [*expected, ("cafe", 1, 6)])


def test_model_error_excludes_unknown_ids(table, model):
    rows = [
        (1, 1, 4.5, 0),
        (1, 2, 1.0, 0),
        (2, 2, 5.0, 0),
        (9, 1, 3.0, 0),
        (1, 1, None, 0),
    ]
    assert_rows(
        evaluate_model(table(rows, "ratings"), model), [(3, 1, (1.25 / 3) ** 0.5, 0.5)]
    )


def test_lists_round_trip_through_cell_encoding(table):
    entries = [
        ("7", rank * 2, 100 - rank, f'"{rank}"\\', rank / 3, rank)
        for rank in range(1, 13)
    ]
    schema = "row_key string, rank_pos int, movie_id bigint, title string, score double, updated_at long"
    encoded_df = cells.encode_rows(
        table([*entries, ("8", None, None, None, None, 5)], schema)
    )
    expected = [(key, rank // 2, *rest) for key, rank, *rest, _ in entries]
    assert_rows(cells.decode_rows(encoded_df), expected)
    assert_rows(
        encoded_df.filter("row_key = '8'"),
        [("8", [{"name": "rec:updated_at", "content": "5"}])],
    )


def test_cold_start_page_omits_live_list(spark, table, movies, totals):
    speed_rows = [("0", [{"name": "rec:0", "content": '{"movie_id": 7}'}])]
    views = pages.Views.of(
        spark,
        movies=movies,
        popular_movies=popularity.popular_movies(movies, totals, floor=3),
        speed_rows=table(speed_rows, "speed_rows"),
    )
    page_df = pages.recommend_pages(table([(0,), (0,)], "user_id bigint"), views)
    assert_rows(page_df, [(0, "popular", 1, True, 1, MOVIES[0][1], 4.0, MOVIES[0][3])])


def test_all_users_are_cold_start_before_lists_are_written(spark, odd_dir, tmp_path):
    for name in ("movies", "ratings", "page_requests"):
        shutil.copy(table_path(odd_dir, name), tmp_path)
    sections_df = serving.recommend_pages(spark, str(tmp_path)).select(
        "section", "cold_start"
    )
    assert_rows(sections_df.distinct(), [("popular", True)])


def test_pages_render_when_all_views_are_missing(spark, table):
    views = pages.Views.of(spark)
    users_df = table([(5,)], "user_id bigint")
    expected_totals = [("num_movies", 0.0), ("num_ratings", 0.0), ("num_users", 0.0)]
    assert_rows(pages.home_page(views).select("label", "amount"), expected_totals)
    assert_rows(pages.recommend_pages(users_df, views), [])
    payload = json.loads(pages.recommend_payloads(users_df, views).first().payload)
    assert payload == {"user_id": 5, "batch": [], "realtime": []}
