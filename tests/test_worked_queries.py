"""End-to-end query tests on small tables with hand-computed expected results."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from reelwright.plans import catalog, personal, quality, ratings, scoring
from tests.examples import MOVIES, RATINGS
from tests.support import assert_rows, write_tables

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
JANUARY, MARCH = (
    int(datetime(2020, month, 15, tzinfo=UTC).timestamp()) for month in (1, 3)
)

# Mean ratings: 4 for movie 1, 3 for movie 2, and 2 for movie 99, which is not in the catalog.
HIGH_VOLUME_RATINGS = (
    [(1, 1, 4.0, JANUARY)] * 1000
    + [(1, 2, 3.0, MARCH)] * 3000
    + [(1, 99, 2.0, JANUARY)]
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query over the example catalog and the given tables."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, movies=MOVIES, **tables)
    )


def make_message_rows(*payloads: dict) -> list[tuple]:
    return [
        (index, NOON, None, json.dumps(payload))
        for index, payload in enumerate(payloads)
    ]


def make_rating_payload(user_id: int, movie_id: int, rating: float) -> dict:
    return {"userId": user_id, "movieId": movie_id, "rating": rating}


def make_recommendation_rows(*entries: tuple) -> list[tuple]:
    return [(user_id, rank, movie_id, 1.0, NOON) for user_id, rank, movie_id in entries]


def test_batch_list_validation_reports_each_violation(run):
    recs = [
        (1, 1, 1, 2.0, NOON),
        (1, 2, 2, None, NOON),
        (1, 3, 1, 3.0, NOON - timedelta(hours=24)),
        (2, 1, 99, 2.0, NOON - timedelta(hours=24, seconds=1)),
        (2, 3, 2, 2.0, NOON),
    ]
    user_1_errors = ["wrong_length", "repeated_movie", "missing_score", "score_order"]
    user_2_errors = ["wrong_length", "rank_gap", "unknown_movie", "stale"]
    expected = [(1, err, 3) for err in user_1_errors] + [
        (2, err, 2) for err in user_2_errors
    ]
    assert_rows(run(quality.verify_batch_lists, batch_lists=recs), expected)


def test_audit_counts_row_under_every_failed_check(run):
    rows = [(1, 1, 4.0, JANUARY)] * 2 + [(1, 1, 3.25, MARCH), (None, 99, 10.0, MARCH)]
    rows += [(2, 2, None, -5), (None, None, None, None), (None, None, None, None)]
    expected = [(2020, 4, 1, 2, 1, 1, 2), (0, 3, 3, 0, 0, 1, 0)]
    assert_rows(run(ratings.audit_ratings, ratings=rows), expected)


def test_monthly_ranking_uses_cumulative_ratings(run):
    expected = [("2020-01", 1, 1, 4.0, 1000), ("2020-03", 1, 1, 4.0, 1000)]
    expected.append(("2020-03", 2, 2, 3.0, 3000))
    assert_rows(run(catalog.popular_history, ratings=HIGH_VOLUME_RATINGS), expected)


def test_genre_rankings_share_global_prior(run):
    result_df = run(catalog.popular_by_genre, ratings=HIGH_VOLUME_RATINGS).drop(
        "title", "num_ratings"
    )
    expected = [("Comedy", 1, 1, 3.5), ("Drama", 1, 1, 3.5), ("Drama", 2, 2, 3.0)]
    assert_rows(result_df, [*expected, ("Action", 1, 2, 3.0)])


def test_exposure_counts_distinct_users_for_catalog_movies_only(run):
    recs = make_recommendation_rows(
        (1, 2, 1), (1, 5, 1), (2, 20, 1), (2, 1, 4), (2, 21, 2), (3, 1, 99)
    )
    result_df = run(
        quality.catalog_exposure, batch_lists=recs, ratings=[*RATINGS, (1, 99, 3.0, 9)]
    )
    expected = [
        (1, 2, 2, 3, 2 / 3, 3 / 8),
        (2, 0, None, 2, 0.0, 2 / 8),
        (4, 1, 1, 0, 1 / 3, 0.0),
    ]
    assert_rows(result_df.filter("movie_id IN (1, 2, 4)"), expected)
    assert result_df.count() == len(MOVIES)


def test_cold_start_is_avoidable_when_user_has_ratings(run):
    user_ids = [1, 1, 2, 9, None]
    requests = [
        (i, NOON, "/recommend", user_id, None) for i, user_id in enumerate(user_ids)
    ]
    requests += [requests[2], (7, NOON, "/search", 2, "x")]
    requests.append((8, NOON + timedelta(hours=1), "/api/recommend", 9, None))
    tables = {
        "page_requests": requests,
        "batch_lists": make_recommendation_rows((1, 1, 1)),
        "ratings": RATINGS,
    }
    noon_sec = int(NOON.timestamp())
    expected = [(noon_sec, 4, 3, 2, 1, 0.5), (noon_sec + 3600, 1, 1, 1, 0, 1.0)]
    assert_rows(run(quality.cold_start_rate, **tables), expected)


def test_ranking_quality_counts_duplicate_hit_at_best_rank(run):
    rating_rows = [(1, 3, 3.5), (1, 3, 5), (1, 4, 4), (1, 1, 3), (2, 7, 5)]
    events = make_message_rows(*[make_rating_payload(*row) for row in rating_rows])
    recs = make_recommendation_rows(
        (1, 1, 1), (1, 3, 3), (1, 9, 3), (1, 21, 4), (2, 1, 1), (3, 1, 1)
    )
    result_df = run(quality.ranking_quality, batch_lists=recs, topic_messages=events)
    ndcg = (1 / 2) / (1 + 1 / math.log2(3))
    assert_rows(result_df, [(1, 2, 1, 1 / 20, 1 / 2, ndcg), (2, 1, 0, 0.0, 0.0, 0.0)])


def test_co_like_confidence_is_fraction_of_users_who_liked_source_movie(run):
    likes = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (None, 3)]
    rows = [(user_id, movie_id, 4.0, 0) for user_id, movie_id in likes] + [
        (3, 3, 3.5, 0)
    ]
    expected = [
        (1, 1, 2, 2, 2 / 3),
        (1, 2, 3, 1, 1 / 3),
        (2, 1, 1, 2, 1.0),
        (2, 2, 3, 1, 0.5),
    ]
    expected += [(3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0)]
    assert_rows(run(ratings.co_liked_movies, ratings=rows), expected)


def test_cosine_similarity_ignores_magnitude_and_zero_vectors(run):
    vectors = [(1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0])]
    expected = [(1, 1, 2, 1.0), (1, 2, 3, 0.6), (2, 1, 1, 1.0), (2, 2, 3, 0.6)]
    expected += [(3, 1, 1, 0.6), (3, 2, 2, 0.6)]
    assert_rows(run(scoring.similar_movies, movie_factors=vectors), expected)


def test_personalized_trending_excludes_seen_movies_and_ranks_by_affinity(run):
    trends = [
        {"movieId": movie_id, "event_type": "trending"}
        for movie_id in (6, 6, 6, 4, 4, 3, 2, 7)
    ]
    events = make_message_rows(
        make_rating_payload(1, 2, 5), make_rating_payload(2, 5, 5), *trends
    )
    expected = [(1, 1, 7, 4.0, 1.0), (1, 2, 4, 2.0, 2.0), (1, 3, 3, 2.0, 1.0)]
    assert_rows(run(personal.trending_for_you, topic_messages=events), expected)


def test_histogram_ranks_valid_and_off_scale_ratings_in_ascending_order(run):
    values = [
        -3.0,
        -1.0,
        0.0,
        *(step / 3000 for step in range(1, 9000, 2)),
        5.0,
        10.0,
        1e300,
    ]
    rows = [(1, 1, value, JANUARY) for value in [*values, 5.0, None]]
    expected = [
        (rank, value, 1 + (value == 5.0)) for rank, value in enumerate(values, 1)
    ]
    assert_rows(run(catalog.rating_histogram, ratings=rows), expected)
