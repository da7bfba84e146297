"""Tests that approximate and randomized queries stay within their error bounds."""

import numpy as np
import pytest
from reelwright.operators.factor_model import FactorModel
from reelwright.operators.ratings import with_split_label
from reelwright.plans import ratings
from reelwright.plans.scoring import approx_recommend_all
from reelwright.plans.sql_parts import COMPLETE_RATINGS, MOVIE_GENRES, RATING_DATE
from reelwright.sources.tables import read_table
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["odd_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_close(approx_rows, exact_rows):
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, expected) in zip(approx_rows, exact_rows):
        assert abs(estimate - expected) <= max(2, 0.05 * expected)


def test_approx_movie_audience_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT movie_id, count(*), count(DISTINCT user_id) FROM ({COMPLETE_RATINGS}) GROUP BY 1
    """
    approx_df = ratings.approx_movie_audience(spark, data_dir)
    assert_last_column_close(
        to_sorted_tuples(approx_df), to_sorted_tuples(run_sql(exact_sql, data_dir))
    )


def test_approx_genre_audience_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT genre, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, year({RATING_DATE}) AS year FROM ({COMPLETE_RATINGS}) WHERE year NOTNULL)
        JOIN ({MOVIE_GENRES}) USING (movie_id) GROUP BY GROUPING SETS ((genre, year), (genre))
    """
    approx_df = ratings.approx_genre_audience(spark, data_dir)
    assert_last_column_close(
        to_sorted_tuples(approx_df), to_sorted_tuples(run_sql(exact_sql, data_dir))
    )


def test_approx_activity_quantiles_are_within_tolerance(spark, data_dir):
    rows = to_sorted_tuples(ratings.approx_activity_quantiles(spark, data_dir))
    for entity in ("user", "movie"):
        exact_table = run_sql(
            f"SELECT count(*) FROM ({COMPLETE_RATINGS}) GROUP BY {entity}_id", data_dir
        )
        counts = exact_table.column(0).to_numpy()
        entity_rows = [row[1:] for row in rows if row[0] == entity]
        assert [row[0] for row in entity_rows] == (
            [10, 25, 50, 75, 90, 99] if len(counts) else []
        )
        for percentile, population, value in entity_rows:
            assert population == len(counts) and value in counts
            assert np.mean(counts < value) <= percentile / 100 + 0.001
            assert np.mean(counts <= value) >= percentile / 100 - 0.001


def test_train_test_split_is_complete_unbiased_and_independent_of_partitioning(
    spark, sample_dir
):
    ratings_df = read_table(spark, sample_dir, "ratings")
    split_df = ratings.split_ratings(spark, sample_dir)
    assert (
        split_df.count() == ratings_df.count()
        and split_df.drop("side").exceptAll(ratings_df).isEmpty()
    )
    assert split_df.exceptAll(with_split_label(ratings_df.repartition(5))).isEmpty()
    split_pdf = split_df.toPandas().assign(
        test=lambda pdf: pdf.side == "test", everything=1
    )
    for key in ("everything", "user_id", "movie_id", "rating"):
        groups = split_pdf.groupby(key).test.agg(["mean", "size"]).query("size >= 1000")
        assert (
            len(groups)
            and (abs(groups["mean"] - 0.2) < 0.01 + 3 / groups["size"] ** 0.5).all()
        )


def compute_top_k_precision(model, recommendations_df):
    user_factors = dict(to_sorted_tuples(model.users))
    movie_factors = dict(to_sorted_tuples(model.movies))
    movie_matrix = np.array(list(movie_factors.values()))
    thresholds = {
        user: np.sort(movie_matrix @ vector)[-20]
        for user, vector in user_factors.items()
    }
    rows = to_sorted_tuples(recommendations_df)
    assert [row[:2] for row in rows] == [
        (user, rank) for user in user_factors for rank in range(1, 21)
    ]
    exact_scores = np.array(
        [np.dot(user_factors[user], movie_factors[movie]) for user, _, movie, _ in rows]
    )
    assert np.abs(exact_scores - [row[3] for row in rows]).max() <= 0.00005 + 1e-12
    return np.mean(
        exact_scores >= np.array([thresholds[row[0]] for row in rows]) - 1e-12
    )
