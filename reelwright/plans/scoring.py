"""Predictions and recommendations from the model saved in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.models import refresh_lists
from reelwright.operators import factor_model, scoring
from reelwright.operators.pages import API_ROUTE, PAGE_ROUTE, requesting_users
from reelwright.operators.popularity import eligible_movies
from reelwright.operators.ratings import complete_ratings
from reelwright.plans.catalog import RATING_TOTALS_SQL, rating_totals
from reelwright.plans.sql_parts import (
    COMPLETE_RATINGS,
    RECOMMEND_REQUESTS,
    dot,
    rounded,
)
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.folders import scratch_folder
from reelwright.sources.tables import read_table
from reelwright.sources.versioned import VersionedTable


def read_model(spark: SparkSession, data_dir: str) -> factor_model.FactorModel:
    """Load the model from the user and movie factor tables."""
    user_factors = read_table(spark, data_dir, "user_factors")
    return factor_model.FactorModel(
        user_factors, read_table(spark, data_dir, "movie_factors")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each distinct rated user-movie pair that the model covers."""
    pairs = (
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").distinct()
    )
    return factor_model.predict(pairs, read_model(spark, data_dir))


PREDICTED_RATINGS_SQL = f"""
SELECT user_id, movie_id, {dot("u.features", "m.features")} AS prediction
FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""


def model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's coverage, RMSE and MAE on the ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return factor_model.evaluate_model(ratings, read_model(spark, data_dir))


MODEL_ERROR_SQL = f"""
SELECT count(error) AS scored, count(*) - count(error) AS dropped,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT prediction - rating AS error
      FROM ({COMPLETE_RATINGS}) LEFT JOIN ({PREDICTED_RATINGS_SQL}) USING (user_id, movie_id))
"""


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 movies for every user in the model."""
    return scoring.recommend(read_model(spark, data_dir))


def _recommendations_sql(condition: str) -> str:
    return f"""
SELECT user_id, rank_pos, movie_id, {rounded("product", 4)} AS score
FROM (SELECT user_id, movie_id, {dot("u.features", "m.features")} AS product,
             row_number() OVER (PARTITION BY user_id ORDER BY product DESC, movie_id)::INT
                 AS rank_pos
      FROM user_factors u, movie_factors m WHERE {condition} QUALIFY rank_pos <= 20)
"""


RECOMMEND_ALL_SQL = _recommendations_sql("true")


def recommend_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 movies for each user who requested recommendations."""
    users = requesting_users(
        read_table(spark, data_dir, "page_requests"), PAGE_ROUTE, API_ROUTE
    )
    return scoring.recommend(read_model(spark, data_dir), users=users)


RECOMMEND_REQUESTED_SQL = _recommendations_sql(
    f"user_id IN (SELECT user_id FROM ({RECOMMEND_REQUESTS}))"
)


def recommend_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top 20 among movies with at least 1,000 ratings."""
    candidates = eligible_movies(rating_totals(spark, data_dir))
    return scoring.recommend(read_model(spark, data_dir), candidates=candidates)


RECOMMEND_ELIGIBLE_SQL = _recommendations_sql(
    f"movie_id IN (SELECT movie_id FROM ({RATING_TOTALS_SQL}) WHERE num_ratings >= 1000)"
)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top 20 among movies they have not rated."""
    seen = complete_ratings(read_table(spark, data_dir, "ratings"))
    return scoring.recommend(read_model(spark, data_dir), seen=seen)


RECOMMEND_UNSEEN_SQL = _recommendations_sql(
    f"""NOT EXISTS (FROM ({COMPLETE_RATINGS}) seen
                    WHERE seen.user_id = u.user_id AND seen.movie_id = m.movie_id)"""
)


def approx_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 20 by scoring only movies that tend to rank highly."""
    model = read_model(spark, data_dir)
    return scoring.recommend(model, candidates=scoring.shortlist(model))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest movies by cosine similarity, for a more-like-this section."""
    return scoring.similar_movies(read_table(spark, data_dir, "movie_factors"))


SIMILAR_MOVIES_SQL = f"""
WITH sized AS (SELECT *, sqrt({dot("features", "features")}) AS norm FROM movie_factors),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
           {dot("a.features", "b.features")} / (a.norm * b.norm) AS cosine
    FROM sized a, sized b WHERE a.movie_id <> b.movie_id AND a.norm > 0 AND b.norm > 0
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 6) DESC, similar_id)::INT
           AS rank_pos,
       similar_id, round(cosine, 6) AS similarity
FROM cosines QUALIFY rank_pos <= 20
"""


def refresh_batch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the model's users into a copy of the stored lists and report changes per user."""
    lists_table = VersionedTable(
        spark, scratch_folder(spark), TABLE_SCHEMAS["batch_lists"]
    )
    lists_table.replace(read_table(spark, data_dir, "batch_lists"))
    return refresh_lists(lists_table, read_model(spark, data_dir))


LIST_CHANGES_SQL = f"""
WITH sides AS (
    SELECT user_id, features IS NOT NULL AS has_vector, coalesce(stored.ids, []) AS before,
           CASE WHEN has_vector THEN coalesce(fresh.ids, []) ELSE before END AS after
    FROM (SELECT user_id, list(DISTINCT movie_id) AS ids FROM batch_lists GROUP BY ALL) stored
    FULL JOIN user_factors USING (user_id)
    LEFT JOIN (SELECT user_id, list(movie_id) AS ids FROM ({RECOMMEND_ALL_SQL}) GROUP BY ALL) fresh
        USING (user_id)
)
SELECT user_id,
       CASE WHEN NOT has_vector THEN 'kept' WHEN before = [] THEN 'inserted'
            ELSE 'replaced' END AS action,
       len(before) AS old_movies, len(after) AS new_movies,
       len(list_intersect(before, after)) AS retained
FROM sides
"""
