"""Validation, ranking quality and coverage metrics for the stored batch lists."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import list_quality
from reelwright.operators.events import decode_ratings
from reelwright.plans.catalog import MOVIES_VIEW_SQL, rating_totals
from reelwright.plans.sql_parts import (
    COMPLETE_RATINGS,
    RATING_EVENTS,
    RECOMMEND_REQUESTS,
    SHOWN_MOVIES,
    epoch_seconds,
)
from reelwright.sources.tables import read_table


def verify_batch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation failures in each user's stored list, for review before serving."""
    lists = read_table(spark, data_dir, "batch_lists")
    return list_quality.list_faults(lists, read_table(spark, data_dir, "movies"))


LIST_VIOLATIONS_SQL = """
WITH entries AS (
    SELECT *, if(isnan(score), NULL, score) AS known_score,
           lag(known_score IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY rank_pos) AS before,
           epoch_us(max(generated_at) OVER ()) - epoch_us(generated_at) AS age
    FROM batch_lists
), checks AS (
    SELECT user_id, count(*) AS list_length, count(*) <> 20 AS wrong_length,
           list(rank_pos ORDER BY rank_pos) <> range(1, count(*) + 1) AS rank_gap,
           count(DISTINCT movie_id) < count(*) AS repeated_movie,
           bool_or(movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           bool_or(known_score IS NULL) AS missing_score,
           bool_or(known_score > before) AS score_order,
           bool_or(age IS NULL OR age > 86400e6) AS stale
    FROM entries GROUP BY user_id
)
SELECT user_id, fault, list_length
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (user_id, list_length)) INTO NAME fault VALUE applies)
WHERE applies
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 20 per list against the user's subsequent likes."""
    ratings = decode_ratings(read_table(spark, data_dir, "topic_messages"))
    return list_quality.ranking_quality(
        read_table(spark, data_dir, "batch_lists"), ratings
    )


RANKING_QUALITY_SQL = f"""
SELECT user_id, liked, hits, hits / 20 AS precision_at_20, hits / liked AS recall_at_20,
       gain / list_sum([1 / log2(place + 1) FOR place IN range(1, least(liked, 20) + 1)])
           AS ndcg_at_20
FROM (SELECT user_id, count(*) AS liked, count(rank_pos) AS hits,
             coalesce(sum(1 / log2(rank_pos + 1)), 0) AS gain
      FROM (SELECT DISTINCT user_id, movie_id FROM ({RATING_EVENTS}) WHERE rating >= 3.5)
      LEFT JOIN ({SHOWN_MOVIES}) USING (user_id, movie_id)
      WHERE user_id IN (SELECT user_id FROM ({SHOWN_MOVIES})) GROUP BY user_id)
"""


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's recommendation and rating counts to measure coverage and bias."""
    lists, movies = (
        read_table(spark, data_dir, name) for name in ("batch_lists", "movies")
    )
    return list_quality.catalog_exposure(lists, rating_totals(spark, data_dir), movies)


CATALOG_EXPOSURE_SQL = f"""
SELECT *, coalesce(num_users / nullif(sum(num_users) OVER (), 0), 0) AS exposure_share,
       coalesce(num_ratings / nullif(sum(num_ratings) OVER (), 0), 0) AS rating_share
FROM (SELECT movie_id, count(user_id) AS num_users, min(rank_pos) AS best_rank, num_ratings
      FROM ({MOVIES_VIEW_SQL}) LEFT JOIN ({SHOWN_MOVIES}) USING (movie_id) GROUP BY ALL)
"""


def cold_start_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly cold-start requests (no list) and the avoidable ones (user has ratings)."""
    tables = ("page_requests", "batch_lists", "ratings")
    return list_quality.cold_start_rate(
        *[read_table(spark, data_dir, name) for name in tables]
    )


COLD_START_RATE_SQL = f"""
SELECT hour_start, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (cold) AS cold_requests,
       count(*) FILTER (cold AND has_ratings) AS avoidable_requests,
       cold_requests / requests AS cold_share
FROM (SELECT user_id, floor({epoch_seconds("requested_at")} / 3600)::BIGINT * 3600 AS hour_start,
             user_id NOT IN (SELECT user_id FROM batch_lists) AS cold,
             user_id IN (SELECT user_id FROM ({COMPLETE_RATINGS})) AS has_ratings
      FROM ({RECOMMEND_REQUESTS}))
GROUP BY hour_start
"""
