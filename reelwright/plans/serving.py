"""Serving-layer plans: display cards, pages and API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, unix_seconds, when

from reelwright.distribution.partitioning import repartition_if_small
from reelwright.operators import cells, pages
from reelwright.operators.ratings import user_history
from reelwright.operators.reports import stats_view
from reelwright.plans.batch import USER_HISTORY_SQL
from reelwright.plans.catalog import (
    DATASET_TOTALS_SQL,
    MOVIES_VIEW_SQL,
    POPULAR_MOVIES_SQL,
    dataset_totals,
    movies_view,
    popular_movies,
)
from reelwright.plans.sql_parts import STORED_ENTRIES, epoch_seconds
from reelwright.plans.workspace import create_scratch_store
from reelwright.sources.folders import checkpoint, materialize
from reelwright.sources.tables import read_table, read_table_or_empty


def batch_list_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display cards for the first 20 entries of every stored batch list."""
    movies = materialize(movies_view(spark, data_dir))
    return pages.batch_cards(_read_views(spark, data_dir, movies=movies))


_BATCH_ENTRIES = """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank_pos)::INT AS slot
FROM batch_lists QUALIFY slot <= 20
"""

BATCH_CARDS_SQL = f"""
SELECT user_id, rank_pos, movie_id, score, title, genres, avg_rating, poster_url
FROM ({_BATCH_ENTRIES}) LEFT JOIN ({MOVIES_VIEW_SQL}) USING (movie_id)
"""


def live_list_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display cards for the first 20 entries of every stored live list."""
    return pages.live_cards(_read_views(spark, data_dir))


LIVE_CARDS_SQL = f"""
SELECT try_cast(row_key AS BIGINT) AS user_id, rank_pos, movie_id, entries.title, score,
       nullif(poster_url, '') AS poster_url
FROM ({STORED_ENTRIES}) entries LEFT JOIN movies USING (movie_id)
WHERE user_id >= 0 AND user_id::VARCHAR = row_key AND rank_pos <= 20
"""


def trending_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display cards for the stored trending list, ranked by descending score."""
    return pages.trending_cards(_read_views(spark, data_dir))


TRENDING_CARDS_SQL = f"""
SELECT place AS rank_pos, movie_id, entries.title, score, nullif(poster_url, '') AS poster_url
FROM (SELECT *, row_number() OVER (ORDER BY coalesce(score, 0) DESC, rank_pos)::INT AS place
      FROM ({STORED_ENTRIES}) WHERE row_key = '__TRENDING__') entries
LEFT JOIN movies USING (movie_id) WHERE place <= 40
"""


def popular_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display cards for the 12 popular movies used as the cold-start fallback."""
    popular = popular_movies(spark, data_dir)
    return pages.popular_cards(_read_views(spark, data_dir, popular_movies=popular))


POPULAR_CARDS_SQL = f"""
SELECT * REPLACE (nullif(poster_url, '') AS poster_url)
FROM ({POPULAR_MOVIES_SQL}) WHERE rank_pos <= 12
"""


def history_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display cards for the top-rated movies of every user who has a batch list."""
    return pages.history_cards(
        _read_views(spark, data_dir, user_history=_read_user_history(spark, data_dir))
    )


HISTORY_CARDS_SQL = f"""
SELECT user_id, rank_pos, movie_id, rating, title, genres, poster_url
FROM ({USER_HISTORY_SQL}) LEFT JOIN movies USING (movie_id)
"""


def home_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home page: three dataset totals, 12 popular movies and 24 trending movies."""
    stats = stats_view(dataset_totals(spark, data_dir))
    popular = popular_movies(spark, data_dir)
    return pages.home_page(
        _read_views(spark, data_dir, stats=stats, popular_movies=popular)
    )


HOME_PAGE_SQL = f"""
SELECT 'popular' AS section, rank_pos AS slot, movie_id, title AS label, avg_rating AS amount,
       poster_url
FROM ({POPULAR_CARDS_SQL})
UNION ALL SELECT 'trending', * FROM ({TRENDING_CARDS_SQL}) WHERE rank_pos <= 24
UNION ALL SELECT 'stats', unnest([1, 2, 3]), NULL,
                 unnest(['num_movies', 'num_users', 'num_ratings']),
                 unnest([num_movies, num_users, num_ratings]), NULL
          FROM ({DATASET_TOTALS_SQL})
"""


def recommend_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommendation page for each user who requested it."""
    users = pages.requesting_users(
        read_table(spark, data_dir, "page_requests"), pages.PAGE_ROUTE
    )
    users = checkpoint(users)
    history = user_history(read_table(spark, data_dir, "ratings"), users)
    popular = popular_movies(spark, data_dir)
    views = _read_views(spark, data_dir, user_history=history, popular_movies=popular)
    return pages.recommend_pages(users, views)


RECOMMEND_PAGES_SQL = f"""
WITH visitors AS (
    SELECT DISTINCT user_id, user_id NOT IN (SELECT user_id FROM batch_lists) AS cold_start
    FROM page_requests WHERE route = '/recommend' AND user_id IS NOT NULL
), entries AS (
    SELECT user_id, 'live' AS section, rank_pos AS slot, movie_id, score, title AS stored_title
    FROM ({LIVE_CARDS_SQL})
    UNION ALL SELECT user_id, 'batch', slot, movie_id, score, NULL FROM ({_BATCH_ENTRIES})
    UNION ALL SELECT user_id, 'history', rank_pos, movie_id, rating, NULL FROM ({USER_HISTORY_SQL})
    UNION ALL SELECT user_id, 'popular', rank_pos, movie_id, avg_rating, NULL
              FROM visitors, ({POPULAR_CARDS_SQL})
)
SELECT user_id, section, slot, cold_start, movie_id,
       CASE section WHEN 'live' THEN stored_title ELSE title END AS title,
       score, nullif(poster_url, '') AS poster_url
FROM visitors JOIN entries USING (user_id) LEFT JOIN movies USING (movie_id)
WHERE cold_start = (section = 'popular')
"""


def recommend_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API response, with both batch and live lists, for each user who requested it."""
    users = pages.requesting_users(
        read_table(spark, data_dir, "page_requests"), pages.API_ROUTE
    )
    views = _read_views(
        spark, data_dir, movies=materialize(movies_view(spark, data_dir))
    )
    return pages.recommend_payloads(users, views)


_JSON_SCORE = "if(isfinite(score), score, NULL) AS score"

RECOMMEND_PAYLOADS_SQL = f"""
SELECT user_id, coalesce(batch.ids, []) AS batch_ids, coalesce(live.ids, []) AS live_ids,
       json_object('user_id', user_id, 'batch', coalesce(batch.entries, []),
                   'realtime', coalesce(live.entries, []))::VARCHAR AS payload
FROM (SELECT DISTINCT user_id FROM page_requests WHERE route = '/api/recommend' AND user_id NOTNULL)
LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank_pos) AS ids,
                  list(struct_pack(rank_pos, movie_id, score, title, genres, avg_rating, poster_url)
                       ORDER BY rank_pos) AS entries
           FROM (SELECT * REPLACE ({_JSON_SCORE}) FROM ({BATCH_CARDS_SQL}))
           GROUP BY user_id) batch USING (user_id)
LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank_pos) AS ids,
                  list(struct_pack(movie_id, title, score) ORDER BY rank_pos) AS entries
           FROM ({LIVE_CARDS_SQL}) GROUP BY user_id) live USING (user_id)
"""


def encode_speed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch lists as speed-view rows for a bulk load and return the decoded cells."""
    lists = repartition_if_small(read_table(spark, data_dir, "batch_lists"))
    enriched = pages.with_catalog(lists, read_table(spark, data_dir, "movies"), "title")
    updated_at = unix_seconds("generated_at").alias("updated_at")
    store = create_scratch_store(spark)
    store.replace(
        "rows",
        cells.encode_rows(enriched.select("*", cells.user_row_key(), updated_at)),
    )
    entry_json = when(col("name") != cells.UPDATED_AT_CELL, col("content"))
    entry = from_json(entry_json, "movie_id bigint, title string, score double")
    stored_cells = store.read("rows").select("row_key", inline("cells"))
    return stored_cells.withColumn("entry", entry).select(
        *stored_cells.columns, "entry.*"
    )


SPEED_CELLS_SQL = f"""
SELECT user_id::VARCHAR AS row_key,
       'rec:' || (row_number() OVER (PARTITION BY user_id ORDER BY rank_pos) - 1) AS name,
       to_json(struct_pack(movie_id, title, score))::VARCHAR AS content, movie_id, title, score
FROM (SELECT * REPLACE ({_JSON_SCORE}) FROM batch_lists) LEFT JOIN movies USING (movie_id)
UNION ALL
SELECT user_id::VARCHAR, 'rec:updated_at',
       coalesce({epoch_seconds("max(generated_at)")}, 0)::VARCHAR, NULL, NULL, NULL
FROM batch_lists GROUP BY user_id
"""


def _read_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return user_history(ratings, read_table_or_empty(spark, data_dir, "batch_lists"))


def _read_views(
    spark: SparkSession, data_dir: str, **derived: DataFrame
) -> pages.Views:
    """Read the serving views stored as tables, adding or overriding views from ``derived``."""
    tables = {
        "movies": "movies",
        "user_recommendations": "batch_lists",
        "speed_rows": "speed_rows",
    }
    stored = {
        view: read_table_or_empty(spark, data_dir, table)
        for view, table in tables.items()
    }
    return pages.Views.of(spark, **stored | derived)
