"""Genre affinity, live lists and the speed layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from reelwright.operators import affinity, live_lists, replay, trends
from reelwright.operators.cells import decode_rows
from reelwright.operators.events import (
    decode_events,
    decode_ratings,
    rating_events,
    trend_events,
)
from reelwright.plans.sql_parts import (
    COMPLETE_RATINGS,
    MOVIE_GENRES,
    RATING_EVENTS,
    STORED_ENTRIES,
    rounded,
)
from reelwright.plans.trends import TRENDING_LIST_SQL
from reelwright.plans.workspace import run_once_options
from reelwright.sources.folders import checkpoint, scratch_folder
from reelwright.sources.tables import read_table, stream_table, table_path
from reelwright.sources.topics import FolderTopic
from reelwright.streaming import personal, speed_layer


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pool for live lists: the first 500 catalog movies of each genre."""
    return live_lists.genre_index(read_table(spark, data_dir, "movies"))


GENRE_INDEX_SQL = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY movie_id)::INT AS rank_pos,
       movie_id, title
FROM ({MOVIE_GENRES}) JOIN movies USING (movie_id) QUALIFY rank_pos <= 500
"""


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's ranked genre weights from their rating events."""
    movies = read_table(spark, data_dir, "movies")
    return affinity.compute_genre_affinity(
        decode_ratings(_read_messages(spark, data_dir)), movies
    )


def _affinity_sql(ratings_sql: str) -> str:
    return f"""
SELECT user_id, genre, sum(rating - 3) AS weight,
       row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, genre)::INT AS genre_rank,
       genre_rank <= 3 AS favourite
FROM ({ratings_sql}) JOIN ({MOVIE_GENRES}) USING (movie_id) WHERE rating >= 3.5 GROUP BY user_id, genre
"""


GENRE_AFFINITY_SQL = _affinity_sql(RATING_EVENTS)


def genre_recommendations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all users' live lists from the full rating history to backfill an empty speed view."""
    pools = live_lists.GenrePools.of(read_table(spark, data_dir, "movies"))
    return live_lists.genre_recommendations(
        read_table(spark, data_dir, "ratings"), pools
    )


def _live_lists_sql(ratings_sql: str) -> str:
    return f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank_pos,
       movie_id, title, score
FROM (SELECT user_id, movie_id, {rounded("sum(weight)", 3)} AS score
      FROM ({_affinity_sql(ratings_sql)}) JOIN ({GENRE_INDEX_SQL}) USING (genre)
      WHERE favourite GROUP BY user_id, movie_id)
JOIN movies USING (movie_id) ANTI JOIN ({ratings_sql}) USING (user_id, movie_id)
QUALIFY rank_pos <= 20
"""


BACKFILLED_LISTS_SQL = _live_lists_sql(COMPLETE_RATINGS)


def stream_genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each user's final list of unseen movies in their top genres."""
    target = personal.live_lists_table(spark, scratch_folder(spark))
    messages = stream_table(spark, data_dir, "topic_messages")
    movies = read_table(spark, data_dir, "movies")
    personal.start_live_lists(messages, movies, target, run_once_options(spark)).wait()
    return target.read().select("user_id", inline("entries"))


LIVE_LISTS_SQL = _live_lists_sql(RATING_EVENTS)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each user's final genre weights and seen movies."""
    target = personal.profiles_table(spark, scratch_folder(spark))
    messages = stream_table(spark, data_dir, "topic_messages")
    movies = read_table(spark, data_dir, "movies")
    personal.start_user_profiles(
        messages, movies, target, run_once_options(spark)
    ).wait()
    return target.read()


USER_PROFILES_SQL = f"""
SELECT user_id, num_events, seen, coalesce(genres, []) AS genres, coalesce(weights, []) AS weights
FROM (SELECT user_id, count(*) AS num_events, list_sort(list(DISTINCT movie_id)) AS seen
      FROM ({RATING_EVENTS}) GROUP BY user_id)
LEFT JOIN (SELECT user_id, list(genre ORDER BY genre_rank) AS genres,
                  list(weight ORDER BY genre_rank) AS weights
           FROM ({GENRE_AFFINITY_SQL}) GROUP BY user_id) USING (user_id)
"""


def replay_live_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating event with the movie's rank, if any, on the user's preceding live list."""
    pools = live_lists.GenrePools.of(read_table(spark, data_dir, "movies"))
    return replay.replay_live_lists(
        decode_ratings(_read_messages(spark, data_dir)), pools
    )


# Treat each event as a synthetic user whose ratings are the real user's earlier events.
REPLAYED_LISTS_SQL = f"""
WITH events AS ({RATING_EVENTS}),
earlier AS (
    SELECT now.message_id AS user_id, past.movie_id, past.rating
    FROM events now JOIN events past USING (user_id) WHERE past.message_id < now.message_id
)
SELECT message_id, events.user_id, events.movie_id, rating, count(rank_pos)::INT AS list_length,
       min(rank_pos) FILTER (lists.movie_id = events.movie_id) AS rank_pos
FROM events LEFT JOIN ({_live_lists_sql("FROM earlier")}) lists ON lists.user_id = message_id
GROUP BY ALL
"""


def trending_for_you(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 12 unseen trending movies in their favourite genres."""
    events = checkpoint(
        decode_events(_read_messages(spark, data_dir)).drop("message_key", "payload")
    )
    trending = trends.rank_trending_movies(
        trends.filter_latest_window(trends.to_trend_counts(trend_events(events)))
    )
    movies = read_table(spark, data_dir, "movies")
    return affinity.personalize_trending(rating_events(events), trending, movies)


PERSONAL_TRENDS_SQL = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, place)::INT AS rank_pos,
       movie_id, affinity, trend_score
FROM (SELECT user_id, movie_id, rank_pos AS place, score AS trend_score, sum(weight) AS affinity
      FROM ({TRENDING_LIST_SQL}) JOIN ({MOVIE_GENRES}) USING (movie_id)
      JOIN ({GENRE_AFFINITY_SQL}) USING (genre) WHERE favourite GROUP BY ALL)
ANTI JOIN ({RATING_EVENTS}) USING (user_id, movie_id) QUALIFY rank_pos <= 12
"""


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the stored speed view and return its final entries."""
    output_dir = scratch_folder(spark)
    view = speed_layer.speed_view(spark, output_dir)
    view.replace(read_table(spark, data_dir, "speed_rows"))
    source = FolderTopic(table_path(data_dir, "topic_messages"))
    movies = read_table(spark, data_dir, "movies")
    speed_layer.start_speed_layer(
        source, movies, output_dir, run_once_options(spark)
    ).wait()
    return decode_rows(view.read())


SPEED_VIEW_SQL = f"""
WITH trending AS (SELECT '__TRENDING__' AS row_key, * EXCLUDE updated_at FROM ({TRENDING_LIST_SQL}))
FROM trending
UNION ALL SELECT * REPLACE (user_id::VARCHAR AS user_id) FROM ({LIVE_LISTS_SQL})
UNION ALL FROM ({STORED_ENTRIES})
          WHERE row_key NOT IN (SELECT user_id::VARCHAR FROM ({RATING_EVENTS}))
            AND row_key NOT IN (SELECT row_key FROM trending)
"""


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
