"""Streaming and batch plans that compute trending movies from the event topic."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import bursts, trends
from reelwright.operators.events import decode_trends
from reelwright.plans.sql_parts import TREND_EVENTS
from reelwright.plans.workspace import run_once_options
from reelwright.sources.folders import checkpoint, scratch_folder
from reelwright.sources.tables import read_table, stream_table
from reelwright.streaming import trending


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the top 40 movies by trend events in the last six-hour window."""
    sink = trending.trending_table(spark, scratch_folder(spark))
    messages = stream_table(spark, data_dir, "topic_messages")
    trending.start_trending(messages, sink, run_once_options(spark)).wait()
    return sink.read()


def trending_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`stream_trending` list in batch, to validate or restore the speed view."""
    counts = trends.merge_trend_counts(
        trends.to_trend_counts(_read_trend_events(spark, data_dir)), "received_sec"
    )
    return trends.rank_trending_movies(trends.filter_latest_window(checkpoint(counts)))


def trending_list_sql(events_sql: str) -> str:
    """Build SQL that computes the final trending list from a query of trend events."""
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, min(message_id))::INT AS rank_pos, movie_id,
       arg_max(title, message_id) AS title, count(*)::DOUBLE AS score, updated_at
FROM (SELECT *, max(received_sec) OVER () AS updated_at FROM ({events_sql}))
WHERE received_sec >= updated_at - 21600 GROUP BY movie_id, updated_at QUALIFY rank_pos <= 40
"""


TRENDING_LIST_SQL = trending_list_sql(TREND_EVENTS)


def trending_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a snapshot of the trending list at each hour boundary of the archived topic."""
    return trends.trending_backfill(_read_trend_events(spark, data_dir))


HOURLY_LISTS_SQL = f"""
SELECT as_of,
       row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, min(message_id))::INT
           AS rank_pos,
       movie_id, arg_max(title, message_id) AS title, count(*)::DOUBLE AS score
FROM (SELECT *, (floor(received_sec / 3600)::BIGINT + unnest(range(8))) * 3600 AS as_of
      FROM ({TREND_EVENTS}))
WHERE received_sec BETWEEN as_of - 21600 AND as_of GROUP BY as_of, movie_id QUALIFY rank_pos <= 40
"""


def trend_score_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie's current and previous six-hour scores per event, for burst detection."""
    return bursts.compute_trend_scores(_read_trend_events(spark, data_dir))


TREND_SCORES_SQL = f"""
WITH events AS ({TREND_EVENTS})
SELECT now.message_id, movie_id, now.received_sec,
       count(*) FILTER (now.received_sec - past.received_sec BETWEEN 0 AND 21600) AS score,
       count(*) FILTER (now.received_sec - past.received_sec BETWEEN 21601 AND 43200)
           AS previous_score
FROM events now JOIN events past USING (movie_id)
WHERE past.message_id <= now.message_id GROUP BY ALL
"""


def stream_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count on-time and late trend events per movie and hour."""
    sink = trending.hourly_trends_table(spark, scratch_folder(spark))
    late_sink = trending.late_events_table(spark, scratch_folder(spark))
    messages = stream_table(spark, data_dir, "topic_messages")
    trending.start_hourly_trends(
        messages, sink, late_sink, run_once_options(spark)
    ).wait()
    return sink.read()


HOURLY_TRENDS_SQL = f"""
SELECT floor(sent / 3600)::BIGINT * 3600 AS hour_start, movie_id,
       count(*) FILTER (sent >= received_sec - 21600) AS on_time,
       count(*) FILTER (sent < received_sec - 21600) AS late
FROM (SELECT *, coalesce(event_sec, received_sec) AS sent FROM ({TREND_EVENTS})) GROUP BY ALL
"""


def _read_trend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trends(read_table(spark, data_dir, "topic_messages"))
