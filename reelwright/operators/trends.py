"""Trending movies: trend event counts over a sliding window with inclusive bounds.

Events have ``message_id``, ``received_sec``, ``movie_id`` and ``title``. A *trend count* is a
partial aggregate of one movie's events: ``num_events``, the minimum and maximum message ids, and
the title at the maximum id. Trend counts merge in any order, so bursts are pre-aggregated before
the shuffle and results do not depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit, max_by, sequence

from reelwright.distribution.ranking import top_n_per_group, top_n_rows
from reelwright.functions.times import HOUR, floor_to
from reelwright.schemas import ARRIVAL_ID_TYPE

WINDOW_SECONDS = 6 * HOUR
TRENDING_LENGTH = 40

TREND_COUNTS_SCHEMA = (
    f"movie_id bigint, received_sec bigint, num_events bigint, first_id {ARRIVAL_ID_TYPE}, "
    f"last_id {ARRIVAL_ID_TYPE}, title string"
)


def to_trend_counts(events: DataFrame) -> DataFrame:
    """Convert each event to a trend count with ``num_events`` set to 1."""
    return events.select(
        "movie_id",
        "received_sec",
        lit(1).cast("bigint").alias("num_events"),
        col("message_id").alias("first_id"),
        col("message_id").alias("last_id"),
        "title",
    )


def merge_trend_counts(trend_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate trend counts by ``movie_id`` and ``keys``."""
    return trend_counts.groupBy("movie_id", *keys).agg(
        F.sum("num_events").alias("num_events"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        max_by("title", "last_id").alias("title"),
    )


def filter_latest_window(
    df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Filter to the window ending at the latest ``received_sec``, so nothing expires while idle."""
    return df.filter(col("received_sec") >= _max_received_sec(df) - window_seconds)


def rank_trending_movies(
    window_counts: DataFrame, limit: int = TRENDING_LENGTH
) -> DataFrame:
    """Rank the movies in one window by event count, breaking ties by earliest arrival."""
    top_movies = top_n_rows(merge_trend_counts(window_counts), _trending_order(), limit)
    return top_movies.select(
        *_list_columns(), _max_received_sec(window_counts).alias("updated_at")
    )


def trending_backfill(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    step_seconds: int = HOUR,
    limit: int = TRENDING_LENGTH,
) -> DataFrame:
    """Compute the trending list at every multiple of ``step_seconds`` with a non-empty window.

    Events that fall into the same windows are pre-aggregated before being exploded into them.
    """
    received_sec = col("received_sec")
    with_window_bounds = to_trend_counts(events).withColumns(
        {
            "enters": floor_to(received_sec + step_seconds - 1, step_seconds),
            "leaves": floor_to(received_sec + window_seconds, step_seconds),
        }
    )
    window_counts = (
        merge_trend_counts(with_window_bounds, "enters", "leaves")
        .filter(col("enters") <= col("leaves"))
        .withColumn("as_of", explode(sequence("enters", "leaves", lit(step_seconds))))
    )
    top_movies = top_n_per_group(
        merge_trend_counts(window_counts, "as_of"), ["as_of"], _trending_order(), limit
    )
    return top_movies.select("as_of", *_list_columns())


def _max_received_sec(df: DataFrame) -> Column:
    return df.agg(F.max("received_sec")).scalar()


def _trending_order() -> list[Column]:
    return [desc("num_events"), asc("first_id")]


def _list_columns() -> list[Column | str]:
    return [
        "rank_pos",
        "movie_id",
        "title",
        col("num_events").cast("double").alias("score"),
    ]
