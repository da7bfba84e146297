"""Streaming jobs that maintain the trending list and other trend aggregates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
)

from reelwright.functions.times import HOUR, floor_to
from reelwright.operators import trends
from reelwright.operators.events import decode_trends
from reelwright.operators.feed import (
    WIKI,
    decode_feed,
    look_up_titles,
    matched_edits,
    build_title_index,
)
from reelwright.sources.folders import cached, checkpoint
from reelwright.sources.topics import with_arrival_order_ids
from reelwright.sources.versioned import KeyedTable, VersionedTable
from reelwright.streaming.runner import Gauge, RunningJob, StreamOptions

# Capacity of the frequent-items sketch, which bounds its error to 0.02% of all edits.
_MAX_TRACKED_PAGES = 10_000


def trending_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that stores the trending list."""
    schema = (
        "rank_pos int, movie_id bigint, title string, score double, updated_at bigint"
    )
    return VersionedTable(spark, path, schema)


def hourly_trends_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of event counts per hour and movie."""
    schema = "hour_start bigint, movie_id bigint, on_time bigint, late bigint"
    return KeyedTable(spark, path, schema, ["hour_start", "movie_id"])


def late_events_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of trend events that arrived too late for the window."""
    schema = "message_id bigint, received_sec bigint, movie_id bigint, title string, event_sec bigint"
    return VersionedTable(spark, path, schema)


def hot_pages_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of the most edited pages."""
    return VersionedTable(
        spark, path, "page_title string, approx_edits bigint, total_edits bigint"
    )


class TrendWindow:
    """Sliding window state: one aggregate row per movie and second, regardless of event volume.

    Uses a state table because Spark's built-in windows slide in fixed steps and cannot be ranked
    on a stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions,
        window_seconds: int = trends.WINDOW_SECONDS,
    ):
        self._tallies = VersionedTable(
            spark, options.state_path("window"), trends.TREND_COUNTS_SCHEMA
        )
        self._window_seconds = window_seconds

    def advance(self, events: DataFrame, tag: str) -> DataFrame:
        """Merge a batch of trend events, evict expired counts and return the updated state."""
        trend_counts = self._tallies.read().unionByName(trends.to_trend_counts(events))
        window_counts = trends.filter_latest_window(trend_counts, self._window_seconds)
        return self._tallies.replace(
            trends.merge_trend_counts(window_counts, "received_sec"), tag
        )


def start_trending(
    messages: DataFrame,
    target: VersionedTable,
    options: StreamOptions,
    window_seconds: int = trends.WINDOW_SECONDS,
    limit: int = trends.TRENDING_LENGTH,
) -> RunningJob:
    """Overwrite a :func:`trending_table` after each micro-batch of topic messages."""
    window = TrendWindow(target.spark, options, window_seconds)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(decode_trends(with_arrival_order_ids(batch_df))) as events:
            target.replace(
                trends.rank_trending_movies(window.advance(events, tag), limit), tag
            )

    return options.for_each_batch(messages, process_batch)


def start_feed_trending(
    lines: DataFrame,
    movies: DataFrame,
    target: VersionedTable,
    options: StreamOptions,
    wiki: str = WIKI,
    window_seconds: int = trends.WINDOW_SECONDS,
    limit: int = trends.TRENDING_LENGTH,
) -> RunningJob:
    """Like :func:`start_trending`, but read directly from the change feed.

    Reports ``seen`` and ``matched`` record counts, and an ``in_window`` gauge of the matches
    currently in the window.
    """
    window = TrendWindow(target.spark, options, window_seconds)
    title_index = checkpoint(build_title_index(movies))

    def process_batch(batch_df: DataFrame, tag: str) -> dict[str, int]:
        with cached(
            look_up_titles(decode_feed(batch_df, wiki), title_index)
        ) as records:
            events = matched_edits(records).withColumnRenamed("line_id", "message_id")
            trend_counts = window.advance(events, tag)
            target.replace(trends.rank_trending_movies(trend_counts, limit), tag)
            window_total = trend_counts.agg(F.sum("num_events")).fillna(0).scalar()
            counts = records.agg(count("*"), count("movie_id")).select(
                "*", window_total
            )
            num_seen, num_matched, num_in_window = counts.first()
        return {
            "seen": num_seen,
            "matched": num_matched,
            "in_window": Gauge(num_in_window),
        }

    return options.for_each_batch(
        with_arrival_order_ids(lines, "line_id"), process_batch
    )


def start_hourly_trends(
    messages: DataFrame,
    target: KeyedTable,
    late_events: VersionedTable,
    options: StreamOptions,
    lateness_seconds: int = trends.WINDOW_SECONDS,
) -> RunningJob:
    """Count on-time and late trend events separately, per movie and event-time hour.

    Lateness depends on each event's arrival delay rather than a watermark, so no event is dropped
    and results are independent of batch boundaries. Late events are also appended to
    ``late_events``.
    """
    event_time = coalesce("event_sec", "received_sec")
    is_late = event_time < col("received_sec") - lateness_seconds

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(decode_trends(batch_df)) as events:
            by_hour = events.groupBy(
                floor_to(event_time, HOUR).alias("hour_start"), "movie_id"
            )
            counts = [
                count_if(~is_late).alias("on_time"),
                count_if(is_late).alias("late"),
            ]
            target.add(by_hour.agg(*counts), tag)
            if not events.filter(is_late).isEmpty():
                late_events.append(events.filter(is_late), tag)

    return options.for_each_batch(messages, process_batch)


def start_hot_pages(
    lines: DataFrame,
    target: VersionedTable,
    options: StreamOptions,
    wiki: str = WIKI,
    min_share: float = 0.0045,
) -> RunningJob:
    """Track pages, including non-movie pages, that receive at least ``min_share`` of all edits.

    The only state is one fixed-size frequent-items sketch, merged from per-task sketches.
    """
    edits = decode_feed(lines, wiki).filter(col("relevant") & isnotnull("title"))
    k = lit(math.ceil(2 / min_share))
    top_pages = call_function("approx_top_k", col("title"), k, lit(_MAX_TRACKED_PAGES))
    summary = edits.agg(top_pages.alias("leaders"), count("*").alias("total_edits"))
    pages = summary.select(
        inline("leaders").alias("page_title", "approx_edits"), "total_edits"
    )
    hot_pages = pages.filter(col("approx_edits") >= min_share * col("total_edits"))
    return options.write_stateful(hot_pages, target.replace, "complete")
