"""Topic consumer that maintains live per-user lists and the trending list in one speed view."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from reelwright.operators.cells import TRENDING_ROW_KEY, encode_rows, user_row_key
from reelwright.operators.events import (
    decode_events,
    event_counts,
    malformed_messages,
    trend_events,
)
from reelwright.operators.live_lists import LIST_LENGTH, GenrePools
from reelwright.operators.trends import (
    TRENDING_LENGTH,
    WINDOW_SECONDS,
    rank_trending_movies,
)
from reelwright.schemas import VIEW_SCHEMAS
from reelwright.session import run_concurrently
from reelwright.sources.folders import cached, checkpoint, join_path
from reelwright.sources.topics import MESSAGE_SCHEMA, Topic, with_arrival_order_ids
from reelwright.sources.versioned import KeyedTable, VersionedTable
from reelwright.streaming.personal import changed_profiles, list_entries
from reelwright.streaming.runner import RunningJob, StreamOptions
from reelwright.streaming.trending import TrendWindow


@dataclass(frozen=True)
class SpeedSettings:
    """Per-user and trending list lengths, and the trending window duration.

    With ``from_latest``, the consumer skips the topic's backlog on its first run.
    """

    list_length: int = LIST_LENGTH
    trending_length: int = TRENDING_LENGTH
    window_seconds: int = WINDOW_SECONDS
    from_latest: bool = False


def speed_view(spark: SparkSession, target: str) -> KeyedTable:
    """Return the speed view under ``target``: one row of cells per user, plus the trending row."""
    return KeyedTable(
        spark, join_path(target, "speed_rows"), VIEW_SCHEMAS["speed_rows"], ["row_key"]
    )


def quarantine_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table under ``target`` where the speed layer quarantines malformed messages."""
    return VersionedTable(
        spark, join_path(target, "malformed_messages"), MESSAGE_SCHEMA
    )


def start_speed_layer(
    source: Topic,
    movies: DataFrame,
    target: str,
    options: StreamOptions,
    config: SpeedSettings = SpeedSettings(),
) -> RunningJob:
    """Route each message and upsert the changed lists into the target's :func:`speed_view`.

    A new list fully replaces the stored one. Rows unaffected by any event are preserved, so a new
    consumer can take over an existing view. Reports processed message counts by type.
    """
    spark = movies.sparkSession
    messages = source.subscribe(spark)
    view = speed_view(spark, target)
    quarantine = quarantine_table(spark, target)
    pools = GenrePools.of(checkpoint(movies))
    window = TrendWindow(spark, options, config.window_seconds)

    def with_profile_updates(messages_df: DataFrame) -> DataFrame:
        """Union the messages with the user profiles they updated."""
        profiles = changed_profiles(messages_df, pools.movies, options)
        return messages_df.unionByName(profiles, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, tag: str) -> dict[str, int]:
        is_profile = isnotnull("user_id")
        with cached(
            decode_events(batch_df.filter(~is_profile).select(messages.columns))
        ) as events:
            counts = events.agg(*event_counts()).first().asDict()
            if counts["malformed"]:
                quarantine.append(malformed_messages(events), tag)
            trend_counts, user_entries = run_concurrently(
                spark,
                lambda: window.advance(
                    trend_events(with_arrival_order_ids(events)), tag
                ),
                lambda: list_entries(
                    batch_df.filter(is_profile), pools, config.list_length
                ),
            )
        trending = rank_trending_movies(trend_counts, config.trending_length)
        entries = user_entries.select("*", user_row_key()).drop("user_id")
        entries = entries.unionByName(
            trending.withColumn("row_key", lit(TRENDING_ROW_KEY))
        )
        view.upsert(encode_rows(entries), tag)
        return counts

    if config.from_latest:
        options.skip_backlog(with_profile_updates(messages.filter(lit(False))))
    return options.for_each_update(with_profile_updates(messages), process_batch)
