"""Jobs that publish to the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    timestamp_seconds,
    unix_seconds,
    uuid,
    xxhash64,
)

from reelwright.operators.events import encode_rating_events, encode_trend_events
from reelwright.operators.feed import (
    WIKI,
    decode_feed,
    look_up_titles,
    matched_edits,
    build_title_index,
)
from reelwright.operators.ratings import is_complete
from reelwright.sources.folders import checkpoint
from reelwright.sources.topics import Topic
from reelwright.streaming.runner import RunningJob, StreamOptions


def start_feed_to_topic(
    lines: DataFrame,
    movies: DataFrame,
    topic: Topic,
    options: StreamOptions,
    wiki: str = WIKI,
) -> RunningJob:
    """Publish a trend message for each edit of a catalog movie's page.

    Reports the ``seen`` and ``matched`` metrics.
    """
    records = look_up_titles(
        decode_feed(lines, wiki), checkpoint(build_title_index(movies))
    )
    observed_df = records.observe(
        "feed", count("*").alias("seen"), count("movie_id").alias("matched")
    )
    messages = encode_trend_events(matched_edits(observed_df)).withColumns(
        {"message_id": col("line_id"), "received_at": timestamp_seconds("received_sec")}
    )
    return options.start(topic.writer(messages))


def start_rating_backfill(
    ratings: DataFrame, topic: Topic, options: StreamOptions
) -> RunningJob:
    """Publish a stream of stored ratings as rating messages.

    Stored ratings are unordered, so in a folder topic their messages get random 64-bit ids.
    Reports the ``published`` and ``skipped`` metrics.
    """
    observed_df = ratings.observe(
        "ratings",
        count_if(is_complete()).alias("published"),
        count_if(~is_complete()).alias("skipped"),
    )
    now = current_timestamp()
    events = encode_rating_events(observed_df, unix_seconds(now))
    messages = events.withColumns({"message_id": xxhash64(uuid()), "received_at": now})
    return options.start(topic.writer(messages))
