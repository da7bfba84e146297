"""Encoding, decoding and routing for the event topic's rating and trend messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_seconds,
    when,
)

from reelwright.distribution.partitioning import repartition_if_small
from reelwright.functions.json_objects import (
    to_json_object,
    may_contain_words,
    parse_json_object_once,
)
from reelwright.operators.ratings import complete_ratings

RATING = "rating"
TRENDING = "trending"
MALFORMED = "malformed"

# The "source" value that marks a message as a trend event, regardless of its "event_type".
FEED_SOURCE = "wikipedia"

# Payload schema shared by both message types.
PAYLOAD_FIELDS = {
    "userId": "bigint",
    "movieId": "bigint",
    "rating": "double",
    "title": "string",
    "timestamp": "bigint",
    "event_type": "string",
    "source": "string",
}


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each message and add its ``kind`` and fields, with nulls where a field does not apply.

    The fields are ``user_id``, ``movie_id``, ``rating``, ``title`` and the producer's ``event_sec``.
    """
    body, kind = col("body"), col("kind")
    is_trend_event = body.event_type.eqNullSafe(TRENDING) | body.source.eqNullSafe(
        FEED_SOURCE
    )
    kind_expr = (
        when(body.movieId.isNull(), MALFORMED)
        .when(is_trend_event, TRENDING)
        .when(body.userId.isNotNull() & body.rating.isNotNull(), RATING)
        .otherwise(MALFORMED)
    )
    fields = {
        "user_id": when(kind == RATING, body.userId),
        "movie_id": when(kind != MALFORMED, body.movieId),
        "rating": when(kind == RATING, body.rating),
        "title": when(kind == TRENDING, coalesce(body.title, lit(""))),
        "event_sec": when(kind != MALFORMED, body.timestamp),
    }
    parsed = repartition_if_small(messages).withColumn(
        "body", parse_json_object_once("payload", PAYLOAD_FIELDS)
    )
    return parsed.withColumn("kind", kind_expr).withColumns(fields).drop("body")


def rating_events(events: DataFrame) -> DataFrame:
    """Filter decoded events to ratings."""
    ratings = events.filter(col("kind") == RATING)
    return ratings.select("message_id", "received_at", "user_id", "movie_id", "rating")


def trend_events(events: DataFrame) -> DataFrame:
    """Filter decoded events to trend events, with the arrival time as ``received_sec``."""
    received_sec = unix_seconds("received_at").alias("received_sec")
    trends = events.filter(col("kind") == TRENDING)
    return trends.select("message_id", received_sec, "movie_id", "title", "event_sec")


def decode_ratings(messages: DataFrame) -> DataFrame:
    """Decode raw messages into :func:`rating_events`, without parsing payloads that cannot match."""
    return rating_events(
        decode_events(messages.filter(may_contain_words("payload", "userId")))
    )


def decode_trends(messages: DataFrame) -> DataFrame:
    """Decode raw messages into :func:`trend_events`, without parsing payloads that cannot match."""
    return trend_events(
        decode_events(
            messages.filter(may_contain_words("payload", TRENDING, FEED_SOURCE))
        )
    )


def malformed_messages(events: DataFrame) -> DataFrame:
    """Return the raw messages that are neither valid rating events nor valid trend events."""
    malformed = events.filter(col("kind") == MALFORMED)
    return malformed.select("message_id", "received_at", "message_key", "payload")


def event_counts() -> list[Column]:
    """Return aggregate expressions that count decoded events in total and by kind."""
    kind_by_metric = {
        "rating_events": RATING,
        "trend_events": TRENDING,
        "malformed": MALFORMED,
    }
    counts_by_kind = [
        count_if(col("kind") == kind).alias(name)
        for name, kind in kind_by_metric.items()
    ]
    return [count("*").alias("messages"), *counts_by_kind]


def encode_rating_events(ratings: DataFrame, sent_sec: Column) -> DataFrame:
    """Add ``message_key`` (the user id) and a JSON ``payload`` to the complete ``ratings`` rows."""
    payload = to_json_object(
        userId=col("user_id"),
        movieId=col("movie_id"),
        rating=col("rating"),
        timestamp=sent_sec,
        event_type=lit(RATING),
    )
    key = col("user_id").cast("string")
    return complete_ratings(ratings).withColumns(
        {"message_key": key, "payload": payload}
    )


def encode_trend_events(matched_edits: DataFrame) -> DataFrame:
    """Add ``message_key`` (the movie id) and a JSON ``payload`` to catalog-matched page edits."""
    payload = to_json_object(
        movieId=col("movie_id"),
        title=col("title"),
        event_type=lit(TRENDING),
        source=lit(FEED_SOURCE),
        wiki_title=col("wiki_title"),
        wiki_user=col("editor"),
        timestamp=col("received_sec"),
    )
    key = col("movie_id").cast("string")
    return matched_edits.withColumns({"message_key": key, "payload": payload})
