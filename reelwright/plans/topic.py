"""Event topic plans: publishing, decoding, deduplication and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from reelwright.jobs.ingest import ingest_messages
from reelwright.operators.events import MALFORMED
from reelwright.operators.factor_model import error_metrics
from reelwright.operators.popularity import avg_rating
from reelwright.plans.scoring import read_model
from reelwright.plans.sql_parts import (
    MESSAGES,
    RATING_EVENTS,
    RECOMMEND_REQUESTS,
    SHOWN_MOVIES,
    dot,
    rounded,
)
from reelwright.plans.workspace import (
    create_scratch_store,
    run_once_options,
    read_repartitioned_stream,
)
from reelwright.sources.folders import scratch_folder
from reelwright.sources.tables import read_table, stream_table
from reelwright.sources.topics import MESSAGE_SCHEMA, FolderTopic
from reelwright.sources.versioned import VersionedTable
from reelwright.streaming import monitoring, producers, redeliveries, uptake


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived messages to the events table or quarantine and return each with its kind."""
    lake = create_scratch_store(spark)
    ingest_messages(read_table(spark, data_dir, "topic_messages"), lake)
    malformed = lake.read("malformed_messages").select(
        "message_id", lit(MALFORMED).alias("kind")
    )
    return (
        lake.read("events")
        .drop("received_at")
        .unionByName(malformed, allowMissingColumns=True)
    )


ROUTED_MESSAGES_SQL = f"""
SELECT message_id, kind, if(kind = 'rating', user_id, NULL) AS user_id,
       if(kind <> 'malformed', movie_id, NULL) AS movie_id,
       if(kind = 'rating', rating, NULL) AS rating, if(kind = 'trending', title, NULL) AS title,
       if(kind <> 'malformed', event_sec, NULL) AS event_sec
FROM ({MESSAGES})
"""


def publish_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ratings, then read the messages back and parse their payloads."""
    topic = FolderTopic(scratch_folder(spark))
    ratings = read_repartitioned_stream(spark, data_dir, "ratings")
    producers.start_rating_backfill(ratings, topic, run_once_options(spark)).wait()
    payload_schema = "userId bigint, movieId bigint, rating double, event_type string"
    return (
        topic.read(spark)
        .withColumn("body", from_json("payload", payload_schema))
        .select("message_key", "payload", "body.*")
        .withColumnsRenamed({"userId": "user_id", "movieId": "movie_id"})
    )


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the final message counts by kind."""
    sink = monitoring.counters_table(spark, scratch_folder(spark))
    messages = read_repartitioned_stream(spark, data_dir, "topic_messages")
    monitoring.start_counters(messages, sink, run_once_options(spark)).wait()
    totals = sink.read()
    return totals.agg(*[F.sum(name).alias(name) for name in totals.columns]).fillna(0)


MESSAGE_COUNTS_SQL = f"""
SELECT count(*) AS messages, count(*) FILTER (kind = 'rating') AS rating_events,
       count(*) FILTER (kind = 'trending') AS trend_events,
       count(*) FILTER (kind = 'malformed') AS malformed
FROM ({MESSAGES})
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return its messages, deduplicated within a six-hour window."""
    sink = VersionedTable(spark, scratch_folder(spark), MESSAGE_SCHEMA)
    messages = stream_table(spark, data_dir, "topic_messages")
    redeliveries.start_dropping_redeliveries(
        messages, sink, run_once_options(spark)
    ).wait()
    return sink.read().drop("received_at")


DEDUPLICATED_MESSAGES_SQL = """
SELECT message_id, message_key, payload FROM topic_messages this
WHERE NOT EXISTS (FROM topic_messages earlier
                  WHERE earlier.message_key IS NOT DISTINCT FROM this.message_key
                    AND earlier.payload IS NOT DISTINCT FROM this.payload
                    AND earlier.message_id < this.message_id
                    AND abs(epoch_us(earlier.received_at) - epoch_us(this.received_at)) <= 21600e6)
"""


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed ratings into the batch totals and return the updated stats per movie."""
    sink = monitoring.movie_totals_table(spark, scratch_folder(spark))
    ratings = read_table(spark, data_dir, "ratings")
    messages = stream_table(spark, data_dir, "topic_messages")
    monitoring.start_movie_totals(
        messages, ratings, sink, run_once_options(spark)
    ).wait()
    return sink.read().select("movie_id", "num_ratings", "live_ratings", avg_rating())


FRESH_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS num_ratings, count(*) FILTER (live) AS live_ratings,
       {rounded("sum(rating) / count(*)", 3)} AS avg_rating
FROM (SELECT movie_id, rating, false AS live FROM ratings
      UNION ALL SELECT movie_id, rating, true FROM ({RATING_EVENTS}))
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the saved model's hourly coverage and error metrics."""
    sink = monitoring.model_error_table(spark, scratch_folder(spark))
    model = read_model(spark, data_dir)
    messages = stream_table(spark, data_dir, "topic_messages")
    monitoring.start_model_error(messages, model, sink, run_once_options(spark)).wait()
    num_events = col("num_ratings").alias("num_events")
    return sink.read().select("hour_start", num_events, "scored", *error_metrics())


HOURLY_MODEL_ERROR_SQL = f"""
SELECT floor(received_sec / 3600)::BIGINT * 3600 AS hour_start, count(*) AS num_events,
       count(error) AS scored, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT received_sec, {dot("u.features", "m.features")} - rating AS error
      FROM ({RATING_EVENTS})
      LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))
GROUP BY 1
"""


def stream_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and rating streams to find recommended movies rated within an hour."""
    sink = uptake.uptake_table(spark, scratch_folder(spark))
    requests = stream_table(spark, data_dir, "page_requests")
    messages = read_repartitioned_stream(spark, data_dir, "topic_messages")
    lists = read_table(spark, data_dir, "batch_lists")
    uptake.start_uptake(requests, messages, lists, sink, run_once_options(spark)).wait()
    return sink.read()


UPTAKE_SQL = f"""
SELECT request_id, message_id, user_id, movie_id, rank_pos, rating
FROM ({RATING_EVENTS}) JOIN ({SHOWN_MOVIES}) USING (user_id, movie_id)
JOIN ({RECOMMEND_REQUESTS}) USING (user_id)
WHERE epoch_us(received_at) - epoch_us(requested_at) BETWEEN 0 AND 3600e6
"""
