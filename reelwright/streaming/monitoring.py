"""Streaming metrics from the event topic: message counts, movie statistics and model error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwright.distribution.partitioning import filter_by_keys
from reelwright.functions.times import hour_start
from reelwright.operators.events import decode_events, decode_ratings, event_counts
from reelwright.operators.factor_model import FactorModel, aggregate_errors
from reelwright.operators.popularity import rating_totals
from reelwright.sources.folders import cached
from reelwright.sources.versioned import (
    KeyedTable,
    VersionedTable,
    write_sorted_snapshot,
)
from reelwright.streaming.runner import RunningJob, StreamOptions


def counters_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of message counts by type."""
    schema = (
        "messages bigint, rating_events bigint, trend_events bigint, malformed bigint"
    )
    return VersionedTable(spark, path, schema)


def movie_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rating count, rating sum and streamed rating count per movie."""
    schema = (
        "movie_id bigint, num_ratings bigint, rating_sum double, live_ratings bigint"
    )
    return KeyedTable(spark, path, schema, ["movie_id"])


def model_error_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly model error totals."""
    schema = (
        "hour_start bigint, num_ratings bigint, scored bigint, squared_error double, "
        "absolute_error double"
    )
    return KeyedTable(spark, path, schema, ["hour_start"])


def start_counters(
    messages: DataFrame, target: VersionedTable, options: StreamOptions
) -> RunningJob:
    """Overwrite a :func:`counters_table` after each batch. Totals are kept in the checkpoint."""
    totals = decode_events(messages).agg(*event_counts())
    return options.write_stateful(totals, target.replace, "complete")


def start_movie_totals(
    messages: DataFrame, ratings: DataFrame, target: KeyedTable, options: StreamOptions
) -> RunningJob:
    """Add streamed ratings to a :func:`movie_totals_table` initialized from ``ratings``."""
    if not target.exists():
        target.replace(rating_totals(ratings).withColumn("live_ratings", lit(0)))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(decode_ratings(batch_df)) as batch_ratings:
            totals = rating_totals(batch_ratings)
            target.add(totals.withColumn("live_ratings", col("num_ratings")), tag)

    return options.for_each_batch(messages, process_batch)


def start_model_error(
    messages: DataFrame, model: FactorModel, target: KeyedTable, options: StreamOptions
) -> RunningJob:
    """Add the model's error on streamed ratings to a :func:`model_error_table`, by arrival hour."""
    user_factors = write_sorted_snapshot(model.users, "user_id")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        ratings_with_hour = decode_ratings(batch_df).withColumn(
            "hour_start", hour_start("received_at")
        )
        with cached(ratings_with_hour) as ratings:
            batch_model = FactorModel(
                filter_by_keys(user_factors, ratings, "user_id"), model.movies
            )
            target.add(aggregate_errors(ratings, batch_model, ["hour_start"]), tag)

    return options.for_each_batch(messages, process_batch)
