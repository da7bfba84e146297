"""Track which recommended movies are rated soon after being shown.

A stream-stream join would either drop rows behind the watermark or keep unbounded state on the
executors. Instead, both sides are stored by time bucket, and each batch is joined only to stored
rows for the same users in the same or adjacent buckets. Rows may therefore arrive out of order
and arbitrarily late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    unix_seconds,
)

from reelwright.distribution.partitioning import filter_by_keys, salted_join
from reelwright.functions.times import HOUR, floor_to
from reelwright.operators.events import decode_ratings
from reelwright.operators.list_quality import shown_movies
from reelwright.operators.pages import API_ROUTE, PAGE_ROUTE, user_requests
from reelwright.session import run_concurrently
from reelwright.sources.folders import cached
from reelwright.sources.versioned import VersionedTable, write_sorted_snapshot
from reelwright.streaming.runner import RunningJob, StreamOptions

_JOIN_KEYS = ("bucket", "user_id")
_REQUESTS_SCHEMA = "bucket bigint, user_id bigint, request_id bigint, requested_at timestamp, batch string"
_RATINGS_SCHEMA = (
    "bucket bigint, user_id bigint, message_id bigint, received_at timestamp, movie_id bigint, "
    "rank_pos int, rating double"
)


def uptake_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that pairs requests with ratings of the movies they showed."""
    schema = (
        "request_id bigint, message_id bigint, user_id bigint, movie_id bigint, rank_pos int, "
        "rating double"
    )
    return VersionedTable(spark, path, schema)


def start_uptake(
    requests: DataFrame,
    messages: DataFrame,
    recommendations: DataFrame,
    target: VersionedTable,
    options: StreamOptions,
    window_seconds: int = HOUR,
) -> RunningJob:
    """Join requests to subsequent ratings of their movies and append to an :func:`uptake_table`.

    Recommendations are snapshotted when the job starts. Duplicate requests count once.
    """
    spark = recommendations.sparkSession
    shown_snapshot = write_sorted_snapshot(shown_movies(recommendations), "user_id")
    request_state = VersionedTable(
        spark, options.state_path("requests"), _REQUESTS_SCHEMA, _JOIN_KEYS
    )
    rating_state = VersionedTable(
        spark, options.state_path("ratings"), _RATINGS_SCHEMA, _JOIN_KEYS
    )

    def store_requests(df: DataFrame, tag: str) -> DataFrame:
        batch_requests = (
            df.select(*_JOIN_KEYS, "request_id", "requested_at").dropna().distinct()
        )
        existing_requests = filter_by_keys(
            request_state.read(), batch_requests, *_JOIN_KEYS
        )
        new_requests = batch_requests.join(existing_requests, "request_id", "left_anti")
        return request_state.append(new_requests.withColumn("batch", lit(tag)), tag)

    def store_ratings(df: DataFrame, tag: str) -> DataFrame:
        ratings = df.filter(isnotnull("message_id"))
        shown_df = filter_by_keys(shown_snapshot, ratings, "user_id")
        return rating_state.append(
            salted_join(ratings, shown_df, "user_id", also_on=["movie_id"]), tag
        )

    def join_state(new_df: DataFrame, state_df: DataFrame, direction: int) -> DataFrame:
        """Join new rows to the other side's state in their bucket and the next in ``direction``."""
        buckets = array("bucket", col("bucket") + direction * window_seconds)
        probe_df = new_df.withColumn("bucket", explode(buckets))
        candidates = filter_by_keys(state_df, probe_df, *_JOIN_KEYS)
        return salted_join(probe_df, candidates, "user_id", also_on=["bucket"])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df) as cached_df:
            new_requests, new_ratings = run_concurrently(
                spark,
                lambda: store_requests(cached_df, tag),
                lambda: store_ratings(cached_df, tag),
            )
        prior_requests = request_state.read().filter(col("batch") != tag)
        pairs = join_state(new_requests, rating_state.read(), 1).unionByName(
            join_state(new_ratings, prior_requests, -1)
        )
        window_end = col("requested_at") + expr(f"interval {window_seconds} seconds")
        is_in_window = col("received_at").between(col("requested_at"), window_end)
        target.append(pairs.filter(is_in_window), tag)

    request_events = user_requests(requests, PAGE_ROUTE, API_ROUTE).drop(
        "route", "keyword"
    )
    events = request_events.unionByName(
        decode_ratings(messages), allowMissingColumns=True
    )
    bucket = floor_to(
        unix_seconds(coalesce("requested_at", "received_at")), window_seconds
    )
    return options.for_each_batch(events.withColumn("bucket", bucket), process_batch)
