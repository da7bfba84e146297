"""Deduplicate redelivered messages within a time window.

A message is a duplicate if an earlier one, retained or not, has the same key and payload and was
received within the deduplication window. Timestamps are bucketed by the window size. Only the first
occurrence in a bucket can be retained, and it only needs checking against the two adjacent buckets.
Even a large burst of duplicates therefore reduces to one row per bucket, avoiding a quadratic
self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from reelwright.distribution.partitioning import (
    broadcast_keys_if_small,
    repartition_if_small,
)
from reelwright.functions.times import HOUR, MICROS_PER_SECOND, floor_to
from reelwright.sources.topics import MESSAGE_COLUMNS

DEDUP_WINDOW_SECONDS = 6 * HOUR

DEDUP_STATE_KEYS = ["bucket", "digest"]
DEDUP_STATE_SCHEMA = "bucket bigint, digest binary, earliest bigint, latest bigint"


def with_fingerprint(
    messages: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Add a SHA-256 ``digest`` of key and payload, and the receive time as ``micros`` and ``bucket``."""
    hash_columns = ["message_key", "payload"]
    lengths = [
        coalesce(octet_length(column), lit(-1)).cast("string")
        for column in hash_columns
    ]
    micros = unix_micros("received_at")
    return repartition_if_small(messages).withColumns(
        {
            "digest": unhex(sha2(concat_ws(":", *lengths, *hash_columns), 256)),
            "micros": micros,
            "bucket": floor_to(micros, window_seconds * MICROS_PER_SECOND),
        }
    )


def build_dedup_state(fingerprinted: DataFrame) -> DataFrame:
    """Aggregate the ``first`` message and the ``earliest`` and ``latest`` times per bucket and digest."""
    return fingerprinted.groupBy(DEDUP_STATE_KEYS).agg(
        min_by(struct(*MESSAGE_COLUMNS, "micros"), "message_id").alias("first"),
        F.min("micros").alias("earliest"),
        F.max("micros").alias("latest"),
    )


def merge_dedup_state(current_state: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Extend a batch's time ranges from :func:`build_dedup_state` with those in ``previous_state``."""
    previous_ranges = previous_state.toDF(
        *DEDUP_STATE_KEYS, "old_earliest", "old_latest"
    )
    return current_state.join(previous_ranges, DEDUP_STATE_KEYS, "left").select(
        *DEDUP_STATE_KEYS,
        least("earliest", "old_earliest").alias("earliest"),
        greatest("latest", "old_latest").alias("latest"),
    )


def deduplicate_messages(
    fingerprinted: DataFrame,
    current_state: DataFrame,
    previous_state: DataFrame,
    window_seconds: int = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Return a batch's non-duplicate messages, using its own state and that of previous batches."""
    window_micros = window_seconds * MICROS_PER_SECOND
    window_start = col("at") - window_micros
    window_end = col("at") + window_micros

    def build_probes(*offsets: int) -> DataFrame:
        buckets = explode(
            array(*[col("bucket") + offset * window_micros for offset in offsets])
        )
        probes = current_state.select(
            buckets, "digest", "first.message_id", "first.micros"
        )
        return probes.toDF(*DEDUP_STATE_KEYS, "candidate", "at")

    overlaps = (col("latest") >= window_start) & (col("earliest") <= window_end)
    cross_batch_duplicates = (
        build_probes(-1, 0, 1).join(previous_state, DEDUP_STATE_KEYS).filter(overlaps)
    )
    # Few digests occur in adjacent buckets, so a broadcast usually avoids shuffling the batch.
    adjacent_probes = broadcast_keys_if_small(
        build_probes(-1, 1).join(current_state, DEDUP_STATE_KEYS, "left_semi")
    )
    in_batch_duplicates = fingerprinted.join(adjacent_probes, DEDUP_STATE_KEYS).filter(
        (col("message_id") < col("candidate"))
        & col("micros").between(window_start, window_end)
    )
    duplicate_ids = cross_batch_duplicates.select("candidate").union(
        in_batch_duplicates.select("candidate")
    )
    candidates = current_state.select("first.*").drop("micros")
    return candidates.join(
        duplicate_ids.distinct().toDF("message_id"), "message_id", "left_anti"
    )
