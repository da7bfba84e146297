"""Streaming deduplication of redelivered topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from reelwright.functions.times import MICROS_PER_SECOND
from reelwright.operators.redeliveries import (
    DEDUP_WINDOW_SECONDS,
    DEDUP_STATE_KEYS,
    DEDUP_STATE_SCHEMA,
    with_fingerprint,
    deduplicate_messages,
    merge_dedup_state,
    build_dedup_state,
)
from reelwright.sources.folders import cached
from reelwright.sources.topics import Sink
from reelwright.sources.versioned import KeyedTable
from reelwright.streaming.runner import RunningJob, StreamOptions


def start_dropping_redeliveries(
    messages: DataFrame,
    sink: Sink,
    options: StreamOptions,
    window_seconds: int = DEDUP_WINDOW_SECONDS,
) -> RunningJob:
    """Append deduplicated messages to ``sink``. Reports the ``kept`` and ``dropped`` metrics.

    ``dropDuplicatesWithinWatermark`` is unsuitable because a dropped duplicate must also extend the
    deduplication window, and arrival timestamps may jump by any amount. State therefore never
    expires. It is stored by time bucket, and each batch reads only its own and adjacent buckets.
    """
    path = options.state_path("sightings")
    state_table = KeyedTable(
        messages.sparkSession, path, DEDUP_STATE_SCHEMA, DEDUP_STATE_KEYS
    )
    window_micros = window_seconds * MICROS_PER_SECOND
    bucket = col("bucket")
    lookup_buckets = explode(
        array(bucket - window_micros, bucket, bucket + window_micros)
    ).alias("bucket")

    def process_batch(batch_df: DataFrame, tag: str) -> dict[str, int] | None:
        with cached(with_fingerprint(batch_df, window_seconds)) as df, cached(
            build_dedup_state(df)
        ) as batch_state:
            received_count = df.count()
            if not received_count:
                return None
            prior_state = state_table.read(
                matching=batch_state.select(lookup_buckets, "digest")
            )
            # Write to the sink first: once the state is updated, a retry would drop the whole batch.
            kept_count = sink.append(
                deduplicate_messages(df, batch_state, prior_state, window_seconds), tag
            ).count()
            state_table.upsert(merge_dedup_state(batch_state, prior_state), tag)
        return {"kept": kept_count, "dropped": received_count - kept_count}

    return options.for_each_batch(messages, process_batch)
