"""Start streaming jobs and track their metrics."""

import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwright.sources.folders import cached, join_path
from reelwright.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Takes a micro-batch and its idempotency tag, and optionally returns metrics to report.
BatchHandler = Callable[[DataFrame, str], Mapping[str, int] | None]

_POLL_SECONDS = 5
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class Gauge(int):
    """A metric that overwrites its previous value instead of accumulating like a counter."""


@dataclass
class RunningJob:
    """A streaming query and the metrics it has reported since it started."""

    query: StreamingQuery
    totals: Counter = field(default_factory=Counter)
    _last_reported: int = -1

    def wait(self) -> dict[str, int]:
        """Block until the query terminates and return its metric totals; raise if it failed."""
        terminated = False
        while not terminated:
            terminated = self.query.awaitTermination(_POLL_SECONDS)
            for progress in self.query.recentProgress:
                if progress.observedMetrics and progress.batchId > self._last_reported:
                    self._last_reported = progress.batchId
                    for counts in progress.observedMetrics.values():
                        _report(self.totals, progress.batchId, counts.asDict())
        return dict(self.totals)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a streaming job.

    Without an ``interval``, such as "30 seconds", the job processes the available data and stops.
    ``state_partitions`` applies to Spark's built-in stateful operators, whose partition count is
    fixed on the first run and otherwise defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def state_path(self, name: str) -> str:
        """Return the path for a state table, which must share the checkpoint's lifecycle."""
        return join_path(self.checkpoint, "tables", name)

    def start(self, writer: DataStreamWriter) -> RunningJob:
        """Start the streaming query. The returned job reports its observed metrics."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        location = join_path(self.checkpoint, "query")
        return RunningJob(
            writer.option("checkpointLocation", location).trigger(**trigger).start()
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> RunningJob:
        """Start a query that calls ``handler`` on each micro-batch.

        On restart, Spark replays the uncommitted batch. The replay gets the same tag, so tables
        that already committed the batch skip the write.
        """
        totals = Counter()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            _report(totals, batch_id, handler(batch_df, f"{query_id}.{batch_id}"))

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return RunningJob(self.start(writer).query, totals)

    def skip_backlog(self, stream: DataFrame) -> None:
        """Advance a new job's checkpoint to the latest source offsets.

        ``stream`` is the job's stream with all input filtered out, so its state is initialized but
        stays empty. This runs only once per checkpoint, so a restarted job does not skip data.
        """
        spark = stream.sparkSession
        marker_table = VersionedTable(
            spark, self.state_path("attached"), "attached_at timestamp"
        )
        if not marker_table.exists():
            replace(self, interval=None).for_each_update(
                stream, lambda batch_df, tag: None
            ).wait()
            marker_table.replace(
                spark.range(1).select(current_timestamp().alias("attached_at"))
            )

    def for_each_update(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "update"
    ) -> RunningJob:
        """Like :meth:`for_each_batch`, for the output of Spark's built-in stateful operators.

        State is stored on disk in RocksDB. Spark commits it only when a batch is fully evaluated,
        so every batch is materialized, even a replay that the tables have already committed.
        """

        def process_batch(batch_df: DataFrame, tag: str) -> Mapping[str, int] | None:
            with cached(batch_df) as cached_df:
                cached_df.count()
                return handler(cached_df, tag)

        overrides = dict(_STATE_SETTINGS)
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts.
        with _QUERY_START_LOCK, _override_spark_conf(stream.sparkSession, overrides):
            return self.for_each_batch(stream, process_batch, output_mode)

    def write_stateful(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, str], object],
        output_mode: str,
    ) -> RunningJob:
        """Start a stateful query that passes each output batch to a table's ``write`` method."""

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            write(batch_df, tag)

        return self.for_each_update(stream, write_batch, output_mode)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _report(totals: Counter, batch_id: int, counts: Mapping[str, int] | None) -> None:
    if counts:
        for name, count in counts.items():
            totals[name] = (
                int(count) if isinstance(count, Gauge) else totals[name] + count
            )
        log.info("After batch %d: %s", batch_id, dict(totals))
