"""The event topic, backed by Kafka or a folder of Parquet files.

Messages have the columns ``message_id``, ``received_at``, ``message_key`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from reelwright.schemas import ARRIVAL_ID_TYPE, TABLE_SCHEMAS
from reelwright.sources.tables import read_file_stream

MESSAGE_SCHEMA = TABLE_SCHEMAS["topic_messages"]
MESSAGE_COLUMNS = ("message_id", "received_at", "message_key", "payload")

_MAX_PARTITIONS = 1 << 16


class Topic(Protocol):
    """A stream of keyed messages."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


class Sink(Protocol):
    """A destination for batch appends: a Kafka topic or a versioned table."""

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append the batch identified by ``tag`` and return the rows it added."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic with a single producer and exactly-once publishing."""

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream, starting from the earliest."""
        return read_file_stream(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps the producer's ids and timestamps, as no broker sets them."""
        df = messages.select(*MESSAGE_COLUMNS)
        return df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    Spark's Kafka writes are at-least-once, so a retried batch produces duplicate messages.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream. Starting offsets apply only to a new consumer."""
        options = self._options(
            subscribe=self.name, startingOffsets=self.starting_offsets
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(**self._options(topic=self.name))

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Publish one batch of messages and return them."""
        writer = to_kafka_records(df).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()
        return df

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that follow arrival order per key.

    Offsets are not comparable across partitions, so an extra ``arrival`` column provides a total
    order by timestamp, partition and offset. Its type is too wide to use as the id.
    """
    millis = unix_millis("timestamp").cast("decimal(14, 0)")
    arrival_prefix = (millis * 10**5 + col("partition")).cast("decimal(19, 0)")
    return records.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        (arrival_prefix * Decimal(10**19) + col("offset"))
        .cast(ARRIVAL_ID_TYPE)
        .alias("arrival"),
    )


def with_arrival_order_ids(df: DataFrame, id_column: str = "message_id") -> DataFrame:
    """Set ``id_column`` to ``arrival``, if present, so ids follow arrival order across keys."""
    return df.withColumn(id_column, col("arrival")) if "arrival" in df.columns else df


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records."""
    return messages.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )
