"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    posexplode,
    shiftleft,
    split,
    unix_seconds,
    xxhash64,
)

from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.folders import exists, join_path, stream_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist yet."""
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_table(spark, TABLE_SCHEMAS[name])


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest file first.

    Without ``files_per_batch``, each micro-batch includes all files added since the previous one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files, such as rotated feed captures, as a stream of feed lines.

    Each file is read whole, and its modification time becomes ``received_at``. Line ids increase
    with that time in seconds, then with position in the file. Files modified in the same second
    start at offsets hashed from their names.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    modified_at = col("_metadata.file_modification_time")
    name_hash = pmod(xxhash64("_metadata.file_name"), lit(1 << 30))
    lines = reader.text(stream_path(spark, path), wholetext=True).select(
        (shiftleft(unix_seconds(modified_at), 31) + name_hash).alias("first_id"),
        modified_at.alias("received_at"),
        posexplode(split("value", r"\r\n?|\n")).alias("place", "line"),
    )
    line_id = (col("first_id") + col("place")).alias("line_id")
    return lines.select(line_id, "received_at", "line")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return read_file_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def conform_to_schema(
    spark: SparkSession, df: DataFrame | None, schema: str
) -> DataFrame:
    """Select the schema's columns, filling missing ones with null. ``None`` gives no rows."""
    empty_df = empty_table(spark, schema)
    if df is None:
        return empty_df
    return df.unionByName(empty_df, allowMissingColumns=True).select(empty_df.columns)
