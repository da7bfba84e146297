"""Helpers for plans to run a job once to completion without modifying persistent data."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.distribution.partitioning import repartition_if_small
from reelwright.sources.folders import scratch_folder
from reelwright.sources.stores import FolderStore
from reelwright.sources.tables import read_table, stream_table
from reelwright.streaming.runner import StreamOptions


def create_scratch_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in a scratch directory."""
    return FolderStore(spark, scratch_folder(spark))


def run_once_options(spark: SparkSession) -> StreamOptions:
    """Return stream options that use a new checkpoint and stop once all input is processed."""
    parallelism = spark.sparkContext.defaultParallelism
    return StreamOptions(scratch_folder(spark), state_partitions=parallelism)


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Stream a table, repartitioned if small, for jobs that cannot check micro-batch sizes."""
    return repartition_if_small(
        stream_table(spark, data_dir, name), read_table(spark, data_dir, name)
    )
