"""Helpers that limit the memory usage of Spark's Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at :data:`MAX_BATCH_BYTES`, unless a limit is already set.

    Spark's default suits narrow rows. With full documents, the copies of one batch in the executor
    and its Python workers add up to several hundred megabytes per core.
    """
    conf = documents.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    return documents


def release_unused_memory(result: pa.Table) -> pa.Table:
    """Release unused Arrow memory, since later jobs reuse the worker, and return ``result``."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result
