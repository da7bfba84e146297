"""Number duplicate rows so that each occurrence can be hashed independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from reelwright.distribution.partitioning import lookup_join
from reelwright.distribution.running import with_preceding_sum
from reelwright.sources.folders import checkpoint, materialize


def number_occurrences(
    df: DataFrame, key: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add ``occurrence``, a consecutive zero-based row number within each ``key``.

    Keys must not be null. Only rows with duplicate keys are shuffled, and they are numbered in
    slices no larger than an input partition, so any amount of key skew is safe. If rows with the
    same key can differ, ``order_by`` must distinguish them to keep task retries deterministic.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    zero = lit(0).cast("bigint")
    if duplicate_keys.isEmpty():
        return df.withColumn("occurrence", zero)
    unique_rows = lookup_join(df, duplicate_keys, key, "left_anti").withColumn(
        "occurrence", zero
    )
    duplicate_rows = lookup_join(
        df.withColumn("slice", spark_partition_id()), duplicate_keys, key
    )
    numbered = with_preceding_sum(
        checkpoint(duplicate_rows), "occurrence", lit(1), [key], [key, *order_by]
    )
    return unique_rows.unionByName(numbered.drop("slice")).select(
        *df.columns, "occurrence"
    )


def occurrence_hash(hash_col: str) -> Column:
    """Return the row's hash, salted with ``occurrence`` for every occurrence after the first."""
    is_first = col("occurrence") == 0
    return when(is_first, col(hash_col)).otherwise(xxhash64(hash_col, "occurrence"))
