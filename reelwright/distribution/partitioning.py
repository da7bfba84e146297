"""Size-based helpers for choosing join strategies and partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

BROADCAST_LIMIT_BYTES = 32 << 20
_BYTES_PER_KEY = 48
_BYTES_PER_ROW = 40
_BYTES_PER_FIELD = 8

_MAX_LISTED_KEYS = 10_000
_MAX_KEY_RANGES = 64

_HOT_KEY_FRACTION = 0.01
_SALTS_PER_CORE = 4
_PLAIN_TYPES = (NumericType, StringType, BinaryType, TimestampType)

# Spark's minimum file split size. Small inputs produce too few splits to use every core.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an overestimate after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(lookup: DataFrame, size_bound_bytes: int | None = None) -> bool:
    """Return whether the in-memory size of a join side is within the broadcast limit.

    Uses ``size_bound_bytes`` if the caller has an upper bound. Otherwise a side that is small on
    disk is measured by summing its row sizes, since files may be compressed 100x.
    """
    if size_bound_bytes is None:
        if estimate_size_in_bytes(lookup) > BROADCAST_LIMIT_BYTES:
            return False
        row_size_sql = " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType)
            for field in lookup.schema
        )
        size_df = lookup.coalesce(1).selectExpr(
            f"sum({_BYTES_PER_ROW} + {row_size_sql})"
        )
        size_bound_bytes = size_df.collect()[0][0] or 0
    return size_bound_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    lookup: DataFrame, size_bound_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a join side if it passes :func:`fits_broadcast`.

    A larger side falls back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(lookup)
        if fits_broadcast(lookup, size_bound_bytes)
        else _prevent_broadcast(lookup)
    )


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Apply :func:`broadcast_if_small` to a derived table of short keys, sized by row count."""
    return broadcast_if_small(keys, _estimate_key_bytes(keys, keys.count()))


@dataclass(frozen=True)
class KeySet:
    """A set of keys for filtering large tables with a semi join.

    If the first key column is an integer, ``within`` is a predicate with a few ranges covering its
    values. It is pushed down to the scan, so most files are skipped if they are sorted by that key.
    """

    keys: DataFrame
    within: Column
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, *key_cols: str) -> "KeySet":
        """Build a key set from the distinct non-null values of ``key_cols`` in ``rows``."""
        keys = rows.select(*key_cols).dropna().distinct()
        first_col = key_cols[0]
        range_predicate = "true"
        key_counts = (
            keys.groupBy(first_col)
            .count()
            .orderBy(first_col)
            .limit(_MAX_LISTED_KEYS + 1)
            .toArrow()
        )
        if len(key_counts) > _MAX_LISTED_KEYS:
            count, *bounds = keys.agg(
                F.count("*"), F.min(first_col), F.max(first_col)
            ).first()
        else:
            count = sum(key_counts["count"].to_pylist())
            bounds = None
            if len(key_cols) == 1:
                keys = rows.sparkSession.createDataFrame(key_counts.select([first_col]))
        if isinstance(keys.schema[0].dataType, IntegralType):
            ranges = (
                [bounds]
                if bounds
                else _compute_key_ranges(sorted(key_counts[first_col].to_pylist()))
            )
            range_predicate = _build_or_predicate(
                [f"{first_col} BETWEEN {low} AND {high}" for low, high in ranges]
            )
        return cls(
            keys,
            expr(range_predicate),
            fits_broadcast(keys, _estimate_key_bytes(keys, count)),
        )

    def keep(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to these keys. A small key set is broadcast to avoid a shuffle."""
        keys_df = broadcast(self.keys) if self.is_small else self.keys
        matches = table.filter(self.within).join(
            keys_df, self.keys.columns, "left_semi"
        )
        return matches.select(table.columns)


def filter_by_keys(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the keys present in ``rows``; see :class:`KeySet`."""
    return KeySet.of(rows, *keys).keep(table)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    at_most_rows: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key.

    Uses a broadcast join if the table fits, otherwise a salted join (unsalted for streams). For a
    table of narrow columns with a known maximum row count, pass ``at_most_rows`` to skip sizing it.
    """
    size_bound_bytes = (
        None if at_most_rows is None else _estimate_key_bytes(lookup, at_most_rows)
    )
    if fits_broadcast(lookup, size_bound_bytes):
        return rows.join(broadcast(lookup), key, how)
    lookup = _prevent_broadcast(lookup)
    return (
        rows.join(lookup, key, how)
        if rows.isStreaming
        else salted_join(rows, lookup, key, how)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join skewed ``rows`` to a large table, salting the hot keys.

    One pass finds up to 100 keys that may each hold over 1% of the rows. Their rows are salted,
    and only their rows in ``lookup`` are replicated. ``how`` must be an inner or left join type.
    """
    is_hot = _is_hot_key(rows, key)
    num_salts = _SALTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _PLAIN_TYPES)
    ]
    salt = hash_block_id(num_salts, spark_partition_id(), *hash_cols)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    joined = salted.join(
        lookup.withColumn("_salt", exploded_salts), [key, *also_on, "_salt"], how
    )
    return joined.drop("_salt")


def unique_key_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join skewed ``rows`` to a large table with unique keys, which is not shuffled if bucketed.

    Hot keys, detected as in :func:`salted_join`, are joined by broadcasting their few lookup rows.
    """
    is_hot = _is_hot_key(rows, key)
    hot_matches = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key)
    return rows.filter(~is_hot).join(lookup, key).unionByName(hot_matches)


def repartition_if_small(
    rows: DataFrame, size_reference: DataFrame | None = None, by: str = ""
) -> DataFrame:
    """Repartition a small input to use idle cores before expensive per-row work.

    Large inputs are returned unchanged. A stream has no size estimate, so it is repartitioned only
    if the table it replays is passed as ``size_reference``. Set ``by`` to partition on the column
    of a subsequent grouping; by default rows are partitioned on all columns.
    """
    reference_df = rows if size_reference is None else size_reference
    if reference_df.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(reference_df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions, *([by] if by else rows.columns))


def get_partition_stats(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest partition."""
    counts = rows.groupBy(spark_partition_id()).count()
    return tuple(counts.agg(F.sum("count"), F.max("count")).fillna(0).first())


def compute_num_blocks(
    spark: SparkSession, rows: int, max_block_size: int, min_block_size: int
) -> int:
    """Return the number of blocks to use for a row count of ``rows``.

    Blocks hold up to about ``max_block_size`` rows, or down to ``min_block_size`` to use idle cores.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // min_block_size)
    return max(1, parallelism, math.ceil(rows / max_block_size))


def hash_block_id(num_blocks: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic block id from 0 to ``num_blocks - 1``."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def hash_bucket_id(buckets: int, key: Column | str) -> Column:
    """Return the bucket id that Spark assigns to a key for the given number of ``buckets``."""
    return pmod(F.hash(key), lit(buckets))


def explode_block_ids(num_blocks: int) -> Column:
    """Explode all block ids, replicating each row once per block."""
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching up to 100 keys that may each hold over 1% of ``rows``."""
    frequent_keys = rows.freqItems([key], _HOT_KEY_FRACTION).first()[0]
    return col(key).isin([value for value in frequent_keys if value is not None])


def _prevent_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not auto-broadcast a side that is small on disk."""
    return (
        lookup.hint("merge")
        if estimate_size_in_bytes(lookup) <= BROADCAST_LIMIT_BYTES
        else lookup
    )


def _compute_key_ranges(keys: list[int]) -> list[tuple[int, int]]:
    """Return a few ranges that cover the sorted keys, split at the widest gaps."""
    indices_by_gap = sorted(range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i])
    # With many keys, only the gaps between clusters are worth excluding.
    max_ranges = (
        _MAX_KEY_RANGES if len(keys) <= 8 * _MAX_KEY_RANGES else _MAX_KEY_RANGES // 16
    )
    split_points = sorted(indices_by_gap[: max_ranges - 1])
    return [
        (keys[start], keys[end - 1])
        for start, end in pairwise([0, *split_points, len(keys)])
        if keys
    ]


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, since Spark traverses it recursively."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    return f"({_build_or_predicate(conditions[::2])} OR {_build_or_predicate(conditions[1::2])})"


def _estimate_key_bytes(keys: DataFrame, count: int) -> int:
    return count * len(keys.columns) * _BYTES_PER_KEY


def _value_size_sql(value_sql: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes within a Spark row."""
    match kind:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value_sql})"
        case ArrayType(elementType=NumericType()):
            size_sql = f"{_BYTES_PER_FIELD} * array_size({value_sql})"
        case ArrayType(elementType=element_type):
            size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_value_size_sql('item', element_type)})"
        case StructType():
            size_sql = " + ".join(
                _value_size_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in kind
            )
        case MapType():
            size_sql = f"octet_length(to_json({value_sql}))"
        case _:
            return str(_BYTES_PER_FIELD)
    return f"coalesce({size_sql}, 0) + {2 * _BYTES_PER_FIELD}"
