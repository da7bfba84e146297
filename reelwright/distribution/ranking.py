"""Top-N selection. Each variant prunes its input before the shuffle to keep skewed groups small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lit,
    spark_partition_id,
    struct,
)

from reelwright.distribution.partitioning import KeySet, hash_block_id

SortOrder = Sequence[Column | str]

_NUM_SALTS = 256

# If a sample holds 300 of the first n rows, its 400th row is near position 4n/3 in the full data.
_SAMPLED_WITHIN_LIMIT = 300
_BOUNDARY_POSITION = 400


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank: str = "rank_pos"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank: str = "rank_pos",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the group limit map-side, but only up to ``windowGroupLimitThreshold``. For larger
    limits, the groups are salted and pruned in a separate pass first.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[str], rank_col: str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", hash_block_id(_NUM_SALTS, spark_partition_id()))
        df = rank_and_limit(salted, [*keys, "_salt"], "_place").drop("_salt", "_place")
    return rank_and_limit(df, keys, rank)


def top_n_for_keys(
    df: DataFrame,
    key_set: KeySet,
    order_by: SortOrder,
    limit: int,
    rank: str = "rank_pos",
) -> DataFrame:
    """Apply :func:`top_n_per_group` to only the groups in ``key_set``.

    A small key set filters the rows before ranking. Filtering by a large one requires a shuffle,
    so the rows are ranked and pruned first to avoid shuffling an entire skewed group.
    """
    keys = key_set.keys.columns
    if key_set.is_small:
        return top_n_per_group(key_set.keep(df), keys, order_by, limit, rank)
    top_rows = top_n_per_group(df.filter(key_set.within), keys, order_by, limit, rank)
    return top_rows.join(key_set.keys, keys)


def smallest_n_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by all columns, ascending with nulls last.

    Intended for large limits, where a plain sort and limit sends ``limit`` rows from every
    partition to one task. A small sample gives a boundary row slightly past the cutoff, and only
    the rows before it are sorted.
    """
    order_by = [asc_nulls_last(name) for name in df.columns]
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLED_WITHIN_LIMIT / max(limit, 1)), seed=0
    )
    sample_rows = sample_df.orderBy(*order_by).limit(_BOUNDARY_POSITION).collect()
    if len(sample_rows) == _BOUNDARY_POSITION:
        boundary_row = sample_rows[-1]
        key = _sort_key([col(name) for name in df.columns])
        boundary = _sort_key(
            [lit(boundary_row[f.name]).cast(f.dataType) for f in df.schema]
        )
        # A predicate on the leading column alone can be pushed down to skip Parquet row groups.
        candidates = (
            df if boundary_row[0] is None else df.filter(df[0] <= boundary_row[0])
        )
        num_before, num_ties = candidates.agg(
            count_if(key < boundary), count_if(key == boundary)
        ).first()
        if num_before >= limit:
            df = candidates.filter(key < boundary)
        elif num_before + num_ties >= limit:
            ties = candidates.filter(key == boundary).limit(limit - num_before)
            return candidates.filter(key < boundary).unionByName(ties)
    return df.orderBy(*order_by).limit(limit)


def _sort_key(values: Sequence[Column]) -> Column:
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])
