"""Running aggregates over groups that may be too large for one task.

A window function sorts a whole group in one task. To avoid this, the table is range-partitioned
into equal slices by sort order, so a skewed group spans many slices. The window runs within each
slice, and the group's preceding slices are merged in from a small table of per-slice aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from reelwright.sources.folders import checkpoint


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int
) -> DataFrame:
    """Add a ``slice`` column that is non-decreasing in ``order_by`` order.

    The result is checkpointed so the sampled range boundaries cannot change on recomputation.
    """
    partitioned = df.repartitionByRange(num_slices, *order_by)
    return checkpoint(partitioned.withColumn("slice", spark_partition_id()))


def with_preceding_sum(
    sliced_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""

    def null_safe_add(within_slice: Column, preceding_slices: Column) -> Column:
        return coalesce(within_slice, lit(0)) + coalesce(preceding_slices, lit(0))

    return _with_running_aggregate(
        sliced_df, output_col, value, keys, order_by, F.sum, null_safe_add
    )


def with_preceding_max(
    sliced_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows, or null if there are none."""
    return _with_running_aggregate(
        sliced_df, output_col, value, keys, order_by, F.max, greatest
    )


def _with_running_aggregate(
    sliced_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    slice_keys = [*keys, "slice"]
    prefix_agg = aggregate(col("_carried")).over(
        preceding_window.partitionBy(*keys).orderBy("slice")
    )
    prefix_df = (
        sliced_df.groupBy(slice_keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", prefix_agg)
        .filter(col("_carried").isNotNull())
    )
    return (
        sliced_df.withColumn(
            output_col,
            aggregate(value).over(
                preceding_window.partitionBy(slice_keys).orderBy(*order_by)
            ),
        )
        .join(prefix_df, slice_keys, "left")
        .withColumn(output_col, combine(col(output_col), col("_carried")))
        .drop("_carried")
    )
