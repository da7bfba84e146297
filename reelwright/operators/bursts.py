"""Per-movie sliding-window trend scores at each event, for the current and previous window.

The event count between two timestamps is the difference of two running counts. Each event therefore
inserts three probe rows, one per window boundary, into its movie's time-ordered events. The running
counts are computed over range slices, which spreads a hot movie across the cluster and avoids skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    getbit,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from reelwright.distribution.partitioning import compute_num_blocks
from reelwright.distribution.running import (
    assign_range_slices,
    with_preceding_max,
    with_preceding_sum,
)
from reelwright.operators.trends import WINDOW_SECONDS
from reelwright.sources.folders import checkpoint

EVENTS_PER_SLICE = 1_000_000
_MIN_EVENTS_PER_TASK = 2_000


def compute_trend_scores(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    events_per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Compute the movie's ``score`` and ``previous_score`` at each trend event.

    These are the event counts in the window ending at this event and in the preceding window. Only
    messages up to the event's own ``message_id`` are counted, even if arrival times are out of order.
    """
    events = checkpoint(events.select("movie_id", "message_id", "received_sec"))
    spark = events.sparkSession
    num_slices = compute_num_blocks(
        spark, events.count(), events_per_slice, _MIN_EVENTS_PER_TASK
    )
    partition_keys = ["movie_id", "lane"]
    sort_keys = ["at", "message_id"]
    markers = _build_window_markers(_assign_run_ids(events, num_slices), window_seconds)
    sliced = assign_range_slices(markers, partition_keys + sort_keys, num_slices)
    running_counts = with_preceding_sum(
        sliced, "below", col("counts"), partition_keys, sort_keys
    )

    def count_before(edge: int) -> Column:
        return F.sum(when(col("edge") == edge, col("below")))

    return running_counts.groupBy("message_id", "movie_id", "received_sec").agg(
        (count_before(0) - count_before(1) + 1).alias("score"),
        (count_before(1) - count_before(2)).alias("previous_score"),
    )


def _assign_run_ids(events: DataFrame, num_slices: int) -> DataFrame:
    """Number each movie's runs of consecutive messages with non-decreasing arrival times."""
    partition_keys = ["movie_id"]
    sort_keys = ["message_id"]
    arrival = struct("message_id", "received_sec")
    sliced = with_preceding_max(
        assign_range_slices(events, partition_keys + sort_keys, num_slices),
        "last",
        arrival,
        partition_keys,
        sort_keys,
    )
    new_run_flag = when(col("received_sec") < col("last.received_sec"), 1).otherwise(0)
    sliced = with_preceding_sum(sliced, "run", new_run_flag, partition_keys, sort_keys)
    return checkpoint(
        sliced.select(*events.columns, (col("run") + new_run_flag).alias("run"))
    )


def _build_window_markers(events: DataFrame, window_seconds: int) -> DataFrame:
    """Assign events and their probes to groups (``lane``) that can be counted in time order alone.

    Each run forms a group, and no others are needed if arrival times are in order. Otherwise, each
    internal node of a binary tree over the run ids also forms a group, in which the left subtree
    supplies counted events and the right subtree supplies probes. Each event thus probes every
    earlier run exactly once, across log(runs) groups.
    """
    num_levels = (events.agg(F.max("run")).first()[0] or 0).bit_length()
    run_id = col("run")
    received_sec = col("received_sec")
    window_edges = [
        received_sec,
        received_sec - window_seconds - 1,
        received_sec - 2 * window_seconds - 1,
    ]

    def build_marker(level: int, edge: int | None, is_counted: bool) -> Column:
        return struct(
            (shiftright(run_id, level) * (num_levels + 1) + level).alias("lane"),
            lit(edge).cast("int").alias("edge"),
            window_edges[edge or 0].alias("at"),
            lit(int(is_counted)).alias("counts"),
        )

    markers_by_level = [
        array(*[build_marker(0, edge, is_counted=edge == 0) for edge in range(3)])
    ]
    for level in range(1, num_levels + 1):
        probes = array(
            *[build_marker(level, edge, is_counted=False) for edge in range(3)]
        )
        in_right_subtree = getbit(run_id, lit(level - 1)) == 1
        markers_by_level.append(
            when(in_right_subtree, probes).otherwise(
                array(build_marker(level, None, True))
            )
        )
    return events.select(
        "movie_id", "message_id", "received_sec", inline(concat(*markers_by_level))
    )
