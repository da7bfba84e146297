"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

Each document is a point with its metadata as coordinates and its byte size as weight. Nodes are
split at the weighted median of their widest dimension until the leaves reach the target size.
All nodes in a level are split at once, using histograms aggregated over a narrow table of points,
so no node is ever sorted or collected. Text is read once and only shuffled on write.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    floor,
    get,
    lit,
    md5,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from reelwright.distribution.partitioning import lookup_join
from reelwright.distribution.running import with_preceding_sum
from reelwright.llm.columns import stored_size, text_bytes
from reelwright.llm.occurrences import number_occurrences, occurrence_hash
from reelwright.sources.folders import materialize

DIMENSIONS = ("lang", "source", "n_chars")

# A split key is a coordinate followed by a hash that breaks ties between equal coordinates.
_COORDINATE_BITS = 22
_TIE_BITS = 40
_MEMBER_BITS = 24

# Duplicate texts totaling at most this fraction of a shard are treated as a single point.
_GROUP_SIZE_FRACTION = 0.05
_MAX_BINS = 4096
_BINS_PER_PASS = 1 << 20
_ROWS_PER_SLICE = 1 << 18

_ROW_ID_COLUMNS = ["row_key", "occurrence"]


def plan_shards(
    documents: DataFrame,
    target_bytes: int = 256 << 20,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Build a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The shard count is derived from ``target_bytes``; if ``shards`` is given, the target is the
    total size divided by that count. Each split is off by at most half the size of the document or
    small group at the median. Slots are consecutive from 0 and assigned in random order.

    Numeric and timestamp dimensions are ordered by value, others by hash, with nulls first.
    Duplicate texts are colocated in one shard unless they would overflow it or there are too few
    other documents to balance the sizes. Null text has size 1 and checksum 0. Every row gets a
    slot, including duplicates and null ids, and is identified by ``row_key`` and ``occurrence``.
    """
    rows_df = materialize(
        documents.select(
            "doc_id",
            _row_key(dimensions),
            _row_hash(dimensions).alias("draw"),
            stored_size().alias("size"),
            crc32(text_bytes()).alias("text_crc32"),
            xxhash64(text_bytes()).alias("group"),
            array(
                *[_dimension_coordinate(documents, name) for name in dimensions]
            ).alias("point"),
        )
    )
    stats = rows_df.agg(
        count("*").alias("rows"), *_extent_aggregates(len(dimensions))
    ).first()
    total_bytes = stats.size or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    scaled_coords = [
        _scale_coordinate(axis, stats.low[axis], stats.high[axis])
        for axis in range(len(dimensions))
    ]
    point_columns = {"point": array(*scaled_coords), "draw": occurrence_hash("draw")}
    rows_df = number_occurrences(rows_df, "row_key").withColumns(point_columns)
    points_df = _colocate_duplicates(rows_df, total_bytes / shards)

    # A node is identified by its first shard and spans ``leaves`` shards.
    points_df = materialize(
        points_df.withColumns({"shard": lit(0), "leaves": lit(shards)})
    )
    for _ in range(math.ceil(math.log2(shards))):
        points_df = _split_nodes(points_df, len(dimensions))

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    slice_bits = max(
        8 * parallelism, stats.rows // shards // _ROWS_PER_SLICE
    ).bit_length()
    columns = ["doc_id", *_ROW_ID_COLUMNS, "size", "text_crc32", "shard"]
    sliced_df = points_df.select(
        *columns, "draw", shiftright("draw", 64 - slice_bits).alias("slice")
    )
    manifest_df = with_preceding_sum(
        sliced_df, "slot", lit(1), ["shard"], ["draw", *_ROW_ID_COLUMNS]
    )
    return manifest_df.select(*columns, "slot")


def write_shards(
    documents: DataFrame,
    manifest: DataFrame,
    path: str,
    dimensions: Sequence[str] = DIMENSIONS,
) -> None:
    """Write the documents to a new directory, one Parquet file per shard, sorted by slot.

    ``manifest`` must come from :func:`plan_shards` with the same documents and dimensions.
    """
    rows_df = documents.drop("shard", "slot").select(
        _row_key(dimensions), struct("*").alias("row")
    )
    keyed_df = number_occurrences(rows_df, "row_key", [md5(to_json("row"))])
    joined_df = keyed_df.join(
        manifest.select(*_ROW_ID_COLUMNS, "shard", "slot"), _ROW_ID_COLUMNS
    )
    sharded_df = joined_df.select("row.*", "shard", "slot").repartition("shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _row_hash(dimensions: Sequence[str]) -> Column:
    return xxhash64("doc_id", text_bytes(), *dimensions)


def _row_key(dimensions: Sequence[str]) -> Column:
    return concat_ws(":", F.hex(_row_hash(dimensions)), "doc_id").alias("row_key")


def _dimension_coordinate(documents: DataFrame, name: str) -> Column:
    if isinstance(documents.schema[name].dataType, NumericType | TimestampType):
        value = col(name).cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(col(name).isNotNull(), xxhash64(name).cast("double"))


def _extent_aggregates(num_dims: int) -> list[Column]:
    """Return aggregate expressions for the total ``size`` and bounding box of a set of points."""
    return [
        F.sum("size").alias("size"),
        array(*[F.min(col("point")[axis]) for axis in range(num_dims)]).alias("low"),
        array(*[F.max(col("point")[axis]) for axis in range(num_dims)]).alias("high"),
    ]


def _scale_coordinate(axis: int, low: float | None, high: float | None) -> Column:
    """Min-max scale a coordinate to a corpus-wide grid so widths are comparable across axes."""
    if low == high:
        return lit(0).cast("bigint")
    normalized = (col("point")[axis] / 2 - low / 2) / (high / 2 - low / 2)
    return coalesce(1 + floor(normalized * ((1 << _COORDINATE_BITS) - 2)), lit(0))


def _colocate_duplicates(rows_df: DataFrame, shard_bytes: float) -> DataFrame:
    """Assign duplicate texts the same point and add the ``tie`` tiebreaker.

    ``tie`` is identical within a small group and varies only in its low bits within a large one.
    ``is_bulky`` flags large groups that still fit in one shard.
    """
    groups_df = rows_df.groupBy("group").agg(
        min_by("point", "draw").alias("common"),
        (F.sum("size") / shard_bytes).alias("share"),
        count("*").alias("members"),
    )
    duplicates_df = materialize(groups_df.where(col("members") > 1).drop("members"))
    is_large = col("share") > _GROUP_SIZE_FRACTION
    salt = when(is_large, pmod("draw", lit(1 << _MEMBER_BITS))).otherwise(0)
    point_columns = {
        "point": coalesce("common", "point"),
        "tie": shiftrightunsigned("group", 64 - _TIE_BITS).bitwiseXOR(salt),
        "is_bulky": coalesce(is_large & (col("share") <= 1), lit(False)),
    }
    joined_df = lookup_join(rows_df, duplicates_df, "group", "left")
    return joined_df.withColumns(point_columns).drop(*duplicates_df.columns)


def _split_nodes(points_df: DataFrame, num_dims: int) -> DataFrame:
    """Split every node that spans multiple shards, assigning each point to one of two children.

    A node with an odd shard count is split unevenly, at the corresponding weighted quantile.
    """
    by_node = points_df.where(col("leaves") > 1).groupBy("shard", "leaves")
    nodes = (
        by_node.agg(*_extent_aggregates(num_dims))
        .toArrow()
        .to_pandas()
        .set_index("shard")
    )
    if nodes.empty:
        return points_df
    low = np.stack(nodes["low"].to_numpy())
    high = np.stack(nodes["high"].to_numpy())
    widest_idx = np.arange(len(nodes)), (high - low).argmax(1)
    search_params = pd.DataFrame(
        {
            "wanted": nodes["size"] * (nodes["leaves"] // 2 / nodes["leaves"]),
            "axis": widest_idx[1],
            "fence": 1 << (_COORDINATE_BITS + _TIE_BITS),
            "low": low[widest_idx] << _TIE_BITS,
            "high": ((high[widest_idx] + 1) << _TIE_BITS) - 1,
        }
    )
    medians = _find_weighted_medians(points_df, search_params)
    # If the median falls in an ``is_bulky`` group, send it and all later such groups to the right
    # child intact, and rebalance the split with the remaining points.
    conflicts = medians[medians.is_bulky]
    if not conflicts.empty:
        group_min_keys = conflicts.low - conflicts.low % (1 << _MEMBER_BITS)
        adjusted = _find_weighted_medians(
            points_df, search_params.loc[conflicts.index].assign(fence=group_min_keys)
        )
        medians = pd.concat([medians.drop(adjusted.index), adjusted])
    split_planes = medians[["axis", "fence", "cut"]]
    left_leaves = shiftright("leaves", 1)
    is_left = _split_key() < col("cut")
    child_columns = {
        "shard": col("shard") + when(is_left, 0).otherwise(left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(col("leaves") - left_leaves),
    }
    return (
        _join_nodes(points_df, split_planes)
        .withColumns(child_columns)
        .drop(*split_planes.columns)
    )


def _find_weighted_medians(points_df: DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Find each node's exact ``cut`` such that the weight below it is closest to ``wanted``.

    Each pass builds a weighted histogram between a node's ``low`` and ``high`` keys and narrows the
    range to the bin containing the median, until one key remains. Only the bins are collected to
    the driver. Nodes whose total weight is below ``wanted`` are omitted.
    """
    key, medians = col("key"), []
    aggregates = [
        F.sum("size").alias("weight"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.max("is_bulky").alias("is_bulky"),
    ]
    while not nodes.empty:
        num_bins = min(_MAX_BINS, max(4, _BINS_PER_PASS // len(nodes)))
        bounds = nodes[["axis", "fence", "low", "high"]]
        histogram_df = (
            _join_nodes(
                points_df, bounds.assign(width=(nodes.high - nodes.low) // num_bins + 1)
            )
            .withColumn("key", _split_key())
            .where(key.between(col("low"), col("high")))
            .groupBy("shard", expr("(key - low) DIV width").alias("bin"))
            .agg(*aggregates)
        )
        bins = histogram_df.toArrow().to_pandas().sort_values(["shard", "bin"])
        bins = bins.join(nodes[["axis", "fence", "wanted"]], on="shard")
        bins["wanted"] -= bins.groupby("shard").weight.cumsum() - bins.weight
        nodes = bins[bins.wanted <= bins.weight].groupby("shard").first()
        nodes["cut"] = nodes.low + (2 * nodes.wanted >= nodes.weight)
        medians.append(nodes[nodes.low == nodes.high])
        nodes = nodes[nodes.low < nodes.high]
    return pd.concat(medians)


def _split_key() -> Column:
    """Return a point's key on its node's split axis.

    The key is null for ``is_bulky`` points at or above ``fence``, routing them to the right child.
    """
    key = shiftleft(get("point", col("axis").cast("int")), _TIE_BITS) + col("tie")
    return when(~col("is_bulky") | (key < col("fence")), key)


def _join_nodes(points_df: DataFrame, nodes: pd.DataFrame) -> DataFrame:
    nodes_df = points_df.sparkSession.createDataFrame(
        pa.Table.from_pandas(nodes.reset_index())
    )
    return lookup_join(points_df, nodes_df, "shard", "left", at_most_rows=len(nodes))
