"""Tests for k-d tree sharding: exact medians, balance under skew, slot assignment and output files."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, format_string, lit, when

from reelwright.llm.queries import shard_manifest
from reelwright.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import assert_rows, get_physical_plan, to_sorted_tuples


def group_by_shard(manifest_df) -> dict[int, list]:
    """Group manifest rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in manifest_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_splits_sample_into_sixteen_balanced_shards(spark, sample_dir, sample_rows):
    manifest_df = shard_manifest(spark, sample_dir)
    assert "NestedLoop" not in get_physical_plan(manifest_df)
    shards = group_by_shard(manifest_df)
    texts = {row["doc_id"]: row["text"].encode() for row in sample_rows}
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert sorted(shards) == list(range(16))
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    mean_size = sum(row.size for row in rows) / 16
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shard_rows) - mean_size) <= max_doc_size
        for shard_rows in shards.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_at_weighted_median_of_widest_dimension(table):
    # The first split isolates the larger documents at x = 0. Both halves are then widest along y.
    grid = [(x, y) for x in range(4) for y in range(4)]
    rows = [(4 * x + y, f"{x}{y}".ljust(8 if x == 0 else 2), x, y) for x, y in grid]
    documents_df = table(rows, "doc_id bigint, text string, x int, y int")
    shards = group_by_shard(
        plan_shards(documents_df, target_bytes=18, dimensions=["x", "y"])
    )
    actual = [sorted(row.doc_id for row in shards[shard]) for shard in range(4)]
    assert actual == [[0, 1], [2, 3], [4, 5, 8, 9, 12, 13], [6, 7, 10, 11, 14, 15]]


def test_balances_large_duplicate_group_across_odd_shard_count(spark):
    text = when(col("id") % 2 == 0, "same text").otherwise(
        format_string("text %04d", "id")
    )
    documents_df = spark.range(9000).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    single_source_df = documents_df.withColumn("source", lit("web"))
    shards = group_by_shard(
        plan_shards(single_source_df, shards=5, dimensions=["source"])
    )
    assert [len(shards[shard]) for shard in range(5)] == pytest.approx(
        [1800] * 5, abs=1
    )


@pytest.mark.parametrize("repeated_id", [7, None])
def test_balances_shards_when_half_of_rows_are_duplicates(spark, tmp_path, repeated_id):
    is_duplicate = col("id") % 2 == 0
    documents_df = spark.range(4000, numPartitions=5).select(
        when(is_duplicate, repeated_id).otherwise(col("id") + 10).alias("doc_id"),
        when(is_duplicate, "same text")
        .otherwise(format_string("text %04d", "id"))
        .alias("text"),
        lit("web").alias("source"),
        col("id").alias("fetch"),
    )
    manifest_df = plan_shards(documents_df, shards=4, dimensions=["source"])
    assert [
        len(rows) for rows in group_by_shard(manifest_df).values()
    ] == pytest.approx([1000] * 4, abs=1)
    write_shards(
        documents_df.repartition(3), manifest_df, str(tmp_path / "shards"), ["source"]
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select(documents_df.columns), to_sorted_tuples(documents_df))
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_rows(
        written_df.select(assignment_columns),
        to_sorted_tuples(manifest_df.select(assignment_columns)),
    )


@pytest.mark.parametrize(("groups", "parted"), [(1, 0), (5, 1)])
def test_splits_duplicate_group_at_median_only_when_needed_for_balance(
    spark, groups, parted
):
    # Five blocks of 200 documents; either the middle block or all five are duplicate groups.
    block_id = floor(col("id") / 200)
    text_id = when(F.abs(block_id - 2) <= groups // 2, 1000 + block_id).otherwise(
        col("id")
    )
    text = format_string("%04d", text_id).alias("text")
    documents_df = spark.range(1000).select(col("id").alias("doc_id"), text)
    manifest_df = plan_shards(documents_df, shards=2, dimensions=["doc_id"])
    assert [len(rows) for rows in group_by_shard(manifest_df).values()] == [500, 500]
    shard_counts_df = (
        manifest_df.join(documents_df, "doc_id")
        .groupBy("text")
        .agg(count_distinct("shard"))
    )
    assert sum(num_shards > 1 for _, num_shards in shard_counts_df.collect()) == parted


def test_writes_each_edge_case_row_once_in_slot_order(spark, odd_documents, tmp_path):
    input_df = with_clashing_columns(odd_documents)
    output_dir = tmp_path / "shards"
    manifest_df = plan_shards(input_df, shards=3)
    shards = group_by_shard(manifest_df)
    null_text_rows = [
        row for rows in shards.values() for row in rows if row.doc_id == 1
    ]
    assert [(row.size, row.text_crc32) for row in null_text_rows] == [(1, 0)]
    write_shards(input_df, manifest_df, str(output_dir))
    assert_rows(
        spark.read.parquet(str(output_dir)).select(odd_documents.columns),
        EDGE_CASE_DOCUMENTS,
    )
    for shard, rows in shards.items():
        (file,) = (output_dir / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["slot"].to_pylist() == list(range(len(rows)))


def test_empty_input_returns_no_shards(no_documents):
    assert plan_shards(no_documents, shards=16).collect() == []
