"""Tests for file storage, view stores, versioned tables and Kafka topics."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from reelwright.sources import folders, topics
from reelwright.sources.stores import FolderStore, JdbcStore
from reelwright.sources.versioned import KeyedTable, VersionedTable
from tests.support import assert_rows, with_injected_failure

KEY_VALUE_SCHEMA = "key int, value bigint"


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_store_overwrites_views_and_preserves_edge_case_values(
    spark, table, tmp_path, database, kind
):
    store = FolderStore(spark, str(tmp_path)) if kind == "folder" else database
    assert store.read("movies") is None
    rows = [
        (2**62, "é🌙" * 20_000, "", None),
        (0, None, "Drama", " "),
        (None, "", None, "x"),
    ]
    for expected_rows in ([], rows, rows[:1]):
        store.replace("movies", table(expected_rows, "movies"))
        assert_rows(store.read("movies"), expected_rows)
    store.replace("movies", table([(1, 2)], "movie_id bigint, votes int"))
    assert_rows(store.read("movies"), [(1, 2)])


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_view_stays_readable_until_replacement_is_committed(
    spark, table, tmp_path, database, kind
):
    store = FolderStore(spark, str(tmp_path)) if kind == "folder" else database
    store.replace("votes", table([(1, 2)], "movie_id bigint, votes int"))
    with pytest.raises(Exception, match="stopped"):
        store.replace("votes", with_injected_failure(store.read("votes")))
    assert_rows(store.read("votes"), [(1, 2)])
    store.replace("votes", store.read("votes").withColumn("votes", col("votes") + 1))
    assert_rows(store.read("votes"), [(1, 3)])


def test_unversioned_parquet_view_is_superseded_but_not_deleted(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    store = FolderStore(spark, str(tmp_path))
    original_df = store.read("numbers")
    store.replace("numbers", spark.range(5, 6))
    assert_rows(original_df, [(0,)])
    assert_rows(spark.read.parquet(store.path("numbers")), [(5,)])


def test_jdbc_connection_failure_is_not_treated_as_missing_view(spark, database):
    with pytest.raises(Exception, match="not found"):
        JdbcStore(spark, "jdbc:derby:memory:never_made").read("movies")


def test_store_does_not_overwrite_non_view_directory(spark, table, tmp_path):
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "holiday.mp4").touch()
    with pytest.raises(FileExistsError):
        FolderStore(spark, str(tmp_path)).replace("movies", table([], "movies"))
    assert (tmp_path / "movies" / "holiday.mp4").exists()


def test_view_is_missing_after_failed_initial_write(spark, table, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            "movies", with_injected_failure(table([(1, 1)], KEY_VALUE_SCHEMA))
        )
    assert store.read("movies") is None


def test_failed_write_leaves_versioned_table_unchanged(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not versioned_table.exists()
    versioned_table.replace(table([(1, 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        versioned_table.replace(with_injected_failure(versioned_table.read()))
    versioned_table.replace(
        versioned_table.read().withColumn("value", col("value") + 1)
    )
    assert_rows(VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read(), [(1, 2)])


def test_versioned_table_works_with_success_markers_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    versioned_table = VersionedTable(session, str(tmp_path), "id bigint")
    versioned_table.replace(session.range(1))
    assert_rows(versioned_table.read(), [(0,)])


def test_append_with_same_tag_is_idempotent_across_restarts(spark, table, tmp_path):
    for tag in ("a-1.0", "a-1.1", "a-1.1"):
        appended_df = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            table([(1, 1)], KEY_VALUE_SCHEMA), tag
        )
        assert_rows(appended_df, [(1, 1)])
    assert VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().count() == 2


def test_cleanup_deletes_only_old_versions_written_by_same_instance(
    spark, table, tmp_path
):
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        table([(0, 0)], KEY_VALUE_SCHEMA)
    )
    reopened_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version in range(1, 5):
        reopened_table.replace(table([(version, 0)], KEY_VALUE_SCHEMA))
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]


def test_totals_stay_correct_across_compaction_and_batch_retries(
    spark, table, tmp_path
):
    totals = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_parts=2)
    for batch_id in (1, 2, 2, 3, 3, 4):
        totals.add(table([(0, 10), (batch_id, 1)], KEY_VALUE_SCHEMA), str(batch_id))
    assert_rows(totals.read(), [(0, 40), (1, 1), (2, 1), (3, 1), (4, 1)])
    assert_rows(
        totals.read(matching=table([(0, 0), (0, 1), (9, 0)], KEY_VALUE_SCHEMA)),
        [(0, 40)],
    )


def test_compaction_merges_small_parts_and_skips_large_part(spark, table, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, max_parts=4
    )
    versioned_table.append(
        spark.range(200_000).selectExpr("-1 AS key", "xxhash64(id) AS value")
    )
    (large_part,) = versioned_table.folders()
    for batch_id in range(20):
        versioned_table.append(table([(batch_id, 0)], KEY_VALUE_SCHEMA), str(batch_id))
        assert (
            len(versioned_table.folders()) <= 4 and len(list(tmp_path.iterdir())) <= 8
        )
    assert versioned_table.folders()[0] == large_part
    assert_rows(
        versioned_table.read().filter("key >= 0"),
        [(batch_id, 0) for batch_id in range(20)],
    )


def test_kafka_records_round_trip_through_messages(table):
    sent_at = datetime(2025, 3, 1, tzinfo=UTC)
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (b"7", "é".encode(), 1, 5, sent_at),
        (None, None, 0, 5, sent_at),
        (b"7", b"", 1, 6, sent_at),
    ]
    messages_df = topics.from_kafka_records(table(records, schema))
    assert tuple(messages_df.columns) == (*topics.MESSAGE_COLUMNS, "arrival")
    assert [row.payload for row in messages_df.orderBy("message_id").collect()] == [
        None,
        "é",
        "",
    ]
    assert_rows(
        topics.to_kafka_records(messages_df), [("7", "é"), (None, None), ("7", "")]
    )


def test_scratch_folder_is_under_shared_folder(spark):
    assert folders.scratch_folder(spark).startswith(folders.shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
