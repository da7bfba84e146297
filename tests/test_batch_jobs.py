"""Tests for batch job outputs, quarantining of invalid records and idempotent reruns."""

from dataclasses import replace

import numpy as np
import pytest

from reelwright.jobs import ingest
from reelwright.plans.catalog import (
    DATASET_TOTALS_SQL,
    MOVIES_VIEW_SQL,
    POPULAR_MOVIES_SQL,
)
from reelwright.plans.ratings import MERGED_RATINGS_SQL
from reelwright.plans.scoring import RECOMMEND_ALL_SQL
from reelwright.sources.stores import FolderStore
from reelwright.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_rows, with_injected_failure


@pytest.fixture(scope="module")
def inputs(odd_dir):
    return table_path(odd_dir, "ratings"), table_path(odd_dir, "movies")


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


def test_rating_line_ingestion_is_idempotent(table, store):
    texts = ["userId,movieId,rating,timestamp", '1,"2",3.5,', "1;2"]
    lines = [(line_number, "a.csv", text) for line_number, text in enumerate(texts, 1)]
    first_counts = ingest.ingest_rating_lines(table(lines, "rating_lines"), store)
    rerun_counts = ingest.ingest_rating_lines(
        table([*lines, (2, "b.csv", "1,2,3.5,")], "rating_lines"), store
    )
    assert (first_counts, rerun_counts) == (
        {"accepted": 1, "quarantined": 1},
        {"accepted": 1, "quarantined": 0},
    )
    assert_rows(ingest.quarantine_table(store).read(), lines[2:])
    assert ingest.accepted_ratings_table(store).read().count() == 2


def test_failed_merge_leaves_table_readable_and_recovers_on_rerun(
    spark, odd_dir, store
):
    lines_df, ratings_df = (
        read_table(spark, odd_dir, name) for name in ("rating_lines", "ratings")
    )
    with pytest.raises(Exception, match="stopped"):
        ingest.merge_rating_lines(with_injected_failure(lines_df), ratings_df, store)
    assert_rows(
        ingest.latest_ratings_table(store).read().select("action").distinct(),
        [("kept",)],
    )
    for batch_df in (lines_df.filter("file_name = 'part_1.csv'"), lines_df, lines_df):
        merged_df = ingest.merge_rating_lines(batch_df, ratings_df, store)
    assert_matches_sql(merged_df, MERGED_RATINGS_SQL, odd_dir)


def test_malformed_messages_are_quarantined_unchanged(spark, odd_dir, store):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    counts = ingest.ingest_messages(messages_df, store)
    quarantined_df = store.read("malformed_messages")
    assert quarantined_df.count() == counts["malformed"] > 0
    assert quarantined_df.exceptAll(messages_df).isEmpty()
