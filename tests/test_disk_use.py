"""Tests that post-training steps avoid shuffling user factors and keep other disk usage low."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from reelwright.distribution import partitioning
from reelwright.operators.factor_model import (
    FactorModel,
    ALSConfig,
    fit_model,
    predict_rows,
)
from reelwright.sources.tables import table_path
from tests.support import (
    assert_rows,
    iter_shuffled_columns,
    to_sorted_tuples,
    write_tables,
)

NUM_USERS = 4000
RANK = 64
VECTOR_BYTES = 4 * RANK
ONE_ITERATION = ALSConfig(RANK, iterations=1)


def make_vectors(spark, entity, count):
    """Generate pseudorandom vectors for IDs 0 to ``count - 1``, with one partition per core."""
    features_expr = f"transform(sequence(1, {RANK}), n -> float(abs(hash('{entity}', id, n) / 3e9)))"
    return spark.range(count).selectExpr(
        f"id AS {entity}_id", f"{features_expr} AS features"
    )


def to_local_path(uri):
    return Path(urlparse(uri).path)


def get_shuffle_file_sizes(spark):
    """Map each shuffle file in a local session's scratch directories to its size in bytes."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.fixture(scope="module")
def drawn_model(spark):
    return FactorModel(
        make_vectors(spark, "user", NUM_USERS), make_vectors(spark, "movie", 60)
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return synthetic ratings in which ``NUM_USERS`` users each rate the same five movies."""
    return spark.range(5 * NUM_USERS).selectExpr(
        "id DIV 5 AS user_id",
        "id % 5 AS movie_id",
        "double(1 + pmod(hash(id), 4001) / 1000) AS rating",
        "pmod(xxhash64(id), 100) AS rated_at",
    )


@pytest.fixture(scope="module")
def inputs(crowd, tmp_path_factory):
    """Write the synthetic ratings plus empty catalog and links tables, and return their paths."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("crowd"), ratings=to_sorted_tuples(crowd)
    )
    return [table_path(data_dir, name) for name in ("ratings", "movies", "movie_links")]


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so small tables use the same join strategy as large ones."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, -1)
    yield
    spark.conf.set(config_key, original_threshold)


def test_prediction_shuffles_ratings_but_not_factors(
    spark, crowd, no_automatic_broadcasts
):
    tables_before = spark.catalog.listTables()
    model = fit_model(crowd, ONE_ITERATION)
    predictions_df = predict_rows(crowd, model)
    assert list(iter_shuffled_columns(predictions_df)) == [crowd.columns]
    user_factors, movie_factors = (
        dict(row[:2] for row in to_sorted_tuples(df))
        for df in (model.users, model.movies)
    )
    expected = [
        (*row, float(np.dot(user_factors[row[0]], movie_factors[row[1]])))
        for row in to_sorted_tuples(crowd)
    ]
    assert_rows(predictions_df, expected)
    assert spark.catalog.listTables() == tables_before


def test_unique_key_join_keeps_hot_keys_and_drops_null_keys(
    spark, no_automatic_broadcasts
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    df = spark.range(9000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    assert_rows(
        partitioning.unique_key_join(df, lookup_df, "key"),
        to_sorted_tuples(df.join(lookup_df, "key")),
    )
