"""Tests for Poisson source mixing: exact counts, target proportions and the global shuffle."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from reelwright.llm.mixing import MixTarget, mix_sources, compute_sampling_rates
from reelwright.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import assert_no_python_execution, assert_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 9,000 web documents, 998 books and two poems, all of equal length."""
    doc_id = col("id")
    source = when(doc_id < 2, "poems").when(doc_id < 1000, "books").otherwise("web")
    return spark.range(10_000).select(
        doc_id.alias("doc_id"), lit("some text").alias("text"), source.alias("source")
    )


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_counts_match_poisson_quantiles_and_target_weights(corpus):
    mix = mix_sources(
        corpus, MixTarget({"web": 2, "books": 5, "poems": 3}), seed=7
    ).collect()
    rates = {"web": 2000 / 9000, "books": 5000 / 998, "poems": 1500}
    hashed_rows = corpus.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        for copy in range(poisson_quantile(rates[source], row_hash % 2**64 / 2**64))
    ]
    assert sorted((row.doc_id, row.copy) for row in mix) == sorted(expected)
    source_counts = Counter(row.source for row in mix)
    assert source_counts == pytest.approx(
        {"web": 2000, "books": 5000, "poems": 3000}, rel=0.07
    )
    assert [row.shuffle_key for row in mix] == sorted(row.shuffle_key for row in mix)
    prefix_counts = Counter(row.source for row in mix[:1000])
    assert prefix_counts == pytest.approx(
        {"web": 200, "books": 500, "poems": 300}, rel=0.25
    )


def test_order_depends_on_seed_not_partitioning(corpus):
    def get_shuffled_ids(documents, seed):
        return [row.doc_id for row in mix_sources(documents, seed=seed).collect()]

    assert (
        get_shuffled_ids(corpus, 1)
        == get_shuffled_ids(corpus.repartition(3), 1)
        != get_shuffled_ids(corpus, 2)
    )


def test_duplicate_rows_are_sampled_independently(corpus):
    documents = corpus.withColumn("doc_id", when(col("source") != "web", col("doc_id")))
    target = MixTarget({"web": 1, "books": 1})
    mix = mix_sources(documents, target).collect()
    source_counts = Counter(row.source for row in mix)
    assert source_counts == pytest.approx({"web": 5000, "books": 5000}, rel=0.05)
    assert len({row.shuffle_key for row in mix}) == len(mix)
    assert mix_sources(documents.repartition(3), target).collect() == mix


def test_sampling_rates_reflect_temperature_weights_and_epochs(table):
    rows = [(0, "x" * 89, "web"), (1, "x" * 9, None)]
    documents = table(rows, "doc_id bigint, text string, source string")
    assert_rows(
        compute_sampling_rates(documents),
        [("web", 90, 0.75, 75 / 90), (None, 10, 0.25, 2.5)],
    )
    weighted_rates = compute_sampling_rates(
        documents, MixTarget({None: 1, "absent": 9}, epochs=2)
    )
    assert_rows(weighted_rates, [("web", 90, 0.0, 0.0), (None, 10, 1.0, 20.0)])
    with pytest.raises(ValueError):
        MixTarget({"web": -1})


def test_mixes_sample_across_partitions_without_python_udfs(
    spark, sample_dir, sample_rows
):
    mix = source_mix(spark, sample_dir)
    assert_no_python_execution(mix)
    rows = mix.withColumn("partition", spark_partition_id()).collect()
    assert len({row.partition for row in rows}) > 1
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len(rows) == pytest.approx(len(sample_rows), rel=0.1)


def test_edge_case_rows_are_copied_unchanged(odd_documents):
    wide_df = with_clashing_columns(odd_documents)
    mix = mix_sources(
        wide_df.withColumn("copy", lit("old")), MixTarget(temperature=1, epochs=20)
    )
    assert mix.columns == [*wide_df.columns, "copy", "shuffle_key"]
    assert set(to_sorted_tuples(mix.select(odd_documents.columns))) == set(
        EDGE_CASE_DOCUMENTS
    )


def test_empty_input_or_unmatched_source_returns_no_rows(no_documents, odd_documents):
    assert mix_sources(no_documents).collect() == []
    assert mix_sources(odd_documents, MixTarget({"absent": 1})).collect() == []
