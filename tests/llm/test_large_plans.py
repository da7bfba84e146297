"""Tests that results are unchanged when broadcast joins are disabled and input is repartitioned."""

import pytest

from reelwright.distribution import partitioning
from reelwright.llm.licenses import scan_licenses
from reelwright.llm.mixing import mix_sources
from reelwright.llm.sharding import plan_shards
from reelwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_tuples

OPERATORS = {
    "groups": near_duplicate_groups,
    "survivors": lambda documents: drop_near_duplicates(documents).select(
        "doc_id", "text"
    ),
    "licenses": scan_licenses,
    "mix": lambda documents: mix_sources(documents).select(
        "doc_id", "copy", "shuffle_key"
    ),
    "shards": lambda documents: plan_shards(documents, shards=3),
}


@pytest.fixture(scope="module")
def skewed(table):
    """Return edge-case rows plus 100 exact duplicates, 100 near-duplicates and 100 unique texts."""
    texts = ["All rights reserved."] * 100 + [
        f"{generate_text(0, 400)} {n}" for n in range(100)
    ]
    texts += [generate_text(seed, 9) for seed in range(100)]
    rows = [
        (doc_id, text, "north", "web", len(text))
        for doc_id, text in enumerate(texts, 100)
    ]
    return with_clashing_columns(table([*EDGE_CASE_DOCUMENTS, *rows], DOCUMENTS_SCHEMA))


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_joins_match_broadcast_joins(skewed, monkeypatch, name):
    expected = to_sorted_tuples(OPERATORS[name](skewed))
    monkeypatch.setattr(partitioning, "BROADCAST_LIMIT_BYTES", -1)
    assert_rows(OPERATORS[name](skewed.repartition(3)), expected)
