"""Tests for SimHash grouping and the underlying Hamming search against an all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pytest

from reelwright.llm.components import find_component_roots
from reelwright.llm.hamming import (
    find_min_cost_allocation,
    fit_probe_plan,
    group_correlated_bits,
    find_spanning_edges,
)
from reelwright.llm.queries import simhash_groups
from reelwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, with_clashing_columns
from tests.support import assert_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints() -> list[int]:
    """Generate chains with steps just inside or outside the Hamming radius, plus one dense cluster."""
    rng, values = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            values.add(value)
    centre = rng.getrandbits(64)
    return sorted(values | {centre ^ (rng.getrandbits(12) << 52) for _ in range(400)})


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    expected = brute_force.find_near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample_rows]
    )
    assert_rows(
        simhash_groups(spark, sample_dir), [(i, f"{v:016x}", c) for i, v, c in expected]
    )


def test_near_duplicates_with_different_fingerprints_share_component(texts):
    rows = [
        f"{generate_text(doc_id % 3, 400)} {generate_text(doc_id, doc_id % 9)}"
        for doc_id in range(90)
    ]
    expected = brute_force.find_near_duplicates(list(enumerate(rows)))
    assert len({component for _, _, component in expected}) < len(
        {value for _, value, _ in expected}
    )
    assert_rows(
        near_duplicate_groups(texts(rows)), [(i, signed(v), c) for i, v, c in expected]
    )


def test_edge_case_rows_match_brute_force(odd_documents):
    expected = brute_force.find_near_duplicates(
        [row[:2] for row in EDGE_CASE_DOCUMENTS]
    )
    actual_df = near_duplicate_groups(with_clashing_columns(odd_documents))
    assert_rows(
        actual_df,
        [(doc_id, signed(value), component) for doc_id, value, component in expected],
    )


def test_deduplication_keeps_one_row_per_group(odd_documents):
    input_df = with_clashing_columns(odd_documents)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        EDGE_CASE_DOCUMENTS[index]
        for index in (0, 2, 3, 6, 7, 8, 9, 10, 11, 12, 13, 16)
    ]
    assert_rows(deduplicated_df.select(odd_documents.columns), expected)


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


@pytest.mark.parametrize("partitions", [2, 4])
def test_tiling_preserves_components_with_fewer_edges_than_matching_pairs(
    table, partitions
):
    values = make_clustered_fingerprints()
    fingerprints_df = table(
        [(signed(value),) for value in values], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, 3, partitions, tile_rows=200).collect()
    components = {signed(value): {signed(value)} for value in values}
    for node, root in edges:
        merged = components[node] | components[root]
        components.update(dict.fromkeys(merged, merged))
    expected = brute_force.find_hamming_components(values)
    assert components == {
        signed(value): set(map(signed, component))
        for value, component in expected.items()
    }
    assert (
        len(set(edges))
        < sum(0 < (a ^ b).bit_count() <= 3 for a in values for b in values) / 2
    )


def test_component_root_is_smallest_node_in_chain_and_star_graphs(table):
    chain = random.Random(2).sample(range(1, 41), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, leaf) for leaf in range(100, 400)]
    expected = [(node, 1) for node in range(2, 41)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert_rows(
        find_component_roots(table(edges, "node bigint, root bigint")), expected
    )


def test_thresholds_skip_skewed_bit_partition(table):
    rng = random.Random(3)
    values = [rng.getrandbits(48) | rng.choice([0, 0xFFFF << 48]) for _ in range(4000)]
    plan = fit_probe_plan(
        table([(signed(v),) for v in values], "fingerprint bigint"), 3, 4
    )
    assert sorted(np.concatenate(plan.partitions[0].pieces)) == list(range(48, 64))
    thresholds = plan.thresholds(np.array([signed(value) for value in values]))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 3 - 4 + 1).all()


def test_zero_variance_bits_are_grouped_evenly():
    groups = group_correlated_bits(np.zeros((64, 64)), 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert sorted(map(len, groups)) == [21, 21, 22]


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(4).random((3, 5, 50))
    allocations = find_min_cost_allocation(costs)
    splits = [split for split in product(range(5), repeat=3) if sum(split) == 4]
    for item in range(50):
        assert tuple(allocations[:, item]) == min(
            splits, key=lambda s: costs[range(3), s, item].sum()
        )
