"""Tests for suffix sorting and substring deduplication against a brute-force index of all windows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.llm.excerpts import (
    find_anchored_runs,
    extract_excerpts,
    settle_equal_excerpts,
)
from reelwright.llm.parcels import KeyShuffle
from reelwright.llm.queries import repeated_passages
from reelwright.llm.repeats import (
    RepeatSettings,
    find_repeated_spans,
    remove_repeated_spans,
)
from reelwright.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def assert_matches_brute_force(documents_df, rows, config=RepeatSettings()):
    expected = [
        (
            doc_id,
            [{"start": start, "size": size} for start, size in spans],
            deduplicated,
        )
        for doc_id, spans, deduplicated in brute_force.repeats(rows, config.min_bytes)
    ]
    assert any(spans for _, spans, _ in expected)
    assert_rows(
        find_repeated_spans(documents_df, config).select("doc_id", "repeats", "kept"),
        expected,
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9, b"a" * 31])),
    st.integers(16, 60),
)
def test_sorts_suffixes_in_byte_order(chunks, depth):
    data = b"".join(chunks) + b"a" * (depth + 1)
    count = len(data) - depth + 1
    sizes = np.array([count // 2, count - count // 2])
    order, matches_previous = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(count), sizes, depth
    )
    keys = [(start >= sizes[0], data[start : start + depth]) for start in order]
    assert sorted(order) == list(range(count)) and keys == sorted(keys)
    assert matches_previous.tolist() == [
        False,
        *(left == right for left, right in zip(keys, keys[1:])),
    ]


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    reference = brute_force.repeats(
        [(row["doc_id"], row["text"]) for row in sample_rows]
    )
    sizes = [len(row["text"].encode()) for row in sample_rows]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for size, (doc_id, spans, deduplicated) in zip(sizes, reference)
    ]
    assert_rows(repeated_passages(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(odd_documents):
    rows = [row[:2] for row in EDGE_CASE_DOCUMENTS]
    assert_matches_brute_force(with_clashing_columns(odd_documents), rows)


@pytest.mark.parametrize(
    "chosen",
    [
        RepeatSettings(block_bytes=2000, hot_count=5, max_fan_out=3),
        RepeatSettings(min_bytes=17, block_bytes=9000, hot_count=1),
    ],
)
def test_matches_brute_force_with_hot_anchors_small_blocks_and_multi_hop_shuffle(
    table, chosen
):
    rng = random.Random(1)
    passages = [
        generate_text(seed, num_words, "east")
        for seed, num_words in enumerate([3, 5, 6, 8, 30])
    ]
    chunks = [*passages, "ab" * 90, "a" * 49, "a" * 300]
    rows = [
        (
            rng.randrange(150),
            generate_text(seed, 2).join(rng.choices(chunks, k=rng.randrange(5))),
        )
        for seed in range(200)
    ]
    assert_matches_brute_force(table(rows, "doc_id bigint, text string"), rows, chosen)


def test_repeat_requires_fifty_bytes_in_single_earlier_document(texts):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        f"<{passage}>",
        passage[:49] + "!",
        f"[{passage}]",
        "x" * 30,
        "y" * 30,
        "x" * 30 + "y" * 30,
    ]
    deduplicated = {
        row.doc_id: row.kept.decode()
        for row in find_repeated_spans(texts(rows)).collect()
    }
    assert deduplicated == dict(enumerate(rows)) | {2: "[]"}


def test_removes_whole_characters_and_drops_fully_duplicated_documents(table):
    passage = generate_text(1, 20)
    rows = [f"{passage}é", f"Start {passage}è end", passage, None, ""]
    documents_df = table(
        [(doc_id, text, "xx", "web", -1) for doc_id, text in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )
    input_df = with_clashing_columns(documents_df)
    cleaned_df = remove_repeated_spans(input_df)
    assert cleaned_df.dtypes == input_df.dtypes
    expected = [(0, rows[0], -1), (1, "Start  end", 10), (3, None, -1), (4, "", -1)]
    assert_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_repeats(no_documents):
    assert find_repeated_spans(no_documents).collect() == []


def test_window_shared_by_all_blocks_does_not_skew_buckets(spark):
    data = np.frombuffer(
        b"The quick brown fox jumps over the lazy dog again.", np.uint8
    )
    runs = find_anchored_runs(data, np.array([0, 50]), 50, 40)
    shuffle = KeyShuffle.to_buckets(64, 4, settle_equal_excerpts)
    map_outputs = [
        shuffle.send(extract_excerpts(b, data, runs, np.array([b]), 50), b)
        for b in range(256)
    ]
    bucket_stats = shuffle.receive(
        spark.createDataFrame(pa.concat_tables(map_outputs)),
        lambda rows: pa.table(
            {"rows": [len(rows)], "open": [sum(~rows["settled"].to_numpy())]}
        ),
        "rows bigint, open bigint",
    ).collect()
    assert (
        sum(stats.rows for stats in bucket_stats) == 256
        and max(stats.rows for stats in bucket_stats) < 40
    )
    assert sum(stats.open for stats in bucket_stats) <= shuffle.fan_out
