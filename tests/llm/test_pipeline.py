"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from reelwright.llm.queries import BYTE_VOCABULARY, read_documents
from reelwright.llm.vocabularies import read_byte_ranks, vocabulary_path
from reelwright.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
    write_documents,
)


def run_pipeline_stages(spark, documents, data_dir: str = "") -> list[list]:
    """Return each stage's output rows, asserting that all but the last preserve the schema."""
    outputs, input_dtypes = [], documents.dtypes
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, data_dir))
        outputs.append(documents.collect())
    return outputs


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_rows):
    *filter_outputs, mixed, encoded = run_pipeline_stages(
        spark, read_documents(spark, sample_dir), sample_dir
    )
    filtered, deduped, span_deduped = (
        {row.doc_id: row.text for row in rows} for rows in filter_outputs
    )
    assert (
        filtered.items() <= {row["doc_id"]: row["text"] for row in sample_rows}.items()
    )
    assert len(filtered) > 0.99 * len(sample_rows)
    assert set(deduped) == {
        component_id
        for _, _, component_id in brute_force.find_near_duplicates([*filtered.items()])
    }
    expected = brute_force.repeats([*deduped.items()])
    assert span_deduped == {
        doc_id: remaining.decode(errors="ignore")
        for doc_id, _, remaining in expected
        if remaining
    }
    assert span_deduped != deduped != filtered
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        all(span_deduped[row.doc_id] == row.text for row in mixed)
        and max(copy_counts.values()) > 1
    )
    reference_encoder = brute_force.byte_encoder(
        read_byte_ranks(vocabulary_path(BYTE_VOCABULARY))
    )
    assert Counter(row.doc_id for row in encoded) == copy_counts
    assert all(
        row.token_ids == reference_encoder.encode_ordinary(span_deduped[row.doc_id])
        for row in encoded
    )


def test_all_stages_handle_edge_case_rows_and_column_collisions(spark, odd_documents):
    wide_df = with_clashing_columns(odd_documents).withColumn(
        "copy", odd_documents.lang
    )
    filtered, deduped, span_deduped, mixed, encoded = run_pipeline_stages(
        spark, wide_df
    )
    assert len(EDGE_CASE_DOCUMENTS) > len(filtered) > len(deduped) == len(span_deduped)
    assert all(row.text for row in span_deduped) and len(mixed) == len(encoded) > 0


def test_cli_deduplicates_and_tokenizes_documents(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, generate_text(doc_id % 20, 60), "north", "web", 0)
        for doc_id in range(60)
    ]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([write_documents(tmp_path, rows), str(tmp_path / "tokens")])
    result = spark.read.parquet(str(tmp_path / "tokens")).collect()
    assert result and all(row.doc_id < 20 and row.n_tokens > 60 for row in result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
