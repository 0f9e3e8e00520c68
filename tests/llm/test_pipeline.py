"""End-to-end tests for the corpus pipeline, checking each stage against the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from gridloom.llm import queries
from gridloom.llm.tables import load_corpus_table
from gridloom.workspace import stored
from tests.llm.support import token_ids, words
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_simhash import (
    pairs_within_hamming_distance,
    reference_components,
    reference_fingerprint,
)
from tests.support.compare import table_rows


def test_stages_in_order(spark, sample_dir):
    docs_df = load_corpus_table(spark, sample_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.COLUMNS
        docs_df = stored(stage(spark, docs_df, sample_dir))
        outputs.append(docs_df.collect())
    classified, filtered, deduplicated, mixed, packed = outputs

    retained_ids = {row.doc_id for row in classified}
    assert all(
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in table_rows(sample_dir, "labels")
    )
    assert set(filtered) <= {row for row in classified if len(words(row.text)) >= 20}
    assert len(filtered) > 0.85 * len(classified)

    fingerprints = {row: reference_fingerprint(row.text) for row in filtered}
    components = reference_components(
        fingerprints.values(), pairs_within_hamming_distance(fingerprints.values(), 4)
    )
    representatives = {
        components[fingerprints[row]]: row for row in sorted(filtered, reverse=True)
    }
    assert sorted(deduplicated) == sorted(representatives.values()) and len(
        deduplicated
    ) < len(filtered)

    n_words = [
        sum(len(words(row.text)) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=10)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert all(row.n_chars == len(row.text) for row in mixed)

    n_tokens = sum(len(token_ids(row.text)) + 1 for row in mixed)
    assert sum(row.length for row in packed) == n_tokens
    assert count_gapless_sequences(packed, 1024) < 1.08 * n_tokens / 1024


def test_garbled_document_passing_base_rules_is_dropped_from_clean_input(
    spark, labelled_corpus
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(labelled_corpus, "labels")
    }
    passing_docs = [
        row
        for row in table_rows(labelled_corpus, "documents")
        if not reference_counts(row["text"])["base_failed"]
    ]
    clean_ids = {
        row["doc_id"] for row in passing_docs if true_labels.get(row["doc_id"]) == 1
    }
    garbled_docs = [
        row
        for row in passing_docs
        if true_labels.get(row["doc_id"]) == 0 and "%%%" in row["text"]
    ]
    garbled_id = min(garbled_docs, key=lambda row: row["n_chars"])["doc_id"]
    docs_df = load_corpus_table(spark, labelled_corpus, "documents")
    filtered_df = corpus_pipeline.keep_passing_rules(
        spark,
        docs_df.filter(docs_df.doc_id.isin(garbled_id, *clean_ids)),
        labelled_corpus,
    )
    assert {row.doc_id for row in filtered_df.collect()} == clean_ids


def test_cli_writes_complete_sequences(spark, odd_corpus, tmp_path):
    corpus_pipeline.main(
        ["--input", odd_corpus, "--output", f"{tmp_path}/sequences"], spark
    )
    rows = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert rows and all(
        len(row.ids) == 4 * sum(segment.length for segment in row.segments) <= 4096
        for row in rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_column_collisions(
    spark, odd_corpus, stage
):
    colliding_cols = (
        "quality_score",
        "kept",
        "fingerprint",
        "epoch",
        "length",
        "row",
        "size",
        "quality",
    )
    docs_df = load_corpus_table(spark, odd_corpus, "documents").selectExpr(
        "*", *(f"'x' AS {name}" for name in colliding_cols)
    )
    assert stage(spark, docs_df, odd_corpus).collect()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.quality_rule_verdicts,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.simhash_groups,
        queries.embedding_neighbours,
        queries.source_mix_plan,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
