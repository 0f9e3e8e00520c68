"""Tests for the toxicity and quality classifiers, including accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridloom.llm import queries
from gridloom.llm.boosting import fit_boosted_trees
from gridloom.llm.quality_classifier import fit_quality_classifier, score_quality
from gridloom.llm.subwords import BUCKET_BITS, SubwordBags
from gridloom.llm.tables import load_corpus_table
from gridloom.llm.text_statistics import STATISTICS, text_statistics
from gridloom.llm.toxicity import fit_toxicity, score_toxicity
from gridloom.llm.training import LabelledTexts, Sample
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, table_rows

QUERIES = [
    (queries.toxicity_scores, "toxic", 1, 3),
    (queries.quality_scores, "quality", 2, 4),
]
OPERATORS = [(fit_toxicity, score_toxicity), (fit_quality_classifier, score_quality)]


@pytest.mark.parametrize(("query", "label", "fold", "n_folds"), QUERIES)
def test_held_out_accuracy(spark, labelled_corpus, query, label, fold, n_folds):
    true_labels = {
        row["doc_id"]: row[label] for row in table_rows(labelled_corpus, "labels")
    }
    rows = query(spark, labelled_corpus).collect()
    assert len(rows) == len(table_rows(labelled_corpus, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(("query", "label", "fold", "n_folds"), QUERIES)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, odd_corpus, tmp_path, query, label, fold, n_folds
):
    flipped_label = F.expr(
        f"if(crc32(string(doc_id)) % {n_folds} = {fold}, 1 - {label}, {label})"
    )
    docs_df, labels_df = (
        load_corpus_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = docs_df.withColumns({"lang": F.lit("x"), "source": F.lit("y")})
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, odd_corpus).toArrow())


@pytest.mark.parametrize(("fit", "score"), OPERATORS)
def test_scores_edge_case_texts_with_no_labels_or_single_class(spark, fit, score):
    rows = [(n, text, "mine", 1) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, score string, label int"
    )
    untrained_df = score(
        docs_df, fit(docs_df, docs_df.limit(0), "label"), score_col="score"
    )
    assert untrained_df.columns == docs_df.columns
    assert [row.score for row in untrained_df.collect()] == [0.5] * len(rows)
    assert all(
        row.score > 0.9
        for row in score(
            docs_df, fit(docs_df, docs_df, "label"), score_col="score"
        ).collect()
    )


def test_toxicity_generalizes_to_unseen_misspellings(spark):
    # The insult and its misspellings are synthetic test data.
    rows = [
        (n, generate_text(n, 30) + " blockhead" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(200)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    test_rows = [
        (word, f"{generate_text(999, 12)} {word}")
        for word in ("Blokhead!", "blockheaad", "bl0ckheads", "friend")
    ]
    scored_df = score_toxicity(
        spark.createDataFrame(test_rows, "word string, text string"),
        fit_toxicity(docs_df, docs_df),
    )
    assert [row.word for row in scored_df.filter("toxicity < 0.7").collect()] == [
        "friend"
    ]


def test_sample_is_bounded_and_weights_restore_class_proportions(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('x', 10) AS text", "int(id < 100) AS toxic"
    )
    texts = LabelledTexts(
        docs_df.union(docs_df),
        docs_df.union(docs_df),
        "toxic",
        "doc_id",
        "text",
        max_rows=40,
    )
    sample = texts.collect(F.col("text"))
    assert np.bincount(sample.labels).tolist() == [20, 20]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        texts.collect(F.col("text"), max_bytes=125).inputs.to_pylist()
        == ["x" * 10] * 12
    )


def test_subword_bags_contain_words_and_ngrams():
    bags = SubwordBags(pa.array(["", "Éa, éa", "abcd", " ", "éa"]))
    # <éa> yields the word, two 3-grams and a 4-gram; <abcd> yields the word and 4 + 3 + 2 + 1 n-grams.
    assert bags.sizes.tolist() == [1, 8, 11, 1, 4]
    rng = np.random.default_rng(0)
    bucket_weights = rng.standard_normal(1 << BUCKET_BITS)
    text_gradients = rng.standard_normal(5)
    means = bags.means(bucket_weights)
    assert means[[0, 1, 3]] == pytest.approx([0, means[4], 0])
    assert bags.gradient(text_gradients) @ bucket_weights == pytest.approx(
        text_gradients @ means, rel=1e-5
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, example_stats = text_statistics(
        pa.array(["", "A b c.\nA b c.\n\nend!"])
    )
    expected = {
        "n_bytes": 19,
        "upper_share": 2 / 19,
        "n_words": 7,
        "word_bytes": 12 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 1 / 7,
        "repeated_trigram_share": 1 / 5,
        "n_lines": 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1,
    }
    assert {
        name: example_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any()


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    values = np.random.default_rng(0).random((3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        values[:2000],
        Sample(None, labels[:2000], np.ones(2000)),
        n_trees=30,
        depth=3,
        learning_rate=0.3,
    )
    assert np.mean((model.predict(values[2000:]) > 0.5) == labels[2000:]) > 0.97

    log_odds = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if values[0, features[node]] > thresholds[node] else 1)
        log_odds += leaves[node - len(features)]
    assert model.predict(values[:1]) == pytest.approx([1 / (1 + np.exp(-log_odds))])
