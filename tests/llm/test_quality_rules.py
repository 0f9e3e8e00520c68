"""Check quality rule counts against a Python reference, and the log-likelihood ratio on small synthetic corpora."""

import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridloom.llm import queries
from gridloom.llm.quality_rules import Thresholds, apply_quality_rules, fit_log_ratios
from gridloom.llm.tables import load_corpus_table
from gridloom.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, physical_plan, generate_text, words
from tests.support.compare import assert_same_rows, table_rows


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def make_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_counts_match_reference_on_edge_case_corpus(spark, odd_corpus):
    expected = [
        {"doc_id": row["doc_id"]} | reference_counts(row["text"])
        for row in table_rows(odd_corpus, "documents")
    ]
    assert_same_rows(
        queries.quality_rule_verdicts(spark, odd_corpus).drop("kept", "log_ratio"),
        expected,
    )


def test_counts_match_reference_at_rule_thresholds(spark):
    def distinct_words(n, prefix):
        return " ".join(f"{prefix}{k}" for k in range(n))

    cases = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        distinct_words(19, "a"),
        distinct_words(20, "a"),
    ]
    cases += [
        f"{distinct_words(9, 'a')} {distinct_words(n, 'b')} {distinct_words(9, 'a')}"
        for n in (0, 41, 42)
    ]
    rows = apply_quality_rules(make_text_df(spark, cases), [0]).collect()
    assert [{name: row[name] for name in reference_counts("")} for row in rows] == [
        reference_counts(text) for text in cases
    ]
    assert [row.kept for row in rows[-5:]] == [False, True, False, False, True]


def test_only_ascii_whitespace_splits_words_and_counts_as_blank(spark):
    separators = [*" \t\n\v\f\r", *"\x00\x08\x0e\x1c\x85\xa0\u2028\u3000"]
    cases = [f"{sep}a{sep}{sep}b\n{sep}\n{sep}\nc{sep}" for sep in separators]
    rows = apply_quality_rules(make_text_df(spark, cases), [0]).collect()
    assert [(row.n_words, row.n_dup_lines) for row in rows] == [(3, 0)] * 6 + [
        (4, 1)
    ] * 8


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw = ["a b a", "c c", "a b", None]
    trusted = ["a b", "a"]

    def ngrams(text):
        return [*words(text), *pairwise(words(text))]

    raw_counts, trusted_counts = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (raw, trusted)
    )
    # The trusted texts have 4 n-grams and the raw texts have 11.
    ratio = {
        gram: log((trusted_counts[gram] + 0.5) / (n * 4 / 11 + 0.5))
        for gram, n in raw_counts.items()
    }
    docs = (
        make_text_df(spark, raw)
        .selectExpr("*", "true AS raw")
        .union(make_text_df(spark, trusted).selectExpr("*", "false"))
    )
    log_ratios = fit_log_ratios(docs, ~docs.raw, docs.raw, smoothing=0.5)
    rows = apply_quality_rules(
        make_text_df(spark, raw), log_ratios, Thresholds(min_words=0, min_log_ratio=0)
    ).collect()
    expected = [np.mean([ratio[gram] for gram in ngrams(text)] or [0]) for text in raw]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-6)
    assert [row.kept for row in rows] == [True, False, True, True]


def test_log_ratio_separates_high_and_low_quality_docs_that_pass_base_rules(
    spark, labelled_corpus
):
    labels = {
        row["doc_id"]: row["quality"] for row in table_rows(labelled_corpus, "labels")
    }
    rows = (
        queries.quality_rule_verdicts(spark, labelled_corpus)
        .filter("NOT base_failed")
        .collect()
    )
    pass_rate = {
        label: np.mean([row.kept for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    }
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.5


def make_near_duplicates(text, n):
    """Return ``n`` synthetic copies of ``text``, each with one word replaced by a new one, cycling through positions."""
    tokens = words(text)
    return [
        " ".join(
            [*tokens[: k % len(tokens)], f"edit{k}", *tokens[k % len(tokens) + 1 :]]
        )
        for k in range(n)
    ]


@pytest.mark.parametrize("is_cramped", [False, True])
def test_duplicate_group_counts_once_and_is_trusted_if_any_member_is(
    spark, request, is_cramped
):
    def fit(rows):
        docs = spark.createDataFrame(rows, "text string, good boolean")
        return fit_log_ratios(docs, docs.good, buckets=512)

    trusted = generate_text(1, 20)
    untrusted = generate_text(2, 80)
    originals = [(trusted, True), (untrusted, False), ("too short", True), (None, None)]
    duplicates = [
        (text, None)
        for text in [trusted, untrusted, "too short", None] * 50
        + make_near_duplicates(trusted, 200)
    ]
    expected = fit(originals)
    if is_cramped:
        request.getfixturevalue("cramped")
    assert any(expected) and fit(duplicates + originals * 2) == expected


def test_texts_sharing_only_a_passage_are_not_deduplicated(spark):
    unique_texts = [" ".join(f"t{n}w{k}" for k in range(60)) for n in range(20)]
    docs = make_text_df(
        spark,
        [f"{generate_text(1, 15)} {text}" for text in unique_texts]
        + [generate_text(2, 60)],
    )
    log_ratios = fit_log_ratios(
        docs, docs.text == generate_text(2, 60), smoothing=0.001
    )
    assert all(
        row.log_ratio < -3
        for row in apply_quality_rules(
            make_text_df(spark, unique_texts), log_ratios
        ).collect()
    )


def test_large_unlabelled_duplicate_groups_pass_rules_and_deduplicate_to_one_doc(
    spark, labelled_corpus, tmp_path
):
    documents, labels = (
        pq.read_table(f"{labelled_corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_ids = {
        row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1
    }
    english_texts = [
        row["text"]
        for row in documents.to_pylist()
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    # Synthetic data: build two clean texts from four words of every high-quality text, then duplicate them.
    phrase_lists = (
        [" ".join(words(text)[start : start + 4]) for text in english_texts]
        for start in (20, 40)
    )
    first, second = (" ".join(dict.fromkeys(phrases)) for phrases in phrase_lists)
    groups = {"exact": [first] * 300, "near": [f"{second} edit{k}" for k in range(300)]}
    members = [(name, text) for name, group in groups.items() for text in group]
    new_rows = [
        {"doc_id": 10**6 + n, "text": text, "source": name}
        for n, (name, text) in enumerate(members)
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(new_rows, documents.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    assert (
        queries.quality_rule_verdicts(spark, str(tmp_path))
        .filter("doc_id >= 1000000 AND kept")
        .count()
        == 600
    )
    docs = load_corpus_table(spark, str(tmp_path), "documents")
    for stage in (
        corpus_pipeline.keep_passing_rules,
        corpus_pipeline.keep_one_per_group,
    ):
        docs = stored(stage(spark, docs, str(tmp_path)))
    assert sorted(row.source for row in docs.filter("doc_id >= 1000000").collect()) == [
        "exact",
        "near",
    ]


def test_handles_no_trusted_texts_and_column_collisions_without_udf_or_shuffle(spark):
    docs = spark.createDataFrame(
        [(generate_text(0, 50), "old", 1, 2)] * 2,
        "text string, KEPT string, verdict int, row int",
    )
    result = apply_quality_rules(docs, fit_log_ratios(docs, docs.row < 0, buckets=16))
    assert [
        (row.kept, row.log_ratio, row.verdict, row.row) for row in result.collect()
    ] == [(True, 0, 1, 2)] * 2
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
