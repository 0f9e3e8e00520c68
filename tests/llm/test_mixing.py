"""Tests that source targets match a reference implementation and mixed documents match the mix plan."""

from collections import Counter
from itertools import cycle

import pytest

from gridloom.llm import queries
from gridloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import generate_text, words
from tests.support.compare import table_rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([3, 1, 2]))), {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def test_mix_plan_meets_targets_to_nearest_word(spark, odd_corpus):
    docs = [
        (row["doc_id"], row["source"], len(words(row["text"])))
        for row in table_rows(odd_corpus, "documents")
    ]
    sizes = totals((source, size) for _, source, size in docs)
    targets = reference_targets(sizes)
    rows = queries.source_mix_plan(spark, odd_corpus).collect()

    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(docs)
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert dict(totals((row.source, row.taken) for row in rows)) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        max(
            Counter(row.source for row in rows if row.taken % max(row.size, 1)).values()
        )
        == 1
    )


def test_mixed_documents_match_plan_regardless_of_partitioning(spark):
    rows = [(n, f" {generate_text(n, 10)}\n", "large") for n in range(100)] + [
        (100, generate_text(0, 7), "copies")
    ] * 20
    rows += [
        (None, generate_text(1, 10), None),
        (101, None, None),
        (102, generate_text(2, 50), "unweighted"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df = docs_df.selectExpr("*", "1 AS key", "2 AS epoch")
    weights = [
        ("large", 2.0),
        ("large", 1.0),
        ("copies", 1.0),
        (None, 9.0),
        ("absent", 5.0),
        ("unweighted", None),
    ]
    config = MixConfig(
        spark.createDataFrame(weights, "source string, weight double"),
        volume=0.7,
        max_epochs=3.6,
    )

    plan = plan_mix(docs_df, config).collect()
    mixed = mix_documents(docs_df.repartition(5), config).collect()
    # Of the 840-word budget, the null source is capped at 36 and the remaining 804 are split 3:1.
    assert +totals((row.source, row.taken) for row in plan) == {
        "large": 603,
        "copies": 201,
        None: 36,
    }
    planned_words = totals((row.doc_id, row.taken) for row in plan)
    assert totals((row.doc_id, len(words(row.text))) for row in mixed) == planned_words
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert all(texts[row.doc_id].startswith(row.text) and row.key == 1 for row in mixed)
    assert sorted(row.epoch for row in mixed if row.source is None) == [0, 1, 2, 3]
