"""Tests comparing hash forest nearest-neighbour search with brute-force search."""

import numpy as np
import pytest

from gridloom.llm import queries
from gridloom.llm.hash_forest import HashForest
from gridloom.llm.neighbours import measure_recall, nearest_neighbours
from tests.support.compare import table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(rows, vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    recalls = []
    assert {row.query_id for row in rows} == set(query_ids)
    for query_id in query_ids:
        scores = dict(
            zip(ids.tolist(), matrix @ np.array(vectors[query_id], np.float64))
        )
        expected_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        recalls.append(len({row.vec_id for row in neighbours} & set(expected_ids)) / k)
    return np.mean(recalls)


def test_query_recall(spark, sample_dir, odd_corpus):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample_dir, "embeddings")
    }
    rows = queries.embedding_neighbours(spark, odd_corpus).collect()
    assert (
        recall_at_k(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.95
    )


def test_recall_across_shards_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((30, 24))[
        rng.integers(30, size=4000)
    ] + 0.4 * rng.standard_normal((4000, 24))
    vectors = dict(enumerate((matrix * rng.uniform(0.5, 1.5, (4000, 1))).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id < 60")
    approx_df, exact_df = (
        nearest_neighbours(
            queries_df, vectors_df, 10, recall=target_recall, shard_rows=1500
        )
        for target_recall in (0.9, 1)
    )
    actual_recall = recall_at_k(approx_df.collect(), vectors, range(60), 10)
    assert (
        actual_recall >= 0.9
        and recall_at_k(exact_df.collect(), vectors, range(60), 10) == 1
    )
    assert measure_recall(approx_df, exact_df) == pytest.approx(actual_recall)


def test_neighbours_are_merged_across_shards_within_task(spark, cramped):
    rng = np.random.default_rng(2)
    parallelism = spark.sparkContext.defaultParallelism
    # Small integer values produce exact ties within and across shards.
    vectors = dict(enumerate(rng.choice([-3.0, -1.0, 1.0, 2.0], (1500, 12)).tolist()))
    vectors_df = spark.createDataFrame([*vectors.items(), (-1, [1.0])], VECTOR_SCHEMA)
    n_queries = 4 * parallelism
    queries_df = vectors_df.filter(f"vec_id BETWEEN 0 AND {n_queries - 1}")
    options = {"shard_rows": 250, "queries_per_task": 4}
    for target_recall in (0.9, 1):
        neighbours_df = nearest_neighbours(
            queries_df,
            vectors_df,
            10,
            recall=target_recall,
            n_trees=16,
            shards_per_task=3,
            **options,
        )
        assert (
            recall_at_k(neighbours_df.collect(), vectors, range(n_queries), 10)
            >= target_recall
        )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1e-200, 0.0]),
        (5, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "'clash' AS score", "0 AS id")
    rows = (
        nearest_neighbours(vectors_df.filter("vec_id NOT IN (2, 3, 4)"), vectors_df, 5)
        .orderBy("rank")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e-200),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(0.1D, 0.7D, -0.3D) AS embedding"
    )
    rows = (
        nearest_neighbours(
            vectors_df.filter("vec_id = 1"), vectors_df, 3, shard_rows=1000
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in rows] == [0, 2, 3]


@pytest.mark.parametrize(
    "spread", [1e-12, 1e-7], ids=["equal in single precision", "reordered by rounding"]
)
def test_prefilter_keeps_neighbours_distinguishable_only_in_double_precision(spread):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal(48) + spread * rng.standard_normal((700, 48))
    query_vectors = rng.standard_normal((9, 48))
    results = HashForest(np.arange(700), matrix, n_trees=8, seed=0).search(
        np.full(9, -1), query_vectors, 5, recall=1
    )
    assert [ids.tolist() for ids, _ in results] == np.argsort(
        -query_vectors @ matrix.T
    )[:, :5].tolist()


@pytest.mark.parametrize(("k", "recall"), [(0, 0.9), (5, 0), (5, 95)])
def test_rejects_invalid_k_or_recall(spark, k, recall):
    vectors_df = spark.createDataFrame([], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="recall"):
        nearest_neighbours(vectors_df, vectors_df, k, recall=recall)
