"""Approximate nearest neighbour search by inner product, using LSH forests over sharded vectors.

Vectors are sharded by a hash of their id, so duplicate vectors do not cause skew. Each task holds
one block of queries and indexes a group of shards, one at a time. Its top results carry over
between shards, so a query and its results are shuffled once per shard group.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.batches import run_slices
from gridloom.llm.columns import quoted_col
from gridloom.llm.hash_forest import EMPTY_RESULT, HashForest
from gridloom.operators.arrays import to_matrix
from gridloom.workspace import checkpoint

# Sentinel shard id for query rows, which sorts before all vector shards.
_QUERY_SHARD = -1


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.95,
    n_trees: int = 128,
    shard_rows: int = 32_768,
    shards_per_task: int = 32,
    queries_per_task: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, returning ``query_id``, one-based ``rank``, ``id_col`` and ``score``.

    Every vector is indexed, and each true neighbour is found with a probability of at least
    ``recall``; at 1 the search is exact. ``score`` is the exact inner product in double precision,
    and ties go to the smaller id. A query never matches its own id, and gets all other vectors if there are
    fewer than ``k``. A task keeps about ``queries_per_task`` queries and ``shard_rows`` vectors in
    memory, and ``shards_per_task`` bounds the work lost if a task fails.

    Ids are integers. Rows with a null id, and vectors that are null, zero or contain a null or
    non-finite component, are dropped. Ids are deduplicated, keeping the greatest vector. Only vectors
    of the same dimension are compared. Other columns are ignored, and either table may be empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"k must be at least 1 and recall in (0, 1], not {k} and {recall}"
        )
    queries, vectors = (
        checkpoint(_select_valid_vectors(df, id_col, vector_col))
        for df in (queries, vectors)
    )
    n_shards = max(ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(ceil(queries.count() / queries_per_task), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shard_groups = max(
        ceil(n_shards / shards_per_task), min(n_shards, parallelism // n_blocks)
    )
    n_blocks = max(n_blocks, ceil(parallelism / n_shard_groups))
    n_partitions = n_shard_groups * n_blocks

    shard, block = (
        F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (n_shards, n_blocks)
    )
    vector_partitions = F.sequence(
        shard % n_shard_groups, F.lit(n_partitions - 1), F.lit(n_shard_groups)
    )
    query_partitions = F.sequence(
        block * n_shard_groups, (block + 1) * n_shard_groups - 1
    )
    candidates = (
        vectors.select(
            "*", shard.alias("shard"), F.explode(vector_partitions).alias("cell")
        )
        .union(queries.select("*", F.lit(_QUERY_SHARD), F.explode(query_partitions)))
        .withColumn("length", F.size("vector"))
        .repartitionById(n_partitions, "cell")
        .sortWithinPartitions("length", "shard")
        .mapInArrow(
            partial(_search_cell, k, recall, n_trees, seed),
            "query_id long, id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    retrieved: DataFrame, exact: DataFrame, id_col: str = "vec_id"
) -> float:
    """Return the fraction of ``exact`` neighbours (e.g. from sample queries at ``recall=1``) in ``retrieved``."""
    join_keys = ["query_id", id_col]
    total = exact.count()
    return (
        exact.join(retrieved, join_keys, "left_semi").count() / total if total else 1.0
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(
            quoted_col(id_col).cast("long").alias("id"),
            quoted_col(vector_col).alias("vector"),
        )
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _search_cell(
    k: int, recall: float, n_trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one partition. Within each vector dimension, query rows must be sorted before the shards."""
    for dimension_batches in _group_sorted_batches(batches, "length"):
        groups = (
            pa.concat_batches(list(chunks))
            for chunks in _group_sorted_batches(dimension_batches, "shard")
        )
        queries = next(groups)
        if queries["shard"][0].as_py() != _QUERY_SHARD:
            continue
        query_ids = queries["id"].to_numpy()
        query_vectors = to_matrix(queries["vector"])
        results = [EMPTY_RESULT] * len(queries)
        for shard in groups:
            forest = HashForest(
                shard["id"].to_numpy(), to_matrix(shard["vector"]), n_trees, seed
            )
            results = forest.search(query_ids, query_vectors, k, recall, results)
        ids, scores = zip(*results)
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbours) for neighbours in ids]
        )
        yield pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by ``key_col`` into one batch iterator per key."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in run_slices(batch[key_col].to_numpy())
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key_col][0]))
