"""Distributed connected components. The graph does not need to fit in a single task's memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.session import task_count
from gridloom.workspace import checkpoint

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` follows ``EDGE_SCHEMA`` and is partitioned by ``node``, so high-degree nodes belong in ``root``,
    where ``to_star_edges`` puts them. Each iteration contracts every partition into star graphs, then
    repoints every edge to its root's parent (pointer jumping). Both sides of that join are plain shuffles,
    so adaptive query execution can split the skewed join key of a very large component.
    """
    edges = checkpoint(edges)
    n_partitions = task_count(edges.sparkSession, edges.count())
    while True:
        star_edges = checkpoint(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        parents = checkpoint(
            star_edges.groupBy(F.col("node").alias("child")).agg(
                F.min("root").alias("parent")
            )
        )
        joined = star_edges.join(
            parents.hint("merge"), F.col("root") == F.col("child"), "left"
        )
        n_edges, n_updated = joined.selectExpr("count(*)", "count(parent)").first()
        if n_updated == 0 and n_edges == parents.count():
            return star_edges
        edges = joined.select("node", F.coalesce("parent", "root").alias("root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert an edge list to star graphs, with one edge from each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
