"""Distributed prefix sums over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.operators.joins import broadcast_if_small, null_safe_join
from gridloom.session import task_count
from gridloom.workspace import checkpoint


def add_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum per ``keys`` group for each named expression in ``sums``, starting at 0.

    Rows are range-partitioned, so a large group spans many partitions, each offset by the total of
    the preceding ones. ``order_by`` must be unique within a group. ``df`` should be materialized,
    because it is counted and sampled first.
    """
    n_partitions = task_count(df.sparkSession, df.count())
    key_cols = [quoted(key) for key in keys]
    partitioned_df = df.withColumns(dict(sums)).repartitionByRange(
        n_partitions, *key_cols, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_part", F.spark_partition_id())
    )

    prior_partitions = (
        Window.partitionBy(*key_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset row each.
    offsets_df = (
        partitioned_df.groupBy("_part", *key_cols)
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumn("_n_earlier", F.count("*").over(prior_partitions))
        .withColumn(
            "_carried",
            F.struct(
                *(F.sum(name).over(prior_partitions).alias(name) for name in sums)
            ),
        )
        .filter("_n_earlier > 0")
        .select("_part", *key_cols, "_carried")
    )
    prior_rows = (
        Window.partitionBy("_part", *key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.zeroifnull(f"_carried.{name}")
        + F.zeroifnull(F.sum(name).over(prior_rows))
        for name in sums
    }
    joined_df = null_safe_join(
        partitioned_df, broadcast_if_small(offsets_df, n_partitions), ["_part", *keys]
    )
    return joined_df.withColumns(totals).drop("_part", "_carried")
