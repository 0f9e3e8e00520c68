"""Skew detection and block boundary selection for groups that are too large for one task.

Both are based on a sample. They only affect how the data is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.operators.joins import broadcast_if_small, null_safe_join
from gridloom.operators.prefix_sums import add_prefix_sums
from gridloom.session import block_rows, streamed_task_limit, task_count
from gridloom.workspace import checkpoint

# Sequential 0-based block id within a split group. Null for groups that are not split.
BLOCK = "_block"

MIN_BLOCK_ROWS = 8192
BLOCKS_PER_CORE = 4
SAMPLES_PER_BLOCK = 16
# Splitting costs extra passes, so a group is only split if it exceeds this many times the block size.
WHOLE_GROUP_BLOCKS = 4
# Fan-out of the multi-level index that maps rows to blocks. Each boundary list is shorter than this.
CUTS_PER_LIST = 16

_SPACINGS = [CUTS_PER_LIST**level for level in reversed(range(8))]


class SizeEstimate(NamedTuple):
    """Estimated row count (``table``) and target rows per block (``block``, ``None`` if no group is large).

    ``partitions`` is the number of input partitions that the sample was read from.
    """

    table: int
    block: int | None
    partitions: int


@dataclass(frozen=True, eq=False)
class BlockBoundaries:
    """Block boundaries of the large groups, stored as the first sort key of each block.

    A row of ``lists`` holds, for one group, the keys of every ``_spacing``-th block after block ``_from``.
    """

    lists: DataFrame
    count: int
    last_block: int

    @classmethod
    def choose(
        cls,
        sample: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: SizeEstimate,
    ) -> BlockBoundaries | None:
        """Choose boundaries for the groups of ``keys``, or return ``None`` if splitting is unnecessary or impossible.

        ``sample`` holds the materialized rows that match ``is_sampled``. It is ranked with a
        range-partitioned sort, so no single task sorts a group's entire sample.
        """
        if sizes.block is None:
            return None
        stride = _sampling_stride(sample.sparkSession)
        key_cols = [quoted(key) for key in keys]
        if keys:
            threshold = WHOLE_GROUP_BLOCKS * sizes.block
            skewed_keys = (
                sample.groupBy(*key_cols)
                .agg(F.expr("count(*) AS _n"))
                .filter(f"_n * {stride} > {threshold}")
            )
            sample = null_safe_join(
                sample,
                broadcast_if_small(skewed_keys, sizes.table // threshold),
                keys,
                "left_semi",
            )
        downsample_factor = max(1, sizes.block // (SAMPLES_PER_BLOCK * stride))
        samples_per_block = sizes.block // (stride * downsample_factor)
        candidates = checkpoint(
            sample.select(*key_cols, sort_key(order).alias("_cut"))
            .filter(f"xxhash64(0, _cut) % {downsample_factor} = 0")
            .distinct()
        )
        ranked = add_prefix_sums(candidates, keys, ["_cut"], {"_place": F.lit(1)})
        boundaries = ranked.filter(f"_place > 0 AND _place % {samples_per_block} = 0")
        spacing_sql = (
            "CASE "
            + " ".join(f"WHEN _number % {step} = 0 THEN {step}L" for step in _SPACINGS)
            + " END"
        )
        boundary_lists = checkpoint(
            boundaries.selectExpr(
                "*",
                f"_place DIV {samples_per_block} AS _number",
                f"{spacing_sql} AS _spacing",
            )
            .groupBy(
                *key_cols,
                "_spacing",
                F.expr(f"_number - _number % (_spacing * {CUTS_PER_LIST}) AS _from"),
            )
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        count, last_block = boundary_lists.selectExpr(
            "sum(size(_cuts))", "max(_from + size(_cuts) * _spacing)"
        ).first()
        return cls(boundary_lists, count, last_block) if count else None

    def label(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add the ``BLOCK`` column, refining it with one join per level of the boundary index."""
        rows = df.withColumns(
            {BLOCK: F.lit(None).cast("long"), "_key": sort_key(order)}
        )
        for spacing in (step for step in _SPACINGS if step <= self.last_block):
            boundaries = self.lists.filter(f"_spacing = {spacing}").drop("_spacing")
            rows = rows.withColumn("_from", F.coalesce(BLOCK, F.lit(0)))
            if keys or spacing * CUTS_PER_LIST <= self.last_block:
                rows = null_safe_join(
                    rows,
                    broadcast_if_small(boundaries, self.count // spacing),
                    [*keys, "_from"],
                )
            else:
                # Without grouping keys, the top level is a single list and has no join key.
                rows = rows.withColumn("_cuts", boundaries.select("_cuts").scalar())
            position_sql = _bisect_sql(
                min(CUTS_PER_LIST - 1, self.last_block // spacing)
            )
            block_id = F.expr(
                f"if(_cuts IS NULL, {BLOCK}, _from + {position_sql} * {spacing})"
            )
            rows = rows.withColumn(BLOCK, block_id).drop("_from", "_cuts")
        return rows.drop("_key")


@dataclass(frozen=True)
class UniformBoundaries:
    """Boundaries after every ``step`` rows of a table that has one row per block and is ordered by block id."""

    step: int
    count: int
    last_block: int

    @classmethod
    def above(
        cls, boundaries: BlockBoundaries | UniformBoundaries, spark: SparkSession
    ) -> UniformBoundaries | None:
        """Return the next level above ``boundaries``, or ``None`` if each group's block summaries fit in one task."""
        step = max(block_rows(spark), 2)
        return (
            cls(step, boundaries.count, boundaries.last_block // step)
            if boundaries.last_block > WHOLE_GROUP_BLOCKS * step
            else None
        )

    def label(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add the ``BLOCK`` column. No join is needed because all groups share the same boundaries."""
        return df.withColumn(BLOCK, F.expr(f"{quoted(order[0])} DIV {self.step}"))


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts like the ``order`` columns, ascending with nulls last."""
    fields = (
        f"{name} IS NULL AS null_{i}, {name} AS key_{i}"
        for i, name in enumerate(map(quoted, order))
    )
    return F.expr(f"struct({', '.join(fields)})")


def repartition_if_groups_fit(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Repartition by ``keys`` if every group fits in a task, returning the DataFrame and its partition count.

    Aggregates and windows within those groups then share that one shuffle. If any group is too large,
    return ``df`` unchanged with a count of 0, so that the next aggregation reduces it map-side before shuffling.
    """
    sizes = sample_sizes(df, keys)
    if sizes.block is not None:
        return df, 0
    # Each step that shares the shuffle may sort its own copy of a task's rows, so a task gets only one block.
    n_tasks = task_count(df.sparkSession, sizes.table, blocks=1)
    task_limit = streamed_task_limit(df.sparkSession)
    if sizes.partitions < task_limit:
        # With more tasks, Spark would buffer each input partition in full, which exceeds a task's share of the data.
        n_tasks = min(n_tasks, task_limit)
    return df.repartition(n_tasks, *map(quoted, keys)), n_tasks


def is_sampled(spark: SparkSession, identity_cols: Sequence[str]) -> Column:
    """Return the planning sample predicate. It is hash-based so that it can be pushed below upstream aggregates."""
    return F.expr(
        f"pmod(xxhash64({', '.join(map(quoted, identity_cols))}), {_sampling_stride(spark)}) = 0"
    )


def sample_sizes(df: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    """Estimate the table and block sizes of ``df`` in a separate sampling pass."""
    return estimate_sizes(
        df.sample(1 / _sampling_stride(df.sparkSession), seed=0), keys
    )


def estimate_sizes(sample: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    """Estimate the source table's row count and block size from a planning sample."""
    spark = sample.sparkSession
    with_partition_id = sample.select(
        *map(quoted, keys), F.spark_partition_id().alias("_partition")
    )
    group_sizes = with_partition_id.groupBy(*map(quoted, keys)).agg(
        F.expr("count(*) AS _n"), F.expr("max(_partition) AS _last")
    )
    *counts, n_partitions = (
        n or 0
        for n in group_sizes.selectExpr("sum(_n)", "max(_n)", "max(_last) + 1").first()
    )
    n_rows, max_group_size = (_sampling_stride(spark) * n for n in counts)
    balanced_size = n_rows // (BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism)
    block_size = min(max(balanced_size, MIN_BLOCK_ROWS), block_rows(spark))
    return SizeEstimate(
        n_rows,
        block_size if max_group_size > WHOLE_GROUP_BLOCKS * block_size else None,
        n_partitions,
    )


def _sampling_stride(spark: SparkSession) -> int:
    """Return the number of input rows per sampled row, kept low enough to sample even the smallest blocks."""
    return max(1, min(MIN_BLOCK_ROWS, block_rows(spark)) // SAMPLES_PER_BLOCK)


def _bisect_sql(size: int, offset: int = 0) -> str:
    """Build a SQL binary search that counts how many of up to ``size`` boundaries are at or below ``_key``.

    The search is unrolled because Spark does not generate code for array lambdas.
    """
    if size == 0:
        return str(offset)
    mid = (size - 1) // 2
    left_sql = _bisect_sql(mid, offset)
    right_sql = _bisect_sql(size - mid - 1, offset + mid + 1)
    return f"if(get(_cuts, {offset + mid}) <= _key, {right_sql}, {left_sql})"
