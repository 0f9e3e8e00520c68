"""Exact ordered window functions over groups that are too large for one task.

A plain ``Window.partitionBy(keys)`` sends a whole group to one task. This module splits large groups
into consecutive blocks, runs windows per block, and passes a small amount of state across boundaries:

* ``slide`` pads each block with the overlap rows that a lag or sliding frame needs;
* ``number``, ``running_sums`` and ``carry`` seed each block from one summary row per block;
* ``with_totals`` pre-aggregates a split group and joins the result back.

If a group has too many blocks for one task, their summaries are recursively split into blocks.

Results do not depend on the boundaries, so a plan is valid for any DataFrame with the same key and
order columns. If no group is large, every method falls back to a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.operators.cuts import (
    BLOCK,
    BlockBoundaries,
    UniformBoundaries,
    estimate_sizes,
    is_sampled,
    sort_key,
)
from gridloom.operators.joins import broadcast_if_small, null_safe_join
from gridloom.session import task_count
from gridloom.workspace import checkpoint

# Flags overlap rows, which are copied into a block only to provide context.
IS_OVERLAP = "_borrowed"


@dataclass(frozen=True, eq=False)
class Blocks:
    """Partitioning plan for the groups of ``keys``, each sorted by ``order`` with nulls last.

    With ``by_range``, blocks are range-partitioned, so the output is globally sorted.
    ``n_rows`` is the estimated row count, which determines the number of tasks. A plan at ``level``
    0 applies to rows, and each higher level applies to the block summaries of the level below.
    For input already partitioned by its keys, set ``tasks`` instead to preserve that partitioning.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: BlockBoundaries | UniformBoundaries | None = None
    by_range: bool = False
    n_rows: int = 0
    level: int = 0
    tasks: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        by_range: bool = False,
    ) -> Blocks:
        """Sample ``df`` in one pass to detect large groups and choose their block boundaries."""
        identity_cols = list(dict.fromkeys([*keys, *order]))
        sample = checkpoint(
            df.filter(is_sampled(df.sparkSession, identity_cols)).select(
                *map(quoted, identity_cols)
            )
        )
        return cls.from_sample(sample, keys, order, by_range)

    @classmethod
    def from_sample(
        cls,
        sample: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        by_range: bool = False,
    ) -> Blocks:
        """Build a plan from a materialized ``cuts.is_sampled`` sample, so that plans can share one scan."""
        sizes = estimate_sizes(sample, keys)
        return cls(
            tuple(keys),
            tuple(order),
            BlockBoundaries.choose(sample, keys, order, sizes),
            by_range,
            sizes.table,
        )

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one block."""
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The columns that identify a block in labelled rows."""
        return (
            [*self.keys, BLOCK] if self.is_split or not self.keys else list(self.keys)
        )

    def sort_key(self) -> Column:
        """Return a composite sort key for the plan's order columns."""
        return sort_key(self.order)

    def window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window spec that partitions labelled rows by block."""
        direction = F.desc_nulls_first if backward else F.asc_nulls_last
        return Window.partitionBy(*self._block_names).orderBy(
            *[direction(quoted(name)) for name in self.order]
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the block id column. Other methods preserve it if present, so chained steps share a shuffle."""
        if BLOCK in df.columns or BLOCK not in self.columns:
            return df
        if self.is_split:
            return self.cuts.label(df, self.keys, self.order)
        return df.withColumn(BLOCK, F.lit(None).cast("long"))

    @staticmethod
    def split_rows(labelled: DataFrame) -> DataFrame:
        """Return the rows that belong to split groups, excluding overlap rows."""
        non_overlap = (
            labelled.filter(f"NOT {IS_OVERLAP}")
            if IS_OVERLAP in labelled.columns
            else labelled
        )
        return non_overlap.filter(f"{BLOCK} IS NOT NULL")

    def task_count(self, spark: SparkSession) -> int:
        """Return the number of tasks that the blocks are distributed across."""
        return self.tasks or task_count(spark, self.n_rows)

    def spread(self, labelled: DataFrame) -> DataFrame:
        """Repartition labelled rows by block. Spark skips the shuffle if the partitioning already matches."""
        repartition = (
            labelled.repartitionByRange if self.by_range else labelled.repartition
        )
        return repartition(self.task_count(labelled.sparkSession), *self._block_names)

    def arranged(self, labelled: DataFrame) -> DataFrame:
        """Repartition labelled rows by block and sort each partition by block and order columns."""
        sort_cols = [F.asc_nulls_last(quoted(name)) for name in self.order]
        return self.spread(labelled).sortWithinPartitions(
            *self._block_names, *sort_cols
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive ``df`` if any group is split, since it is then read more than once."""
        return checkpoint(df) if self.is_split else df

    def attach(self, labelled: DataFrame, per_block: DataFrame) -> DataFrame:
        """Left-join a table with one row per block. A split group has at most twice as many blocks as boundaries."""
        return null_safe_join(
            labelled,
            broadcast_if_small(checkpoint(per_block), 2 * self.cuts.count),
            self.columns,
        )

    def across_blocks(
        self, per_block: DataFrame, transform: Callable[[Blocks, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a table with one row per block, using a plan ordered by block id."""
        order_col = f"{BLOCK}_{self.level}"
        parent_plan = Blocks(
            self.keys,
            (order_col,),
            UniformBoundaries.above(self.cuts, per_block.sparkSession),
            level=self.level + 1,
        )
        summaries = parent_plan.reusable(per_block.withColumnRenamed(BLOCK, order_col))
        return transform(parent_plan, summaries).withColumnRenamed(order_col, BLOCK)

    def padded(self, labelled: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """If any group is split, pad each block with copies of its adjacent rows, flagged ``IS_OVERLAP``."""
        if not self.is_split or IS_OVERLAP in labelled.columns:
            return labelled
        rows = labelled.withColumn(IS_OVERLAP, F.lit(False))
        for overlap, backward in ((before, False), (after, True)):
            if overlap:
                rows = rows.unionByName(self._lent_rows(labelled, overlap, backward))
        return rows

    def slide(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply a per-block ``transform`` that reads up to ``before`` preceding and ``after`` following rows.

        It may call ``number``, ``with_totals`` and, within these bounds, ``slide``; they all share one shuffle.
        """
        rows = transform(self.padded(self.label(df), before, after))
        if self.is_split and IS_OVERLAP not in df.columns:
            rows = rows.filter(f"NOT {IS_OVERLAP}").drop(IS_OVERLAP)
        return _restore_block_layout(df, rows)

    def number(self, df: DataFrame, name: str, length: str | None = None) -> DataFrame:
        """Add a 1-based row number within each group and, optionally, the group size as column ``length``."""
        rows, window = self.label(df), self.window()
        row_number = F.row_number().over(window).cast("long")
        group_size = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        if IS_OVERLAP in rows.columns:
            row_number = F.count_if(~F.col(IS_OVERLAP)).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        if self.is_split:
            counts = self.split_rows(rows).groupBy(*self._block_names).count()
            rows = self.attach(
                rows, self.across_blocks(counts, _offsets_and_length).drop("count")
            )
            row_number = _null_safe_add(row_number, F.col("_offset"))
            group_size = F.coalesce("_length", group_size)
        numbered = self._with_windows(
            rows, {name: row_number} | ({length: group_size} if length else {})
        )
        return _restore_block_layout(df, numbered.drop("_offset", "_length"))

    def running_sums(
        self, df: DataFrame, values: Mapping[str, Column], inclusive: bool = True
    ) -> DataFrame:
        """Add a cumulative sum of each expression within its group, including the current row if ``inclusive``."""
        return self._scan(df, values, _SUM, inclusive=inclusive)

    def earlier_max(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a running maximum of each expression within its group, excluding the current row."""
        return self._scan(df, values, _MAX, inclusive=False)

    def carry(
        self, df: DataFrame, values: Mapping[str, Column], backward: bool = False
    ) -> DataFrame:
        """Add each expression with its nulls forward-filled within the group (backward-filled if ``backward``)."""
        return self._scan(df, values, _nearest_non_null(backward), backward)

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add a column for each aggregate, computed over the row's entire group."""
        rows = self.label(df)
        window = Window.partitionBy(*self._block_names)
        aliases = self._slot_names(aggregates)
        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if self.is_split:
            per_block = (
                self.split_rows(rows)
                .groupBy(*self._key_names)
                .agg(
                    F.max(BLOCK).alias(BLOCK),
                    *[aggregates[name].alias(alias) for name, alias in aliases.items()],
                )
                .withColumn(BLOCK, F.explode(F.sequence(F.lit(0), BLOCK)))
            )
            rows = self.attach(rows, per_block)
            totals = {
                name: F.when(F.isnull(BLOCK), totals[name]).otherwise(
                    F.col(aliases[name])
                )
                for name in aliases
            }
        return _restore_block_layout(
            df, self._with_windows(rows, totals).drop(*aliases.values())
        )

    @property
    def _key_names(self) -> list[str]:
        return [quoted(key) for key in self.keys]

    @property
    def _block_names(self) -> list[str]:
        return [quoted(name) for name in self.columns]

    def _slot_names(self, names: Iterable[str]) -> dict[str, str]:
        return {name: f"_slot_{self.level}_{i}" for i, name in enumerate(names)}

    def _with_windows(
        self, labelled: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add the window expressions in ``columns``, repartitioning first where needed.

        For split groups the shuffle is left implicit, so Spark prunes it from summaries that do not use ``columns``.
        An implicit shuffle uses the session's partition count, so input that needs more is repartitioned explicitly.
        """
        fits_default_partitions = self.task_count(labelled.sparkSession) <= task_count(
            labelled.sparkSession
        )
        use_implicit_shuffle = self.level > 0 or (
            self.is_split and not self.by_range and fits_default_partitions
        )
        return (
            labelled if use_implicit_shuffle else self.spread(labelled)
        ).withColumns(columns)

    def _scan(
        self,
        df: DataFrame,
        inputs: Mapping[str, Column],
        fold: _RunningAggregate,
        backward: bool = False,
        inclusive: bool = True,
    ) -> DataFrame:
        """Compute a running aggregate within each block, then combine it with the preceding blocks' summaries."""
        rows, aliases, seeds = (
            self.label(df),
            self._slot_names(inputs),
            dict.fromkeys(inputs, F.lit(None)),
        )
        if self.is_split:
            per_block = (
                self.split_rows(rows)
                .groupBy(*self._block_names)
                .agg(
                    *[
                        fold.summarize(inputs[name], self.sort_key()).alias(alias)
                        for name, alias in aliases.items()
                    ]
                )
            )
            summaries = {alias: F.col(alias) for alias in aliases.values()}
            exclusive_scan = partial(
                Blocks._scan,
                inputs=summaries,
                fold=fold,
                backward=backward,
                inclusive=False,
            )
            rows = self.attach(rows, self.across_blocks(per_block, exclusive_scan))
            seeds = {name: F.col(alias) for name, alias in aliases.items()}
        window = self.window(backward).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        results = {
            name: fold.combine(fold.accumulate(inputs[name]).over(window), seeds[name])
            for name in inputs
        }
        return _restore_block_layout(
            df, self._with_windows(rows, results).drop(*aliases.values())
        )

    def _lent_rows(
        self, labelled: DataFrame, overlap: int, backward: bool
    ) -> DataFrame:
        """Return copies of the ``overlap`` rows before each block (after it, if ``backward``), with that block's id.

        A block can have fewer than ``overlap`` rows, so each edge row is replicated to every block within range.
        """
        edge_rank = F.row_number().over(self.window(not backward))
        edge_rows = checkpoint(
            self.split_rows(labelled)
            .withColumn("_depth", edge_rank)
            .filter(f"_depth <= {overlap}")
        )
        edge_counts = edge_rows.groupBy(*self._block_names).agg(
            F.count("*").alias("_size")
        )
        add_end_offsets = partial(
            Blocks._scan, inputs={"_end": F.col("_size")}, fold=_SUM, backward=backward
        )
        # Target blocks start in the source block's bucket of edge rows or the next, so each block goes in two buckets.
        bucket = F.expr(f"_start DIV {2 * overlap}")
        lookahead = (
            Window.partitionBy(*self._key_names, "_stretch")
            .orderBy("_start")
            .rangeBetween(1, 2 * overlap)
        )
        target_blocks = (
            self.across_blocks(edge_counts, add_end_offsets)
            .withColumn("_start", F.expr("_end - _size"))
            .withColumn("_stretch", F.explode(F.array(bucket - 1, bucket)))
            .withColumn(
                "_to", F.collect_list(F.struct(BLOCK, "_start")).over(lookahead)
            )
            .filter(F.col("_stretch") == bucket)
            .select(*self._block_names, "_end", "_to")
        )
        return (
            self.attach(edge_rows, target_blocks)
            .withColumn("_to", F.explode("_to"))
            .filter(f"_to._start - _end + _depth <= {overlap}")
            .withColumns({BLOCK: F.col(f"_to.{BLOCK}"), IS_OVERLAP: F.lit(True)})
            .drop("_to", "_end", "_depth")
        )


class _RunningAggregate(NamedTuple):
    """The functions that define a running aggregate.

    ``accumulate`` is the window aggregate, ``summarize`` reduces a block given its values and sort keys,
    and ``combine`` merges a within-block result with the seed from the preceding blocks.
    """

    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


_SUM = _RunningAggregate(F.sum, lambda value, _: F.sum(value), _null_safe_add)
_MAX = _RunningAggregate(F.max, lambda value, _: F.max(value), F.greatest)


def _nearest_non_null(backward: bool) -> _RunningAggregate:
    def summarize_block(value: Column, order_key: Column) -> Column:
        return (F.min_by if backward else F.max_by)(
            value, F.when(value.isNotNull(), order_key)
        )

    return _RunningAggregate(
        partial(F.last, ignorenulls=True), summarize_block, F.coalesce
    )


def _offsets_and_length(plan: Blocks, counts: DataFrame) -> DataFrame:
    offsets = plan.running_sums(counts, {"_offset": F.col("count")}, inclusive=False)
    return plan.with_totals(offsets, {"_length": F.sum("count")})


def _restore_block_layout(source: DataFrame, result: DataFrame) -> DataFrame:
    return result if BLOCK in source.columns else result.drop(BLOCK)
