"""Specification of the key, ordering and value columns of a time series table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.operators.blocks import Blocks


@dataclass(frozen=True)
class Series:
    """A time series definition: rows grouped by ``keys`` and ordered by ``time``, with ``ties`` as tiebreakers.

    Null is a valid key value, and empty ``keys`` treat the whole table as one series. ``ties`` must make
    the ordering unique wherever a series can have duplicate timestamps. Operators expect non-null
    timestamps and missing values to be null; ``cleaning.nullify_non_finite`` ensures the latter.
    """

    keys: tuple[str, ...]
    ties: tuple[str, ...] = ()
    time: str = "period"
    value: str = "value"
    planned: Blocks | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a series."""
        return (self.time, *self.ties)

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row. They are never imputed, scaled or used as features."""
        return (*self.keys, *self.order)

    @property
    def time_column(self) -> Column:
        """The timestamp as a column expression."""
        return F.col(quoted(self.time))

    @property
    def value_column(self) -> Column:
        """The value as a column expression."""
        return F.col(quoted(self.value))

    def blocks(self, df: DataFrame) -> Blocks:
        """Return the block plan that partitions the series in ``df`` across tasks."""
        return self.planned or Blocks.plan(df, self.keys, self.order)

    def planned_for(self, df: DataFrame) -> Series:
        """Return a copy with a precomputed block plan, so chained operators do not each sample their input."""
        return replace(self, planned=self.blocks(df))

    def left_whole(self, n_partitions: int = 0) -> Series:
        """Return a copy that assumes every series fits in one task, skipping skew detection and splitting.

        ``n_partitions`` is the partition count from ``cuts.repartition_if_groups_fit``, if it repartitioned the data.
        """
        n_rows = self.planned.n_rows if self.planned else 0
        return replace(
            self,
            planned=Blocks(self.keys, self.order, n_rows=n_rows, tasks=n_partitions),
        )
