"""Run NumPy computations on sorted blocks of rows. Within a task, nulls are represented as NaN."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from gridloom.functions.names import quoted
from gridloom.operators.blocks import Blocks
from gridloom.workspace import checkpoint

MICROS_PER_HOUR = 3_600_000_000

Record = dict[str, Any]
Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.ChunkedArray | np.ndarray]


class Chunk:
    """Consecutive rows from one or more blocks. ``place`` is the number of preceding same-block rows in the chunk."""

    def __init__(self, table: pa.Table, is_start: np.ndarray) -> None:
        row_indices = np.arange(len(table))
        self.table = table
        self.place = row_indices - np.maximum.accumulate(row_indices * is_start)

    def floats(self, name: str) -> np.ndarray:
        """Return a numeric column from the input or a previous step as a float64 array."""
        return to_floats(self.table[name])

    def reaching_back(self, values: np.ndarray, lookback: int) -> np.ndarray:
        """Mask ``values`` with NaN where a row has fewer than ``lookback`` preceding rows in its block."""
        return np.where(self.place >= lookback, values, np.nan)


class Step(NamedTuple):
    """Double columns to add or replace, and the function that computes them from sorted batches and block key columns."""

    names: Sequence[str]
    apply: Callable[[Batches, Sequence[str]], Batches]


def block_step(
    output_cols: Sequence[str], compute: Callable[[Chunk], Sequence[np.ndarray]]
) -> Step:
    """Create a step that needs complete blocks. Small blocks are batched because per-call overhead would dominate."""

    def apply(batches: Batches, key_cols: Sequence[str]) -> Batches:
        for table in rebatch_by_block(batches, key_cols):
            yield from to_batches(
                with_arrays(
                    table,
                    output_cols,
                    compute(Chunk(table, is_block_start(table, key_cols))),
                )
            )

    return Step(output_cols, apply)


def sliding_step(
    output_cols: Sequence[str],
    compute: Callable[[Chunk], Sequence[np.ndarray]],
    lookback: int,
) -> Step:
    """Create a sliding-window step that buffers only ``lookback`` rows plus one batch, regardless of block size."""

    def apply(batches: Batches, key_cols: Sequence[str]) -> Batches:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            start, results = len(table) - len(batch), compute(
                Chunk(table, is_block_start(table, key_cols))
            )
            yield from to_batches(
                with_arrays(
                    table[start:], output_cols, [values[start:] for values in results]
                )
            )
            buffered = table[max(len(table) - lookback, 0) :].to_batches()

    return Step(output_cols, apply)


def run_steps(
    df: DataFrame, blocks: Blocks, *steps: Step, reread: bool = False
) -> DataFrame:
    """Apply steps sequentially, with a single shuffle and a single transfer to Python.

    If ``reread`` is set, the sorted input is checkpointed so each action on the result recomputes only the steps.
    """
    key_cols = blocks.columns

    def process_partition(batches: Batches) -> Batches:
        for step in steps:
            batches = step.apply(batches, key_cols)
        return batches

    fields = {field.name: field for field in df.schema}
    fields |= {
        name: StructField(name, DoubleType()) for step in steps for name in step.names
    }
    sorted_df = blocks.arranged(df)
    return (checkpoint(sorted_df) if reread else sorted_df).mapInArrow(
        process_partition, StructType(list(fields.values()))
    )


def aggregate_blocks(
    df: DataFrame,
    blocks: Blocks,
    result_ddl: str,
    compute: Callable[[pa.Table], Record | list[Record]],
) -> DataFrame:
    """Return each block's key columns plus the ``result_ddl`` fields from ``compute`` (a dict of columns or list of rows)."""
    order_cols = blocks.order
    key_cols = blocks.columns
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def aggregate_block(block: pa.Table) -> pa.Table:
        result = compute(sort_table(block, order_cols))
        summary = (
            pa.Table.from_pylist if isinstance(result, list) else pa.Table.from_pydict
        )(result, arrow_schema)
        for index, name in enumerate(key_cols):
            summary = summary.add_column(
                index, name, pa.repeat(block[name][0], len(summary))
            )
        return summary

    output_schema = StructType(
        [*(df.schema[name] for name in key_cols), *result_schema]
    )
    return (
        blocks.spread(df)
        .groupBy(*map(quoted, key_cols))
        .applyInArrow(aggregate_block, output_schema)
    )


def with_arrays(
    table: pa.Table, names: Sequence[str], arrays: Sequence[np.ndarray]
) -> Columns:
    """Return the columns of ``table``, adding or replacing the columns in ``names`` with ``arrays``."""
    return dict(zip(table.column_names, table.columns)) | dict(
        zip(names, arrays, strict=True)
    )


def to_batches(columns: Columns) -> list[pa.RecordBatch]:
    """Convert columns to Arrow record batches, replacing NaN with null in NumPy columns."""
    arrays = {
        name: values
        for name, values in columns.items()
        if isinstance(values, np.ndarray)
    }
    masked = {
        name: pa.array(values, mask=np.isnan(values)) for name, values in arrays.items()
    }
    return pa.table(columns | masked).to_batches()


def sort_table(table: pa.Table, order_cols: Sequence[str]) -> pa.Table:
    """Sort rows ascending by ``order_cols``, matching the ordering of ``Blocks.window``."""
    return table.sort_by([(name, "ascending") for name in order_cols])


def is_block_start(table: pa.Table, key_cols: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose ``key_cols`` differ from the previous row's."""
    is_start = np.arange(len(table)) == 0
    for name in key_cols:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def to_floats(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a numeric column to a float64 array."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_micros(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a timestamp or date column to integer microseconds since the epoch."""
    return column.to_numpy().astype("datetime64[us]", copy=False).view(np.int64)


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_floats(column.flatten()).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rebatch_by_block(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no block is split across tables. Only the current block is buffered."""
    buffered: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        boundary_row = buffered[-1][-1:] if buffered else table[:1]
        starts = np.flatnonzero(
            is_block_start(pa.concat_tables([boundary_row, table]), key_cols)[1:]
        )
        if len(starts):
            yield pa.concat_tables([*buffered, table[: starts[-1]]])
            buffered, table = [], table[starts[-1] :]
        buffered.append(table)
    if buffered:
        yield pa.concat_tables(buffered)
