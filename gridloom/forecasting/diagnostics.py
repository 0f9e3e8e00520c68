"""Autocorrelations and one-step residuals for model selection and validation. Long series are processed in blocks."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.forecasting.arma import recursive_filter
from gridloom.functions.names import quoted
from gridloom.operators.arrays import (
    Chunk,
    Record,
    block_step,
    run_steps,
    aggregate_blocks,
    to_floats,
)
from gridloom.operators.blocks import IS_OVERLAP, Blocks
from gridloom.operators.cuts import BLOCK
from gridloom.operators.series import Series

_STEP_SCHEMA = "_end double, _decay double"


def one_step_filter(df: DataFrame, series: Series, ar: float, ma: float) -> DataFrame:
    """Add the one-step ``prediction`` and ``residual`` of an invertible ARIMA(1,1,1). Series must not contain nulls.

    The filter is initialized with a zero difference and residual, so both columns are null on each series' first row.
    """
    if abs(ma) >= 1:
        raise ValueError("ma must lie strictly between -1 and 1")
    blocks = series.blocks(df)
    value_col = series.value
    value = series.value_column
    feedback = np.array([ma])
    lag_1, lag_2 = (F.lag(value, offset).over(blocks.window()) for offset in (1, 2))
    # Subtract the AR term from each first difference. Inverting the MA filter on the result gives the residuals.
    ar_residual = value - lag_1 - ar * F.zeroifnull(lag_1 - lag_2)
    labelled_df = blocks.slide(
        blocks.label(df),
        lambda block_df: blocks.spread(block_df).withColumn("_surprise", ar_residual),
        before=2,
    )
    labelled_df = blocks.reusable(labelled_df)
    labelled_df = (
        blocks.attach(labelled_df, _compute_initial_residuals(labelled_df, blocks, ma))
        if blocks.is_split
        else labelled_df.withColumn("_seed", F.lit(0.0))
    )

    def apply_filter(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        ar_residuals = chunk.floats("_surprise")
        starts = np.flatnonzero(chunk.place == 0)
        inputs = np.nan_to_num(ar_residuals)
        inputs[starts] -= ma * np.nan_to_num(chunk.floats("_seed")[starts])
        residuals = np.concatenate(
            [
                recursive_filter(block, feedback)
                for block in np.split(inputs, starts[1:])
            ]
        )
        residuals[np.isnan(ar_residuals)] = np.nan
        return chunk.floats(value_col) - residuals, residuals

    result_df = run_steps(
        labelled_df, blocks, block_step(("prediction", "residual"), apply_filter)
    )
    return result_df.select(
        *map(quoted, dict.fromkeys([*df.columns, "prediction", "residual"]))
    )


def _compute_initial_residuals(
    labelled_df: DataFrame, blocks: Blocks, ma: float
) -> DataFrame:
    """Compute the residual preceding each block (``_seed``). A block's final residual is ``_end + _decay * _seed``."""

    def summarize_block(block: pa.Table) -> list[Record]:
        residuals = recursive_filter(
            np.nan_to_num(to_floats(block["_surprise"])), np.array([ma])
        )
        return [{"_end": residuals[-1], "_decay": (-ma) ** len(block)}]

    return blocks.across_blocks(
        aggregate_blocks(
            blocks.split_rows(labelled_df), blocks, _STEP_SCHEMA, summarize_block
        ),
        _propagate_seeds,
    )


def _propagate_seeds(blocks: Blocks, steps: DataFrame) -> DataFrame:
    """Compute each step's ``_seed`` with an exclusive prefix scan. Consecutive steps compose into one affine step."""
    (order_col,) = blocks.order

    def accumulate_states(block: pa.Table, initial_state: float) -> list[float]:
        pairs = zip(to_floats(block["_end"]), to_floats(block["_decay"]))
        return list(
            accumulate(
                pairs,
                lambda state, step: step[0] + step[1] * state,
                initial=initial_state,
            )
        )

    def compose_steps(block: pa.Table) -> list[Record]:
        return [
            {
                "_end": accumulate_states(block, 0.0)[-1],
                "_decay": to_floats(block["_decay"]).prod(),
            }
        ]

    def scan_block(block: pa.Table) -> Record:
        return {
            order_col: block[order_col],
            "_seed": accumulate_states(block, block["_seed"][0].as_py())[:-1],
        }

    steps = blocks.label(steps)
    if blocks.is_split:
        steps = blocks.attach(
            steps,
            blocks.across_blocks(
                aggregate_blocks(steps, blocks, _STEP_SCHEMA, compose_steps),
                _propagate_seeds,
            ),
        )
    else:
        steps = steps.withColumn("_seed", F.lit(0.0))
    return aggregate_blocks(
        steps, blocks, f"{order_col} long, _seed double", scan_block
    ).drop(BLOCK)


def autocorrelations(df: DataFrame, series: Series, max_lag: int = 168) -> DataFrame:
    """Compute the ``acf`` of each series' values (``d`` = 0) and first differences (``d`` = 1) at every ``lag``.

    Series must not contain nulls. Lagged products are summed within each block to avoid shuffling row pairs.
    """
    blocks = series.blocks(df)
    value_col = series.value
    value = series.value_column
    endpoints = {
        "_first": F.min_by(value, blocks.sort_key()),
        "_last": F.max_by(value, blocks.sort_key()),
    }
    labelled_df = blocks.reusable(
        blocks.label(df.select(*map(quoted, (*series.identity, value_col))))
    )
    labelled_df = blocks.with_totals(
        labelled_df, {"_mean_0": F.avg(value), "_n": F.count("*"), **endpoints}
    )
    labelled_df = labelled_df.withColumn(
        "_mean_1", F.expr("try_divide(_last - _first, _n - 1)")
    ).drop("_n", *endpoints)

    def summarize_block(block: pa.Table) -> dict[str, np.ndarray]:
        n_unpadded = len(block) - (
            int(to_floats(block[IS_OVERLAP]).sum())
            if IS_OVERLAP in block.column_names
            else 0
        )
        parts = []
        for d in range(min(2, len(block))):
            sums = _lagged_product_sums(
                np.diff(to_floats(block[value_col]), d)
                - block[f"_mean_{d}"][0].as_py(),
                n_unpadded,
                max_lag,
            )
            parts.append(sums | {"d": np.full_like(sums["lag"], d)})
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    schema = "d int, lag int, n_pairs bigint, products double, low double, high double"
    keys = [quoted(key) for key in series.keys]
    sum_sq = F.max(F.expr("if(lag = 0 AND low < high, products, NULL)")).over(
        Window.partitionBy(*keys, "d")
    )
    return (
        aggregate_blocks(
            blocks.padded(labelled_df, before=max_lag + 1),
            blocks,
            schema,
            summarize_block,
        )
        .groupBy(*keys, "d", "lag")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("products").alias("products"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumn("acf", F.try_divide("products", sum_sq))
        .filter("lag > 0")
        .select(*keys, "d", "lag", "n_pairs", "acf")
    )


def _lagged_product_sums(
    x: np.ndarray, n_unpadded: int, max_lag: int
) -> dict[str, np.ndarray]:
    """Sum the lagged products of the last ``n_unpadded`` values per lag, and include those values' min and max."""
    unpadded = x[-n_unpadded:]
    lags = np.arange(min(max_lag + 1, len(x)))
    history = np.concatenate((np.zeros(lags[-1]), x))[-(len(unpadded) + lags[-1]) :]
    return {
        "lag": lags,
        "n_pairs": np.minimum(len(unpadded), len(x) - lags),
        "products": np.correlate(history, unpadded)[::-1],
        "low": np.full(len(lags), unpadded.min()),
        "high": np.full(len(lags), unpadded.max()),
    }
