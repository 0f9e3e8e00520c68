"""As-of joins and point-in-time training samples that prevent data leakage from later fetches."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.operators.arrays import Record, aggregate_blocks, to_floats, to_micros
from gridloom.operators.blocks import IS_OVERLAP, Blocks
from gridloom.operators.cuts import BLOCK
from gridloom.operators.joins import join_lookup
from gridloom.operators.sequences import SEQUENCE_LENGTH
from gridloom.operators.versions import latest_per_key

# Statistics are stored per chunk of this many periods, so a fetch only recomputes the chunks it updates.
_STRETCH = 128


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    event_id: str,
    state_id: str,
) -> DataFrame:
    """Add the ``state_id`` of the latest state with matching keys at or before each event's ``time``, or null.

    States with the same timestamp are ordered by id. Both tables are unioned and sorted, and the id is
    forward-filled, so each event matches at most one state and a skewed key is split like any long series.
    """
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        states.select(*map(quoted, (*keys, time, state_id))), allowMissingColumns=True
    )
    blocks = Blocks.plan(combined, keys, [time, state_id, event_id])
    return (
        blocks.carry(combined, {state_id: F.col(quoted(state_id))})
        .filter("_is_event")
        .drop("_is_event")
    )


def point_in_time_samples(
    readings: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    width: int = 168,
) -> DataFrame:
    """Build one sample per series and ``fetched_at`` (``as_of``) once ``length`` periods have finite values.

    ``x`` holds the latest ``length`` values as of that fetch, ending at ``end_period``. The mean of the
    latest ``width`` values and the z-score of the last value against the full history are also point-in-time.
    ``n_revised`` counts the entries of ``x`` that differ from their final value, and ``y`` is the final value
    of the next period. Duplicates within a fetch resolve to the row with the greatest ``tiebreakers``.

    Each task replays the fetches of a series in order. A long history is split into blocks of whole fetches.
    Each block gets two overlap rows per period: the version known at its start and the final version.
    """
    rows = readings.select(
        *map(quoted, (*keys, *tiebreakers)), "period", "fetched_at", "value"
    )
    blocks = Blocks.plan(rows, keys, ["fetched_at", "period"])
    reports = latest_per_key(
        rows, [*keys, "fetched_at", "period"], tiebreakers
    ).withColumn(IS_OVERLAP, F.lit(False))
    # Null out the period while assigning blocks so that all rows of a fetch land in the same block.
    reports = blocks.label(
        reports.withColumns(
            {"_period": F.col("period"), "period": F.nullif("period", "period")}
        )
    )
    reports = blocks.reusable(
        reports.drop("period", *tiebreakers).withColumnRenamed("_period", "period")
    )
    if blocks.is_split:
        reports = reports.unionByName(
            _replicate_versions_to_blocks(blocks.split_rows(reports), keys)
        )

    output_schema = (
        "as_of timestamp_ntz, end_period timestamp_ntz, x array<double>, n_revised int, "
        "mean double, value_zscore double, y double"
    )
    samples = aggregate_blocks(
        reports, blocks, output_schema, partial(_replay_reports, length, width)
    )
    return samples.drop(BLOCK).withColumnRenamed("mean", f"value_rolling_mean_{width}")


def _replicate_versions_to_blocks(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy to each block the version of every period that is current at its start, plus the final version."""
    key_cols = [quoted(key) for key in keys]
    latest = latest_per_key(reports, [*keys, BLOCK, "period"], ["fetched_at"])
    latest = latest.withColumn(
        "_next",
        F.lead(BLOCK).over(Window.partitionBy(*key_cols, "period").orderBy(BLOCK)),
    )
    target_blocks = F.expr(
        f"explode(if(_next IS NULL, sequence(0, _last), sequence({BLOCK} + 1, _next)))"
    )
    return (
        join_lookup(
            latest, reports.groupBy(*key_cols).agg(F.max(BLOCK).alias("_last")), keys
        )
        .withColumns({BLOCK: target_blocks, IS_OVERLAP: F.lit(True)})
        .drop("_next", "_last")
    )


def _replay_reports(length: int, width: int, reports: pa.Table) -> list[Record]:
    fetched_at = to_micros(reports["fetched_at"])
    values = to_floats(reports["value"])
    periods, period_idx = np.unique(to_micros(reports["period"]), return_inverse=True)
    last_report_idx = np.zeros(len(periods), np.intp)
    np.maximum.at(last_report_idx, period_idx, np.arange(len(period_idx)))
    final_values = values[last_report_idx]
    is_overlap = reports[IS_OVERLAP].to_numpy()

    known = _KnownValues(len(periods))
    latest_idx = period_idx[:0]
    samples = []
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(fetched_at)) + 1, len(fetched_at)]
    ):
        known.update(period_idx[start:end], values[start:end])
        latest_idx = np.union1d(latest_idx, period_idx[start:end])[
            -max(length, width) :
        ]
        if len(latest_idx) >= length and not is_overlap[start:end].all():
            x = known.values[latest_idx[-length:]]
            end_period_idx = latest_idx[-1]
            samples.append(
                {
                    "as_of": int(fetched_at[start]),
                    "end_period": int(periods[end_period_idx]),
                    "x": x,
                    "n_revised": int((x != final_values[latest_idx[-length:]]).sum()),
                    "mean": (
                        known.values[latest_idx[-width:]].mean()
                        if len(latest_idx) >= width
                        else None
                    ),
                    "value_zscore": known.zscore(x[-1]),
                    "y": (
                        final_values[end_period_idx + 1]
                        if end_period_idx + 1 < len(final_values)
                        else None
                    ),
                }
            )
    return samples


class _KnownValues:
    """Track the latest known value of each period, or NaN if it has none yet.

    Statistics are recomputed rather than updated by subtraction, so a revised outlier leaves no rounding error.
    """

    def __init__(self, n_periods: int) -> None:
        n_chunks = -(-n_periods // _STRETCH)
        self.values = np.full(n_chunks * _STRETCH, np.nan)
        self.summaries = np.zeros((5, n_chunks))

    def update(self, indices: np.ndarray, values: np.ndarray) -> None:
        self.values[indices] = values
        for chunk_idx in np.unique(indices // _STRETCH):
            chunk = self.values[chunk_idx * _STRETCH : (chunk_idx + 1) * _STRETCH]
            chunk = chunk[~np.isnan(chunk)]
            self.summaries[:, chunk_idx] = (
                len(chunk),
                chunk.mean(),
                chunk.var(),
                chunk.min(),
                chunk.max(),
            )

    def zscore(self, value: float) -> float | None:
        counts, means, variances, minima, maxima = self.summaries[
            :, self.summaries[0] > 0
        ]
        if minima.min() == maxima.max():
            return None
        mean = counts @ means / counts.sum()
        return (value - mean) / np.sqrt(
            counts @ (variances + (means - mean) ** 2) / (counts.sum() - 1)
        )
