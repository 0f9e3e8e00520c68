"""Vectorized views of Arrow batches, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``compute`` to a text column without nulls, a few megabytes of whole texts at a time."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in text_slices(texts)])

    return F.arrow_udf(run, result_type)(text)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that exceed ``SLICE_BYTES`` by one text at most."""
    return run_slices(raw_bytes(texts)[1][:-1] // SLICE_BYTES)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the bounds of its values among them."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and for each the position of its text."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings of an array of lists, and for each the position of its list."""
    parts = lists.flatten()
    is_kept = pc.binary_length(parts).to_numpy() > 0
    return (
        parts.filter(is_kept),
        lengths_to_parent_indices(pc.list_value_length(lists).to_numpy())[is_kept],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """The runs of equal values."""
    firsts = np.flatnonzero(is_run_start(values)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(values)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
