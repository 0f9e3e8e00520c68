"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints within the radius share a variant that lies within half the radius of both. Each
fingerprint emits all such variants (2,081 at radius 4), and collisions identify candidate pairs.

The shuffle key is a variant's fold: the XOR of its fixed-width bit chunks. XOR folding is linear,
so all variants of a fingerprint with the same fold are shuffled as one row and expanded afterwards.
A 12-bit fold reduces the 2,081 variants to 79 rows; at 64 bits every variant is its own row.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import ceil
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_slices,
    is_run_start,
)
from gridloom.llm.components import EDGE_SCHEMA, to_star_edges
from gridloom.operators.arrays import rebatch_by_block
from gridloom.session import task_count

FINGERPRINT_BITS = 64
FOLD_WIDTHS = (12, 16, 22, 32, 48)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, variants_per_fold: int = 1 << 21
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges with the same components as all pairs within Hamming distance ``radius``.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. A task expands whole folds,
    so the fold width is chosen to keep each within ``variants_per_fold`` variants, however
    densely the fingerprints cluster.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    bit_flips = [
        bits
        for n in range(ceil(radius / 2) + 1)
        for bits in combinations(range(FINGERPRINT_BITS), n)
    ]
    width = _choose_fold_width(
        fingerprints, count, max(variants_per_fold // len(bit_flips), 1)
    )
    masks = defaultdict(list)
    for bits in bit_flips:
        masks[reduce(xor, (1 << bit % width for bit in bits), 0)].append(
            sum(1 << bit for bit in bits)
        )

    fold_deltas = F.expr(
        f"array({', '.join(f'{delta}L' for delta in np.array(list(masks), np.uint64).view(np.int64))})"
    )
    return (
        fingerprints.select(
            "fingerprint",
            _fold(width).alias("own"),
            F.posexplode(fold_deltas).alias("bundle", "shift"),
        )
        .select(
            "fingerprint",
            "bundle",
            F.col("own").bitwiseXOR(F.col("shift")).alias("fold"),
        )
        .repartition(task_count(spark, count * len(masks)), "fold")
        .sortWithinPartitions("fold")
        .mapInArrow(
            partial(
                _find_partition_edges,
                [np.array(group, np.uint64) for group in masks.values()],
                radius,
            ),
            EDGE_SCHEMA,
        )
    )


def _fold(width: int) -> Column:
    if width == FINGERPRINT_BITS:
        return F.col("fingerprint")
    chunks = (
        F.shiftrightunsigned("fingerprint", start)
        for start in range(0, FINGERPRINT_BITS, width)
    )
    return reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks).bitwiseAND(
        (1 << width) - 1
    )


def _choose_fold_width(fingerprints: DataFrame, count: int, limit: int) -> int:
    """Return the smallest width at which no more than ``limit`` fingerprints share a fold.

    Each mask maps exactly one source fold to a given target fold, so this also bounds the variants per fold.
    """
    for width in (width for width in FOLD_WIDTHS if count <= limit << width):
        if (
            count <= limit
            or fingerprints.groupBy(_fold(width)).count().agg(F.max("count")).first()[0]
            <= limit
        ):
            return width
    return FINGERPRINT_BITS


def _find_partition_edges(
    mask_groups: list[np.ndarray], radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    masks = np.concatenate(mask_groups)
    group_sizes = np.array([len(group) for group in mask_groups])
    for batch in rebatch_by_block(batches, ["fold"]):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        group_ids = batch["bundle"].to_numpy()
        pairs = [np.zeros((2, 0), np.uint64)]
        for fold_slice in run_slices(batch["fold"].to_numpy()):
            counts = group_sizes[group_ids[fold_slice]]
            sources = np.repeat(fingerprints[fold_slice], counts)
            variants = (
                sources
                ^ masks[
                    concat_ranges(
                        lengths_to_offsets(group_sizes)[group_ids[fold_slice]], counts
                    )
                ]
            )
            if not is_run_start(np.sort(variants)).all():
                pairs.append(_find_colliding_pairs(sources, variants, radius))
        yield to_star_edges(*np.concatenate(pairs, axis=1).view(np.int64))


def _find_colliding_pairs(
    sources: np.ndarray, variants: np.ndarray, radius: int
) -> np.ndarray:
    """Return distinct, verified pairs of fingerprints that share a variant, avoiding an all-pairs comparison.

    A variant's pivot is its smallest fingerprint within ``radius // 2`` bits, and only pairs with the
    pivot are formed. A pair is emitted only at its canonical midpoint: the smaller fingerprint with the
    lower half of the differing bits flipped. If a third fingerprint is the pivot there, it is smaller
    and within the radius of both, so by induction the two are connected through it.
    """
    order = np.lexsort(
        (sources, np.bitwise_count(sources ^ variants) > radius // 2, variants)
    )
    sources = sources[order]
    variants = variants[order]
    starts = np.flatnonzero(is_run_start(variants))
    pivots = sources[starts][
        lengths_to_parent_indices(np.diff(starts, append=len(variants)))
    ]

    pivot_diff = pivots ^ variants
    source_diff = sources ^ variants
    distance = np.bitwise_count(pivots ^ sources)
    is_midpoint = (np.bitwise_count(pivot_diff) == distance // 2) & (
        pivot_diff < (source_diff & -source_diff)
    )
    is_edge = (pivots < sources) & (distance <= radius) & is_midpoint
    return np.stack([sources[is_edge], pivots[is_edge]])
