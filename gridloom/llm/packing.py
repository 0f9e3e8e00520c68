"""Pack tokenized documents into as few fixed-length sequences as possible.

Token ids are stored in binary columns as little-endian uint32 values, the layout that data loaders memory-map.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_slices,
)
from gridloom.llm.columns import nest_row, quoted_col, sanitized_text_col, unnest_row
from gridloom.llm.packing_patterns import Pattern, plan_patterns
from gridloom.llm.tokenizing import TokenizerFile
from gridloom.operators.joins import broadcast_if_small
from gridloom.operators.prefix_sums import add_prefix_sums
from gridloom.session import task_count
from gridloom.workspace import stored

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
# One row per pattern and chunk size. Each sequence using the pattern has ``width`` slots of that size.
_SLOT_SCHEMA = (
    "slot_size long, first_rank long, end_rank long, width long, first_sequence long"
)


def chunk_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the token ids into chunks.

    Returns one row per chunk with ``id_col``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, and only the first chunk may be shorter than that.
    A null or empty text yields just ``end_id``. Duplicate rows and null ids get no special handling,
    other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitized_text_col(text_col).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    chunks = texts.mapInArrow(
        partial(_cut, TokenizerFile(tokenizer_path), capacity, end_id), schema
    )
    return chunks.withColumnRenamed("id", id_col)


def pack_chunks(
    chunks: DataFrame, capacity: int, length_col: str = "length", resolution: int = 1024
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and hold at most ``capacity`` tokens.

    Only the length histogram is collected to the driver. The resulting plan assigns chunks to sequences
    by length and rank, with equal-length chunks ranked in read order. Planning time is cubic in the
    number of lengths, so a capacity above ``resolution`` is planned in multi-token units, with lengths
    rounded up.

    Chunks whose length is null, below 1 or above ``capacity`` get nulls. Duplicate rows each get their
    own slot. Other columns are preserved, except that those named like an output column are overwritten.
    """
    tokens_per_unit = ceil(capacity / resolution)
    size = F.least(
        F.ceil(F.col("length") / tokens_per_unit), F.lit(capacity // tokens_per_unit)
    ).alias("size")
    rows = stored(
        nest_row(
            chunks,
            length=quoted_col(length_col).cast("long"),
            number=F.monotonically_increasing_id(),
        )
    )
    sizes = rows.filter(F.col("length").between(1, capacity)).select(
        "number", "length", size
    )
    histogram = np.zeros(capacity // tokens_per_unit + 1, np.int64)
    for units, count in sizes.groupBy("size").count().collect():
        histogram[units] = count
    slots = list(_iter_slots(plan_patterns(histogram)))

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "number"
    )
    assignments = (
        add_prefix_sums(sizes, ["size"], ["number"], {"rank": F.lit(1)})
        .join(
            broadcast_if_small(
                chunks.sparkSession.createDataFrame(slots, _SLOT_SCHEMA), len(slots)
            ),
            F.expr("size = slot_size AND rank >= first_rank AND rank < end_rank"),
        )
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV width")
        )
        .select(
            "number",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    # A hash join shuffles the chunks once without sorting them, and each task holds a bounded number of assignments.
    n_partitions = task_count(chunks.sparkSession, int(histogram.sum()))
    packed = rows.join(
        assignments.repartition(n_partitions, "number").hint("shuffle_hash"),
        "number",
        "left",
    )
    return unnest_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate packed chunks into one row per sequence with ``sequence_id``, ``ids`` and ordered ``segments``."""
    chunk_tokens = F.sort_array(F.collect_list(F.struct("offset", "ids"))).ids
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", quoted_col(id_col), "piece"))
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                chunk_tokens, F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            segments.alias("segments"),
        )
    )


def _cut(
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.load()
    end_token = np.array([end_id], np.uint32)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        encoded = [encode(text) for text in docs["text"].to_pylist()]
        ids = np.concatenate(
            [part for text_ids in encoded for part in (text_ids, end_token)],
            dtype="<u4",
        )
        doc_lengths = np.array([len(text_ids) + 1 for text_ids in encoded])
        n_chunks = -(-doc_lengths // capacity)
        doc_index = lengths_to_parent_indices(n_chunks)
        chunk_index = concat_ranges(0, n_chunks)
        stop = (
            doc_lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(
                (ids.itemsize * lengths_to_offsets(stop - start)).astype(np.int32)
            ),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "id": docs["id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
            }
        )


def _iter_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, count in plan.items():
        for size, width in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * width, width, first_sequence
            next_rank[size] += count * width
        first_sequence += count
