"""Tests that sequence packing is lossless and that plans pack a length histogram efficiently."""

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import queries
from gridloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from gridloom.llm.packing_patterns import (
    best_fit_decreasing,
    exact_patterns,
    fit_repeats,
    plan_patterns,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, token_ids
from tests.support.compare import assert_same_rows, table_rows

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 500, 10**10]), min_size=1, max_size=40
).map(lambda counts: np.array([0, *counts]))


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def test_query_chunks_and_packs_edge_case_corpus(spark, odd_corpus):
    expected = []
    for doc in table_rows(odd_corpus, "documents"):
        ids = np.array([*token_ids(doc["text"]), 2], "<u4")
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[max(stop - 1024, 0) : stop]
            position = {
                "piece": chunk_index,
                "start": stop - len(chunk),
                "length": len(chunk),
            }
            expected.append(
                {"doc_id": doc["doc_id"], **position, "ids_crc32": zlib.crc32(chunk)}
            )
    packed_df = queries.packed_pieces(spark, odd_corpus)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df.collect(), 1024) <= 1.03 * ceil(
        sum(row["length"] for row in expected) / 1024
    )


@pytest.mark.parametrize("resolution", [32, 7])
def test_documents_round_trip_through_packing(spark, resolution):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]
    chunks_df = chunk_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        32,
        end_id=7,
    )
    packed_df = pack_chunks(chunks_df, 32, resolution=resolution)
    chunks_by_doc = defaultdict(dict)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 32)
    for sequence in sequences:
        for offset, length, doc_id, chunk_index in sequence.segments:
            chunks_by_doc[doc_id][chunk_index] = np.frombuffer(sequence.ids, "<u4")[
                offset : offset + length
            ].tolist()
    reassembled = {
        doc_id: sum((chunks[n] for n in range(len(chunks))), [])
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reassembled == {n: [*token_ids(text), 7] for n, text in enumerate(texts)}


def test_handles_skewed_lengths_invalid_chunks_and_column_collisions(spark):
    lengths = [*[3] * 3000, *[1] * 1000, None, 0, 11]
    chunks_df = spark.createDataFrame(
        [(n, "old", "mine") for n in lengths],
        "length int, offset string, number string",
    )
    rows = pack_chunks(chunks_df, 10).collect()
    assert Counter((row.length, row.number) for row in rows) == Counter(
        (n, "mine") for n in lengths
    )
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    assert (
        count_gapless_sequences(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 1000
    )


@settings(deadline=None, derandomize=True)
@given(histograms)
def test_plan_allocates_one_slot_per_chunk(histogram):
    slot_counts = np.zeros_like(histogram)
    for pattern, count in plan_patterns(histogram).items():
        assert count > 0 and 0 < sum(pattern) < len(histogram)
        np.add.at(slot_counts, list(pattern), count)
    assert slot_counts.tolist() == histogram.tolist()


@settings(deadline=None, derandomize=True)
@given(histograms)
def test_repeats_satisfy_least_squares_optimality_conditions(histogram):
    patterns = exact_patterns(len(histogram) - 1, histogram > 0)
    matrix = (patterns[:, None, :] == np.arange(1, len(histogram))[:, None]).sum(axis=0)
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = (histogram[1:] - matrix @ repeats) @ matrix
    tolerance = 0.06 + 2e-9 * histogram.max()
    assert (
        (repeats >= 0).all()
        and (neg_gradient <= tolerance).all()
        and (neg_gradient[repeats > 0] >= -tolerance).all()
    )


def test_pattern_plan_beats_best_fit_when_greedy_is_suboptimal():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert plan_patterns(histogram) == {(4, 3, 3): 600}
    assert best_fit_decreasing(histogram) == {(4, 4): 300, (3, 3, 3): 400}
