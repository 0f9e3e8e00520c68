"""Bag-of-subwords features using the hashing trick on lowercased words and their character n-grams."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    split_words,
    text_slices,
)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 20

_WORDS_PER_BATCH = 16_384
# Fibonacci hashing constant (2**64 / golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubwordBags:
    """Subword bags stored as text-to-word and word-to-bucket mappings, so each distinct word is hashed once."""

    def __init__(self, texts: pa.Array) -> None:
        words, word_counts = [], [np.zeros(0, np.int64)]
        for row_slice in text_slices(texts):
            batch_words, text_indices = split_words(pc.utf8_lower(texts[row_slice]))
            words.append(pc.ascii_trim(batch_words, string.punctuation))
            word_counts.append(
                np.bincount(text_indices, minlength=row_slice.stop - row_slice.start)
            )
        encoded = (
            pa.chunked_array(words, texts.type).combine_chunks().dictionary_encode()
        )
        self.n_words = np.concatenate(word_counts)
        self.words = encoded.indices.to_numpy().astype(np.intp)
        self.n_distinct = len(encoded.dictionary)
        self.steps = [
            slice(start, start + _WORDS_PER_BATCH)
            for start in range(0, self.n_distinct, _WORDS_PER_BATCH)
        ]
        self.subwords = [
            _hash_subwords(encoded.dictionary[word_slice]) for word_slice in self.steps
        ]
        self.sizes = np.maximum(
            self._text_sums([sizes for _, sizes in self.subwords]), 1
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's subwords."""
        word_sums = [
            np.add.reduceat(bucket_values.take(buckets), lengths_to_offsets(sizes)[:-1])
            for buckets, sizes in self.subwords
        ]
        return self._text_sums(word_sums) / self.sizes

    def gradient(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of ``text_weights @ means(x)`` with respect to ``x``."""
        word_grads = np.bincount(
            self.words,
            np.repeat(text_weights / self.sizes, self.n_words),
            self.n_distinct,
        )
        bucket_grads = np.zeros(1 << BUCKET_BITS, np.float32)
        for word_slice, (buckets, sizes) in zip(self.steps, self.subwords):
            np.add.at(
                bucket_grads,
                buckets,
                np.repeat(word_grads[word_slice].astype(np.float32), sizes),
            )
        return bucket_grads

    def _text_sums(self, word_values: list[np.ndarray]) -> np.ndarray:
        sums = np.zeros(len(self.n_words))
        has_words = self.n_words > 0
        if word_values:
            starts = lengths_to_offsets(self.n_words)[:-1][has_words]
            sums[has_words] = np.add.reduceat(
                np.concatenate(word_values, dtype=np.float64)[self.words], starts
            )
        return sums


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``<word>`` and its character n-grams. Return the buckets in word order and the count per word."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        raw_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = pc.utf8_length(delimited).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(0, lengths)

    # Row n holds the hash of the n-gram starting at each character. Row 0 holds whole-word hashes at word starts.
    hashes = np.zeros((NGRAM_LENGTHS.stop, len(code_points)), np.uint64)
    for n in range(1, NGRAM_LENGTHS.stop):
        hashes[n] = _mix_hash(hashes[n - 1] + np.roll(code_points, 1 - n))
    hashes[0, starts] = np.add.reduceat(
        _mix_hash(hashes[1] + positions.astype(np.uint64)), starts
    )
    is_valid = (
        np.arange(NGRAM_LENGTHS.stop)[:, None]
        <= np.repeat(lengths, lengths) - positions
    )
    is_valid[: NGRAM_LENGTHS.start] = False
    is_valid[0, starts] = True
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return buckets.T[is_valid.T], np.add.reduceat(is_valid.sum(axis=0), starts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
