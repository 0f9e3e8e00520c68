"""An LSH forest over one shard of vectors, for maximum inner product search.

Each tree sorts the vectors by a random-hyperplane hash, so vectors that share a prefix are adjacent.
A query descends every tree to its longest matching prefix, then ascends all trees synchronously to
collect more candidates (Bawa et al. 2005). The search stops once a vector as close as the current k-th
best would have been found with the target probability (Aumüller et al. 2019). The recall guarantee
therefore holds on any data, and the fraction of the shard scored depends on how well separated the neighbours are.

Candidates are prefiltered in single precision. Any within rounding error of the top k are then
rescored on the original vectors, so prefiltering does not affect the results.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat
from math import acos, pi

import numpy as np

from gridloom.llm.batches import concat_ranges

HASH_BITS = 32

# Prefixes up to this length are located with a lookup table instead of binary search.
_LOOKUP_TABLE_BITS = 13
# Vectors are hashed and scored in batches that fit in the CPU cache.
_ROWS_PER_BATCH = 512

# Ids and their inner products, in descending score order.
SearchResult = tuple[np.ndarray, np.ndarray]
EMPTY_RESULT: SearchResult = np.zeros(0, np.int64), np.zeros(0)


class HashForest:
    """An index of finite, non-zero ``vectors`` of the same dimension, keyed by unique ``ids``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        unit_vectors, norms = _normalize_vectors(vectors)
        self.longest = norms.max()
        # An extra dimension gives all vectors the same norm, reducing inner product search to angular search.
        relative_norms = (norms / self.longest)[:, None]
        augmented = np.hstack(
            [unit_vectors * relative_norms, np.sqrt(1 - relative_norms**2)]
        ).astype(np.float32)
        self.coarse = np.ascontiguousarray(augmented[:, :-1])
        # Upper bound on the rounding error of a cosine computed from ``coarse``.
        self.slack = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.planes = np.random.default_rng(seed).standard_normal(
            (augmented.shape[1], n_trees * HASH_BITS), np.float32
        )
        # A key is the tree index followed by the hash bits, so all trees form one sorted array.
        self.tree_bits = np.arange(n_trees, dtype=np.int64) << HASH_BITS
        keys = np.ascontiguousarray(self._keys(augmented).T)
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()
        self.starts = np.searchsorted(
            self.keys,
            np.arange((n_trees << _LOOKUP_TABLE_BITS) + 1)
            << HASH_BITS - _LOOKUP_TABLE_BITS,
        )

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        recall: float,
        prior_results: Iterable[SearchResult] | None = None,
    ) -> list[SearchResult]:
        """Return each query's top ``k`` matches, excluding its own id and merging in its ``prior_results``.

        Prior results set a lower bound on the scores searched for, so high scores end the search sooner.
        """
        results = []
        hashed = (
            query
            for batch in _split_into_batches(vectors)
            for query in self._hashed(batch)
        )
        for query_id, vector, (unit_query, norm, keys), prior in zip(
            ids, vectors, hashed, prior_results or repeat(EMPTY_RESULT)
        ):
            min_cosine = (
                max(-1, min(float(prior[1][-1] / norm / self.longest), 1))
                if len(prior[1]) == k
                else -1
            )
            results.append(
                self._best(
                    self._shortlist(query_id, unit_query, keys, min_cosine, k, recall),
                    vector,
                    prior,
                    k,
                )
            )
        return results

    def _hashed(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
        """Return each query's unit vector, norm and per-tree hash keys."""
        unit_vectors, norms = _normalize_vectors(queries)
        unit_float32 = unit_vectors.astype(np.float32)
        return zip(
            unit_float32, norms, self._keys(np.pad(unit_float32, ((0, 0), (0, 1))))
        )

    def _shortlist(
        self,
        query_id: int,
        unit_query: np.ndarray,
        keys: np.ndarray,
        min_cosine: float,
        k: int,
        recall: float,
    ) -> np.ndarray:
        """Return the indices of visited rows that may be in the top ``k`` with a cosine of at least ``min_cosine``."""
        low = np.searchsorted(self.keys, keys)
        high = low.copy()
        differing_bits = (self.keys.take([low - 1, low], mode="clip") ^ keys).min(
            axis=0
        )
        prefix_lengths = HASH_BITS - np.frexp(differing_bits)[1]

        is_seen, depth = self.ids == query_id, int(prefix_lengths.max())
        rows = np.zeros(0, np.intp)
        cosines = np.zeros(0, np.float32)
        while True:
            trees, suffix_mask = (
                np.flatnonzero(prefix_lengths >= depth)[: None if depth else 1],
                (1 << HASH_BITS - depth) - 1,
            )
            start, end = (
                self._position(bound, depth)
                for bound in (
                    keys[trees] & ~suffix_mask,
                    (keys[trees] | suffix_mask) + 1,
                )
            )
            positions = concat_ranges(
                np.append(start, high[trees]),
                np.append(low[trees] - start, end - high[trees]),
            )
            low[trees], high[trees] = start, end

            was_seen = is_seen.copy()
            is_seen[self.rows.take(positions).astype(np.intp)] = True
            new_rows = np.flatnonzero(is_seen ^ was_seen)
            rows = np.concatenate([rows, new_rows])
            cosines = np.concatenate(
                [
                    cosines,
                    *(
                        self.coarse.take(batch, axis=0) @ unit_query
                        for batch in _split_into_batches(new_rows)
                    ),
                ]
            )
            if len(rows) >= k:
                min_cosine = max(
                    min_cosine, float(np.partition(cosines, -k)[-k]) - self.slack
                )
            is_candidate = cosines >= min_cosine - self.slack
            rows = rows[is_candidate]
            cosines = cosines[is_candidate]
            stop_depth = self._sufficient_depth(min_cosine, recall)
            if depth <= stop_depth:
                return rows
            # Ascend only halfway, since better candidates may allow the search to stop earlier.
            depth = (depth + stop_depth) // 2

    def _best(
        self, rows: np.ndarray, vector: np.ndarray, prior: SearchResult, k: int
    ) -> SearchResult:
        rescored = self.ids.take(rows), np.einsum(
            "ij,j->i", self.vectors.take(rows, axis=0), vector
        )
        ids, scores = map(np.concatenate, zip(prior, rescored))
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def _position(self, prefixes: np.ndarray, depth: int) -> np.ndarray:
        """Return the start offset of each ``depth``-bit prefix in the sorted keys."""
        if depth <= _LOOKUP_TABLE_BITS:
            return self.starts[prefixes >> HASH_BITS - _LOOKUP_TABLE_BITS]
        return np.searchsorted(self.keys, prefixes)

    def _sufficient_depth(self, cosine: float, recall: float) -> int:
        """Return the longest prefix length that meets the recall target.

        At that length, a vector at ``cosine`` collides with the query in some tree with probability above ``recall``.
        """
        bit_match_prob = 1 - acos(min(max(cosine, -1), 1)) / pi
        per_tree_recall = 1 - (1 - recall) ** (1 / len(self.tree_bits))
        return sum(
            bit_match_prob**depth > per_tree_recall for depth in range(1, HASH_BITS + 1)
        )

    def _keys(self, augmented: np.ndarray) -> np.ndarray:
        hashes = np.concatenate(
            [
                np.packbits(batch @ self.planes > 0, axis=1)
                for batch in _split_into_batches(augmented)
            ]
        )
        return hashes.view(f">u{HASH_BITS // 8}") | self.tree_bits


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Scaling first avoids underflow and overflow when squaring components."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / norms, (scales * norms).ravel()
