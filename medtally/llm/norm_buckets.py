"""Top-k maximum inner product search within a single ``vector_search`` task.

Based on Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
Vectors are processed in buckets of similar norm, largest first. A query's current k-th best score, divided by its
norm and the bucket's maximum norm, is the minimum cosine a candidate needs. Above 1 the bucket is skipped.
Near 1, per-coordinate bounds are tight enough to prune most vectors. Otherwise vectors are pruned by norm only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BUCKET_VECTORS = 512
COORDINATE_PRUNING_COSINE = 0.8
FOCUS_COORDINATES = 4

# Bounds are computed in floating point and widened by this much, so that rounding never prunes a result.
EPSILON = 1e-6

_QUERY_BATCH_SIZE = 1024
_PAIR_COST_IN_CELLS = 16


class TopKInnerProducts:
    """Running top ``k`` ``scores`` and ``ids`` per query, ordered by descending score, then ascending id."""

    def __init__(
        self, queries: np.ndarray, k: int, query_ids: np.ndarray | None = None
    ) -> None:
        self._queries = queries
        self._lengths = _l2_norms(queries)
        self._own_ids = query_ids
        self._k = k
        self._no_score = (
            np.iinfo(np.int64).min if queries.dtype.kind == "i" else -np.inf
        )
        self.scores = np.full((len(queries), k), self._no_score, queries.dtype)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0

    @property
    def filled(self) -> np.ndarray:
        """Boolean mask of the top-k slots that hold a result."""
        return self.scores != self._no_score

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top-k results with a batch of vectors."""
        norms = _l2_norms(vectors)
        order = np.lexsort((ids, -norms))
        for start in range(0, len(order), BUCKET_VECTORS):
            bucket = order[start : start + BUCKET_VECTORS]
            min_cosines = self._least_cosines(norms[bucket[0]])
            if (min_cosines > 1).all():
                return
            for rows in _iter_query_batches(
                (min_cosines >= COORDINATE_PRUNING_COSINE) & (min_cosines <= 1)
            ):
                candidate_mask = self._by_coordinates(
                    rows, min_cosines[rows], vectors[bucket], norms[bucket]
                )
                self._verify(rows, ids[bucket], vectors[bucket], candidate_mask)
            for rows in _iter_query_batches(min_cosines < COORDINATE_PRUNING_COSINE):
                self._verify(
                    rows,
                    ids[bucket],
                    vectors[bucket],
                    self._by_length(rows, norms[bucket]),
                )

    def _least_cosines(self, max_norm: float) -> np.ndarray:
        """Return the local thresholds: the minimum cosine needed to reach each query's k-th score, given ``max_norm``."""
        kth_scores = self.scores[:, -1].astype(float)
        upper_bounds = self._lengths * max_norm
        return (
            np.divide(
                kth_scores,
                upper_bounds,
                out=np.where(kth_scores > 0, np.inf, -np.inf),
                where=upper_bounds > 0,
            )
            - EPSILON
        )

    def _by_length(self, rows: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors whose norm is large enough to reach each query's k-th score."""
        return (
            np.outer(self._lengths[rows] * (1 + EPSILON), norms)
            >= self.scores[rows, -1:]
        )

    def _by_coordinates(
        self,
        rows: np.ndarray,
        min_cosines: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the vectors whose direction is in the feasible range on each query's largest coordinates."""
        directions = np.ascontiguousarray(
            (vectors / np.where(norms > 0, norms, 1)[:, None]).T
        )
        query_directions = self._queries[rows] / self._lengths[rows, None]
        max_angles = np.arccos(min_cosines)
        candidate_mask = np.ones((len(rows), len(vectors)), bool)
        for axes in np.argsort(-np.abs(query_directions), axis=1)[
            :, :FOCUS_COORDINATES
        ].T:
            angles = np.arccos(query_directions[np.arange(len(rows)), axes].clip(-1, 1))
            low = np.cos(np.minimum(angles + max_angles, np.pi))
            high = np.cos(np.maximum(angles - max_angles, 0))
            candidate_mask &= (directions[axes] >= low[:, None] - EPSILON) & (
                directions[axes] <= high[:, None] + EPSILON
            )
        return candidate_mask

    def _verify(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> None:
        """Score the candidates, pairwise if they are sparse or else as one matrix product, and update the top k."""
        if self._own_ids is not None:
            candidate_mask &= self._own_ids[rows, None] != ids
        is_candidate = candidate_mask.any(axis=0)
        ids = ids[is_candidate]
        vectors = vectors[is_candidate]
        candidate_mask = candidate_mask[:, is_candidate]
        if candidate_mask.sum() * _PAIR_COST_IN_CELLS <= candidate_mask.size:
            row, column = np.nonzero(candidate_mask)
            scores = np.einsum("ij,ij->i", self._queries[rows[row]], vectors[column])
            self.products_computed += len(scores)
        else:
            products = np.where(
                candidate_mask,
                _inner_products(self._queries[rows], vectors),
                self._no_score,
            )
            kth_index = max(len(ids) - self._k, 0)
            row, column = np.nonzero(
                candidate_mask
                & (
                    products
                    >= np.partition(products, kth_index, axis=1)[:, kth_index, None]
                )
            )
            scores = products[row, column]
            self.products_computed += products.size
        self._admit(rows[row], ids[column], scores)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in the candidates that outrank their query's current k-th result."""
        kth_scores = self.scores[rows, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[rows, -1])
        )
        filled = self.filled
        rows = np.concatenate([np.nonzero(filled)[0], rows[is_better]])
        ids = np.concatenate([self.ids[filled], ids[is_better]])
        scores = np.concatenate([self.scores[filled], scores[is_better]])
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < self._k]
        rank = rank[rank < self._k]
        self.ids[rows[order], rank], self.scores[rows[order], rank] = (
            ids[order],
            scores[order],
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _iter_query_batches(query_mask: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(query_mask)
    return (
        rows[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(rows), _QUERY_BATCH_SIZE)
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integers use the much faster floating-point routine when it is exact."""
    if (
        queries.dtype.kind == "i"
        and _l2_norms(queries).max() * _l2_norms(vectors).max() < 2**52
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T
