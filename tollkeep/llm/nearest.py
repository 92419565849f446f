"""Incremental top-k nearest neighbour search for a batch of queries, using exact Euclidean distance."""

import numpy as np
import pyarrow as pa

CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"

_CANDIDATE_DTYPE = np.dtype(
    [
        ("query", np.int64),
        ("score", np.float64),
        ("vec_id", np.int64),
        ("leaf", np.int32),
    ]
)
_MAX_MATRIX_CELLS = 1 << 21


class TopKNeighbours:
    """Tracks the ``k`` nearest candidates per query, breaking ties by smallest id and excluding the query's own id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._best = np.full(
            (len(queries), k), np.array((-1, np.inf, 0, 0), _CANDIDATE_DTYPE)
        )

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaves: np.ndarray,
    ) -> None:
        """Update the neighbours of the queries at positions ``query_idx`` with new candidate vectors."""
        eligible_idx = _prune_duplicate_vectors(ids, vectors, self._k)
        ids = ids[eligible_idx]
        vectors = vectors[eligible_idx]
        leaves = leaves[eligible_idx]
        batch_size = max(1, _MAX_MATRIX_CELLS // len(ids))
        for start in range(0, len(query_idx), batch_size):
            batch = query_idx[start : start + batch_size]
            positions, row_idx = self._shortlist(batch, ids, vectors)
            candidates = np.empty(len(row_idx), _CANDIDATE_DTYPE)
            candidates["query"], candidates["vec_id"], candidates["leaf"] = (
                batch[positions],
                ids[row_idx],
                leaves[row_idx],
            )
            candidates["score"] = _compute_distances(
                self._queries, candidates["query"], vectors, row_idx
            )
            self._merge(batch, candidates)

    def to_batch(self) -> pa.RecordBatch:
        """Return the current neighbours as a record batch matching :data:`CANDIDATE_SCHEMA`."""
        neighbours = self._best[self._best["query"] >= 0]
        columns = {
            name: neighbours[name].copy() for name in ("vec_id", "score", "leaf")
        }
        return pa.record_batch(
            {"query_id": self._query_ids[neighbours["query"]], **columns}
        )

    def _shortlist(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune query-candidate pairs with a single matrix product, allowing for floating-point error."""
        queries = self._queries[query_idx]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
            axis=1
        )
        sq_distances = sq_norms - 2 * (queries @ vectors.T)
        tolerance = sq_norms * (8 * (vectors.shape[1] + 2) * np.finfo(float).eps)
        is_self_match = self._query_ids[query_idx, None] == ids
        sq_distances[is_self_match] = np.inf
        cutoffs = np.square(self._best["score"][query_idx, -1])
        if len(ids) >= self._k:
            cutoffs = np.minimum(
                cutoffs,
                np.partition(sq_distances + tolerance, self._k - 1, axis=1)[
                    :, self._k - 1
                ],
            )
        return np.nonzero(
            ~(sq_distances - tolerance > cutoffs[:, None]) & ~is_self_match
        )

    def _merge(self, query_idx: np.ndarray, candidates: np.ndarray) -> None:
        current = self._best[query_idx].ravel()
        merged = np.concatenate([current[current["query"] >= 0], candidates])
        merged = merged[
            np.lexsort((merged["vec_id"], merged["score"], merged["query"]))
        ]
        ranks = np.arange(len(merged)) - np.searchsorted(
            merged["query"], merged["query"]
        )
        is_top_k = ranks < self._k
        self._best[merged["query"][is_top_k], ranks[is_top_k]] = merged[is_top_k]


def _compute_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(row_idx))
    batch_size = max(1, _MAX_MATRIX_CELLS // vectors.shape[1])
    for start in range(0, len(row_idx), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(queries[query_idx[batch]] - vectors[row_idx[batch]]).sum(axis=1)
        )
    return distances


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k + 1`` smallest ids per distinct vector, as one may be the query's own id."""
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    dense_ranks = np.concatenate([[0], np.cumsum(np.diff(ids[order]) != 0)])
    return order[
        dense_ranks - dense_ranks[np.searchsorted(groups[order], groups[order])] <= k
    ]
