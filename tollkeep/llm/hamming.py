"""SimHash of sliding windows, and multi-index search of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Iterable

import numpy as np

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 4096


def window_fingerprints(
    features: np.ndarray, window_sizes: Iterable[int]
) -> dict[int, np.ndarray]:
    """Compute the SimHash of every sliding window over the 64-bit ``features``, keyed by window size.

    A bit is set if it is set in over half of the window's features. All sizes share one pass of bit-count prefix sums.
    """
    fingerprints = {
        size: np.empty(max(len(features) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    max_size = max((size for size in fingerprints if size <= len(features)), default=1)
    counter_dtype = np.min_scalar_type(max_size)
    step = max(_WINDOW_BATCH_SIZE, max_size)
    for start in range(0, len(features), step):
        bits = np.unpackbits(
            features[start : start + step + max_size - 1].view(np.uint8)
        ).astype(counter_dtype, copy=False)
        # Add several counters at once as one machine word. Carries cancel out when two prefix sums are subtracted.
        packed_counters = bits.reshape(-1, 64).view(np.uint64)
        prefix_sums = np.zeros(
            (len(packed_counters) + 1, packed_counters.shape[1]), np.uint64
        )
        np.cumsum(packed_counters, axis=0, out=prefix_sums[1:])
        for size, result in fingerprints.items():
            if (count := min(step, len(result) - start)) > 0:
                bit_counts = (
                    prefix_sums[size : size + count] - prefix_sums[:count]
                ).view(counter_dtype)
                result[start : start + count] = np.packbits(
                    bit_counts > size // 2
                ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """An index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks, each with a distance threshold. The sum of ``threshold + 1`` over the
    blocks exceeds the radius, so any match must be within the threshold in at least one block. Each block's table
    indexes a fingerprint under all values within its threshold, so a query takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        self._fingerprints = fingerprints
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(min(_NUM_BLOCKS, radius + 1)):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block) // _NUM_BLOCKS
            ]
            keys = (_extract_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            ends = np.cumsum(np.bincount(keys, minlength=_BLOCK_VALUES), dtype=np.int32)
            starts = np.concatenate([[0], ends[:-1]], dtype=np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((ends > starts, starts, ends, postings))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all distinct pairs within the radius."""
        pairs = [np.empty(0, np.int64)]
        for block, (non_empty, starts, ends, postings) in enumerate(self._tables):
            keys = _extract_block(queries, block).astype(np.intp)
            query_indices = np.flatnonzero(non_empty.take(keys))
            keys = keys.take(query_indices)
            offsets = starts.take(keys)
            end_offsets = ends.take(keys)
            while len(query_indices):
                candidates = postings.take(offsets)
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self._fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.append(
                    query_indices[matches] * len(self._fingerprints)
                    + candidates[matches]
                )
                offsets += 1
                active = np.flatnonzero(offsets < end_offsets)
                query_indices = query_indices.take(active)
                offsets = offsets.take(active)
                end_offsets = end_offsets.take(active)
        return np.divmod(
            np.unique(np.concatenate(pairs)), max(len(self._fingerprints), 1)
        )


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_NUM_BLOCKS]
