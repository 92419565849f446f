"""Link all 64-bit fingerprints within a Hamming distance, using the pigeonring principle (Qin and Xiao, VLDB 2018).

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a segment from
which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. With ``m = d + 1`` such a chain
starts with an equal segment, differs in at most one bit after two segments, and in at most two after three.

The first three segments of the chain form the shuffle keys, so most pairs are never compared. Candidate pairs are
filtered on the remaining segments, and the full Hamming distance is computed only for those that pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.llm.frames import salted_lookup_join
from tollkeep.llm.tasks import Batches, map_batches
from tollkeep.runtime import materialize

_KEYED_LINKS = 3


@dataclass(frozen=True)
class Ring:
    """The segment masks and chain distance thresholds for a given ``max_distance``."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < 32:
            raise ValueError("max_distance must be from 0 to 31")

    @cached_property
    def _halves(self) -> list[int]:
        num_halves = 2 * (self.max_distance + 1)
        return [
            (1 << 64 * (half + 1) // num_halves) - (1 << 64 * half // num_halves)
            for half in range(num_halves)
        ]

    @cached_property
    def segments(self) -> np.ndarray:
        """The bit mask of each segment."""
        return np.array(self._halves, np.uint64).reshape(-1, 2).sum(axis=1)

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield ``(start, mask)`` blocking keys. A pair with a viable chain from ``start`` matches on one of its masks.

        Each mask covers the chain's first segments, excluding one combination of half segments allowed to differ.
        """
        chain_length = min(_KEYED_LINKS, len(self.segments))
        for start in range(len(self.segments)):
            chain = [
                self._halves[(2 * start + offset) % len(self._halves)]
                for offset in range(2 * chain_length)
            ]
            for excluded in combinations(range(2 * chain_length), chain_length - 1):
                if all(half // 2 >= errors for errors, half in enumerate(excluded, 1)):
                    yield start, sum(
                        mask for half, mask in enumerate(chain) if half not in excluded
                    )

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of pairs whose chains from ``starts`` meet the threshold at every length below the full ring."""
        num_segments = len(self.segments)
        candidates = np.arange(len(diff_bits))
        distances = np.zeros(len(diff_bits), np.uint8)
        for length in range(1, num_segments):
            distances += np.bitwise_count(
                diff_bits[candidates]
                & self.segments[(starts[candidates] + length - 1) % num_segments]
            )
            within_threshold = distances <= length * self.max_distance // num_segments
            candidates = candidates[within_threshold]
            distances = distances[within_threshold]
        return candidates


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Find edges that span the connected components of fingerprints within ``max_distance`` of each other.

    Expects a materialized ``fingerprint`` column of distinct longs, and returns ``fingerprint`` and ``linked``. Each
    task emits a spanning forest of its matches instead of the matching pairs. Buckets larger than ``tile_rows`` are
    split into tiles, which are compared two at a time.
    """
    ring = Ring(max_distance)
    blocking_keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.expr(f"xxhash64({key_idx}, fingerprint & {mask}L)").alias("bucket"),
        )
        for key_idx, (start, unsigned_mask) in enumerate(ring.keys())
        for mask in [np.uint64(unsigned_mask).view(np.int64)]
    ]
    keyed_df = fingerprints_df.select("fingerprint", F.inline(F.array(*blocking_keys)))
    collisions_df = keyed_df.groupBy("bucket").count().filter("count > 1")
    buckets_df = materialize(
        collisions_df.selectExpr("bucket", f"int(ceil(count / {tile_rows})) AS tiles")
    )
    cells_df = (
        salted_lookup_join(keyed_df, buckets_df, ["bucket"], ["fingerprint"])
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "xxhash64(bucket, least(tile, partner), greatest(tile, partner)) AS cell",
            "fingerprint",
            "start",
            "int(sign(tile - partner)) AS side",
        )
    )

    def find_edges(batches: Batches) -> Batches:
        return (
            _find_edges_within_cells(batch, ring) for batch in _rebatch_by_cell(batches)
        )

    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell"),
        find_edges,
        "fingerprint long, linked long",
    )


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Regroup batches sorted by ``cell`` so that no cell is split across batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            split_idx = int(
                np.searchsorted(pending["cell"].to_numpy(), batch["cell"][0].as_py())
            )
            yield pending.slice(0, split_idx)
            batch = pa.concat_batches([pending.slice(split_idx), batch])
        pending = batch
    if pending is not None:
        yield pending


def _find_edges_within_cells(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Find spanning edges by comparing each row with the later rows in its cell, vectorized across cells."""
    cells, fingerprints, starts, sides = (
        batch[name].to_numpy() for name in ("cell", "fingerprint", "start", "side")
    )
    unique_fingerprints, vertices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    max_offsets = (
        np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    )
    active_rows = np.arange(len(cells))
    for offset in range(1, max_offsets.max(initial=0) + 1):
        active_rows = active_rows[max_offsets[active_rows] >= offset]
        # Skip same-tile pairs in cross-tile cells; they are compared in their own tile's cell.
        left = active_rows[sides[active_rows] == -sides[active_rows + offset]]
        left = left[roots[vertices[left]] != roots[vertices[left + offset]]]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        candidates = ring.viable(diff_bits, starts[left])
        left = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        _union_pairs(roots, vertices[left], vertices[left + offset])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "fingerprint": unique_fingerprints[has_parent],
            "linked": unique_fingerprints[roots[has_parent]],
        }
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, using union-find with full path compression."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
