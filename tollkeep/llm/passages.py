"""Match a block of benchmark items against texts: find candidates by SimHash, then verify with weighted shingles."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tollkeep.llm.hamming import HammingIndex, window_fingerprints
from tollkeep.llm.words import RaggedArray, mix64

# Shorter thirds cause false positives, and their items are too short to stay similar after an edit in the middle.
_MIN_THIRD_WORDS = 8


class Item(NamedTuple):
    """A benchmark item as hashed words, with the weight of the shingle that starts at each position."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray


class Passage(NamedTuple):
    """A span of words similar to a benchmark item. ``text`` is the index of the text containing it."""

    text: int
    item_id: int | None
    similarity: float
    first_word: int
    n_words: int


class PassageFinder:
    """Matches sliding windows of a text against benchmark items.

    Window sizes are item lengths rounded down to one of four steps per power of two, so a few passes cover all
    items. Each item is indexed by a centred window of its rounded length, and by its prefix and suffix at the
    smallest size that can still meet the similarity threshold. Those three windows overlap, so its thirds are
    indexed too: a contiguous edit no longer than a third leaves one of them intact. An exact copy of any indexed
    window is always a candidate.
    """

    def __init__(
        self,
        items: Sequence[Item],
        shingle_words: int,
        min_similarity: float,
        radius: int,
    ):
        self._items = items
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        anchors = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx, item in enumerate(items):
            length = len(item.words)
            full_size = _round_window_size(length)
            partial_size = _round_window_size(max(1, int(length * min_similarity)))
            windows = {(full_size, (length - full_size) // 2)}
            if partial_size >= shingle_words:
                windows |= {(partial_size, 0), (partial_size, length - partial_size)}
            if (third_size := _round_window_size(length // 3)) >= _MIN_THIRD_WORDS:
                windows |= {
                    (third_size, 0),
                    (third_size, (length - third_size) // 2),
                    (third_size, length - third_size),
                }
            for size, offset in windows:
                anchors[size].append((item_idx, offset))
                fingerprints[size].append(
                    _fingerprints(item.words[offset : offset + size], [size])[size][0]
                )
        self._anchors = {size: np.array(values) for size, values in anchors.items()}
        self._indexes = {
            size: HammingIndex(np.array(values), radius)
            for size, values in fingerprints.items()
        }

    def find(self, texts: RaggedArray) -> Iterator[Passage]:
        """Yield the best-matching window in each candidate span, if it meets the similarity threshold."""
        for (text_idx, item_idx), starts in sorted(self._candidates(texts).items()):
            item = self._items[item_idx]
            words = texts.values[texts.bounds[text_idx] : texts.bounds[text_idx + 1]]
            for span_start, span_end in _expand_and_merge_windows(
                sorted(starts), len(item.words)
            ):
                similarity, offset = find_best_window(
                    words[span_start:span_end], item, self._shingle_words
                )
                if similarity >= self._min_similarity:
                    yield Passage(
                        text_idx,
                        item.item_id,
                        similarity,
                        span_start + offset,
                        min(len(item.words), len(words)),
                    )

    def _candidates(self, texts: RaggedArray) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) pair to the candidate start positions found by fingerprint matching."""
        candidates = defaultdict(set)
        for size, fingerprints in _fingerprints(texts.values, self._indexes).items():
            positions, anchor_indices = self._indexes[size].search(fingerprints)
            text_indices = np.searchsorted(texts.bounds, positions, side="right") - 1
            item_indices, offsets = self._anchors[size][anchor_indices].T
            matches = np.column_stack(
                [
                    text_indices,
                    item_indices,
                    positions - texts.bounds[text_indices] - offsets,
                ]
            )
            for text_idx, item_idx, start in matches[
                positions + size <= texts.bounds[text_indices + 1]
            ].tolist():
                candidates[text_idx, item_idx].add(start)
        return candidates


def find_best_window(
    words: np.ndarray, item: Item, shingle_words: int
) -> tuple[float, int]:
    """Slide an item-sized window over ``words`` and return the highest similarity and its earliest start offset.

    Uses the cosine similarity of weighted shingle counts. Shingles that do not occur in the item have a
    weight of 1.
    """
    width = min(shingle_words, len(item.words))
    item_shingles = _make_shingles(item.words, width)
    text_shingles = _make_shingles(words, width)
    squared_weights = dict(zip(item_shingles, np.square(item.weights).tolist()))
    item_counts = Counter(item_shingles)
    item_norm_sq = sum(
        squared_weights[shingle] * count * count
        for shingle, count in item_counts.items()
    )
    window_counts = Counter()
    dot_product = 0.0
    window_norm_sq = 0.0
    best = (0.0, 0)
    for end, new_shingle in enumerate(text_shingles, 1):
        start = max(end - len(item_shingles), 0)
        for shingle, delta in (
            [(new_shingle, 1), (text_shingles[start - 1], -1)]
            if start
            else [(new_shingle, 1)]
        ):
            squared_weight = squared_weights.get(shingle, 1.0)
            dot_product += squared_weight * delta * item_counts.get(shingle, 0)
            window_norm_sq += squared_weight * (2 * delta * window_counts[shingle] + 1)
            window_counts[shingle] += delta
        if end >= min(len(item_shingles), len(text_shingles)):
            similarity = round(
                dot_product / math.sqrt(window_norm_sq * item_norm_sq), 9
            )
            if similarity > best[0]:
                best = (similarity, start)
    return best


def _make_shingles(words: np.ndarray, width: int) -> list[tuple[int, ...]]:
    values = words.tolist()
    return list(zip(*(values[offset:] for offset in range(width))))


def _round_window_size(num_words: int) -> int:
    dropped_bits = max(num_words.bit_length() - 3, 0)
    return num_words >> dropped_bits << dropped_bits


def _fingerprints(words: np.ndarray, sizes: Sequence[int]) -> dict[int, np.ndarray]:
    """Fingerprint windows using word bigrams, which are less sensitive to edits than longer shingles."""
    bigrams = mix64(words[:-1] * np.uint64(3) + words[1:])
    bigram_fingerprints = window_fingerprints(
        bigrams, [size - 1 for size in sizes if size > 1]
    )
    return {
        size: bigram_fingerprints[size - 1] if size > 1 else words for size in sizes
    }


def _expand_and_merge_windows(starts: Sequence[int], length: int) -> list[list[int]]:
    """Expand the windows at sorted ``starts`` by half their length on each side, and merge overlapping spans."""
    spans = []
    for start in starts:
        span_start = max(start - length // 2, 0)
        span_end = start + length + length // 2
        if spans and span_start <= spans[-1][1]:
            spans[-1][1] = span_end
        else:
            spans.append([span_start, span_end])
    return spans
