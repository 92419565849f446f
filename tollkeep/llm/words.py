"""Vectorized word tokenization and hashing that ignores case and punctuation.

A word is a run of letters, marks and digits. Chinese characters and kana are written without spaces, so each
character is treated as a separate word.
"""

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tollkeep.llm.tasks import SLICE_BYTES, lengths_to_offsets, iter_text_chunks

_UNSPACED_SCRIPTS = range(0x3040, 0xA000)
_LAST_LETTER_PLANE = 3
_HASH_BASE = 0x9E3779B97F4A7C15


class RaggedArray(NamedTuple):
    """Flattened values for a batch of texts. The values of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range((_LAST_LETTER_PLANE + 1) << 16):
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LMN":
            table[code_point] = ord(character.casefold()[0])
    return table


def casefold_code_points(texts: pa.Array) -> RaggedArray:
    """Return case-folded code points, with 0 for non-word characters and a 0 terminator after each text."""
    strings = [text.replace("ß", "ss") + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return RaggedArray(
        _build_case_fold_table().take(code_points),
        lengths_to_offsets([len(text) for text in strings]),
    )


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of every word in ``texts``, which must not contain nulls."""
    return _concat_ragged_arrays(map(_hash_words_chunk, iter_text_chunks(texts)))


def hash_words_and_stems(texts: pa.Array, stem_lengths: Sequence[int]) -> RaggedArray:
    """Hash every word, plus its prefix (stem) for each of ``stem_lengths`` up to the word's length.

    Inflected forms of a word share stems. Use :func:`is_stem` to distinguish stem hashes from word hashes.
    """
    return _concat_ragged_arrays(
        _hash_words_and_stems_chunk(chunk, stem_lengths)
        for chunk in iter_text_chunks(texts)
    )


def is_stem(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the stem hashes in the output of :func:`hash_words_and_stems`."""
    return hashes & 1 == 1


def _concat_ragged_arrays(arrays: Iterable[RaggedArray]) -> RaggedArray:
    values, bounds = zip(*arrays)
    return RaggedArray(
        np.concatenate(values),
        lengths_to_offsets(np.concatenate([np.diff(offsets) for offsets in bounds])),
    )


def _hash_words_chunk(texts: pa.Array) -> RaggedArray:
    code_points, bounds = casefold_code_points(texts)
    word_starts = _find_word_starts(code_points)
    terms, scales = _compute_polynomial_hash_terms(code_points, word_starts)
    return RaggedArray(
        mix64(np.add.reduceat(terms, word_starts) * scales),
        np.searchsorted(word_starts, bounds),
    )


def _hash_words_and_stems_chunk(
    texts: pa.Array, stem_lengths: Sequence[int]
) -> RaggedArray:
    code_points, bounds = casefold_code_points(texts)
    word_starts = _find_word_starts(code_points)
    terms, scales = _compute_polynomial_hash_terms(code_points, word_starts)
    word_lengths = np.add.reduceat(code_points != 0, word_starts, dtype=np.int64)
    cutoffs = np.array([0, *stem_lengths])
    word_idx, cutoff_idx = np.nonzero(word_lengths[:, None] >= cutoffs)
    starts = word_starts[word_idx]
    stem_mask = cutoff_idx > 0
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    sums = (
        prefix_sums[
            starts + np.where(stem_mask, cutoffs[cutoff_idx], word_lengths[word_idx])
        ]
        - prefix_sums[starts]
    )
    return RaggedArray(
        mix64(sums * scales[word_idx]) << 1 | stem_mask, np.searchsorted(starts, bounds)
    )


def _find_word_starts(code_points: np.ndarray) -> np.ndarray:
    is_word_char = code_points != 0
    is_unspaced = (code_points >= _UNSPACED_SCRIPTS.start) & (
        code_points < _UNSPACED_SCRIPTS.stop
    )
    return np.flatnonzero(
        is_word_char & (is_unspaced | np.roll(is_unspaced | ~is_word_char, 1))
    )


def _compute_polynomial_hash_terms(
    code_points: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hash terms for all code points, and per-word factors that make hashes position-independent."""
    count = max(len(code_points), 2 * SLICE_BYTES)
    return (
        code_points * _powers(_HASH_BASE, count)[: len(code_points)],
        _powers(pow(_HASH_BASE, -1, 1 << 64), count)[word_starts],
    )
