"""Tokenize documents and split the token ids into pieces of bounded length."""

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tollkeep.llm.frames import long_id, sanitized_text
from tollkeep.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    lengths_to_offsets,
    map_batches,
    offsets_to_segment_ids,
)
from tollkeep.llm.words import RaggedArray

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")

# Latin and Cyrillic letters that normalize to a single letter regardless of context.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]"
_PLAIN_WORD = f"^{_PLAIN_LETTER}+[.,]?$"
_TRIAL_TEXT = " It's  TWO\twords,\r\n12 \x0b\x0c(or É) Unmistakably größer. "
_SLICE_BYTES = 3 << 20
_MEMO_BYTES = 24 << 20
_TEXTS_AT_ONCE = 1024


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str | os.PathLike, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` (token offset in the document), ``length`` and ``ids``
    as little-endian uint32 values. A null or empty text yields only the EOS token. Null ids and duplicate rows are
    processed normally; empty input produces empty output. Other columns are ignored. ``tokenizer_path`` is a
    ``tokenizers`` library file, which only needs to exist on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            ids, offsets = _get_cached_encoder(definition.value).encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            first_piece_indices = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
            row_indices = offsets_to_segment_ids(first_piece_indices)
            piece_indices = (
                np.arange(len(row_indices)) - first_piece_indices[row_indices]
            )
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * max_tokens, len(ids)
            )
            buffers = map(
                pa.py_buffer, [(piece_offsets * ID_TYPE.itemsize).astype(np.int32), ids]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), [None, *buffers]
                    ),
                }
            )

    return map_batches(
        docs.select(long_id(), sanitized_text()), tokenize_batches, PIECE_SCHEMA
    )


class Encoder:
    """Encodes texts as token ids, without added special tokens, padding or truncation.

    If the tokenizer discards whitespace and handles words independently, each word is tokenized once and stored in
    a size-bounded cache. This is many times faster than tokenizing full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_dtype)))
        has_word_suffix = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )
        probe = pa.array([_TRIAL_TEXT])
        self._by_word = has_word_suffix and np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Tokenize ``texts``, which must not contain nulls."""
        return self._encode_words(texts) if self._by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> RaggedArray:
        ids = self._tokenize(texts)
        return RaggedArray(
            ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while self._words.nbytes + self._word_ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.dictionary.take(misses), _PLAIN_WORD)
        )
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.dictionary.take(misses[is_plain])
        other_words = words.dictionary.take(misses[~is_plain])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, plain_words, other_words]),
            pa.concat_arrays(
                [
                    self._word_ids,
                    self._tokenize_plain(plain_words),
                    self._tokenize(other_words),
                ]
            ),
        )
        ids = self._word_ids.take(cache_indices).take(words.indices)
        return RaggedArray(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()].astype(np.int64),
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(letter: str) -> str:
            normalized = (
                normalizer.normalize_str(letter) if normalizer is not None else letter
            )
            return (
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
                if pre_tokenizer is not None
                else normalized
            )

        return {
            code: preprocess(chr(code))
            for code in range(ord("џ") + 1)
            if re.match(_PLAIN_LETTER, chr(code))
        }

    def _tokenize_plain(self, words: pa.Array) -> pa.ListArray:
        """Call the tokenizer's model directly on words of plain letters with an optional trailing period or comma."""
        tokenize = self._tokenizer.model.tokenize
        punct_ids = {punct: [token.id for token in tokenize(punct)] for punct in ".,"}
        ids = (
            [
                token.id
                for token in tokenize(word.rstrip(".,").translate(self._spellings))
            ]
            + punct_ids.get(word[-1], [])
            for word in words.to_numpy(zero_copy_only=False)
        )
        return pa.array(ids, self._word_ids.type)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], self._word_ids.type)]
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            strings = texts.slice(start, _TEXTS_AT_ONCE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Cache one encoder per worker process. Tokenizer parallelism defaults to off, as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
