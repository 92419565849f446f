"""Test word hashing, batch chunking and bounded sampling."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tollkeep.llm.frames import bounded_sample
from tollkeep.llm.tasks import rebatch_by_bytes, iter_text_chunks
from tollkeep.llm.words import hash_words, hash_words_and_stems, is_stem


def compute_word_hashes(*texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    return [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ1 ,.\n—😀\0", max_size=12), min_size=1, max_size=5))
def test_hashes_map_one_to_one_to_words(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    actual = compute_word_hashes(*texts)
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), sum(actual, [])))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé ,😀", max_size=16), min_size=1, max_size=5))
def test_hashes_each_word_and_its_prefix_stems(texts):
    hashes, offsets = hash_words_and_stems(pa.array(texts), (2, 4))
    expected = [
        [
            term
            for word in re.findall(r"\w+", text.lower())
            for term in (
                word,
                *(f"{word[:length]}-" for length in (2, 4) if len(word) >= length),
            )
        ]
        for text in texts
    ]
    terms = sum(expected, [])
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    assert is_stem(hashes).tolist() == [term.endswith("-") for term in terms]
    assert (
        len(set(zip(terms, hashes.tolist())))
        == len(set(terms))
        == len(set(hashes.tolist()))
    )


def test_sharp_s_is_case_folded_and_ideographs_are_separate_tokens():
    assert compute_word_hashes("Straße") == compute_word_hashes("STRASSE!")
    assert compute_word_hashes("ab中文cd") == compute_word_hashes("ab 中 文 cd")


def test_chunking_does_not_split_individual_texts():
    texts = ["", "abc", "x" * 20, "de", "", "fgh"]
    assert [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 5)] == [
        texts[:2],
        texts[2:3],
        texts[3:],
    ]
    single_row_batches = [pa.record_batch({"text": [text]}) for text in texts]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(single_row_batches, 18)
    ] == [texts[:2], texts[2:3], texts[3:]]


def test_bounded_sample_does_not_depend_on_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, "id").collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
