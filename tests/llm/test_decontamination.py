"""Test benchmark decontamination, window fingerprints and the Hamming index against brute-force results."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text, add_conflicting_columns, words
from tests.support import assert_same_rows
from tollkeep.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tollkeep.llm.hamming import HammingIndex, window_fingerprints
from tollkeep.llm.passages import Item, PassageFinder, find_best_window
from tollkeep.llm.queries import benchmark_leaks, read_table
from tollkeep.llm.words import RaggedArray
from tollkeep.runtime import create_small_dataframe


def items(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id long, text string")


def random_hashes(rng, count):
    return rng.integers(1 << 64, size=count, dtype=np.uint64)


@pytest.mark.parametrize("sizes", [(1, 2, 13, 255), (7, 300), (9000,)])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    features = random_hashes(np.random.default_rng(1), 5000) | np.uint64(0xFF00)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for size, actual in window_fingerprints(features, sizes).items():
        votes = [
            bits[start : start + size].sum(axis=0)
            for start in range(len(features) - size + 1)
        ]
        assert actual.tolist() == [
            sum(1 << bit for bit in np.flatnonzero(2 * row > size).tolist())
            for row in votes
        ]


@pytest.mark.parametrize("radius", [0, 1, 3, 6, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = np.repeat(random_hashes(rng, 150), 2)
    flip_masks = [
        sum(
            1 << bit for bit in rng.choice(64, rng.integers(14), replace=False).tolist()
        )
        for _ in range(3000)
    ]
    probes = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(HammingIndex(indexed, radius).search(probes), expected)


def test_best_window_score_equals_max_weighted_cosine_similarity():
    rng = np.random.default_rng(2)
    weights = rng.random(9) + 0.1
    for _ in range(50):
        item_words, text = rng.integers(3, size=8), rng.integers(3, size=30)
        bigrams = item_words[:-1] * 3 + item_words[1:]
        scale = np.where(np.isin(np.arange(9), bigrams), weights, 1)
        vectors = [
            np.bincount(window[:-1] * 3 + window[1:], minlength=9) * scale
            for window in [item_words, *sliding_windows(text, 8)]
        ]
        cosines = [
            vector @ vectors[0] / np.linalg.norm(vector) / np.linalg.norm(vectors[0])
            for vector in vectors[1:]
        ]
        assert find_best_window(text, Item(0, item_words, weights[bigrams]), 2)[
            0
        ] == pytest.approx(max(cosines))


def sliding_windows(values, size):
    return np.lib.stride_tricks.sliding_window_view(values, size)


def test_fingerprint_search_has_high_recall_on_edited_copies():
    rng = np.random.default_rng(3)
    benchmark = [
        Item(item_id, random_hashes(rng, size), np.ones(size - 4))
        for item_id, size in enumerate(range(14, 314))
    ]
    texts = []
    for item in benchmark:
        position = rng.integers(len(item.words))
        filler = random_hashes(rng, 41)
        replaced = np.where(
            np.arange(len(item.words)) == position, filler[0], item.words
        )
        edits = [
            replaced,
            np.delete(item.words, position),
            item.words[len(item.words) // 7 :],
        ]
        texts.append(
            np.concatenate([filler[1:21], edits[item.item_id % 3], filler[21:]])
        )
    expected = {
        item.item_id
        for item, text in zip(benchmark, texts)
        if find_best_window(text, item, 5)[0] >= 0.8
    }
    word_hashes = RaggedArray(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    actual = {
        passage.item_id
        for passage in PassageFinder(benchmark, 5, 0.8, 11).find(word_hashes)
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 250


@pytest.mark.parametrize(
    ("length", "run"), [(20, 2), (29, 1), (40, 3), (50, 5), (59, 7), (200, 35)]
)
def test_finds_all_similar_copies_with_consecutive_words_replaced(length, run):
    rng = np.random.default_rng(length)
    benchmark = [
        Item(item_id, random_hashes(rng, length), np.ones(length - 4))
        for item_id in range(400)
    ]
    texts = [
        np.concatenate([random_hashes(rng, 20), item.words, random_hashes(rng, 20)])
        for item in benchmark
    ]
    for i, text in enumerate(texts):
        start = 20 + i % (length - run + 1)
        text[start : start + run] = random_hashes(rng, run)
    expected = {
        item.item_id
        for item, text in zip(benchmark, texts)
        if find_best_window(text, item, 5)[0] >= 0.8
    }
    word_hashes = RaggedArray(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    actual = {
        passage.text
        for passage in PassageFinder(benchmark, 5, 0.8, 11).find(word_hashes)
        if passage.text == passage.item_id
    }
    assert expected and actual == expected


def test_handles_edge_case_documents_and_items_across_multiple_blocks(spark):
    rng = random.Random(4)
    question = words(rng, 40)
    long_item = random_text(rng, 700)
    text = " ".join(question)
    benchmark = items(
        spark,
        [
            (1, text),
            (1, text),
            (2, long_item),
            (None, "odd one out"),
            (3, None),
            (4, " ?! "),
        ],
    )
    rows = [
        (1, text),
        (1, text),
        (1, random_text(rng, 50)),
        (None, f"Well: {'!! '.join(question).upper()}"),
        (2, f"{random_text(rng, 300_000)} {long_item}"),
        (3, " ".join([*question[:20], "edit", *question[21:]])),
        (4, " ".join(question[:20])),
        (5, " ".join(question[20:])),
        (6, " ".join(reversed(question))),
        (7, f"an odd one out {random_text(rng, 200)} {text}"),
        (8, None),
        (9, ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "document", "item_id", "similarity"
    )
    leaks = find_leaks(
        docs, add_conflicting_columns(benchmark, "words", "number"), block_bytes=1
    )
    clean_fields = (False, 0, None, None, None, None)
    assert_same_rows(
        build_contamination_report(docs, leaks).collect(),
        [
            *[(1, True, 1, 1, 1.0, 0, 40)] * 2,
            (None, True, 1, 1, 1.0, 1, 40),
            (2, True, 1, 2, 1.0, 300_000, 700),
            (3, True, 1, 1, round(31 / 36, 9), 0, 40),
            (7, True, 2, None, 1.0, 1, 3),
            *((doc_id, *clean_fields) for doc_id in (1, 4, 5, 6, 8, 9)),
        ],
    )
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [1, 4, 5, 6, 8, 9]


def test_shared_template_alone_is_not_flagged_as_contamination(spark, as_if_huge):
    rng = random.Random(5)
    template = random_text(rng, 80)
    questions = [random_text(rng, 12) for _ in range(40)]
    benchmark = items(
        spark, enumerate(f"{template} {question}" for question in questions)
    )
    docs = documents(
        spark,
        [(1, f"{template} {random_text(rng, 12)}"), (2, f"{template} {questions[7]}")],
    )
    leaks = find_leaks(docs, benchmark)
    assert leaks.select("document.doc_id", "item_id").collect() == [(2, 7)]
    assert [row.doc_id for row in drop_contaminated(docs, leaks).collect()] == [1]


@pytest.mark.parametrize(("doc_count", "item_count"), [(0, 1), (1, 0)])
def test_empty_tables_have_no_leaks(spark, doc_count, item_count):
    docs = documents(spark, [(1, "a b c")][:doc_count])
    report = build_contamination_report(
        docs, find_leaks(docs, items(spark, [(1, "a b c")][:item_count]))
    )
    assert [row.contaminated for row in report.collect()] == [False] * doc_count


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    def normalize(text):
        return " ".join(text.casefold().split())

    benchmark = [
        normalize(row.text)
        for row in read_table(spark, sample_tables, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_table(spark, sample_tables, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in benchmark)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_leaks(spark, sample_tables)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
