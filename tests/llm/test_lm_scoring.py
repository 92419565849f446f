"""Test the unigram baseline against raw counts, and the network's normalisation, gradient and held-out likelihood."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text, add_conflicting_columns
from tests.support import assert_same_rows
from tollkeep.llm.lm_scoring import RARE_TOKEN_ID, score_documents, train_language_model
from tollkeep.llm.log_bilinear import END, ContrastiveTrainer, LogBilinear
from tollkeep.llm.queries import language_model_scores, read_table


def tokenize(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        None,
    ]


def reference_unigram_scores(rows):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


@pytest.fixture
def network():
    model = LogBilinear.untrained(1000 / np.arange(1.0, 61), context=2, dimension=4)
    return replace(
        model,
        parameters=np.random.default_rng(1)
        .normal(0, 0.5, model.parameters.shape)
        .astype(np.float32),
    )


def test_probabilities_sum_to_one_for_any_history(network):
    for history in ([END, END], [5, END], [59, 17]):
        probs = np.exp(
            network.log_probabilities(np.tile(history, (60, 1)), np.arange(60))
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5) and not np.allclose(
            probs, network.unigram, atol=1e-3
        )


def test_histories_do_not_cross_document_boundaries(network):
    actual = network.histories(np.array([4, 5, 6, END, END, 7, END]))
    assert actual.tolist() == [[0, 0], [4, 0], [5, 4], [6, 5], [0, 0], [0, 0], [7, 0]]


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    histories = rng.integers(60, size=(50, 2))
    candidates = rng.integers(60, size=(4, 50))

    def loss(parameters):
        model = replace(network, parameters=parameters)
        scores = (
            model.parts(parameters).outputs[candidates] * model.predict(histories)[1]
        ).sum(axis=2)
        return np.logaddexp(0, -scores[:2]).sum() + np.logaddexp(0, scores[2:]).sum()

    gradient = ContrastiveTrainer(network, 0.1, [0]).gradient(histories, candidates)
    for _ in range(5):
        step = rng.normal(0, 1e-5, len(gradient))
        central_difference = (
            loss(network.parameters + step) - loss(network.parameters - step)
        ) / 2
        assert gradient @ step == pytest.approx(central_difference, rel=1e-3)


def test_learns_word_order_and_splits_rare_token_probability_by_frequency(
    spark, as_if_huge
):
    rng = random.Random(3)
    cycle = [f"w{i}" for i in range(20)]
    texts = [
        " ".join((cycle * 4)[rng.randrange(20) :]) + f" rare{i % 500}"
        for i in range(800)
    ]
    model = train_language_model(
        documents(spark, enumerate(texts)).coalesce(2), network_words=20, head_words=20
    )
    eval_texts = [
        " ".join(cycle),
        " ".join(reversed(cycle)),
        "w3 rare1",
        "w3 rare499",
        "w3 never-seen",
    ]
    scored = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), model).collect()
    )
    forward, backward, seen_twice, seen_once, unseen = scored

    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score + 10 > backward.score + 10
    assert seen_twice.score - seen_once.score == pytest.approx(math.log10(2.1 / 1.1))
    tokens = np.array(
        [
            model.head["word"].to_pylist().index("w3") + RARE_TOKEN_ID + 1,
            RARE_TOKEN_ID,
            END,
        ]
    )
    network_score = model.network.log_probabilities(
        model.network.histories(tokens), tokens
    ).sum() / math.log(10)
    assert unseen.score == pytest.approx(
        network_score + math.log10(0.1 / (800 + 0.1 * 501)), abs=1e-4
    )


def test_oov_words_use_context_and_split_bucket_probability_by_frequency(spark):
    rng = random.Random(5)
    cycle = [f"wö{i}" for i in range(60)]
    texts = [" ".join((cycle * 3)[rng.randrange(60) :]) for _ in range(600)]
    model = train_language_model(
        documents(spark, enumerate(texts)).coalesce(2), network_words=4
    )
    network_vocab = model.head["word"].to_pylist()[:4]
    oov_words = [word for word in cycle if word not in network_vocab]
    eval_texts = [
        " ".join(oov_words),
        " ".join(reversed(oov_words)),
        *oov_words,
        "never-seen",
    ]
    forward, backward, *single_word_rows = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), model).collect()
    )
    assert forward.score > backward.score + 10

    def get_bucket(word):
        return zlib.crc32(word.encode()) % model.groups

    counts = Counter(" ".join(texts).split())
    for word, row in zip(eval_texts[2:], single_word_rows):
        tokens = np.array(
            [
                (
                    RARE_TOKEN_ID + len(network_vocab) + get_bucket(word)
                    if get_bucket(word)
                    else RARE_TOKEN_ID
                ),
                END,
            ]
        )
        network_score = model.network.log_probabilities(
            model.network.histories(tokens), tokens
        ).sum() / math.log(10)
        bucket_mass = 0.1 + sum(
            counts[other] + 0.1
            for other in oov_words
            if get_bucket(other) == get_bucket(word)
        )
        assert row.score == pytest.approx(
            network_score + math.log10((counts[word] + 0.1) / bucket_mass), abs=1e-4
        )


@pytest.mark.parametrize("case", ["odd", "nothing to learn from", "empty"])
def test_baseline_matches_reference_on_edge_case_tables(spark, tmp_path, case):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        "Kalo\x0bKALO É é",
        "a\xa0b </s> <unk>",
        "x" * 100_000,
        random_text(rng, 200_000),
    ]
    rows = [
        *enumerate(texts * 2),
        *enumerate(texts[:6] * 5, 20),
        *[(3, "twice over")] * 2,
        (None, "no id"),
    ]
    rows = {"odd": rows, "nothing to learn from": rows[-1:], "empty": []}[case]
    docs = add_conflicting_columns(
        documents(spark, rows), "word", "n", "row", "score", "held_out"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = language_model_scores(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in actual], reference_unigram_scores(rows))
    assert all(-math.inf < row.score < 0 for row in actual)


def test_network_outperforms_baseline_on_held_out_documents(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    actual = language_model_scores(spark, sample_tables).collect()
    assert_same_rows([row[:6] for row in actual], reference_unigram_scores(rows))
    held_out = [row for row in actual if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )
