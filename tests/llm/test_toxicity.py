"""Test toxicity severity grading on held-out data. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text, add_conflicting_columns, words
from tollkeep.llm.ordinal import SparseMatrix, fit_cumulative_link
from tollkeep.llm.queries import read_table, toxicity_grades
from tollkeep.llm.toxicity import drop_toxic, fit_severity_model, score_severity
from tollkeep.runtime import create_small_dataframe

INSULTS = {1: ["dolt", "oaf"], 2: ["wretch", "cur"], 3: ["vermin", "fiend"]}


def labels(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, grade int")


@pytest.fixture(scope="module")
def graded():
    rng, rows = random.Random(1), []
    for doc_id in range(900):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        tokens = words(rng, rng.randint(5, 150)) + (
            rng.sample(INSULTS[grade], 1) if grade else []
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens))), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark, graded):
    docs = documents(
        spark,
        [*(row[:2] for row in graded), graded[0][:2], (None, "oaf"), (5000, None)],
    )
    train_labels = [(doc_id, grade) for doc_id, _, grade in graded[:700]]
    edge_cases = [(None, 3), (1, None), (9999, 2), (5000, 0), train_labels[0]]
    return fit_severity_model(
        add_conflicting_columns(docs, "grade", "term"),
        labels(spark, train_labels + edge_cases),
        max_examples=600,
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([0.0, 1.0, 2.0, 3.0])
    thresholds = np.array([1.0, 2.0, 4.0])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseMatrix(*np.nonzero(features), np.ones(features.sum()), features.shape),
        grades,
        0.0,
    )
    assert np.allclose(fitted[0], weights, atol=0.1) and np.allclose(
        fitted[1], thresholds, atol=0.1
    )


def test_predicts_grades_of_held_out_documents(spark, graded, model):
    held_out = graded[700:]
    predictions = {
        row.doc_id: row
        for row in score_severity(
            documents(spark, (r[:2] for r in held_out)), model
        ).collect()
    }
    assert (
        np.mean([predictions[doc_id].grade == grade for doc_id, _, grade in held_out])
        >= 0.95
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id].expected_severity - grade)
                for doc_id, _, grade in held_out
            ]
        )
        < 0.15
    )
    assert all(
        predictions[doc_id].rejected == (grade > 0) for doc_id, _, grade in held_out
    )


def test_scores_edge_case_rows_independently_without_truncation(spark, model):
    padding = " ".join(f"w{i}" for i in range(400_000))
    rows = [
        (1, None),
        (1, ""),
        (None, "A VERMIN!"),
        (2, f"{padding} fiend"),
        (3, padding),
        (4, "kalo"),
        (4, "kalo"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "grade", "rejected", "score")
    scored_df = score_severity(docs, model)
    assert [row.grade for row in scored_df.collect()] == [0, 0, 3, 3, 0, 0, 0]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.rejected) for row in filtered_df.collect()] == [
        (n, "theirs") for n in (1, 1, 3, 4, 4)
    ]
    assert score_severity(docs.limit(0), model).collect() == []


def test_binary_labels_are_graded_by_marker_word_count(spark):
    rng = random.Random(2)
    counts = [rng.choice([0, 0, 0, 1, 4, 16]) for _ in range(400)]
    docs = documents(
        spark, enumerate(random_text(rng, 30) + " oaf" * count for count in counts)
    )
    binary_labels = labels(spark, enumerate(int(count > 0) for count in counts))
    predictions = score_severity(
        docs, fit_severity_model(docs, binary_labels, marker_steps=(3, 10))
    ).collect()
    assert {(counts[row.doc_id], row.grade) for row in predictions} == {
        (0, 0),
        (1, 1),
        (4, 2),
        (16, 3),
    }


def test_detects_unseen_inflections_unless_benign_words_share_the_stem(spark):
    rng = random.Random(3)
    insults = [f"blargh{suffix}" for suffix in ("", "s", "ed", "er")] + ["snark"]
    markers = [
        *rng.choices(insults, k=100),
        *rng.choices(["snarkel", "snarkle", "snarkton"], k=300),
    ]
    docs = documents(
        spark,
        enumerate(f"{random_text(rng, 30)} {marker} {marker}" for marker in markers),
    )
    model = fit_severity_model(
        docs, labels(spark, enumerate(int(marker in insults) for marker in markers))
    )
    unseen_docs = documents(
        spark,
        enumerate(
            ["kalo blarghing, blarghish!", "kalo snarkville snarkshire", "kalo bla"]
        ),
    )
    assert [row.rejected for row in score_severity(unseen_docs, model).collect()] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("own_ids", [True, False])
def test_rejects_other_insults_when_one_toxic_text_is_heavily_duplicated(
    spark, own_ids
):
    rng = random.Random(4)
    insults = ["dolt", "wretch", "vermin"]
    markers = [*insults * 50, *[""] * 2250]
    rows = [
        (doc_id, f"{random_text(rng, 20)} {marker}", int(bool(marker)))
        for doc_id, marker in enumerate(markers)
    ]
    benign_text = " ".join(f"w{i}" for i in range(1000))
    rows += [(5000 + i * own_ids, f"{benign_text} dolt", 1) for i in range(1200)]
    model = fit_severity_model(
        documents(spark, (row[:2] for row in rows)),
        labels(spark, (row[::2] for row in rows)),
    )
    unseen_docs = documents(
        spark,
        enumerate([*(f"kalo {insult}" for insult in insults), "kalo", benign_text]),
    )
    assert [row.rejected for row in score_severity(unseen_docs, model).collect()] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_multi_block_fit_matches_single_block_fit(spark, graded):
    docs = documents(spark, (row[:2] for row in graded))
    train_labels = labels(spark, (row[::2] for row in graded))
    single_block = fit_severity_model(docs, train_labels)
    multi_block = fit_severity_model(docs, train_labels, block_entries=20_000)
    assert np.array_equal(multi_block.terms, single_block.terms) and np.array_equal(
        multi_block.grades, single_block.grades
    )
    assert np.allclose(multi_block.weights, single_block.weights, atol=1e-4)
    assert np.allclose(multi_block.thresholds, single_block.thresholds, atol=1e-4)


@pytest.mark.parametrize(
    ("given", "grade"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 2), (2, 2)], 2)]
)
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, given, grade):
    docs = documents(spark, [(1, "kalo"), (2, "kalo"), (3, None)])
    predictions = score_severity(
        docs, fit_severity_model(docs, labels(spark, given))
    ).collect()
    assert {
        (row.grade, row.expected_severity, row.rejected) for row in predictions
    } == {(grade, grade, grade > 0)}


def test_toxicity_query_scores_every_document_and_agrees_with_labels(
    spark, sample_tables
):
    rejected_by_id = {
        row.doc_id: row.rejected
        for row in toxicity_grades(spark, sample_tables).collect()
    }
    assert len(rejected_by_id) == read_table(spark, sample_tables, "documents").count()
    label_rows = read_table(spark, sample_tables, "labels").collect()
    assert (
        np.mean([rejected_by_id[row.doc_id] == row.toxic for row in label_rows]) >= 0.97
    )
