"""Predict a toxicity severity grade from a text's words using cumulative-link ordinal regression.

Terms are words and their stems, so a few labelled forms of an insult generalize to its other forms. Features are
log-scaled term counts and weights are non-negative, so padding abusive content with harmless text cannot lower its
score.

Null and empty texts have no features and get the model's base rates. Rows are scored independently on their full
text, regardless of id or duplicates. Empty input produces empty output.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tollkeep.llm.frames import (
    bounded_sample,
    long_id,
    temp_column_name,
    sanitized_text,
)
from tollkeep.llm.ordinal import (
    SparseMatrix,
    fit_by_gradient,
    fit_cumulative_link,
    loss_gradient,
    sigmoid,
)
from tollkeep.llm.tasks import (
    Batches,
    make_arrow_udf,
    rebatch_by_bytes,
    make_list_array,
    map_batches,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from tollkeep.llm.words import hash_words_and_stems, is_stem
from tollkeep.runtime import materialize

_STEM_LENGTHS = (4, 6)
_MIN_TERM_EXAMPLES = 2
_MARKER_PRECISION = 0.9
_FILTER_BITS = 20


@dataclass(frozen=True)
class SeverityModel:
    """Weights of hashed ``terms`` in ascending order, and the ``thresholds`` between ascending ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def constant(cls, grade: int) -> "SeverityModel":
        """Create a model that predicts the same grade for every text."""
        return cls(np.empty(0, np.uint64), np.empty(0), np.empty(0), np.array([grade]))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's expected grade, median grade and probability of a grade above 0."""
        scores = np.concatenate(
            [
                _log_scale_counts(_count_terms(chunk, self.terms)).dot(self.weights)
                for chunk in iter_text_chunks(texts)
            ]
        )
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        median = self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                (grade_probs * self.grades).sum(axis=1),
                median,
                grade_probs[:, self.grades > 0].sum(axis=1),
            ],
            ["expected_severity", "grade", "toxic_probability"],
        )


class _Block(NamedTuple):
    """Training examples in compact form: each one's grade index and number of terms, plus flattened term counts."""

    levels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, examples: Iterable[Row], grades: np.ndarray) -> "_Block":
        """Pack examples into a block, sorted by key."""
        rows = sorted(examples, key=lambda row: row.key)

        def flatten_column(name: str) -> np.ndarray:
            values = np.fromiter(
                chain.from_iterable(row[name] for row in rows), np.int64
            )
            return values.astype(np.min_scalar_type(values.max(initial=0)))

        levels = np.searchsorted(grades, [row.grade for row in rows])
        return cls(
            levels,
            np.array([len(row.terms) for row in rows], np.int64),
            flatten_column("terms"),
            flatten_column("counts"),
        )

    def features(self, n_terms: int) -> SparseMatrix:
        """Build the sparse feature matrix with ``n_terms`` columns."""
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        shape = (len(self.lengths), n_terms)
        return _log_scale_counts(
            SparseMatrix(
                row_indices,
                self.columns.astype(np.intp),
                self.counts.astype(float),
                shape,
            )
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    marker_steps: Sequence[int] = (),
    max_examples: int = 100_000,
    max_terms: int = 8192,
    block_entries: int = 2_000_000,
    l1_penalty: float = 0.5,
) -> SeverityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``grade``), where grade 0 is clean.

    Labels with a null field or no matching document are ignored. If an id has several labels, the highest grade
    applies to every text with that id. Identical texts are deduplicated into one example with the most frequent grade
    among their ids; ties go to the highest. With fewer than two distinct grades, the model always predicts the only
    grade, or 0 if there are no examples.

    Args:
        marker_steps: Marker word count thresholds, for binary labels. A toxic example's grade increases by one for
            each threshold it reaches. Marker words are those that occur almost exclusively in toxic examples.
        max_examples: Maximum number of distinct labelled texts to train on.
        max_terms: Maximum vocabulary size. Terms are ranked by their association with toxic examples.
        block_entries: Approximate number of feature values a process handles at a time. Larger training sets stay on
            the executors in blocks, whose gradients are summed. All values are used either way.
        l1_penalty: L1 regularization strength, as the log-likelihood gain required per unit of weight.
    """
    texts_df = docs.select(long_id(), sanitized_text()).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    sample_df = _sample_labels(texts_df, labels, max_examples)
    examples_df = _build_training_examples(texts_df, sample_df)
    terms, is_marker = _select_predictive_terms(
        examples_df, sample_df.agg(F.avg("grade")).first()[0] or 0.0, max_terms
    )

    def count_terms(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            counts = _count_terms(batch["text"], terms)
            raw_grades = batch["grade"].to_numpy()
            adjusted_grades = raw_grades + (raw_grades > 0) * np.searchsorted(
                sorted(marker_steps), counts.dot(is_marker), side="right"
            )
            offsets = np.searchsorted(counts.rows, np.arange(len(batch) + 1))
            list_columns = {
                "terms": make_list_array(offsets, counts.columns),
                "counts": make_list_array(offsets, counts.values),
            }
            yield pa.record_batch(
                {"key": batch["key"], "grade": adjusted_grades, **list_columns}
            )

    schema = "key long, grade long, terms array<long>, counts array<long>"
    term_counts_df = materialize(map_batches(examples_df, count_terms, schema))
    grade_totals = sorted(
        term_counts_df.groupBy("grade")
        .agg(F.count("*"), F.sum(F.size("terms")))
        .collect()
    )
    if len(grade_totals) < 2:
        return SeverityModel.constant(grade_totals[0].grade if grade_totals else 0)
    grades, class_counts, entry_counts = np.array(grade_totals).T
    if (n_blocks := math.ceil(entry_counts.sum() / block_entries)) > 1:
        weights, thresholds = _fit_in_blocks(
            term_counts_df.repartition(n_blocks),
            len(terms),
            grades,
            class_counts,
            l1_penalty,
        )
    else:
        block = _Block.of(term_counts_df.collect(), grades)
        weights, thresholds = fit_cumulative_link(
            block.features(len(terms)), block.levels, l1_penalty
        )
    return SeverityModel(terms[weights > 0], weights[weights > 0], thresholds, grades)


def score_severity(
    docs: DataFrame, model: SeverityModel, reject_threshold: float = 0.5
) -> DataFrame:
    """Add or replace the columns ``expected_severity``, ``grade``, ``toxic_probability`` and ``rejected``.

    A row is rejected if the probability of a grade above 0 exceeds ``reject_threshold``.
    """
    temp_col = temp_column_name()
    score_cols = {
        field: F.col(temp_col)[field]
        for field in ("expected_severity", "grade", "toxic_probability")
    }
    verdict_cols = {"rejected": score_cols["toxic_probability"] > reject_threshold}
    return (
        docs.withColumn(temp_col, _severity_column(docs, model))
        .withColumns(score_cols | verdict_cols)
        .drop(temp_col)
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that :func:`score_severity` does not reject, with their columns unchanged."""
    return docs.filter(
        _severity_column(docs, model)["toxic_probability"] <= reject_threshold
    )


def _severity_column(docs: DataFrame, model: SeverityModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return model.assess(texts)

    return_type = (
        "struct<expected_severity: double, grade: int, toxic_probability: double>"
    )
    return make_arrow_udf(docs.sparkSession, predict, return_type)(sanitized_text())


def _sample_labels(
    texts_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample grades for up to ``max_examples`` distinct texts, each with one ``key`` and its row count, ``copies``."""
    valid_labels_df = labels.select(
        long_id(), F.col("grade").cast("int").alias("grade")
    ).dropna()
    max_grades_df = valid_labels_df.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    key_counts_df = texts_df.groupBy(
        "doc_id", "key", F.xxhash64("text").alias("text_hash")
    ).agg(F.count("*").alias("copies"))
    distinct_df = (
        key_counts_df.join(max_grades_df.hint("merge"), "doc_id")
        .groupBy("text_hash", "grade")
        .agg(
            F.count("*").alias("votes"),
            F.min(F.struct("copies", "key")).alias("holder"),
        )
        .groupBy("text_hash")
        .agg(F.max(F.struct("votes", "grade", "holder")).alias("winner"))
        .select("text_hash", "winner.grade", "winner.holder.*")
    )
    return materialize(
        bounded_sample(materialize(distinct_df), max_examples, "text_hash")
    )


def _build_training_examples(texts_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Join each sampled grade to its text, one row per example. Only texts duplicated under one id are shuffled."""

    def join_grades(condition: str) -> DataFrame:
        return texts_df.select("key", "text").join(
            F.broadcast(sample_df.filter(condition).select("key", "grade")), "key"
        )

    return join_grades("copies = 1").union(
        materialize(join_grades("copies > 1").distinct())
    )


def _fit_in_blocks(
    term_counts_df: DataFrame,
    n_terms: int,
    grades: np.ndarray,
    class_counts: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with each partition cached on the executors as one block, summing the block gradients at every step."""
    blocks = term_counts_df.rdd.mapPartitions(
        lambda rows: [_Block.of(rows, grades)]
    ).cache()

    def compute_gradient(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return blocks.map(
            lambda block: loss_gradient(
                block.features(n_terms), block.levels, weights, thresholds
            )
        ).sum()

    try:
        return fit_by_gradient(compute_gradient, n_terms, class_counts, l1_penalty)
    finally:
        blocks.unpersist()


def _select_predictive_terms(
    examples_df: DataFrame, mean_grade: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms whose examples are graded furthest above the mean, and a mask of the marker words."""

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, 1 << 20):
            hashes, offsets = hash_words_and_stems(batch["text"], _STEM_LENGTHS)
            terms, term_indices = np.unique(hashes, return_inverse=True)
            term_doc_pairs = np.unique(
                term_indices * len(batch) + offsets_to_segment_ids(offsets),
                return_counts=True,
            )[0]
            term_indices, grades = (
                term_doc_pairs // len(batch),
                batch["grade"].to_numpy()[term_doc_pairs % len(batch)],
            )
            sums = [
                np.bincount(term_indices, weights).astype(np.int64)
                for weights in (None, grades > 0, grades)
            ]
            yield pa.record_batch(
                [terms.view(np.int64), *sums], ["term", "examples", "toxic", "grades"]
            )

    term_stats_df = map_batches(
        examples_df,
        compute_term_stats,
        "term long, examples long, toxic long, grades long",
    )
    top_terms = (
        term_stats_df.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("examples", "toxic", "grades")))
        .withColumn(
            "excess",
            (F.col("grades") - mean_grade * F.col("examples")) / F.sqrt("examples"),
        )
        .filter(f"toxic >= {_MIN_TERM_EXAMPLES} AND excess > 0")
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    is_marker = ~is_stem(terms) & (
        top_terms["toxic"].to_numpy()
        >= _MARKER_PRECISION * top_terms["examples"].to_numpy()
    )
    order = np.argsort(terms)
    return terms[order], is_marker[order]


def _count_terms(texts: pa.Array, terms: np.ndarray) -> SparseMatrix:
    """Build the document-term count matrix. ``terms`` must be sorted in ascending order."""
    hashes, offsets = hash_words_and_stems(texts, _STEM_LENGTHS)
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[terms >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(prefix_filter[hashes >> (64 - _FILTER_BITS)])
    col_indices = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
    row_indices = np.searchsorted(offsets, candidates, side="right") - 1
    n_cols = max(len(terms), 1)
    flat_indices, counts = np.unique(
        (row_indices * n_cols + col_indices)[terms[col_indices] == hashes[candidates]],
        return_counts=True,
    )
    return SparseMatrix(
        flat_indices // n_cols, flat_indices % n_cols, counts, (len(texts), len(terms))
    )


def _log_scale_counts(counts: SparseMatrix) -> SparseMatrix:
    return counts._replace(values=np.log2(1 + counts.values))
