"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the preceding tokens are combined linearly into a prediction vector. A token's score is the dot
product of its output embedding with that vector, plus a bias and its log-frequency. An untrained model is therefore
equivalent to the unigram model.

Tokens are grouped into classes by frequency, and ``P(token) = P(class) * P(token | class)``. Training discriminates
each factor's target from noise samples and needs no normalisation. Scoring normalises both factors exactly, which
takes two small matrix products instead of one over the whole vocabulary.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0

_NOISE_TABLE_SIZE = 1 << 20
_LOGIT_BATCH_SIZE = 1 << 17


class _ParameterViews(NamedTuple):
    """Views of a parameter vector. ``outputs`` has a row per token, then per class; its last column is the bias."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over token ids ``0 .. len(unigram) - 1``. Class ``c`` starts at ``class_bounds[c]``."""

    unigram: np.ndarray
    class_bounds: np.ndarray
    context: int
    dimension: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimension: int
    ) -> "LogBilinear":
        """Initialise a model from token counts. Classes are balanced by square-root count to keep scoring cheap."""
        sqrt_counts = np.sqrt(counts)
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * np.ceil(np.sqrt(len(counts)) / 2)
            // sqrt_counts.sum()
        )
        class_bounds = np.append(np.unique(classes, return_index=True)[1], len(counts))
        n_rows = 2 * len(counts) + len(class_bounds) - 1 + context * dimension
        model = cls(
            counts / counts.sum(),
            class_bounds,
            context,
            dimension,
            np.zeros(n_rows * dimension, np.float32),
        )
        inputs, mixing, _ = model.parts(model.parameters)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        mixing[:] = np.tile(np.eye(dimension), (context, 1)) / np.sqrt(context)
        return model

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of each token."""
        return np.repeat(
            np.arange(len(self.class_bounds) - 1, dtype=np.uint16),
            np.diff(self.class_bounds),
        )

    def parts(self, vector: np.ndarray) -> _ParameterViews:
        """Split a flat parameter or gradient vector into matrix views."""
        split_points = np.cumsum([len(self.unigram), self.context * self.dimension])
        return _ParameterViews(
            *np.split(vector.reshape(-1, self.dimension), split_points)
        )

    def histories(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's context in concatenated ``END``-terminated texts, padding text starts with ``END``."""
        histories = np.empty((len(tokens), self.context), np.int32)
        column = tokens
        for lag in range(self.context):
            previous = np.roll(tokens, lag + 1)
            histories[:, lag] = column = previous * (column != END) if lag else previous
        return histories

    def predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predictions, whose last component is 1 for the bias."""
        inputs, mixing, _ = self.parts(self.parameters)
        context_embeddings = inputs.take(histories.ravel(), axis=0).reshape(
            len(histories), -1
        )
        predictions = context_embeddings @ mixing
        predictions[:, -1] = 1
        return context_embeddings, predictions

    def log_probabilities(
        self, histories: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each token given its history."""
        outputs = self.parts(self.parameters).outputs.copy()
        outputs[:, -1] += np.log(
            np.append(
                self.unigram, np.add.reduceat(self.unigram, self.class_bounds[:-1])
            )
        )
        predictions = self.predict(histories)[1]
        classes = self.class_of.take(tokens)
        log_probs = _log_softmax_at(outputs[len(self.unigram) :], predictions, classes)
        order = np.argsort(classes, kind="stable")
        rows_by_class = np.split(order, np.cumsum(np.bincount(classes)))
        for (start, end), rows in zip(pairwise(self.class_bounds), rows_by_class):
            if end - start > 1:
                class_predictions = predictions.take(rows, axis=0)
                log_probs[rows] += _log_softmax_at(
                    outputs[start:end], class_predictions, tokens[rows] - start
                )
        return log_probs


def _log_softmax_at(
    outputs: np.ndarray, predictions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    log_probs = np.empty(len(targets), np.float32)
    batch_size = max(1, _LOGIT_BATCH_SIZE // len(outputs))
    for start in range(0, len(targets), batch_size):
        logits = outputs @ predictions[start : start + batch_size].T
        logits -= logits.max(axis=0)
        target_logits = logits[
            targets[start : start + batch_size], np.arange(logits.shape[1])
        ]
        log_probs[start : start + batch_size] = target_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )
    return log_probs


class ContrastiveTrainer:
    """Trains a copy of a model with AdaGrad on the noise-contrastive loss.

    Each token is contrasted with one noise class and one noise token from its own class, both sampled by frequency.
    The model's scores include the same log-frequencies, so those terms cancel out of the loss.
    """

    def __init__(self, model: LogBilinear, learning_rate: float, seed: list[int]):
        self.model = replace(model, parameters=model.parameters.copy())
        self._rate = np.float32(learning_rate)
        self._random = np.random.default_rng(seed)
        self._squares = np.full(len(model.parameters), 1.0, np.float32)
        bin_edges = np.concatenate([[0], np.cumsum(model.unigram)]) * _NOISE_TABLE_SIZE
        self._noise = (
            np.searchsorted(bin_edges, np.arange(_NOISE_TABLE_SIZE) + 0.5) - 1
        ).astype(np.int32)
        self._class_edges = bin_edges[model.class_bounds]
        self._step_tokens = int(np.clip(len(model.unigram) // 2, 256, 8192))

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated ``END``-terminated texts."""
        histories = self.model.histories(tokens)
        n_steps = -(-len(tokens) // self._step_tokens)
        for step in range(n_steps):
            self._step(histories[step::n_steps], tokens[step::n_steps])

    def gradient(self, histories: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the loss gradient. ``candidates`` indexes ``outputs``: targets first, then as many noise samples."""
        model = self.model
        _, mixing, outputs = model.parts(model.parameters)
        context_embeddings, predictions = model.predict(histories)
        candidate_embeddings = outputs.take(candidates, axis=0)
        logit_grads = (
            np.tanh(np.einsum("ktd,td->kt", candidate_embeddings, predictions) / 2) / 2
        )
        logit_grads[: len(logit_grads) // 2] -= 0.5
        logit_grads[len(logit_grads) // 2 :] += 0.5
        prediction_grads = np.einsum("kt,ktd->td", logit_grads, candidate_embeddings)
        prediction_grads[:, -1] = 0

        gradient = np.zeros_like(model.parameters)
        grad_views = model.parts(gradient)
        _scatter_add(
            grad_views.outputs,
            candidates,
            np.einsum("kt,td->ktd", logit_grads, predictions),
        )
        _scatter_add(grad_views.inputs, histories, prediction_grads @ mixing.T)
        grad_views.mixing[:] = context_embeddings.T @ prediction_grads
        return gradient

    def _step(self, histories: np.ndarray, tokens: np.ndarray) -> None:
        class_of = self.model.class_of
        class_offset = np.int32(len(self.model.unigram))
        classes = class_of.take(tokens)
        low = self._class_edges.take(classes)
        width = np.diff(self._class_edges).take(classes)
        noise_tokens = self._noise.take(
            (low + width * self._random.random(len(tokens))).astype(np.intp),
            mode="clip",
        )
        noise_classes = class_of.take(
            self._noise.take(self._random.integers(_NOISE_TABLE_SIZE, size=len(tokens)))
        )
        candidates = np.stack(
            [tokens, class_offset + classes, noise_tokens, class_offset + noise_classes]
        )
        gradient = self.gradient(np.ascontiguousarray(histories), candidates)
        self._squares += gradient * gradient
        gradient *= self._rate / np.sqrt(self._squares)
        self.model.parameters[:] -= gradient


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add vectors to rows in place, accumulating duplicates. Viewing float pairs as complex numbers halves the work."""
    pairs = matrix.view(np.complex64)
    flat_idx = np.add.outer(
        rows.ravel() * np.intp(pairs.shape[1]), np.arange(pairs.shape[1])
    )
    np.add.at(pairs.ravel(), flat_idx.ravel(), values.ravel().view(np.complex64))
