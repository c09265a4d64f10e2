"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) on batches of texts.

Label 0 means "outside any span". A word's emission score for a label is the sum of the weights of its
own features and those of its neighbours at `CONTEXT_OFFSETS`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from snagmill.operators.arrays import (
    SparseRows,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_by_group,
)

CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_BOUNDARY_FEATURES = ("boundary",)
_IMPOSSIBLE_SCORE = -1e4
_CURSOR_SPACING = 256


class SequenceBatch(NamedTuple):
    """Concatenated texts, each padded with two boundary tokens. Token ``t`` has the features ``forms[codes[t]]``."""

    forms: list[tuple[str, ...]]
    codes: np.ndarray
    offsets: np.ndarray
    word_places: np.ndarray

    @classmethod
    def of(
        cls, forms: Sequence[tuple[str, ...]], codes: np.ndarray, offsets: np.ndarray
    ) -> SequenceBatch:
        """Build a batch from words with the features ``forms[codes]``, split into texts at ``offsets``."""
        form_ids = {_BOUNDARY_FEATURES: 0}
        code_map = np.array(
            [form_ids.setdefault(form, len(form_ids)) for form in forms], np.int64
        )
        positions = np.arange(len(codes)) + 2 * offsets_to_row_indices(offsets) + 1
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        tokens = np.zeros(padded_offsets[-1], np.int64)
        tokens[positions] = code_map[codes]
        return cls(list(form_ids), tokens, padded_offsets, positions)

    def feature_rows(self, features: dict[str, int]) -> SparseRows:
        feature_ids = [
            [features[name] for name in form if name in features] for form in self.forms
        ]
        indices = np.array([index for row in feature_ids for index in row], np.int64)
        return SparseRows(
            lengths_to_offsets([len(row) for row in feature_ids]),
            indices,
            np.ones(len(indices)),
        )

    def scores(self, tables: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the emission scores at ``positions``, given one (forms x labels) table per context offset."""
        neighbours = (
            self.codes.take(positions + shift, mode="clip") for shift in CONTEXT_OFFSETS
        )
        return sum(
            table.take(codes, axis=0) for table, codes in zip(tables, neighbours)
        )


class Crf(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        word_labels: np.ndarray,
        num_labels: int,
        l2_penalty: float = 0.05,
        tolerance: float = 1e-3,
    ) -> Crf:
        """Maximise the L2-regularised log-likelihood of the labels, running L-BFGS until convergence."""
        features = {
            name: index
            for index, name in enumerate(
                sorted({name for form in batch.forms for name in form})
            )
        }
        feature_matrix = batch.feature_rows(features)
        true_labels = np.zeros(len(batch.codes), np.int64)
        true_labels[batch.word_places] = word_labels
        feature_matrix_t = feature_matrix.transposed(len(features))
        positions = np.arange(len(true_labels))

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return params[num_labels**2 :].reshape(len(features), -1), params[
                : num_labels**2
            ].reshape(num_labels, num_labels)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack_params(params)
            scores = batch.scores(
                _build_emission_tables(feature_matrix, weights), positions
            )
            loss, score_grad, transition_grad = _forward_backward(
                scores, transitions, true_labels, batch.offsets
            )
            form_grads = [
                sum_by_group(
                    batch.codes.take(positions + shift, mode="clip"),
                    score_grad,
                    feature_matrix.height,
                )
                for shift in CONTEXT_OFFSETS
            ]
            gradient = np.concatenate(
                [
                    transition_grad.ravel(),
                    feature_matrix_t.times(np.hstack(form_grads)).ravel(),
                ]
            )
            return (
                loss + l2_penalty / 2 * _dot(params, params),
                gradient + l2_penalty * params,
            )

        params = np.zeros(
            num_labels**2 + len(features) * len(CONTEXT_OFFSETS) * num_labels
        )
        return cls(
            features,
            *unpack_params(
                _minimize_lbfgs(loss_and_gradient, params, tolerance)
                if len(word_labels)
                else params
            ),
        )

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the word labels on each text's highest-scoring path, using Viterbi decoding."""
        tables = _build_emission_tables(
            batch.feature_rows(self.features), self.weights
        ).astype(np.float32)
        transitions = self.transitions.astype(np.float32)
        num_tokens = len(batch.codes)

        def forward_step(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
            prev_scores = np.ascontiguousarray(prev_scores.T)
            scores = prev_scores[0] + transitions[0][:, None]
            for label in range(1, len(transitions)):
                np.maximum(
                    scores, prev_scores[label] + transitions[label][:, None], out=scores
                )
            scores += batch.scores(tables, positions).T
            return (scores - scores.max(axis=0)).T

        def backtrack_step(
            next_labels: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            return (
                trellis.take(num_tokens - 1 - positions, axis=0)
                + transitions.T[next_labels[:, 0]]
            ).argmax(axis=1)[:, None]

        trellis = np.zeros((num_tokens, len(transitions)), np.float32)
        trellis[0, 1:] = _IMPOSSIBLE_SCORE
        _solve_recurrence(forward_step, trellis)
        path = np.zeros((num_tokens, 1), np.int64)
        _solve_recurrence(backtrack_step, path)
        return path[::-1, 0][batch.word_places]


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` without BLAS, whose thread contention slows many small products on a busy machine."""
    return np.einsum("j,j" if left.ndim == 1 else "ij,jk", left, right)


def _build_emission_tables(
    feature_matrix: SparseRows, weights: np.ndarray
) -> np.ndarray:
    tables = (
        feature_matrix.times(weights)
        .reshape(feature_matrix.height, len(CONTEXT_OFFSETS), -1)
        .transpose(1, 0, 2)
        .copy()
    )
    tables[CONTEXT_OFFSETS.index(0), 0, 1:] = _IMPOSSIBLE_SCORE
    return tables


def _solve_recurrence(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray], values: np.ndarray
) -> None:
    """Solve ``values[t] == step(values[t - 1], t)`` in place for all t > 0, vectorised over many positions.

    Each cursor starts from a guess and continues into the next chunk for as long as it changes the stored
    values. Viterbi paths merge quickly, so this takes few extra steps and matches the sequential result.
    """
    cursors = np.arange(1, len(values), _CURSOR_SPACING)
    num_steps = 0
    while cursors.size:
        new_values = step(values.take(cursors - 1, axis=0), cursors)
        num_steps = num_steps + 1
        active = (
            cursors
            if num_steps <= _CURSOR_SPACING
            else cursors[(new_values != values[cursors]).any(axis=1)]
        )
        values[cursors] = new_values
        cursors = active[active < len(values) - 1] + 1


def _forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    true_labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the true labels and its gradients w.r.t. the scores and transitions."""
    scores = scores - scores.max(axis=1, keepdims=True)
    lengths = np.diff(offsets)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    indices_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
    ]
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.ones((len(exp_scores), 1))
    for idx in indices_by_step:
        unscaled = _dot(forward[idx - 1], exp_transitions) * exp_scores[idx]
        scale[idx] = unscaled.sum(axis=1, keepdims=True)
        forward[idx] = unscaled / scale[idx]
    for idx in reversed(indices_by_step):
        backward[idx - 1] = _dot(
            backward[idx] * exp_scores[idx] / scale[idx], exp_transitions.T
        )

    non_initial = np.concatenate(indices_by_step)
    positions = np.arange(len(true_labels))
    score_grad = forward * backward
    transition_grad = exp_transitions * _dot(
        forward[non_initial - 1].T, (backward * exp_scores / scale)[non_initial]
    )
    score_grad[positions, true_labels] -= 1
    np.subtract.at(
        transition_grad, (true_labels[non_initial - 1], true_labels[non_initial]), 1
    )
    true_score = (
        scores[positions, true_labels].sum()
        + transitions[true_labels[non_initial - 1], true_labels[non_initial]].sum()
    )
    return np.log(scale).sum() - true_score, score_grad, transition_grad


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS until the relative improvement is at most ``tolerance``."""
    (loss, gradient), history = objective(params), []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.abs(gradient).max(), gradient)
        )
        direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff))
                * step
            )
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * _dot(
            direction, gradient
        ):
            direction = direction / 2
        if loss - trial[0] <= tolerance * loss:
            return params + direction
        history = [*history[-9:], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial
