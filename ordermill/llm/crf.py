"""A linear-chain conditional random field (CRF) with training and decoding vectorised across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import lengths_to_bounds, concat_ranges

TRAINING_STEPS = 60
LEARNING_RATE = 0.25
REGULARISATION_STRENGTH = 0.02


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous slice without padding."""

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_bounds(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self.tokens = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self._bounds = lengths_to_bounds(batch_sizes).tolist()

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current tokens for each time step after the first."""
        bounds = self._bounds
        time_steps = range(1, len(self._bounds) - 1)
        for step in reversed(time_steps) if backwards else time_steps:
            prev_start, start, stop = bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


class CrfModel(NamedTuple):
    """CRF parameters: emission scores ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label paths, given ``scores[token, label]`` for concatenated sequences.

    Ties resolve to the lowest label index.
    """
    packed = PackedSequences(lengths)
    best_scores = np.ascontiguousarray(scores[packed.tokens].T)
    for prev, curr in packed.steps():
        best_scores[:, curr] += (
            best_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    path = best_scores.argmax(axis=0)
    for prev, curr in packed.steps(backwards=True):
        path[prev] = (best_scores[:, prev] + transitions[:, path[curr]]).argmax(axis=0)
    labels = np.empty_like(path)
    labels[packed.tokens] = path
    return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` and the returned marginals follow the order of ``packed.tokens``.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = emissions / emissions.sum(axis=1, keepdims=True)
    backward = np.ones_like(emissions)
    for prev, curr in packed.steps():
        forward_message = forward[prev] @ exp_transitions
        emissions[curr] /= (forward_message * emissions[curr]).sum(
            axis=1, keepdims=True
        )
        forward[curr] = forward_message * emissions[curr]
    pair_weights = np.zeros_like(exp_transitions)
    for prev, curr in packed.steps(backwards=True):
        backward_message = emissions[curr] * backward[curr]
        backward[prev] = backward_message @ exp_transitions.T
        pair_weights += forward[prev].T @ backward_message
    return forward * backward, pair_weights * exp_transitions


def train(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> CrfModel:
    """Maximise the L2-regularised conditional likelihood with Adam. ``features[token]`` lists a token's feature ids."""
    packed = PackedSequences(lengths)
    features, targets = (
        features[packed.tokens],
        np.eye(labels.max() + 1)[labels[packed.tokens]],
    )
    observed_counts = sum(
        targets[prev].T @ targets[curr] for prev, curr in packed.steps()
    )
    model = CrfModel(
        np.zeros((features.max() + 1, targets.shape[1])),
        np.zeros((targets.shape[1],) * 2),
    )
    moments = [np.zeros((2, *param.shape)) for param in model]
    for step in range(1, TRAINING_STEPS + 1):
        marginals, expected_counts = forward_backward(
            sum(model.weights[column] for column in features.T),
            model.transitions,
            packed,
        )
        weight_grads = [
            np.bincount(features.ravel(), error.repeat(features.shape[1]))
            for error in (marginals - targets).T
        ]
        for param, grad, (first_moment, second_moment) in zip(
            model,
            (np.column_stack(weight_grads), expected_counts - observed_counts),
            moments,
        ):
            grad += REGULARISATION_STRENGTH * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.1 * (grad**2 - second_moment)
            bias_correction = 1 - 0.9**step
            param -= (
                LEARNING_RATE
                * (1 - step / (TRAINING_STEPS + 1))
                * first_moment
                / (np.sqrt(second_moment * bias_correction) + 1e-8)
            )
    return model
