"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are concatenated and delimited by offsets. They are processed as one batch, sorted longest
first, so the Python loop runs once per timestep of the longest sequence and no padding is needed.
"""

from __future__ import annotations

import numpy as np


def _group_tokens_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return token indices per timestep. Each step's sequences are a prefix of the prior step's."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:count] + timestep for timestep, count in enumerate(batch_sizes.tolist())
    ]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label sequences.

    ``emissions`` is indexed by token and label, and ``transitions`` by previous and next label.
    """
    steps = _group_tokens_by_timestep(offsets)
    scores = []
    for tokens in steps:
        step_scores = emissions.take(tokens, axis=0).T.copy()
        if scores:
            step_scores += (
                scores[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0)
        # Only score differences matter. Keep scores near zero for precision on long sequences.
        scores.append(step_scores - step_scores[0])

    labels = np.zeros(len(emissions), np.int64)
    next_labels = np.empty(0, np.int64)
    for tokens, step_scores in zip(reversed(steps), reversed(scores)):
        step_scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[tokens] = next_labels = step_scores.argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's marginal label probabilities and the expected transition counts."""
    steps = _group_tokens_by_timestep(offsets)
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for timestep, tokens in enumerate(steps):
        unscaled = exp_emissions[tokens] * (
            forward[tokens - 1] @ exp_transitions if timestep else 1
        )
        scale = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scale
        exp_emissions[tokens] /= scale
    pair_weights = np.zeros_like(exp_transitions)
    for tokens in reversed(steps[1:]):
        weighted_backward = exp_emissions[tokens] * backward[tokens]
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        pair_weights += forward[tokens - 1].T @ weighted_backward
    return forward * backward, pair_weights * exp_transitions


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    *,
    epochs: int = 12,
    batch_size: int = 100,
    weight_decay: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised log-likelihood with AdaGrad over mini-batches of sequences.

    ``features`` holds each token's active feature indices. Returns the emission weights, whose
    ``shape`` is ``(num_features, num_labels)``, and the transition scores.
    """
    num_features, num_labels = shape
    parameters = np.zeros((num_features + num_labels, num_labels))
    weights = parameters[:num_features]
    transitions = parameters[num_features:]
    squared_grad_sum = np.full_like(parameters, 1.0)
    for start in [*range(0, len(offsets) - 1, batch_size)] * epochs:
        bounds = offsets[start : start + batch_size + 1]
        batch_features, targets = (
            features[bounds[0] : bounds[-1]],
            labels[bounds[0] : bounds[-1]],
        )
        bounds = bounds - bounds[0]
        emission_grad, transition_grad = forward_backward(
            weights[batch_features].sum(axis=1), transitions, bounds
        )
        emission_grad[np.arange(len(targets)), targets] -= 1
        non_start_tokens = np.setdiff1d(np.arange(len(targets)), bounds)
        np.subtract.at(
            transition_grad,
            (targets[non_start_tokens - 1], targets[non_start_tokens]),
            1,
        )
        weight_grads = [
            np.bincount(
                batch_features.ravel(),
                column.repeat(batch_features.shape[1]),
                num_features,
            )
            for column in emission_grad.T
        ]
        gradient = (
            np.vstack([np.column_stack(weight_grads), transition_grad])
            + weight_decay * parameters
        )
        squared_grad_sum += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions
