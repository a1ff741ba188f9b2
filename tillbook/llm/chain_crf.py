"""A linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

A label sequence's score is the sum of the emission scores at its good positions and its transition
weights. With two labels, each forward or backward message is a single log-odds value. Message
passing is vectorised across sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class ChainCrf(NamedTuple):
    """CRF parameters: feature weights for the good label, and transition weights ``[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each position is good, given its full sequence."""
        forward, backward = _forward_backward(
            features @ self.weights, self.transitions, bounds
        )
        return _sigmoid(forward + backward)


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, l2_penalty: float
) -> ChainCrf:
    """Fit a CRF to `labels` by maximum likelihood with L2 regularisation."""

    def unpack(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(unpack(params), features, labels, bounds)
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    return unpack(_minimise(objective, np.zeros(features.shape[1] + 4)))


def log_loss(
    crf: ChainCrf, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient (feature weights, then transitions)."""
    emissions = features @ crf.weights
    forward, backward = _forward_backward(emissions, crf.transitions, bounds)
    has_next = np.ones(len(labels) + 1, bool)
    has_next[bounds] = False
    has_next = has_next[1:]
    left = np.flatnonzero(has_next)

    # Compute the log partition function as a sum of one term per position.
    (bad_to_bad, _), (good_to_bad, _) = crf.transitions
    log_partition = np.logaddexp(bad_to_bad, forward[left] + good_to_bad).sum()
    log_partition += np.logaddexp(0, forward[~has_next]).sum()
    observed_counts = np.bincount(2 * labels[left] + labels[left + 1], minlength=4)
    loss = (
        log_partition - emissions @ labels - observed_counts @ crf.transitions.ravel()
    )

    alpha = forward[left]
    beta = (emissions + backward)[left + 1]
    pair_scores = np.stack([np.zeros_like(beta), beta, alpha, alpha + beta])
    pair_scores += crf.transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    residuals = _sigmoid(forward + backward) - labels
    return loss, np.concatenate(
        [residuals @ features, expected_counts - observed_counts]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages at each position, as log-odds of the good label.

    Only the forward message includes the position's own emission score.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    first_positions = bounds[:-1][longest_first]
    last_positions = bounds[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    forward = emissions.astype(np.float64)
    backward = np.zeros(len(emissions))
    for step, num_active in enumerate(active_counts, 1):
        idx = first_positions[:num_active] + step
        forward[idx] += _propagate_log_odds(forward[idx - 1], transitions)
        idx = last_positions[:num_active] - step
        backward[idx] = _propagate_log_odds(
            emissions[idx + 1] + backward[idx + 1], transitions.T
        )
    return forward, backward


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    to_good = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return to_good - np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    history_size: int = 10,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        if -(gradient @ step) <= tolerance * max(value, 1):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-history_size:]
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(history: list, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
