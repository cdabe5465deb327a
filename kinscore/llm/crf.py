"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels 0 and 1.

Sequences are passed as a single feature matrix plus offsets. Each step is vectorized across all sequences in a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. ``features @ weights`` is the emission score of label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2: float = 1.0,
    ) -> LinearChainCRF:
        """Maximize the log-likelihood of the labeled sequences, minus ``l2 / 2`` times the squared parameter norm."""

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[4:], params[:4].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels, offsets)
            scale = max(len(labels), 1)
            return (loss + l2 / 2 * params @ params) / scale, (
                gradient + l2 * params
            ) / scale

        return build_model(_minimize_bfgs(objective, np.zeros(4 + features.shape[1])))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its entire sequence."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        beliefs = forward + emissions + backward
        return np.exp(beliefs[:, 1] - np.logaddexp(*beliefs.T))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the transitions, then the weights."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        beliefs = forward + emissions + backward
        log_z = np.logaddexp(*beliefs.T)
        starts = offsets[:-1][np.diff(offsets) > 0]
        non_starts = np.delete(np.arange(len(labels)), starts)
        pair_scores = (
            (forward + emissions)[non_starts - 1, :, None]
            + self.transitions
            + (emissions + backward)[non_starts, None, :]
        )
        expected_counts = (
            np.exp(pair_scores - log_z[non_starts, None, None]).sum(axis=0).ravel()
        )
        observed_counts = np.bincount(
            2 * labels[non_starts - 1] + labels[non_starts], minlength=4
        )
        loss = (
            log_z[starts].sum()
            - emissions[:, 1] @ labels
            - self.transitions.ravel() @ observed_counts
        )
        return loss, np.concatenate(
            [
                expected_counts - observed_counts,
                (np.exp(beliefs[:, 1] - log_z) - labels) @ features,
            ]
        )

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return log-space emission scores, forward messages and backward messages, indexed by (position, label)."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        lengths = np.diff(offsets)
        forward = _pass_messages(emissions, self.transitions, offsets[:-1], lengths, 1)
        return (
            emissions,
            forward,
            _pass_messages(emissions, self.transitions.T, offsets[1:] - 1, lengths, -1),
        )


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Pass log-sum-exp messages along sequences of the given ``lengths``, starting at ``positions``."""
    messages = np.zeros_like(emissions)
    while (has_next := lengths > 1).any():
        positions = positions[has_next]
        lengths = lengths[has_next] - 1
        prev_scores = messages[positions] + emissions[positions]
        positions = positions + step
        messages[positions] = np.logaddexp(
            prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
        )
    return messages


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a strictly convex function of a few dozen parameters using BFGS with backtracking line search."""
    (value, gradient), inverse_hessian = objective(params), np.eye(len(params))
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) <= 0:
            break
        correction = np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            correction @ inverse_hessian @ correction.T
            + np.outer(step, step) / curvature
        )
        params, (value, gradient) = params + step, trial
    return params
