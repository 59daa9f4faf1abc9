"""A two-state linear-chain conditional random field (CRF), vectorized over many chains.

Chains are concatenated into flat arrays, with a boolean mask (``is_start``, or the ``first`` field) marking where each
begins. ``scores`` holds each position's emission score for state 1 relative to state 0, and ``transitions[i, j]`` is
the score of a transition from state i to state j.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from natalytics.llm.text import counts_to_offsets
from natalytics.models.augmentation import ConvergenceWarning

# Probabilities saturate in double precision beyond this score, and clipping to it keeps products of odds finite.
_MAX_SCORE = 100.0


def mark_chain_starts(lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first position of each chain. Empty chains occupy no positions."""
    offsets = counts_to_offsets(lengths)
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)``, starting from x = 0.

    Two consecutive steps compose into one of the same form, so the sequence can be halved recursively (a parallel
    prefix scan). This takes O(log n) array operations, regardless of the length of any single chain.
    """
    if len(a) <= 1:
        return b
    (a1, b1, c1), (a2, b2, c2) = (
        [coef[half] for coef in (a, b, c)]
        for half in (slice(0, -1, 2), slice(1, None, 2))
    )
    scale = 1 / (c2 * b1 + 1)
    x = b.copy()
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def _compute_forward_odds(
    odds: np.ndarray, is_start: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the odds of state 1 at each position, given the observations up to and including it."""
    (_, w01), (w10, w11) = weights / weights[0, 0]
    return _solve_recurrence(
        odds * np.where(is_start, 0, w11),
        odds * np.where(is_start, 1, w01),
        np.where(is_start, 0, w10),
    )


@dataclass(frozen=True)
class ForwardBackwardResult:
    """The result of the forward-backward algorithm, expressed as odds of state 1."""

    odds: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    first: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
    ) -> ForwardBackwardResult:
        """Run the forward and backward passes."""
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        weights = np.exp(transitions)
        backward = _compute_forward_odds(
            odds[::-1], np.roll(is_start, -1)[::-1], weights.T
        )[::-1]
        return cls(
            odds,
            _compute_forward_odds(odds, is_start, weights),
            backward,
            is_start,
            weights,
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given its entire chain."""
        odds_product = self.forward * self.backward
        return odds_product / (odds_product + self.odds)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all chains."""
        is_end = np.roll(self.first, -1)
        return np.log(
            np.where(
                is_end,
                1 + self.forward,
                self.weights[0, 0] + self.weights[1, 0] * self.forward,
            )
        ).sum()

    def expected_transitions(self) -> np.ndarray:
        """Return the 2x2 matrix of expected transition counts."""
        positions = np.flatnonzero(~self.first)
        ones = np.ones(len(positions))
        alpha = np.stack([ones, self.forward[positions - 1]])
        beta = np.stack([ones, self.backward[positions]])
        return self.weights * (
            alpha / (alpha * (self.weights @ beta)).sum(axis=0) @ beta.T
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, starting from zero. ``objective`` returns (loss, gradient)."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= np.dot(*history[-1]) / np.square(history[-1][1]).sum()
        for param_delta, grad_delta in history:
            direction += param_delta * (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            )
        direction /= max(1.0, np.abs(direction).max())
        while (expected_decrease := -(gradient @ direction)) > 1e-6 * (1 + abs(loss)):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return params
        history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    warnings.warn(
        f"the field has not converged in {steps} steps",
        ConvergenceWarning,
        stacklevel=3,
    )
    return params


@dataclass(frozen=True)
class TrainingBatch:
    """A batch of complete chains with their 0/1 labels in ``states``.

    ``score`` is the linear map from feature weights to per-position scores, and ``gather`` is its transpose.
    """

    score: Callable[[np.ndarray], np.ndarray]
    gather: Callable[[np.ndarray], np.ndarray]
    states: np.ndarray
    first: np.ndarray

    def observed(self) -> np.ndarray:
        """Return the observed sufficient statistics: feature totals in state 1, then the four transition counts."""
        positions = np.flatnonzero(~self.first)
        transition_counts = np.bincount(
            2 * self.states[positions - 1] + self.states[positions], minlength=4
        )
        return np.concatenate(
            [self.gather(self.states.astype(float)), transition_counts]
        )

    def expected(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log partition function and the expected value of `observed` under ``params``.

        ``params`` holds the feature weights, followed by the four transition scores.
        """
        scores = self.score(params[:-4])
        posterior = ForwardBackwardResult.of(
            scores, self.first, params[-4:].reshape(2, 2)
        )
        expected_stats = np.concatenate(
            [
                self.gather(posterior.marginals()),
                posterior.expected_transitions().ravel(),
            ]
        )
        return (
            posterior.log_partition() + np.maximum(scores - _MAX_SCORE, 0).sum(),
            expected_stats,
        )


def fit_crf(
    batches: Sequence[TrainingBatch],
    penalty: float,
    steps: int = 1000,
    enclosed: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weights and transition scores that maximize the L2-regularized likelihood of all batches.

    Batches are evaluated one at a time, so the largest determines the working memory. Emits a `ConvergenceWarning`
    if the fit does not converge within ``steps`` iterations. With ``enclosed``, each chain is treated as padded with
    state 0 on both sides, so a run of state 1 scores the same at a boundary as in the interior. In that case only the
    1 -> 1 transition score is learned.
    """
    observed = sum(batch.observed() for batch in batches)
    is_trainable = np.ones(len(observed), bool)
    is_trainable[-4:-1] = not enclosed

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = (penalty / 2 * params - observed) @ params
        gradient = penalty * params - observed
        for batch in batches:
            log_partition, expected = batch.expected(params)
            loss = loss + log_partition
            gradient = gradient + expected
        return loss, gradient * is_trainable

    best_params = _minimize_lbfgs(objective, len(observed), steps)
    return best_params[:-4], best_params[-4:].reshape(2, 2)
