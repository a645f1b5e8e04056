"""A linear-chain conditional random field with two tags, over a batch of concatenated sequences.

With two tags, a forward message is a scalar (the odds of tag 1) and each step applies a linear
fractional transformation to it. These transformations compose, so all messages are computed with a
vectorised parallel scan, regardless of sequence length.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_LOG_ODDS = 30.0


class LinearChainCrf:
    """Forward-backward inference, given each token's log odds of tag 1 as `scores`.

    `coupling` is the 1 -> 1 transition weight; with two tags, the other transition weights only
    shift the scores. `is_start` marks the first token of each sequence.
    """

    def __init__(self, scores: np.ndarray, coupling: float, is_start: np.ndarray):
        self._odds = np.exp(_clip_log_odds(scores))
        self._stay = np.exp(_clip_log_odds(coupling))
        self._starts = is_start
        self._forward = self._messages(self._odds, is_start)
        self._backward = self._messages(self._odds[::-1], np.roll(is_start, -1)[::-1])[
            ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return each token's probability of tag 1, given its whole sequence."""
        odds = self._forward * self._backward / self._odds
        return odds / (1 + odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and its predecessor both have tag 1."""
        prev_forward = np.roll(self._forward, 1) * ~self._starts
        backward = self._backward
        joint = prev_forward * backward * self._stay
        return joint / (1 + prev_forward + backward + joint)

    def log_normalizers(self) -> np.ndarray:
        """Return per-token terms that sum to the log partition function of each sequence."""
        return np.log1p(self._forward)

    def _messages(self, odds: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        has_previous = (~is_start).astype(float)
        return _solve_recurrence(odds * self._stay * has_previous, odds, has_previous)


def _clip_log_odds(log_odds: np.ndarray | float) -> np.ndarray:
    return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1), x[0] = b[0], by odd-even reduction."""
    x = b.copy()
    if len(x) > 1:
        (a0, a1), (b0, b1), (c0, c1) = ((v[:-1:2], v[1::2]) for v in (a, b, c))
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x_prev = x[1:-1:2]
        x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling that maximise penalised conditional likelihood.

    `features` holds feature indices, with one row per template and one column per token.
    """
    n_features = int(features.max(initial=-1)) + 1
    pair_tags = tags * np.roll(tags, 1) * ~is_start

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = params[n_features:]
        scores = params[features].sum(axis=0) + bias
        crf = LinearChainCrf(scores, coupling, is_start)
        gold_scores = tags * _clip_log_odds(scores) + pair_tags * _clip_log_odds(
            coupling
        )
        residuals = sample_weights * (crf.marginals() - tags)
        feature_gradient = sum(
            np.bincount(row, residuals, n_features) for row in features
        )
        coupling_gradient = _dot(sample_weights, crf.pair_marginals() - pair_tags)
        loss = _dot(sample_weights, crf.log_normalizers() - gold_scores)
        return loss, np.append(feature_gradient, [residuals.sum(), coupling_gradient])

    # Precondition by frequency: the loss has far higher curvature along frequent features.
    feature_counts = sum(
        np.bincount(row, sample_weights, n_features) for row in features
    )
    positive_weight = _dot(sample_weights, tags)
    frequency = np.append(feature_counts, [sample_weights.sum(), positive_weight])
    solution = minimize_lbfgs(
        objective,
        l2_penalty + frequency * positive_weight / sample_weights.sum(),
        l2_penalty,
    )
    return solution[:n_features], *map(float, solution[n_features:])


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    l2_penalty: float,
    max_iterations: int = 60,
) -> np.ndarray:
    """Minimise an L2-penalised convex loss by L-BFGS from zero, given a Hessian diagonal estimate."""

    def penalised_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        raw_loss, raw_gradient = objective(x)
        return raw_loss + l2_penalty * _dot(x, x) / 2, raw_gradient + l2_penalty * x

    params = np.zeros(len(hessian_diag))
    loss, gradient = penalised_objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history, hessian_diag)
        while (trial := penalised_objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ) + 1e-9:
            step /= 4
        if loss - trial[0] <= 1e-5 * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_diff))
        result -= alphas[-1] * grad_diff
    result /= hessian_diag
    if history:
        step, grad_diff = history[-1]
        result *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff / hessian_diag)
    else:
        result /= max(np.abs(result).max(), 1)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(grad_diff, result) / _dot(step, grad_diff)) * step
    return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid `@`: it starts a BLAS thread pool that busy-waits on cores needed by Spark tasks.
    return float(np.einsum("i,i", a, b))
