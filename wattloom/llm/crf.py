"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

A tag sequence y scores sum(emissions[t] * y[t]) + transition_weight * sum(y[t - 1] * y[t]). With
two tags, any transition matrix can be reduced to this form. Multiple texts are concatenated into
one chain, with no transition term across text boundaries.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip log-odds so that products of a few odds stay well within float64 range.
_MAX_LOG_ODDS = 40.0


class Marginals(NamedTuple):
    """The result of the forward-backward algorithm."""

    tagged: np.ndarray
    """For each token, the probability of tag 1."""
    pairs: float
    """The expected number of adjacent token pairs in which both have tag 1."""
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transition_weight: float, has_previous: np.ndarray
) -> Marginals:
    """Compute exact marginals. `has_previous[t]` is true if tokens t - 1 and t share a text."""
    unary = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pairwise = np.where(
        has_previous,
        np.exp(np.clip(transition_weight, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
        1.0,
    )
    forward = _compute_forward_odds(unary, pairwise)
    backward = _compute_forward_odds(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
    odds = forward * backward / unary
    pair_odds = pairwise[1:] * forward[:-1] * backward[1:]
    expected_pairs = (pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds))[
        has_previous[1:]
    ].sum()
    return Marginals(
        odds / (1 + odds), float(expected_pairs), float(np.log1p(forward).sum())
    )


def _compute_forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the odds of tag 1 at each token from the potentials up to and including that token.

    Each step is a 2 x 2 matrix, so steps compose by multiplication. The chain is split into about
    sqrt(n) blocks and scanned twice, vectorized across blocks: first to compute each block's
    matrix, then to propagate the odds carried over from the preceding blocks. One very long text
    costs no more than many short ones.
    """
    n_tokens = len(unary)
    block_size = math.isqrt(n_tokens) + 1
    unary, pairwise = (
        np.pad(values, (0, block_size * block_size - n_tokens), constant_values=1)
        .reshape(block_size, block_size)
        .T.copy()
        for values in (unary, pairwise)
    )
    alpha0, alpha1 = np.eye(2)[:, :, None].repeat(block_size, axis=2)
    for step in range(block_size):
        alpha0, alpha1 = alpha0 + alpha1, unary[step] * (
            alpha0 + pairwise[step] * alpha1
        )
        alpha0, alpha1 = alpha0 / alpha0[0], alpha1 / alpha0[0]
    initial_odds = [0.0]
    for (a, b), (c, d) in zip(alpha0.T.tolist(), alpha1.T.tolist(), strict=True):
        initial_odds.append((c + d * initial_odds[-1]) / (a + b * initial_odds[-1]))
    odds = np.array(initial_odds[:-1])
    result = np.empty((block_size, block_size))
    for step in range(block_size):
        odds = result[step] = unary[step] * (1 + pairwise[step] * odds) / (1 + odds)
    return result.T.ravel()[:n_tokens]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS. `objective` returns the loss and its gradient.

    `hessian_diag` is an estimate of the Hessian's diagonal. Stops when a step's relative
    improvement in the loss is at most `tolerance`.
    """
    x, history = x0, deque(maxlen=8)
    loss, gradient = objective(x)
    while True:
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        direction = direction / hessian_diag
        if history:
            delta_x, delta_grad = history[-1]
            direction *= (
                delta_x @ delta_grad / (delta_grad @ (delta_grad / hessian_diag))
            )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )

        for step in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x + step * direction)
            if new_loss <= loss + 1e-4 * step * (gradient @ direction):
                break
        if not loss - new_loss > tolerance * max(abs(loss), 1.0):
            return x + step * direction if new_loss < loss else x
        history.append((step * direction, new_gradient - gradient))
        x = x + step * direction
        loss = new_loss
        gradient = new_gradient
