"""Linear-chain labelling of many sequences at once, for use inside Python workers.

Sequences lie one after another in one array; ``offsets`` holds where each
begins and, last, where the final one ends. All sequences advance together, so
the cost of a step is shared by every sequence that is long enough to take it.
"""

from __future__ import annotations

import numpy as np


def _lanes(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the sequences, longest first, and how many have more than t items, for each t."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    return offsets[:-1][order], len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")


def viterbi(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label of each item: ``scores`` is (items, labels), ``moves`` the score of (from, to)."""
    starts, active = _lanes(offsets)
    labels = np.zeros(len(scores), np.int64)
    if not len(active):
        return labels
    came = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    best = scores[starts[: active[0]]].astype(np.float64)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        options = best[: len(at), :, None] + moves
        came[at] = options.argmax(1)
        best[: len(at)] = options.max(1) + scores[at]
    state = best.argmax(1)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        labels[at] = state[: len(at)]
        state[: len(at)] = came[at, state[: len(at)]]
    labels[starts[: active[0]]] = state
    return labels


def marginals(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label at each item, and the expected number of each (from, to) move.

    Both follow from forward and backward sums over all labellings.
    """
    starts, active = _lanes(offsets)
    weights = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64)
    step = np.exp(moves - moves.max())
    ahead, behind = weights.copy(), np.ones_like(weights)
    counts = np.zeros_like(step)
    if not len(active):
        return ahead, counts
    ahead[starts[: active[0]]] /= ahead[starts[: active[0]]].sum(1, keepdims=True)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        here = (ahead[at - 1] @ step) * weights[at]
        ahead[at] = here / here.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = weights[at] * behind[at]
        there = after @ step.T
        both = ahead[at - 1, :, None] * step * after[:, None, :]
        counts += (both / both.sum((1, 2), keepdims=True)).sum(0)
        behind[at - 1] = there / there.sum(1, keepdims=True)
    shares = ahead * behind
    return shares / shares.sum(1, keepdims=True), counts


def learn_field(
    cells: np.ndarray, first: np.ndarray, labels: np.ndarray, offsets: np.ndarray, size: int, steps: int = 60, decay: float = 0.1
) -> tuple[np.ndarray, float, np.ndarray]:
    """The conditional random field over two labels that makes ``labels`` most likely: weights, bias and (from, to) moves.

    ``cells`` are the features, below ``size``, of all items, and ``first``
    the place of each item's first one; every item needs one at least. Weights
    and bias speak for label 1. They are found by gradient steps that are
    scaled per weight (Adam); ``decay`` keeps them small.
    """
    x, slope, spread = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)  # the weights, the bias and the moves
    used = np.append(np.unique(cells), np.arange(size, size + 5))
    if not len(labels):
        return x[:size].astype(np.float32), 0.0, np.zeros((2, 2))
    inside = np.ones(len(labels), bool)
    inside[offsets[:-1][np.diff(offsets) > 0]] = False
    at = np.flatnonzero(inside)
    seen = np.bincount(labels[at - 1] * 2 + labels[at], minlength=4)
    counts = np.diff(np.append(first, len(cells)))
    x[size] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for step in range(1, steps + 1):
        scores = np.zeros((len(labels), 2))
        scores[:, 1] = np.add.reduceat(x[cells], first) + x[size]
        shares, moves = marginals(scores, offsets, x[size + 1 :].reshape(2, 2))
        miss = shares[:, 1] - labels
        gradient = np.bincount(cells, weights=np.repeat(miss, counts), minlength=size + 5)
        gradient[size] = miss.sum()
        gradient[size + 1 :] = moves.ravel() - seen
        gradient = (gradient + decay * x)[used]
        slope[used] = 0.9 * slope[used] + 0.1 * gradient
        spread[used] = 0.99 * spread[used] + 0.01 * gradient**2
        x[used] -= 0.2 * (slope[used] / (1 - 0.9**step)) / (np.sqrt(spread[used] / (1 - 0.99**step)) + 1e-6)
    return x[:size].astype(np.float32), float(x[size]), x[size + 1 :].reshape(2, 2)
