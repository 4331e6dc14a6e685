"""Gradient-boosted trees for binary classification, stored as flat node arrays.

Training runs on one machine over a bounded sample.  A model is a handful of
numpy arrays, so tasks score whole batches of rows without any loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in one set of arrays.

    ``feature`` is -1 in leaves, whose ``left`` and ``right`` point to the leaf
    itself; so every row can take ``depth`` steps in every tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
    least: float = 5.0,
) -> Trees:
    """Fit trees to the logistic loss on quantile-binned features.

    ``monotone`` holds +1, -1 or 0 per feature: the score may only rise with a
    feature marked +1 and only fall with one marked -1.  A split that breaks
    this is not taken, and both children are held to their own side of the
    split's middle value, so deeper splits cannot break it either.
    ``least`` is the smallest sum of second derivatives in a leaf.
    """
    n, width = x.shape
    monotone = np.zeros(width) if monotone is None else monotone
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots, total = [], np.full(n, base)

    def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        here, g, h = len(nodes), grad[rows].sum(), hess[rows].sum()
        value = float(np.clip(-g / (h + l2), low, high))
        nodes.append([-1, 0.0, here, here, rate * value])
        best = (1e-6, -1, -1, 0.0)
        for j in range(width) if level < depth else ():
            gl = np.cumsum(np.bincount(binned[rows, j], grad[rows], bins))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, j], hess[rows], bins))[:-1]
            vl, vr = np.clip(-gl / (hl + l2), low, high), np.clip(-(g - gl) / (h - hl + l2), low, high)
            gain = gl**2 / (hl + l2) + (g - gl) ** 2 / (h - hl + l2) - g**2 / (h + l2)
            gain[(hl < least) | (h - hl < least) | (monotone[j] * (vr - vl) < 0)] = 0
            k = int(np.argmax(gain))
            if gain[k] > best[0] and k < len(cuts[j]):
                best = (float(gain[k]), j, k, float(vl[k] + vr[k]) / 2)
        _, j, k, middle = best
        if j < 0:
            total[rows] += rate * value
            return here
        side = binned[rows, j] <= k
        below = (low, middle) if monotone[j] > 0 else (middle, high) if monotone[j] < 0 else (low, high)
        above = (middle, high) if monotone[j] > 0 else (low, middle) if monotone[j] < 0 else (low, high)
        left = grow(rows[side], grad, hess, level + 1, *below)
        right = grow(rows[~side], grad, hess, level + 1, *above)
        nodes[here] = [j, float(cuts[j][k]), left, right, 0.0]
        return here

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(n), p - y, p * (1 - p), 0, -np.inf, np.inf))
    flat = np.array(nodes)
    return Trees(
        flat[:, 0].astype(np.int64), flat[:, 1], flat[:, 2].astype(np.int64), flat[:, 3].astype(np.int64), flat[:, 4],
        np.array(roots), depth, base,
    )
