"""Gradient-boosted trees for two classes, kept as flat numpy arrays.

A tree of depth d is stored as a full binary tree: node i has children 2i+1 and 2i+2, so all rows
walk down one level with a single vectorised step. A node that is not split sends every row left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss.

    ``monotonic`` holds +1, -1 or 0 for each feature: the probability never falls, never rises, or
    may do either as the feature grows. A split that breaks this is not considered, and the
    children's values are kept on their own side of the middle, so deeper splits cannot break it.
    """
    n, width = rows.shape
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    if not n:
        return Trees(feature, threshold, value, base)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, j]) for j, e in enumerate(edges)], 1)
    margin = np.full(n, base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        members, bounds = {0: np.arange(n)}, {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            mine, (low, high) = members.pop(node), bounds.pop(node)
            if node >= inner:
                leaf = slope[mine].sum() / (weight[mine].sum() + penalty)
                value[tree, node - inner] = rate * np.clip(leaf, low, high)
                margin[mine] += value[tree, node - inner]
                continue
            best, middle, goes_right = 1e-6, None, np.zeros(len(mine), bool)
            for j in range(width):
                size = len(edges[j]) + 1
                left_s = np.bincount(binned[mine, j], slope[mine], size).cumsum()
                left_w = np.bincount(binned[mine, j], weight[mine], size).cumsum()
                right_s, right_w = left_s[-1] - left_s[:-1], left_w[-1] - left_w[:-1]
                whole = left_s[-1] ** 2 / (left_w[-1] + penalty)
                left_s, left_w = left_s[:-1], left_w[:-1]
                left, right = left_s / (left_w + penalty), right_s / (right_w + penalty)
                gain = left_s * left + right_s * right - whole
                gain = np.where((right - left) * monotonic[j] >= 0, gain, 0)
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best = gain[k]
                    feature[tree, node], threshold[tree, node] = j, edges[j][k]
                    goes_right = binned[mine, j] > k
                    middle = float(np.clip((left[k] + right[k]) / 2, low, high)) * abs(monotonic[j])
                    side = monotonic[j]
            left_bound = right_bound = (low, high)
            if middle is not None and side:
                below, above = (low, middle), (middle, high)
                left_bound, right_bound = (below, above) if side > 0 else (above, below)
            members[2 * node + 1], members[2 * node + 2] = mine[~goes_right], mine[goes_right]
            bounds[2 * node + 1], bounds[2 * node + 2] = left_bound, right_bound
    return Trees(feature, threshold, value, base)
