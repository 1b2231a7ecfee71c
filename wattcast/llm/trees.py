"""Gradient-boosted trees for two classes, with monotonic constraints, in numpy.

Made for a bounded sample of rows with a dozen numbers each. A fitted model is
a set of flat node arrays, which score many rows at once and travel with a
Spark task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Nodes of all trees. A leaf is its own child; ``root`` has each tree's first node."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    root: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row; a missing number (NaN) counts as large."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.root:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[node]] <= self.threshold[node], self.below[node], self.above[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, rising: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, penalty: float = 1.0
) -> Trees:
    """Fit to ``labels`` (0 or 1) by second-order boosting on the logistic loss.

    The score never falls when a feature listed in ``rising`` grows: a split on
    it must have the larger value above, and the middle between the two sides
    bounds all leaves below them. Without rows of both classes the model is a
    constant, 0 if there are no rows.
    """
    share = (labels.sum() + 1e-6) / (len(labels) + 1e-3) if len(labels) else 1e-9
    base = float(np.log(share / max(1 - share, 1e-9)))
    nodes: list[list[float]] = []
    roots = []
    if len(np.unique(labels)) == 2:
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(rows.shape[1])]
        binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], 1)
        total = np.full(len(rows), base)

        def grow(at: np.ndarray, level: int, low: float, high: float) -> int:
            g, h = slope[at], curve[at]
            leaf = lambda gs, hs: np.clip(-gs / (hs + penalty), low, high)
            gain_of = lambda gs, hs: -(gs * leaf(gs, hs) + 0.5 * (hs + penalty) * leaf(gs, hs) ** 2)
            number, own = len(nodes), float(leaf(g.sum(), h.sum()))
            nodes.append([0, np.inf, number, number, rate * own])
            best = (1e-6, None)
            for f, edge in enumerate(edges if level < depth else []):
                gs, hs, ns = (np.cumsum(np.bincount(binned[at, f], w, len(edge) + 1))[:-1] for w in (g, h, None))
                left, right = leaf(gs, hs), leaf(g.sum() - gs, h.sum() - hs)
                gain = gain_of(gs, hs) + gain_of(g.sum() - gs, h.sum() - hs) - gain_of(g.sum(), h.sum())
                gain[(ns < 5) | (len(at) - ns < 5) | ((f in rising) & (left > right))] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, float(left[k] + right[k]) / 2))
            if best[1] is None:
                leaves[at] = rate * own
                return number
            f, k, middle = best[1]
            under = binned[at, f] <= k
            split = f in rising
            below = grow(at[under], level + 1, low, min(high, middle) if split else high)
            above = grow(at[~under], level + 1, max(low, middle) if split else low, high)
            nodes[number] = [f, float(edges[f][k]), below, above, 0]
            return number

        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve, leaves = p - labels, p * (1 - p), np.zeros(len(rows))
            roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
            total += leaves
    feature, threshold, below, above, value = np.array(nodes, float).reshape(-1, 5).T
    return Trees(feature.astype(int), threshold, below.astype(int), above.astype(int), value, np.array(roots, int), base, depth)
