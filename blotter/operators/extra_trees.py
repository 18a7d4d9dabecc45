"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) for importances.

One tree is grown from a whole (bounded) sample: at every node a few random
predictors each get one cut point drawn uniformly between the node's minimum
and maximum, and the cut with the largest Gini decrease is kept. There is no
bootstrap. Nodes split until they are pure or hold one row. The impurity
decrease of every split, weighted by the node's share of rows, is credited
to its predictor; a tree's importances are normalised to sum to 1.
"""

from __future__ import annotations

import math

import numpy as np


def _gini(counts: np.ndarray, n: float) -> float:
    if n <= 0:
        return 0.0
    p = counts / n
    return 1.0 - float(np.dot(p, p))


def tree_importances(x: np.ndarray, y: np.ndarray, n_classes: int, rng: np.random.Generator,
                     max_features: int | None = None) -> np.ndarray:
    """Normalised impurity importances of one extremely randomised tree."""
    n, d = x.shape
    k = max_features or max(1, int(math.sqrt(d)))
    imp = np.zeros(d)
    stack = [np.arange(n)]
    while stack:
        idx = stack.pop()
        m = len(idx)
        if m < 2:
            continue
        counts = np.bincount(y[idx], minlength=n_classes).astype(float)
        if counts.max() == m:
            continue
        parent = _gini(counts, m)
        xs = x[idx]
        lo, hi = xs.min(axis=0), xs.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            continue
        feats = rng.permutation(usable)[:k]
        best = None
        for f in feats:
            cut = rng.uniform(lo[f], hi[f])
            left = xs[:, f] < cut
            nl = int(left.sum())
            if nl == 0 or nl == m:
                continue
            cl = np.bincount(y[idx[left]], minlength=n_classes).astype(float)
            cr = counts - cl
            gain = parent - (nl * _gini(cl, nl) + (m - nl) * _gini(cr, m - nl)) / m
            if best is None or gain > best[0]:
                best = (gain, f, left)
        if best is None:
            continue
        gain, f, left = best
        imp[f] += gain * m / n
        stack.append(idx[left])
        stack.append(idx[~left])
    total = imp.sum()
    return imp / total if total > 0 else imp
