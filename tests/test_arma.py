"""Exact ARMA likelihood and its maximum against the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import arma


def _dense(z, ar, ma):
    """Log likelihood at the best mean and scale, from the covariance of all days."""
    weights = np.zeros(3000)
    for k in range(len(weights)):
        weights[k] = (k == 0) + (ma[k - 1] if 0 < k <= len(ma) else 0) + sum(ar[i] * weights[k - 1 - i] for i in range(min(len(ar), k)))
    n, ones = len(z), np.ones(len(z))
    by_lag = np.array([weights[: len(weights) - k] @ weights[k:] for k in range(n)])
    covariance = by_lag[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    inverse = np.linalg.inv(covariance)
    z = z - (ones @ inverse @ z) / (ones @ inverse @ ones)
    return -0.5 * (n * np.log(2 * np.pi * (z @ inverse @ z) / n) + np.linalg.slogdet(covariance)[1] + n)


@pytest.mark.parametrize("p, q", [(3, 2), (0, 3), (2, 0), (1, 4), (0, 0)])
def test_filter_equals_the_full_covariance(p, q):
    draw = np.random.default_rng(p * 10 + q)
    z = 3 + 0.3 * draw.standard_normal(70).cumsum() + draw.standard_normal(70)
    ar = arma.from_partials(np.tanh(0.6 * draw.normal(size=(6, p))))
    ma = -arma.from_partials(np.tanh(0.6 * draw.normal(size=(6, q))))
    got = arma.log_likelihood(arma.scaled_errors(z, ar, ma))
    assert np.allclose(got, [_dense(z, a, m) for a, m in zip(ar, ma)], atol=1e-4)


def test_fit_is_a_maximum_and_larger_orders_are_no_worse():
    draw = np.random.default_rng(2)
    shocks = draw.standard_normal(161)
    z = np.zeros(160)
    for t in range(160):
        z[t] = 0.7 * z[t - 1] + shocks[t + 1] - 0.4 * shocks[t]
    orders = [(p, q) for p in range(3) for q in range(3)]
    fit, ar, ma = arma.fit_orders(z, orders)
    assert np.allclose(fit, [_dense(z, a, m) for a, m in zip(ar, ma)], atol=1e-2)
    by_order = dict(zip(orders, fit))
    assert all(by_order[a] <= by_order[b] + 1e-3 for a in orders for b in orders if a[0] <= b[0] and a[1] <= b[1])
    # No ARMA(1, 1) on a fine grid is likelier.
    grid = np.linspace(-0.99, 0.99, 100)
    a, m = (x.reshape(-1, 1) for x in np.meshgrid(grid, grid))
    assert arma.log_likelihood(arma.scaled_errors(z, a, m)).max() <= by_order[1, 1] + 1e-3
