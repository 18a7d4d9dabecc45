"""Exact Gaussian likelihood of ARMA models by a state-space filter, and its maximum for many orders at a time.

The filter predicts each value from those before it. An error divided by the
deviation that the model expects of it is an independent draw, so the errors
alone give the likelihood. The mean and the variance of the shocks have closed
forms for given coefficients. After a while the expected deviation no longer
changes, and the errors follow from a short recursion.

Coefficients are searched as partial correlations between -1 and 1, which are
exactly the stationary and invertible models. Orders are fitted side by side:
their coefficients, and those slightly changed to see the slope, are rows of one
array that goes through the filter once.
"""

from __future__ import annotations

import numpy as np

#: The filter counts as settled when its error variance is this close to that of the shocks.
SETTLED = 1e-7


def from_partials(partials: np.ndarray) -> np.ndarray:
    """Coefficients of the autoregressions (rows) that have these partial autocorrelations."""
    out = np.zeros_like(partials)
    for k in range(partials.shape[1]):
        last = partials[:, k: k + 1]
        out[:, :k] -= last * out[:, :k][:, ::-1]
        out[:, k: k + 1] = last
    return out


def _start(ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """AR coefficients padded to the state's size, weights of a shock in the state, and the stationary covariance."""
    rows, size = len(ar), max(ar.shape[1], ma.shape[1] + 1)
    padded, shock = np.zeros((rows, size)), np.zeros((rows, size))
    padded[:, : ar.shape[1]], shock[:, 0], shock[:, 1: ma.shape[1] + 1] = ar, 1, ma
    step = np.zeros((rows, size, size))
    step[:, :, 0] = padded
    step[:, np.arange(size - 1), np.arange(1, size)] = 1
    # Doubling: each round adds as many past shocks as all rounds before.
    covariance = shock[:, :, None] * shock[:, None, :]
    for _ in range(60):
        more = step @ covariance @ step.transpose(0, 2, 1)
        covariance = covariance + more
        if (np.abs(more).max(axis=(1, 2)) <= 1e-13 * np.abs(covariance).max(axis=(1, 2))).all():
            break
        step = step @ step
    return padded, shock, covariance


def scaled_errors(z: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Per row of coefficients, errors whose sum of squares is least where the likelihood is greatest.

    These are the one-step errors at the best mean over their expected deviations,
    times the geometric mean of the deviations.
    """
    rows, n, p, q = len(ar), len(z), ar.shape[1], ma.shape[1]
    # The second column filters a constant, which gives the mean.
    series = np.column_stack([z, np.ones(n)])
    own = np.repeat(series[:, None, :], rows, axis=1)
    for i in range(1, p + 1):
        own[i:] -= ar[:, i - 1, None] * series[:-i, None, :]
    errors, variance = np.empty((n, rows, 2)), np.ones((n, rows))
    padded, shock, covariance = _start(ar, ma)
    added = shock[:, :, None] * shock[:, None, :]
    state = np.zeros((rows, padded.shape[1], 2))
    backwards = ma.T[::-1, :, None]
    active, settled = np.arange(rows), np.empty(0, int)
    for t in range(n):
        if len(settled) == rows:
            errors[t] = own[t] - (backwards * errors[t - q: t]).sum(axis=0)
            continue
        if len(settled):
            errors[t, settled] = own[t, settled] - (backwards[:, settled] * errors[t - q: t, settled]).sum(axis=0)
        f = covariance[:, 0, 0]
        error = series[t] - state[:, 0]
        errors[t, active], variance[t, active] = error, f
        # Once a value is seen, only the rest of the state is uncertain, and it moves up by one place.
        gain = covariance[:, 1:, 0] / f[:, None]
        moved = padded[:, :, None] * series[t]
        moved[:, :-1] += state[:, 1:] + gain[:, :, None] * error[:, None, :]
        rest = covariance[:, 1:, 1:] - gain[:, :, None] * covariance[:, 0, None, 1:]
        state, covariance = moved, added.copy()
        covariance[:, :-1, :-1] += rest
        if t + 1 >= max(p, q):
            going = covariance[:, 0, 0] > 1 + SETTLED
            if not going.all():
                settled = np.append(settled, active[~going])
                active, padded, added, covariance, state = (x[going] for x in (active, padded, added, covariance, state))
    scaled = errors / np.sqrt(variance)[:, :, None]
    mean = (scaled[:, :, 0] * scaled[:, :, 1]).sum(axis=0) / (scaled[:, :, 1] ** 2).sum(axis=0)
    return ((scaled[:, :, 0] - mean * scaled[:, :, 1]) * np.exp(0.5 * np.log(variance).mean(axis=0))).T


def log_likelihood(errors: np.ndarray) -> np.ndarray:
    """The greatest log likelihood over mean and shock variance, from ``scaled_errors``."""
    n = errors.shape[1]
    return -0.5 * n * (np.log(2 * np.pi * (errors ** 2).sum(axis=1) / n) + 1)


def to_partials(coefficients: np.ndarray, most: float = 0.97) -> np.ndarray:
    """Partial autocorrelations of an autoregression, each cut to ``most`` so that it is stationary."""
    rest, out = coefficients.copy(), np.zeros(len(coefficients))
    for k in range(len(rest) - 1, -1, -1):
        out[k] = np.clip(rest[k], -most, most)
        rest = (rest[:k] + out[k] * rest[:k][::-1]) / (1 - out[k] ** 2)
    return out


def regressed(z: np.ndarray, orders: list[tuple[int, int]], long: int = 20) -> np.ndarray:
    """First estimates by regression on past values and past shocks, as partial correlations (AR, then MA) per order.

    The shocks are the errors of a long autoregression.
    """
    p, q = max(p for p, _ in orders), max(q for _, q in orders)
    lags = [z[long - i: len(z) - i] for i in range(long + 1)]
    past, target = np.column_stack([np.ones(len(lags[0])), *lags[1:]]), lags[0]
    shocks = target - past @ np.linalg.lstsq(past, target, rcond=None)[0]
    columns = np.column_stack([past[q:, : p + 1], *(shocks[q - j: len(shocks) - j] for j in range(1, q + 1))])
    square, product = columns.T @ columns, columns.T @ target[q:]
    out = np.zeros((len(orders), p + q))
    for i, (a, b) in enumerate(orders):
        at = [0, *range(1, a + 1), *range(p + 1, p + 1 + b)]
        found = np.linalg.lstsq(square[np.ix_(at, at)], product[at], rcond=None)[0]
        out[i, :a], out[i, p: p + b] = to_partials(found[1: a + 1]), to_partials(-found[a + 1:])
    return out


def likelihoods(z: np.ndarray, partials: np.ndarray, p: int) -> np.ndarray:
    """Log likelihood per row of partial correlations, the first ``p`` of which are of the AR part."""
    return log_likelihood(scaled_errors(z, from_partials(partials[:, :p]), -from_partials(partials[:, p:])))


def fit_orders(z: np.ndarray, orders: list[tuple[int, int]], steps: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood and coefficients (AR, MA) of the best model found for each (p, q), by damped Gauss-Newton steps.

    An order starts from its regression, and a second time from the best smaller
    one if that is likelier, so a larger order is never worse.
    """
    p, q = max(p for p, _ in orders), max(q for _, q in orders)
    used = np.array([[i < a for i in range(p)] + [i < b for i in range(q)] for a, b in orders])
    width, n_orders, shift = p + q, len(orders), 1e-5

    def errors(values: np.ndarray) -> np.ndarray:
        partials = np.tanh(values)
        return scaled_errors(z, from_partials(partials[:, :p]), -from_partials(partials[:, p:]))

    def improved(values: np.ndarray, tried_orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, at = values.copy(), errors(values)
        damping, live = np.full(n_orders, 1e-2), np.flatnonzero(tried_orders & used.any(axis=1))
        for _ in range(steps):
            if not len(live):
                break
            order_of, place = np.nonzero(used[live])
            moved = values[live][order_of]
            moved[np.arange(len(place)), place] += shift
            slopes = np.zeros((len(live), width, len(z)))
            slopes[order_of, place] = (errors(moved) - at[live][order_of]) / shift
            square = slopes @ slopes.transpose(0, 2, 1)
            size = np.einsum("oii->oi", square).copy()
            square[:, range(width), range(width)] += (damping[live, None] * size + 1e-9 * size.max(axis=1, keepdims=True)
                                                      + ~used[live])
            step = np.linalg.solve(square, slopes @ at[live][:, :, None])[:, :, 0]
            tried = np.clip(values[live] - np.clip(step, -1, 1), -6, 6)
            new, old = errors(tried), (at[live] ** 2).sum(axis=1)
            gained = 1 - (new ** 2).sum(axis=1) / old
            better = gained > 0
            values[live[better]], at[live[better]] = tried[better], new[better]
            damping[live] *= np.where(better, 0.2, 10)
            # A gain of 1e-6 is one of half a thousandth in the log likelihood of a thousand values.
            live = live[np.where(better, gained > 1e-6, damping[live] < 1e3)]
        return values, (at ** 2).sum(axis=1)

    values, total = improved(np.arctanh(regressed(z, orders)), np.ones(n_orders, bool))
    best = np.array([min((j for j, (c, d) in enumerate(orders) if c <= a and d <= b), key=lambda j: total[j]) for a, b in orders])
    # Orders that a smaller one beats start again from there.
    beaten = total[best] < total
    again, again_total = improved(np.where(used & ~used[best], 0.01, values[best]), beaten)
    values[beaten] = np.where((again_total < total[best])[:, None], again, values[best])[beaten]
    partials = np.tanh(values)
    return log_likelihood(errors(values)), from_partials(partials[:, :p]), -from_partials(partials[:, p:])
