"""Automatic non-seasonal ARIMA per series, as a grouped Spark job.

Each group is one series of a few dozen periods; Spark distributes the series and
NumPy fits each one inside its task. Per series:

1. ``d`` (0..2): difference while the KPSS level statistic exceeds its 5% critical value;
2. ARMA models of the differences are fitted by exact maximum likelihood: a Kalman
   filter turns them into one-step errors and their variances, and damped
   Gauss-Newton steps shrink the scaled errors. Coefficients are bounded so that every
   model tried is stationary and invertible;
3. orders are searched step by step: from a few small models to whichever neighbour
   has a smaller AICc, until none has. A constant may come and go on the way.

Constant series and those too short for any model keep their last value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KPSS_CRITICAL_5PCT = 0.463
MAX_ORDER = 5
# Models with a root this close to the unit circle are passed over.
LEAST_ROOT = 1.01
LEAST_PERIODS = 8


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level statistic with Bartlett weights and lag ``trunc(4 (n/100)^(1/4))``; 0 for a constant series."""
    n = len(x)
    e = x - x.mean()
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    s2 = float(e @ e) / n
    for s in range(1, lags + 1):
        s2 += 2.0 / n * (1 - s / (lags + 1)) * float(e[s:] @ e[:-s])
    if s2 <= 0:
        return 0.0
    S = np.cumsum(e)
    return float(S @ S) / (n * n * s2)


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    w = x.copy()
    while d < max_d and len(w) > LEAST_PERIODS and np.ptp(w) > 0 and kpss_stat(w) > KPSS_CRITICAL_5PCT:
        w = np.diff(w)
        d += 1
    return d


# ---------------------------------------------------------------- coefficients

def bounded(free: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary AR model for any real numbers, one model a row.

    Their hyperbolic tangents serve as partial autocorrelations, which the
    Levinson recursion turns into coefficients.
    """
    partial = np.tanh(free)
    out = np.zeros_like(partial)
    for k in range(partial.shape[1]):
        out[:, :k] -= partial[:, k : k + 1] * out[:, :k][:, ::-1]
        out[:, k] = partial[:, k]
    return out


def unbounded(coefficients: np.ndarray) -> np.ndarray:
    """The numbers that ``bounded`` maps to about these coefficients."""
    a, partial = np.array(coefficients, float), np.zeros(len(coefficients))
    for k in range(len(a) - 1, -1, -1):
        partial[k] = np.clip(a[k], -0.95, 0.95)
        a = (a[:k] + partial[k] * a[:k][::-1]) / (1 - partial[k] ** 2)
    return np.arctanh(partial)


def starting_values(w: np.ndarray, p: int, q: int) -> np.ndarray:
    """Least squares on past values and on the errors of a long autoregression."""
    n, m = len(w), min(max(p + q + 2, int(np.log(max(len(w), 2)) ** 2)), len(w) // 3)
    k = max(p, q) + m
    if not p + q or m < 1 or n - k <= p + q:
        return np.zeros(p + q)
    past = lambda x, lags, start: [x[start - i - 1 : n - i - 1] for i in range(lags)]
    X, errors = np.column_stack(past(w, m, m)), np.zeros(n)
    errors[m:] = w[m:] - X @ np.linalg.lstsq(X, w[m:], rcond=None)[0]
    found = np.linalg.lstsq(np.column_stack(past(w, p, k) + past(errors, q, k)), w[k:], rcond=None)[0]
    return np.concatenate([unbounded(found[:p]), unbounded(-found[p:])])


# ---------------------------------------------------------------- likelihood

@dataclass
class Filtered:
    """One-step errors and their variances (in units of the noise), and the state after the last period."""

    errors: np.ndarray
    variances: np.ndarray
    state: np.ndarray
    transition: np.ndarray


def kalman(w: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> Filtered:
    """Filter the rows of ``w`` through one ARMA model each."""
    models, n = w.shape
    p, q = phi.shape[1], theta.shape[1]
    size = max(p, q + 1)
    transition, noise = np.zeros((models, size, size)), np.zeros((models, size))
    transition[:, :p, 0] = phi
    transition[:, range(size - 1), range(1, size)] = 1
    noise[:, 0], noise[:, 1 : q + 1] = 1, theta
    back, shocks = transition.transpose(0, 2, 1), noise[:, :, None] * noise[:, None, :]
    # Stationary variance of the state: the sum over all past shocks, doubled each time.
    spread, power = shocks, transition
    for _ in range(14):
        spread = spread + power @ spread @ power.transpose(0, 2, 1)
        power = power @ power
    state, errors, variances = np.zeros((models, size)), np.empty((n, models)), np.empty((n, models))
    settled = False
    for t in range(n):
        errors[t] = w[:, t] - state[:, 0]
        if settled:  # variances no longer change
            variances[t] = variances[t - 1]
        else:
            variances[t], ahead = spread[:, 0, 0], transition @ spread
            gain = ahead[:, :, 0] / variances[t][:, None]
            before, spread = spread, ahead @ back + shocks - gain[:, :, None] * ahead[:, None, :, 0]
            settled = t % 8 == 7 and abs(spread - before).max() < 1e-12
        state = (transition @ state[:, :, None])[:, :, 0] + gain * errors[t][:, None]
    return Filtered(errors.T, variances.T, state, transition)


@dataclass
class Arma:
    """A fitted ARMA(p, q) model of a series with mean ``mean``."""

    phi: np.ndarray
    theta: np.ndarray
    mean: float
    aicc: float

    def predict(self, w: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """One-step predictions of each value, and forecasts with each one fed into the next."""
        found = kalman((w - self.mean)[None], self.phi[None], self.theta[None])
        state, ahead = found.state[0], []
        for _ in range(horizon):
            ahead.append(state[0])
            state = found.transition[0] @ state
        return w - found.errors[0], np.array(ahead) + self.mean


def fit_arma(w: np.ndarray, p: int, q: int, constant: bool, iterations: int = 30) -> Arma | None:
    """Exact maximum likelihood, or None if the series can't carry the model."""
    n, k = len(w), p + q + constant + 1
    scale = float(np.sqrt(np.mean((w - constant * w.mean()) ** 2)))
    if n - k - 1 <= 0 or scale == 0:
        return None
    x, level = w / scale, constant * w.mean() / scale

    def split(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return bounded(at[:, :p]), -bounded(at[:, p : p + q]), at[:, p + q :].sum(axis=1) if constant else np.zeros(len(at))

    def scaled_errors(at: np.ndarray) -> np.ndarray:
        """Their sum of squares falls exactly when the likelihood rises."""
        phi, theta, mean = split(at)
        found = kalman(x - mean[:, None], phi, theta)
        return found.errors / np.sqrt(found.variances) * np.exp(np.log(found.variances).mean(axis=1) / 2)[:, None]

    at = np.concatenate([starting_values(x - level, p, q), [level] * constant])
    best, damping, step = scaled_errors(at[None])[0], 1e-2, 1e-5
    for _ in range(iterations if len(at) else 0):
        slopes = (scaled_errors(at + step * np.eye(len(at))) - best) / step
        curve, down = slopes @ slopes.T, slopes @ best
        tried = damping * np.array([1.0, 10.0, 100.0, 1000.0])
        moves = np.array([np.linalg.solve(curve + np.diag(d * (np.diag(curve) + 1e-6)), -down) for d in tried])
        trials = scaled_errors(np.clip(at + moves, -20, 20) if not constant else at + moves)
        sums = np.where(np.isfinite(trials).all(axis=1), (trials**2).sum(axis=1), np.inf)
        i = int(sums.argmin())
        gained = best @ best - sums[i]
        if not gained > 0:
            break
        at, best, damping = at + moves[i], trials[i], max(tried[i] / 10, 1e-8)
        if gained < 1e-6 * sums[i]:
            break
    phi, theta, mean = (part[0] for part in split(at[None]))
    if any(len(c) and abs(np.roots(np.r_[1, sign * c])).max() > 1 / LEAST_ROOT for c, sign in ((phi, -1), (theta, 1))):
        return None
    loss = n * (np.log(2 * np.pi * (best @ best) / n * scale**2) + 1)
    return Arma(phi, theta, float(mean) * scale, float(loss + 2 * k * n / (n - k - 1)))


def plain_orders(w: np.ndarray, max_order: int) -> tuple[int, int]:
    """The AR order with the smallest AIC by the Levinson recursion, and the last lag that is clearly correlated."""
    e, n = w - w.mean(), len(w)
    r = np.array([e[k:] @ e[: n - k] for k in range(min(max_order, n - 1) + 1)])
    if r[0] <= 0:
        return 0, 0
    a, left, losses = np.zeros(0), r[0], [n * np.log(r[0])]
    for k in range(1, len(r)):
        partial = (r[k] - a @ r[1:k][::-1]) / left
        a, left = np.r_[a - partial * a[::-1], partial], left * (1 - partial**2)
        losses.append(n * np.log(max(left, 1e-300)) + 2 * k)
    return int(np.argmin(losses)), int(np.flatnonzero(np.r_[True, abs(r[1:] / r[0]) > 2 / np.sqrt(n)])[-1])


def search_orders(w: np.ndarray, d: int, max_order: int = MAX_ORDER) -> Arma | None:
    """The model that no neighbouring order betters."""
    tried: dict[tuple[int, int, bool], Arma | None] = {}

    def aicc(order: tuple[int, int, bool]) -> float:
        if order not in tried:
            tried[order] = fit_arma(w, *order)
        return tried[order].aicc if tried[order] else np.inf

    able = lambda p, q: 0 <= p <= max_order and 0 <= q <= max_order
    constant = d < 2
    ar, ma = plain_orders(w, max_order)
    starts = {(2, 2), (0, 0), (1, 0), (0, 1), (ar, 0), (0, ma)}
    now = min([(p, q, constant) for p, q in starts if able(p, q)] + [(0, 0, False)], key=aicc)
    moves = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1)]
    while True:
        p, q, constant = now
        near = [(p + i, q + j, constant) for i, j in moves if able(p + i, q + j)] + ([(p, q, not constant)] if d < 2 else [])
        best = min(near, key=aicc)
        if not aicc(best) < aicc(now):
            return tried[now]
        now = best


# ---------------------------------------------------------------- series

def auto_arima_series(x: np.ndarray, horizon: int, max_order: int = MAX_ORDER, max_d: int = 2) -> tuple[np.ndarray, np.ndarray, str]:
    """``(fitted, forecasts, order)`` for one series.

    The first ``d`` periods only set the level and count as fitted exactly.
    """
    x = np.asarray(x, float)
    if not len(x):
        return x, np.full(horizon, np.nan), "empty"
    if len(x) < LEAST_PERIODS or np.ptp(x) == 0:
        return np.full(len(x), x[-1]), np.full(horizon, x[-1]), "constant"
    d = choose_d(x, max_d)
    parts = [np.diff(x, n=i) for i in range(d + 1)]
    model = search_orders(parts[d], d, max_order) if np.ptp(parts[d]) > 0 else None
    if model is None:  # the differences are constant
        fitted, ahead, order = parts[d], np.full(horizon, parts[d][-1]), f"ARIMA(0,{d},0)"
    else:
        fitted, ahead = model.predict(parts[d], horizon)
        order = f"ARIMA({len(model.phi)},{d},{len(model.theta)})" + (" with constant" if model.mean else "")
    for part in parts[:d][::-1]:
        fitted, ahead = np.r_[part[0], part[:-1] + fitted], part[-1] + np.cumsum(ahead)
    return fitted, ahead, order


def auto_arima(series: DataFrame, keys: Sequence[str], t: str, y: str, horizon: int, max_order: int = MAX_ORDER, max_d: int = 2) -> DataFrame:
    """``(keys..., t, value, is_forecast, order)``: fitted values, then ``horizon`` forecasts.

    ``series`` holds ``(keys..., t, y)``; rows are ordered by ``t`` inside each series.
    With ``max_d`` 0 only stationary models are tried.
    """
    keys = list(keys)
    schema = ", ".join([f"`{k}` string" for k in keys] + [f"{t} int", "value double", "is_forecast boolean", "order string"])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t)
        x = pdf[y].to_numpy(dtype=float)
        if np.isnan(x).any():
            fitted, fc, order = np.full(len(x), np.nan), np.full(horizon, np.nan), "missing values"
        else:
            fitted, fc, order = auto_arima_series(x, horizon, max_order, max_d)
        ts = pdf[t].to_numpy()
        last = int(ts.max()) if len(ts) else 0
        res = pd.DataFrame(
            {
                t: np.concatenate([ts, np.arange(last + 1, last + horizon + 1)]).astype("int32"),
                "value": np.concatenate([fitted, fc]),
                "is_forecast": [False] * len(ts) + [True] * horizon,
                "order": order,
            }
        )
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[*keys, t, "value", "is_forecast", "order"]]

    return series.groupBy(*keys).applyInPandas(per_series, schema=schema)
