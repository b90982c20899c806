"""Least squares, variable selection and variance inflation from Gram matrices.

The data never leaves the executors: one pass computes column means, a
second the centred cross-product (Gram) matrix, both as ordinary Spark
aggregates. Only the ``p x p`` matrix reaches the driver, where fitting,
alias detection, stepwise selection and inversion are small dense algebra.
Centring before the cross-products keeps the sums well conditioned when
columns have very different scales.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIAS_TOL = 1e-7
# Residuals below this share of the label's variation count as none.
EXACT = 1e-13


@dataclass
class Gram:
    """Centred moments of a label and its features over complete rows."""

    names: list[str]
    n: int
    means: np.ndarray  # features
    y_mean: float
    xx: np.ndarray  # centred X'X
    xy: np.ndarray  # centred X'y
    yy: float  # centred y'y

    def subset(self, idx: Sequence[int]) -> Gram:
        idx = list(idx)
        return Gram([self.names[i] for i in idx], self.n, self.means[idx], self.y_mean, self.xx[np.ix_(idx, idx)], self.xy[idx], self.yy)


def gram(df: DataFrame, label: str | Column, features: dict[str, Column]) -> Gram:
    """Two aggregation passes over rows where the label and every feature are present."""
    y = F.col(label) if isinstance(label, str) else label
    names = list(features)
    cols = [y.cast("double").alias("_y")] + [features[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)]
    data = df.select(*cols).dropna()
    first = data.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("my"), *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(len(names))]).first()
    n = int(first["n"])
    means = np.array([first[f"m{i}"] or 0.0 for i in range(len(names))], dtype=float)
    my = float(first["my"] or 0.0)
    cy = F.col("_y") - F.lit(my)
    cx = [F.col(f"_x{i}") - F.lit(float(means[i])) for i in range(len(names))]
    aggs = [F.sum(cy * cy).alias("yy")]
    aggs += [F.sum(cx[i] * cy).alias(f"xy{i}") for i in range(len(names))]
    aggs += [F.sum(cx[i] * cx[j]).alias(f"xx{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    second = data.agg(*aggs).first()
    p = len(names)
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = second[f"xx{i}_{j}"] or 0.0
    xy = np.array([second[f"xy{i}"] or 0.0 for i in range(p)], dtype=float)
    return Gram(names, n, means, my, xx, xy, float(second["yy"] or 0.0))


def independent_columns(xx: np.ndarray, tol: float = ALIAS_TOL) -> list[int]:
    """Columns kept left to right; a column is dropped when the earlier kept
    ones (and the intercept, already removed by centring) explain it exactly."""
    kept: list[int] = []
    for j in range(xx.shape[0]):
        if xx[j, j] <= 0:
            continue
        if not kept:
            kept.append(j)
            continue
        a = xx[np.ix_(kept, kept)]
        b = xx[kept, j]
        coef = np.linalg.solve(a, b)
        resid = xx[j, j] - b @ coef
        if resid > tol * xx[j, j]:
            kept.append(j)
    return kept


@dataclass
class OlsFit:
    names: list[str]
    coef: np.ndarray
    intercept: float
    se: np.ndarray
    intercept_se: float
    rss: float
    n: int
    dropped: list[str] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.names) + 1

    def aic(self) -> float:
        return self.n * math.log(max(self.rss, 1e-300) / self.n) + 2 * self.k


def fit_ols(g: Gram) -> OlsFit:
    """OLS with intercept; exactly aliased columns are left out first."""
    kept = independent_columns(g.xx)
    dropped = [g.names[i] for i in range(len(g.names)) if i not in kept]
    s = g.subset(kept)
    p = len(kept)
    if p:
        inv = np.linalg.inv(s.xx)
        beta = inv @ s.xy
        rss = max(s.yy - float(beta @ s.xy), 0.0)
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        rss = s.yy
    dof = s.n - p - 1
    sigma2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0)) if p else np.zeros(0)
    intercept = s.y_mean - float(beta @ s.means) if p else s.y_mean
    var_int = sigma2 * (1.0 / s.n + float(s.means @ inv @ s.means)) if p else sigma2 / s.n
    return OlsFit(s.names, beta, intercept, se, math.sqrt(max(var_int, 0.0)), rss, s.n, dropped)


def r_squared(fit: OlsFit, g: Gram) -> tuple[float, float]:
    """R-squared and adjusted R-squared."""
    if g.yy <= 0:
        return float("nan"), float("nan")
    r2 = 1.0 - fit.rss / g.yy
    dof = fit.n - fit.k
    adj = 1.0 - (1.0 - r2) * (fit.n - 1) / dof if dof > 0 else float("nan")
    return r2, adj


def stepwise_aic(g: Gram, start: Sequence[str] | None = None) -> list[dict]:
    """Both-direction stepwise selection by AIC ``n ln(RSS/n) + 2k``.

    Starts from ``start`` (default: every non-aliased column); each step takes
    the single drop or re-add that lowers AIC most, until none does or the
    model fits every row exactly. Returns the trace, one dict per step, last
    being the chosen model.
    """
    base = independent_columns(g.xx)
    pool = [g.names[i] for i in base]
    current = list(start) if start is not None else list(pool)

    def score(cols: list[str]) -> tuple[float, OlsFit]:
        fit = fit_ols(g.subset([g.names.index(c) for c in cols]))
        return fit.aic(), fit

    aic, fit = score(current)
    trace = [{"step": 0, "action": "start", "term": None, "aic": aic, "adj_r2": r_squared(fit, g)[1], "rss": fit.rss, "terms": list(current)}]
    while fit.rss > EXACT * g.yy:
        options = []
        for c in current:
            cand = [x for x in current if x != c]
            options.append((score(cand)[0], "drop", c, cand))
        for c in pool:
            if c not in current:
                cand = [x for x in pool if x in current or x == c]
                options.append((score(cand)[0], "add", c, cand))
        if not options:
            break
        best = min(options, key=lambda o: (o[0], o[2]))
        if best[0] >= aic - 1e-10:
            break
        aic, _, term, current = best[0], best[1], best[2], best[3]
        fit = score(current)[1]
        trace.append({"step": len(trace), "action": best[1], "term": term, "aic": aic, "adj_r2": r_squared(fit, g)[1], "rss": fit.rss, "terms": list(current)})
    return trace


def vif_from_gram(g: Gram) -> dict[str, float]:
    """Variance inflation: the diagonal of the inverse correlation matrix."""
    d = np.sqrt(np.diag(g.xx))
    corr = g.xx / np.outer(d, d)
    inv = np.linalg.inv(corr)
    return {n: float(inv[i, i]) for i, n in enumerate(g.names)}


def predict(fit: OlsFit, features: dict[str, Column]) -> Column:
    """The fitted linear predictor as a column expression."""
    expr = F.lit(float(fit.intercept))
    for name, b in zip(fit.names, fit.coef):
        expr = expr + F.lit(float(b)) * features[name].cast("double")
    return expr


def coefficient_rows(fit: OlsFit) -> list[tuple[str, float, float, float | None]]:
    rows = [("intercept", fit.intercept, fit.intercept_se, fit.intercept / fit.intercept_se if fit.intercept_se else None)]
    for name, b, s in zip(fit.names, fit.coef, fit.se):
        rows.append((name, float(b), float(s), float(b / s) if s else None))
    return rows


def p_values(fit: OlsFit) -> np.ndarray:
    """Two-sided p-values of the slope coefficients (normal approximation to the t test)."""
    out = []
    for b, s in zip(fit.coef, fit.se):
        z = abs(b / s) if s > 0 else float("inf")
        out.append(math.erfc(z / math.sqrt(2.0)) if math.isfinite(z) else 0.0)
    return np.array(out)


def eliminate(g: Gram, terms: Sequence[str], p_max: float = 0.05, vif_max: float = 2.0) -> tuple[OlsFit, list[dict]]:
    """Drop one term at a time until every slope has ``p <= p_max``.

    Among the insignificant terms, the one with the highest variance inflation
    goes first when it exceeds ``vif_max``; otherwise the least significant.
    Returns the final fit and one trace entry per drop.
    """
    current = list(terms)
    trace = []
    while True:
        fit = fit_ols(g.subset([g.names.index(c) for c in current]))
        if not fit.names:
            break
        p = p_values(fit)
        weak = [i for i in range(len(fit.names)) if p[i] > p_max]
        if not weak:
            break
        vif = vif_from_gram(g.subset([g.names.index(c) for c in fit.names])) if len(fit.names) > 1 else {fit.names[0]: 1.0}
        high = [i for i in weak if vif[fit.names[i]] > vif_max]
        i = max(high, key=lambda k: vif[fit.names[k]]) if high else max(weak, key=lambda k: p[k])
        term = fit.names[i]
        current = [c for c in fit.names if c != term]
        refit = fit_ols(g.subset([g.names.index(c) for c in current])) if current else None
        trace.append(
            {
                "action": "drop_vif" if high else "drop_p_value",
                "term": term,
                "vif": float(vif[term]),
                "p_value": float(p[i]),
                "aic": refit.aic() if refit else float("nan"),
                "adj_r2": r_squared(refit, g)[1] if refit else float("nan"),
                "terms": list(current),
            }
        )
    return fit, trace
