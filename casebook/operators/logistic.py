"""Logistic regression and variable selection, distributed.

Each pass over the rows is one Spark job: every partition computes, with NumPy, its share
of the log-likelihood and its first and second derivatives, over all columns and for
every model that is waiting at that moment. Only ``p x p`` matrices reach the driver,
where the Newton steps are solved. Because the derivatives cover columns outside a model
too, the pass that ends a fit also tells which columns are worth adding or dropping; only
the most promising of these are fitted. Models of several folds share their passes.

Fits are written as generators: they yield the coefficients to evaluate and are sent the
sums. ``evaluated`` runs one of them against Spark, ``together`` runs several in step.

Rows arrive as ``(y double, x array<double>)`` with the intercept as the first element
of ``x``, and optionally an integer ``fold``.
"""

from __future__ import annotations

import math
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from casebook.operators.linear import independent_columns
from casebook.operators.reduce import summed

RIDGE = 1e-8
# Passes of a fit, and of one that is only compared with others: where labels part perfectly
# there is no end to it, and a model that needs long is no gain.
MAX_PASSES, COMPARED_PASSES = 30, 10
# A fit ends when a step gains less log-likelihood than a tenth of this and a thousandth of it per
# unit there is; while models are only compared, a coarser bound does.
TOLERANCE, COARSE = 1e-6, 1e-2
# Changes fitted at once, and the predicted rise of AIC up to which a change is tried at all.
SHORTLIST, SLACK = 3, 0.5


@dataclass
class View:
    """The rows and the scaling that a model works with; it never sees rows of ``left_out``."""

    shift: np.ndarray
    scale: np.ndarray
    columns: list[int]  # usable ones: neither constant nor a combination of earlier ones
    left_out: int | None = None


@dataclass
class Sums:
    loglik: float
    gradient: np.ndarray
    curvature: np.ndarray
    n: int


@dataclass
class LogitFit:
    terms: list[int]  # column indices into x (0 is the intercept)
    beta: np.ndarray
    cov: np.ndarray
    view: View
    at: Sums
    passes: int

    @property
    def aic(self) -> float:
        return -2.0 * self.at.loglik + 2.0 * len(self.terms)

    def se(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))

    def p_values(self) -> np.ndarray:
        z = self.beta / np.where(self.se() > 0, self.se(), np.nan)
        return np.array([math.erfc(abs(v) / math.sqrt(2)) if np.isfinite(v) else float("nan") for v in z])

    def start_without(self, t: int | None) -> np.ndarray:
        """All coefficients, moved to where they go if that of ``t`` is held at 0, to second order."""
        out = np.zeros(len(self.view.shift))
        out[self.terms] = self.beta
        if t in self.terms:
            i = self.terms.index(t)
            out[self.terms] -= self.cov[:, i] / max(self.cov[i, i], 1e-300) * self.beta[i]
        return out


Ask = tuple[View, np.ndarray]
Walk = Generator[list[Ask], list[Sums], object]


# ---------------------------------------------------------------- passes over the rows

def _rows(pdf, view: View | None = None) -> tuple[np.ndarray, np.ndarray]:
    X, y = np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy(dtype=float)
    if view is None:
        return X, y
    if view.left_out is not None:
        seen = pdf["fold"].to_numpy() != view.left_out
        X, y = X[seen], y[seen]
    return (X - view.shift) / view.scale, y


def _sums(data: DataFrame, asks: list[Ask]) -> list[Sums]:
    p = len(asks[0][1])
    size = p * p + p + 2

    def partial(batches):
        acc = np.zeros((len(asks), size))
        for pdf in batches:
            if pdf.empty:
                continue
            for own, (view, beta) in zip(acc, asks):
                X, y = _rows(pdf, view)
                eta = np.clip(X @ beta, -30, 30)
                mu = 1.0 / (1.0 + np.exp(-eta))
                own[: p * p] += ((X.T * np.maximum(mu * (1 - mu), 1e-12)) @ X).ravel()
                own[p * p : -2] += X.T @ (y - mu)
                own[-2] += float(np.sum(y * eta - np.logaddexp(0, eta)))
                own[-1] += len(y)
        return acc.ravel()

    flat = summed(data, partial, len(asks) * size).reshape(len(asks), size)
    return [Sums(float(x[-2]), x[p * p : -2], x[: p * p].reshape(p, p), int(x[-1])) for x in flat]


def evaluated(data: DataFrame, walk: Walk):
    """The result of ``walk``, each of whose questions is one pass over ``data``."""
    asks = next(walk)
    while True:
        try:
            asks = walk.send(_sums(data, asks))
        except StopIteration as end:
            return end.value


def together(walks: list[Walk]) -> Walk:
    """Results of several walks that ask their questions at the same time."""
    results: list = [None] * len(walks)
    asks = {i: next(walk) for i, walk in enumerate(walks)}
    while asks:
        found = yield [ask for own in asks.values() for ask in own]
        for i, own in list(asks.items()):
            answer, found = found[: len(own)], found[len(own) :]
            try:
                asks[i] = walks[i].send(answer)
            except StopIteration as end:
                results[i] = end.value
                del asks[i]
    return results


def views(data: DataFrame, width: int, scaled: list[int], folds: list[int | None] = [None]) -> list[View]:
    """For each fold, the scaling and the usable columns of all rows outside it.

    ``scaled`` columns get mean 0 and variance 1 there; the others stay as they are.
    """
    size, n_folds = width * width, 1 + max([f for f in folds if f is not None], default=0)

    def partial(batches):
        acc = np.zeros((n_folds, size))
        for pdf in batches:
            if not pdf.empty:
                X, _ = _rows(pdf)
                fold = pdf["fold"].to_numpy() if folds != [None] else np.zeros(len(pdf), int)
                for f in np.unique(fold):
                    acc[f] += (X[fold == f].T @ X[fold == f]).ravel()
        return acc.ravel()

    by_fold = summed(data, partial, n_folds * size).reshape(n_folds, width, width)
    out = []
    for left_out in folds:
        total = by_fold.sum(axis=0) - (0 if left_out is None else by_fold[left_out])
        n = max(total[0, 0], 1.0)  # the intercept's column counts rows
        mean = total[0] / n
        centred = total - n * np.outer(mean, mean)
        spread = np.sqrt(np.maximum(np.diag(centred), 0) / max(n - 1, 1))
        varies = spread > 1e-9 * np.maximum(abs(mean), 1e-300)
        unit = np.where(varies, spread, 1)
        gram = np.where(np.outer(varies, varies), centred / np.outer(unit, unit), 0)
        shift, scale = np.zeros(width), np.ones(width)
        shift[scaled], scale[scaled] = mean[scaled], unit[scaled]
        out.append(View(shift, scale, [0, *[1 + i for i in independent_columns(gram[1:, 1:])]], left_out))
    return out


# ---------------------------------------------------------------- fits

def newton(view: View, terms: list[int], start: np.ndarray | None = None, tolerance: float = TOLERANCE) -> Walk:
    """Maximum likelihood by Newton steps, shortened whenever they overshoot."""
    beta = np.zeros(len(view.shift))
    if start is not None:
        beta[terms] = start[terms]
    best, step, at = -np.inf, np.zeros(len(terms)), None
    for passes in range(1, (MAX_PASSES if tolerance < COARSE or start is None else COMPARED_PASSES) + 1):
        (found,) = yield [(view, beta)]
        if at is None and beta.any() and found.loglik < -found.n * math.log(2):
            beta = np.zeros(len(view.shift))  # no coefficients at all do better than this start
            continue
        slack = tolerance * (abs(found.loglik) / 1000 + 0.1)
        if found.loglik < best - slack:
            beta = beta.copy()
            beta[terms] -= 0.8 * step
            step = 0.2 * step
            continue
        at, gained, best = found, found.loglik - best, found.loglik
        kept = beta[terms].copy()
        curvature = at.curvature[np.ix_(terms, terms)] + RIDGE * np.eye(len(terms))
        if gained < slack:
            break
        step = np.linalg.lstsq(curvature, at.gradient[terms], rcond=None)[0]
        beta = beta.copy()
        beta[terms] += step
    return LogitFit(list(terms), kept, np.linalg.pinv(curvature), view, at, passes)


def predicted_changes(fit: LogitFit, pool: list[int]) -> list[tuple[float, int]]:
    """``(change of AIC, term)`` for dropping each term or adding one of ``pool``, to second order."""
    own, H = fit.terms, fit.at.curvature
    changes = [(float(b * b / max(v, 1e-300)) - 2, t) for b, v, t in zip(fit.beta, np.diag(fit.cov), own) if t != 0]
    for t in pool:
        if t not in own:
            left = H[t, t] - H[t, own] @ fit.cov @ H[own, t]
            changes.append((2 - float(fit.at.gradient[t] ** 2 / max(left, 1e-12 * H[t, t] + 1e-300)), t))
    return sorted(changes)


def _changed(terms: list[int], t: int) -> list[int]:
    return [x for x in terms if x != t] if t in terms else sorted([*terms, t])


def stepwise(view: View, pool: list[int] | None = None) -> Walk:
    """Both-direction stepwise AIC from all usable columns; the intercept always stays.

    Returns the fit and the trace of its steps.
    """
    pool = pool or view.columns
    best = yield from newton(view, pool, tolerance=COARSE)
    trace = [{"step": 0, "action": "start", "term": None, "aic": best.aic, "n_terms": len(pool)}]
    while True:
        changes = [t for change, t in predicted_changes(best, pool) if change < SLACK]
        for at in range(0, len(changes), SHORTLIST):
            tried = changes[at : at + SHORTLIST]
            fits = yield from together([newton(view, _changed(best.terms, t), best.start_without(t), COARSE) for t in tried])
            aic, i = min((fit.aic, i) for i, fit in enumerate(fits))
            if aic < best.aic - 5e-3:
                trace.append({"step": len(trace), "action": "drop" if tried[i] in best.terms else "add", "term": tried[i], "aic": aic, "n_terms": len(fits[i].terms)})
                best = fits[i]
                break
        else:
            return (yield from newton(view, best.terms, best.start_without(None))), trace


def coefficient_vif(f: LogitFit) -> np.ndarray:
    """Variance inflation of each non-intercept coefficient from the coefficient covariance."""
    idx = [i for i, t in enumerate(f.terms) if t != 0]
    if len(idx) < 2:
        return np.ones(len(idx))
    v = f.cov[np.ix_(idx, idx)]
    d = np.sqrt(np.diag(v))
    return np.diag(np.linalg.pinv(v / np.outer(d, d)))


def elimination(start: LogitFit, p_max: float = 0.05, vif_max: float = 2.0) -> Walk:
    """Drop terms one at a time: the highest-VIF term that is also insignificant, else the
    least significant, until every remaining term has ``p <= p_max``."""
    cur, trace = start, []
    while True:
        idx = [i for i, t in enumerate(cur.terms) if t != 0]
        p, vif = cur.p_values()[idx], coefficient_vif(cur)
        weak = [j for j in range(len(idx)) if not (p[j] <= p_max)]
        if not weak:
            return cur, trace
        high = [j for j in weak if vif[j] > vif_max]
        j = max(high, key=lambda q: vif[q]) if high else max(weak, key=lambda q: (np.nan_to_num(p[q], nan=1.0), q))
        term = cur.terms[idx[j]]
        trace.append({"step": len(trace) + 1, "action": "drop_vif" if high else "drop_p_value", "term": term, "vif": float(vif[j]), "p_value": float(p[j])})
        cur = yield from newton(cur.view, _changed(cur.terms, term), cur.start_without(term))
        trace[-1]["aic"] = cur.aic


def selection(view: View) -> Walk:
    """Stepwise AIC, then elimination: the fit and both traces."""
    chosen, steps = yield from stepwise(view)
    final, drops = yield from elimination(chosen)
    return final, steps, drops


# ---------------------------------------------------------------- plain calls

def _plain(terms: list[int]) -> View:
    width = max(terms) + 1
    return View(np.zeros(width), np.ones(width), list(terms))


def fit(data: DataFrame, terms: list[int]) -> LogitFit:
    """One model of columns ``terms`` as they are; ``x`` has no columns after the last of them."""
    return evaluated(data, newton(_plain(terms), terms))


def stepwise_aic(data: DataFrame, terms: list[int]) -> tuple[LogitFit, list[dict]]:
    return evaluated(data, stepwise(_plain(terms)))
