"""Many time series at once, as long tables ``(keys..., t, value)``.

The number of series is what grows with the data; each series is a short,
regular sequence of periods. Sums, windows and self-joins on ``(keys, t)``
run as ordinary Spark jobs partitioned by series. Where a per-series
recursion or a small least-squares solve is needed (Durbin-Levinson,
trend fits, ADF regressions, ARIMA), the series is handed to a grouped
Pandas function: a group is one series, whose size is bounded by its number
of periods, not by the number of raw rows behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- building series

def monthly_series(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    sums: dict[str, tuple[Column, str]],
    count_name: str = "n_lines",
    fill_gaps: bool = True,
) -> DataFrame:
    """Monthly totals per series with a 1-based month index ``t``.

    ``sums`` maps an output name to ``(expression, type)``. With ``fill_gaps``
    every series gets every month from the earliest to the latest month of the
    whole input, with zeros where it has no rows.
    """
    keys = list(keys)
    agg = df.groupBy(*keys, month).agg(
        *[F.sum(expr).cast(tp).alias(name) for name, (expr, tp) in sums.items()],
        F.count(F.lit(1)).alias(count_name),
    )
    # The aggregated table holds one row per series and month: small enough
    # for an unpartitioned window to find the overall month range.
    everything = Window.partitionBy()
    agg = agg.withColumn("_first", F.min(month).over(everything)).withColumn("_last", F.max(month).over(everything))
    if fill_gaps:
        # A series has one row a month at most, so it fits a map; looking months up there
        # spares a second pass over the rows behind the totals.
        values = F.struct(*sums, count_name)
        by_month = F.map_from_entries(F.collect_list(F.struct(month, values)))
        whole = agg.groupBy(*keys).agg(by_month.alias("_months"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        each = whole.withColumn(month, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))))
        found = F.try_element_at("_months", F.col(month))
        types = {**{name: tp for name, (_, tp) in sums.items()}, count_name: "long"}
        agg = each.withColumns({name: F.coalesce(found[name], F.lit(0).cast(tp)) for name, tp in types.items()})
    t = (F.months_between(F.col(month), F.col("_first")) + F.lit(1)).cast("int")
    return agg.withColumn("t", t).select(*keys, month, "t", *sums.keys(), count_name)


# ---------------------------------------------------------------- autocorrelation family

def demeaned(df: DataFrame, keys: Sequence[str], t: str, x: str) -> DataFrame:
    """``(keys..., t, e, n)`` with ``e = x - mean(x)`` per series."""
    w = Window.partitionBy(*keys)
    return df.select(*keys, t, (F.col(x) - F.avg(x).over(w)).alias("e"), F.count(F.lit(1)).over(w).alias("n"))


def lagged_products(dev: DataFrame, keys: Sequence[str], t: str, max_lag: Column) -> DataFrame:
    """``(keys..., k, g)`` with ``g = sum_t e_t e_{t-k}`` for ``k = 1..max_lag``.

    ``max_lag`` is evaluated per series (it may use ``n``). Implemented as an
    equi-join of each row with the row ``k`` periods later.
    """
    keys = list(keys)
    lags = dev.select(*keys, t, "e", F.explode(F.sequence(F.lit(1), F.greatest(max_lag.cast("int"), F.lit(1)))).alias("k")).where(
        F.col("k") <= max_lag
    )
    later = dev.select(*keys, F.col(t).alias("_t2"), F.col("e").alias("_e2"))
    j = lags.join(later, [*[lags[k] == later[k] for k in keys], later["_t2"] == lags[t] + lags["k"]])
    return j.groupBy(*[lags[k] for k in keys], lags["k"]).agg(F.sum(lags["e"] * later["_e2"]).alias("g"))


def acf(df: DataFrame, keys: Sequence[str], t: str, x: str, max_lag: Column | None = None) -> DataFrame:
    """Sample autocorrelation ``(keys..., lag, acf)``.

    Default lags: ``1..floor(10 log10 n)`` with ``lag < n``. Null when the series
    has zero variance.
    """
    keys = list(keys)
    dev = demeaned(df, keys, t, x)
    n = F.col("n")
    lag_limit = max_lag if max_lag is not None else F.floor(F.lit(10.0) * F.log10(n))
    lag_limit = F.least(lag_limit, n - F.lit(1))
    dev = dev.withColumn("_K", lag_limit)
    den = dev.groupBy(*keys).agg(F.sum(F.col("e") * F.col("e")).alias("den"), F.first("_K").alias("_K"))
    num = lagged_products(dev, keys, t, F.col("_K"))
    return num.join(den, keys).select(*keys, F.col("k").cast("int").alias("lag"), F.try_divide(F.col("g"), F.nullif(F.col("den"), F.lit(0.0))).alias("acf"))


def ljung_box(acfs: DataFrame, keys: Sequence[str], n: str, max_h: int = 10) -> DataFrame:
    """``(keys..., h, q)``: ``q = n (n+2) sum_{j<=h} r_j^2 / (n-j)``, for ``h < n``."""
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    term = F.col("acf") * F.col("acf") / (F.col(n) - F.col("lag"))
    out = acfs.where((F.col("lag") <= max_h) & (F.col("lag") < F.col(n))).withColumn("_s", F.sum(term).over(w))
    # A null autocorrelation makes that and every later statistic null.
    nulls = F.sum(F.col("acf").isNull().cast("int")).over(w)
    q = F.when(nulls == 0, F.col(n) * (F.col(n) + F.lit(2)) * F.col("_s"))
    return out.select(*keys, F.col("lag").alias("h"), q.alias("q"))


def kpss_level(df: DataFrame, keys: Sequence[str], t: str, x: str) -> DataFrame:
    """KPSS level-stationarity statistic with Bartlett weights and lag ``trunc(4 (n/100)^(1/4))``."""
    keys = list(keys)
    dev = demeaned(df, keys, t, x)
    n = F.col("n")
    lags = F.floor(F.lit(4.0) * F.pow(n / F.lit(100.0), F.lit(0.25))).cast("int")
    dev = dev.withColumn("lags", lags)
    w = Window.partitionBy(*keys).orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    dev = dev.withColumn("S", F.sum("e").over(w))
    base = dev.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("lags").alias("lags"),
        F.sum(F.col("e") * F.col("e")).alias("sum_e2"),
        F.sum(F.col("S") * F.col("S")).alias("sum_s2"),
    )
    cov = lagged_products(dev.where(F.col("lags") >= 1), keys, t, F.col("lags"))
    cov = cov.join(base.select(*keys, "lags"), keys).groupBy(*keys).agg(
        F.sum((F.lit(1.0) - F.col("k") / (F.col("lags") + F.lit(1))) * F.col("g")).alias("wg")
    )
    j = base.join(cov, keys, "left")
    s2 = F.col("sum_e2") / F.col("n") + F.lit(2.0) / F.col("n") * F.coalesce(F.col("wg"), F.lit(0.0))
    stat = F.try_divide(F.col("sum_s2"), F.col("n") * F.col("n") * F.nullif(s2, F.lit(0.0)))
    return j.select(*keys, F.col("n").cast("int").alias("n"), F.col("lags").cast("int").alias("lags"), stat.alias("kpss_stat"))


# ---------------------------------------------------------------- smoothing

def centred_moving_average(df: DataFrame, keys: Sequence[str], t: str, cols: dict[str, str], last: Column | None = None) -> DataFrame:
    """Three-point centred mean of the periods 1 to ``last``, by default all.

    ``cols`` maps a value column to its smoothed name. Interior points are
    ``mean(x[t-1], x[t], x[t+1])``. From four points on both ends are extrapolated:
    ``s[1] = 2 s[2] - s[3]`` and ``s[m] = 2 s[m-1] - s[m-2]``; in shorter series they
    are null, as is every period after ``last``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(t)
    out = df.withColumn("_m", last if last is not None else F.max(t).over(Window.partitionBy(*keys)))
    inside, m = (F.col(t) > 1) & (F.col(t) < F.col("_m")), F.col("_m")
    for c, name in cols.items():
        ma = (F.lag(c, 1).over(w) + F.col(c) + F.lead(c, 1).over(w)) / F.lit(3.0)
        out = out.withColumn(f"_ma_{c}", ma.cast("double"))
        first_pt = F.lit(2.0) * F.lead(f"_ma_{c}", 1).over(w) - F.lead(f"_ma_{c}", 2).over(w)
        last_pt = F.lit(2.0) * F.lag(f"_ma_{c}", 1).over(w) - F.lag(f"_ma_{c}", 2).over(w)
        ends = F.when((F.col(t) == 1) & (m >= 4), first_pt).when((F.col(t) == m) & (m >= 4), last_pt)
        out = out.withColumn(name, F.when(inside, F.col(f"_ma_{c}")).otherwise(ends))
    return out.drop("_m", *[f"_ma_{c}" for c in cols])


# ---------------------------------------------------------------- per-series least squares

def harmonic_design(t: np.ndarray, scale: float, omega: float = 0.5) -> np.ndarray:
    """Columns ``{1, u, u^2} x {1, sin(omega t), cos(omega t)}`` with ``u = t / scale``.

    Scaling the polynomial part keeps the normal equations well conditioned
    and spans the same space as the unscaled terms, so fitted values agree.
    """
    u = t / scale
    poly = [np.ones_like(u), u, u * u]
    wave = [np.ones_like(t), np.sin(omega * t), np.cos(omega * t)]
    return np.column_stack([p * w for p in poly for w in wave])


def fit_harmonic_trend(
    series: DataFrame, keys: Sequence[str], t: str, y: str, holdout: int, horizon: int = 0, min_points: int = 9
) -> DataFrame:
    """Least-squares trend and season per series; fitted and forecast values.

    ``series`` holds ``(keys..., t, y)`` for ``t = 1..n``; rows with null ``y``, such as
    held-out ones, are not used for the fit. Output ``(keys..., t, fitted, is_forecast)``
    for ``t = 1..n + horizon``; values after ``n - holdout`` are forecasts. With fewer
    than ``min_points`` values ``fitted`` is null.
    """
    keys = list(keys)
    out_schema = ", ".join([f"`{k}` string" for k in keys] + [f"{t} int", "fitted double", "is_forecast boolean"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[y].notna()]
        n = int(pdf[t].max())
        ts = np.arange(1, n + horizon + 1, dtype=float)
        fitted = np.full(ts.shape, np.nan)
        if len(used) >= min_points:
            X = harmonic_design(used[t].to_numpy(dtype=float), float(n))
            beta, *_ = np.linalg.lstsq(X, used[y].to_numpy(dtype=float), rcond=None)
            fitted = harmonic_design(ts, float(n)) @ beta
        res = pd.DataFrame({t: ts.astype("int32"), "fitted": fitted, "is_forecast": ts > n - holdout})
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[*keys, t, "fitted", "is_forecast"]]

    return series.groupBy(*keys).applyInPandas(solve, schema=out_schema)


def ols_stat(X: np.ndarray, y: np.ndarray, col: int) -> float | None:
    """Coefficient of column ``col`` over its classical standard error."""
    n, p = X.shape
    if n - p <= 0 or np.linalg.matrix_rank(X) < p:
        return None
    xtx_inv = np.linalg.inv(X.T @ X)
    beta = xtx_inv @ X.T @ y
    resid = y - X @ beta
    s2 = float(resid @ resid) / (n - p)
    se = np.sqrt(s2 * xtx_inv[col, col])
    if not np.isfinite(se) or se == 0:
        return None
    return float(beta[col] / se)


def adf_statistic(x: np.ndarray) -> tuple[int, float | None]:
    """Lags and augmented Dickey-Fuller t statistic with constant and trend.

    ``k = trunc((n-1)^(1/3))`` lagged differences; regression over ``t = k+2..n``.
    """
    n = len(x)
    k = int(np.floor((n - 1) ** (1.0 / 3.0))) if n > 1 else 0
    if n < k + 2:
        return k, None
    d = np.diff(x)  # d[i] is x[i+2] - x[i+1] in 1-based terms
    own = np.arange(k, n - 1)
    design = np.column_stack([np.ones(len(own)), own + 2.0, x[own], *[d[own - j] for j in range(1, k + 1)]])
    return k, ols_stat(design, d[own], 2)


def adf_trend(series: DataFrame, keys: Sequence[str], t: str, x: str) -> DataFrame:
    """``(keys..., n, lags, adf_stat)``: ``adf_statistic`` of each series."""
    keys = list(keys)
    out_schema = ", ".join([f"`{k}` string" for k in keys] + ["n int", "lags int", "adf_stat double"])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        lags, stat = adf_statistic(pdf.sort_values(t)[x].to_numpy(dtype=float))
        rec = {**{key: pdf[key].iloc[0] for key in keys}, "n": len(pdf), "lags": lags, "adf_stat": stat}
        return pd.DataFrame([rec])[[*keys, "n", "lags", "adf_stat"]]

    return series.groupBy(*keys).applyInPandas(test, schema=out_schema)


def pacf_from_acf(acfs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial autocorrelation by the Durbin-Levinson recursion on each series' ACF."""
    keys = list(keys)
    out_schema = ", ".join([f"`{k}` string" for k in keys] + ["lag int", "pacf double"])

    def recurse(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        lags = pdf["lag"].to_numpy()
        out = np.full(len(r), np.nan)
        phi_prev = np.array([])
        for i in range(len(r)):
            if np.isnan(r[: i + 1]).any():
                break
            if i == 0:
                phi_kk = r[0]
                phi = np.array([phi_kk])
            else:
                num = r[i] - np.sum(phi_prev * r[i - 1 :: -1][:i])
                den = 1.0 - np.sum(phi_prev * r[:i])
                if den == 0:
                    break
                phi_kk = num / den
                phi = np.append(phi_prev - phi_kk * phi_prev[::-1], phi_kk)
            out[i] = phi_kk
            phi_prev = phi
        res = pd.DataFrame({"lag": lags.astype("int32"), "pacf": out})
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[*keys, "lag", "pacf"]]

    return acfs.groupBy(*keys).applyInPandas(recurse, schema=out_schema)


def forecast_errors(joined: DataFrame, keys: Sequence[str], actual: str, pred: str) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE per group; zero actuals are skipped in the percentages."""
    e = F.col(actual) - F.col(pred)
    usable = F.col(actual) != 0
    return joined.groupBy(*keys).agg(
        F.avg(e).alias("me"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(usable, F.lit(100.0) * e / F.col(actual))).alias("mpe"),
        F.avg(F.when(usable, F.lit(100.0) * F.abs(e) / F.abs(F.col(actual)))).alias("mape"),
    )
