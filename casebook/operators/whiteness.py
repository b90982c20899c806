"""Do a model's residuals look like white noise? Test statistics with p-values, series by series.

Chi-square tails are exact sums. KPSS and Dickey-Fuller statistics have no closed
distribution; their p-values are interpolated from published critical values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from casebook.operators.arima import kpss_stat
from casebook.operators.timeseries import adf_statistic

# Critical values of the KPSS level statistic and their upper-tail probabilities.
KPSS_VALUES = [0.347, 0.463, 0.574, 0.739]
KPSS_TAILS = [0.1, 0.05, 0.025, 0.01]
# Critical values of the Dickey-Fuller t statistic with constant and trend, by series
# length (rows) and lower-tail probability (columns).
ADF_LENGTHS = [25, 50, 100, 250, 500, 100_000]
ADF_TAILS = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
ADF_VALUES = [
    [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
    [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
    [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
    [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
    [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
    [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
]


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with ``degrees`` of freedom exceeds ``x``."""
    half = x / 2
    if half <= 0:
        return 1.0
    # The incomplete gamma function falls back, one degree pair at a time, on exp or erfc.
    below = degrees % 2 / 2
    total = math.erfc(math.sqrt(half)) if below else 0.0
    for k in range(degrees // 2):
        total += math.exp((k + below) * math.log(half) - half - math.lgamma(k + below + 1))
    return min(total, 1.0)


def kpss_p(stat: float) -> float:
    return float(np.interp(stat, KPSS_VALUES, KPSS_TAILS))


def adf_p(stat: float, n: int) -> float:
    """p-value against a stationary series, for a series of ``n`` periods."""
    row = [np.interp(n, ADF_LENGTHS, column) for column in zip(*ADF_VALUES)]
    return float(np.interp(stat, row, ADF_TAILS))


def ljung_box_p(e: np.ndarray, lags: int = 10) -> list[float | None]:
    """p-values of the Ljung-Box statistics of lags 1 to ``lags``; null without variance or periods enough."""
    n, e = len(e), e - e.mean()
    square = float(e @ e)
    if square <= 1e-24 * n * max(1.0, float(np.abs(e).max()) ** 2) or n < 2:
        return [None] * lags
    terms = [float(e[k:] @ e[:-k] / square) ** 2 / (n - k) if k < n else math.nan for k in range(1, lags + 1)]
    sums = n * (n + 2) * np.cumsum(terms)
    return [None if math.isnan(q) else chi_square_tail(q, h) for h, q in enumerate(sums.tolist(), 1)]


def white_noise_tests(residuals: DataFrame, keys: Sequence[str], t: str, e: str, least: int = 12) -> DataFrame:
    """One row per series of ``residuals(keys..., t, e)`` with its tests.

    ``(keys..., residuals, ljung_box_p, kpss_stat, kpss_p, adf_stat, adf_p)``. A series
    with fewer than ``least`` rows or with a null residual gets nulls, as does each
    statistic that is not defined, such as those of constant residuals.
    """
    keys = list(keys)
    tests = "residuals array<double>, ljung_box_p array<double>, kpss_stat double, kpss_p double, adf_stat double, adf_p double"
    names = [field.split()[0] for field in tests.split(", ")]

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(t)[e].to_numpy(dtype=float)
        values: list = [None] * len(names)
        if len(x) >= least and not np.isnan(x).any():
            varies = np.ptp(x) > 0
            kpss, adf = kpss_stat(x) if varies else None, adf_statistic(x)[1]
            values = [x.tolist(), ljung_box_p(x), kpss, None if kpss is None else kpss_p(kpss), adf, None if adf is None else adf_p(adf, len(x))]
        out = pd.DataFrame([[pdf[key].iloc[0] for key in keys] + values], columns=[*keys, *names], dtype=object)
        return out.astype({name: float for name in names[2:]})

    return residuals.groupBy(*keys).applyInPandas(test, ", ".join([f"`{key}` string" for key in keys] + [tests]))
