"""Segment-market series: SQL statements and brute-force checks of the fits."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from casebook.operators import arima, whiteness
from casebook.operators.timeseries import adf_statistic
from casebook.plans import forecasting as fc
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (fc.segment_monthly_series, fc.SEGMENT_MONTHLY_SERIES_SQL),
    (fc.segment_profit_cv, fc.SEGMENT_PROFIT_CV_SQL),
    (fc.segment_smoothed_series, fc.SEGMENT_SMOOTHED_SERIES_SQL),
    (fc.segment_acf, fc.SEGMENT_ACF_SQL),
    (fc.segment_kpss, fc.SEGMENT_KPSS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.fixture(scope="module")
def series(sf_dir):
    ms = duckdb_frame(sf_dir, fc.SEGMENT_MONTHLY_SERIES_SQL)
    return {k: g.sort_values("t") for k, g in ms.groupby("market_segment")}


def _acf(x, kmax):
    e = x - x.mean()
    den = e @ e
    return np.array([(e[: len(x) - k] @ e[k:]) / den for k in range(1, kmax + 1)])


def test_pacf_matches_yule_walker(spark, sf_dir, series):
    got = fc.segment_pacf(spark, sf_dir).toPandas()
    for key, g in series.items():
        x = g["sales"].to_numpy()
        kmax = int(min(math.floor(10 * math.log10(len(x))), len(x) - 1))
        r = _acf(x, kmax)
        rows = got[got.market_segment == key].sort_values("lag")
        for k in (1, 2, 3):
            R = np.array([[1.0 if i == j else r[abs(i - j) - 1] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, r[:k])
            assert math.isclose(rows.pacf.iloc[k - 1], phi[-1], rel_tol=1e-6, abs_tol=1e-9)


def test_adf_matches_lstsq(spark, sf_dir, series):
    got = fc.segment_adf(spark, sf_dir).toPandas().set_index("market_segment")
    for key, g in list(series.items())[:5]:
        x = g["sales"].to_numpy()
        n = len(x)
        k = int((n - 1) ** (1 / 3))
        d = np.diff(x)
        X = np.array([[1, t, x[t - 2], *[d[t - 2 - j] for j in range(1, k + 1)]] for t in range(k + 2, n + 1)])
        y = np.array([d[t - 2] for t in range(k + 2, n + 1)])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        res = y - X @ beta
        s2 = res @ res / (len(y) - X.shape[1])
        se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[2, 2])
        assert got.loc[key, "lags"] == k
        assert math.isclose(got.loc[key, "adf_stat"], beta[2] / se, rel_tol=1e-6)


def test_trend_fit_matches_raw_basis(spark, sf_dir):
    sm = fc.segment_smoothed_series(spark, sf_dir).toPandas()
    fit = fc.segment_trend_fit(spark, sf_dir).toPandas()
    key = sorted(sm.market_segment.unique())[0]
    s = sm[sm.market_segment == key].sort_values("t")
    t = s.t.to_numpy(dtype=float)
    X = np.column_stack([p * w for p in (np.ones_like(t), t, t * t) for w in (np.ones_like(t), np.sin(0.5 * t), np.cos(0.5 * t))])
    beta, *_ = np.linalg.lstsq(X, s.s_sales.to_numpy(), rcond=None)
    f = fit[(fit.market_segment == key) & (fit.measure == "sales")].sort_values("t")
    assert len(f) == len(t) + 6
    assert f.is_forecast.sum() == 6
    tt = f.t.to_numpy(dtype=float)
    Xa = np.column_stack([p * w for p in (np.ones_like(tt), tt, tt * tt) for w in (np.ones_like(tt), np.sin(0.5 * tt), np.cos(0.5 * tt))])
    assert np.allclose(f.fitted.to_numpy(), Xa @ beta, rtol=1e-6, atol=1e-6)


def test_ljung_box_and_accuracy_shapes(spark, sf_dir):
    lb = fc.segment_detrended_ljung_box(spark, sf_dir).toPandas()
    assert set(lb.h) == set(range(1, 11))
    assert (lb.groupby("market_segment").q.apply(lambda s: s.is_monotonic_increasing)).all()
    acc = fc.segment_trend_forecast_accuracy(spark, sf_dir).toPandas()
    assert (acc.rmse >= acc.mae - 1e-9).all()
    assert (acc.mape >= 0).all()


def simulated(phi, theta, n, seed):
    noise = np.random.default_rng(seed).normal(size=n + 200)
    x = np.zeros(n + 200)
    for t in range(5, n + 200):
        x[t] = noise[t] + sum(c * x[t - i] for i, c in enumerate(phi, 1)) + sum(c * noise[t - i] for i, c in enumerate(theta, 1))
    return x[200:]


def test_filtered_errors_give_the_exact_likelihood():
    phi, theta, w = np.array([0.5, -0.3]), np.array([0.4]), np.random.default_rng(0).normal(size=30)
    psi = np.zeros(2000)
    psi[:2] = 1, phi[0] + theta[0]
    for j in range(2, 2000):
        psi[j] = phi @ psi[j - 2 : j][::-1]
    covariance = np.array([psi[: 2000 - k] @ psi[k:] for k in range(30)])
    factor = np.linalg.cholesky(covariance[abs(np.subtract.outer(range(30), range(30)))])
    found = arima.kalman(w[None], phi[None], theta[None])
    assert np.allclose(np.diag(factor) ** 2, found.variances[0])
    assert np.allclose(np.linalg.solve(factor, w), found.errors[0] / np.sqrt(found.variances[0]))


@pytest.mark.parametrize("phi,theta,order", [([0.7], [], (1, 0)), ([0, 0, 0.7], [], (3, 0)), ([0.2, 0, -0.3, 0.6], [], (4, 0)), ([], [0.2, 0.3, 0.7], (0, 3))])
def test_known_orders_are_recognised(phi, theta, order):
    found = []
    for seed in range(3):
        w = simulated(phi, theta, 300, seed)
        model = arima.search_orders(w, 0)
        found.append((len(model.phi), len(model.theta)))
        # Another order is only ever chosen for a better criterion.
        assert model.aicc <= min(arima.fit_arma(w, *order, constant).aicc for constant in (True, False)) + 1e-3
    assert order in found


def test_forecasts_of_plain_series():
    x = simulated([0.7], [], 200, 1) + 50
    fitted, ahead, order = arima.auto_arima_series(x, 30)
    assert len(fitted) == 200 and len(ahead) == 30 and np.isfinite(ahead).all()
    assert np.mean((x - fitted) ** 2) < 1.3 and order.startswith("ARIMA(")
    assert np.allclose(arima.auto_arima_series(np.full(20, 7.0), 3)[1], 7)
    assert np.allclose(arima.auto_arima_series(np.arange(30.0), 3)[1], [30, 31, 32])
    assert np.allclose(arima.auto_arima_series(np.array([1.0, 2.0]), 2)[1], 2)


def monthly(spark, series: dict[str, list[float]]):
    rows = [(key, t, datetime.date(2013 + (t + 10) // 12, (t + 10) % 12 + 1, 1), float(v), int(v)) for key, values in series.items() for t, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "market_segment string, t int, month date, sales double, quantity long")


def test_horizon_reaches_past_the_last_month(spark):
    series = monthly(spark, {"flat": [5] * 12, "short": [1, 2, 4], "long": list(range(1, 31))})
    found = fc.forecast_horizon(series).toPandas()
    assert found.groupby(["market_segment", "measure"]).size().eq(6).all() and len(found) == 36
    flat = found[found.market_segment == "flat"]
    assert np.allclose(flat.trend_forecast, 5) and np.allclose(flat.arima_forecast, 5)
    assert sorted(set(flat.t)) == list(range(13, 19)) and min(flat.month) == datetime.date(2014, 12, 1)
    assert found[found.market_segment == "short"].trend_forecast.isna().all()
    assert found[found.market_segment == "long"].arima_forecast.notna().all()


def test_short_series_keep_their_rows(spark):
    series = monthly(spark, {"nine": list(range(9)), "four": [1, 2, 3, 4], "ten": list(range(10))})
    smooth = {(r.market_segment, r.t): r.s_sales for r in fc.smoothed(series).collect()}
    assert [smooth["nine", t] for t in (1, 2, 3, 4)] == [None, 1.0, None, None]
    assert [smooth["ten", t] for t in (1, 2, 3, 4, 5)] == [0.0, 1.0, 2.0, 3.0, None]
    fits = fc.trend_fit(series).toPandas()
    assert fits.groupby("market_segment").size().to_dict() == {"nine": 18, "four": 8, "ten": 20}
    assert fits.fitted.isna().all() and fits.groupby("market_segment").is_forecast.sum().to_dict() == {"nine": 12, "four": 8, "ten": 12}


def test_tails_match_published_values():
    # Chi-square critical values at 5 % and 1 %.
    for degrees, five, one in ((1, 3.841, 6.635), (2, 5.991, 9.210), (3, 7.815, 11.345), (10, 18.307, 23.209)):
        assert whiteness.chi_square_tail(five, degrees) == pytest.approx(0.05, abs=2e-5)
        assert whiteness.chi_square_tail(one, degrees) == pytest.approx(0.01, abs=2e-5)
    assert whiteness.chi_square_tail(0, 3) == 1
    assert whiteness.kpss_p(0.463) == 0.05 and whiteness.kpss_p(0.1) == 0.1 and whiteness.kpss_p(9) == 0.01
    assert whiteness.adf_p(-3.45, 100) == pytest.approx(0.05) and whiteness.adf_p(-3.55, 37) == pytest.approx(0.05, abs=0.002)


def test_dickey_fuller_p_values_are_uniform_for_random_walks():
    walks = np.random.default_rng(5).normal(size=(2000, 100)).cumsum(axis=1)
    p = np.array([whiteness.adf_p(adf_statistic(x)[1], 100) for x in walks])
    assert abs((p <= 0.05).mean() - 0.05) < 0.02 and abs((p <= 0.1).mean() - 0.1) < 0.03


def test_residual_tests_tell_noise_from_a_pattern(spark):
    rng = np.random.default_rng(2)
    rows = [(k, t, float(v)) for k, x in {"noise": rng.normal(size=60), "wave": np.sin(np.arange(60) / 3), "flat": np.zeros(60), "short": np.ones(5)}.items() for t, v in enumerate(x)]
    found = {r.k: r for r in whiteness.white_noise_tests(spark.createDataFrame(rows, "k string, t int, e double"), ["k"], "t", "e").collect()}
    assert min(found["noise"].ljung_box_p) > 0.01 and found["noise"].adf_p <= 0.05
    assert max(found["wave"].ljung_box_p) < 0.001
    assert found["flat"].ljung_box_p == [None] * 10 and found["flat"].kpss_stat is None and found["flat"].residuals == [0.0] * 60
    assert found["short"][1:] == (None,) * 6


def test_residual_tests_cover_every_model(spark, sf_dir):
    found = fc.segment_residual_tests(spark, sf_dir).toPandas()
    q = fc.segment_detrended_ljung_box(spark, sf_dir).toPandas()
    assert len(found) == 4 * q.market_segment.nunique()
    assert found.residuals.str.len().eq(42).all() and found.ljung_box_p.str.len().eq(10).all()
    assert ((found.adf_p >= 0) & (found.adf_p <= 1) & (found.kpss_p >= 0.01) & (found.kpss_p <= 0.1)).all()


def test_arima_job_runs_per_series(spark, sf_dir):
    out = fc.segment_arima_forecast(spark, sf_dir).toPandas()
    per = out.groupby(["market_segment", "measure", "basis"]).is_forecast.sum()
    assert (per == 6).all()
    assert out[out.is_forecast].value.notna().all()
