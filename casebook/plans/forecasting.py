"""Monthly segment-market forecasting over the store lines.

Every series (``segment || '_' || market``) is handled by the same job; the
raw lines are reduced to one row per series and month by a partial plus final
aggregate, so everything after that step is small and grows with the number
of series, not the number of lines. The last six months of each series are
held out to score forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import concat_key
from casebook.operators import arima
from casebook.operators.timeseries import (
    acf,
    adf_trend,
    centred_moving_average,
    fit_harmonic_trend,
    forecast_errors,
    kpss_level,
    ljung_box,
    monthly_series,
    pacf_from_acf,
)
from casebook.operators.whiteness import white_noise_tests
from casebook.plans.store import distinct_lines, with_order_month
from casebook.session import cut_lineage

KEY = "market_segment"
HOLDOUT = 6
CV_MONTHS = 42


def segment_series(spark: SparkSession, base: str) -> DataFrame:
    lines = with_order_month(distinct_lines(spark, base)).withColumn(KEY, concat_key(["segment", "market"]))
    return monthly_series(
        lines,
        [KEY, "segment", "market"],
        "month",
        {"sales": (F.col("sales"), "double"), "quantity": (F.col("quantity"), "long"), "profit": (F.col("profit"), "double")},
    )


def stored_series(spark: SparkSession, base: str) -> DataFrame:
    """The monthly series written once, for jobs that use them several times."""
    return cut_lineage(segment_series(spark, base))


def segment_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales, quantity and profit per series, zero-filled, with month index."""
    return segment_series(spark, base).select(KEY, "segment", "market", "month", "t", "sales", "quantity", "profit", "n_lines")


SEGMENT_MONTHLY_SERIES_SQL = """
WITH l AS (
  SELECT segment, market, segment || '_' || market AS market_segment,
         CAST(date_trunc('month', try_strptime(order_date, '%d-%m-%Y')) AS DATE) AS month, sales, quantity, profit
  FROM (SELECT DISTINCT ON (row_id) * FROM store_lines)
  WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL),
r AS (SELECT min(month) AS lo, max(month) AS hi FROM l),
s AS (SELECT DISTINCT market_segment, segment, market FROM l),
g AS (SELECT s.*, CAST(m.generate_series AS DATE) AS month
      FROM s, r, generate_series(r.lo, r.hi, INTERVAL 1 MONTH) m),
a AS (SELECT market_segment, month, sum(sales) AS sales, sum(quantity) AS quantity, sum(profit) AS profit,
             count(*) AS n_lines FROM l GROUP BY 1, 2)
SELECT g.market_segment, g.segment, g.market, g.month,
       CAST(date_diff('month', (SELECT lo FROM r), g.month) + 1 AS INT) AS t,
       coalesce(a.sales, 0) AS sales, CAST(coalesce(a.quantity, 0) AS BIGINT) AS quantity,
       coalesce(a.profit, 0) AS profit, coalesce(a.n_lines, 0) AS n_lines
FROM g LEFT JOIN a USING (market_segment, month)
"""


def _with_length(series: DataFrame) -> DataFrame:
    return series.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))


# ---------------------------------------------------------------- profit steadiness

def profit_cv(series: DataFrame, first_n: int = CV_MONTHS) -> DataFrame:
    early = F.col("t") <= first_n
    per = series.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sum("profit").alias("total_profit"),
        F.stddev_samp(F.when(early, F.col("profit"))).alias("_sd"),
        F.avg(F.when(early, F.col("profit"))).alias("_mean"),
    )
    cv = F.when(F.col("n_months") >= first_n, F.try_divide(F.col("_sd"), F.nullif(F.col("_mean"), F.lit(0.0))))
    per = per.withColumn("cv", cv)
    # One row per series: a global window over this small table is fine.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("cv"), F.asc(KEY)))
    return per.withColumn("rank", rank).select(KEY, "n_months", "total_profit", "cv", "rank")


def segment_profit_cv(spark: SparkSession, base: str) -> DataFrame:
    """Series ranked by the coefficient of variation of monthly profit, steadiest first."""
    return profit_cv(segment_series(spark, base))


SEGMENT_PROFIT_CV_SQL = f"""
WITH ms AS ({SEGMENT_MONTHLY_SERIES_SQL}),
p AS (SELECT market_segment, CAST(count(*) AS INT) AS n_months, sum(profit) AS total_profit,
             stddev_samp(CASE WHEN t <= 42 THEN profit END) AS sd, avg(CASE WHEN t <= 42 THEN profit END) AS mu
      FROM ms GROUP BY 1)
SELECT market_segment, n_months, total_profit,
       CASE WHEN n_months >= 42 AND mu <> 0 THEN sd / mu END AS cv,
       CAST(row_number() OVER (ORDER BY CASE WHEN n_months >= 42 AND mu <> 0 THEN sd / mu END ASC NULLS LAST,
                                        market_segment) AS INT) AS rank
FROM p
"""


# ---------------------------------------------------------------- smoothing and trend

def smoothed(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """All months; the smoothed values cover those before the last ``holdout``."""
    columns = {"sales": "s_sales", "quantity": "s_quantity"}
    return centred_moving_average(_with_length(series), [KEY], "t", columns, F.col("n") - holdout)


def segment_smoothed_series(spark: SparkSession, base: str) -> DataFrame:
    """Centred three-month average of sales and quantity on training months, ends extrapolated."""
    training = smoothed(segment_series(spark, base)).where(F.col("t") <= F.col("n") - HOLDOUT)
    return training.select(KEY, "t", "sales", "s_sales", "quantity", "s_quantity")


SEGMENT_SMOOTHED_SERIES_SQL = f"""
WITH ms AS ({SEGMENT_MONTHLY_SERIES_SQL}),
tr AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY market_segment) AS n FROM ms) WHERE t <= n - 6),
ma AS (SELECT *, max(t) OVER (PARTITION BY market_segment) AS m,
         (lag(sales) OVER w + sales + lead(sales) OVER w) / 3.0 AS ma_s,
         (lag(quantity) OVER w + quantity + lead(quantity) OVER w) / 3.0 AS ma_q
       FROM tr WINDOW w AS (PARTITION BY market_segment ORDER BY t)),
e AS (SELECT *,
        CASE WHEN m < 4 THEN ma_s
             WHEN t = 1 THEN 2 * lead(ma_s, 1) OVER w - lead(ma_s, 2) OVER w
             WHEN t = m THEN 2 * lag(ma_s, 1) OVER w - lag(ma_s, 2) OVER w ELSE ma_s END AS s_sales,
        CASE WHEN m < 4 THEN ma_q
             WHEN t = 1 THEN 2 * lead(ma_q, 1) OVER w - lead(ma_q, 2) OVER w
             WHEN t = m THEN 2 * lag(ma_q, 1) OVER w - lag(ma_q, 2) OVER w ELSE ma_q END AS s_quantity
      FROM ma WINDOW w AS (PARTITION BY market_segment ORDER BY t))
SELECT market_segment, t, sales, s_sales, quantity, s_quantity FROM e
"""

MEASURES = ["sales", "quantity"]


def trend_fit(series: DataFrame, holdout: int = HOLDOUT, horizon: int = 0) -> DataFrame:
    """``(market_segment, measure, t, fitted, is_forecast)`` for every month of each series and ``horizon`` more."""
    stacked = _stacked(smoothed(series, holdout), {m: f"s_{m}" for m in MEASURES}, "y")
    return fit_harmonic_trend(stacked, [KEY, "measure"], "t", "y", holdout, horizon)


def segment_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Trend and seasonal least-squares fit of each smoothed series, with six-month forecasts."""
    return trend_fit(segment_series(spark, base)).select(KEY, "measure", "t", "fitted", "is_forecast")


def _stacked(series: DataFrame, columns: dict[str, str], name: str) -> DataFrame:
    """``(market_segment, t, measure, <name>)``: one row per month and measure."""
    values = [F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias(name)) for m, c in columns.items()]
    return series.select(KEY, "t", F.inline(F.array(*values)))


def _long_actuals(series: DataFrame) -> DataFrame:
    return _stacked(series, {m: m for m in MEASURES}, "actual")


def segment_trend_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE of the trend forecasts on the held-out months."""
    series = stored_series(spark, base)
    fits = trend_fit(series).where("is_forecast")
    joined = fits.join(_long_actuals(series), [KEY, "measure", "t"])
    return forecast_errors(joined, [KEY, "measure"], "actual", "fitted")


# ---------------------------------------------------------------- diagnostics

def segment_acf(spark: SparkSession, base: str) -> DataFrame:
    """Sample autocorrelation of each series' monthly sales."""
    return acf(segment_series(spark, base), [KEY], "t", "sales")


SEGMENT_ACF_SQL = f"""
WITH ms AS ({SEGMENT_MONTHLY_SERIES_SQL}),
d AS (SELECT market_segment, t, sales - avg(sales) OVER (PARTITION BY market_segment) AS e,
             count(*) OVER (PARTITION BY market_segment) AS n FROM ms),
den AS (SELECT market_segment, sum(e * e) AS den, any_value(n) AS n FROM d GROUP BY 1),
lags AS (SELECT market_segment, CAST(k.generate_series AS INT) AS lag
         FROM den, generate_series(1, CAST(least(floor(10 * log10(n)), n - 1) AS BIGINT)) k)
SELECT lags.market_segment, lags.lag,
       CASE WHEN den.den <> 0 THEN sum(a.e * b.e) / den.den END AS acf
FROM lags JOIN den USING (market_segment)
JOIN d a ON a.market_segment = lags.market_segment
JOIN d b ON b.market_segment = lags.market_segment AND b.t = a.t + lags.lag
GROUP BY lags.market_segment, lags.lag, den.den
"""


def segment_pacf(spark: SparkSession, base: str) -> DataFrame:
    """Partial autocorrelation of each series' monthly sales (Durbin-Levinson)."""
    return pacf_from_acf(segment_acf(spark, base), [KEY])


def segment_kpss(spark: SparkSession, base: str) -> DataFrame:
    """KPSS level-stationarity statistic of each series' monthly sales."""
    return kpss_level(segment_series(spark, base), [KEY], "t", "sales")


SEGMENT_KPSS_SQL = f"""
WITH ms AS ({SEGMENT_MONTHLY_SERIES_SQL}),
d AS (SELECT market_segment, t, sales - avg(sales) OVER (PARTITION BY market_segment) AS e,
             count(*) OVER (PARTITION BY market_segment) AS n FROM ms),
s AS (SELECT *, sum(e) OVER (PARTITION BY market_segment ORDER BY t ROWS UNBOUNDED PRECEDING) AS cs,
             CAST(floor(4 * pow(n / 100.0, 0.25)) AS INT) AS lags FROM d),
b AS (SELECT market_segment, any_value(n) AS n, any_value(lags) AS lags, sum(e * e) AS ss, sum(cs * cs) AS scs
      FROM s GROUP BY 1),
c AS (SELECT b.market_segment, sum((1 - k.generate_series / (b.lags + 1.0)) * x.e * y.e) AS wg
      FROM b, generate_series(1, b.lags) k
      JOIN s x ON x.market_segment = b.market_segment
      JOIN s y ON y.market_segment = b.market_segment AND y.t = x.t + k.generate_series
      GROUP BY 1)
SELECT b.market_segment, CAST(b.n AS INT) AS n, b.lags,
       CASE WHEN b.ss / b.n + 2.0 / b.n * coalesce(c.wg, 0) <> 0
            THEN b.scs / (b.n * b.n * (b.ss / b.n + 2.0 / b.n * coalesce(c.wg, 0))) END AS kpss_stat
FROM b LEFT JOIN c USING (market_segment)
"""


def segment_adf(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic (constant and trend) of each series' monthly sales."""
    return adf_trend(segment_series(spark, base).select(KEY, "t", "sales"), [KEY], "t", "sales")


def detrended_residuals(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    fits = trend_fit(series, holdout).where((F.col("measure") == "sales") & ~F.col("is_forecast"))
    return fits.join(series.select(KEY, "t", "sales"), [KEY, "t"]).select(KEY, "t", (F.col("sales") - F.col("fitted")).alias("resid"))


def segment_detrended_ljung_box(spark: SparkSession, base: str, max_h: int = 10) -> DataFrame:
    """Ljung-Box statistics, lags 1..10, of each series' sales after removing the trend fit."""
    resid = detrended_residuals(stored_series(spark, base))
    m = resid.groupBy(KEY).agg(F.count(F.lit(1)).alias("m"), F.count("resid").alias("_nn"))
    r = acf(resid.fillna({"resid": 0.0}), [KEY], "t", "resid", max_lag=F.lit(max_h))
    lb = ljung_box(r.join(m, KEY), [KEY], "m", max_h)
    # A series without a fit has null residuals: its statistics are null.
    return lb.join(m, KEY).select(KEY, F.col("h").cast("int").alias("h"), F.when(F.col("_nn") == F.col("m"), F.col("q")).alias("q"))


# ---------------------------------------------------------------- ARIMA and the whole job

def model_inputs(series: DataFrame, holdout: int = HOLDOUT) -> tuple[DataFrame, DataFrame]:
    """Training months as they are, and what the trend fit leaves of them: ``(market_segment, measure, t, y)``."""
    training = _stacked(_with_length(series).where(F.col("t") <= F.col("n") - holdout), {m: m for m in MEASURES}, "y")
    fits = trend_fit(series, holdout).where(~F.col("is_forecast"))
    rest = training.join(fits, [KEY, "measure", "t"]).select(KEY, "measure", "t", (F.col("y") - F.col("fitted")).alias("y"))
    return training.select(KEY, "measure", "t", "y"), rest


def arima_forecasts(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Automatic ARIMA per series and measure, on raw and on detrended values.

    ``(market_segment, measure, basis, t, value, is_forecast, order)``. Raw:
    the model of the training months, forecast over the held-out months.
    Detrended: the model of the training residuals after the trend fit, whose
    forecasts are added back to the trend forecasts.
    """
    raw, rest = (x.withColumn("basis", F.lit(name)) for x, name in zip(model_inputs(series, holdout), ("raw", "detrended")))
    fc = arima.auto_arima(raw.unionByName(rest), [KEY, "measure", "basis"], "t", "y", holdout)
    trend_future = trend_fit(series, holdout).select(KEY, "measure", "t", F.col("fitted").alias("_trend"))
    fc = fc.join(trend_future, [KEY, "measure", "t"], "left")
    value = F.when(F.col("basis") == "detrended", F.col("value") + F.col("_trend")).otherwise(F.col("value"))
    return fc.withColumn("value", value).drop("_trend")


def segment_arima_forecast(spark: SparkSession, base: str) -> DataFrame:
    """ARIMA order search and fit per series, raw and detrended, with six-month forecasts."""
    out = arima_forecasts(stored_series(spark, base))
    return out.select(KEY, "measure", "basis", "t", "value", "is_forecast", "order")


def forecast_horizon(series: DataFrame, horizon: int = HOLDOUT) -> DataFrame:
    """Forecasts for the ``horizon`` months after the last one, by models of all months.

    ``(market_segment, measure, t, month, trend_forecast, arima_forecast)``. The trend
    forecast is null for series of fewer than nine months.
    """
    trend = trend_fit(series, 0, horizon).where("is_forecast").select(KEY, "measure", "t", F.col("fitted").alias("trend_forecast"))
    values = _stacked(series, {m: m for m in MEASURES}, "y")
    models = arima.auto_arima(values, [KEY, "measure"], "t", "y", horizon).where("is_forecast")
    start = series.where("t = 1").select(KEY, F.col("month").alias("first"))
    return (
        trend.join(models.select(KEY, "measure", "t", F.col("value").alias("arima_forecast")), [KEY, "measure", "t"])
        .join(start, KEY)
        .select(KEY, "measure", "t", F.add_months("first", F.col("t") - 1).alias("month"), "trend_forecast", "arima_forecast")
    )


def segment_forecast_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Trend and ARIMA forecasts of sales and quantity for the six months after the last one."""
    return forecast_horizon(stored_series(spark, base))


def residual_tests(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """White-noise tests of what each model leaves of the training months.

    One row per series, measure and method: ``arima`` models the raw values,
    ``trend_arma`` adds a stationary model to the trend fit.
    """
    raw, rest = model_inputs(series, holdout)
    found = []
    for method, values, max_d in (("arima", raw, 2), ("trend_arma", rest, 0)):
        fitted = arima.auto_arima(values, [KEY, "measure"], "t", "y", 0, max_d=max_d)
        errors = values.join(fitted, [KEY, "measure", "t"]).select(KEY, "measure", F.lit(method).alias("method"), "t", (F.col("y") - F.col("value")).alias("e"))
        found.append(errors)
    tests = white_noise_tests(found[0].unionByName(found[1]), [KEY, "measure", "method"], "t", "e")
    names = lambda values: F.explode(F.array(*map(F.lit, values)))
    models = series.select(KEY).distinct().withColumn("measure", names(MEASURES)).withColumn("method", names(["arima", "trend_arma"]))
    return models.join(tests, [KEY, "measure", "method"], "left")


def segment_residual_tests(spark: SparkSession, base: str) -> DataFrame:
    """Ljung-Box, KPSS and Dickey-Fuller tests of the residuals of each series' forecasting models."""
    return residual_tests(stored_series(spark, base))


def segment_forecast_report(spark: SparkSession, base: str, n_series: int = 2) -> DataFrame:
    """Rank series by profit steadiness; for the steadiest, compare forecast accuracy.

    ``(market_segment, rank, cv, measure, method, me, rmse, mae, mpe, mape)``
    with methods ``trend`` and ``arima`` (trend plus ARIMA on the residuals).
    """
    series = stored_series(spark, base)
    ranking = profit_cv(series)
    chosen = ranking.where(F.col("rank") <= n_series).select(KEY, "rank", "cv")
    picked = series.join(F.broadcast(chosen.select(KEY)), KEY)
    actual = _long_actuals(picked)
    trend = trend_fit(picked).where("is_forecast").select(KEY, "measure", "t", F.lit("trend").alias("method"), F.col("fitted").alias("pred"))
    ar = (
        arima_forecasts(picked)
        .where(F.col("is_forecast") & (F.col("basis") == "detrended"))
        .select(KEY, "measure", "t", F.lit("arima").alias("method"), F.col("value").alias("pred"))
    )
    scored = trend.unionByName(ar).join(actual, [KEY, "measure", "t"])
    acc = forecast_errors(scored, [KEY, "measure", "method"], "actual", "pred")
    return chosen.join(acc, KEY).select(KEY, "rank", "cv", "measure", "method", "me", "rmse", "mae", "mpe", "mape")
