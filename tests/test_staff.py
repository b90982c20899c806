"""HR jobs: SQL statements, split laws, encoding rules and the logistic fitter."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.operators import logistic, reduce
from casebook.plans import attrition, staff
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (staff.attendance_daily_hours, staff.ATTENDANCE_DAILY_HOURS_SQL),
    (staff.attendance_features, staff.ATTENDANCE_FEATURES_SQL),
    (staff.staff_model_table, staff.STAFF_MODEL_TABLE_SQL),
    (staff.staff_income_box_stats, staff.STAFF_INCOME_BOX_STATS_SQL),
    (staff.staff_income_outliers, staff.STAFF_INCOME_OUTLIERS_SQL),
    (staff.staff_attrition_rates, staff.STAFF_ATTRITION_RATES_SQL),
    (staff.staff_measure_histograms, staff.STAFF_MEASURE_HISTOGRAMS_SQL),
    (attrition.attrition_confusion, attrition.ATTRITION_CONFUSION_SQL),
    (attrition.attrition_cutoff_sweep, attrition.ATTRITION_CUTOFF_SWEEP_SQL),
    (attrition.attrition_balanced_cutoff, attrition.ATTRITION_BALANCED_CUTOFF_SQL),
    (attrition.attrition_roc_curve, attrition.ATTRITION_ROC_CURVE_SQL),
    (attrition.attrition_ks_statistic, attrition.ATTRITION_KS_STATISTIC_SQL),
    (attrition.attrition_gain_lift, attrition.ATTRITION_GAIN_LIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_larger_data(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/sf0.1"), f"{data_root}/sf0.1", sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_split_counts_and_repeatability(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = staff.staff_train_test_split(spark, base).toPandas()
    for _, g in a.groupby("attrition"):
        n = len(g)
        want = math.floor(0.7 * n + 0.5)
        assert (g.split == "train").sum() == want
    table = staff.model_table(spark, base).repartition(5).orderBy(F.rand(9))
    b = staff.split_table(table).select("employee_id", "split").toPandas()
    assert dict(zip(a.employee_id, a.split)) == dict(zip(b.employee_id, b.split))


def test_encoding_rules(spark):
    df = spark.createDataFrame([(1, "a", "x", "k"), (2, "b", "x", "m"), (3, "a", "x", "n")], "employee_id long, two string, one string, three string")
    enc = staff.encoded_columns(staff.text_levels(df, ["two", "one", "three"]))
    assert sorted(enc) == ["three_m", "three_n", "two"]
    got = {r["employee_id"]: (r["two"], r["three_m"], r["three_n"]) for r in df.select("employee_id", *[e.alias(n) for n, e in enc.items()]).collect()}
    assert got == {1: (1, 0, 0), 2: (0, 1, 0), 3: (1, 0, 1)}


def test_vif_matches_numpy(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = staff.staff_vif(spark, base).toPandas().set_index("feature")
    pdf = staff.model_table(spark, base).select(*staff.VIF_PREDICTORS).toPandas().astype(float)
    inv = np.linalg.inv(np.corrcoef(pdf.to_numpy().T))
    for i, c in enumerate(staff.VIF_PREDICTORS):
        assert math.isclose(got.loc[c, "vif"], inv[i, i], rel_tol=1e-6)


def test_logistic_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(3)
    n = 3000
    X = rng.normal(size=(n, 3))
    beta = np.array([-1.0, 1.5, 0.0, -0.7])
    y = (rng.random(n) < 1 / (1 + np.exp(-(beta[0] + X @ beta[1:])))).astype(float)
    rows = [(float(yy), [1.0, *map(float, xx)]) for yy, xx in zip(y, X)]
    df = spark.createDataFrame(rows, "y double, x array<double>").repartition(4)
    fit = logistic.fit(df, [0, 1, 2, 3])
    assert np.allclose(fit.beta, beta, atol=0.15)
    best, trace = logistic.stepwise_aic(df, [0, 1, 2, 3])
    assert 2 not in best.terms and {0, 1, 3} <= set(best.terms)


def test_models_never_see_the_fold_they_leave_out(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(900), rng.normal(5, 3, size=(900, 3)), np.ones(900)])
    y = (rng.random(900) < 1 / (1 + np.exp(5 - x[:, 1]))).astype(float)
    fold = np.arange(900) % 3

    def fits(x, y):
        rows = spark.createDataFrame([(float(a), b.tolist(), int(f)) for a, b, f in zip(y, x, fold)], "y double, x array<double>, fold int").repartition(3)
        views = logistic.views(rows, 5, [1, 2, 3], [0, 1, 2])
        assert all(view.columns == [0, 1, 2, 3] for view in views)
        return [chosen for chosen, _ in logistic.evaluated(rows, logistic.together([logistic.stepwise(view) for view in views]))]

    before = fits(x, y)
    x[fold == 1, 1:4] *= 50
    y[fold == 1] = 1 - y[fold == 1]
    after = fits(x, y)
    same = lambda i: before[i].terms == after[i].terms and np.allclose(before[i].beta, after[i].beta) and np.allclose(before[i].view.shift, after[i].view.shift)
    assert same(1) and not same(0) and not same(2)


def test_sums_are_staged_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(reduce, "FAN_IN", 3)
    data = spark.range(1000, numPartitions=20).toDF("x")
    total = reduce.summed(data, lambda batches: sum((np.full(5000, float(pdf.x.sum())) for pdf in batches), np.zeros(5000)), 5000)
    assert np.allclose(total, 499_500)


def test_watchlist_ranks_those_still_employed(spark):
    rows = [(1, "No", 0.5), (2, "Yes", 0.9), (3, "No", 0.7), (4, "No", 0.5), (5, "No", 0.1)]
    found = attrition.watchlist(spark.createDataFrame(rows, "employee_id long, attrition string, probability double"))
    assert {r.employee_id: (r.at_risk, r.risk_rank) for r in found.collect()} == {1: (True, 2), 2: (True, None), 3: (True, 1), 4: (True, 3), 5: (False, 4)}


def test_watchlist_scores_everybody(spark, data_root):
    found = attrition.staff_attrition_watchlist(spark, f"{data_root}/sf0.1").toPandas()
    table = staff.staff_model_table(spark, f"{data_root}/sf0.1").toPandas()
    assert sorted(found.employee_id) == sorted(table.employee_id) and found.probability.between(0, 1).all()


def test_model_job_scores_test_rows(spark, data_root):
    base = f"{data_root}/sf0.1"
    out = attrition.attrition_logistic_model(spark, base).toPandas()
    split = staff.staff_train_test_split(spark, base).toPandas()
    assert set(out.employee_id) == set(split[split.split == "test"].employee_id)
    assert out.probability.between(0, 1).all()
