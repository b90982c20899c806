"""Loan jobs: SQL statements, brute-force model and clustering checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.operators import linear
from casebook.plans import loans
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (loans.loans_clean, loans.LOANS_CLEAN_SQL),
    (loans.loan_constant_columns, loans.LOAN_CONSTANT_COLUMNS_SQL),
    (loans.loan_status_by_grade, loans.LOAN_STATUS_BY_GRADE_SQL),
    (loans.loan_status_mix, loans.LOAN_STATUS_MIX_SQL),
    (loans.loan_income_deciles, loans.LOAN_INCOME_DECILES_SQL),
    (loans.loan_amount_histogram, loans.LOAN_AMOUNT_HISTOGRAM_SQL),
    (loans.loan_income_histogram, loans.LOAN_INCOME_HISTOGRAM_SQL),
    (loans.loan_amount_income_bins, loans.LOAN_AMOUNT_INCOME_BINS_SQL),
    (loans.loan_state_summary, loans.LOAN_STATE_SUMMARY_SQL),
    (loans.loan_issue_month_trend, loans.LOAN_ISSUE_MONTH_TREND_SQL),
    (loans.loan_correlation_matrix, loans.LOAN_CORRELATION_MATRIX_SQL),
    (loans.emp_title_similar_pairs, loans.EMP_TITLE_SIMILAR_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def _union_find(items, edges):
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in items:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_clusters_match_union_find(spark, sf_dir):
    pairs = duckdb_frame(sf_dir, loans.EMP_TITLE_SIMILAR_PAIRS_SQL)
    t = duckdb_frame(sf_dir, "SELECT nullif(trim(regexp_replace(lower(emp_title), '\\s+', ' ', 'g')), '') AS title, count(*) AS n FROM loans GROUP BY 1")
    t = t[t.title.notna()]
    ones = [(a, b) for a, b, d in pairs.itertuples(index=False) if d == 1]
    want = _union_find(list(t.title), ones)
    got = {r["title"]: r["cluster_id"] for r in loans.emp_title_clusters(spark, sf_dir).collect()}
    assert got == want
    canon = {r["title"]: r["canonical"] for r in loans.emp_title_canonical(spark, sf_dir).collect()}
    counts = dict(zip(t.title, t.n))
    for title, c in canon.items():
        assert canon[c] == c
        members = [x for x in want if want[x] == want[title]]
        best = min(members, key=lambda x: (-counts[x], x))
        assert c == best


def test_clusters_on_made_up_titles(spark):
    # Made-up job titles for the test: a chain a-b-c one edit apart, plus an isolated title.
    df = spark.createDataFrame([("manager",), ("managr",), ("manage",), ("nurse",), ("Manager ",)], "emp_title string")
    from casebook.functions import normalize_title
    from casebook.operators.similarity import connected_components, similar_pairs

    t = df.select(normalize_title("emp_title").alias("title")).groupBy("title").count()
    links = similar_pairs(t, "title", 1)
    comp = {r["v"]: r["component"] for r in connected_components(t.select("title").withColumnRenamed("title", "v"), links, "v").collect()}
    assert comp == {"manager": "manage", "managr": "manage", "manage": "manage", "nurse": "nurse"}


def test_rate_model_matches_lstsq(spark, sf_dir):
    got = loans.loan_rate_linear_model(spark, sf_dir).toPandas().set_index("term")
    rows, feats = loans.rate_design(loans.clean_loans(spark, sf_dir))
    pdf = rows.select("int_rate", *[feats[n].alias(n) for n in feats]).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[n].to_numpy(dtype=float) for n in feats])
    y = pdf["int_rate"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    s2 = res @ res / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    names = ["intercept", *feats]
    for i, n in enumerate(names):
        assert math.isclose(got.loc[n, "estimate"], beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got.loc[n, "std_error"], se[i], rel_tol=1e-6, abs_tol=1e-9)


def test_aliased_column_is_left_out(spark):
    from pyspark.sql import functions as F

    from casebook.operators import linear

    rng = np.random.default_rng(1)
    x1 = rng.normal(size=200)
    x2 = rng.normal(size=200)
    rows = [(float(a), float(b), float(2 * a - b), float(1 + 3 * a - 2 * b + rng.normal(scale=0.01))) for a, b in zip(x1, x2)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = linear.fit_ols(linear.gram(df, "y", {"a": F.col("a"), "b": F.col("b"), "c": F.col("c")}))
    assert fit.names == ["a", "b"] and fit.dropped == ["c"]
    assert abs(fit.coef[0] - 3) < 0.01 and abs(fit.coef[1] + 2) < 0.01 and abs(fit.intercept - 1) < 0.01


def test_holdout_r2_runs(spark, sf_dir):
    r = loans.loan_rate_holdout_r2(spark, sf_dir).first()
    n = loans.rate_design(loans.clean_loans(spark, sf_dir))[0].count()
    assert r["n_train"] + r["n_test"] == n
    assert abs(r["n_test"] - 0.3 * n) <= 4 * math.sqrt(n * 0.21)
    assert r["holdout_r2"] is None or 0 <= r["holdout_r2"] <= 1


def test_density_integrates_to_one(spark, sf_dir):
    d = loans.loan_dti_density(spark, sf_dir).toPandas()
    for _, g in d.groupby("bin_no"):
        g = g.sort_values("point")
        assert len(g) == 512
        area = np.trapezoid(g.density, g.x)
        assert 0.97 < area < 1.01


def test_elimination_drops_noise_terms(spark):
    from pyspark.sql import functions as F

    from casebook.operators import linear

    rng = np.random.default_rng(8)
    n = 2000
    a, b, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    rows = [(float(x), float(z), float(e), float(2 + 1.5 * x - 0.5 * z + rng.normal(scale=0.5))) for x, z, e in zip(a, b, noise)]
    df = spark.createDataFrame(rows, "a double, b double, e double, y double")
    g = linear.gram(df, "y", {c: F.col(c) for c in ("a", "b", "e")})
    fit, trace = linear.eliminate(g, ["a", "b", "e"])
    assert fit.names == ["a", "b"]
    assert [t["term"] for t in trace] == ["e"]


def test_selection_trace_matches_plain_least_squares(spark, sf_dir):
    trace = loans.loan_rate_stepwise_trace(spark, sf_dir).toPandas()
    rows, feats = loans.rate_design(loans.clean_loans(spark, sf_dir))
    train = loans.split_by_key(rows, "id", 0.7, 100).where("split = 'train'").select("int_rate", *[e.alias(n) for n, e in feats.items()]).toPandas()
    terms, y = list(feats), train.int_rate.to_numpy()
    assert (np.diff(trace.aic) < 0).all() and (trace.n_train == len(train)).all()

    def rss(names):
        X = np.column_stack([np.ones(len(y)), *[train[n] / abs(train[n]).max() for n in names]])
        return float(((y - X @ np.linalg.lstsq(X, y, rcond=None)[0]) ** 2).sum())

    for step in trace.itertuples():
        if step.action == "drop":
            terms.remove(step.term)
        assert step.n_coefs == len(terms) + 1
        assert math.isclose(step.rss, rss(terms), rel_tol=1e-6)
        assert math.isclose(step.aic, len(y) * math.log(step.rss / len(y)) + 2 * step.n_coefs, rel_tol=1e-9)
    best = min((len(y) * math.log(rss([t for t in terms if t != d]) / len(y)) + 2 * len(terms) for d in terms), default=math.inf)
    assert best >= trace.aic.iloc[-1] - 1e-9


def test_selection_of_exact_and_missing_rows(spark):
    rows = spark.createDataFrame([(float(2 * i), float(i)) for i in range(9)], "y double, x double")
    found = loans.selection_trace(spark, linear.gram(rows, "y", {"x": F.col("x")})).collect()
    assert [(r.step, r.n_coefs, r.aic, r.adj_r2) for r in found] == [(0, 2, None, None)]
    assert loans.selection_trace(spark, linear.gram(rows.limit(0), "y", {"x": F.col("x")})).count() == 0


def test_keys_of_similar_values_are_never_broadcast(spark):
    from casebook.operators.similarity import similar_pairs

    # Seven values look tiny to the planner, whatever the number of their keys.
    values = spark.createDataFrame([(v,) for v in ("clerk", "clerks", "clark", "nurse", "nurses", "purse", None)], "title string")
    pairs = similar_pairs(values, "title", 1)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().toString()
    assert {tuple(r) for r in pairs.collect()} == {("clerk", "clerks", 1), ("clark", "clerk", 1), ("nurse", "nurses", 1), ("nurse", "purse", 1)}
