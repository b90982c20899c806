"""Store-line jobs: SQL statements, sketch error bounds, sample laws."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from casebook.plans import store
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (store.store_lines_ingest, store.STORE_LINES_INGEST_SQL),
    (store.store_null_profile, store.STORE_NULL_PROFILE_SQL),
    (store.store_duplicate_rows, store.STORE_DUPLICATE_ROWS_SQL),
    (store.store_summary_stats, store.STORE_SUMMARY_STATS_SQL),
    (store.leader_per_measure, store.LEADER_PER_MEASURE_SQL),
    (store.customer_sales_rank, store.CUSTOMER_SALES_RANK_SQL),
    (store.top_products_per_market, store.TOP_PRODUCTS_PER_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[1:4], ids=[c[0].__name__ for c in CASES[1:4]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {(r["market"], r["month"]): (r["approx_customers"], r["n_lines"]) for r in store.approx_distinct_customers_by_market(spark, sf_dir).collect()}
    exact = duckdb_frame(
        sf_dir,
        """SELECT market, CAST(date_trunc('month', try_strptime(order_date, '%d-%m-%Y')) AS DATE) AS month,
                  count(DISTINCT customer_id) AS c, count(DISTINCT row_id) AS n
           FROM store_lines WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL GROUP BY 1, 2""",
    )
    assert len(got) == len(exact)
    for r in exact.itertuples():
        approx, n = got[(r.market, r.month.date() if hasattr(r.month, "date") else r.month)]
        assert abs(approx - r.c) <= 0.05 * r.c
        assert n == r.n


def test_approx_quantiles_rank_error(spark, sf_dir):
    got = store.approx_sales_quantiles(spark, sf_dir).toPandas().set_index("sub_category")
    lines = duckdb_frame(sf_dir, "SELECT DISTINCT ON (row_id) sub_category, sales FROM store_lines")
    for sub, grp in lines.groupby("sub_category"):
        vals = sorted(grp["sales"])
        n = len(vals)
        assert got.loc[sub, "n_lines"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got.loc[sub, col]
            assert v in vals
            target = math.ceil(p * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
