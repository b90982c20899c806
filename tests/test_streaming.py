"""Streaming jobs: same totals as a batch statement, across stops and re-sent rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from casebook.sources import load_table
from casebook.streaming import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.store_sales_stream_monthly, jobs.STORE_SALES_STREAM_MONTHLY_SQL),
    (jobs.ride_demand_stream, jobs.RIDE_DEMAND_STREAM_SQL),
    (jobs.company_funding_upsert, jobs.COMPANY_FUNDING_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_restart_with_late_and_resent_rows(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    lines = load_table(spark, sf_dir, "store_lines")
    # Newer months arrive first; older (late) rows and re-sent copies come after a stop.
    recent = lines.where(F.substring("order_date", 7, 4) >= "2013")
    older = lines.where(~(F.substring("order_date", 7, 4) >= "2013") | F.col("order_date").isNull())
    recent.repartition(3).write.mode("append").parquet(src)
    first = jobs.run_store_monthly(spark, src, table, ckpt, max_files=1)
    assert first.count() > 0
    older.repartition(2).write.mode("append").parquet(src)
    recent.limit(500).write.mode("append").parquet(src)
    final = jobs.run_store_monthly(spark, src, table, ckpt, max_files=1)
    assert_same(final.select("market_segment", "month", "sales", "quantity", "profit", "n_lines"), sf_dir, jobs.STORE_SALES_STREAM_MONTHLY_SQL)
