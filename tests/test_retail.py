"""Retail star-schema jobs against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.plans import retail
from tests.oracle import assert_same

CASES = [
    (retail.retail_sales_totals, retail.RETAIL_SALES_TOTALS_SQL),
    (retail.customers_per_region, retail.CUSTOMERS_PER_REGION_SQL),
    (retail.top_customer_region, retail.TOP_CUSTOMER_REGION_SQL),
    (retail.units_per_product, retail.UNITS_PER_PRODUCT_SQL),
    (retail.region_subcategory_buyers, retail.REGION_SUBCATEGORY_BUYERS_SQL),
    (retail.profit_by_category, retail.PROFIT_BY_CATEGORY_SQL),
    (retail.profit_by_subcategory, retail.PROFIT_BY_SUBCATEGORY_SQL),
    (retail.least_profitable_subcategory_by_region, retail.LEAST_PROFITABLE_SUBCATEGORY_BY_REGION_SQL),
    (retail.star_fact_enriched_build, retail.STAR_FACT_ENRICHED_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_region_keys_fold_case_and_space(spark):
    cust = spark.createDataFrame(
        [("c1", "Atlantic"), ("c2", " ATLANTIC"), ("c3", "ATLANTIC"), ("c4", None), ("c5", "WEST")],
        "cust_id string, region string",
    )
    got = {r["region"]: r["no_of_customers"] for r in retail.region_customer_counts(cust).collect()}
    assert got == {"ATLANTIC": 3, None: 1, "WEST": 1}


def test_enrich_marks_unknown_keys(spark):
    fact = spark.createDataFrame([("o1", "p1", "c1"), ("o2", "p9", "c1"), ("o3", "p1", "c9")], "ord_id string, prod_id string, cust_id string")
    cust = spark.createDataFrame([("c1", "A", " east", "S")], "cust_id string, customer_name string, region string, customer_segment string")
    prod = spark.createDataFrame([("Cat", "Sub", "p1")], "product_category string, product_sub_category string, prod_id string")
    got = {r["ord_id"]: (r["_issue"], r["region"]) for r in retail.enrich_fact(fact, cust, prod).collect()}
    assert got["o1"] == (None, "EAST")
    assert got["o2"][0] == "unknown prod_id"
    assert got["o3"][0] == "unknown cust_id"


def test_report_has_every_section(spark, sf_dir):
    sections = {r[0] for r in retail.retail_star_report(spark, sf_dir).select("section").distinct().collect()}
    assert len(sections) == 8
    assert retail.retail_star_report(spark, sf_dir).where(F.col("value").isNull() & (F.col("metric") == "n_lines")).count() == 0
