"""Investment analysis jobs against their SQL statements, plus repair laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.functions import repair_na_zero
from casebook.plans import investment as inv
from casebook.sources import load_table
from casebook.streaming.jobs import company_funding_totals
from tests.oracle import assert_same

CASES = [
    (inv.funding_master_build, inv.FUNDING_MASTER_BUILD_SQL),
    (inv.funding_key_gaps, inv.FUNDING_KEY_GAPS_SQL),
    (inv.company_candidate_keys, inv.COMPANY_CANDIDATE_KEYS_SQL),
    (inv.category_funding_trend, inv.CATEGORY_FUNDING_TREND_SQL),
    (inv.funding_type_choice, inv.FUNDING_TYPE_CHOICE_SQL),
    (inv.top_countries_by_funding, inv.TOP_COUNTRIES_BY_FUNDING_SQL),
    (inv.english_top_countries, inv.ENGLISH_TOP_COUNTRIES_SQL),
    (inv.sector_map_repair, inv.SECTOR_MAP_REPAIR_SQL),
    (inv.company_main_sector, inv.COMPANY_MAIN_SECTOR_SQL),
    (inv.country_sector_summary, inv.COUNTRY_SECTOR_SUMMARY_SQL),
    (inv.top_sectors_per_country, inv.TOP_SECTORS_PER_COUNTRY_SQL),
    (inv.top_company_per_sector, inv.TOP_COMPANY_PER_SECTOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[1:9], ids=[c[0].__name__ for c in CASES[1:9]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_na_zero_repair(spark):
    df = spark.createDataFrame([("Fi0nce Apps",), ("0notech",), ("Commerce 2.0",), ("Plain",), (None,)], "c string")
    got = [r[0] for r in df.select(repair_na_zero("c")).collect()]
    assert got == ["Finance Apps", "Nanotech", "Commerce 2.0", "Plain", None]


def test_funnel_has_every_step(spark, sf_dir):
    steps = {r[0] for r in inv.investment_funnel(spark, sf_dir).select("step").distinct().collect()}
    assert steps == {"funding_type", "top_countries", "english_countries", "country_sectors", "top_sectors", "top_companies"}


def test_funnel_follows_the_chosen_type(spark, sf_dir, tmp_path):
    # Made up: angel rounds of 10 million, all others too large.
    amount = F.when(F.col("funding_round_type") == "angel", 1e7).otherwise(5e7)
    load_table(spark, sf_dir, "funding_rounds").withColumn("raised_amount_usd", amount).write.parquet(f"{tmp_path}/funding_rounds.parquet")
    for name in ("companies", "sector_map"):
        load_table(spark, sf_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = inv.investment_funnel(spark, str(tmp_path)).where("step = 'top_countries' AND metric = 'total_amount'").collect()
    r, c = inv.rounds(spark, str(tmp_path)), inv.companies(spark, str(tmp_path))
    angel = {x["country_code"]: x["total_amount"] for x in inv.country_totals(r, c, "angel").collect()}
    assert found and all(angel[x["item"]] == x["value"] for x in found)


def test_master_keeps_text_as_it_is(spark, sf_dir, tmp_path):
    # Made-up names that a text file could change.
    names = F.element_at(F.array(*map(F.lit, [" Foo ", "NA", "two\nlines", 'a "b", c'])), F.pmod(F.hash("permalink"), F.lit(4)) + 1)
    load_table(spark, sf_dir, "companies").withColumn("name", names).write.parquet(f"{tmp_path}/companies.parquet")
    load_table(spark, sf_dir, "funding_rounds").write.parquet(f"{tmp_path}/funding_rounds.parquet")
    master = inv.funding_master_build(spark, str(tmp_path))
    assert master.count() == inv.rounds(spark, sf_dir).count()
    assert {x[0] for x in master.select("name").distinct().collect()} >= {" Foo ", "NA", "two\nlines", 'a "b", c'}


def test_company_funding_counts_a_round_once(spark):
    r = spark.createDataFrame(
        [("a", "r1", "10-01-2010", 5.0), ("a", "r1", "10-01-2010", 5.0), ("a", "r2", "bad", None), ("b", "r3", "01-02-2011", 1.0)],
        "company_permalink string, funding_round_permalink string, funded_at string, raised_amount_usd double",
    )
    got = {x["company_permalink"]: x for x in company_funding_totals(r).collect()}
    assert (got["a"]["n_rounds"], got["a"]["n_with_amount"], got["a"]["total_raised"]) == (2, 1, 5.0)
    assert str(got["a"]["last_funded"]) == "2010-01-10"
    assert got["b"]["n_rounds"] == 1
