"""Valid but unusual tables: folders of part files, constant columns, nothing that parses."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from casebook.functions.parse import parse_ride_time, start_of_hour
from casebook.operators.components import component_roots
from casebook.plans import loans, rides, store
from casebook.sources import load_table
from casebook.streaming import jobs


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    load_table(spark, small_dir, "funding_rounds").repartition(3).write.parquet(f"{tmp_path}/funding_rounds.parquet")
    from_parts = jobs.company_funding_upsert(spark, str(tmp_path))
    assert from_parts.count() == jobs.company_funding_upsert(spark, small_dir).count() > 0


def test_loans_with_one_term(spark, small_dir, tmp_path):
    load_table(spark, small_dir, "loans").withColumn("term", F.lit(" 36 months")).write.parquet(f"{tmp_path}/loans.parquet")
    assert loans.loans_clean(spark, str(tmp_path)).select("term_months").distinct().count() == 1


def test_store_lines_without_a_valid_date(spark, small_dir, tmp_path):
    load_table(spark, small_dir, "store_lines").withColumn("order_date", F.lit("?")).write.parquet(f"{tmp_path}/store_lines.parquet")
    assert store.store_lines_ingest(spark, str(tmp_path)).count() == 0


def test_ride_requests_without_a_valid_time(spark, small_dir, tmp_path):
    bad = load_table(spark, small_dir, "ride_requests").withColumn("request_timestamp", F.lit("?"))
    bad.write.parquet(f"{tmp_path}/ride_requests.parquet")
    assert rides.ride_requests_ingest(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = parse_ride_time("t")
        row = spark.createDataFrame([("13/3/2016 2:30",)], "t string").select(ts.alias("t"), start_of_hour(ts).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row == (datetime.datetime(2016, 3, 13, 2, 30), datetime.datetime(2016, 3, 13, 2))


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    found = {r.v: r.component for r in component_roots(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}
