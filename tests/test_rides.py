"""Ride request jobs against their SQL statements, plus parsing edge cases."""

from __future__ import annotations

import datetime

import pytest

from casebook.functions import parse_ride_time, time_slot
from casebook.plans import rides
from tests.oracle import assert_same

CASES = [
    (rides.ride_requests_ingest, rides.RIDE_REQUESTS_INGEST_SQL),
    (rides.ride_status_by_hour, rides.RIDE_STATUS_BY_HOUR_SQL),
    (rides.ride_gap_by_slot, rides.RIDE_GAP_BY_SLOT_SQL),
    (rides.ride_status_by_day_slot, rides.RIDE_STATUS_BY_DAY_SLOT_SQL),
    (rides.ride_trip_minutes, rides.RIDE_TRIP_MINUTES_SQL),
    (rides.ride_car_balance, rides.RIDE_CAR_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_three_formats_and_both_separators(spark):
    df = spark.createDataFrame(
        [("11/7/2016 7:43",), ("11-07-2016 19:21:59",), ("13/7/2016 9:05:00 PM",), ("13-7-2016 0:04",), ("garbage",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_ride_time("s")).collect()]
    assert got[:4] == [
        datetime.datetime(2016, 7, 11, 7, 43),
        datetime.datetime(2016, 7, 11, 19, 21, 59),
        datetime.datetime(2016, 7, 13, 21, 5),
        datetime.datetime(2016, 7, 13, 0, 4),
    ]
    assert got[4:] == [None, None]


def test_slot_edges(spark):
    df = spark.createDataFrame([(h,) for h in (0, 4, 5, 8, 9, 12, 13, 17, 18, 20, 21, 23)], "h int")
    got = [r[0] for r in df.select(time_slot("h")).collect()]
    assert got == ["small_hours"] * 2 + ["early_morning"] * 2 + ["morning"] * 2 + ["afternoon"] * 2 + ["evening"] * 2 + ["late_evening"] * 2


def test_gap_law(spark, sf_dir):
    total = rides.ride_gap_by_slot(spark, sf_dir).agg({"n_requests": "sum"}).first()[0]
    assert total == rides.clean_requests(spark, sf_dir).count()
