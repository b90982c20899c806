"""City ride requests: mixed-format timestamps, supply-demand gaps by slot.

Timestamps arrive in three text forms; they are parsed by native expressions
(first matching format wins) so the whole job stays in generated code.
Requests re-sent with the same ``request_id`` are one request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import minutes_between, parse_ride_time, time_slot
from casebook.functions.parse import start_of_hour
from casebook.operators.quantiles import exact_quantiles
from casebook.session import new_run_dir
from casebook.sources import load_table, write_table

COMPLETED, CANCELLED, NO_CARS = "Trip Completed", "Cancelled", "No Cars Available"

CLEAN_COLUMNS = ["request_id", "pickup_point", "driver_id", "status", "request_ts", "drop_ts", "request_date", "request_hour", "time_slot"]


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed request and drop times plus date, hour and time slot."""
    return (
        raw.withColumn("request_ts", parse_ride_time("request_timestamp"))
        .withColumn("drop_ts", parse_ride_time("drop_timestamp"))
        .withColumn("request_date", F.to_date("request_ts"))
        .withColumn("request_hour", F.hour("request_ts"))
        .withColumn("time_slot", time_slot(F.hour("request_ts")))
    )


def clean_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request whose request time parses."""
    parsed = parse_requests(load_table(spark, base, "ride_requests"))
    return parsed.where(F.col("request_ts").isNotNull()).dropDuplicates(["request_id"]).select(*CLEAN_COLUMNS)


def ingest_requests(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write clean requests partitioned by request date, and quarantine unparseable ones."""
    parsed = parse_requests(load_table(spark, base, "ride_requests"))
    clean = parsed.where(F.col("request_ts").isNotNull()).dropDuplicates(["request_id"]).select(*CLEAN_COLUMNS)
    bad = (
        parsed.where(F.col("request_ts").isNull())
        .dropDuplicates(["request_id"])
        .select("request_id", "pickup_point", "driver_id", "status", "request_timestamp", "drop_timestamp", F.lit("request time does not parse").alias("reason"))
    )
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    write_table(clean, paths["clean"], partition_by=["request_date"])
    write_table(bad, paths["quarantine"])
    return paths


def ride_requests_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The written clean table of ride requests."""
    paths = ingest_requests(spark, base, new_run_dir(spark, "ride_requests_ingest"))
    return spark.read.schema(clean_requests(spark, base).schema).parquet(paths["clean"]).select(*CLEAN_COLUMNS)


_RIDE_TS = """coalesce(try_strptime(replace({c}, '-', '/'), '%d/%m/%Y %I:%M:%S %p'),
                       try_strptime(replace({c}, '-', '/'), '%d/%m/%Y %H:%M:%S'),
                       try_strptime(replace({c}, '-', '/'), '%d/%m/%Y %H:%M'))"""

RIDE_REQUESTS_INGEST_SQL = f"""
WITH p AS (SELECT DISTINCT ON (request_id) request_id, pickup_point, driver_id, status,
             {_RIDE_TS.format(c="request_timestamp")} AS request_ts,
             {_RIDE_TS.format(c="drop_timestamp")} AS drop_ts
           FROM ride_requests WHERE {_RIDE_TS.format(c="request_timestamp")} IS NOT NULL)
SELECT request_id, pickup_point, driver_id, status, request_ts, drop_ts, CAST(request_ts AS DATE) AS request_date,
       CAST(hour(request_ts) AS INT) AS request_hour,
       CASE WHEN hour(request_ts) <= 4 THEN 'small_hours' WHEN hour(request_ts) <= 8 THEN 'early_morning'
            WHEN hour(request_ts) <= 12 THEN 'morning' WHEN hour(request_ts) <= 17 THEN 'afternoon'
            WHEN hour(request_ts) <= 20 THEN 'evening' ELSE 'late_evening' END AS time_slot
FROM p
"""


def status_by_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy("request_hour", "pickup_point", "status").agg(F.count(F.lit(1)).alias("n_requests"))


def ride_status_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Requests per request hour, pickup point and status."""
    return status_by_hour(clean_requests(spark, base))


RIDE_STATUS_BY_HOUR_SQL = f"""
SELECT request_hour, pickup_point, status, count(*) AS n_requests FROM ({RIDE_REQUESTS_INGEST_SQL}) GROUP BY 1, 2, 3
"""


def gap_by_slot(clean: DataFrame) -> DataFrame:
    st = F.col("status")
    per = clean.groupBy("time_slot", "pickup_point").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(st == COMPLETED).alias("n_completed"),
        F.count_if(st == CANCELLED).alias("n_cancelled"),
        F.count_if(st == NO_CARS).alias("n_no_cars"),
    )
    return per.withColumn("gap", F.col("n_cancelled") + F.col("n_no_cars")).withColumn("gap_share", F.col("gap") / F.col("n_requests"))


def ride_gap_by_slot(spark: SparkSession, base: str) -> DataFrame:
    """Supply-demand gap by time slot and pickup point; the table is written too."""
    out = new_run_dir(spark, "ride_gap_by_slot")
    write_table(gap_by_slot(clean_requests(spark, base)), out)
    return spark.read.parquet(out)


RIDE_GAP_BY_SLOT_SQL = f"""
SELECT time_slot, pickup_point, count(*) AS n_requests,
       count(*) FILTER (WHERE status = 'Trip Completed') AS n_completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS n_cancelled,
       count(*) FILTER (WHERE status = 'No Cars Available') AS n_no_cars,
       count(*) FILTER (WHERE status IN ('Cancelled', 'No Cars Available')) AS gap,
       count(*) FILTER (WHERE status IN ('Cancelled', 'No Cars Available')) / count(*) AS gap_share
FROM ({RIDE_REQUESTS_INGEST_SQL}) GROUP BY 1, 2
"""


def ride_status_by_day_slot(spark: SparkSession, base: str) -> DataFrame:
    """Requests per day and time slot, one column per status."""
    st = F.col("status")
    return clean_requests(spark, base).groupBy("request_date", "time_slot").agg(
        F.count_if(st == COMPLETED).alias("trip_completed"),
        F.count_if(st == CANCELLED).alias("cancelled"),
        F.count_if(st == NO_CARS).alias("no_cars_available"),
        F.count(F.lit(1)).alias("n_requests"),
    )


RIDE_STATUS_BY_DAY_SLOT_SQL = f"""
SELECT request_date, time_slot,
       count(*) FILTER (WHERE status = 'Trip Completed') AS trip_completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'No Cars Available') AS no_cars_available,
       count(*) AS n_requests
FROM ({RIDE_REQUESTS_INGEST_SQL}) GROUP BY 1, 2
"""


def ride_trip_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Trip minutes of completed rides by pickup point and time slot (count, mean, median, max)."""
    trips = (
        clean_requests(spark, base)
        .where((F.col("status") == COMPLETED) & F.col("drop_ts").isNotNull())
        .withColumn("minutes", minutes_between("request_ts", "drop_ts"))
    )
    keys = ["pickup_point", "time_slot"]
    basic = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"))
    med = exact_quantiles(trips, "minutes", [0.5], keys=keys, names=["median_minutes"]).drop("n")
    return basic.join(med, keys, "left").select(*keys, "n_trips", "mean_minutes", "median_minutes", "max_minutes")


RIDE_TRIP_MINUTES_SQL = f"""
SELECT pickup_point, time_slot, count(*) AS n_trips,
       avg(date_diff('second', request_ts, drop_ts) / 60.0) AS mean_minutes,
       quantile_cont(date_diff('second', request_ts, drop_ts) / 60.0, 0.5) AS median_minutes,
       max(date_diff('second', request_ts, drop_ts) / 60.0) AS max_minutes
FROM ({RIDE_REQUESTS_INGEST_SQL}) WHERE status = 'Trip Completed' AND drop_ts IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- cars at each place

def car_balance(clean: DataFrame) -> DataFrame:
    """Cars that leave and reach each place by the hour, their running balance, and unmet requests."""
    here, status = F.col("pickup_point"), F.col("status")
    there = F.when(here == "Airport", F.lit("City")).otherwise(F.lit("Airport"))

    def event(place, at, **counted):
        counts = [F.lit(int(name in counted)).alias(name) for name in ("n_left", "n_arrived", "n_unmet")]
        return F.when(next(iter(counted.values())), F.struct(place.alias("place"), start_of_hour(at).alias("hour"), *counts))

    events = F.array(
        event(here, "request_ts", n_left=status == COMPLETED),
        event(there, "drop_ts", n_arrived=(status == COMPLETED) & F.col("drop_ts").isNotNull()),
        event(here, "request_ts", n_unmet=status.isin(CANCELLED, NO_CARS)),
    )
    rows = clean.where(here.isin("Airport", "City")).select(F.explode(F.array_compact(events)).alias("e")).select("e.*")
    hourly = rows.groupBy("place", "hour").agg(*[F.sum(c).alias(c) for c in ("n_left", "n_arrived", "n_unmet")])
    so_far = Window.partitionBy("place").orderBy("hour")  # one row per hour
    return hourly.withColumn("balance", F.sum(F.col("n_arrived") - F.col("n_left")).over(so_far))


def ride_car_balance(spark: SparkSession, base: str) -> DataFrame:
    """Hourly flow of cars between airport and city beside the requests that went unmet."""
    return car_balance(clean_requests(spark, base))


RIDE_CAR_BALANCE_SQL = f"""
WITH r AS (SELECT * FROM ({RIDE_REQUESTS_INGEST_SQL}) WHERE pickup_point IN ('Airport', 'City')),
e AS (SELECT pickup_point AS place, date_trunc('hour', request_ts) AS hour, 1 AS l, 0 AS a, 0 AS u FROM r WHERE status = 'Trip Completed'
      UNION ALL SELECT CASE pickup_point WHEN 'City' THEN 'Airport' ELSE 'City' END, date_trunc('hour', drop_ts), 0, 1, 0
      FROM r WHERE status = 'Trip Completed' AND drop_ts IS NOT NULL
      UNION ALL SELECT pickup_point, date_trunc('hour', request_ts), 0, 0, 1 FROM r WHERE status IN ('Cancelled', 'No Cars Available'))
SELECT place, hour, CAST(sum(l) AS BIGINT) AS n_left, CAST(sum(a) AS BIGINT) AS n_arrived, CAST(sum(u) AS BIGINT) AS n_unmet,
       CAST(sum(sum(a) - sum(l)) OVER (PARTITION BY place ORDER BY hour) AS BIGINT) AS balance
FROM e GROUP BY 1, 2
"""
