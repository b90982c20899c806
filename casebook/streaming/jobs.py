"""Incremental jobs over arriving rows: monthly store totals, hourly ride
demand, per-company funding.

Each job reads its source folder as a stream with a declared schema, drops
re-sent rows by their key (state kept without a watermark, because rows may
arrive arbitrarily late and must still count), aggregates, and upserts the
changed totals into a versioned result table. ``run_*`` helpers process all
available input and stop, which is also how a restart picks up where the last
run left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions import concat_key, parse_date, parse_ride_time
from casebook.functions.parse import start_of_hour
from casebook.session import list_dirs, new_run_dir
from casebook.sources.tables import FUNDING_ROUNDS, RIDE_REQUESTS, STORE_LINES
from casebook.streaming.upsert import read_current, start_upsert, use_disk_backed_state


def table_source(spark: SparkSession, base: str, name: str) -> tuple[str, str | None]:
    """Folder to watch for a table, and the pattern of its files if others lie there too."""
    file = f"{name}.parquet"
    return (f"{base.rstrip('/')}/{file}", None) if file in list_dirs(spark, base) else (base, file)


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ---------------------------------------------------------------- store lines

STORE_MONTHLY_KEYS = ["market_segment", "month"]
STORE_MONTHLY_SCHEMA = "market_segment string, month date, sales double, quantity bigint, profit double, n_lines bigint"


def store_monthly_totals(lines: DataFrame) -> DataFrame:
    """Monthly totals per segment-market series from a stream of raw lines."""
    d = parse_date("order_date", "dd-MM-yyyy")
    valid = lines.where(d.isNotNull()).dropDuplicates(["row_id"])
    return valid.groupBy(concat_key(["segment", "market"]).alias("market_segment"), F.trunc(d, "month").alias("month")).agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def run_store_monthly(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    src = stream_source(spark, folder, STORE_LINES, file_glob, max_files)
    start_upsert(store_monthly_totals(src), STORE_MONTHLY_KEYS, table_dir, checkpoint_dir).awaitTermination()
    return read_current(spark, table_dir, STORE_MONTHLY_SCHEMA)


def store_sales_stream_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Store lines read as a stream; monthly series totals kept in an upserted table."""
    run = new_run_dir(spark, "store_sales_stream_monthly")
    folder, files = table_source(spark, base, "store_lines")
    out = run_store_monthly(spark, folder, f"{run}/table", f"{run}/checkpoint", file_glob=files)
    return out.select("market_segment", "month", "sales", "quantity", "profit", "n_lines")


STORE_SALES_STREAM_MONTHLY_SQL = """
SELECT segment || '_' || market AS market_segment,
       CAST(date_trunc('month', try_strptime(order_date, '%d-%m-%Y')) AS DATE) AS month,
       sum(sales) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity, sum(profit) AS profit, count(*) AS n_lines
FROM (SELECT DISTINCT ON (row_id) * FROM store_lines)
WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- ride requests

RIDE_KEYS = ["window_start", "pickup_point"]
RIDE_SCHEMA = "window_start timestamp_ntz, pickup_point string, n_requests bigint, n_unmet bigint"


def hourly_demand(requests: DataFrame) -> DataFrame:
    ts = parse_ride_time("request_timestamp")
    valid = requests.withColumn("_ts", ts).where(F.col("_ts").isNotNull()).dropDuplicates(["request_id"])
    unmet = F.col("status").isin("Cancelled", "No Cars Available")
    return valid.groupBy(start_of_hour("_ts").alias("window_start"), "pickup_point").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(unmet).alias("n_unmet")
    )


def run_ride_demand(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    src = stream_source(spark, folder, RIDE_REQUESTS, file_glob, max_files)
    start_upsert(hourly_demand(src), RIDE_KEYS, table_dir, checkpoint_dir).awaitTermination()
    return read_current(spark, table_dir, RIDE_SCHEMA)


def ride_demand_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ride requests read as a stream; hourly demand and unmet demand per pickup point."""
    run = new_run_dir(spark, "ride_demand_stream")
    folder, files = table_source(spark, base, "ride_requests")
    out = run_ride_demand(spark, folder, f"{run}/table", f"{run}/checkpoint", file_glob=files)
    return out.select("window_start", "pickup_point", "n_requests", "n_unmet")


_RIDE_TS = """coalesce(try_strptime(replace(request_timestamp, '-', '/'), '%d/%m/%Y %I:%M:%S %p'),
                       try_strptime(replace(request_timestamp, '-', '/'), '%d/%m/%Y %H:%M:%S'),
                       try_strptime(replace(request_timestamp, '-', '/'), '%d/%m/%Y %H:%M'))"""

RIDE_DEMAND_STREAM_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, pickup_point, count(*) AS n_requests,
       count(*) FILTER (WHERE status IN ('Cancelled', 'No Cars Available')) AS n_unmet
FROM (SELECT DISTINCT ON (request_id) *, {_RIDE_TS} AS ts FROM ride_requests WHERE {_RIDE_TS} IS NOT NULL)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- funding rounds

FUNDING_KEYS = ["company_permalink"]
FUNDING_SCHEMA = "company_permalink string, n_rounds bigint, n_with_amount bigint, total_raised double, last_funded date"


def company_funding_totals(rounds: DataFrame) -> DataFrame:
    """Per company: rounds, rounds with an amount, total raised, last funding date."""
    rr = rounds.dropDuplicates(["funding_round_permalink"])
    return rr.groupBy(F.lower("company_permalink").alias("company_permalink")).agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.count("raised_amount_usd").alias("n_with_amount"),
        F.sum("raised_amount_usd").alias("total_raised"),
        F.max(parse_date("funded_at", "dd-MM-yyyy")).alias("last_funded"),
    )


def run_company_funding(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    src = stream_source(spark, folder, FUNDING_ROUNDS, file_glob, max_files)
    start_upsert(company_funding_totals(src), FUNDING_KEYS, table_dir, checkpoint_dir).awaitTermination()
    return read_current(spark, table_dir, FUNDING_SCHEMA)


def company_funding_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Funding rounds read as a stream; the per-company funding table merged by company key."""
    run = new_run_dir(spark, "company_funding_upsert")
    folder, files = table_source(spark, base, "funding_rounds")
    out = run_company_funding(spark, folder, f"{run}/table", f"{run}/checkpoint", file_glob=files)
    return out.select("company_permalink", "n_rounds", "n_with_amount", "total_raised", "last_funded")


COMPANY_FUNDING_UPSERT_SQL = """
SELECT lower(company_permalink) AS company_permalink, count(*) AS n_rounds, count(raised_amount_usd) AS n_with_amount,
       sum(raised_amount_usd) AS total_raised, max(CAST(try_strptime(funded_at, '%d-%m-%Y') AS DATE)) AS last_funded
FROM (SELECT DISTINCT ON (funding_round_permalink) * FROM funding_rounds)
GROUP BY 1
"""
