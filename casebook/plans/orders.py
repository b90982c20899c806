"""Store orders: shipping times, returning customers, product pairs, and a star schema.

Every job reads the clean store lines: one row per ``row_id``, with both dates valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.plans.store import STORE_LINES_INGEST_SQL, clean_lines
from casebook.session import discard, new_run_dir, written
from casebook.sources import write_table


# ---------------------------------------------------------------- shipping

def store_order_ship_days(spark: SparkSession, base: str) -> DataFrame:
    """Days between order and shipment: lines, share and cumulated share per ship mode."""
    days = F.date_diff("ship_date", "order_date").alias("ship_days")
    per = clean_lines(spark, base).groupBy("ship_mode", days).agg(F.count(F.lit(1)).alias("n_lines"))
    mode = Window.partitionBy("ship_mode")
    so_far = F.sum("n_lines").over(mode.orderBy("ship_days"))
    total = F.sum("n_lines").over(mode)
    return per.select("ship_mode", "ship_days", "n_lines", (F.col("n_lines") / total).alias("share"), (so_far / total).alias("cum_share"))


STORE_ORDER_SHIP_DAYS_SQL = f"""
SELECT ship_mode, CAST(date_diff('day', order_date, ship_date) AS INT) AS ship_days, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY ship_mode) AS share,
       sum(count(*)) OVER (PARTITION BY ship_mode ORDER BY date_diff('day', order_date, ship_date))
         / sum(count(*)) OVER (PARTITION BY ship_mode) AS cum_share
FROM ({STORE_LINES_INGEST_SQL}) GROUP BY ship_mode, date_diff('day', order_date, ship_date)
"""


# ---------------------------------------------------------------- returning customers

def retention(lines: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month.

    Lines are first added up per customer and month, so a customer with very many lines
    is a few rows afterwards. From there on, tables hold at most one row per pair of months.
    """
    monthly = lines.groupBy("customer_id", "order_month").agg(F.sum("sales").alias("sales"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    month_no = F.months_between("order_month", "cohort_month").cast("int").alias("month_no")
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", month_no)
        .agg(F.count(F.lit(1)).alias("n_active"), F.sum("sales").alias("sales"), F.max("order_month").alias("latest"))
    )
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_no", F.struct("n_active", "sales")))).alias("seen"), F.max("latest").alias("latest")
    )
    latest = F.max("latest").over(Window.partitionBy())  # one row per cohort month
    months = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    grid = cohorts.select("cohort_month", "seen", months.alias("months")).select("cohort_month", "seen", F.explode("months").alias("month_no"))
    n_customers, now = F.col("seen")[0]["n_active"], F.col("seen")[F.col("month_no")]
    n_active = F.coalesce(now["n_active"], F.lit(0))
    return grid.select(
        "cohort_month",
        "month_no",
        n_customers.alias("n_customers"),
        n_active.alias("n_active"),
        (n_active / n_customers).alias("retention"),
        F.coalesce(now["sales"], F.lit(0.0)).alias("sales"),
    )


def store_customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention of each month's new customers in every month since, with their sales."""
    return retention(clean_lines(spark, base))


STORE_CUSTOMER_RETENTION_SQL = f"""
WITH l AS ({STORE_LINES_INGEST_SQL}),
c AS (SELECT customer_id, min(order_month) AS cohort_month FROM l GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS n_customers FROM c GROUP BY 1),
g AS (SELECT cohort_month, n_customers,
             unnest(range(0, date_diff('month', cohort_month, (SELECT max(order_month) FROM l)) + 1)) AS month_no FROM n),
a AS (SELECT cohort_month, date_diff('month', cohort_month, order_month) AS month_no,
             count(DISTINCT customer_id) AS n_active, sum(sales) AS sales
      FROM l JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(month_no AS INT) AS month_no, n_customers, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_customers AS retention, coalesce(sales, 0) AS sales
FROM g LEFT JOIN a USING (cohort_month, month_no)
"""


# ---------------------------------------------------------------- product pairs

def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift.

    Each order meets only its own products, so the work grows with the pairs inside
    orders. Pairs are counted before they shuffle.
    """
    items = written(lines.select("order_id", "product_id").distinct())
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_all = items.agg(F.count_distinct("order_id")).first()[0]
    a, b = (items.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    for side in "ab":
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"n_orders_{side}"), f"product_{side}")
    n, n_a, n_b = F.col("n_orders"), F.col("n_orders_a"), F.col("n_orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        n,
        n_a,
        n_b,
        (n / n_a).alias("confidence_a"),
        (n / n_b).alias("confidence_b"),
        (n.cast("double") * n_all / (n_a.cast("double") * n_b)).alias("lift"),
    )


def store_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Products bought in the same order, and how much likelier that is than by chance."""
    return bought_together(clean_lines(spark, base))


STORE_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product_id FROM ({STORE_LINES_INGEST_SQL})),
p AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
b AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, pa.n AS n_orders_a, pb.n AS n_orders_b, n_orders / pa.n AS confidence_a,
       n_orders / pb.n AS confidence_b, n_orders * (SELECT count(DISTINCT order_id) FROM i) / (pa.n * pb.n) AS lift
FROM b JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""


# ---------------------------------------------------------------- star schema

DIMENSIONS = {
    "customer": ["customer_id", "customer_name", "segment"],
    "product": ["product_id", "product_name", "category", "sub_category"],
    "shipment": ["order_id", "ship_date", "ship_mode"],
    "place": ["city", "state", "country", "postal_code", "market", "region"],
}
FACTS = ["order_date", "order_priority", "sales", "quantity", "discount", "profit", "shipping_cost"]


def build_star(lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the four dimensions and the fact table under ``out``, and return them by name.

    A dimension is stored before facts look up their keys in it, so a task that runs
    again cannot number its rows differently. Null equals null in these look-ups.
    """
    spark = lines.sparkSession
    lines = written(lines)
    facts, star = lines, {}
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        rows = lines.select(*columns).distinct().select(F.monotonically_increasing_id().alias(key), *columns)
        write_table(rows, f"{out}/{name}")
        star[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        found = star[name].toDF(key, *[f"_{c}" for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        facts = facts.join(found, same, "left").drop(*columns, *[f"_{c}" for c in columns])
    facts = facts.select("row_id", *[f"{name}_key" for name in DIMENSIONS], *FACTS)
    write_table(facts, f"{out}/facts")
    star["facts"] = spark.read.schema(facts.schema).parquet(f"{out}/facts")
    check_star(star, lines.count())
    discard(lines)
    return star


def check_star(star: dict[str, DataFrame], n_lines: int) -> None:
    """Raise an error unless there is one fact per line and every key has its dimension row."""
    facts = star["facts"]
    if facts.count() != n_lines:
        raise ValueError(f"{facts.count()} facts for {n_lines} lines")
    for name in DIMENSIONS:
        key = f"{name}_key"
        lost = facts.select(key).join(star[name].select(key), key, "left_anti").count()
        if lost:
            raise ValueError(f"{lost} facts have no row in the dimension {name}")


def store_star_build(spark: SparkSession, base: str) -> DataFrame:
    """The fact table of a star schema with customers, products, shipments and places."""
    return build_star(clean_lines(spark, base), new_run_dir(spark, "store_star_build"))["facts"]
