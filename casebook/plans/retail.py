"""Retail star-schema report: one fact table of order lines, customer and
product dimensions.

Customer regions are compared trimmed and upper-cased, since the stored
spelling varies in case and outer spaces. Exact repeats of fact lines count
as lines (the fact is taken as delivered). Product categories are a fixed,
tiny table and are broadcast; the customer dimension grows with the data, so
its join strategy is left to adaptive execution.

Each ``*_SQL`` constant states the same result in plain SQL over tables of the
same names; the tests run them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions import fold_key
from casebook.session import new_run_dir
from casebook.sources import load_table, write_table


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "market_fact")


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "cust_dimen")


def _products(spark: SparkSession, base: str) -> DataFrame:
    # A fixed 17-row dimension: safe to broadcast. Copies of a product row are
    # collapsed so a repeated dimension row never multiplies fact lines.
    return F.broadcast(load_table(spark, base, "prod_dimen").dropDuplicates(["prod_id"]))


# ---------------------------------------------------------------- totals

def sales_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("avg_sales"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def retail_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total and average sales over every fact line."""
    return sales_totals(_fact(spark, base))


RETAIL_SALES_TOTALS_SQL = """
SELECT sum(sales) AS total_sales, avg(sales) AS avg_sales, count(*) AS n_lines
FROM market_fact
"""


# ---------------------------------------------------------------- customers per region

def region_customer_counts(customers: DataFrame) -> DataFrame:
    return customers.groupBy(fold_key("region").alias("region")).agg(F.count_distinct("cust_id").alias("no_of_customers"))


def customers_per_region(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per normalised region (null region kept), largest first."""
    return region_customer_counts(_customers(spark, base)).orderBy(F.desc("no_of_customers"), F.asc_nulls_last("region"))


CUSTOMERS_PER_REGION_SQL = """
SELECT upper(trim(region)) AS region, count(DISTINCT cust_id) AS no_of_customers
FROM cust_dimen GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_customer_region(spark: SparkSession, base: str) -> DataFrame:
    """Region(s) with the most distinct customers; every tie for first is kept."""
    counts = region_customer_counts(_customers(spark, base)).where(F.col("region").isNotNull())
    # The per-region table is tiny after aggregation; one global window is fine.
    best = F.max("no_of_customers").over(Window.partitionBy())
    return counts.withColumn("_best", best).where(F.col("no_of_customers") == F.col("_best")).drop("_best")


TOP_CUSTOMER_REGION_SQL = """
WITH c AS (
  SELECT upper(trim(region)) AS region, count(DISTINCT cust_id) AS no_of_customers
  FROM cust_dimen WHERE region IS NOT NULL GROUP BY 1)
SELECT region, no_of_customers FROM c
WHERE no_of_customers = (SELECT max(no_of_customers) FROM c)
"""


# ---------------------------------------------------------------- units per product

def units_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per product, most sold first."""
    return (
        _fact(spark, base)
        .groupBy("prod_id")
        .agg(F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long").alias("no_of_products_sold"))
        .orderBy(F.desc("no_of_products_sold"), "prod_id")
    )


UNITS_PER_PRODUCT_SQL = """
SELECT prod_id, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS no_of_products_sold
FROM market_fact GROUP BY prod_id ORDER BY 2 DESC, 1
"""


# ---------------------------------------------------------------- buyers

def region_subcategory_buyers(spark: SparkSession, base: str, region: str = "ATLANTIC", sub_category: str = "TABLES") -> DataFrame:
    """Customers of one region who bought one sub-category, with lines and units."""
    cust = _customers(spark, base).where(fold_key("region") == region.strip().upper())
    prod = _products(spark, base).where(fold_key("product_sub_category") == sub_category.strip().upper())
    joined = _fact(spark, base).join(prod.select("prod_id"), "prod_id").join(cust.select("cust_id", "customer_name"), "cust_id")
    return (
        joined.groupBy("cust_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("no_of_lines"), F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long").alias("no_of_units"))
        .orderBy(F.desc("no_of_lines"), "cust_id")
    )


REGION_SUBCATEGORY_BUYERS_SQL = """
SELECT f.cust_id, c.customer_name, count(*) AS no_of_lines,
       CAST(coalesce(sum(f.order_quantity), 0) AS BIGINT) AS no_of_units
FROM market_fact f
JOIN cust_dimen c ON f.cust_id = c.cust_id
JOIN (SELECT DISTINCT prod_id, product_sub_category FROM prod_dimen) p ON f.prod_id = p.prod_id
WHERE upper(trim(c.region)) = 'ATLANTIC' AND upper(trim(p.product_sub_category)) = 'TABLES'
GROUP BY f.cust_id, c.customer_name ORDER BY 3 DESC, 1
"""


# ---------------------------------------------------------------- profit

def profit_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Total profit per product category, most profitable first."""
    joined = _fact(spark, base).join(_products(spark, base), "prod_id")
    return joined.groupBy("product_category").agg(F.sum("profit").alias("profit")).orderBy(F.desc("profit"), "product_category")


PROFIT_BY_CATEGORY_SQL = """
SELECT p.product_category, sum(f.profit) AS profit
FROM market_fact f JOIN (SELECT DISTINCT * FROM prod_dimen) p ON f.prod_id = p.prod_id
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def profit_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Total profit per category and sub-category."""
    joined = _fact(spark, base).join(_products(spark, base), "prod_id")
    return (
        joined.groupBy("product_category", "product_sub_category")
        .agg(F.sum("profit").alias("profit"))
        .orderBy("product_category", F.desc("profit"))
    )


PROFIT_BY_SUBCATEGORY_SQL = """
SELECT p.product_category, p.product_sub_category, sum(f.profit) AS profit
FROM market_fact f JOIN (SELECT DISTINCT * FROM prod_dimen) p ON f.prod_id = p.prod_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC
"""


def least_profitable_subcategory_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Shipments and profit per customer region for the least profitable sub-category."""
    joined = (
        _fact(spark, base)
        .join(_products(spark, base), "prod_id")
        .join(_customers(spark, base).select("cust_id", fold_key("region").alias("region")), "cust_id")
    )
    per_sub = joined.groupBy("product_category", "product_sub_category").agg(F.sum("profit").alias("_p"))
    # One row: the lowest total, ties to the alphabetically first sub-category.
    target = per_sub.agg(
        F.min_by(F.struct("product_category", "product_sub_category"), F.struct("_p", "product_sub_category", "product_category")).alias("t")
    ).select("t.*")
    return (
        joined.join(F.broadcast(target), ["product_category", "product_sub_category"])
        .groupBy("region", "product_category", "product_sub_category")
        .agg(F.count_distinct("ship_id").alias("no_of_shipments"), F.sum("profit").alias("total_profit"))
        .select("region", "product_category", "product_sub_category", "no_of_shipments", "total_profit")
        .orderBy(F.desc("total_profit"), "region")
    )


LEAST_PROFITABLE_SUBCATEGORY_BY_REGION_SQL = """
WITH j AS (
  SELECT f.*, p.product_category, p.product_sub_category, upper(trim(c.region)) AS region
  FROM market_fact f
  JOIN (SELECT DISTINCT * FROM prod_dimen) p ON f.prod_id = p.prod_id
  JOIN cust_dimen c ON f.cust_id = c.cust_id),
t AS (
  SELECT product_category, product_sub_category FROM j
  GROUP BY 1, 2 ORDER BY sum(profit), product_sub_category, product_category LIMIT 1)
SELECT j.region, j.product_category, j.product_sub_category,
       count(DISTINCT j.ship_id) AS no_of_shipments, sum(j.profit) AS total_profit
FROM j JOIN t USING (product_category, product_sub_category)
GROUP BY 1, 2, 3 ORDER BY 5 DESC, 1
"""


# ---------------------------------------------------------------- enriched fact

ENRICHED_COLUMNS = [
    "ord_id", "prod_id", "ship_id", "cust_id", "sales", "discount", "order_quantity", "profit",
    "shipping_cost", "product_base_margin", "customer_name", "region", "customer_segment",
    "product_category", "product_sub_category",
]


def enrich_fact(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with their dimensions and an ``_issue`` (null when both keys match).

    One left-join pass serves both the joined table and the quarantine.
    """
    cust = customers.select("cust_id", "customer_name", fold_key("region").alias("region"), "customer_segment", F.lit(True).alias("_c_ok"))
    prod = products.select("prod_id", "product_category", "product_sub_category", F.lit(True).alias("_p_ok"))
    j = fact.join(cust, "cust_id", "left").join(prod, "prod_id", "left")
    issue = F.concat_ws(
        "; ",
        F.when(F.col("_c_ok").isNull(), F.lit("unknown cust_id")),
        F.when(F.col("_p_ok").isNull(), F.lit("unknown prod_id")),
    )
    return j.withColumn("_issue", F.nullif(issue, F.lit(""))).drop("_c_ok", "_p_ok")


def build_enriched_fact(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the joined fact and a quarantine of lines with unknown keys.

    Both tables come from one write of one left join, split by outcome.
    Returns the folder of each table.
    """
    enriched = enrich_fact(_fact(spark, base), _customers(spark, base), _products(spark, base))
    out = enriched.select(
        *ENRICHED_COLUMNS,
        F.col("_issue").alias("reason"),
        F.when(F.col("_issue").isNull(), F.lit("joined")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    write_table(out, out_dir, partition_by=["outcome"])
    return {"joined": f"{out_dir}/outcome=joined", "quarantine": f"{out_dir}/outcome=quarantine"}


def star_fact_enriched_build(spark: SparkSession, base: str) -> DataFrame:
    """The written wide table: fact lines whose customer and product are known."""
    out = new_run_dir(spark, "star_fact_enriched")
    build_enriched_fact(spark, base, out)
    enriched = enrich_fact(_fact(spark, base), _customers(spark, base), _products(spark, base)).select(*ENRICHED_COLUMNS)
    schema = T.StructType([*enriched.schema.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(out).where("outcome = 'joined'").drop("outcome")


STAR_FACT_ENRICHED_BUILD_SQL = """
SELECT f.ord_id, f.prod_id, f.ship_id, f.cust_id, f.sales, f.discount, f.order_quantity, f.profit,
       f.shipping_cost, f.product_base_margin, c.customer_name, upper(trim(c.region)) AS region,
       c.customer_segment, p.product_category, p.product_sub_category
FROM market_fact f
JOIN cust_dimen c ON f.cust_id = c.cust_id
JOIN (SELECT DISTINCT * FROM prod_dimen) p ON f.prod_id = p.prod_id
"""


# ---------------------------------------------------------------- the whole report

def retail_star_report(spark: SparkSession, base: str) -> DataFrame:
    """Every section of the retail report in one long table.

    ``(section, item, detail, metric, value)``: each section keeps its own
    keys in ``item``/``detail`` and its measures as named metrics.
    """

    def sec(df: DataFrame, name: str, item: str | None, detail: str | None, metrics: list[str]) -> DataFrame:
        it = F.col(item).cast("string") if item else F.lit(None).cast("string")
        de = F.col(detail).cast("string") if detail else F.lit(None).cast("string")
        return df.select(
            F.lit(name).alias("section"),
            it.alias("item"),
            de.alias("detail"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
        ).select("section", "item", "detail", "m.metric", "m.value")

    parts = [
        sec(retail_sales_totals(spark, base), "sales_totals", None, None, ["total_sales", "avg_sales", "n_lines"]),
        sec(customers_per_region(spark, base), "customers_per_region", "region", None, ["no_of_customers"]),
        sec(top_customer_region(spark, base), "top_customer_region", "region", None, ["no_of_customers"]),
        sec(units_per_product(spark, base), "units_per_product", "prod_id", None, ["no_of_products_sold"]),
        sec(region_subcategory_buyers(spark, base), "region_subcategory_buyers", "cust_id", "customer_name", ["no_of_lines", "no_of_units"]),
        sec(profit_by_category(spark, base), "profit_by_category", "product_category", None, ["profit"]),
        sec(profit_by_subcategory(spark, base), "profit_by_subcategory", "product_category", "product_sub_category", ["profit"]),
        sec(
            least_profitable_subcategory_by_region(spark, base),
            "least_profitable_subcategory_by_region",
            "region",
            "product_sub_category",
            ["no_of_shipments", "total_profit"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
