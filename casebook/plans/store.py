"""Global store order lines: ingest, profiling, leaders and samples.

The raw table is delivered with re-sent rows (same ``row_id``, every column
equal), so most reports first keep one row per ``row_id``; that single shuffle
is hash-partitioned on a near-unique key and therefore never skewed. Grouped
totals by product or customer are partial aggregates, so a product holding a
large share of all lines only produces one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import parse_date
from casebook.operators.aggregate import top_n, top_n_per_group
from casebook.operators.profile import duplicate_rows, null_counts, summarize
from casebook.operators.sampling import sample_by_key
from casebook.session import new_run_dir
from casebook.sources import load_table, write_table

DATE_FORMAT = "dd-MM-yyyy"


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "store_lines")


def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``row_id`` (re-sent copies are identical)."""
    return raw_lines(spark, base).dropDuplicates(["row_id"])


def with_order_month(df: DataFrame) -> DataFrame:
    """Parsed ``order_day`` and ``month``; rows whose order date does not parse are dropped."""
    d = parse_date("order_date", DATE_FORMAT)
    return df.withColumn("order_day", d).where(F.col("order_day").isNotNull()).withColumn("month", F.trunc("order_day", "month"))


# ---------------------------------------------------------------- ingest

CLEAN_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "city", "state", "country", "postal_code", "market", "region", "product_id",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
    "shipping_cost", "order_priority", "order_month",
]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed dates, the order month and a quarantine ``reason`` (null when valid)."""
    od, sd = parse_date("order_date", DATE_FORMAT), parse_date("ship_date", DATE_FORMAT)
    reason = F.concat_ws(
        "; ",
        F.when(od.isNull(), F.concat(F.lit("order_date not dd-MM-yyyy: "), F.coalesce(F.col("order_date"), F.lit("null")))),
        F.when(sd.isNull(), F.concat(F.lit("ship_date not dd-MM-yyyy: "), F.coalesce(F.col("ship_date"), F.lit("null")))),
    )
    return raw.withColumns({"_od": od, "_sd": sd, "reason": F.nullif(reason, F.lit(""))})


def _clean_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("reason").isNull())
        .dropDuplicates(["row_id"])
        .withColumn("order_date", F.col("_od"))
        .withColumn("ship_date", F.col("_sd"))
        .withColumn("order_month", F.trunc("_od", "month"))
        .select(*CLEAN_COLUMNS)
    )


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``row_id`` whose two dates are valid, with typed dates."""
    return _clean_lines(parse_lines(raw_lines(spark, base)))


def ingest_lines(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the clean table partitioned by order month, and the quarantine.

    Re-sent rows are dropped by ``row_id``; reruns overwrite both folders.
    """
    parsed = parse_lines(raw_lines(spark, base))
    clean = _clean_lines(parsed)
    quarantine = parsed.where(F.col("reason").isNotNull()).dropDuplicates(["row_id"]).drop("_od", "_sd")
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    write_table(clean, paths["clean"], partition_by=["order_month"])
    write_table(quarantine, paths["quarantine"])
    return paths


def store_lines_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean store lines, one per row_id, dates typed, partitioned by order month."""
    paths = ingest_lines(spark, base, new_run_dir(spark, "store_lines_ingest"))
    schema = clean_lines(spark, base).schema
    return spark.read.schema(schema).parquet(paths["clean"]).select(*CLEAN_COLUMNS)


STORE_LINES_INGEST_SQL = """
SELECT DISTINCT ON (row_id)
  row_id, order_id, CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date,
  CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE) AS ship_date, ship_mode, customer_id, customer_name,
  segment, city, state, country, postal_code, market, region, product_id, category, sub_category,
  product_name, sales, quantity, discount, profit, shipping_cost, order_priority,
  CAST(date_trunc('month', try_strptime(order_date, '%d-%m-%Y')) AS DATE) AS order_month
FROM store_lines
WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL AND try_strptime(ship_date, '%d-%m-%Y') IS NOT NULL
"""


# ---------------------------------------------------------------- profiles

def store_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column of the raw lines, and in total."""
    return null_counts(raw_lines(spark, base))


STORE_NULL_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT {cols} FROM store_lines) ON COLUMNS(*) INTO NAME column_name VALUE is_null),
c AS (SELECT column_name, CAST(sum(CAST(is_null AS INT)) AS BIGINT) AS n_null FROM u GROUP BY 1),
a AS (SELECT * FROM c UNION ALL SELECT '_total', CAST(sum(n_null) AS BIGINT) FROM c)
SELECT column_name, n_null, (SELECT count(*) FROM store_lines) AS n_rows FROM a
""".replace(
    "{cols}",
    ", ".join(
        f"{c} IS NULL AS {c}"
        for c in [
            "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
            "segment", "city", "state", "country", "postal_code", "market", "region", "product_id",
            "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
            "shipping_cost", "order_priority",
        ]
    ),
)


def store_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that repeat an earlier line in every column."""
    return duplicate_rows(raw_lines(spark, base))


STORE_DUPLICATE_ROWS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM store_lines)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_lines)) AS n_repeated
FROM store_lines
"""

MEASURES = ["sales", "quantity", "discount", "profit", "shipping_cost"]


def store_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Min, quartiles, median, mean, max and missing count of each store measure."""
    return summarize(distinct_lines(spark, base), MEASURES)


STORE_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q1,
  quantile_cont({m}, 0.5) AS median, avg({m}) AS mean, quantile_cont({m}, 0.75) AS q3,
  CAST(max({m}) AS DOUBLE) AS max, count(*) - count({m}) AS n_missing
FROM (SELECT DISTINCT ON (row_id) * FROM store_lines)"""
    for m in MEASURES
)


# ---------------------------------------------------------------- leaders

LEADER_MEASURES = ["sales", "quantity", "profit", "shipping_cost"]


def product_totals(lines: DataFrame, measures: list[str]) -> DataFrame:
    """Per product: its name and the total of each measure."""
    return lines.groupBy("product_id").agg(
        F.any_value("product_name").alias("product_name"),
        *[F.sum(m).cast("double").alias(m) for m in measures],
    )


def leaders(totals: DataFrame, measures: list[str]) -> DataFrame:
    """For each measure, the product with the largest total (ties: smallest id)."""
    stacked = totals.select(
        "product_id",
        "product_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in measures])).alias("m"),
    ).select("m.measure", "product_id", "product_name", "m.total")
    best = F.min_by(F.struct("product_id", "product_name", "total"), F.struct(-F.col("total"), F.col("product_id")))
    return stacked.where(F.col("total").isNotNull()).groupBy("measure").agg(best.alias("b")).select("measure", "b.*")


def leader_per_measure(spark: SparkSession, base: str) -> DataFrame:
    """For each store measure, the product with the highest total."""
    return leaders(product_totals(distinct_lines(spark, base), LEADER_MEASURES), LEADER_MEASURES)


LEADER_PER_MEASURE_SQL = "\nUNION ALL\n".join(
    f"""(SELECT '{m}' AS measure, product_id, product_name, total FROM (
  SELECT product_id, any_value(product_name) AS product_name, CAST(sum({m}) AS DOUBLE) AS total
  FROM (SELECT DISTINCT ON (row_id) * FROM store_lines) GROUP BY product_id)
 ORDER BY total DESC, product_id LIMIT 1)"""
    for m in LEADER_MEASURES
)


def customer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.any_value("customer_name").alias("customer_name"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("sales").alias("total_sales"),
    )


def customer_sales_rank(spark: SparkSession, base: str) -> DataFrame:
    """First and second customer by total sales."""
    ranked = top_n(customer_totals(distinct_lines(spark, base)), [F.desc("total_sales"), F.asc("customer_id")], 2)
    return ranked.select("rank", "customer_id", "customer_name", "n_orders", "total_sales")


CUSTOMER_SALES_RANK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INT) AS rank, *
FROM (SELECT customer_id, any_value(customer_name) AS customer_name, count(DISTINCT order_id) AS n_orders,
             sum(sales) AS total_sales
      FROM (SELECT DISTINCT ON (row_id) * FROM store_lines) GROUP BY customer_id)
ORDER BY rank LIMIT 2
"""


def top_products_per_market(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest sales in each market."""
    per = distinct_lines(spark, base).groupBy("market", "product_id").agg(
        F.any_value("product_name").alias("product_name"), F.sum("sales").alias("sales")
    )
    top = top_n_per_group(per, ["market"], [F.desc("sales"), F.asc("product_id")], n)
    return top.select("market", "rank", "product_id", "product_name", "sales")


TOP_PRODUCTS_PER_MARKET_SQL = """
SELECT market, CAST(rank AS INT) AS rank, product_id, product_name, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY sales DESC, product_id) AS rank FROM (
    SELECT market, product_id, any_value(product_name) AS product_name, sum(sales) AS sales
    FROM (SELECT DISTINCT ON (row_id) * FROM store_lines) GROUP BY 1, 2))
WHERE rank <= 3
"""


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_customers_by_market(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Sketched distinct customers per market and month, with exact line counts.

    Re-sent lines go first: an exact distinct count beside the sketch would carry
    one sketch for every line through the shuffle.
    """
    lines = with_order_month(distinct_lines(spark, base))
    return lines.groupBy("market", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count("row_id").alias("n_lines"),
    )


def approx_sales_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketched median, 90th and 99th percentile of line sales per sub-category."""
    q = F.percentile_approx("sales", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), F.lit(accuracy))
    per = distinct_lines(spark, base).groupBy("sub_category").agg(q.alias("q"), F.count(F.lit(1)).alias("n_lines"))
    return per.select("sub_category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n_lines")


# ---------------------------------------------------------------- sample

SAMPLE_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "market", "segment", "product_id", "sales", "quantity", "profit"]


def store_lines_sample(spark: SparkSession, base: str, fraction: float = 0.10, seed: int = 100) -> DataFrame:
    """Repeatable sample of distinct lines: membership fixed by seed and row_id.

    The hash filter runs before de-duplication, so only the sample is shuffled.
    """
    kept = sample_by_key(raw_lines(spark, base), "row_id", fraction, seed)
    return kept.dropDuplicates(["row_id"]).select(*SAMPLE_COLUMNS)


# ---------------------------------------------------------------- leaderboard report

def product_leaderboard(spark: SparkSession, base: str, chosen_categories: tuple[str, ...] = ("Furniture", "Technology", "Office Supplies"), latest: int = 10) -> DataFrame:
    """Leaderboard over products in one long table ``(section, item, metric, value)``.

    Sections: the latest lines by order date, missing values per column, the
    first and second product by sales, sales totals of chosen categories, line
    counts per order priority, and the leading product of each measure.
    """
    lines = distinct_lines(spark, base)

    def sec(df: DataFrame, name: str, item: Column, metrics: dict[str, Column]) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            item.cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics.items()])).alias("m"),
        ).select("section", "item", "m.metric", "m.value")

    dated = with_order_month(lines)
    newest = dated.orderBy(F.desc("order_day"), F.desc("row_id")).limit(latest)
    totals = product_totals(lines, LEADER_MEASURES)
    top2 = top_n(totals, [F.desc("sales"), F.asc("product_id")], 2)
    chosen = lines.where(F.col("category").isin(*chosen_categories)).groupBy("category").agg(F.sum("sales").alias("sales"))
    priorities = lines.groupBy("order_priority").agg(F.count(F.lit(1)).alias("n_lines"))
    parts = [
        sec(newest, "latest_lines", F.col("row_id"), {"sales": F.col("sales"), "profit": F.col("profit")}),
        sec(null_counts(raw_lines(spark, base)), "missing_values", F.col("column_name"), {"n_null": F.col("n_null")}),
        sec(top2, "top_products", F.col("product_id"), {"rank": F.col("rank"), "sales": F.col("sales")}),
        sec(chosen, "chosen_category_sales", F.col("category"), {"sales": F.col("sales")}),
        sec(priorities, "lines_per_priority", F.col("order_priority"), {"n_lines": F.col("n_lines")}),
        sec(leaders(totals, LEADER_MEASURES), "leader_per_measure", F.concat_ws(":", "measure", "product_id"), {"total": F.col("total")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
