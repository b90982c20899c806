"""What sets defaulted loans apart, and how likely recent loans are to default."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.aggregate import long_breakdown
from casebook.operators.distribution import bin_on_edges, quantile_edges
from casebook.plans.loans import CHARGED_OFF, DECILES, FULLY_PAID, LOANS_CLEAN_SQL, clean_loans

# ---------------------------------------------------------------- drivers

ATTRIBUTES = ["term_months", "grade", "sub_grade", "home_ownership", "verification_status", "purpose", "emp_length_years", "addr_state", "pub_rec"]
MEASURES = ["loan_amnt", "int_rate", "annual_inc", "dti"]


def finished(loans: DataFrame) -> DataFrame:
    """Loans that were paid back or charged off."""
    return loans.where(F.col("loan_status").isin(CHARGED_OFF, FULLY_PAID))


def decile_edges(df: DataFrame, measures: list[str]) -> DataFrame:
    """One row whose map ``edges`` holds the decile edges of each measure."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    stacked = df.select(F.explode(cells).alias("c")).select("c.*").where("value IS NOT NULL")
    edges = quantile_edges(stacked, "value", DECILES, ["measure"])
    return edges.agg(F.map_from_entries(F.collect_list(F.struct("measure", "edges"))).alias("edges"))


def default_drivers(loans: DataFrame) -> DataFrame:
    """Default rate per level of each attribute, and how strongly the attribute separates the outcomes.

    Measures are cut into deciles. The strength is the bias-corrected association (Cramér's V)
    between an attribute's levels and the two outcomes: 0 for none, 1 for a perfect split.
    """
    loans = finished(loans)
    # One row of at most eleven edges per measure: broadcast.
    edges = F.broadcast(decile_edges(loans, MEASURES).withColumn("_g", F.lit(0)))
    binned = loans.withColumn("_g", F.lit(0)).join(edges, "_g")
    bins = [(m, F.when(F.col(m).isNotNull(), bin_on_edges(F.col(m), F.col("edges")[m]))) for m in MEASURES]
    per = long_breakdown(
        binned,
        [(a, F.col(a)) for a in ATTRIBUTES] + bins,
        [],
        [F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("loan_status") == CHARGED_OFF).alias("n_charged_off")],
    ).withColumnRenamed("dimension", "driver")
    driver = Window.partitionBy("driver")  # one row per level
    n, bad = F.col("n_loans"), F.col("n_charged_off")
    per = per.withColumns({"_all": F.sum(n).over(driver), "_share": F.sum(bad).over(driver) / F.sum(n).over(driver), "_k": F.count(F.lit(1)).over(driver)})
    mixed = (F.col("_share") > 0) & (F.col("_share") < 1)
    surplus = F.when(mixed, F.pow(bad - n * F.col("_share"), 2) / (n * F.col("_share") * (1 - F.col("_share"))))
    excess = F.sum(surplus).over(driver) / F.col("_all") - F.when(mixed, (F.col("_k") - 1) / (F.col("_all") - 1))
    per = per.withColumn("strength", F.when(mixed, F.sqrt(F.greatest(excess, F.lit(0.0)))))
    order = Window.orderBy(F.desc_nulls_last(F.round("strength", 9)), "driver")
    return per.select("driver", "level", n, bad, (bad / n).alias("default_rate"), "strength", F.dense_rank().over(order).alias("driver_rank"))


def loan_default_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Borrower and loan attributes ranked by how strongly they separate defaults."""
    return default_drivers(clean_loans(spark, base))


def _bin_sql(m: str) -> str:
    edges = f"(SELECT list_sort(list_distinct(quantile_cont({m}, [{', '.join(map(str, DECILES))}]))) FROM f WHERE {m} IS NOT NULL)"
    return f"CASE WHEN {m} IS NOT NULL THEN greatest(len(list_filter({edges}, lambda x: x < {m})), 1) END"


LOAN_DEFAULT_DRIVERS_SQL = f"""
WITH f AS (SELECT * FROM ({LOANS_CLEAN_SQL}) WHERE loan_status IN ('Charged Off', 'Fully Paid')),
u AS ({" UNION ALL ".join(
    f"SELECT '{d}' AS driver, CAST({_bin_sql(d) if d in MEASURES else d} AS VARCHAR) AS level, loan_status FROM f" for d in ATTRIBUTES + MEASURES)}),
l AS (SELECT driver, level, count(*) AS n, count(*) FILTER (WHERE loan_status = 'Charged Off') AS bad FROM u GROUP BY 1, 2),
t AS (SELECT driver, sum(n) AS n, sum(bad) / sum(n) AS p, count(*) AS k FROM l GROUP BY 1),
s AS (SELECT driver, CASE WHEN any_value(p) > 0 AND any_value(p) < 1 THEN
               sqrt(greatest(sum((bad - l.n * p) ** 2 / (l.n * p) + (bad - l.n * p) ** 2 / (l.n * (1 - p))) / any_value(t.n)
                             - (any_value(k) - 1) / (any_value(t.n) - 1), 0)) END AS strength
      FROM l JOIN t USING (driver) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY round(strength, 9) DESC NULLS LAST, driver) AS INT) AS driver_rank FROM s)
SELECT driver, level, n AS n_loans, bad AS n_charged_off, bad / n AS default_rate, strength, driver_rank FROM l JOIN r USING (driver)
"""


# ---------------------------------------------------------------- scores

LEARNED_BEFORE = datetime.date(2011, 1, 1)
NUMBERS = ["loan_amnt", "int_rate", "term_months", "annual_inc", "dti", "pub_rec", "revol_util", "emp_length_years"]
CODES = ["sub_grade", "home_ownership", "verification_status", "purpose"]


def features(known: DataFrame) -> Column:
    """Vector of numbers and of indicators for the levels that ``known`` has.

    A missing number takes the mean over ``known``; a level that it lacks sets no indicator.
    """
    value = {c: F.col(c).cast("double") for c in NUMBERS} | {"annual_inc": F.log1p(F.greatest(F.col("annual_inc"), F.lit(0.0)))}
    seen = known.agg(*[F.avg(value[c]).alias(c) for c in NUMBERS], *[F.sort_array(F.collect_set(c)).alias(c) for c in CODES]).first()
    numbers = [F.coalesce(value[c], F.lit(seen[c] or 0.0)) for c in NUMBERS]
    levels = [F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)) for c in CODES for level in seen[c]]
    return array_to_vector(F.array(*numbers, *levels))


def default_scores(loans: DataFrame, since: datetime.date = LEARNED_BEFORE, penalty: float = 1e-3) -> DataFrame:
    """Chance of default of every loan issued from ``since`` on, learned from finished earlier ones.

    The chance is null if the earlier loans don't show both outcomes.
    """
    recent, known = loans.where(F.col("issue_d") >= F.lit(since)), finished(loans).where(F.col("issue_d") < F.lit(since))
    outcomes = known.select("loan_status").distinct().count()
    if outcomes < 2:
        return recent.select("id", "issue_d", "loan_status", F.lit(None).cast("double").alias("probability"))
    vector = features(known)
    rows = known.select(vector.alias("features"), (F.col("loan_status") == CHARGED_OFF).cast("double").alias("label"))
    model = LogisticRegression(regParam=penalty, maxIter=200, tol=1e-9).fit(rows)
    scored = model.transform(recent.select("id", "issue_d", "loan_status", vector.alias("features")))
    return scored.select("id", "issue_d", "loan_status", vector_to_array("probability")[1].alias("probability"))


def loan_default_scores(spark: SparkSession, base: str) -> DataFrame:
    """Recent loans, running ones included, with their chance of default."""
    return default_scores(clean_loans(spark, base))
