"""Consumer-loan default exploration and interest-rate pricing.

The raw table carries percent strings, month-year text with two-digit years,
tenure text and free-text job titles. ``clean_loans`` turns it into typed
columns with native expressions; every report reads that frame. Breakdowns by
many dimensions share one expanded aggregation; quantile bins, state medians
and densities use the exact two-level quantile operator; models are fitted
from distributed Gram matrices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.evaluate import holdout_r2
from casebook.functions import extract_number, fill_blank, normalize_title, parse_month_year, parse_percent
from casebook.operators import linear
from casebook.operators.aggregate import long_breakdown, share_within
from casebook.operators.distribution import bin_on_edges, kernel_density, quantile_edges, width_bins
from casebook.operators.profile import constant_columns
from casebook.operators.quantiles import exact_quantiles
from casebook.operators.sampling import split_by_key
from casebook.operators.similarity import canonical_by_frequency, connected_components, similar_pairs
from casebook.session import cut_lineage, new_run_dir
from casebook.sources import load_table, write_table
from casebook.sources.tables import LOANS

CHARGED_OFF, FULLY_PAID, CURRENT = "Charged Off", "Fully Paid", "Current"
NULL_TOKENS = ("", "NA")

CLEAN_COLUMNS = [
    "id", "member_id", "loan_amnt", "funded_amnt", "term_months", "int_rate", "installment", "grade",
    "sub_grade", "emp_title", "emp_length_years", "home_ownership", "annual_inc", "verification_status",
    "issue_d", "loan_status", "purpose", "addr_state", "dti", "earliest_cr_line", "pub_rec", "revol_util",
]


def raw_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans with empty text and ``NA`` read as null in every text column."""
    df = load_table(spark, base, "loans")
    text = [f.name for f in LOANS.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(f"`{c}`").isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")) for c in text})


def clean_frame(raw: DataFrame) -> DataFrame:
    typed = raw.withColumns(
        {
            "int_rate": parse_percent("int_rate"),
            "revol_util": parse_percent("revol_util"),
            "term_months": extract_number("term"),
            "emp_length_years": extract_number("emp_length", less_than_as_zero=True),
            "emp_title": fill_blank("emp_title", "NotGiven"),
            "issue_d": parse_month_year("issue_d"),
            "earliest_cr_line": parse_month_year("earliest_cr_line"),
        }
    )
    return typed.select(*CLEAN_COLUMNS)


def clean_loans(spark: SparkSession, base: str) -> DataFrame:
    """Typed loans (not written): percent, tenure, term and month-year parsed."""
    return clean_frame(raw_loans(spark, base))


def loans_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned loans, without the columns that carry nothing, and read the table back."""
    clean = clean_loans(spark, base)
    out = new_run_dir(spark, "loans_clean")
    write_table(clean, out)
    return spark.read.schema(clean.schema).parquet(out)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END"


def _month_year_sql(c: str) -> str:
    yy = f"TRY_CAST(split_part({_nulled(c)}, '-', 2) AS INT)"
    mon = f"month(try_strptime(split_part({_nulled(c)}, '-', 1), '%b'))"
    return f"make_date(CASE WHEN 2000 + {yy} > 2017 THEN 1900 + {yy} ELSE 2000 + {yy} END, {mon}, 1)"


LOANS_CLEAN_SQL = f"""
SELECT id, member_id, loan_amnt, funded_amnt,
  CAST(nullif(regexp_extract({_nulled("term")}, '(\\d+)', 1), '') AS INT) AS term_months,
  TRY_CAST(regexp_replace({_nulled("int_rate")}, '[%\\s]', '', 'g') AS DOUBLE) / 100 AS int_rate,
  installment, {_nulled("grade")} AS grade, {_nulled("sub_grade")} AS sub_grade,
  CASE WHEN {_nulled("emp_title")} IS NULL OR trim(regexp_replace(emp_title, '\\s+', ' ', 'g')) = '' THEN 'NotGiven'
       ELSE emp_title END AS emp_title,
  CASE WHEN emp_length LIKE '%<%' AND emp_length LIKE '%1%' THEN 0
       ELSE CAST(nullif(regexp_extract({_nulled("emp_length")}, '(\\d+)', 1), '') AS INT) END AS emp_length_years,
  {_nulled("home_ownership")} AS home_ownership, annual_inc, {_nulled("verification_status")} AS verification_status,
  {_month_year_sql("issue_d")} AS issue_d, {_nulled("loan_status")} AS loan_status, {_nulled("purpose")} AS purpose,
  {_nulled("addr_state")} AS addr_state, dti, {_month_year_sql("earliest_cr_line")} AS earliest_cr_line, pub_rec,
  TRY_CAST(regexp_replace({_nulled("revol_util")}, '[%\\s]', '', 'g') AS DOUBLE) / 100 AS revol_util
FROM loans
"""


def loan_constant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Raw loan columns with a single distinct value, null counted as a value."""
    return constant_columns(load_table(spark, base, "loans"))


LOAN_CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE 1 END AS BIGINT) AS n_distinct FROM loans
HAVING count("{f.name}") = 0 OR (count("{f.name}") = count(*) AND min("{f.name}") = max("{f.name}"))"""
    for f in LOANS.fields
)


# ---------------------------------------------------------------- status mixes

def loan_status_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Loans per grade and status, and each status's share of its grade."""
    per = load_table(spark, base, "loans").groupBy("grade", "loan_status").agg(F.count(F.lit(1)).alias("n_loans"))
    return share_within(per, ["grade"], "n_loans")


LOAN_STATUS_BY_GRADE_SQL = """
SELECT grade, loan_status, count(*) AS n_loans, count(*) / sum(count(*)) OVER (PARTITION BY grade) AS share
FROM loans GROUP BY 1, 2
"""

MIX_DIMENSIONS = ["term_months", "home_ownership", "verification_status", "purpose", "emp_length_years", "issue_year"]


def status_mix(clean: DataFrame) -> DataFrame:
    dims = [(d, F.year("issue_d") if d == "issue_year" else F.col(d)) for d in MIX_DIMENSIONS]
    counts = long_breakdown(clean, dims, ["loan_status"], [F.count(F.lit(1)).alias("n_loans")])
    return share_within(counts, ["dimension", "level"], "n_loans").select("dimension", "level", "loan_status", "n_loans", "share")


def loan_status_mix(spark: SparkSession, base: str) -> DataFrame:
    """Status counts and shares by six loan attributes, in long form."""
    return status_mix(clean_loans(spark, base))


LOAN_STATUS_MIX_SQL = f"""
WITH c AS ({LOANS_CLEAN_SQL}),
u AS ({" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({'year(issue_d)' if d == 'issue_year' else d} AS VARCHAR) AS level, loan_status FROM c"
    for d in MIX_DIMENSIONS)})
SELECT dimension, level, loan_status, count(*) AS n_loans,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension, level) AS share
FROM u GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- income bins

DECILES = [i / 10 for i in range(11)]


def income_bins(clean: DataFrame) -> DataFrame:
    """Loans with their income decile bin: ``bin_no``, ``lo``, ``hi``."""
    edges = quantile_edges(clean, "annual_inc", DECILES)
    # One row of at most eleven edges: broadcast.
    j = clean.where(F.col("annual_inc").isNotNull()).withColumn("_g", F.lit(0)).join(F.broadcast(edges.withColumn("_g", F.lit(0))), "_g")
    b = bin_on_edges(F.col("annual_inc"), F.col("edges"))
    return j.withColumn("bin_no", b.cast("int")).withColumn("lo", F.get("edges", F.col("bin_no") - 1)).withColumn("hi", F.get("edges", F.col("bin_no"))).drop("_g", "edges")


def _label(lo: Column, hi: Column) -> Column:
    return F.concat(F.lit("$ "), F.round(lo).cast("long").cast("string"), F.lit(" - $ "), F.round(hi).cast("long").cast("string"))


def income_deciles(clean: DataFrame) -> DataFrame:
    st = F.col("loan_status")
    return (
        income_bins(clean)
        .groupBy("bin_no", "lo", "hi")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.count_if(st == CHARGED_OFF).alias("n_charged_off"),
            F.count_if(st == FULLY_PAID).alias("n_fully_paid"),
        )
        .select("bin_no", "lo", "hi", _label(F.col("lo"), F.col("hi")).alias("label"), "n_loans", "n_charged_off", "n_fully_paid")
    )


def loan_income_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Income decile bins with labelled bounds and status counts."""
    return income_deciles(clean_loans(spark, base))


_INCOME_BINS_SQL = f"""
c AS ({LOANS_CLEAN_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(annual_inc, [{", ".join(str(p) for p in DECILES)}]))) AS edges
      FROM c WHERE annual_inc IS NOT NULL),
b AS (SELECT c.*, CAST(greatest(len(list_filter(e.edges, lambda x: x < c.annual_inc)), 1) AS INT) AS bin_no, e.edges
      FROM c, e WHERE c.annual_inc IS NOT NULL),
bb AS (SELECT *, edges[bin_no] AS lo, edges[bin_no + 1] AS hi FROM b)
"""

LOAN_INCOME_DECILES_SQL = f"""
WITH {_INCOME_BINS_SQL}
SELECT bin_no, lo, hi, '$ ' || CAST(CAST(round(lo) AS BIGINT) AS VARCHAR) || ' - $ ' || CAST(CAST(round(hi) AS BIGINT) AS VARCHAR) AS label,
       count(*) AS n_loans, count(*) FILTER (WHERE loan_status = 'Charged Off') AS n_charged_off,
       count(*) FILTER (WHERE loan_status = 'Fully Paid') AS n_fully_paid
FROM bb GROUP BY bin_no, lo, hi
"""


def loan_dti_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of debt-to-income within each income decile bin."""
    return kernel_density(income_bins(clean_loans(spark, base)), "dti", ["bin_no"])


# ---------------------------------------------------------------- histograms

def loan_amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Loan amounts in 5,000-dollar bins by status."""
    return width_bins(load_table(spark, base, "loans"), "loan_amnt", 5000, ["loan_status"], "n_loans")


LOAN_AMOUNT_HISTOGRAM_SQL = """
SELECT (k - 1) * 5000.0 AS bin_lo, k * 5000.0 AS bin_hi, loan_status, count(*) AS n_loans
FROM (SELECT CASE WHEN loan_amnt = 0 THEN 1 ELSE CAST(ceil(loan_amnt / 5000) AS BIGINT) END AS k, loan_status
      FROM loans WHERE loan_amnt IS NOT NULL)
GROUP BY k, loan_status
"""


def loan_income_histogram(spark: SparkSession, base: str, width: float = 5000.0) -> DataFrame:
    """Annual income in 5,000-dollar bins up to the 99th percentile, by status."""
    loans = load_table(spark, base, "loans")
    q = exact_quantiles(loans, "annual_inc", [0.99], names=["q99"])
    cap = q.select((F.floor(F.col("q99") / F.lit(width)) * F.lit(width)).alias("_cap"), F.lit(0).alias("_g"))
    # One row: broadcast the cap to every task.
    kept = loans.withColumn("_g", F.lit(0)).join(F.broadcast(cap), "_g").where((F.col("annual_inc") >= 0) & (F.col("annual_inc") <= F.col("_cap")) & (F.col("_cap") > 0))
    return width_bins(kept, "annual_inc", width, ["loan_status"], "n_loans")


LOAN_INCOME_HISTOGRAM_SQL = """
WITH cap AS (SELECT floor(quantile_cont(annual_inc, 0.99) / 5000) * 5000 AS cap FROM loans)
SELECT (k - 1) * 5000.0 AS bin_lo, k * 5000.0 AS bin_hi, loan_status, count(*) AS n_loans
FROM (SELECT CASE WHEN annual_inc = 0 THEN 1 ELSE CAST(ceil(annual_inc / 5000) AS BIGINT) END AS k, loan_status
      FROM loans, cap WHERE annual_inc >= 0 AND annual_inc <= cap.cap AND cap.cap > 0)
GROUP BY k, loan_status
"""


def loan_amount_income_bins(spark: SparkSession, base: str) -> DataFrame:
    """Cell counts of amount (5,000 bins) against income (10,000 bins) by status."""
    loans = load_table(spark, base, "loans").where(F.col("loan_amnt").isNotNull() & F.col("annual_inc").isNotNull() & F.col("loan_status").isNotNull())
    return loans.groupBy(
        F.floor(F.col("loan_amnt") / 5000).cast("long").alias("amount_bin"),
        F.floor(F.col("annual_inc") / 10000).cast("long").alias("income_bin"),
        "loan_status",
    ).agg(F.count(F.lit(1)).alias("n_loans"))


LOAN_AMOUNT_INCOME_BINS_SQL = """
SELECT CAST(floor(loan_amnt / 5000) AS BIGINT) AS amount_bin, CAST(floor(annual_inc / 10000) AS BIGINT) AS income_bin,
       loan_status, count(*) AS n_loans
FROM loans WHERE loan_amnt IS NOT NULL AND annual_inc IS NOT NULL AND loan_status IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- states and months

def loan_state_summary(spark: SparkSession, base: str) -> DataFrame:
    """Median income and status counts per state, with a map marker size."""
    loans = load_table(spark, base, "loans")
    st = F.col("loan_status")
    counts = loans.groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(st == CHARGED_OFF).alias("n_charged_off"),
        F.count_if(st == FULLY_PAID).alias("n_fully_paid"),
        F.count_if(st == CURRENT).alias("n_current"),
    )
    med = exact_quantiles(loans, "annual_inc", [0.5], keys=["addr_state"], names=["median_income"]).drop("n")
    return counts.join(med, "addr_state", "left").select(
        "addr_state", "n_loans", "median_income", "n_charged_off", "n_fully_paid", "n_current", F.sqrt("n_loans").alias("marker_size")
    )


LOAN_STATE_SUMMARY_SQL = """
SELECT addr_state, count(*) AS n_loans, quantile_cont(annual_inc, 0.5) AS median_income,
       count(*) FILTER (WHERE loan_status = 'Charged Off') AS n_charged_off,
       count(*) FILTER (WHERE loan_status = 'Fully Paid') AS n_fully_paid,
       count(*) FILTER (WHERE loan_status = 'Current') AS n_current, sqrt(count(*)) AS marker_size
FROM loans GROUP BY 1
"""


def loan_issue_month_trend(spark: SparkSession, base: str) -> DataFrame:
    """Loans issued, amount lent and mean rate per issue month and status."""
    return clean_loans(spark, base).groupBy(F.col("issue_d").alias("issue_month"), "loan_status").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("loan_amnt").alias("total_amount"), F.avg("int_rate").alias("avg_int_rate")
    )


LOAN_ISSUE_MONTH_TREND_SQL = f"""
SELECT issue_d AS issue_month, loan_status, count(*) AS n_loans, sum(loan_amnt) AS total_amount, avg(int_rate) AS avg_int_rate
FROM ({LOANS_CLEAN_SQL}) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- correlations

CORR_VARIABLES = ["loan_amnt", "term_months", "int_rate", "grade", "home_ownership", "annual_inc", "verification_status", "loan_status", "dti", "pub_rec"]
CODED = ["grade", "home_ownership", "verification_status", "loan_status"]


def ordinal_codes(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """``(col, code)``: levels numbered 1..k by first appearance in ``order_by`` order."""
    first = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_by).alias("_first"))
    # One row per level: a global window over the level table.
    return first.select(col, F.row_number().over(Window.orderBy("_first", col)).alias("code"))


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows where both are present.

    One aggregation pass computes every unordered pair; the result is mirrored.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(variables)) for j in range(i, len(variables))]
    for i, j in pairs:
        x, y = F.col(variables[i]).cast("double"), F.col(variables[j]).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xb, yb = F.when(both, x), F.when(both, y)
        r = F.try_divide(F.covar_samp(xb, yb), F.nullif(F.stddev_samp(xb) * F.stddev_samp(yb), F.lit(0.0)))
        aggs.append(F.count_if(both).alias(f"n_{i}_{j}"))
        aggs.append(r.alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    items = []
    for i, j in pairs:
        for a, b in ({(i, j), (j, i)}):
            n = F.col(f"n_{i}_{j}")
            items.append(
                F.struct(
                    F.lit(variables[a]).alias("var_x"),
                    F.lit(variables[b]).alias("var_y"),
                    n.alias("n_pairs"),
                    F.when(n >= 2, F.col(f"r_{i}_{j}")).alias("r"),
                )
            )
    return wide.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def coded_loans(clean: DataFrame) -> DataFrame:
    out = clean
    for c in CODED:
        codes = ordinal_codes(clean, c, "id")
        out = out.join(F.broadcast(codes.withColumnRenamed("code", f"_{c}")), c, "left").drop(c).withColumnRenamed(f"_{c}", c)
    return out


def loan_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of loan measures and order-coded categories."""
    return correlation_matrix(coded_loans(clean_loans(spark, base)), CORR_VARIABLES)


def _corr_sql() -> str:
    codes = ",\n".join(
        f"k_{c} AS (SELECT {c} AS lvl, row_number() OVER (ORDER BY min(id), {c}) AS code FROM c WHERE {c} IS NOT NULL GROUP BY {c})"
        for c in CODED
    )
    cols = ", ".join(f"k_{c}.code AS {c}" if c in CODED else f"CAST(c.{c} AS DOUBLE) AS {c}" for c in CORR_VARIABLES)
    joins = " ".join(f"LEFT JOIN k_{c} ON c.{c} = k_{c}.lvl" for c in CODED)
    pairs = []
    for a in CORR_VARIABLES:
        for b in CORR_VARIABLES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}) <> 0 "
                f"THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / (stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END"
            )
            pairs.append(f"SELECT '{a}' AS var_x, '{b}' AS var_y, count(*) FILTER (WHERE {both}) AS n_pairs, {r} AS r FROM d")
    return f"WITH c AS ({LOANS_CLEAN_SQL}),\n{codes},\nd AS (SELECT {cols} FROM c {joins})\n" + "\nUNION ALL\n".join(pairs)


LOAN_CORRELATION_MATRIX_SQL = _corr_sql()


# ---------------------------------------------------------------- job titles

def titles(spark: SparkSession, base: str) -> DataFrame:
    """``(title, n_loans)`` for each distinct normalised job title."""
    loans = load_table(spark, base, "loans")
    return loans.select(normalize_title("emp_title").alias("title")).where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n_loans"))


def emp_title_similar_pairs(spark: SparkSession, base: str, max_dist: int = 2) -> DataFrame:
    """Pairs of distinct normalised job titles within two edits."""
    pairs = similar_pairs(titles(spark, base), "title", max_dist)
    return pairs.select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), F.col("distance").cast("int").alias("distance"))


EMP_TITLE_SIMILAR_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT nullif(trim(regexp_replace(lower(emp_title), '\\s+', ' ', 'g')), '') AS title FROM loans)
SELECT a.title AS title_a, b.title AS title_b, CAST(levenshtein(a.title, b.title) AS INT) AS distance
FROM t a JOIN t b ON a.title < b.title
WHERE a.title IS NOT NULL AND b.title IS NOT NULL AND abs(length(a.title) - length(b.title)) <= 2
  AND levenshtein(a.title, b.title) <= 2
"""


def title_clusters(spark: SparkSession, base: str) -> DataFrame:
    t = titles(spark, base)
    links = similar_pairs(t, "title", 1).where(F.col("distance") == 1)
    comp = connected_components(t.select(F.col("title").alias("v")), links, "v")
    return t.join(comp.withColumnRenamed("v", "title"), "title").select("title", F.col("component").alias("cluster_id"), "n_loans")


def emp_title_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Job-title spellings one edit apart, grouped into connected clusters."""
    return title_clusters(spark, base)


def emp_title_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Each job-title spelling mapped to the most frequent spelling of its cluster."""
    return canonical_by_frequency(title_clusters(spark, base), "title", "cluster_id", "n_loans")


# Whole titles with a spelling of their own, set by hand.
TITLE_OVERRIDES = {"rn": "registered nurse", "admin assistant": "administrative assistant"}


def repaired_titles(loans: DataFrame, canonical: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """``(id, emp_title, title, repaired_title)`` for each loan.

    An override of the normalised title comes first, then one of its canonical spelling,
    then that spelling. Overrides apply once and to whole titles. Blank titles stay null.
    """

    def override(title: Column) -> Column:
        return F.coalesce(*[F.when(title == old, F.lit(new)) for old, new in overrides.items()], F.lit(None).cast("string"))

    named = loans.select("id", "emp_title", normalize_title("emp_title").alias("title")).join(canonical.select("title", "canonical"), "title", "left")
    repaired = F.coalesce(override(F.col("title")), override(F.col("canonical")), F.col("canonical"))
    return named.select("id", "emp_title", "title", repaired.alias("repaired_title"))


def loans_title_repair(spark: SparkSession, base: str) -> DataFrame:
    """The job title on every loan repaired by hand-set spellings and spelling clusters; writes the repaired table."""
    path = new_run_dir(spark, "loans_title_repair") + "/loans"
    repaired = repaired_titles(load_table(spark, base, "loans"), emp_title_canonical(spark, base), TITLE_OVERRIDES)
    write_table(repaired, path)
    return spark.read.schema(repaired.schema).parquet(path)


# ---------------------------------------------------------------- interest-rate model

RATE_NUMERIC = ["term_months", "annual_inc", "dti", "revol_util"]


def rate_design(clean: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Complete rows and the design: grade indicators (first level dropped) and numerics."""
    rows = clean.dropna(subset=["int_rate", "grade", *RATE_NUMERIC])
    levels = sorted(r[0] for r in rows.select("grade").distinct().collect())
    feats: dict[str, Column] = {f"grade_{g}": (F.col("grade") == g).cast("double") for g in levels[1:]}
    feats.update({c: F.col(c).cast("double") for c in RATE_NUMERIC})
    return rows, feats


def loan_rate_linear_model(spark: SparkSession, base: str) -> DataFrame:
    """OLS of interest rate on grade, term, income, debt ratio and revolving use."""
    rows, feats = rate_design(clean_loans(spark, base))
    fit = linear.fit_ols(linear.gram(rows, "int_rate", feats))
    return spark.createDataFrame(linear.coefficient_rows(fit), "term string, estimate double, std_error double, t_value double")


def loan_rate_holdout_r2(spark: SparkSession, base: str, seed: int = 100, ratio: float = 0.7) -> DataFrame:
    """Split 70/30 by seed, select a linear rate model on training rows, score the rest.

    Selection is stepwise AIC in both directions, then elimination of
    insignificant terms (highest variance inflation first). Writes the
    selection trace (AIC and adjusted R-squared per step) and the test
    predictions beside the actual rates.
    """
    rows, feats = rate_design(clean_loans(spark, base))
    split = split_by_key(rows, "id", ratio, seed).cache()
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    g = linear.gram(train, "int_rate", feats)
    trace = linear.stepwise_aic(g)
    fit, dropped = linear.eliminate(g, trace[-1]["terms"])
    for d in dropped:
        trace.append({**d, "step": len(trace)})
    out = new_run_dir(spark, "loan_rate_holdout")

    def num(v: float) -> float | None:
        return None if v is None or math.isnan(v) else float(v)

    trace_rows = [(t["step"], t["action"], t["term"], num(t["aic"]), num(t["adj_r2"]), ",".join(t["terms"])) for t in trace]
    write_table(spark.createDataFrame(trace_rows, "step int, action string, term string, aic double, adj_r2 double, terms string"), f"{out}/trace")
    scored = test.select("id", F.col("int_rate").alias("actual"), linear.predict(fit, feats).alias("predicted"))
    write_table(scored, f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    r = holdout_r2(pred, "actual", "predicted").first()
    n_train = split.where(F.col("split") == "train").count()
    split.unpersist()
    return spark.createDataFrame([(n_train, int(r["n"]), len(fit.names), r["holdout_r2"])], "n_train bigint, n_test bigint, n_features int, holdout_r2 double")


def selection_trace(spark: SparkSession, g: linear.Gram) -> DataFrame:
    """``(step, action, term, n_train, n_coefs, rss, aic, adj_r2)`` for each step of the selection.

    Criteria are null for a model that fits every row exactly; without rows there is no step.
    """
    rows = []
    for t in linear.stepwise_aic(g) if g.n else []:
        known = [None if t["rss"] <= linear.EXACT * g.yy or math.isnan(t[name]) else float(t[name]) for name in ("aic", "adj_r2")]
        rows.append((t["step"], t["action"], t["term"], g.n, len(t["terms"]) + 1, float(t["rss"]), *known))
    return spark.createDataFrame(rows, "step int, action string, term string, n_train long, n_coefs int, rss double, aic double, adj_r2 double")


def loan_rate_stepwise_trace(spark: SparkSession, base: str, seed: int = 100, ratio: float = 0.7) -> DataFrame:
    """Each change that the selection makes to the interest-rate model of the training rows."""
    rows, feats = rate_design(clean_loans(spark, base))
    train = split_by_key(rows, "id", ratio, seed).where("split = 'train'")
    return selection_trace(spark, linear.gram(train, "int_rate", feats))


# ---------------------------------------------------------------- the whole exploration

def loan_default_profile(spark: SparkSession, base: str) -> DataFrame:
    """The loan exploration in one long table ``(section, dimension, level, loan_status, metric, value)``."""
    # Every section reads the cleaned loans: clean them once.
    clean = cut_lineage(clean_loans(spark, base))

    def sec(df: DataFrame, name: str, dim: Column, level: Column, status: Column, metrics: dict[str, Column]) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            dim.cast("string").alias("dimension"),
            level.cast("string").alias("level"),
            status.cast("string").alias("loan_status"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics.items()])).alias("m"),
        ).select("section", "dimension", "level", "loan_status", "m.metric", "m.value")

    none = F.lit(None)
    grade = loan_status_by_grade(spark, base)
    mix = status_mix(clean)
    deciles = income_deciles(clean)
    states = loan_state_summary(spark, base)
    corr = correlation_matrix(coded_loans(clean), CORR_VARIABLES)
    dens = kernel_density(income_bins(clean), "dti", ["bin_no"])
    parts = [
        sec(grade, "status_by_grade", F.lit("grade"), F.col("grade"), F.col("loan_status"), {"n_loans": F.col("n_loans"), "share": F.col("share")}),
        sec(mix, "status_mix", F.col("dimension"), F.col("level"), F.col("loan_status"), {"n_loans": F.col("n_loans"), "share": F.col("share")}),
        sec(deciles, "income_deciles", F.lit("income_bin"), F.col("label"), none, {"n_loans": F.col("n_loans"), "n_charged_off": F.col("n_charged_off")}),
        sec(states, "state_map", F.lit("addr_state"), F.col("addr_state"), none, {"median_income": F.col("median_income"), "marker_size": F.col("marker_size")}),
        sec(corr, "correlations", F.col("var_x"), F.col("var_y"), none, {"r": F.col("r")}),
        sec(dens, "dti_density", F.col("bin_no"), F.col("point"), none, {"x": F.col("x"), "density": F.col("density")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
