"""Employee attrition data preparation: attendance features, the model table,
encodings, split and collinearity.

Badge times are one row per employee and weekday. A holiday is a date on
which nobody clocked in; it is found from per-date counts (one row per
calendar date), so the rest of the job never needs more than a small date
table beside the employee rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import hours_between, parse_timestamp
from casebook.operators import linear
from casebook.operators.aggregate import long_breakdown
from casebook.operators.distribution import box_stats, tukey_outliers
from casebook.operators.profile import constant_columns
from casebook.operators.sampling import stratified_split
from casebook.session import new_run_dir
from casebook.sources import load_table, write_table

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SEED, RATIO = 100, 0.7
CONSTANT_STAFF_COLUMNS = ["employee_count", "over18", "standard_hours"]


def attendance_days(spark: SparkSession, base: str) -> DataFrame:
    """One row per employee and date with parsed times and a holiday flag."""
    a = load_table(spark, base, "attendance").dropDuplicates(["employee_id", "work_date"])
    a = a.select(
        "employee_id",
        F.to_date("work_date").alias("work_date"),
        parse_timestamp("clock_in", TIME_FORMAT).alias("t_in"),
        parse_timestamp("clock_out", TIME_FORMAT).alias("t_out"),
    )
    per_date = a.groupBy("work_date").agg(F.count("t_in").alias("_present"))
    # One row per calendar date: small, and the plan broadcasts it.
    return a.join(per_date, "work_date").withColumn("is_holiday", F.col("_present") == 0).drop("_present")


def daily_hours(days: DataFrame) -> DataFrame:
    ok = ~F.col("is_holiday") & F.col("t_in").isNotNull() & F.col("t_out").isNotNull()
    return days.where(ok).select("employee_id", "work_date", hours_between("t_in", "t_out").alias("hours"))


def attendance_daily_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours worked per employee and working day, holidays removed."""
    return daily_hours(attendance_days(spark, base))


# Hours rounded half-even to two decimals, in exact integer arithmetic on seconds.
_HOURS_SQL = """(CASE WHEN 2 * (date_diff('second', t_in, t_out) % 36) > 36 THEN date_diff('second', t_in, t_out) // 36 + 1
       WHEN 2 * (date_diff('second', t_in, t_out) % 36) = 36
       THEN date_diff('second', t_in, t_out) // 36 + (date_diff('second', t_in, t_out) // 36) % 2
       ELSE date_diff('second', t_in, t_out) // 36 END) / 100.0"""

ATTENDANCE_DAILY_HOURS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (employee_id, work_date) employee_id, CAST(work_date AS DATE) AS work_date,
             try_strptime(clock_in, '%Y-%m-%d %H:%M:%S') AS t_in, try_strptime(clock_out, '%Y-%m-%d %H:%M:%S') AS t_out
           FROM attendance),
h AS (SELECT work_date FROM a GROUP BY 1 HAVING count(t_in) = 0)
SELECT employee_id, work_date, {_HOURS_SQL} AS hours
FROM a WHERE work_date NOT IN (SELECT work_date FROM h) AND t_in IS NOT NULL AND t_out IS NOT NULL
"""


def features_from_days(days: DataFrame) -> DataFrame:
    working = days.where(~F.col("is_holiday")).select("work_date").distinct().agg(F.count(F.lit(1)).alias("working_days"))
    per = days.groupBy("employee_id").agg(F.count_if(~F.col("is_holiday") & F.col("t_in").isNotNull()).alias("present_days"))
    hours = daily_hours(days).groupBy("employee_id").agg(F.avg("hours").alias("mean_hours"))
    # The working-day count is a single row.
    out = per.withColumn("_g", F.lit(0)).join(F.broadcast(working.withColumn("_g", F.lit(0))), "_g").drop("_g")
    out = out.join(hours, "employee_id", "left")
    return out.select(
        "employee_id",
        F.col("working_days").cast("int").alias("working_days"),
        F.col("present_days").cast("int").alias("present_days"),
        (F.col("working_days") - F.col("present_days")).cast("int").alias("leave_days"),
        "mean_hours",
    )


def attendance_features(spark: SparkSession, base: str) -> DataFrame:
    """Leave days, present days and mean hours per employee; the table is written."""
    out = new_run_dir(spark, "attendance_features")
    write_table(features_from_days(attendance_days(spark, base)), out)
    return spark.read.parquet(out)


ATTENDANCE_FEATURES_SQL = f"""
WITH a AS (SELECT DISTINCT ON (employee_id, work_date) employee_id, CAST(work_date AS DATE) AS work_date,
             try_strptime(clock_in, '%Y-%m-%d %H:%M:%S') AS t_in, try_strptime(clock_out, '%Y-%m-%d %H:%M:%S') AS t_out
           FROM attendance),
h AS (SELECT work_date FROM a GROUP BY 1 HAVING count(t_in) = 0),
w AS (SELECT count(DISTINCT work_date) AS working_days FROM a WHERE work_date NOT IN (SELECT work_date FROM h)),
d AS (SELECT employee_id, {_HOURS_SQL} AS hours FROM a
      WHERE work_date NOT IN (SELECT work_date FROM h) AND t_in IS NOT NULL AND t_out IS NOT NULL),
p AS (SELECT employee_id, count(*) FILTER (WHERE t_in IS NOT NULL AND work_date NOT IN (SELECT work_date FROM h)) AS present_days
      FROM a GROUP BY 1)
SELECT p.employee_id, CAST(w.working_days AS INT) AS working_days, CAST(p.present_days AS INT) AS present_days,
       CAST(w.working_days - p.present_days AS INT) AS leave_days, m.mean_hours
FROM p CROSS JOIN w LEFT JOIN (SELECT employee_id, avg(hours) AS mean_hours FROM d GROUP BY 1) m USING (employee_id)
"""

MODEL_COLUMNS = [
    "employee_id", "age", "attrition", "business_travel", "department", "distance_from_home", "education",
    "education_field", "gender", "job_level", "job_role", "marital_status", "monthly_income",
    "num_companies_worked", "percent_salary_hike", "stock_option_level", "total_working_years",
    "training_times_last_year", "years_at_company", "years_since_last_promotion", "years_with_curr_manager",
    "environment_satisfaction", "job_satisfaction", "work_life_balance", "job_involvement", "performance_rating",
    "working_days", "present_days", "leave_days", "mean_hours",
]
TEXT_COLUMNS = ["business_travel", "department", "education_field", "gender", "job_role", "marital_status"]


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """Complete rows of staff joined to surveys and attendance features."""
    staff = load_table(spark, base, "staff").drop(*CONSTANT_STAFF_COLUMNS)
    surveys = load_table(spark, base, "staff_surveys")
    feats = features_from_days(attendance_days(spark, base))
    return staff.join(surveys, "employee_id").join(feats, "employee_id").select(*MODEL_COLUMNS).dropna()


def staff_model_table(spark: SparkSession, base: str) -> DataFrame:
    """The written model table; the constant columns found are written beside it."""
    out = new_run_dir(spark, "staff_model_table")
    write_table(constant_columns(load_table(spark, base, "staff")), f"{out}/constant_columns")
    write_table(model_table(spark, base), f"{out}/model_table")
    return spark.read.parquet(f"{out}/model_table").select(*MODEL_COLUMNS)


STAFF_MODEL_TABLE_SQL = f"""
WITH f AS ({ATTENDANCE_FEATURES_SQL})
SELECT {", ".join(MODEL_COLUMNS)}
FROM staff JOIN staff_surveys USING (employee_id) JOIN f USING (employee_id)
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)}
"""


# ---------------------------------------------------------------- income distribution

def staff_income_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of monthly income for leavers and stayers."""
    return box_stats(load_table(spark, base, "staff"), "monthly_income", ["attrition"])


STAFF_INCOME_BOX_STATS_SQL = """
WITH q AS (SELECT attrition, count(monthly_income) AS n, quantile_cont(monthly_income, 0.25) AS q1,
                  quantile_cont(monthly_income, 0.5) AS median, quantile_cont(monthly_income, 0.75) AS q3
           FROM staff WHERE monthly_income IS NOT NULL GROUP BY 1)
SELECT q.attrition, q.n, q.q1, q.median, q.q3,
       CAST(min(s.monthly_income) FILTER (WHERE s.monthly_income >= q.q1 - 1.5 * (q.q3 - q.q1)
                                     AND s.monthly_income <= q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(s.monthly_income) FILTER (WHERE s.monthly_income >= q.q1 - 1.5 * (q.q3 - q.q1)
                                     AND s.monthly_income <= q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE s.monthly_income < q.q1 - 1.5 * (q.q3 - q.q1) OR s.monthly_income > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN staff s ON s.attrition IS NOT DISTINCT FROM q.attrition AND s.monthly_income IS NOT NULL
GROUP BY q.attrition, q.n, q.q1, q.median, q.q3
"""


def staff_income_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose monthly income lies beyond Tukey's hinge fences."""
    staff = load_table(spark, base, "staff").select("employee_id", "monthly_income").where(F.col("monthly_income").isNotNull())
    return tukey_outliers(staff, "monthly_income")


STAFF_INCOME_OUTLIERS_SQL = """
WITH x AS (SELECT monthly_income AS v, row_number() OVER (ORDER BY monthly_income) AS r, count(*) OVER () AS n
           FROM staff WHERE monthly_income IS NOT NULL),
d AS (SELECT any_value(n) AS n, floor((any_value(n) + 3) / 2) / 2.0 AS d FROM x),
h AS (SELECT (max(v) FILTER (WHERE r = floor(d.d)) + max(v) FILTER (WHERE r = ceil(d.d))) / 2.0 AS lo,
             (max(v) FILTER (WHERE r = d.n + 1 - ceil(d.d)) + max(v) FILTER (WHERE r = d.n + 1 - floor(d.d))) / 2.0 AS hi
      FROM x, d)
SELECT s.employee_id, s.monthly_income FROM staff s, h
WHERE s.monthly_income < h.lo - 1.5 * (h.hi - h.lo) OR s.monthly_income > h.hi + 1.5 * (h.hi - h.lo)
"""


# ---------------------------------------------------------------- histograms

BIN_WIDTHS = {
    "monthly_income": 10000, "age": 3, "total_working_years": 5, "years_since_last_promotion": 5, "years_at_company": 1,
    "years_with_curr_manager": 1, "training_times_last_year": 1, "mean_hours": 1,
}


def measure_histograms(table: DataFrame, widths: dict[str, float] = BIN_WIDTHS) -> DataFrame:
    """Employees and leavers per bin of each measure; all measures share one pass.

    Bins are centred on the multiples of a measure's width and include their upper edge.
    """
    def centre(measure: str, width: float) -> Column:
        # Means are rounded, so that the order in which they were summed cannot move them across an edge.
        return F.ceil(F.round(F.col(measure).cast("double"), 6) / width - 0.5) * F.lit(float(width))

    bins = [F.struct(F.lit(m).alias("measure"), centre(m, w).alias("bin_center")) for m, w in widths.items()]
    stacked = table.select("attrition", F.explode(F.array(*bins)).alias("b")).select("attrition", "b.*")
    return stacked.groupBy("measure", "bin_center").agg(
        F.count(F.lit(1)).alias("n_employees"), F.count_if(F.col("attrition") == "Yes").alias("n_leavers")
    )


def staff_measure_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Histograms of eight staff measures, with the leavers in every bin."""
    return measure_histograms(model_table(spark, base))


STAFF_MEASURE_HISTOGRAMS_SQL = f"""
WITH t AS ({STAFF_MODEL_TABLE_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, {w} AS w, round(CAST({m} AS DOUBLE), 6) AS v, attrition FROM t" for m, w in BIN_WIDTHS.items())})
SELECT measure, CAST(ceil(v / w - 0.5) * w AS DOUBLE) AS bin_center, count(*) AS n_employees,
       count(*) FILTER (WHERE attrition = 'Yes') AS n_leavers
FROM u GROUP BY 1, 2
"""


# ---------------------------------------------------------------- attrition rates

RATE_DIMENSIONS = ["department", "job_role", "business_travel", "marital_status", "education_field", "gender", "job_level"]


def staff_attrition_rates(spark: SparkSession, base: str) -> DataFrame:
    """Attrition counts and rates by each employee attribute, in long form."""
    dims = [(d, F.col(d)) for d in RATE_DIMENSIONS] + [("_all", F.lit("all"))]
    out = long_breakdown(
        load_table(spark, base, "staff"),
        dims,
        [],
        [F.count(F.lit(1)).alias("n_employees"), F.count_if(F.col("attrition") == "Yes").alias("n_left")],
    )
    return out.withColumn("attrition_rate", F.col("n_left") / F.col("n_employees"))


STAFF_ATTRITION_RATES_SQL = f"""
WITH u AS ({" UNION ALL ".join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS level, attrition FROM staff" for d in RATE_DIMENSIONS)}
           UNION ALL SELECT '_all', 'all', attrition FROM staff)
SELECT dimension, level, count(*) AS n_employees, count(*) FILTER (WHERE attrition = 'Yes') AS n_left,
       count(*) FILTER (WHERE attrition = 'Yes') / count(*) AS attrition_rate
FROM u GROUP BY 1, 2
"""


# ---------------------------------------------------------------- split, encoding, collinearity

def split_table(table: DataFrame, seed: int = SEED, ratio: float = RATIO) -> DataFrame:
    return stratified_split(table, "employee_id", ["attrition"], ratio, seed)


def staff_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 70/30 split of the model table, stratified by attrition."""
    return split_table(model_table(spark, base)).select("employee_id", "attrition", "split")


def text_levels(table: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct values of each text column (one small aggregate)."""
    row = table.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def encoded_columns(levels: dict[str, list[str]]) -> dict[str, Column]:
    """Indicator expressions: two levels give one 0/1 column for the first level;
    more give one column per level but the first; one level gives none."""
    out: dict[str, Column] = {}
    for c, lv in levels.items():
        if len(lv) == 2:
            out[c] = (F.col(c) == lv[0]).cast("int")
        elif len(lv) > 2:
            for v in lv[1:]:
                out[f"{c}_{v}"] = (F.col(c) == v).cast("int")
    return out


def staff_encoded_features(spark: SparkSession, base: str) -> DataFrame:
    """Text columns of the model table as numeric indicators, one row per employee and feature."""
    table = model_table(spark, base)
    enc = encoded_columns(text_levels(table, TEXT_COLUMNS))
    enc["attrition"] = (F.col("attrition") == "Yes").cast("int")
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in enc.items()])
    return table.select("employee_id", F.explode(pairs).alias("p")).select("employee_id", "p.feature", "p.value")


VIF_PREDICTORS = [
    "age", "distance_from_home", "monthly_income", "num_companies_worked", "percent_salary_hike", "total_working_years",
    "training_times_last_year", "years_at_company", "years_since_last_promotion", "years_with_curr_manager", "mean_hours",
]


def staff_vif(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation factor of each numeric predictor of the model table."""
    table = model_table(spark, base)
    g = linear.gram(table, F.lit(0.0), {c: F.col(c) for c in VIF_PREDICTORS})
    rows = sorted(linear.vif_from_gram(g).items(), key=lambda kv: -kv[1])
    return spark.createDataFrame(rows, "feature string, vif double").orderBy(F.desc("vif"))
