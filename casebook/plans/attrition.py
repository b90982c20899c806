"""Attrition scoring: evaluation of a leaving score, and the logistic model job.

The evaluation reports (confusion, cutoff sweep, balanced cutoff, ROC, KS,
gain and lift) take any table of labels and scores. Run on their own they use
a fixed score built from three staff attributes, so that they can
be checked without a model; the whole job runs them on the fitted model's
test scores instead.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import evaluate, logistic
from casebook.operators.sampling import unit_hash
from casebook.plans.staff import (
    MODEL_COLUMNS,
    TEXT_COLUMNS,
    encoded_columns,
    model_table,
    split_table,
    text_levels,
)
from casebook.session import cut_lineage, new_run_dir
from casebook.sources import load_table, write_table

CUTOFF = 0.17


def fixed_score(staff: DataFrame) -> DataFrame:
    """``(employee_id, label, score)`` with a fixed logistic score of travel, marital status and tenure."""
    z = (
        F.lit(-2.0)
        + F.lit(0.8) * (F.col("business_travel") == "Travel_Frequently").cast("double")
        + F.lit(0.6) * (F.col("marital_status") == "Single").cast("double")
        - F.lit(0.08) * F.col("years_at_company")
    )
    return staff.select("employee_id", (F.col("attrition") == "Yes").cast("int").alias("label"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("score"))


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return fixed_score(load_table(spark, base, "staff"))


_SCORE_SQL = """
SELECT employee_id, CAST(attrition = 'Yes' AS INT) AS label,
       1.0 / (1.0 + exp(-(-2.0 + 0.8 * CAST(business_travel = 'Travel_Frequently' AS DOUBLE)
                           + 0.6 * CAST(marital_status = 'Single' AS DOUBLE) - 0.08 * years_at_company))) AS score
FROM staff
"""


def attrition_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and rates of the leaving score at a cutoff of 0.17."""
    return evaluate.confusion_at(_scores(spark, base), "label", "score", CUTOFF)


ATTRITION_CONFUSION_SQL = f"""
WITH s AS ({_SCORE_SQL}),
c AS (SELECT count(*) FILTER (WHERE score >= 0.17 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.17 AND label = 0) AS fp,
             count(*) FILTER (WHERE score < 0.17 AND label = 0) AS tn, count(*) FILTER (WHERE score < 0.17 AND label = 1) AS fn FROM s),
m AS (SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
             ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / nullif(CAST(tp + fp + tn + fn AS DOUBLE) ^ 2, 0) AS pe FROM c)
SELECT tp, fp, tn, fn, accuracy, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       (accuracy - pe) / nullif(1 - pe, 0) AS kappa
FROM m
"""


def attrition_cutoff_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Sensitivity, specificity and accuracy at 100 cutoffs from 0.01 to 0.80."""
    return evaluate.cutoff_sweep(_scores(spark, base), "label", "score")


ATTRITION_CUTOFF_SWEEP_SQL = f"""
WITH s AS ({_SCORE_SQL}),
c AS (SELECT CAST(i AS INT) AS i, 0.01 + (i - 1) * 0.79 / 99.0 AS cutoff FROM range(1, 101) t(i)),
t AS (SELECT c.i, c.cutoff, count(*) FILTER (WHERE s.score >= c.cutoff AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.score >= c.cutoff AND s.label = 0) AS fp,
             count(*) FILTER (WHERE s.label = 1) AS p, count(*) FILTER (WHERE s.label = 0) AS q
      FROM c, s GROUP BY c.i, c.cutoff)
SELECT i, cutoff, tp / nullif(p, 0) AS sensitivity, (q - fp) / nullif(q, 0) AS specificity,
       (tp + q - fp) / nullif(p + q, 0) AS accuracy
FROM t
"""


def attrition_balanced_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Cutoffs where sensitivity and specificity differ by less than 0.01, and the closest."""
    return evaluate.balanced_cutoffs(attrition_cutoff_sweep(spark, base))


ATTRITION_BALANCED_CUTOFF_SQL = f"""
WITH w AS ({ATTRITION_CUTOFF_SWEEP_SQL}),
d AS (SELECT i, cutoff, abs(sensitivity - specificity) AS diff FROM w),
r AS (SELECT *, row_number() OVER (ORDER BY diff ASC NULLS LAST, i) = 1 AS is_closest, coalesce(diff < 0.01, false) AS within_tol FROM d)
SELECT i, cutoff, diff, within_tol, is_closest FROM r WHERE within_tol OR is_closest
"""


def attrition_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """True and false positive rates at every distinct score."""
    return evaluate.roc_curve(_scores(spark, base), "label", "score")


ATTRITION_ROC_CURVE_SQL = f"""
WITH s AS ({_SCORE_SQL}),
d AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM s GROUP BY 1)
SELECT t AS threshold,
       sum(p) OVER (ORDER BY t DESC) / nullif(sum(p) OVER (), 0) AS tpr,
       sum(q) OVER (ORDER BY t DESC) / nullif(sum(q) OVER (), 0) AS fpr
FROM d
"""


def attrition_ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    """Kolmogorov-Smirnov separation: the largest gap between true and false positive rates."""
    return evaluate.ks_statistic(attrition_roc_curve(spark, base))


ATTRITION_KS_STATISTIC_SQL = f"""
WITH r AS ({ATTRITION_ROC_CURVE_SQL})
SELECT tpr - fpr AS ks, threshold FROM r WHERE tpr IS NOT NULL AND fpr IS NOT NULL
ORDER BY tpr - fpr DESC, threshold DESC LIMIT 1
"""


def attrition_gain_lift(spark: SparkSession, base: str) -> DataFrame:
    """Gain and lift by deciles of descending score."""
    return evaluate.gain_lift(_scores(spark, base), "label", "score", "employee_id")


ATTRITION_GAIN_LIFT_SQL = f"""
WITH s AS ({_SCORE_SQL}),
b AS (SELECT CAST(ntile(10) OVER (ORDER BY score DESC, employee_id) AS INT) AS bucket, label FROM s),
g AS (SELECT bucket, count(*) AS total, count(*) FILTER (WHERE label = 1) AS responders FROM b GROUP BY 1)
SELECT bucket, total, responders, CAST(sum(responders) OVER (ORDER BY bucket) AS BIGINT) AS cum_responders,
       100.0 * sum(responders) OVER (ORDER BY bucket) / nullif(sum(responders) OVER (), 0) AS gain,
       100.0 * sum(responders) OVER (ORDER BY bucket) / nullif(sum(responders) OVER (), 0) / (10.0 * bucket) AS cum_lift
FROM g
"""


# ---------------------------------------------------------------- the model

NUMERIC_COLUMNS = [c for c in MODEL_COLUMNS if c not in TEXT_COLUMNS + ["employee_id", "attrition"]]


FOLDS = 5


def design(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """``table`` with ``y`` and ``x``: the intercept, the numeric columns, then indicators of the text columns."""
    indicators = encoded_columns(text_levels(table, TEXT_COLUMNS))
    values = [F.lit(1.0), *[F.col(c).cast("double") for c in NUMERIC_COLUMNS], *[e.cast("double") for e in indicators.values()]]
    out = table.withColumns({"y": (F.col("attrition") == "Yes").cast("double"), "x": F.array(*values)})
    return out, ["intercept", *NUMERIC_COLUMNS, *indicators]


# Employees whose rows one task passes over.
TASK_ROWS = 50_000


def dealt_for_passes(data: DataFrame) -> DataFrame:
    """``data`` written in partitions of a size that makes many short passes cheap."""
    data = cut_lineage(data)
    return cut_lineage(data.repartition(1 + data.count() // TASK_ROWS, "employee_id").sortWithinPartitions("employee_id"))


SCALED = list(range(1, len(NUMERIC_COLUMNS) + 1))


def fit_attrition(spark: SparkSession, base: str) -> dict:
    """Split, encode, scale on training rows, select (stepwise AIC, then VIF / p-value elimination)."""
    # The model table feeds several passes (levels, split, fits): build it once.
    table = cut_lineage(model_table(spark, base))
    data, names = design(table.join(split_table(table).select("employee_id", "split"), "employee_id"))
    data = dealt_for_passes(data.select("employee_id", "attrition", "split", "y", "x"))
    train = data.where(F.col("split") == "train").select("y", "x")
    (view,) = logistic.views(train, len(names), SCALED)
    final, steps, drops = logistic.evaluated(train, logistic.selection(view))
    return {"data": data, "names": names, "fit": final, "stepwise": steps, "elimination": drops}


def _probability(fit: logistic.LogitFit) -> Column:
    eta = F.lit(0.0)
    for b, t in zip(fit.beta, fit.terms):
        eta = eta + F.lit(float(b)) * (F.get(F.col("x"), F.lit(t)) - F.lit(float(fit.view.shift[t]))) / F.lit(float(fit.view.scale[t]))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def coefficient_table(spark: SparkSession, f: logistic.LogitFit, names: list[str]) -> DataFrame:
    se, pv = f.se(), f.p_values()
    rows = [
        (names[t], float(b), float(s), float(b / s) if s > 0 else None, None if math.isnan(p) else float(p))
        for t, b, s, p in zip(f.terms, f.beta, se, pv)
    ]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, p_value double")


def attrition_logistic_model(spark: SparkSession, base: str) -> DataFrame:
    """Leaving probability of each test employee from the selected logistic model.

    Writes the coefficients (with standard errors and p-values) and the test scores.
    """
    res = fit_attrition(spark, base)
    out = new_run_dir(spark, "attrition_logistic_model")
    write_table(coefficient_table(spark, res["fit"], res["names"]), f"{out}/coefficients")
    scores = res["data"].where(F.col("split") == "test").select("employee_id", "attrition", _probability(res["fit"]).alias("probability"))
    write_table(scores, f"{out}/test_scores")
    return spark.read.parquet(f"{out}/test_scores")


def attrition_stepwise_selection(spark: SparkSession, base: str) -> DataFrame:
    """The selection trace: stepwise AIC steps, then VIF and p-value eliminations."""
    res = fit_attrition(spark, base)
    names = res["names"]
    rows = [("stepwise", s["step"], s["action"], None if s["term"] is None else names[s["term"]], float(s["aic"]), None, None) for s in res["stepwise"]]
    rows += [("elimination", s["step"], s["action"], names[s["term"]], float(s["aic"]), float(s["vif"]), float(s["p_value"])) for s in res["elimination"]]
    final = res["fit"]
    rows.append(("final", len(rows), "keep", ",".join(names[t] for t in final.terms), float(final.aic), None, None))
    return spark.createDataFrame(rows, "phase string, step int, action string, term string, aic double, vif double, p_value double")


def attrition_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Whole job on the model's own test scores: cutoff choice, confusion, KS, lift and AUC.

    ``(section, item, metric, value)``.
    """
    res = fit_attrition(spark, base)
    scored = res["data"].where(F.col("split") == "test").select(
        "employee_id", F.col("y").cast("int").alias("label"), _probability(res["fit"]).alias("score")
    )
    scored = cut_lineage(scored)
    sweep = evaluate.cutoff_sweep(scored, "label", "score")
    balanced = evaluate.balanced_cutoffs(sweep)
    closest = balanced.where("is_closest").select("cutoff").first()
    cutoff = float(closest[0]) if closest else CUTOFF

    def sec(df: DataFrame, name: str, item: Column, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            item.cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
        ).select("section", "item", "m.metric", "m.value")

    coefs = coefficient_table(spark, res["fit"], res["names"])
    parts = [
        sec(coefs, "coefficients", F.col("term"), ["estimate", "std_error", "p_value"]),
        sec(balanced, "balanced_cutoff", F.col("i"), ["cutoff", "diff"]),
        sec(evaluate.confusion_at(scored, "label", "score", cutoff), "confusion", F.lit(str(round(cutoff, 4))), ["tp", "fp", "tn", "fn", "accuracy", "sensitivity", "specificity", "kappa"]),
        sec(evaluate.ks_statistic(evaluate.roc_curve(scored, "label", "score")), "ks", F.lit("ks"), ["ks", "threshold"]),
        sec(evaluate.gain_lift(scored, "label", "score", "employee_id"), "gain_lift", F.col("bucket"), ["total", "responders", "gain", "cum_lift"]),
        sec(evaluate.area_under_roc(scored, "label", "score"), "auc", F.lit("auc"), ["auc"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# ---------------------------------------------------------------- scores for everybody

def cross_fitted(table: DataFrame, folds: int = FOLDS, seed: int = 100) -> tuple[DataFrame, list[logistic.LogitFit], list[str]]:
    """Each row of the model table with a ``probability`` from a model that never saw it.

    Rows fall into folds by a hash of their id. Scaling, selection and fit are repeated
    for each fold on all other rows; the models share their passes over the data.
    """
    data, names = design(table)
    fold = F.floor(unit_hash(seed, "employee_id") * folds).cast("int")
    data = dealt_for_passes(data.select("employee_id", "attrition", "y", "x", fold.alias("fold")))
    rows = data.select("y", "x", "fold")
    found = logistic.evaluated(rows, logistic.together([logistic.stepwise(v) for v in logistic.views(rows, len(names), SCALED, list(range(folds)))]))
    fits = [chosen for chosen, _ in found]
    probability = F.coalesce(*[F.when(F.col("fold") == f, _probability(fit)) for f, fit in enumerate(fits)])
    return data.withColumn("probability", F.round(probability, 12)), fits, names


def watchlist(scored: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``(employee_id, attrition, probability, at_risk, risk_rank)``; leavers have no rank."""
    ranked = evaluate.global_rank(scored.where(F.col("attrition") == "No").select("employee_id", "probability"), "probability", "employee_id", "risk_rank")
    return scored.join(ranked.select("employee_id", F.col("risk_rank").cast("long")), "employee_id", "left").select(
        "employee_id", "attrition", "probability", (F.col("probability") >= cutoff).alias("at_risk"), "risk_rank"
    )


def staff_attrition_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Every employee's chance of leaving, judged by models that never saw them, and a ranking of those still there.

    Writes the factors of each fold's model with their coefficients, and the watchlist.
    """
    scored, fits, names = cross_fitted(cut_lineage(model_table(spark, base)))
    out = new_run_dir(spark, "staff_attrition_watchlist")
    factors = [coefficient_table(spark, fit, names).withColumn("fold", F.lit(f)) for f, fit in enumerate(fits)]
    write_table(reduce(DataFrame.unionByName, factors), f"{out}/factors")
    write_table(watchlist(scored), f"{out}/watchlist")
    return spark.read.parquet(f"{out}/watchlist")
