"""Drivers of loan default, and scores of recent loans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.operators.evaluate import area_under_roc
from casebook.plans import default_risk
from casebook.plans.loans import clean_loans
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(default_risk.loan_default_drivers(spark, base), base, default_risk.LOAN_DEFAULT_DRIVERS_SQL)


def test_one_outcome_has_no_strength(spark, small_dir):
    paid = clean_loans(spark, small_dir).withColumn("loan_status", F.lit("Fully Paid"))
    got = default_risk.default_drivers(paid).select("driver", "strength", "driver_rank").distinct().orderBy("driver").collect()
    assert [(r.strength, r.driver_rank) for r in got] == [(None, i + 1) for i in range(13)]


def test_scores_tell_defaults_apart(spark, data_root):
    loans = clean_loans(spark, f"{data_root}/sf0.1")
    scored = default_risk.default_scores(loans)
    assert scored.count() == loans.where("issue_d >= '2011-01-01'").count()
    ended = default_risk.finished(scored).withColumn("defaulted", (F.col("loan_status") == "Charged Off").cast("int")).cache()
    means = ended.agg(F.avg("defaulted"), F.avg("probability")).first()
    assert abs(means[0] - means[1]) < 0.05
    assert area_under_roc(ended, "defaulted", "probability").first()[0] > 0.6


def test_scores_ignore_the_outcomes_of_scored_loans(spark, sf_dir):
    loans = clean_loans(spark, sf_dir)
    hidden = loans.withColumn("loan_status", F.when(F.col("issue_d") < "2011-01-01", F.col("loan_status")).otherwise("Current"))
    first = {r.id: r.probability for r in default_risk.default_scores(loans).collect()}
    second = {r.id: r.probability for r in default_risk.default_scores(hidden).collect()}
    assert first == pytest.approx(second)


def test_no_scores_without_both_outcomes(spark, small_dir):
    paid = clean_loans(spark, small_dir).withColumn("loan_status", F.lit("Fully Paid"))
    assert default_risk.default_scores(paid).where("probability IS NOT NULL").count() == 0
