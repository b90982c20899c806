"""Imports from plain text: quoted tab-separated exports, headerless lines of numbers, and one column per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import new_run_dir
from casebook.sources import (
    load_table,
    read_delimited,
    read_labeled_lines,
    read_wide,
    write_delimited,
    write_labeled_lines,
    write_table,
    write_wide,
)


def company_text_import(spark: SparkSession, base: str) -> DataFrame:
    """Companies exported as tab-separated text and loaded back with every value intact.

    Empty values and ``NA`` become null. Records that don't fit the columns go to a
    table of their own beside the loaded one.
    """
    companies = load_table(spark, base, "companies")
    out = new_run_dir(spark, "company_text_import")
    write_delimited(companies, f"{out}/source", sep="\t")
    rows, misfits = read_delimited(spark, f"{out}/source", companies.schema, sep="\t")
    write_table(misfits, f"{out}/quarantine")
    write_table(rows, f"{out}/companies")
    return spark.read.schema(companies.schema).parquet(f"{out}/companies")


def digit_text_import(spark: SparkSession, base: str) -> DataFrame:
    """Labelled feature vectors exported as lines of numbers without a header, and loaded back."""
    vectors = load_table(spark, base, "embeddings").where("size(embedding) > 0")
    path = new_run_dir(spark, "digit_text_import") + "/source"
    write_labeled_lines(vectors, path, "label", "embedding")
    return read_labeled_lines(spark, path)


def match_badge_times(clock_in: DataFrame, clock_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per employee and day from two tables with a column per day.

    Both hold ``employee_id`` and then the days, in any order. Employees and days that only
    one of them has are kept. The second result names the employees with a single source.
    """
    days = sorted({*clock_in.columns[1:], *clock_out.columns[1:]})

    def lines(wide: DataFrame, name: str) -> DataFrame:
        times = [F.col(f"`{d}`") if d in wide.columns[1:] else F.lit(None).cast("string").alias(d) for d in days]
        return wide.select(F.col("employee_id").cast("long"), F.array(*times).alias(name))

    both = lines(clock_in, "clock_in").join(lines(clock_out, "clock_out"), "employee_id", "full")
    single = both.select("employee_id", F.when(F.col("clock_out").isNull(), "clock_in").when(F.col("clock_in").isNull(), "clock_out").alias("source"))
    names = F.array(*[F.lit(d) for d in days]).cast("array<string>")
    rows = both.select("employee_id", F.posexplode(names).alias("i", "work_date"), "clock_in", "clock_out")
    rows = rows.select("employee_id", "work_date", F.get("clock_in", "i").alias("clock_in"), F.get("clock_out", "i").alias("clock_out"))
    return rows, single.where("source IS NOT NULL")


def attendance_wide_import(spark: SparkSession, base: str) -> DataFrame:
    """Badge times exported as two texts with one column per day, loaded back as rows.

    Employees that only one text has are listed in a table beside the loaded one.
    """
    badges = load_table(spark, base, "attendance")
    out = new_run_dir(spark, "attendance_wide_import")
    for times in ("clock_in", "clock_out"):
        write_wide(badges, f"{out}/{times}", "employee_id", "work_date", times)
    rows, single = match_badge_times(*[read_wide(spark, f"{out}/{times}", "employee_id") for times in ("clock_in", "clock_out")])
    write_table(single, f"{out}/single_source")
    write_table(rows, f"{out}/attendance")
    return spark.read.schema(rows.schema).parquet(f"{out}/attendance")


ATTENDANCE_WIDE_IMPORT_SQL = """
WITH a AS (SELECT employee_id, work_date, max(nullif(clock_in, 'NA')) AS clock_in, max(nullif(clock_out, 'NA')) AS clock_out FROM attendance GROUP BY 1, 2)
SELECT e.employee_id, d.work_date, nullif(clock_in, '') AS clock_in, nullif(clock_out, '') AS clock_out
FROM (SELECT DISTINCT employee_id FROM attendance) e CROSS JOIN (SELECT DISTINCT work_date FROM attendance) d
LEFT JOIN a ON a.employee_id = e.employee_id AND a.work_date = d.work_date
"""
