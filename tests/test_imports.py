"""Text sources read back unchanged, audits against SQL, and country and title repairs."""

from __future__ import annotations

import struct

import pytest

from casebook.plans import audit, imports, loans
from casebook.sources import SCHEMAS, read_delimited, read_labeled_lines, write_delimited, write_labeled_lines
from tests.oracle import assert_same

# Made-up values with everything that text formats trip over.
ODD = ["a\tb", 'say "hi"', '"', "line\nbreak", "line\r\nbreak", "\rx\r", "back\\slash\\", '\\"', " outer ", "a,b", "é中😀", "na", "NA ", "#x", "''", "\n", "\t"]


@pytest.mark.parametrize("sep", ["\t", ","])
def test_quoted_text_comes_back_unchanged(spark, tmp_path, sep):
    rows = [(i, value, other) for i, (value, other) in enumerate(zip(ODD, ODD[::-1]))] + [(90, None, "x"), (91, "", "NA"), (None, None, None)]
    table = spark.createDataFrame(rows, "id int, a string, b string").repartition(3)
    write_delimited(table, f"{tmp_path}/t", sep)
    found, misfits = read_delimited(spark, f"{tmp_path}/t", table.schema, sep)
    null = lambda value: None if value in ("", "NA") else value
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i, null(a), null(b))) for i, a, b in rows)
    assert misfits.count() == 0


def test_records_that_do_not_fit_are_set_apart(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,name\n1,"x"\ntwo,"y"\n3,"z",4\n5\n6,"a\nb"\n')
    found, misfits = read_delimited(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "id int, name string").schema)
    assert {tuple(r) for r in found.collect()} == {(1, "x"), (6, "a\nb")}
    assert sorted(r.record for r in misfits.collect()) == ['3,"z",4', "5", "two,y"]


def test_lines_of_numbers_keep_every_bit(spark, tmp_path):
    bits = [0, 1, 0x80000000, 0x7F7FFFFF, 0x3DCCCCCD, 0x00800001, 0x7F800000, 0x4B800001]
    numbers = [struct.unpack("f", struct.pack("I", b))[0] for b in bits]
    rows = [(7, numbers), (7, numbers), (None, [None]), (3, [0.1, None, 0.2]), (4, [None, None])]
    table = spark.createDataFrame(rows, "label int, v array<float>")
    write_labeled_lines(table, f"{tmp_path}/t", "label", "v")
    found = read_labeled_lines(spark, f"{tmp_path}/t")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, table.collect())))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_imports_lose_nothing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    companies = spark.read.schema(SCHEMAS["companies"]).parquet(f"{base}/companies.parquet").na.replace(["", "NA"], None)
    assert sorted(map(repr, imports.company_text_import(spark, base).collect())) == sorted(map(repr, companies.collect()))
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").where("size(embedding) > 0").selectExpr("label", "embedding AS features")
    assert sorted(map(repr, imports.digit_text_import(spark, base).collect())) == sorted(map(repr, vectors.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    columns = {name: [f.name for f in SCHEMAS[name].fields] for name in audit.KEYS}
    assert_same(audit.source_audit(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", audit.source_audit_sql(columns))


def test_titles_follow_overrides_then_clusters(spark):
    rows = [(1, " RN "), (2, "teachr"), (3, "Admin  asistant"), (4, None), (5, "  "), (6, "rn manager")]
    canonical = [("rn", "rm"), ("teachr", "teacher"), ("admin asistant", "admin assistant"), ("rn manager", "rn manager")]
    found = loans.repaired_titles(
        spark.createDataFrame(rows, "id long, emp_title string"), spark.createDataFrame(canonical, "title string, canonical string"), loans.TITLE_OVERRIDES
    )
    assert {r.id: r.repaired_title for r in found.collect()} == {
        1: "registered nurse", 2: "teacher", 3: "administrative assistant", 4: None, 5: None, 6: "rn manager"
    }


def test_title_repair_keeps_every_loan(spark, sf_dir):
    found = loans.loans_title_repair(spark, sf_dir).toPandas()
    assert len(found) == spark.read.parquet(f"{sf_dir}/loans.parquet").count()
    assert (found.title.isna() == found.repaired_title.isna()).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_badge_times_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(imports.attendance_wide_import(spark, base), base, imports.ATTENDANCE_WIDE_IMPORT_SQL)


def test_badge_texts_with_other_days_and_employees(spark):
    clock_in = spark.createDataFrame([("1", "9:00", None), ("2", "8:00", "8:30")], "employee_id string, `a.b` string, mon string")
    clock_out = spark.createDataFrame([("3", "17:00"), ("1", "18:00")], "employee_id string, mon string")
    rows, single = imports.match_badge_times(clock_in, clock_out)
    assert {tuple(r) for r in rows.collect()} == {
        (1, "a.b", "9:00", None), (1, "mon", None, "18:00"), (2, "a.b", "8:00", None),
        (2, "mon", "8:30", None), (3, "a.b", None, None), (3, "mon", None, "17:00"),
    }
    assert {tuple(r) for r in single.collect()} == {(2, "clock_in"), (3, "clock_out")}
