"""Text sources and sinks: delimited files in, CSV and Parquet tables out."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.session import cut_lineage


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", null_texts: tuple[str, ...] = ("NA",)
) -> tuple[DataFrame, DataFrame]:
    """Headed text with double-quoted fields: its rows, and the records that don't fit ``schema``.

    Quoted fields keep separators, line breaks of any kind, backslashes, doubled quotes
    and outer white space. Empty fields and ``null_texts`` read as null. The second table,
    ``(record, file)``, holds records with too few or too many fields, and those with a
    field that doesn't cast to its column's type. Records may span lines, so each file is
    read by one task; split large exports into several files.
    """
    names = [f.name for f in schema.fields]
    text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))] + [T.StructField("record", T.StringType())])
    reader = spark.read.schema(text).option("columnNameOfCorruptRecord", "record").option("mode", "PERMISSIVE")
    raw = reader.options(header=True, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n", enforceSchema=True).csv(path)
    # Spark tells which records are malformed only while it parses them, so they are stored once.
    raw = cut_lineage(raw.withColumn("file", F.input_file_name()))
    known = [F.when((F.col(f"_{i}") != "") & ~F.col(f"_{i}").isin(*null_texts), F.col(f"_{i}")) for i in range(len(names))]
    cast = [value.try_cast(f.dataType) for value, f in zip(known, schema.fields)]
    misfit = F.col("record").isNotNull()
    for value, typed in zip(known, cast):
        misfit = misfit | (value.isNotNull() & typed.isNull())
    rows = raw.where(~misfit).select(*[typed.alias(name) for typed, name in zip(cast, names)])
    whole = F.coalesce("record", F.concat_ws(sep, *[f"_{i}" for i in range(len(names))]))
    return rows, raw.where(misfit).select(whole.alias("record"), "file")


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headed text that ``read_delimited`` reads back unchanged; nulls become empty fields."""
    writer = df.write.option("header", True).option("sep", sep).option("quoteAll", True).option("escape", '"').option("lineSep", "\n")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_labeled_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(label int, features array<float>)`` from text without a header: the label, then any number of features.

    Lines may differ in length. An empty field, or one that is no number, reads as null.
    """
    fields = F.split("value", re.escape(sep), -1)
    features = F.transform(F.slice(fields, 2, F.size(fields)), lambda field: field.try_cast("float"))
    return spark.read.option("lineSep", "\n").text(path).select(F.get(fields, 0).try_cast("int").alias("label"), features.alias("features"))


def write_labeled_lines(df: DataFrame, path: str, label: str, features: str, sep: str = ",") -> None:
    """One line of text per row: the label, then each feature; nulls become empty fields."""
    texts = F.transform(F.concat(F.array(F.col(label).cast("string")), F.col(features).cast("array<string>")), lambda field: F.coalesce(field, F.lit("")))
    df.select(F.array_join(texts, sep).alias("value")).write.option("lineSep", "\n").text(path)


def write_wide(df: DataFrame, path: str, row: str, column: str, value: str) -> None:
    """Comma-separated text with one line per ``row`` and one column per distinct ``column``.

    The first header field is empty; missing cells hold ``NA``. Copies of a cell count once.
    """
    names = [r[0] for r in df.select(column).distinct().sort(column).collect()]  # they all stand in the header
    place = F.array_position(F.array(*[F.lit(name) for name in names]).cast("array<string>"), F.col(column)).alias("place")
    cells = df.groupBy(row, place).agg(F.max(value).alias("value")).groupBy(row)
    # A pivot would test every cell against every column.
    lines = cells.agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("cells"))
    wide = lines.select(row, *[F.col("cells")[F.lit(i + 1).cast("long")].alias(f"_{i}") for i in range(len(names))])
    wide.toDF("", *names).write.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)


def read_wide(spark: SparkSession, path: str, row: str) -> DataFrame:
    """Text as ``write_wide`` leaves it: the column ``row``, then all others as text under their own names."""
    raw = spark.read.options(header=True, nullValue="NA", escape='"').csv(path)
    return raw.toDF(row, *raw.columns[1:])


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, strings quoted, nulls written as ``NA``; a rerun overwrites."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table; a rerun replaces the folder rather than appending."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
