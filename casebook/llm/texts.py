"""Shared handling of document tables: loading, case folding, batch sizes."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources import load_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows per Arrow batch handed to Python. Texts vary from a word to megabytes, so
# a small batch keeps a worker's memory near the size of its longest texts.
BATCH_ROWS = 1000
# Bits that stand for a set of ids, 8 MB whatever its size.
ID_PLACES = 1 << 26


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, text)`` of the documents table, read in Arrow-sized batches."""
    small_batches(spark)
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``BATCH_ROWS`` rows from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def likely_among(ids: DataFrame) -> Column:
    """A condition on ``doc_id`` that holds for every id of ``ids(doc_id)`` and for few others.

    It is never null. It picks out rows without a shuffle of their texts; where others
    matter, a join of the rows that are left decides.
    """
    spark = ids.sparkSession
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_PLACES))
    parts = ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = np.zeros(ID_PLACES // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow().to_pylist():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return marked(place)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default that named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
