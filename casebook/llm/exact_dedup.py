"""Exact duplicates by skew-safe combining.

Copies are merged in three steps: inside each input partition, then per digest
and salt, then across the salts of a digest. Every step groups on the whole
normalised text next to its digest, so texts that only share a digest never
merge. A text that makes up a large part of the corpus reaches the last step as
at most one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.texts import ascii_lower, load_documents

SALTS = 16

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY content)
"""


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per input row.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. The largest ``doc_id`` of a group stays. Rows that repeat both id and
    text are all marked like that document. A row without an id stays only when
    no row of its group has one. Other columns of ``docs`` are ignored.
    """
    content = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", content.alias("content")).select(
        "doc_id", "content", F.coalesce(digest(F.col("content")), F.lit("")).alias("digest"), (F.spark_partition_id() % salts).alias("salt")
    )
    # The map-side half of this aggregate is the local step.
    salted = rows.groupBy("digest", "salt", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    merged = salted.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    groups = merged.select(*_text_key("digest"), "keep_id", "group_size")
    return (
        rows.select("doc_id", *_text_key("digest"))
        .join(groups, ["digest", "fingerprint", "n_chars"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def _text_key(digest: str) -> list[Column]:
    """Names a merged text in the join back, which then carries no texts."""
    return [F.col(digest), F.xxhash64("content").alias("fingerprint"), F.char_length("content").alias("n_chars")]


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each text: that with the largest ``doc_id``.

    A null text counts as empty. A row without an id stays only when no row of its
    text has one. Of rows that repeat both id and text, one stays. All columns are
    kept, whatever their names.
    """
    key = ["id", "has_id", "digest"]
    named = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNotNull().alias("has_id")]
    kept = exact_duplicates(docs, salts).where("kept").select(*named, F.col("text_sha256").alias("digest"))
    digest = sha256_hex(ascii_lower(F.coalesce("text", F.lit(""))))
    rows = docs.select(*named, digest.alias("digest"), F.struct("*").alias("row"))
    # The same plain columns in both steps, so that the texts are shuffled once.
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each text stays."""
    return exact_duplicates(load_documents(spark, data_dir))
