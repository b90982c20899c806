"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it wrote. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.llm import exact_dedup, jaccard_join, language_id, packing, personal_data
from casebook.llm.texts import small_batches, vocabulary_file
from casebook.session import discard, written
from casebook.sources import load_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language that can be told."""
    small_batches(spark)
    return language_id.drop_unidentified(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    small_batches(spark)
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into training sequences."""
    return packing.pack_documents(docs, vocabulary_file(packing.VOCABULARY))


STAGES = [
    ("language", keep_identified),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        last, docs = docs, written(stage(spark, docs, sf_dir))
        discard(last)
    return STAGES[-1][1](spark, docs, sf_dir)
