"""Importance resampling towards a target distribution.

Texts are described by hashed word n-grams. Each hash bucket has a gain: how much more
of the target's features than of the corpus's fall into it. A document's weight is the
sum of the gains of its features, and adding Gumbel noise to the weights before taking
the highest draws documents without replacement in proportion to their likelihood
under the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.crc import crc32_of
from casebook.llm.texts import load_documents
from casebook.operators.evaluate import global_rank
from casebook.session import written
from casebook.sources import load_table

# Distinct features whose buckets a task remembers.
MAX_KEPT = 500_000


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` words, dealt into ``buckets`` by their CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


# Digits, letters and everything beyond ASCII stay, A-Z as a-z; all else parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Hasher:
    """Buckets of a text's features, repeats included."""

    def __init__(self, features: Features):
        self.features = features
        self.known: dict[bytes, int] = {}

    def ngrams(self, text: str | None) -> list[bytes]:
        words = (text or "").encode().translate(_WORD_BYTES).split(b" ")
        words = [word for word in words if word]
        found = words if self.features.shortest == 1 else []
        for n in range(max(2, self.features.shortest), self.features.longest + 1):
            found = found + [b" ".join(run) for run in zip(*(words[i:] for i in range(n)))]
        return found

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all texts in a row, and how many belong to each text."""
        found = list(map(self.ngrams, texts))
        if len(self.known) > MAX_KEPT:
            self.known.clear()
        fresh = set(chain.from_iterable(found)).difference(self.known)
        self.known.update((feature, crc % self.features.buckets) for feature, crc in crc32_of(fresh).items())
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), np.int64, int(sizes.sum())), sizes


def bucket_counts(docs: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(features), np.zeros(features.buckets, np.int64)
        for batch in batches:
            total += np.bincount(hasher(batch.column(0).to_pylist())[0], minlength=features.buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    target_total, corpus_total = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    ratios = [(t + 1) * corpus_total / ((s + 1) * target_total) for t, s in zip(target.tolist(), corpus.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, features: Features = Features()) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for each row of ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight"]
    words = Features(1, 1, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, plain = Hasher(features), Hasher(words)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, sizes = hasher(texts)
            n_words = sizes if (features.shortest, features.longest) == (1, 1) else np.array([len(plain.ngrams(text)) for text in texts], np.int64)
            total = np.r_[0, np.cumsum(shared.value[found])]
            ends = np.cumsum(sizes)
            weights = total[ends] - total[ends - sizes]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(sizes), pa.array(weights)], names)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise fixed by the seed and the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features = Features()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``, one row per row of ``docs(doc_id, text)``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down. ``rank`` numbers them from 1 by falling ``score``, ties by
    ``doc_id``; it is null for all others. ``target`` needs a column ``text``. Null texts
    count as empty and weigh 0. A missing id counts as an empty string for the noise and
    is never drawn; rows that repeat an id are drawn together with it, at its best rank.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target, features), bucket_counts(docs, features))
    scored = written(importance_weights(docs, gains, features).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    ranked = global_rank(scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()).select("doc_id", "score"), "score", "doc_id")
    drawn = ranked.where(F.col("_rank") <= F.floor(F.col("_n") * percent / 100)).groupBy("doc_id").agg(F.min("_rank").alias("rank"))
    return scored.join(drawn, "doc_id", "left").select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the texts of the benchmark."""
    return resample(load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark"))
