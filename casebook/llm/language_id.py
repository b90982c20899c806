"""Language identification from character n-grams.

A sparse multinomial logistic regression reads hashed one- to three-character n-grams
weighted by TF-IDF. It is trained by follow-the-regularised-leader with an
elastic-net penalty, and a temperature fitted on rows it has not seen turns its
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.texts import small_batches
from casebook.sources import load_table

BITS = 15
# The classifier is fitted on about this many labelled texts of each language.
TEXTS_PER_LANGUAGE = 1200
UNKNOWN = "und"

_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and how often each occurs; none if it has no letter."""
    signs = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _LETTER[signs]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    signs = np.where(letter, signs, 32).astype(np.uint64)
    signs = signs[np.r_[True, (signs[1:] != 32) | (signs[:-1] != 32)]]
    found = []
    mixed = np.zeros(len(signs), np.uint64)
    for n, factor in enumerate(_FACTORS):
        if len(signs) > n:
            mixed = (mixed[: len(signs) - n] + signs[n:]) * factor
            found.append((mixed >> np.uint64(64 - BITS)).astype(np.int64))
    counts = np.bincount(np.concatenate(found), minlength=1 << BITS)
    features = np.flatnonzero(counts)
    return features, counts[features]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[features]
        return values / max(np.sqrt((values**2).sum()), 1e-12)

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(features, counts) @ self.weights[features] if len(features) else np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        features, counts = ngram_counts(text or "")
        if not len(features) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.scores(features, counts) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> LanguageModel:
    """Train on ``(language, features, counts)``; every fifth sample only sets the temperature."""
    languages = sorted({language for language, _, _ in samples})
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, len(languages)), np.float64))
    if not samples:
        return model
    place = {language: i for i, language in enumerate(languages)}
    order = np.random.default_rng(7).permutation(len(samples))
    held, train = order[::5], order if len(samples) < 50 else np.delete(order, np.arange(0, len(order), 5))
    lead, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in train:
            language, features, counts = samples[i]
            x = model.vector(features, counts)
            w = model.weights[features]
            error = softmax(x @ w)
            error[place[language]] -= 1
            gradient = np.outer(x, error)
            old = squares[features]
            new = old + gradient**2
            z = lead[features] + gradient - (np.sqrt(new) - np.sqrt(old)) / rate * w
            lead[features], squares[features] = z, new
            shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
            model.weights[features] = -shrunk / ((1 + np.sqrt(new)) / rate + l2)
    scores = np.stack([model.scores(*samples[i][1:]) for i in held])
    truth = np.array([place[samples[i][0]] for i in held])
    tried = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(loss))])
    return model


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled(text, lang)``; n-gram frequencies come from all its rows."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found[ngram_counts(text.as_py())[0]] += 1
                texts += 1
        features = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *features.tolist()], pa.int32()), pa.array([texts, *found[features].tolist()], pa.int64())], ["feature", "n"])

    rows = labelled.mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(rows.column("feature").to_pylist(), rows.column("n").to_pylist(), strict=True))
    total = n.pop(-1, 0)
    idf = np.full(1 << BITS, np.log(1 + total) + 1)
    idf[list(n)] = np.log((1 + total) / (1 + np.array(list(n.values())))) + 1

    sizes = labelled.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(chance < TEXTS_PER_LANGUAGE / F.col("count"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py()) for text in batch.column("text")]
            lists = [pa.array([x[i].astype(np.int32) for x in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *lists], ["lang", "features", "counts"])

    rows = chosen.select("lang", "text").mapInArrow(features, "lang string, features array<int>, counts array<int>").toArrow()
    samples = [(a.as_py(), b.values.to_numpy(), c.values.to_numpy()) for a, b, c in zip(*rows.columns, strict=True) if len(b)]
    return fit(sorted(samples, key=lambda x: (x[0], x[1].tobytes(), x[2].tobytes())), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Texts without a letter, empty and null texts get ``und`` and score 0, as do
    all texts if the model has seen no label. ``into`` names the two columns, which
    replace columns of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name not in into]
    fields = [docs.schema[name] for name in names]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{into[0]}` string, `{into[1]}` double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, *into])

    return docs.select(*names).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    small_batches(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def drop_unidentified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts whose language can't be told with probability ``least``.

    Null and empty texts and those without a letter go. If no row has a language
    label, there is nothing to learn from, and an error says so.
    """
    model = train_language_model(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no row has both a text and a language in column lang to learn from")
    longest = max(map(len, docs.columns))
    language, score = "language".ljust(longest + 1, "_"), "score".ljust(longest + 1, "_")  # names that no column has
    found = identify_languages(docs, model, (language, score))
    return found.where((F.col(language) != UNKNOWN) & (F.col(score) >= least)).select(*docs.columns)
