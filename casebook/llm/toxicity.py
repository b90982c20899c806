"""Toxicity of texts, told by a convolutional network over words.

A word's vector is the mean of hashed embeddings of the word and its beginnings, so
inflected and compound forms share what was learned. Filters that span one, two and
three words slide over the whole text, and the highest response of each decides. The
network starts from what a bounded sample teaches it. Then it learns from three quarters
of all labelled texts: every task trains a copy on its own texts, and the copies are
averaged. The last quarter, which it hasn't seen, turns its output into a probability and
sets a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.texts import likely_among, small_batches
from casebook.operators.reduce import summed
from casebook.sources import load_table

# The network starts with about this many texts, and this many bytes, of each label.
TEXTS_PER_LABEL = 2500
BYTES_PER_LABEL = 24 << 20
CUTOFF = 0.7
WIDTHS = (1, 2, 3)
FILTERS = 12
SIZE = 16
ROWS = 1 << 16
BEGINNINGS = range(3, 9)
# Labelled texts of a language below which it gets the threshold of all languages.
LEAST_FOR_THRESHOLD = 50
# Words that a task remembers, and words whose responses are computed at once.
MAX_KEPT = 100_000
BLOCK = 1 << 15
# Texts that the network learns from one after the other at the start, however few there are.
STEPS = 25_000
# Passes over all labelled texts.
PASSES = 1
# Logits are counted in steps of this size to set thresholds.
LOGIT_STEP = 0.01

# Digits, letters and everything beyond ASCII stay; all else parts words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Filters of width k have k places; column blocks of all responses, in order.
_PLACES = sum(WIDTHS)


def words_of(text: str | None) -> list[bytes]:
    return [word for word in (text or "").lower().encode().translate(_WORD_BYTES).split(b" ") if word]


def embedding_rows(word: bytes) -> list[int]:
    """Rows of a word and its beginnings, ``len(BEGINNINGS) + 1`` in all; row 0 is empty."""
    parts = [word[:n] + b"-" if len(word) > n else b"" for n in BEGINNINGS]
    return [crc32(part) % (ROWS - 1) + 1 if part else 0 for part in (word, *parts)]


@dataclass
class ToxicityModel:
    """Weights, the scaling of the output, and thresholds by language (``None``: all others)."""

    embeddings: np.ndarray
    filters: np.ndarray  # SIZE x (_PLACES * FILTERS)
    biases: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: CUTOFF})
    # Sums of squared gradients, by which steps get smaller; only needed to learn on.
    squares: list[np.ndarray] | None = None

    def weights(self) -> list[np.ndarray]:
        """All that is learned from single texts."""
        return [self.embeddings, self.filters, self.biases, self.output]

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Mean embedding of each row of word parts."""
        return self.embeddings[rows].sum(axis=1) / np.maximum((rows > 0).sum(axis=1, keepdims=True), 1)

    def pooled(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response and where it begins, from responses by word and place."""
        n, at, best, where = len(responses) - max(WIDTHS) + 1, 0, [], []
        for width in WIDTHS:
            total = responses[:n, at : at + FILTERS]
            for place in range(1, width):
                total = total + responses[place : place + n, at + place * FILTERS : at + (place + 1) * FILTERS]
            where.append(total.argmax(axis=0))
            best.append(total[where[-1], np.arange(FILTERS)])
            at += width * FILTERS
        return np.concatenate(best), np.concatenate(where)

    def score(self, logit: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30)))


class Scorer:
    """Scores whole texts; keeps the filters' responses to words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.place: dict[bytes, int] = {}
        self.responses = np.zeros((1, model.filters.shape[1]), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        """Compute the responses to words not met before."""
        fresh = list(words.difference(self.place))
        if len(self.place) + len(fresh) > MAX_KEPT:
            self.place, self.responses, fresh = {}, self.responses[:1], list(words)
        if fresh:
            self.place.update(zip(fresh, range(len(self.responses), len(self.responses) + len(fresh))))
            vectors = self.model.vectors(np.array([embedding_rows(word) for word in fresh]))
            self.responses = np.concatenate([self.responses, vectors @ self.model.filters])

    def logits(self, texts: list[str | None]) -> np.ndarray:
        listed = [words_of(text) for text in texts]
        self._learn(set(chain.from_iterable(listed)))
        out = np.zeros(len(texts))
        for i, words in enumerate(listed):
            best = np.full(len(self.model.biases), -np.inf)
            for at in range(0, max(1, len(words)), BLOCK):
                part = words[at : at + BLOCK + max(WIDTHS) - 1]
                places = np.fromiter(map(self.place.__getitem__, part), np.int64, len(part))
                # Texts are followed by empty words, so that short ones fill a filter too.
                missing = max(0, min(BLOCK, max(1, len(words) - at)) + max(WIDTHS) - 1 - len(places))
                best = np.maximum(best, self.model.pooled(self.responses[np.r_[places, np.zeros(missing, np.int64)]])[0])
            out[i] = np.maximum(best + self.model.biases, 0) @ self.model.output[:-1] + self.model.output[-1]
        return out


def _untrained(random: np.random.Generator) -> ToxicityModel:
    """Embeddings start near zero, so that words not seen in training stay silent."""
    n_filters = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        random.normal(0, 0.02, (ROWS, SIZE)).astype(np.float32), random.normal(0, 0.3, (SIZE, _PLACES * FILTERS)).astype(np.float32),
        np.zeros(n_filters), np.r_[random.normal(0, 0.3, n_filters), 0.0],
    )
    model.embeddings[0] = 0
    model.squares = [np.full(x.shape, 0.1, np.float32) for x in model.weights()]
    return model


def train_network(
    texts: list[str], toxic: np.ndarray, steps: int = STEPS, rate: float = 0.05, model: ToxicityModel | None = None, share: float | None = None
) -> ToxicityModel:
    """Adaptive gradient steps on one text at a time; only the strongest windows learn.

    A given ``model`` learns on in place. ``share`` is that of toxic texts, by default among ``texts``.
    """
    random = np.random.default_rng(11)
    n_filters = len(WIDTHS) * FILTERS
    model = model or _untrained(random)
    place: dict[bytes, int] = {}
    listed = [np.array([place.setdefault(word, len(place) + 1) for word in words_of(text)] + [0, 0, 0], np.int64) for text in texts]
    parts = np.array([[0] * (len(BEGINNINGS) + 1), *map(embedding_rows, place)])
    # The widths' places in the filter matrix: filter f of width k reads k column blocks.
    blocks = [(i * FILTERS + f, place_, (sum(WIDTHS[:i]) + place_) * FILTERS + f) for i, width in enumerate(WIDTHS) for f in range(FILTERS) for place_ in range(width)]
    filter_, offset, column = (np.array(x) for x in zip(*blocks))
    seen = model.squares
    share = share if share is not None else toxic.mean() if len(toxic) else 0.5
    weight = np.where(toxic == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))

    def step(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        squares[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(squares[at])

    for _ in range(-(-steps // max(1, len(texts)))):
        for i in random.permutation(len(texts)):
            rows = parts[listed[i]]
            vectors = model.vectors(rows)
            best, where = model.pooled(vectors @ model.filters)
            active = np.maximum(best + model.biases, 0) * (random.random(n_filters) < 0.7) / 0.7
            logit = active @ model.output[:-1] + model.output[-1]
            error = weight[i] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[i])
            down = error * model.output[:-1] * (active > 0) / 0.7
            step(model.output, seen[3], error * np.r_[active, 1] + 1e-4 * model.output)
            words = where[filter_] + offset
            pull = down[filter_]
            moved = np.flatnonzero(pull)
            if not len(moved):
                continue
            step(model.biases, seen[2], down)
            to_filters = np.zeros_like(model.filters)
            to_filters[:, column] = (vectors[words] * pull[:, None]).T
            used = rows[words[moved]]
            own = (pull[moved, None] * model.filters[:, column[moved]].T) / np.maximum((used > 0).sum(axis=1, keepdims=True), 1)
            step(model.filters, seen[1], to_filters)
            window, part = np.nonzero(used)
            row = used[window, part]
            order = np.argsort(row, kind="stable")
            begins = np.flatnonzero(np.r_[True, np.diff(row[order]) > 0])
            if len(row):
                step(model.embeddings, seen[0], np.add.reduceat(own[window[order]], begins), row[order][begins])
    return model


def calibrate(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray, langs: list[str | None]) -> None:
    """Fit probabilities to unseen texts, each counting ``weight`` times, and a threshold for each language."""
    if not 0 < toxic.sum() < len(toxic):
        return
    # The logit that parts the labels best becomes the cutoff; the slope fits the rest.
    middle, truth = _best_threshold(logits, toxic, weight), toxic * 2 - 1
    slopes = np.geomspace(0.05, 5, 50)
    fixed = np.log(CUTOFF / (1 - CUTOFF))
    loss = [weight @ np.logaddexp(0, -truth * (slope * (logits - middle) + fixed)) for slope in slopes]
    model.slope = float(slopes[int(np.argmin(loss))])
    model.shift = float(fixed - model.slope * middle)
    scores = model.score(logits)
    model.thresholds = {None: CUTOFF}
    for lang in {lang for lang in langs if lang is not None}:
        own = np.array([other == lang for other in langs])
        if weight[own].sum() >= LEAST_FOR_THRESHOLD and 0 < toxic[own].sum() < own.sum():
            model.thresholds[lang] = _best_threshold(scores[own], toxic[own], weight[own])


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap between scores that gives the highest F1."""
    order = np.argsort(-scores)
    hits, flagged = np.cumsum((weight * toxic)[order]), np.cumsum(weight[order])
    quality = 2 * hits / (flagged + (weight * toxic).sum())
    at = int(quality.argmax())
    return float((scores[order[at]] + scores[order[min(at + 1, len(order) - 1)]]) / 2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs(doc_id, text, lang)`` as ``labels(doc_id, toxic)`` marks them.

    Rows with a null id, text or label are left out; all others count. To start with, about
    ``TEXTS_PER_LABEL`` texts and ``BYTES_PER_LABEL`` bytes of each label at most are drawn by
    a hash of the id. Without rows of both labels every text gets the same score.
    """
    small_batches(docs.sparkSession)
    docs = docs.where("text IS NOT NULL").select("doc_id", "text", "lang")
    # Ids of one type have the same hash.
    labels = labels.where("toxic IS NOT NULL").select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id"), "toxic")
    unseen = F.pmod(F.crc32("text"), F.lit(4)) == 0
    learned, held = docs.where(~unseen), docs.where(unseen)
    sized = learned.select("doc_id", F.octet_length("text").alias("size")).join(labels, "doc_id")
    sizes = sized.groupBy("toxic").agg(F.count("*").alias("n"), F.sum(F.col("size") + 1).alias("bytes"))
    share = F.least(F.lit(1.0), TEXTS_PER_LABEL / F.col("n"), BYTES_PER_LABEL / F.col("bytes")).alias("share")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # Only ids are shuffled; those drawn, a bounded number, then pick out the texts.
    drawn = sized.join(F.broadcast(sizes.select("toxic", share)), "toxic").where(chance < F.col("share")).select("doc_id", "toxic", "share")
    rows = learned.join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow().to_pylist()
    rows.sort(key=lambda row: (crc32(row["text"].encode()), row["text"], row["toxic"]))
    model = train_network([row["text"] for row in rows], np.array([row["toxic"] for row in rows], float))
    counts = {row["toxic"]: row["n"] for row in sizes.collect()}
    # Texts without a label stay where they are.
    labelled = likely_among(labels)
    if len(counts) > 1:
        # Dealt and sorted by id, texts train the same copies however they lie in files.
        rows = learned.where(labelled).join(labels.hint("merge"), "doc_id").select("text", "toxic")
        for _ in range(PASSES):
            model = _learn_from_all(model, rows, counts.get(1, 0) / sum(counts.values()))
    model = replace(model, squares=None)
    found = _logit_counts(model, held.where(labelled), labels)
    calibrate(model, *(found[name].to_numpy(float) for name in ("logit", "toxic", "n")), [lang or None for lang in found["lang"]])
    return model


def _learn_from_all(model: ToxicityModel, rows: DataFrame, share: float) -> ToxicityModel:
    """Each task trains a copy on its texts; weights are averaged by how much each copy learned about them."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def partial(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        start = shared.value
        own = replace(start, squares=[x.copy() for x in start.squares], **{name: getattr(start, name).copy() for name in ("embeddings", "filters", "biases", "output")})
        for batch in batches:
            train_network(batch["text"].tolist(), batch["toxic"].to_numpy(float), steps=len(batch), model=own, share=share)
        learned = _flat(own.squares) - _flat(start.squares)
        return np.concatenate([learned, learned * (_flat(own.weights()) - _flat(start.weights()))])

    size = sum(x.size for x in model.weights())
    n_parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    learned, moved = summed(rows, partial, 2 * size, n_parts).reshape(2, size)
    moved = np.divide(moved, learned, out=np.zeros(size), where=learned > 0)
    ends = np.cumsum([x.size for x in model.weights()])[:-1]
    weights = [(x + part.reshape(x.shape)).astype(x.dtype) for x, part in zip(model.weights(), np.split(moved, ends))]
    squares = [(x + part.reshape(x.shape)).astype(x.dtype) for x, part in zip(model.squares, np.split(learned, ends))]
    return ToxicityModel(*weights, squares=squares)


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in arrays]).astype(float)


def _logit_counts(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """``(lang, toxic, logit, n)``: how many of the labelled texts get each logit, in small steps."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            steps = np.round(scorer.logits(batch.column("text").to_pylist()) / LOGIT_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(steps)], ["doc_id", "lang", "step"])

    # Labels join what is left of the texts, so that these aren't shuffled.
    scored = docs.select("doc_id", "text", "lang").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, step long")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    steps = scored.join(labels, "doc_id").groupBy("lang", "toxic", "step").agg(F.count("*").alias("n"))
    return steps.select("lang", "toxic", (F.col("step") * LOGIT_STEP).alias("logit"), "n").orderBy("lang", "toxic", "step").toPandas()


def score_toxicity(docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF) -> DataFrame:
    """``(doc_id, score, predicted, flagged)`` for each row of ``docs(doc_id, text, lang)``.

    ``predicted`` is 1 from ``cutoff`` on. ``flagged`` applies the threshold of the text's
    language, or that of all languages if it has none of its own. Empty and null texts
    are scored as texts without words. Ids may be null or repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, limits = Scorer(shared.value), shared.value.thresholds
        for batch in batches:
            scores = shared.value.score(scorer.logits(batch.column("text").to_pylist()))
            least = np.array([limits.get(lang, limits[None]) for lang in batch.column("lang").to_pylist()])
            columns = [pa.array(scores), pa.array((scores >= cutoff).astype(np.int32)), pa.array(scores >= least)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "score", "predicted", "flagged"])

    return docs.select("doc_id", "text", "lang").mapInArrow(run, "doc_id long, score double, predicted int, flagged boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    small_batches(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(docs.where(~held_out), labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "flagged")
