"""Toxicity: made-up texts whose label hangs on a few words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from casebook.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, toxic int, score string"


def made_up(n: int, seed: int) -> list[tuple]:
    """Texts of invented words; those with a word that begins with ``grumbl`` are labelled."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = "grumbl" + "".join(rng.choices("abcdeiou", k=3))
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), int(toxic), "extra"))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_up(600, 1)
    network = toxicity.train_network([r[1] for r in rows[:450]], np.array([r[3] for r in rows[:450]], float), steps=4000)
    unseen = rows[450:]
    toxicity.calibrate(network, toxicity.Scorer(network).logits([r[1] for r in unseen]), np.array([r[3] for r in unseen], float), np.ones(150), [r[2] for r in unseen])
    return network


def test_unseen_texts_are_told_apart(spark, model):
    rows = made_up(300, 2)
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert np.mean([found[r[0]].predicted == r[3] for r in rows]) > 0.95
    assert np.mean([found[r[0]].flagged == bool(r[3]) for r in rows]) > 0.95


def test_a_word_counts_wherever_it_stands_in_a_long_text(model, monkeypatch):
    scorer = toxicity.Scorer(model)
    for at in (0, 99, 100, 101, 4999):
        words = ["abba"] * 5000
        words[at] = "grumblade"
        monkeypatch.setattr(toxicity, "BLOCK", 100)
        cut = scorer.logits([" ".join(words)])
        monkeypatch.setattr(toxicity, "BLOCK", 1 << 15)
        assert cut == pytest.approx(scorer.logits([" ".join(words)]))
        assert model.score(cut[0]) > 0.7


def test_odd_rows_and_missing_labels(spark, model):
    rows = [(1, None, None, None, ""), (None, "", "en", 1, ""), (3, "1 2", "xx", 0, ""), (3, "1 2", "xx", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    unlabelled = toxicity.train_toxicity_model(docs, docs.where("toxic IS NULL"))
    assert toxicity.score_toxicity(docs, unlabelled).select("score").distinct().count() <= 2


def test_all_labelled_texts_are_learned_from(spark, monkeypatch):
    # Hardly any texts to start with: what tells the labels apart stands in the others.
    monkeypatch.setattr(toxicity, "TEXTS_PER_LABEL", 3)
    monkeypatch.setattr(toxicity, "STEPS", 100)
    docs = spark.createDataFrame(made_up(6000, 3), SCHEMA)
    model = toxicity.train_toxicity_model(docs, docs)
    rows = made_up(300, 4)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert np.mean([found[r[0]] == r[3] for r in rows]) > 0.95


def test_training_does_not_depend_on_how_texts_lie_in_files(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_LABEL", 30)
    monkeypatch.setattr(toxicity, "STEPS", 100)
    docs = spark.createDataFrame(made_up(1200, 5), SCHEMA)
    texts = [r[1] for r in made_up(50, 6)]
    models = [toxicity.train_toxicity_model(dealt, docs.where("doc_id % 2 = 0")) for dealt in (docs.repartition(2, "text"), docs.repartition(5, "lang"))]
    one, other = (model.score(toxicity.Scorer(model).logits(texts)) for model in models)
    assert one == pytest.approx(other, abs=1e-4)
