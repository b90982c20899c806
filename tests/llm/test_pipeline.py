"""The corpus pipeline and its stages on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from casebook.llm import exact_dedup, language_id, personal_data
from casebook.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, lang_pred string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    english = ["the cat and the dog went with them to this house", "there is nothing that they have not thought of", "when the weather is good we go with the others"]
    german = ["der hund und die katze gehen nicht in das haus", "wir haben schon lange nichts von euch gehört", "wenn das wetter schön ist gehen wir in den wald"]
    rows = [(i, f"{text} {i % 7} {text}", lang, "s", 1, 7.0, "mine", "x") for i, (text, lang) in enumerate([(t, "en") for t in english] * 10 + [(t, "de") for t in german] * 10)]
    # Made-up address and number.
    rows += [(100, "Write to jane.roe@mail.example or call +49 170 5550123 when the weather is good.", "en", "s", 1, 7.0, "mine", "x")]
    rows += [(101, None, None, "s", 1, 7.0, None, None), (102, "", "en", "s", 1, None, None, None), (103, "12 34 !", "en", "s", 1, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_texts_without_a_language_go(docs):
    kept = {r.doc_id for r in language_id.drop_unidentified(docs).collect()}
    assert 100 in kept and not kept & {101, 102, 103}


def test_missing_language_labels_are_reported(docs):
    with pytest.raises(ValueError, match="lang"):
        language_id.drop_unidentified(docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang"))


def test_one_copy_of_each_text_stays(docs):
    kept = [r.text for r in exact_dedup.drop_exact_duplicates(docs.unionByName(docs)).collect()]
    assert sorted(t or "" for t in kept) == sorted({r.text or "" for r in docs.collect()})


def test_personal_data_is_masked(docs):
    text = personal_data.mask_personal_data(docs.where("doc_id = 100")).first().text
    assert "jane.roe" not in text and "5550123" not in text and text.endswith("when the weather is good.")


def test_pipeline_packs_what_its_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    steps = f"{shared_dir(spark)}/steps"
    before = set(os.listdir(steps)) if os.path.isdir(steps) else set()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 100 in ids and not ids & {101, 102, 103}
    assert len({texts[i] for i in ids}) == len(ids)
    left = {name for name in set(os.listdir(steps)) - before if "text" in spark.read.parquet(f"{steps}/{name}").columns}
    assert len(left) == 1  # only the last stage's input is still there
