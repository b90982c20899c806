"""Spelling variants against every pair of words compared."""

from __future__ import annotations

import random

import pytest

from casebook.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(found, key=lambda b: (-words[b], b), default=None) for a, found in near.items()}
    form = {a: b if b and words[b] >= 2 * words[a] else None for a, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {a: (form[a], root(a), words[a], len(near[a]), words.get(form[a])) for a in words}


@pytest.mark.parametrize("part_words", [20_000, 7])
def test_variants_match_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(8)
    words = {"".join(rng.choices("abé中😀", weights=[6, 5, 2, 1, 1], k=rng.randint(1, 7))): rng.randint(1, 40) for _ in range(500)}
    words |= {"a" * n: n for n in range(1, 30)} | {"x" * 3000: 5, "x" * 3001: 10}
    table = spark.createDataFrame([(w, n, "extra") for w, n in words.items()], "word string, n long, rest string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert found == variants(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE, straße", None, "", "naïve-naïve 中naïve", "x" * 100_000]
    counted = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: r.n for r in counted.collect()} == {"straße": 2, "strasse": 1, "naïve": 3, "x" * 100_000: 1}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    odd = spark.createDataFrame([(None, 1), ("", 2), ("alone", None)], "word string, n long")
    assert spelling.spelling_variants(none).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(odd).collect()] == [("alone", None, "alone", 0, 0, None)]
