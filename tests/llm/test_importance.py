"""Importance resampling against a plain restatement of its formulas."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from casebook.llm import crc, importance
from casebook.llm.importance import Features


def test_checksums_are_those_of_zlib():
    rng = random.Random(1)
    strings = {rng.randbytes(n) for n in [0, 1, 2, 3, 5, 5, 5, 255, 256, 257, 512, 513, 5000] for _ in range(3)}
    assert crc.crc32_of(strings) == {s: zlib.crc32(s) for s in strings}


def buckets(text: str | None, features: Features) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    sizes = range(features.shortest, features.longest + 1)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % features.buckets for n in sizes for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("features", [Features(), Features(1, 2, 50), Features(2, 3, 500)])
def test_draws_match_the_formulas(spark, features):
    rng = random.Random(3)
    vocabulary = ["the", "The", "É", "é", "中文", "a1", "x-y", "😀", "\x00", "no", "tail"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "long word " * 5000, "z" * 20_000]
    target = ["the tail no", "É tail", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc_id: tuple(r)[1:] for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), features=features).collect()}

    corpus, wanted = (Counter(b for t in x for b in buckets(t, features)) for x in (texts, target))
    size = features.buckets
    total, wanted_total = corpus.total() + size, wanted.total() + size
    want = {}
    for i, text in enumerate(texts):
        own = buckets(text, features)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * wanted_total))) for b in own)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((-want[i][2], i) for i, t in enumerate(texts) if len(buckets(t, Features())) >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(able[: 10 * len(able) // 100])}
    assert found == {i: (*row, ranks.get(i)) for i, row in want.items()}


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([(None, "w " * 30), (None, None)], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    assert sorted((r.n_features, r.rank) for r in importance.resample(rows, none).collect()) == [(0, None), (30, None)]
