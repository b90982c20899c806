"""Secrets: patterns, and character models that tell random strings from names.

Two Markov chains over characters are trained on strings of the corpus: one on the
secrets that patterns find, one on ordinary long words and identifiers. A long string
is a secret if the first chain explains it better than the second by a clear margin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.spans import Span, describe_spans, free_of
from casebook.llm.texts import load_documents

KINDS = ["assign", "access", "hex"]
ADDED = "random"
ORDER = [*KINDS, ADDED]
# Ordinary words are taken from about this many texts, secrets from all.
SAMPLE = 20_000
# Least length of a string, and least mean gain a character in favour of randomness.
LENGTH, MARGIN = 20, 0.5

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Starting only where a run starts keeps long runs linear and changes no match.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[A-Za-z_-]{6,}")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches of each kind that are long enough."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("ascii", "replace"), np.uint8) & 127


def gain(word: str, ratio: np.ndarray) -> float:
    """Mean log-likelihood ratio of a character, random against ordinary."""
    codes = _codes(word)
    return float(ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def find_secrets(text: str, ratio: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and random strings that these miss."""
    base = pattern_spans(text)
    long = [(ADDED, *m.span()) for m in _LONG.finditer(text) if gain(m[0], ratio) > MARGIN]
    return base, free_of(long, base)


def train_chains(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character after another."""
    n = docs.count()
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for text, sampled in zip(batch.column("text"), batch.column("sampled").to_pylist(), strict=True):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                secret = [re.split(r"[:=]\s*[\"']?", text[a:b], maxsplit=1)[-1] for _, a, b in spans]
                for kind, words in enumerate((_WORD.findall(text) if sampled else [], secret)):
                    if words:
                        codes = _codes(" ".join(words)).astype(np.int64)
                        pairs[kind] += np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)
        kind, pair = np.nonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(pairs[kind, pair])], ["kind", "pair", "n"])

    texts = docs.select("text", (chance < SAMPLE / max(n, 1)).alias("sampled"))
    rows = texts.mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.full((2, 128, 128), 0.5)
    for kind, pair, count_ in rows:
        pairs[kind, pair // 128, pair % 128] += count_
    chains = np.log(pairs / pairs.sum(axis=2, keepdims=True))
    return chains[1] - chains[0] if any(row[0] for row in rows) else np.zeros((128, 128))


def secrets(docs: DataFrame, ratio: np.ndarray | None = None) -> DataFrame:
    """Secrets of each text: ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``.

    Counts and digest cover what the patterns find; ``spans`` also has strings
    that look random. Null counts as empty. Ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_chains(docs) if ratio is None else ratio)
    return describe_spans(
        docs, KINDS, lambda: lambda text: find_secrets(text, shared.value), lambda span: (span[1], ORDER.index(span[0]))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets(load_documents(spark, data_dir))
