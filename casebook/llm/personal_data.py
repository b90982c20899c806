"""Personal data: patterns, and a skip-chain conditional random field that completes them.

Patterns find e-mail and IP addresses, payment cards and phone numbers. People write
the same number or name again in forms that no pattern accepts, or only in such a
form. The random field labels all tokens that could be personal data: numbers as long
as a phone number, tokens with an at sign, and whatever repeats a match. Their form and
the words around them have a potential, neighbours in the text share one, and so do
tokens that repeat each other at any distance. Loopy message passing then spreads what
the patterns are sure of over the whole document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.spans import Span, describe_spans
from casebook.llm.texts import load_documents

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["other", *KINDS]
# Potentials are estimated on about this many texts.
SAMPLE = 20_000
ROUNDS = 8
# Most that form and words together say for or against a label; less than a repetition says.
EVIDENCE = 2.0
# Words that stand beside fewer tokens of the sample say nothing.
LEAST_SEEN = 5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts keeps long runs linear and changes no match.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[+(]?[A-Za-z0-9](?:[A-Za-z0-9@._%+/()-]*[A-Za-z0-9])?")
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])+")
_BEFORE = re.compile(r"([^\W\d_]+)[\W_]*$")
_AFTER = re.compile(r"[\W_]*([^\W\d_]+)")


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches of each kind that pass its test."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        if at >= end and (domain := _DOMAIN.match(text, at + 1)):
            start = at
            while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                end = domain.end()
                found.append(("email", start, end))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                found.append(("phone", *m.span()))
    return found


@dataclass
class Field:
    """Potentials by a token's form and the words around it, between neighbours, and between repeated tokens."""

    signs: dict[str, np.ndarray] = field(default_factory=dict)
    near: np.ndarray = field(default_factory=lambda: np.zeros((5, 5)))
    same: float = 4.0


def _signs(text: str, start: int, end: int) -> list[str]:
    """What a token's form and the words around it are; a leading plus is left out, as other spellings lack it."""
    token = text[start:end]
    digits = sum(map(str.isdigit, token))
    found = [f"form:{min(digits, 20) // 3}{'@' in token}{token.count('.') == 3}"]
    for side, word in (("before", _BEFORE.search(text[max(start - 30, 0) : start])), ("after", _AFTER.match(text[end : end + 30]))):
        if word:
            found.append(f"{side}:{word[1].lower()}")
    return found


def _could_be(token: str) -> list[int]:
    """Labels that a token may have without repeating a match; cards and IP addresses all match their pattern."""
    if "@" in token[1:-1]:
        return [LABELS.index("email")]
    number = len(token) >= 9 and 9 <= sum(map(str.isdigit, token)) <= 15 and not any(map(str.isalpha, token))
    return [LABELS.index("phone")] if number else []


def _repeats(token: str) -> str:
    """What two spellings of one number or name have in common."""
    digits = "".join(filter(str.isdigit, token))
    return digits[-8:] if len(digits) >= 8 else token.partition("@")[0].lower()


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a token is no part of a longer word, such as the digits in a hexadecimal string."""
    return not any(map(str.isalnum, text[max(start - 1, 0) : start] + text[end : end + 1]))


def candidates(text: str, base: list[Span]) -> list[tuple[int, int, int]]:
    """``(start, end, label)`` of all tokens that could be personal data or repeat a base span, and of these spans."""
    keys = {_repeats(text[a:b]) for _, a, b in base}
    keys = {key for key in keys if len(key) >= 5}
    spans = sorted((a, b, LABELS.index(kind)) for kind, a, b in base)
    starts = [a for a, _, _ in spans]
    ends = list(accumulate((b for _, b, _ in spans), max))
    found = []
    for pattern in (_NUMBER, _TOKEN):
        for m in pattern.finditer(text):
            if _could_be(m[0]) and _stands_alone(text, *m.span()) or keys and _repeats(m[0]) in keys:
                before = bisect_left(starts, m.end())
                if not before or ends[before - 1] <= m.start():
                    found.append(m.span())
    chosen: list[tuple[int, int, int]] = []
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if not chosen or start >= chosen[-1][1]:
            chosen.append((start, end, 0))
    return sorted(spans + chosen)


def label_tokens(text: str, tokens: list[tuple[int, int, int]], model: Field) -> np.ndarray:
    """Probability of each label for each token, by loopy message passing."""
    own = np.zeros((len(tokens), len(LABELS)))
    last: dict[str, int] = {}
    vouched = {_repeats(text[a:b]) for a, b, label in tokens if label}
    edges = [(i, i + 1, False) for i in range(len(tokens) - 1)]
    for i, (start, end, label) in enumerate(tokens):
        word = text[start:end]
        key = _repeats(word)
        said = sum((model.signs[sign] for sign in _signs(text, start, end) if sign in model.signs), model.signs.get("all", np.zeros(len(LABELS))))
        own[i] = np.clip(said - said[0], -EVIDENCE, EVIDENCE)
        if label:
            own[i, label] += 12  # a pattern vouches for it
        elif key not in vouched:
            own[i, [k for k in range(1, len(LABELS)) if k not in _could_be(word)]] = -12
        if key in last:
            edges.append((last[key], i, True))
        last[key] = i
    if not edges:
        return _normal(own)
    a, b, far = (np.array(x) for x in zip(*edges, strict=True))
    source, target = np.r_[a, b], np.r_[b, a]
    alike = model.same * np.eye(len(LABELS))
    pair = np.where(far[:, None, None], alike, model.near)
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
    sent = np.zeros((len(source), len(LABELS)))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        sent = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        sent -= sent.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, sent)
    return _normal(belief)


def _normal(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def find_personal_data(text: str, model: Field) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the random field adds."""
    base = pattern_spans(text)
    tokens = candidates(text, base)
    if len(tokens) == len(base):
        return base, []
    p = label_tokens(text, tokens, model)
    best = p.argmax(axis=1)
    return base, [(LABELS[k], a, b) for (a, b, label), k, q in zip(tokens, best, p.max(axis=1), strict=True) if not label and k and q > 0.5]


def train_field(docs: DataFrame) -> Field:
    """Estimate the potentials from a sample of the texts.

    A token has the label of the match that it is or repeats, and else counts as other.
    """
    n = docs.count()
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                tokens = candidates(text, pattern_spans(text))
                known = {_repeats(text[a:b]): label for a, b, label in tokens if label}
                labels = [label or known.get(_repeats(text[a:b]), 0) for a, b, label in tokens]
                for (a, b, _), label in zip(tokens, labels, strict=True):
                    seen.update(f"{sign} {label}" for sign in ["all", *_signs(text, a, b)])
                seen.update(f"near {x} {y}" for x, y in zip(labels, labels[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["what", "n"])

    sample = docs.select("text").where(chance < SAMPLE / max(n, 1))
    rows = sample.mapInArrow(count, "what string, n long").groupBy("what").agg(F.sum("n").alias("n")).collect()
    model, near = Field(), np.ones((len(LABELS), len(LABELS)))
    counts: dict[str, np.ndarray] = {"all": np.zeros(len(LABELS))}
    for what, n in rows:
        sign, *labels = what.split(" ")
        if sign == "near":
            near[int(labels[0]), int(labels[1])] += n
        else:
            counts.setdefault(sign, np.zeros(len(LABELS)))[int(labels[0])] += n
    share = (counts["all"] + 1) / (counts["all"] + 1).sum()
    # Each sign says how much likelier it makes a label than that label is among all tokens.
    model.signs = {sign: np.log((n + share) / (n.sum() + 1) / share) for sign, n in counts.items() if n.sum() >= LEAST_SEEN}
    model.signs["all"] = np.log(share)
    model.near = 0.1 * np.log(near / near.mean())
    return model


def personal_data(docs: DataFrame, model: Field | None = None) -> DataFrame:
    """Personal data of each text: ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.

    Counts and digest cover what the patterns find; ``spans`` also has what the
    random field adds. Null counts as empty. Ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train_field(docs))
    return describe_spans(
        docs, KINDS, lambda: lambda text: find_personal_data(text, shared.value), lambda span: (KINDS.index(span[0]), span[1])
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(train_field(docs))

    def mask(text: str | None) -> str | None:
        spans = [span for found in find_personal_data(text or "", shared.value) for span in found]
        out, end = [], 0
        for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= end:
                out += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join([*out, text[end:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask(text.as_py()) for text in batch.column("text")], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(load_documents(spark, data_dir))
