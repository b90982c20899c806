"""Token counts at every prefix of a text, for truncation and budgets.

Within a stretch that tokens cannot cross, the last token of each prefix is the one
that may follow the last token of what is left before it. Going through the prefixes
in order thus gives each one's exact count from an earlier one. Counts of stretches
add up, so a text cut anywhere needs no encoding again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.merges import Merges
from casebook.llm.texts import load_documents, vocabulary_file

VOCABULARY = "piece_bpe_32k.model"
LIMIT = 4096
MARK = "▁"  # stands for a space inside tokens
MAX_KEPT = 500_000
MAX_KEPT_LENGTH = 100


def _keep(known: dict, text: str, counts: array) -> array:
    if len(text) < MAX_KEPT_LENGTH:
        if len(known) >= MAX_KEPT:
            known.clear()
        known[text] = counts
    return counts


class PrefixCounts(dict):
    """Counts for a BPE vocabulary with byte fallback; keeps those of stretches it has met."""

    def __init__(self, model_file: bytes):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in usual}
        self.begun = {piece[:i] for piece in self.ranks for i in range(1, len(piece) + 1)}
        self.merges = Merges(self.ranks.get)
        self.apart: dict[tuple[str, str], bool] = {}
        # A run of letters or of anything else, after any spaces.
        self.stretches = regex.compile(rf"{MARK}*[\p{{L}}\p{{M}}]+|{MARK}*[^\p{{L}}\p{{M}}{MARK}\n]+|{MARK}+|\n")
        if not all(map(self.stretches.fullmatch, self.ranks)):
            raise ValueError("tokens of this vocabulary join letters to other characters")

    def __missing__(self, stretch: str) -> array:
        ranks, begun, apart = self.ranks, self.begun, self.apart
        last, counts, open_at = [""], array("I", [0]), []
        for end, sign in enumerate(stretch, 1):
            open_at = [(begin, part) for begin, old in open_at if (part := old + sign) in begun]
            open_at.append((end - 1, sign))
            for begin, token in open_at:
                known = token in ranks
                if known or begin == end - 1:
                    pair = last[begin], token
                    if apart[pair] if pair in apart else self._apart(pair):
                        last.append(token)
                        counts.append(counts[begin] + (1 if known else len(token.encode())))
                        break
        return _keep(self, stretch, counts)

    def _apart(self, pair: tuple[str, str]) -> bool:
        if len(self.apart) >= MAX_KEPT:
            self.apart.clear()
        apart = self.apart[pair] = self.merges.adjoin(*pair)
        return apart

    def _parts(self, text: str) -> list[array]:
        """Counts of each stretch; the vocabulary puts a space before every text."""
        return list(map(self.__getitem__, self.stretches.findall(MARK + text.replace(" ", MARK)))) if text else []

    def total(self, text: str) -> int:
        return sum([counts[-1] for counts in self._parts(text)])

    def at_each(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every ``i`` from 0 to its length."""
        out, total = [np.zeros(1, np.int64)], 0
        for counts in self._parts(text):
            out.append(np.frombuffer(counts, np.uint32)[1:] + np.int64(total))
            total += counts[-1]
        whole = np.concatenate(out)
        return np.r_[0, whole[2:]] if text else whole

    def fitting(self, text: str, budget: int) -> int:
        """Characters in the longest prefix of at most ``budget`` tokens."""
        length = total = 0
        for counts in self._parts(text):
            if total + counts[-1] > budget:
                fits = [i for i, n in enumerate(counts) if total + n <= budget]
                length += fits[-1]
                break
            length, total = length + len(counts) - 1, total + counts[-1]
        return max(0, length - 1)


@lru_cache(2)
def prefix_counts(model_file: bytes) -> PrefixCounts:
    return PrefixCounts(model_file)


def count_tokens(docs: DataFrame, model_file: bytes, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, n_chars_fitting)`` of each text.

    ``n_chars_fitting`` is the length of the longest prefix within ``limit``
    tokens. A null text counts as empty and has no tokens; ids may be null or repeat.
    """

    def measure(counter: PrefixCounts, text: str) -> tuple[int, int]:
        n = counter.total(text)
        return n, counter.fitting(text, limit) if n > limit else len(text)

    counted = _over_texts(docs, model_file, {"n_tokens": "long", "n_chars_fitting": "long"}, measure, n_bytes=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_chars_fitting")


def tokens_at_each_prefix(docs: DataFrame, model_file: bytes) -> DataFrame:
    """``(doc_id, prefix_tokens)``: element ``i`` counts the tokens of the first ``i`` characters."""
    return _over_texts(docs, model_file, {"prefix_tokens": "array<long>"}, lambda counter, text: (counter.at_each(text),))


def _over_texts(docs: DataFrame, model_file: bytes, columns: dict[str, str], measure, n_bytes: bool = False) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model_file)
    size = {"n_bytes": "long"} if n_bytes else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counts(shared.value)
        for batch in batches:
            rows = [measure(counter, text.as_py() or "") for text in batch.column("text")]
            found = zip(*rows, strict=True) if rows else [[]] * len(columns)
            kept = [batch.column(name) for name in ("doc_id", *size)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], ["doc_id", *size, *columns])

    schema = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": "long", **size, **columns}.items())
    texts = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return texts.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document and how much of it fits the limit."""
    return count_tokens(load_documents(spark, data_dir), vocabulary_file(VOCABULARY))
