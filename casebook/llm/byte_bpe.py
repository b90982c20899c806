"""Byte-level BPE: encoding by a finite-state transducer, decoding by a UTF-8 machine.

The transducer reads a text piece byte by byte. A state holds the ways in which the
bytes read so far can end in an unfinished token, each with the tokens that precede
it; what all ways agree on has been emitted. Neighbouring tokens must be the encoding
of their own text, which leaves one way at every border, so tokens come out after a
bounded lookahead. States and steps are worked out when first met and kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from casebook.llm.merges import Merges
from casebook.llm.texts import load_documents, vocabulary_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# White space as vocabularies of this kind define it, without the ASCII separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Splits a text into pieces that are encoded on their own.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
MAX_STATES = 400_000
MAX_PIECES = 300_000
MAX_KEPT_LENGTH = 100


class Transducer:
    """Encodes single pieces; ids come out as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = Merges(ranks.get)
        # A tree of all tokens: the node after a node and a byte, and the token that a node completes.
        self.after: dict[int, int] = {}
        self.complete: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.after.setdefault(node << 8 | byte, len(self.after) + 1)
            self.complete[node] = rank
        self._forget()

    def _forget(self) -> None:
        self.apart: dict[tuple[int, int], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[int, tuple[int, bytes]]] = []
        self.ends: dict[int, bytes] = {}
        self._number((-1, (((), 0),)))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.steps.append({})
        return number

    def encode(self, piece: bytes) -> bytes:
        if piece in self.ids:
            return self.ids[piece]
        if len(self.states) > MAX_STATES:
            self._forget()
        steps, state, out = self.steps, 0, b""
        for byte in piece:
            state, ids = steps[state].get(byte) or self._step(state, byte)
            if ids:
                out += ids
        return out + (self.ends.get(state) or self._end(state))

    def _step(self, number: int, byte: int) -> tuple[int, bytes]:
        before, ways = self.states[number]
        reached = [(tokens, node) for tokens, at in ways if (node := self.after.get(at << 8 | byte))]
        if number:
            reached.append((self._closed(before, ways), self.after[byte]))
        ids = b""
        while (first := reached[0][0][:1]) and all(tokens[:1] == first for tokens, _ in reached):
            before = first[0]
            ids += self.ids[self.tokens[before]]
            reached = [(tokens[1:], node) for tokens, node in reached]
        if reached[0][0]:  # the longest unfinished token comes first; no way borders on what was emitted
            before = -1
        step = self.steps[number][byte] = self._number((before, tuple(reached))), ids
        return step

    def _closed(self, before: int, ways: tuple) -> tuple[int, ...]:
        """The one way to end a token here."""
        for tokens, node in ways:
            token = self.complete.get(node)
            if token is not None:
                pair = tokens[-1] if tokens else before, token
                apart = self.apart.get(pair)
                if apart is None:
                    left = self.tokens[pair[0]] if pair[0] >= 0 else b""
                    apart = self.apart[pair] = self.merges.adjoin(left, self.tokens[token])
                if apart:
                    return (*tokens, token)
        raise ValueError("the vocabulary lacks single bytes")

    def _end(self, number: int) -> bytes:
        self.ends[number] = b"".join(self.ids[self.tokens[t]] for t in self._closed(*self.states[number]))
        return self.ends[number]


class Pieces(dict):
    """Ids of the pieces met so far, each worked out once."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        if len(piece) < MAX_KEPT_LENGTH:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for a rank file: a base64 token and its rank on each line."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces = Pieces(Transducer(ranks))
        self.split = regex.compile(PIECES)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split.findall(text))), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        stream = Utf8Stream()
        return stream.feed(b"".join(map(self.tokens.__getitem__, ids))) + stream.finish()

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text as it becomes known; characters cut by a chunk's end wait for the next."""
        stream = Utf8Stream()
        for ids in chunks:
            yield stream.feed(b"".join(map(self.tokens.__getitem__, ids)))
        yield stream.finish()


class Utf8Stream:
    """Decodes bytes that arrive in any cut; invalid ones become U+FFFD."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        whole = len(data) - self._unfinished(data)
        self.held = data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def finish(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")

    @staticmethod
    def _unfinished(data: bytes) -> int:
        """Bytes at the end that begin a character without completing it."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needed = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                return back if back < needed else 0
            if byte < 0x80:
                return 0
        return 0


@lru_cache(2)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``(doc_id, ids array<int>, decoded string)``: each text's tokens and the text they decode to.

    A null text counts as empty. Rows keep their ids as they are, null or repeated.
    """
    return _over_texts(docs, rank_file, "doc_id long, ids array<int>, decoded string", lambda ids, text: (ids, text))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of each text, as ``encode_texts`` gives them."""

    def digest(ids: np.ndarray, text: str) -> tuple:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _over_texts(docs, rank_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _over_texts(docs: DataFrame, rank_file: bytes, schema: str, result) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                rows.append(result(ids, bpe.decode(ids.tolist())))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and the proof that they decode to its text."""
    return token_digests(load_documents(spark, data_dir), vocabulary_file(VOCABULARY))
