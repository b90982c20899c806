"""Packing documents into training sequences by first-fit decreasing.

Documents are dealt at random into groups of bounded size that are packed on their
own. A document's full sequences are cut off first; what remains is placed, longest
first, into the first sequence with room for it, which a tournament tree over free
room finds in logarithmic time. Pieces of the sequences left emptiest then fill the
room of the others, and what is still over goes into sequences of power-of-two
lengths, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm.texts import load_documents, vocabulary_file

VOCABULARY = "word_bpe_49k.json"
LENGTH = 4096
END = 2
# Text bytes of a group; bounds the memory of a task.
GROUP_BYTES = 16 << 20
# Texts of these characters alone are split by SPLIT; others, and those that may hold
# special tokens, are left to the tokenizer library.
PLAIN = re.compile(r"[\t-\r -~¡-¬®-ÿ–—‘’“”…]*")
SPECIAL = "<|"
# Pieces that end a word without white space between them.
SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)|[0-9²³¹¼½¾]|[^\s0-9²³¹¼½¾a-zªµºß-öø-ÿ]+")
BREAKS = "\t\n\v\f\r"
WORD_END = "</w>"

Piece = tuple[int, int, int]  # document, first id, number of ids


class WordEncoder:
    """Ids of a lower-casing BPE vocabulary whose tokens mark where a word ends.

    The space after a word stands for its end mark. Merging it with the last byte first
    makes the vocabulary one of plain bytes, which is encoded a whole text at a time.
    """

    def __init__(self, tokenizer_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self.tokenizer = Tokenizer.from_str(tokenizer_file.decode())
        model = json.loads(tokenizer_file)["model"]
        if model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"the vocabulary does not mark word ends by {WORD_END}")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
        hidden = sorted(set(range(256)).difference(shown))
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

        def plain(token: str) -> bytes:
            return bytes(map(byte.__getitem__, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END)

        single = [bytes([b]) for b in range(256)]
        merged = (plain(a) + plain(b) for a, b in model["merges"])
        ranks = {token: i for i, token in enumerate(dict.fromkeys([*single, *(b + b" " for b in single), *merged]))}
        self.ids = np.zeros(len(ranks), "<u4")
        for token, number in model["vocab"].items():
            if not token.startswith(SPECIAL):
                self.ids[ranks[plain(token)]] = number
        self.words = tiktoken.Encoding("words", pat_str="[^ ]+ ?", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if SPECIAL in text or not PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        text = SPLIT.sub(r" \g<0> ", text.lower())
        for sign in BREAKS:
            text = text.replace(sign, " ")
        return self.ids[self.words.encode_to_numpy(text + " ", disallowed_special=())]


@lru_cache(2)
def word_encoder(tokenizer_file: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_file)


class FreeRoom:
    """Tournament tree: each node knows the most room of any sequence below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """The first sequence with room for ``size`` ids, which it then holds."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        at = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return at


def pack(sizes: list[int], length: int = LENGTH) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of documents of the given sizes once."""
    full, rest = [], []
    for doc, size in enumerate(sizes):
        whole = size - size % length
        full += [[(doc, start, length)] for start in range(0, whole, length)]
        if size > whole:
            rest.append((doc, whole, size - whole))
    rest.sort(key=lambda piece: -piece[2])
    tree, packed = FreeRoom(len(rest), length), []
    for piece in rest:
        at = tree.place(piece[2])
        if at == len(packed):
            packed.append([])
        packed[at].append(piece)
    return full + _fill(packed, length)


def _fill(packed: list[list[Piece]], length: int) -> list[list[Piece]]:
    """Move ids from the emptiest sequences into the room of the others."""
    used = lambda pieces: sum(n for _, _, n in pieces)
    packed = sorted(packed, key=used, reverse=True)
    out, over = [], []
    while packed:
        pieces = packed.pop(0) if not over or packed else []
        room = length - used(pieces)
        while room and (over or packed):
            if not over:
                over = packed.pop()
            doc, start, n = over.pop()
            taken = min(n, room)
            pieces.append((doc, start + n - taken, taken))
            room -= taken
            if n > taken:
                over.append((doc, start, n - taken))
        if room:
            over = pieces
            break
        out.append(pieces)
    return out + _by_powers(over)


def _by_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut what is left into sequences whose lengths are powers of two."""
    out, left = [], sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            doc, start, n = pieces.pop()
            taken = min(n, room)
            out[-1].append((doc, start, taken))
            room -= taken
            if n > taken:
                pieces.append((doc, start + taken, n - taken))
    return out


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def pack_documents(docs: DataFrame, tokenizer_file: bytes, length: int = LENGTH, end: int = END, keep_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: where it starts, its place in a sequence, its ids.

    Each text is followed by the id ``end``, so an empty or null text is that id
    alone. ``ids`` holds little-endian unsigned 32-bit integers (null without
    ``keep_ids``). Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_file)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    names = [field.split()[0] for field in PIECES.split(", ")]

    def run(group: pa.Table) -> pa.Table:
        encoder = word_encoder(shared.value)
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = group.column("doc_id").to_pylist()
        ids = [np.append(encoder.encode(text.as_py() or ""), np.uint32(end)) for text in group.column("text")]
        number = group.column("group")[0].as_py() << 32
        rows = []
        for i, pieces in enumerate(pack([len(x) for x in ids], length)):
            offset = 0
            for doc, start, n in pieces:
                own = ids[doc][start : start + n].tobytes()
                rows.append((doc_ids[doc], start, n, zlib.crc32(own), len(ids[doc]), number + i, offset, own if keep_ids else None))
                offset += n
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    # The partition's number spreads rows that repeat very often.
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(groups)).alias("group"), "doc_id", "text")
    return dealt.groupBy("group").applyInArrow(run, PIECES)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_documents(load_documents(spark, data_dir), vocabulary_file(VOCABULARY), keep_ids=False).drop("ids")
