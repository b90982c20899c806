"""Shared handling of spans found in texts: ``(kind, start, end)`` in code points, end exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def free_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken, key=lambda t: t[1])
    starts, reach = [t[1] for t in taken], [0, *accumulate((t[2] for t in taken), max)]
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[1]]


def describe_spans(docs: DataFrame, kinds: list[str], load: Callable, order: Callable[[Span], tuple]) -> DataFrame:
    """``(doc_id, n_<kind>..., base_sha256, spans)`` for each row of ``docs(doc_id, text)``.

    ``load()`` runs once per task and returns a function of a text that gives its
    base spans and the added ones. Counts and the digest cover the base spans.
    """
    counts = [f"n_{kind}" for kind in kinds]
    schema = f"doc_id long, {', '.join(f'{name} long' for name in counts)}, base_sha256 string, spans string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = load()
        for batch in batches:
            numbers, digests, lists = [[] for _ in kinds], [], []
            for text in batch.column("text"):
                base, added = find(text.as_py() or "")
                base.sort(key=order)
                for kind, column in zip(kinds, numbers, strict=True):
                    column.append(sum(span[0] == kind for span in base))
                digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
                lists.append(joined(sorted(base + added, key=order)))
            columns = [pa.array(x, pa.int64()) for x in numbers] + [pa.array(x, pa.string()) for x in (digests, lists)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *counts, "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
