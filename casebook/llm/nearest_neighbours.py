"""Nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes: principal directions, turned so that their signs lose as
little as possible. A code is cut into substrings that are each indexed. Two codes
within a Hamming radius agree, up to the radius divided by the number of substrings,
in at least one of them, so probing every substring finds all codes in the radius.
These are then ranked by their exact inner product. The radius is the smallest that
finds enough true neighbours on a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources import load_table

NEIGHBOURS = 20
# Codes are learned on about this many vectors; every vector is indexed.
SAMPLE = 8000
RECALL = 0.98
# Vectors searched together by one task.
BLOCK = 8192
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Turned principal directions, and the radius within which neighbours lie."""

    centre: np.ndarray
    turned: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One byte for each substring of eight bits."""
        return np.packbits((vectors - self.centre) @ self.turned > 0, axis=1)


def learn_codes(sample: np.ndarray, neighbours: int = NEIGHBOURS, recall: float = RECALL, turns: int = 30) -> Codes:
    """Fit directions, rotation and radius on a sample of unit or other vectors."""
    centre = sample.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((sample - centre).T) + 1e-9 * np.eye(sample.shape[1]))
    flat = (sample - centre) @ directions
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    codes = Codes(centre, directions @ turn)
    own = codes.of(sample)
    asked = slice(0, None, max(1, len(sample) // 400))
    products = sample[asked] @ sample.T
    products[np.arange(len(products)), np.arange(len(sample))[asked]] = -np.inf
    near = np.argsort(-products, axis=1)[:, :neighbours]
    distance = np.bitwise_count(own[asked][:, None] ^ own[near]).sum(axis=2)
    codes.radius = int(np.quantile(distance, recall, method="higher"))
    return codes


class SubstringIndex:
    """Bitmaps of a block's codes: for a substring and a value, the rows close enough to it.

    A bitmap is made when a query first probes it, and serves all later ones.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.bitmaps: dict[tuple[int, int], np.ndarray] = {}
        # With a radius of ``least`` bits a substring and ``spare`` more, a code in it differs by at
        # most ``least`` bits in one of the first ``spare + 1`` substrings, or by fewer in another.
        least, spare = divmod(radius, codes.shape[1])
        self.allowed = [least if i <= spare else least - 1 for i in range(codes.shape[1])]

    def probe(self, i: int, value: int) -> np.ndarray:
        if (i, value) not in self.bitmaps:
            self.bitmaps[i, value] = (BYTE_DISTANCE[value].astype(int) <= self.allowed[i])[self.codes[:, i]]
        return self.bitmaps[i, value]

    def near(self, query: np.ndarray) -> np.ndarray:
        """All rows whose code lies within the radius of ``query``."""
        rows = np.flatnonzero(np.logical_or.reduce([self.probe(i, value) for i, value in enumerate(query.tolist())]))
        return rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= self.radius]


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has only finite components, not all zero."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return vectors.where(f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)").select("vec_id", "embedding")


def nearest_neighbours(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for each query.

    Both inputs hold ``(vec_id, embedding)`` of one length. A vector is no neighbour
    of its own id. Ties go to the smaller id. Null, zero and non-finite vectors take
    no part. A query that finds too few codes in the radius is compared with all.
    """
    index, queries = valid_vectors(index), valid_vectors(queries)
    n, asked = index.count(), queries.count()
    schema = "query_id long, vec_id long, score double"
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = index.where(chance < SAMPLE / max(n, 1)).select("embedding").toPandas()["embedding"]
    if len(sample) < 2:
        sample = index.limit(2).select("embedding").toPandas()["embedding"]
    codes = learn_codes(np.stack(sample).astype(float), neighbours) if len(sample) > 1 else None
    shared = index.sparkSession.sparkContext.broadcast(codes)

    def search(query: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(query) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id")
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(float)
        own = np.stack(query["embedding"]).astype(float)
        known = shared.value
        coded, parts = (known.of(own), SubstringIndex(known.of(vectors), known.radius)) if known else (None, None)
        out = []
        for i, query_id in enumerate(query["vec_id"]):
            rows = parts.near(coded[i]) if known else np.arange(len(ids))
            rows = rows[ids[rows] != query_id]
            if len(rows) < neighbours:
                rows = np.flatnonzero(ids != query_id)
            scores = vectors[rows] @ own[i]
            if len(rows) > neighbours:  # everything as near as the last one, so that ties are settled by id
                kept = scores >= np.partition(scores, -neighbours)[-neighbours]
                rows, scores = rows[kept], scores[kept]
            best = np.argsort(-scores, kind="stable")[:neighbours]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(out)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    blocks, groups = 1 + n // BLOCK, 1 + asked // BLOCK
    left = dealt(queries, "q", groups, "b", blocks).groupBy("q", "b")
    right = dealt(index, "b", blocks, "q", groups).groupBy("q", "b")
    found = left.cogroup(right).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all others."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
