"""Near-duplicate text values: edit-distance pairs, clusters, canonical forms.

Pairs within ``k`` edits are found without comparing all pairs. Two strings
within ``k`` edits share a string reachable from each by at most ``k``
character deletions (a substitution deletes from both, an insertion from the
other side), so every string is expanded to its deletion neighbourhood and
candidates meet on an equi-join of the hashes of those keys. Candidates are then verified
with the exact Levenshtein distance. This blocking is exact: no pair within
``k`` edits is missed.

Clusters are connected components of the pair graph, found by iterated
minimum-label propagation as joins; each round is checkpointed to the shared
folder so lineage stays short and lost executors only redo one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.components import component_roots


def deletion_neighbourhood(values: DataFrame, col: str, k: int) -> DataFrame:
    """``(col, key)``: every string reachable from ``col`` by up to ``k`` deletions.

    Deletions go from left to right, so that few strings are reached twice; these repeat.
    """
    cur = values.select(F.col(col), F.col(col).alias("key"), F.lit(1).alias("_at"))
    out = cur
    for _ in range(k):
        cur = (
            cur.where(F.col("_at") <= F.char_length("key"))
            .select(col, "key", F.explode(F.sequence("_at", F.char_length("key"))).alias("_at"))
            .select(col, F.concat(F.expr("substring(key, 1, _at - 1)"), F.expr("substring(key, _at + 1)")).alias("key"), "_at")
        )
        out = out.unionByName(cur)
    return out.drop("_at")


def similar_pairs(values: DataFrame, col: str, max_dist: int) -> DataFrame:
    """``(a, b, distance)`` for distinct values ``a < b`` within ``max_dist`` edits."""
    # Few values make many keys, so they are dealt to all tasks before they are expanded.
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().repartition(parts, col)
    hood = deletion_neighbourhood(distinct, col, max_dist)
    left = hood.select(F.col(col).alias("a"), F.xxhash64("key").alias("key"))
    right = hood.select(F.col(col).alias("b"), F.xxhash64("key").alias("key"))
    # A value has hundreds of keys, which size estimates don't know of: never broadcast them.
    cand = left.join(right.hint("merge"), "key").where(F.col("a") < F.col("b"))
    cand = cand.where(F.abs(F.char_length("a") - F.char_length("b")) <= max_dist)
    near = cand.select("a", "b", F.levenshtein("a", "b", max_dist).alias("distance")).where(F.col("distance") >= 0)
    return near.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v") -> DataFrame:
    """``(v, component)``: the smallest vertex of each connected component.

    ``edges`` holds ``(a, b)``; ``vertices`` one column ``vertex``.
    """
    every = vertices.select(F.col(vertex).alias("v")).distinct()
    return every.join(component_roots(edges), "v", "left").select("v", F.coalesce("component", "v").alias("component"))


def canonical_by_frequency(clusters: DataFrame, value: str, cluster: str, weight: str) -> DataFrame:
    """``(value, canonical)``: the most frequent value of each cluster (ties: smallest)."""
    best = clusters.groupBy(cluster).agg(F.min_by(F.col(value), F.struct(-F.col(weight), F.col(value))).alias("canonical"))
    return clusters.join(best, cluster).select(value, "canonical")

