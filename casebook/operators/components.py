"""Connected components of a graph held as a table of edges.

Each round points every vertex at the smallest vertex it can see, first among
its larger neighbours and then among its smaller ones. Chains shrink by a
constant factor, so the number of rounds grows with the logarithm of the longest
path. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import discard, written


def component_roots(edges: DataFrame) -> DataFrame:
    """``(v, component)`` for every vertex of ``edges(a, b)`` but the roots.

    ``component`` is the smallest vertex that ``v`` is connected to; it has no
    row of its own. Loops, repeated edges and edges with a null end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    current = written(
        edges.where(a != b).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("w")).distinct()
    )
    mark = _fingerprint(current)
    while True:
        last, current = current, written(_point_smaller(_point_larger(current)).distinct())
        discard(last)
        before, mark = mark, _fingerprint(current)
        if mark == before:
            return current.select("v", F.col("w").alias("component"))


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the smallest it sees."""
    both = edges.unionByName(edges.select(F.col("w").alias("v"), F.col("v").alias("w")))
    least = both.groupBy("v").agg(F.min("w").alias("m"))
    return (
        both.where(F.col("w") > F.col("v"))
        .join(least, "v")
        .select(F.col("w").alias("v"), F.least("m", "v").alias("w"))
        .distinct()
    )


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("v").agg(F.min("w").alias("m"))
    moved = edges.join(least, "v").where(F.col("w") != F.col("m")).select(F.col("w").alias("v"), F.col("m").alias("w"))
    return moved.unionByName(least.select("v", F.col("m").alias("w")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash of the edges, to see when a round changes none."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("v", "w").cast("decimal(38,0)"))).first())
