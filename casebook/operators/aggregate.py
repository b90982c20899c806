"""Grouped aggregates, shares, rankings and long-form breakdowns.

All of these run as partial (map-side) plus final aggregates; windows only
run over already-aggregated tables, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_within(df: DataFrame, group: Sequence[str], count_col: str = "n", name: str = "share") -> DataFrame:
    """Each row's share of its group's total of ``count_col`` (an aggregated table)."""
    w = Window.partitionBy(*group)
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order_by`` (give a unique tie-break).

    Spark plans ``row_number() <= n`` with a per-partition group limit before
    the shuffle, so only ``n`` rows per group and partition move.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``n`` with a 1-based rank; planned as a take-ordered (top-k per task)."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_name, F.row_number().over(w))


def argmax(df: DataFrame, label: str, value: str, tie: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Label of the largest non-null value (per group); ties go to the smallest ``tie``."""
    tie = tie or label
    best = F.min_by(F.struct(F.col(label).alias("label"), F.col(value).alias("value")), F.struct(-F.col(value), F.col(tie)))
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(best.alias("_b")).select(*by, "_b.label", "_b.value")


def long_breakdown(
    df: DataFrame,
    dimensions: Sequence[tuple[str, Column]],
    by: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregates by every dimension in one pass: ``(dimension, level, by..., aggs...)``.

    Each row is expanded once per dimension (level as text, null kept) and all
    dimensions share one grouped aggregation, instead of one job each.
    """
    levels = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("level")) for name, expr in dimensions])
    stacked = df.select("*", F.explode(levels).alias("_d")).select("_d.dimension", "_d.level", *[F.col(f"`{c}`") for c in df.columns])
    return stacked.groupBy("dimension", "level", *by).agg(*aggs)


def with_group_totals(df: DataFrame, keys: Sequence[str], cols: dict[str, Column]) -> DataFrame:
    """Group-level aggregates repeated on every row of the group."""
    w = Window.partitionBy(*keys)
    return df.withColumns({name: expr.over(w) for name, expr in cols.items()})
