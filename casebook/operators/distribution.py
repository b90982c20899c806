"""Distribution tables: histograms, quantile bins, box statistics, densities.

These are the tables behind charts. Quantiles come from the exact two-level
operator; results that are a handful of numbers per group (edges, quartiles,
bandwidths) are joined back to the rows instead of being collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.quantiles import exact_quantiles, tukey_hinges


def width_bins(df: DataFrame, value: str, width: float, by: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Right-closed bins ``(width (k-1), width k]`` (0 falls in the first), counted by ``by``."""
    x = F.col(value)
    k = F.when(x == 0, F.lit(1)).otherwise(F.ceil(x / F.lit(float(width))))
    binned = df.where(x.isNotNull()).withColumn("_k", k)
    out = binned.groupBy("_k", *by).agg(F.count(F.lit(1)).alias(count_name))
    return out.select(
        ((F.col("_k") - 1) * F.lit(float(width))).alias("bin_lo"),
        (F.col("_k") * F.lit(float(width))).alias("bin_hi"),
        *by,
        count_name,
    )


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., edges)``: the interpolated quantiles as a sorted array, repeats merged."""
    names = [f"_e{i}" for i in range(len(probs))]
    q = exact_quantiles(df, value, probs, keys=keys, names=names)
    return q.select(*keys, F.array_distinct(F.array(*[F.col(n) for n in names])).alias("edges"))


def bin_on_edges(x: Column, edges: Column) -> Column:
    """1-based right-closed bin of ``x`` on sorted ``edges``; the first bin includes its lower edge."""
    return F.greatest(F.size(F.filter(edges, lambda e: e < x)), F.lit(1))


def box_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    keys = list(keys)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys=keys, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    x = F.col(value).cast("double")
    j = df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull()).join(q.select(*keys, "q1", "q3", "iqr"), keys)
    inside = (F.col("_x") >= lo_fence) & (F.col("_x") <= hi_fence)
    w = j.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return q.join(w, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def tukey_outliers(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows beyond the fences ``hinge -/+ 1.5 (upper hinge - lower hinge)``."""
    keys = list(keys)
    h = tukey_hinges(df, value, keys)
    spread = F.col("upper") - F.col("lower")
    fences = h.select(*keys, (F.col("lower") - F.lit(1.5) * spread).alias("_lo"), (F.col("upper") + F.lit(1.5) * spread).alias("_hi"))
    if keys:
        j = df.join(fences, keys)
    else:
        # One row of fences: broadcast it to every task.
        j = df.withColumn("_g", F.lit(0)).join(F.broadcast(fences.withColumn("_g", F.lit(0))), "_g").drop("_g")
    x = F.col(value)
    return j.where((x < F.col("_lo")) | (x > F.col("_hi"))).drop("_lo", "_hi")


def kernel_density(df: DataFrame, value: str, keys: Sequence[str], points: int = 512, min_n: int = 2) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth ``0.9 min(sd, IQR/1.34) n^(-1/5)`` (sd if that is 0, then 1).
    Values are first reduced to distinct values with counts, so the evaluation
    join pairs grid points with distinct values only: its size is bounded by
    the value domain, not by the number of rows. Output
    ``(keys..., point, x, density, bandwidth)``.
    """
    keys = list(keys)
    x = F.col(value).cast("double")
    data = df.select(*keys, x.alias("_v")).where(F.col("_v").isNotNull())
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
    )
    q = exact_quantiles(data, "_v", [0.25, 0.75], keys=keys, names=["_q1", "_q3"]).drop("n")
    lo = F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / F.lit(1.34))
    lo = F.when(lo == 0, F.col("_sd")).otherwise(lo)
    lo = F.when((lo == 0) | lo.isNull(), F.lit(1.0)).otherwise(lo)
    bw = F.lit(0.9) * lo * F.pow(F.col("_n"), F.lit(-0.2))
    groups = stats.join(q, keys).where(F.col("_n") >= min_n).withColumn("bandwidth", bw)
    span_lo = F.col("_min") - F.lit(3.0) * F.col("bandwidth")
    span_hi = F.col("_max") + F.lit(3.0) * F.col("bandwidth")
    grid = groups.select(
        *keys, "_n", "bandwidth", span_lo.alias("_a"), span_hi.alias("_b"), F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    ).withColumn("x", F.col("_a") + (F.col("point") - F.lit(1)) * (F.col("_b") - F.col("_a")) / F.lit(float(points - 1)))
    counts = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    kern = F.col("_c") * F.exp(F.lit(-0.5) * z * z)
    dens = grid.join(counts, keys).groupBy(*keys, "point", "x", "bandwidth", "_n").agg(F.sum(kern).alias("_s"))
    norm = F.col("_n") * F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*keys, F.col("point").cast("int").alias("point"), "x", (F.col("_s") / norm).alias("density"), "bandwidth")
