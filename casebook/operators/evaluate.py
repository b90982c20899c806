"""Evaluation of scores against labels: confusion tables, cutoff sweeps, ROC,
KS, gain and lift, holdout correlation, multi-class confusion.

Cumulative measures need rows in score order. A plain window over the whole
table would run in one task. ROC counts are first reduced to one row per
distinct score and ordered within fixed score ranges plus range offsets;
per-row ranks (gain and lift) use range partitioning on the score and a
unique tie key, numbering rows within partitions plus partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import cut_lineage


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def confusion_at(df: DataFrame, label: str, score: str, cutoff: float) -> DataFrame:
    """One row: counts, accuracy, sensitivity, specificity and Cohen's kappa."""
    pos = F.col(score) >= F.lit(cutoff)
    y = F.col(label) == 1
    c = df.agg(
        F.count_if(pos & y).alias("tp"),
        F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & ~y).alias("tn"),
        F.count_if(~pos & y).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    acc = _ratio(tp + tn, n)
    pe = _ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    return c.select(
        "tp", "fp", "tn", "fn",
        acc.alias("accuracy"),
        _ratio(tp, tp + fn).alias("sensitivity"),
        _ratio(tn, tn + fp).alias("specificity"),
        _ratio(acc - pe, F.lit(1.0) - pe).alias("kappa"),
    )


def sweep_cutoffs(lo: float, hi: float, n: int) -> list[float]:
    return [lo + (i - 1) * (hi - lo) / (n - 1) for i in range(1, n + 1)]


def cutoff_sweep(df: DataFrame, label: str, score: str, lo: float = 0.01, hi: float = 0.80, n: int = 100) -> DataFrame:
    """Sensitivity, specificity and accuracy at ``n`` evenly spaced cutoffs.

    One scan: each row is tagged with how many cutoffs lie at or below its
    score; the per-count totals (at most ``n + 1`` rows per label) are then
    accumulated over the cutoffs.
    """
    spark = df.sparkSession
    step = (hi - lo) / (n - 1)

    def cut(i: Column) -> Column:
        return F.lit(lo) + (i - F.lit(1)) * F.lit(hi - lo) / F.lit(float(n - 1))

    s = F.col(score)
    j0 = F.least(F.greatest(F.floor((s - F.lit(lo)) / F.lit(step)) + F.lit(1), F.lit(0)), F.lit(n))
    tagged = df.where(s.isNotNull()).select((F.col(label) == 1).alias("_y"), s.alias("_s"), j0.alias("_j0"))
    j = (
        F.when((F.col("_j0") < n) & (cut(F.col("_j0") + 1) <= F.col("_s")), F.col("_j0") + 1)
        .when((F.col("_j0") >= 1) & (cut(F.col("_j0")) > F.col("_s")), F.col("_j0") - 1)
        .otherwise(F.col("_j0"))
    )
    per = tagged.groupBy(j.alias("_j")).agg(F.count_if(F.col("_y")).alias("_p"), F.count_if(~F.col("_y")).alias("_q"))
    totals = per.agg(F.sum("_p").alias("P"), F.sum("_q").alias("N"))
    cuts = spark.range(1, n + 1).select(F.col("id").cast("int").alias("i"))
    cuts = cuts.withColumn("cutoff", cut(F.col("i")))
    # Both sides are tiny (n cutoffs, at most n + 1 count rows).
    above = cuts.join(F.broadcast(per), F.col("_j") >= F.col("i"), "left").groupBy("i", "cutoff").agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("tp"), F.coalesce(F.sum("_q"), F.lit(0)).alias("fp")
    )
    out = above.join(F.broadcast(totals), how="left", on=F.lit(True))
    tn = F.col("N") - F.col("fp")
    return out.select(
        "i",
        "cutoff",
        _ratio(F.col("tp"), F.col("P")).alias("sensitivity"),
        _ratio(tn, F.col("N")).alias("specificity"),
        _ratio(F.col("tp") + tn, F.col("P") + F.col("N")).alias("accuracy"),
    )


def balanced_cutoffs(sweep: DataFrame, tol: float = 0.01) -> DataFrame:
    """Sweep rows where sensitivity and specificity differ by less than ``tol``, plus the closest."""
    d = sweep.withColumn("diff", F.abs(F.col("sensitivity") - F.col("specificity")))
    # The sweep has a fixed number of rows: a global window is fine.
    w = Window.orderBy(F.asc_nulls_last("diff"), "i")
    d = d.withColumn("is_closest", F.row_number().over(w) == 1).withColumn("within_tol", F.coalesce(F.col("diff") < tol, F.lit(False)))
    return d.where(F.col("within_tol") | F.col("is_closest")).select("i", "cutoff", "diff", "within_tol", "is_closest")


def _ordered_counts(df: DataFrame, label: str, score: str, lo: float, hi: float, buckets: int) -> DataFrame:
    """Per distinct score: positives, negatives, and counts at or above it."""
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor((s - F.lit(lo)) / F.lit((hi - lo) / buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per = df.where(s.isNotNull()).groupBy(s.alias("t"), b.alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_q")
    )
    sizes = per.groupBy("_b").agg(F.sum("_p").alias("_bp"), F.sum("_q").alias("_bq"))
    # Offsets: totals of all higher-score ranges (a table of at most ``buckets`` rows).
    w_hi = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select("_b", F.coalesce(F.sum("_bp").over(w_hi), F.lit(0)).alias("_op"), F.coalesce(F.sum("_bq").over(w_hi), F.lit(0)).alias("_oq"))
    tot = sizes.agg(F.sum("_bp").alias("P"), F.sum("_bq").alias("N"))
    w_in = Window.partitionBy("_b").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    j = per.join(F.broadcast(offs), "_b").join(F.broadcast(tot), how="left", on=F.lit(True))
    return j.select(
        "t", "_b", "_p", "_q", "P", "N",
        (F.col("_op") + F.sum("_p").over(w_in)).alias("cp"),
        (F.col("_oq") + F.sum("_q").over(w_in)).alias("cq"),
    )


def roc_curve(df: DataFrame, label: str, score: str, lo: float = 0.0, hi: float = 1.0, buckets: int = 1024) -> DataFrame:
    """True and false positive rates at every distinct score (positive when ``score >= t``)."""
    c = _ordered_counts(df, label, score, lo, hi, buckets)
    return c.select(F.col("t").alias("threshold"), _ratio(F.col("cp"), F.col("P")).alias("tpr"), _ratio(F.col("cq"), F.col("N")).alias("fpr"))


def ks_statistic(roc: DataFrame) -> DataFrame:
    """Largest ``tpr - fpr`` and the largest threshold attaining it."""
    best = F.max(F.struct((F.col("tpr") - F.col("fpr")).alias("ks"), F.col("threshold").alias("threshold")))
    return roc.where(F.col("tpr").isNotNull() & F.col("fpr").isNotNull()).agg(best.alias("b")).select("b.ks", "b.threshold")


def global_rank(df: DataFrame, score: str, tie: str, name: str = "_rank", partitions: int | None = None) -> DataFrame:
    """1-based rank by descending score, then ascending ``tie``, without a single-task window.

    Rows are range-partitioned on ``(score desc, tie asc)`` (Spark samples the
    bounds, and the unique tie key splits runs of equal scores), sorted within
    each partition, and numbered there; per-partition counts (one row per
    partition) give each partition's offset. The numbered rows are
    checkpointed so every use sees the same partitioning. Adds ``name`` and
    the total row count ``_n``.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc(score), F.asc(tie)]
    numbered = cut_lineage(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The id holds the partition in its upper bits and the position below.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select("_pid", F.coalesce(F.sum("_pn").over(w), F.lit(0)).alias("_off"), F.sum("_pn").over(Window.partitionBy()).alias("_n"))
    ranked = numbered.join(F.broadcast(offs), "_pid").withColumn(name, F.col("_off") + local + F.lit(1))
    return ranked.drop("_pid", "_mid", "_off")


def ntile_of_rank(rank: Column, n: Column, groups: int) -> Column:
    """The ``ntile`` bucket of a 1-based rank: sizes differ by at most one, larger first."""
    q = F.floor(n / F.lit(groups))
    r = n - q * F.lit(groups)
    big = r * (q + F.lit(1))
    return F.when(rank <= big, F.ceil(rank / (q + F.lit(1)))).otherwise(r + F.ceil((rank - big) / q)).cast("int")


def gain_lift(df: DataFrame, label: str, score: str, tie: str, groups: int = 10) -> DataFrame:
    """Responders, cumulative gain and lift per score bucket (highest scores first)."""
    ranked = global_rank(df.where(F.col(score).isNotNull()), score, tie)
    per = ranked.withColumn("bucket", ntile_of_rank(F.col("_rank"), F.col("_n"), groups)).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("responders")
    )
    # At most ``groups`` rows.
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("cum_responders", F.sum("responders").over(w)).withColumn("_all", F.sum("responders").over(Window.partitionBy()))
    gain = _ratio(F.lit(100.0) * F.col("cum_responders"), F.col("_all"))
    return per.select(
        "bucket", "total", "responders", "cum_responders", gain.alias("gain"), (gain / (F.lit(float(groups)) * F.col("bucket"))).alias("cum_lift")
    )


def holdout_r2(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Squared Pearson correlation between actual and predicted values."""
    r = F.try_divide(F.covar_samp(actual, predicted), F.nullif(F.stddev_samp(actual) * F.stddev_samp(predicted), F.lit(0.0)))
    return df.agg((r * r).alias("holdout_r2"), F.count(F.lit(1)).alias("n"))


def multiclass_confusion(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Counts per (label, predicted), each label's total and share, and overall accuracy."""
    per = df.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n"))
    # One row per (label, predicted) pair: a small table.
    per = per.withColumn("label_total", F.sum("n").over(Window.partitionBy(label)))
    hits = F.sum(F.when(F.col(label) == F.col(predicted), F.col("n")).otherwise(F.lit(0))).over(Window.partitionBy())
    return per.withColumn("share", F.col("n") / F.col("label_total")).withColumn("accuracy", hits / F.sum("n").over(Window.partitionBy()))


def area_under_roc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve (ties count one half), via ranks of distinct scores."""
    c = _ordered_counts(df, label, score, 0.0, 1.0, 1024)
    # Pairs (positive, negative) with the positive scored higher, plus half the ties.
    contrib = F.col("_p") * (F.col("N") - F.col("cq")) + F.lit(0.5) * F.col("_p") * F.col("_q")
    return c.agg(_ratio(F.sum(contrib), F.first("P") * F.first("N")).alias("auc"))

