"""Global ranking and gain/lift with heavily tied scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from casebook.operators.evaluate import gain_lift, global_rank


def test_rank_is_a_permutation_in_order_with_many_ties(spark):
    # A third of the rows share one score; the id breaks ties.
    df = spark.range(0, 3000).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.rand(5)).alias("s"),
        (F.col("id") % 7 == 0).cast("int").alias("y"),
    ).repartition(6)
    got = global_rank(df, "s", "k", partitions=5).select("k", "s", "_rank", "_n").toPandas()
    assert sorted(got["_rank"]) == list(range(1, 3001))
    assert set(got["_n"]) == {3000}
    want = got.sort_values(["s", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(want["_rank"]) == list(range(1, 3001))
    gl = gain_lift(df, "y", "s", "k").toPandas().sort_values("bucket")
    assert list(gl.total) == [300] * 10
    assert abs(gl.gain.iloc[-1] - 100.0) < 1e-9
