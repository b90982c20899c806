"""Element-wise sums of per-partition NumPy accumulators.

Iterative fitters (logistic IRLS, batched SVMs) compute, in every partition,
one flat vector of partial sums. The vector is cut into fixed-size blocks;
Spark groups the blocks by index and adds them element-wise, first within
groups of partitions and then across these, so no task receives a block from
every partition and only one summed block per index reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
# Partitions whose blocks are added together in one task.
FAN_IN = 64


def to_blocks(flat: np.ndarray) -> pd.DataFrame:
    n = max(1, -(-len(flat) // BLOCK))
    return pd.DataFrame({"b": np.arange(n, dtype="int64"), "v": [flat[i * BLOCK : (i + 1) * BLOCK] for i in range(n)]})


def summed(data: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], np.ndarray], length: int, n_parts: int | None = None) -> np.ndarray:
    """Run ``partial`` on every partition and add the resulting vectors.

    ``n_parts`` is about the number of partitions; without it, ``data`` is planned to count them.
    """

    def run(batches):
        yield to_blocks(partial(batches))

    parts = data.mapInPandas(run, schema="b long, v array<double>")
    add = F.aggregate(F.slice("vs", 2, F.greatest(F.size("vs") - 1, F.lit(0))), F.element_at("vs", 1), lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
    n_parts = n_parts or data.rdd.getNumPartitions()
    if n_parts == 1:
        return _joined(parts.toPandas(), length)
    while n_parts > FAN_IN:
        n_parts = -(-n_parts // FAN_IN)
        group = F.pmod(F.spark_partition_id(), F.lit(n_parts)).alias("g")
        parts = parts.groupBy("b", group).agg(F.collect_list("v").alias("vs")).select("b", add.alias("v"))
    rows = parts.groupBy("b").agg(F.collect_list("v").alias("vs")).select("b", add.alias("v")).toPandas()
    return _joined(rows, length)


def _joined(rows: pd.DataFrame, length: int) -> np.ndarray:
    out = np.zeros(length)
    for b, v in zip(rows["b"], rows["v"]):
        block = np.asarray(v, dtype=float)
        out[int(b) * BLOCK : int(b) * BLOCK + len(block)] = block
    return out
