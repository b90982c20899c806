"""A keyed result table kept current by a streaming aggregation.

The stream runs in update mode, so every micro-batch carries the complete new
value of each key it touched. Each batch is merged into the previous version
of the table (rows of untouched keys kept, touched keys replaced) and written
as a new version folder named by the batch id. Writing a batch is therefore
idempotent: a batch replayed after a failure rewrites the same version from
the same previous version, and the checkpoint of the stream (offsets and
state) guarantees nothing is lost or counted twice across restarts.

De-duplication and aggregation state live in the state store; the RocksDB
provider is selected when the session has not chosen one, so large state
spills to local disk instead of executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casebook.session import list_dirs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
VERSION_PREFIX = "v="


def use_disk_backed_state(spark: SparkSession) -> None:
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB)


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(n[len(VERSION_PREFIX):]) for n in list_dirs(spark, table_dir) if n.startswith(VERSION_PREFIX))


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/{VERSION_PREFIX}{version:012d}"


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest version of the table (empty with ``schema`` before the first batch)."""
    vs = versions(spark, table_dir)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table_dir, vs[-1]))


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str]) -> None:
    spark = batch.sparkSession
    earlier = [v for v in versions(spark, table_dir) if v < batch_id]
    updates = batch.dropDuplicates(list(keys))
    if earlier:
        previous = spark.read.parquet(version_path(table_dir, earlier[-1]))
        merged = previous.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(version_path(table_dir, batch_id))


def start_upsert(aggregated: DataFrame, keys: Sequence[str], table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation into the versioned table, with progress in ``checkpoint_dir``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table_dir, keys))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
