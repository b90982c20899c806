"""Session settings, shared storage locations and lineage cuts.

Jobs never pick a machine-local folder on a cluster: scratch data, checkpoints
and written tables go under the shared folder named by ``spark.checkpoint.dir``
(or ``spark.casebook.outputDir`` for written tables). Only when Spark runs in
local mode and neither is set do we create a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.casebook.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders that ``written`` made in this process, by the table that reads them.
_steps: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "casebook") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC wall clock."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions when unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="casebook-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (shared storage)."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/tables"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint in the shared folder; survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, for steps that several others use."""
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    step = df.sparkSession.read.schema(df.schema).parquet(path)
    _steps[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Remove the files behind results of ``written`` that nothing reads any more.

    Tables that ``written`` didn't return in this process keep theirs.
    """
    for step in steps:
        path = _steps.pop(step, None)
        if path:
            spark = step.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-file helpers can use the path."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def env_flag(name: str) -> bool:
    return os.environ.get(name, "").lower() in ("1", "true", "yes")
