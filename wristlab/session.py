"""Spark session helpers.

`build_session` is for command-line runs and tests; library functions never
create a session themselves, they use the one their input DataFrame carries.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


ROWS_PER_TASK = 250_000   # rows that one task sorts or groups


def build_session(app: str = "wristlab", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only in local mode.

    On a cluster the folder must be shared storage named by
    `spark.checkpoint.dir`; a machine-local temporary folder would lose
    checkpoints with the executor, so an unset value is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wristlab-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def parts_for(df: DataFrame, n_rows: int | None = None) -> int:
    """How many parts of at most about ROWS_PER_TASK rows `df` fills, which is counted unless `n_rows` is known."""
    return max(1, math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """`df` shuffled by `keys` into parts whose number grows with its rows.

    Spark merges shuffled parts up to a size on disk, which is many times
    larger in the memory of a task that groups or sorts them; it leaves a given number as it is.
    """
    parts = parts_for(df, n_rows)
    return df.repartition(*keys) if parts == 1 else df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)


def materialize(df):
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    Used where several branches of one job read the same expensive
    intermediate (for example de-duplicated samples).  The copy is columnar,
    so each branch still reads only the columns it needs, and it cuts the
    lineage that a lost executor would otherwise replay.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "wristlab-materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shared_copy(df):
    """`df`, written once for several branches of a job and deleted when the block ends.

    The results of the block must be saved or checkpointed inside it.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "wristlab-shared", uuid.uuid4().hex)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
