"""Session helpers.

Library functions never change session settings. `build_session` is a
convenience for scripts and tests; on a cluster, pass your own session.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "talkshelf",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with settings suited to these jobs.

    Adaptive execution is on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and turn joins into broadcasts when a side
    turns out small at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir``. When it is unset and the
    master is local (every task then sees the same file system), a fresh
    folder is created once per session. On a cluster an unset folder is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="talkshelf-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")


#: So many rows are worth a task and a file of their own.
TASK_ROWS = 20_000


def in_few_tasks(df: DataFrame, most: int | None) -> DataFrame:
    """``df``, which has at most ``most`` rows (None: not known), in no more partitions than these are worth.

    Each partition costs a task and a file, and each task that shuffles leaves files too. With many
    small tables and many shuffle partitions that takes more time and disk than the rows themselves.
    """
    if most is None:
        return df
    return df.coalesce(max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-most // TASK_ROWS)))


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch path and read it back, so that it is computed once and Spark knows its size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries that nothing refers to any more.

    It does so once the driver's JVM has collected a query, which may take half an hour with
    a large heap. Call this after steps that shuffle much, or their files add up on the executors' disks.
    """
    spark._jvm.System.gc()


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
