"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Jobs that cut lineage (dense numbering, iterative fits) need a reliable
    checkpoint folder visible to every executor.  It comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); the library
    never invents a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared path "
        "(or call SparkContext.setCheckpointDir) before running this job"
    )


def kept_by_column(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept as Parquet in a new folder beside the session's checkpoints."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC clock, AQE on).

    In local mode the driver JVM is the only executor, so ``driver_memory``
    (default 16g there) is its whole heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory or "16g")
    elif driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
