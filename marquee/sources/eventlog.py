"""Append-only JSON-lines event folders.

Each appended batch has its own sub-folder named by a batch id, which appears
only when the batch is complete.  Appending a batch id that is already there
does nothing, so a batch retried after a stop is not stored twice.  Reading
takes every complete batch, skipping blank and corrupt lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _fs_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_once(writer: DataFrameWriter, target: str, kind: str = "parquet") -> bool:
    """Write a folder that appears at ``target`` only when it is complete; False if it was there already.

    The rows go to a hidden folder beside it, which readers pass over, and that
    one is renamed.  Nothing is ever removed: a stopped write leaves its hidden
    folder behind, and the next one takes a new one.
    """
    spark = writer._spark
    if _fs_exists(spark, target):
        return False
    folder, name = target.rstrip("/").rsplit("/", 1)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    writer.format(kind).save(hidden)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(hidden)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"Can't move {hidden} to {target}")
    return True


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single file becomes (its folder, a filter on its name)."""
    if _fs_is_dir(spark, path):
        return path, None
    folder, name = path.rstrip("/").rsplit("/", 1)
    return folder, name


def append_events(events: DataFrame, folder: str, batch_id: str | int) -> bool:
    """Append ``events`` as JSON lines under ``folder``; False if the batch was already stored."""
    writer = events.write.options(timestampFormat=TS_FORMAT, timeZone="UTC", ignoreNullFields="true")
    return write_once(writer, f"{folder.rstrip('/')}/batch={batch_id}", "json")


def read_events(spark: SparkSession, folder: str, schema: T.StructType,
                required: tuple[str, ...] = ("event_seq",)) -> DataFrame:
    """Typed rows of every complete batch under ``folder``; bad lines are skipped.

    A corrupt line parses to a row of nulls, so a line is kept only when its
    ``required`` fields are present.
    """
    text = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true").text(folder)
    parsed = text.select(F.from_json(
        "value", schema, {"timestampFormat": TS_FORMAT, "timeZone": "UTC", "mode": "PERMISSIVE"}).alias("r"),
        F.col("value"))
    ok = parsed.where(F.col("r").isNotNull() & (F.trim("value") != ""))
    for name in required:
        ok = ok.where(F.col(f"r.{name}").isNotNull())
    return ok.select("r.*")
