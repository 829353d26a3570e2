"""Where jobs keep the tables that they write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import checkpoint_dir


def output_folder(spark: SparkSession, out: str | None, job: str) -> str:
    """``out``, or a new folder of this run beside the session's checkpoints."""
    return out or os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` and return the stored table; fails if there is one already."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
