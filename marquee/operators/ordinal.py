"""Global ordinals without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  The
ordinal here range-partitions on the sort key instead, so a hot key is spread
over many tasks, sorts within partitions, and turns (partition, position) into
a global position with a table of per-partition offsets.  That table has one
row per partition, so broadcasting it is bounded by the partition count, not by
the data.

The sorted copy is stored in the session's shared checkpoint folder:
partition ids and in-partition positions are only stable on materialised
input, and the copy also cuts lineage for the jobs built on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir, kept_by_column


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_ordinal(df: DataFrame, order: list[str | Column], name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    ``order`` must be a total order over the rows (include a unique key last);
    otherwise positions among equal keys are arbitrary.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return _numbered(_placed(ranged.checkpoint(eager=True)), name)


def _placed(ranged: DataFrame) -> DataFrame:
    """Add each row's partition and its position there."""
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_ord_part"),
        F.monotonically_increasing_id().alias("_ord_mono"),
    )
    # In-partition position: the low 33 bits of monotonically_increasing_id.
    return tagged.withColumn(
        "_ord_local", F.col("_ord_mono") - F.shiftleft(F.col("_ord_part").cast("long"), 33)
    ).drop("_ord_mono")


def _numbered(placed: DataFrame, name: str) -> DataFrame:
    """Turn partitions and positions there into the global position ``name``."""
    counts = placed.groupBy("_ord_part").agg(F.count(F.lit(1)).alias("_ord_n"))
    offsets = counts.select(
        "_ord_part",
        F.coalesce(
            F.sum("_ord_n").over(
                Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_ord_offset"),
    )
    out = placed.join(F.broadcast(offsets), "_ord_part")
    return out.withColumn(name, F.col("_ord_offset") + F.col("_ord_local")).drop(
        "_ord_part", "_ord_local", "_ord_offset"
    )


def dense_index(df: DataFrame, key: str, name: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Distinct values of ``key`` numbered 0, 1, 2, ... in ascending order.

    Returns ``(key, name int)``; nulls are not numbered.  Jobs read an index
    many times, so its rows are stored by column, with their places.
    """
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(_partitions(df, num_partitions), key).sortWithinPartitions(key)
    return _numbered(kept_by_column(_placed(ranged), "index"), "_pos").select(key, F.col("_pos").cast("int").alias(name))


def with_running_sum(df: DataFrame, order: list[str | Column], value: str, name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before each row in ``order``.

    Like :func:`with_ordinal`, rows are range-partitioned and checkpointed; a
    running sum inside each partition plus the total of all earlier partitions
    gives the global prefix sum.  ``order`` must be a total order.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rs_part", F.spark_partition_id())
    within = Window.partitionBy("_rs_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_rs_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = tagged.groupBy("_rs_part").agg(F.sum(value).alias("_rs_total"))
    offsets = totals.select(
        "_rs_part",
        F.coalesce(F.sum("_rs_total").over(
            Window.orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rs_offset"))
    out = local.join(F.broadcast(offsets), "_rs_part")
    return out.withColumn(name, F.col("_rs_offset") + F.col("_rs_local")).drop(
        "_rs_part", "_rs_local", "_rs_offset")
