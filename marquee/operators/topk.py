"""Per-group top-k.

``row_number() <= k`` over a partitioned window is planned by Spark with a
partial ``WindowGroupLimit`` before the shuffle, so each map task keeps at most
k rows per group and a hot group never reaches one task whole.  Every order
ends in a unique key so ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def topk(df: DataFrame, keys: list[str], order: list[Column], k: int | None,
         rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``keys`` by ``order``; number them from 1.

    ``k=None`` (or k <= 0) numbers every row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    if k is not None and k > 0:
        ranked = ranked.where(F.col(rank) <= k)
    return ranked


def global_topk(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered from 1.

    ``orderBy().limit(k)`` runs as TakeOrderedAndProject (a partial top-k per
    partition, then a merge of at most k rows per partition), and the numbering
    window then only sees those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def renumber(df: DataFrame, keys: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """Renumber ``rank`` from 1 within ``keys`` in ``order`` (no cut)."""
    return topk(df, keys, order, None, rank)
