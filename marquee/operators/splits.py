"""Train/validation splits of labelled rows, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordinal import with_running_sum
from marquee.operators.topk import topk

HASH_MULTIPLIER = 2654435761


def stratified_split(df: DataFrame, frac: float = 0.2, seed: int = 42, label: str = "label",
                     key: tuple[str, ...] = ("user_idx", "item_idx")) -> DataFrame:
    """``part`` = 'valid' for round(frac * n) rows of each label value, 'train' otherwise.

    The rows with the smallest seeded hashes of their ``key``, which names a row,
    are chosen, so the seed and not the partitioning fixes the choice.  Rows are counted by
    the leading bits of the hash; only those that share them with the last
    chosen row are sorted.
    """
    place = F.struct(F.xxhash64(F.lit(seed), *key).alias("_h"), *key)
    rows = df.withColumn("_place", place).withColumn("_lead", F.shiftright("_place._h", 48))
    each = Window.partitionBy(label)
    counts = rows.groupBy(label, "_lead").agg(F.count(F.lit(1)).alias("_n")).select(
        label, "_lead", F.sum("_n").over(each.orderBy("_lead")).alias("_upto"), "_n",
        F.floor(F.sum("_n").over(each) * F.lit(frac) + F.lit(0.5)).alias("_cut"))
    edge = counts.where("_upto - _n < _cut and _cut <= _upto").select(
        label, F.col("_lead").alias("_edge"), F.expr("_cut - _upto + _n").alias("_take"))
    marked = rows.join(F.broadcast(edge), label, "left")
    on_edge = F.coalesce(F.col("_lead") == F.col("_edge"), F.lit(False))
    sorted_ = topk(marked.where(on_edge), [label], [F.col("_place").asc()], None, "_at").withColumn("_valid", F.col("_at") <= F.col("_take"))
    return marked.where(~on_edge).withColumn("_valid", F.col("_lead") < F.col("_edge")).unionByName(sorted_.drop("_at")).select(
        *df.columns, F.when(F.col("_valid"), "valid").otherwise("train").alias("part"))


def prefix_split(df: DataFrame, order: list[str], frac: float = 0.8) -> DataFrame:
    """The first ``floor(frac * n)`` rows in ``order``, a total one, are 'train', the rest 'valid'.

    Rows are counted by the first column of ``order``; only those that share it
    with the first row of the second part are sorted.
    """
    first = F.col(order[0])
    counts = with_running_sum(df.groupBy(order[0]).agg(F.count(F.lit(1)).alias("_n")), [order[0]], "_n", "_before")
    cut = counts.agg(F.floor(F.sum("_n") * F.lit(frac)).alias("_cut"))
    # One row, of nulls if all rows are in the first part.
    edge = counts.crossJoin(F.broadcast(cut)).where("_before <= _cut and _cut < _before + _n").agg(
        F.first(order[0]).alias("_edge"), F.first(F.col("_cut") - F.col("_before")).alias("_take"))
    marked = df.crossJoin(F.broadcast(edge))
    on_edge = F.col("_take").isNotNull() & first.eqNullSafe(F.col("_edge"))
    sorted_ = topk(marked.where(on_edge), [order[0]], [F.col(c).asc() for c in order], None, "_at").withColumn("_valid", F.col("_at") > F.col("_take"))
    return marked.where(~on_edge).withColumn(
        "_valid", F.col("_take").isNotNull() & first.isNotNull() & (F.col("_edge").isNull() | (first > F.col("_edge")))
    ).unionByName(sorted_.drop("_at")).select(*df.columns, F.when(F.col("_valid"), "valid").otherwise("train").alias("part"))


def user_hash_split(df: DataFrame, frac_percent: int = 20, user: str = "user_idx") -> DataFrame:
    """'valid' when ``(user * 2654435761) mod 100 < frac_percent``; a user's rows stay together."""
    h = F.pmod(F.col(user).cast("long") * F.lit(HASH_MULTIPLIER), F.lit(100))
    return df.withColumn("part", F.when(h < frac_percent, "valid").otherwise("train"))
