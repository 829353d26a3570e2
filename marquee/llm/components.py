"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


def _mixed(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both, lowest


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: ``(id, component)`` for links ``(a long, b long)``.

    Alternates two steps until nothing changes.  The first hooks every larger
    neighbour of an id to the id's smallest neighbour, the second every
    smaller one, so that each component shrinks to a star around its smallest
    id in a logarithmic number of rounds.  Minima are pre-aggregated before
    each shuffle and the joins are on ids, so no task holds a component.
    Links with a null end and links of an id to itself connect nothing.  Each
    round is checkpointed to the session's shared folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if new == state or not new["n"]:
            break
        state = new
        both, lowest = _mixed(links)
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        # Now every link points from an id to a smaller one; keep an id's smallest target and link the others to it.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("low").alias("b"))
        links = small.distinct().checkpoint()
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
