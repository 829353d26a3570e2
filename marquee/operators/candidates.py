"""Candidate retrieval operators over long-form ``(user_idx, item_idx, ...)`` tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import is_small
from marquee.operators.topk import global_topk, topk

# Rows per user chunk in the item-item self-join.  A user with more rows is
# split into chunks and each pair of chunks is joined as its own key, so no
# join key produces more than CHUNK_ROWS ** 2 pairs in one task.
CHUNK_ROWS = 512
# Items whose neighbour lists are broadcast: with 100 neighbours each, a list takes about 1.2 KB.
BROADCAST_ITEMS = 400_000
# Scored (user, item) pairs that one task sums and ranks in memory.
PAIRS_PER_TASK = 2_000_000


def popular_list(train: DataFrame, k: int) -> DataFrame:
    """Top ``k`` items by count of positive rows: ``(item_idx, rank, score)``."""
    counts = train.where(F.col("is_positive") == 1).groupBy("item_idx").agg(
        F.count(F.lit(1)).cast("double").alias("score"))
    return global_topk(counts, [F.col("score").desc(), F.col("item_idx").asc()], k)


def same_list_for_all(users: DataFrame, ranked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Give every user the same ranked list.

    The list (bounded by its k) is folded into a single array row, joined to
    the users as a one-row broadcast and exploded: the output is users x k rows
    by definition, and no pairwise join is planned.  The rows stay dealt by user.
    """
    return with_list(users, ranked, tasks).select("user_idx", F.explode("listed").alias("_c")).select(
        "user_idx", "_c.item_idx", "_c.rank", "_c.score")


def with_list(users: DataFrame, ranked: DataFrame, tasks: int | None = None) -> DataFrame:
    """``users`` and, on every row, the ranked list as the array ``listed``.

    A few bytes per user grow to a whole list here, so users are dealt to a
    fixed number of tasks: by their size now, they would share a few.
    """
    packed = ranked.agg(F.sort_array(F.collect_list(
        F.struct(F.col("rank").cast("int").alias("rank"), "item_idx", "score"))).alias("listed"))
    tasks = tasks or int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return users.repartition(tasks, "user_idx").crossJoin(F.broadcast(packed))


def with_unseen(users: DataFrame, ranked: DataFrame, seen: DataFrame) -> DataFrame:
    """Per user the same ranked list as ``listed``, and what the user hasn't seen of it as ``unseen``.

    ``seen`` is ``(user_idx, item_idx)``.  What a user has seen of the list meets
    the user before the list does, so no list is shuffled or sorted.
    """
    ranked = ranked.checkpoint()
    known = seen.join(F.broadcast(ranked.select("item_idx")), "item_idx", "left_semi").groupBy("user_idx").agg(
        F.collect_set("item_idx").alias("_seen"))
    return with_list(users.join(known, "user_idx", "left"), ranked).select(
        "user_idx", "listed", F.filter("listed", lambda c: ~F.coalesce(F.array_contains("_seen", c["item_idx"]), F.lit(False))).alias("unseen"))


def list_rows(lists: DataFrame, column: str, *keep: str) -> DataFrame:
    """A row per entry of the array ``column``, ``rank`` counted from 1."""
    return lists.select("user_idx", *keep, F.posexplode(column).alias("_pos", "_c")).select(
        "user_idx", "_c.item_idx", (F.col("_pos") + 1).alias("rank"), "_c.score", *keep)


def exclude_seen(users: DataFrame, ranked: DataFrame, seen: DataFrame) -> DataFrame:
    """The same ranked list for every user without the user's ``seen`` items; ranks from 1, order kept."""
    return list_rows(with_unseen(users, ranked, seen), "unseen")


def exclude_seen_or_all(users: DataFrame, ranked: DataFrame, seen: DataFrame) -> DataFrame:
    """Like :func:`exclude_seen`, but a user who saw the whole list keeps it, with ``fallback`` true."""
    lists = with_unseen(users, ranked, seen).withColumn("fallback", F.size("unseen") == 0)
    return list_rows(lists.withColumn("left", F.when(F.col("fallback"), F.col("listed")).otherwise(F.col("unseen"))), "left", "fallback")


def exclude_seen_backfill(cands: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Unseen candidates first, then seen ones, each in old rank order, first ``k``."""
    flagged = cands.join(
        seen.select("user_idx", "item_idx").distinct().withColumn("_seen", F.lit(1)),
        ["user_idx", "item_idx"], "left",
    ).withColumn("_seen", F.coalesce("_seen", F.lit(0))).withColumnRenamed("rank", "_old_rank")
    return topk(flagged, ["user_idx"], [F.col("_seen").asc(), F.col("_old_rank").asc()], k).drop(
        "_seen", "_old_rank")


def cooccurrence(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``sim(i, j) = sum_u c_ui * c_uj`` over rows ``(user_idx, item_idx, c, pos, n)``, an item once per user.

    ``pos`` (0-based) and ``n`` number each user's rows; they split heavy users
    into chunks of ``chunk_rows``.  The self-join runs on (user, chunk, same or
    later chunk), so the pairs of a heavy user are spread over many join keys
    and tasks.  As ``sim`` is symmetric, only one of (i, j) and (j, i) is joined,
    summed (map-side first) and shuffled; the other is added to the sums.
    """
    chunk = F.floor(F.col("pos") / chunk_rows).cast("int")
    last = F.ceil(F.col("n") / F.lit(chunk_rows)).cast("int") - 1
    left = rows.select("user_idx", chunk.alias("ca"), F.explode(F.sequence(chunk, last)).alias("cb"),
                       F.col("item_idx").alias("i"), F.col("c").alias("ci"))
    right = rows.select("user_idx", F.explode(F.sequence(F.lit(0), chunk)).alias("ca"), chunk.alias("cb"),
                        F.col("item_idx").alias("j"), F.col("c").alias("cj"))
    pairs = left.join(right, ["user_idx", "ca", "cb"]).where((F.col("ca") < F.col("cb")) | (F.col("i") <= F.col("j")))
    sums = pairs.groupBy(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")).agg(
        F.sum(F.col("ci") * F.col("cj")).alias("sim"))

    def way(a: str, b: str):
        return F.struct(F.col(a).alias("item_idx"), F.col(b).alias("neighbor_idx"))

    both = F.when(F.col("i") == F.col("j"), F.array(way("i", "j"))).otherwise(F.array(way("i", "j"), way("j", "i")))
    return sums.select(F.explode(both).alias("way"), "sim").select("way.item_idx", "way.neighbor_idx", "sim")


def neighbor_scores(history: DataFrame, neighbors: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``score(u, j) = sum_i c_ui * sim(i, j)`` through a neighbour table.

    ``history`` is ``(user_idx, item_idx, c)``.  With ``seen`` (``user_idx,
    item_idx``), those pairs are dropped: they travel through the same join and
    aggregate as markers, which replaces an anti-join over every scored pair.

    A neighbour table small enough to broadcast, with a row of arrays per item,
    meets a history that is dealt by user, so the many scored pairs are summed,
    and can be ranked per user, where they arise.  There are as many tasks as
    it takes to hold a task's pairs in memory.  With a larger table the join is
    by item and the sums are shuffled by (user, item).
    """
    rows = history.select("user_idx", "item_idx", "c", F.col("item_idx").alias("through"))
    n_rows = rows.count()
    if seen is not None:
        rows = rows.union(seen.select("user_idx", "item_idx", F.lit(None).cast("double"), F.lit(None).cast("int")))
    near = neighbors.groupBy(F.col("item_idx").alias("through")).agg(F.collect_list(F.struct("neighbor_idx", "sim")).alias("_n")).select(
        "through", F.col("_n.neighbor_idx").alias("_items"), F.col("_n.sim").alias("_sims"), F.size("_n").alias("_size")).checkpoint()
    if is_small(near, BROADCAST_ITEMS):
        longest = near.agg(F.max("_size")).first()[0] or 1
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows, near = rows.repartition(max(tasks, math.ceil(n_rows * longest / PAIRS_PER_TASK)), "user_idx"), F.broadcast(near)
    pairs = rows.join(near.drop("_size"), "through", "left").select(
        "user_idx", "item_idx", "c", "through", "_sims", F.posexplode_outer("_items").alias("_at", "neighbor_idx"))
    scores = pairs.groupBy(
        "user_idx", F.when(F.col("through").isNull(), F.col("item_idx")).otherwise(F.col("neighbor_idx")).alias("item_idx")).agg(
        F.sum(F.col("c") * F.get("_sims", F.col("_at"))).alias("score"), F.max(F.col("through").isNull()).alias("_seen"))
    return scores.where(~F.col("_seen") & F.col("score").isNotNull()).drop("_seen")
