"""Maximum-inner-product retrieval over embedding tables.

Exact top-k is a blocked similarity join: users are hashed into blocks of about
``block_rows`` vectors, items are cut into such blocks by length, and each pair
of blocks that meets is one cogroup, which multiplies its two small matrices in
NumPy and emits only its local top k per user.  The user x item score matrix is
never materialised as rows.  A final per-user top k merges the blocks.  Blocks
of vectors too short to reach a user's list don't meet that user.

Approximate top-k uses an inverted-file index: k-means cells over the item
vectors, stored as a table.  A user probes the cells whose centroids score
best, and only their items can be found.  How many cells that takes depends on
the vectors, so it is measured against exact lists when the index is built.
Small cells share a block of items, so a user who probes many cells meets few
blocks, and each returns only its best items.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.operators.ordinal import with_ordinal
from marquee.operators.topk import topk

BLOCK_ROWS = 2048
# The same for the index: a user gets up to k items from each block, so larger blocks make fewer rows.
INDEX_BLOCK_ROWS = 16_384
# Scores that a task holds at once (32 MB).
SCORES_AT_ONCE = 1 << 22
# Users whose exact lists set how many cells are probed, and the share of those lists to find.
RECALL_SAMPLE = 200
INDEX_RECALL = 0.95

_LOCAL_SCHEMA = "user_idx int, item_idx int, score double"


def best_columns(scores: np.ndarray, take: int) -> np.ndarray:
    """Columns of each row's ``take`` largest scores, largest first; ties in column order."""
    if take == scores.shape[1]:
        return np.argsort(-scores, axis=1, kind="stable")
    bar = np.partition(scores, -take, axis=1)[:, -take]
    best = np.empty((len(scores), take), dtype=np.int64)
    for r, row in enumerate(scores):
        near = np.flatnonzero(row >= bar[r])
        best[r] = near[np.argsort(-row[near], kind="stable")[:take]]
    return best


def _local_topk(k: int):
    """Top ``k`` of a block of users and one of items, without ``seen`` items and, if given, only in the user's ``cells``."""
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"user_idx": [], "item_idx": [], "score": []})
        right = right.sort_values("item_idx", kind="stable")
        V = np.vstack(right["vec"].to_numpy()).astype(np.float64)
        items = right["item_idx"].to_numpy()
        take = min(k, len(items))
        pos = {int(it): n for n, it in enumerate(items)} if "seen" in left.columns else {}
        cells, cell = np.unique(right["cell"], return_inverse=True) if "cells" in left.columns else (None, None)
        step, found = max(1, SCORES_AT_ONCE // len(items)), []
        for at in range(0, len(left), step):
            users = left.iloc[at:at + step]
            scores = np.vstack(users["vec"].to_numpy()).astype(np.float64) @ V.T
            scores[np.isnan(scores)] = -np.inf
            if cells is not None:
                scores[~np.vstack([np.isin(cells, c) for c in users["cells"]])[:, cell]] = -np.inf
            if "seen" in left.columns:
                for r, seen in enumerate(users["seen"].to_numpy()):
                    if seen is not None and len(seen):
                        scores[r, [pos[s] for s in seen if int(s) in pos]] = -np.inf
            order = best_columns(scores, take)
            found.append(pd.DataFrame({"user_idx": np.repeat(users["user_idx"].to_numpy(), take), "item_idx": items[order].ravel(),
                                       "score": np.take_along_axis(scores, order, axis=1).ravel()}))
        out = pd.concat(found)
        return out[np.isfinite(out["score"].to_numpy())]
    return run


def blocks_by_length(items: DataFrame, block_rows: int) -> DataFrame:
    """``items`` with ``ib``, their block: block 0 holds the ``block_rows`` longest vectors, block 1 the next ones, and so on."""
    if items.limit(block_rows + 1).count() <= block_rows:
        return items.select("item_idx", "vec", length("vec").alias("norm"), F.lit(0).alias("ib"))
    longest_first = with_ordinal(items.select("item_idx", "vec", length("vec").alias("norm")), [F.col("norm").desc(), "item_idx"])
    return longest_first.withColumn("ib", F.floor(F.col("ordinal") / block_rows).cast("int")).drop("ordinal")


def own_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector column of their own, so that users and items may come from one table."""
    return rows.withColumn("vec", F.col("vec").alias("vec"))


def length(vec: str) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x))


def blocks_in_reach(users: DataFrame, blocks: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """One row per user and block ``ib`` after block 0 that may hold one of the user's top ``k`` items.

    ``found`` are the user's best items of block 0.  No dot product exceeds the
    product of the two lengths, so once that of a block's longest vector is
    below the user's ``k``-th best score, neither this block nor a later one counts.
    """
    # One number per block, for all blocks in one row.
    longest = blocks.where("ib > 0").groupBy("ib").agg(F.max("norm").alias("norm")).agg(
        F.sort_array(F.collect_list("norm"), asc=False).alias("longest"))
    bar = found.groupBy("user_idx").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    # The margin covers rounding in the dot products.
    reach = F.size(F.filter("longest", lambda n: F.col("bar").isNull() | (n * F.col("norm") * (1 + 1e-9) >= F.col("bar"))))
    asked = users.withColumn("norm", length("vec")).join(bar, "user_idx", "left").crossJoin(F.broadcast(longest)).withColumn("reach", reach)
    return asked.where("reach > 0").select(*users.columns, F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("ib"))


def inner_product_topk(users: DataFrame, items: DataFrame, k: int = 200,
                       exclude: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` items per user by dot product: ``(user_idx, item_idx, rank, score)``.

    ``users`` is ``(user_idx, vec array<double>)``, ``items`` ``(item_idx, vec)``.
    ``exclude`` (``user_idx, item_idx``) pairs are masked inside each block, so
    a user still gets k items when enough unexcluded ones exist.  Every user
    meets the longest vectors first, and then only the blocks that can still
    change the list (see :func:`blocks_in_reach`).
    """
    users, items = own_vectors(users), own_vectors(items)
    blocks = blocks_by_length(items, block_rows)
    nu = max(1, math.ceil(users.count() / block_rows))
    u = users.select("user_idx", "vec", F.pmod(F.xxhash64("user_idx"), F.lit(nu)).cast("int").alias("ub"))
    seen = None
    if exclude is not None:
        places = broadcast_if_small(blocks.select("item_idx", "ib"))
        seen = exclude.join(places, "item_idx").groupBy("user_idx", "ib").agg(F.collect_list("item_idx").alias("seen"))

    # Spread by id, as all user blocks may want the same few item blocks.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = blocks.repartition(tasks, "item_idx").select("*", F.explode(F.sequence(F.lit(0), F.lit(nu - 1))).alias("ub"))

    def meet(asked: DataFrame, met: DataFrame) -> DataFrame:
        if seen is not None:
            asked = asked.join(seen, ["user_idx", "ib"], "left")
        return asked.groupBy("ub", "ib").cogroup(met.groupBy("ub", "ib")).applyInPandas(_local_topk(k), _LOCAL_SCHEMA)

    found = meet(u.withColumn("ib", F.lit(0)), copies.where("ib = 0"))
    if not blocks.where("ib > 0").isEmpty():
        found = found.checkpoint()
        asked = blocks_in_reach(u, blocks, found, k).checkpoint()
        furthest = broadcast_if_small(asked.groupBy("ub").agg(F.max("ib").alias("furthest")))
        found = found.union(meet(asked, copies.join(furthest, "ub").where("ib between 1 and furthest").drop("furthest")))
    return topk(found, ["user_idx"], [F.col("score").desc(), F.col("item_idx").asc()], k)


def build_ivf_index(items: DataFrame, cells: int | None = None, seed: int = 42,
                    max_iter: int = 20) -> tuple[DataFrame, DataFrame]:
    """Cluster item vectors into cells: ``(cell, centroid)`` and ``(item_idx, cell)``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n_items = items.count()
    cells = cells or max(1, int(round(math.sqrt(n_items))))
    feats = items.select("item_idx", array_to_vector("vec").alias("features"))
    model = KMeans(k=cells, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cell").fit(feats)
    assigned = model.transform(feats).select("item_idx", F.col("cell").cast("int"))
    centers = [(c, [float(x) for x in v]) for c, v in enumerate(model.clusterCenters())]
    return items.sparkSession.createDataFrame(centers, "cell int, centroid array<double>"), assigned


def centroid_matrix(centroids: DataFrame) -> np.ndarray:
    """Centroids by cell number; there are about as many as the square root of the catalogue."""
    return np.array([r.centroid for r in centroids.orderBy("cell").collect()])


def cells_to_probe(users: DataFrame, items: DataFrame, centroids: DataFrame, assignments: DataFrame, k: int,
                   sample: int = RECALL_SAMPLE, recall: float = INDEX_RECALL, exclude: DataFrame | None = None) -> int:
    """How many cells a user has to probe to find the share ``recall`` of the exact top ``k``.

    Measured on ``sample`` users, chosen by a hash of their ids, against the whole catalogue.
    """
    asked = users.orderBy(F.xxhash64("user_idx"), "user_idx").limit(sample).select("user_idx", "vec").checkpoint()
    if exclude is not None:
        exclude = exclude.join(F.broadcast(asked.select("user_idx")), "user_idx", "left_semi")
    true = inner_product_topk(asked, items, k, exclude).join(assignments, "item_idx").groupBy("user_idx", "cell").count().toPandas()
    if true.empty:
        return 1
    vectors = {r.user_idx: r.vec for r in asked.collect()}
    scores = np.array([vectors[u] for u in true["user_idx"]]) @ centroid_matrix(centroids).T
    places = (scores >= np.take_along_axis(scores, true[["cell"]].to_numpy(), 1)).sum(axis=1)
    return int(np.quantile(np.repeat(places, true["count"]), recall, method="higher"))


def item_blocks(assignments: DataFrame, cells: int, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each cell: small cells share a block, a crowded one has several of its own."""
    sizes = np.zeros(cells, dtype=np.int64)
    for r in assignments.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    first, number, at, room = np.zeros(cells, dtype=np.int64), np.ones(cells, dtype=np.int64), 0, block_rows
    for cell, size in enumerate(sizes):
        if size > room and room < block_rows:
            at, room = at + 1, block_rows
        first[cell], number[cell] = at, max(1, math.ceil(size / block_rows))
        room -= size
        if room <= 0:
            at, room = at + number[cell], block_rows
    return first, number


def approx_inner_product_topk(users: DataFrame, items: DataFrame, centroids: DataFrame, assignments: DataFrame,
                              probes: int, k: int = 200, block_rows: int = INDEX_BLOCK_ROWS,
                              exclude: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user among those of the ``probes`` cells whose centroids score best, with exact scores.

    Users meet items in blocks of about ``block_rows`` vectors on either side,
    so neither a crowded nor a popular cell ends up in one task, and a user is
    copied once per block of items that holds probed cells.
    ``exclude`` (``user_idx, item_idx``) pairs are masked where they meet.
    """
    users, items = own_vectors(users), own_vectors(items)
    matrix = centroid_matrix(centroids)
    probes = min(probes, len(matrix))
    first, number = item_blocks(assignments, len(matrix), block_rows)
    block = np.arange((first + number).max())
    holds = ((block >= first[:, None]) & (block < (first + number)[:, None])).astype(np.float32)

    def choose(batches):
        for batch in batches:
            scores = np.vstack(batch["vec"].to_numpy()) @ matrix.T if len(batch) else np.zeros((0, len(matrix)))
            best = np.argpartition(-scores, probes - 1, axis=1)[:, :probes]
            probed = np.zeros(scores.shape, dtype=np.float32)
            np.put_along_axis(probed, best, 1, axis=1)
            yield batch.assign(cells=list(best.astype(np.int32)), blocks=[np.flatnonzero(met).astype(np.int32) for met in probed @ holds > 0])

    nu = max(1, math.ceil(users.count() / block_rows))
    asked = users.select("user_idx", "vec").mapInPandas(choose, "user_idx int, vec array<double>, cells array<int>, blocks array<int>")
    left = asked.select("user_idx", "vec", "cells", F.pmod(F.xxhash64("user_idx"), F.lit(nu)).cast("int").alias("ub"), F.explode("blocks").alias("ib"))
    # One row per cell, like the centroids.
    places = F.broadcast(users.sparkSession.createDataFrame(
        [(c, int(first[c]), int(number[c])) for c in range(len(matrix))], "cell int, first int, number int"))
    placed = assignments.join(places, "cell").select(
        "item_idx", "cell", (F.col("first") + F.pmod(F.xxhash64("item_idx"), F.col("number"))).cast("int").alias("ib"))
    if exclude is not None:
        seen = exclude.join(placed, "item_idx").groupBy("user_idx", "ib").agg(F.collect_list("item_idx").alias("seen"))
        left = left.join(seen, ["user_idx", "ib"], "left")
    right = items.join(placed, "item_idx").select("item_idx", "vec", "cell", "ib", F.explode(F.sequence(F.lit(0), F.lit(nu - 1))).alias("ub"))
    local = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(_local_topk(k), _LOCAL_SCHEMA)
    return topk(local, ["user_idx"], [F.col("score").desc(), F.col("item_idx").asc()], k)
