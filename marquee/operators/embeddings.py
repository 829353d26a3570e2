"""Embedding tables trained block by block.

A two-tower model here is two embedding tables (users and items) and no
hidden layers: a pair's score is the dot product of its two vectors.  The
tables are DataFrames, one row per id, so they grow with the data and never
pass through the driver.

Users and items are dealt into equally many blocks.  In each step every user
block meets one item block, together with the pairs between the two, and one
task per meeting takes many small gradient steps on them.  No two tasks touch
the same vector, so nothing has to be averaged.  After as many steps as there
are blocks, every user block has met every item block: that is a round.  The
tables are checkpointed after each step.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

USER, ITEM, PAIR, LOSS = range(4)
# One task holds about so many ids of either side, and pairs between them.
BLOCK_IDS = 100_000
BLOCK_PAIRS = 1_000_000
MIN_BLOCKS = 4

VECTORS = "side int, id int, block int, vec array<double>, scale double"


def starting_vectors(ids: DataFrame, side: int, dim: int, blocks: int, seed: int) -> DataFrame:
    """``ids (id)`` with a small random vector each, drawn by hashing, and their block."""
    def coordinate(d):
        return (F.pmod(F.xxhash64(F.lit(seed), F.lit(side), "id", d), F.lit(1 << 30)) / float(1 << 29) - 1) * F.lit(0.17)
    return ids.select(F.lit(side).alias("side"), "id", block_of("id", side, blocks, seed).alias("block"),
                      F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), coordinate).alias("vec"), F.lit(0.0).alias("scale"))


def block_of(column: str, side: int, blocks: int, seed: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(side), F.col(column)), F.lit(blocks)).cast("int")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def move_rows(vectors: np.ndarray, scale: np.ndarray, ids: np.ndarray, slopes: np.ndarray, lr: float) -> None:
    """One AdaGrad step with a learning rate per row; ``scale`` sums the rows' squared slopes so far."""
    moved, place = np.unique(ids, return_inverse=True)
    total = np.zeros((len(moved), slopes.shape[1]))
    np.add.at(total, place, slopes)
    scale[moved] += (total ** 2).mean(axis=1)
    vectors[moved] -= lr * total / np.sqrt(scale[moved] + 1e-8)[:, None]


def descend(users: np.ndarray, items: np.ndarray, user_scale: np.ndarray, item_scale: np.ndarray, pairs: np.ndarray,
            negatives: int, passes: int, batch: int, lr: float, decay: float, rng: np.random.Generator) -> float:
    """Change the vectors in place so that ``pairs`` outscore items drawn at random; returns the sum of the last pass's losses.

    The loss of a pair is ``-log sigmoid(u.i)`` minus the mean of ``log sigmoid(-u.n)``
    over ``negatives`` items ``n`` that its batch shares.
    """
    loss = 0.0
    for _ in range(passes):
        loss = 0.0
        for part in np.array_split(rng.permutation(len(pairs)), math.ceil(len(pairs) / batch)):
            a, b = pairs[part].T
            drawn = rng.integers(len(items), size=negatives)
            u, i, n = users[a], items[b], items[drawn]
            near, far = (u * i).sum(axis=1), u @ n.T
            loss += np.logaddexp(0, -near).sum() + np.logaddexp(0, far).mean(axis=1).sum()
            pull, push = -_sigmoid(-near)[:, None], _sigmoid(far) / negatives
            move_rows(users, user_scale, a, pull * i + push @ n + decay * u, lr)
            move_rows(items, item_scale, np.concatenate([b, drawn]), np.concatenate([pull * u + decay * i, push.T @ u]), lr)
    return float(loss)


def fit_embeddings(pairs: DataFrame, dim: int = 64, negatives: int = 64, rounds: int = 2, passes: int = 8, lr: float = 0.1,
                   batch: int = 256, decay: float = 0.05, seed: int = 42, blocks: int | None = None):
    """Fit user and item tables so positive pairs outscore uniformly sampled negatives.

    ``pairs`` is ``(user_idx, item_idx)``; the universe is the ids in it.  In
    each meeting of two blocks their pairs are gone through ``passes`` times.
    Returns ``(users, items, losses)``: ``(user_idx, vec)``, ``(item_idx, vec)``
    and a list of mean loss per round (about 1.39 if nothing is learned).
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select(F.col("user_idx").cast("int"), F.col("item_idx").cast("int")).distinct().checkpoint()
    users, items = (pairs.select(F.col(c).alias("id")).distinct() for c in ("user_idx", "item_idx"))
    n_pairs = pairs.count()
    blocks = blocks or max(MIN_BLOCKS, math.ceil(max(users.count(), items.count()) / BLOCK_IDS),
                           math.ceil(math.sqrt(n_pairs / BLOCK_PAIRS)))
    vectors = starting_vectors(users, USER, dim, blocks, seed).union(starting_vectors(items, ITEM, dim, blocks, seed)).checkpoint()
    # Where a pair's two blocks meet: the task is that of the user block, the step follows from the item block.
    user_block = block_of("user_idx", USER, blocks, seed)
    met = pairs.select("user_idx", "item_idx", user_block.alias("task"), F.pmod(
        block_of("item_idx", ITEM, blocks, seed) - user_block, F.lit(blocks)).alias("step")).checkpoint()

    def meeting(round_: int, step: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            sides = {side: part.sort_values(["id", "other"]) for side, part in rows.groupby("side")}
            trained = PAIR in sides
            loss = 0.0
            if trained:
                u, i, p = sides[USER], sides[ITEM], sides[PAIR]
                tables = [np.stack(u["vec"]), np.stack(i["vec"]), u["scale"].to_numpy(copy=True), i["scale"].to_numpy(copy=True)]
                places = np.stack([np.searchsorted(u["id"], p["id"]), np.searchsorted(i["id"], p["other"])], axis=1)
                rng = np.random.default_rng([seed, round_, step, int(rows["task"].iloc[0])])
                loss = descend(*tables, places, negatives, passes, batch, lr, decay, rng)
                sides = {USER: u.assign(vec=list(tables[0]), scale=tables[2]), ITEM: i.assign(vec=list(tables[1]), scale=tables[3])}
            done = pd.DataFrame({"side": [LOSS], "id": [0], "block": [0], "vec": [[]], "scale": [loss]})
            return pd.concat([*(part[done.columns] for side, part in sides.items() if side != PAIR), done])
        return run

    losses = []
    for round_ in range(rounds):
        loss = 0.0
        for step in range(blocks):
            task = F.when(F.col("side") == USER, F.col("block")).otherwise(F.pmod(F.col("block") - step, F.lit(blocks)))
            rows = vectors.select(task.alias("task"), "side", "id", F.lit(0).alias("other"), "block", "vec", "scale").union(
                met.where(F.col("step") == step).select("task", F.lit(PAIR), "user_idx", "item_idx", F.lit(0),
                                                         F.lit(None).cast("array<double>"), F.lit(0.0)))
            moved = rows.repartition(blocks, "task").groupBy("task").applyInPandas(meeting(round_, step), VECTORS).checkpoint()
            loss += moved.where(F.col("side") == LOSS).agg(F.sum("scale")).first()[0] or 0.0
            vectors = moved.where(F.col("side") != LOSS)
        losses.append(loss / n_pairs if n_pairs else float("nan"))
    # Fresh aliases give each table its own column identities.
    return *(vectors.where(F.col("side") == side).select(F.col("id").alias(name), F.col("vec").alias("vec"))
             for side, name in ((USER, "user_idx"), (ITEM, "item_idx"))), losses


class MissingVectorError(ValueError):
    """Some requested ids have no learned vector."""


def export_vectors(vectors: DataFrame, ids: DataFrame, key: str, kind: str, examples: int = 5) -> DataFrame:
    """Vectors of ``ids``; fails naming up to ``examples`` ids that have none."""
    wanted = ids.select(key).distinct()
    missing = wanted.join(vectors.select(key), key, "left_anti")
    sample = [r[0] for r in missing.orderBy(key).limit(examples).collect()]
    if sample:
        total = missing.count()
        raise MissingVectorError(f"{total} {kind} id(s) have no vector, e.g. {sample}")
    return vectors.join(wanted, key, "left_semi")
