"""Learned retrievers: two-tower embeddings and the recurrent next-item model.

Both are fitted on Spark (see :mod:`marquee.operators.embeddings` and
:mod:`marquee.operators.recurrent`) and produce ranked candidate lists per
user in the common ``(user_idx, item_idx, rank, score)`` shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import recurrent
from marquee.operators.embeddings import export_vectors, fit_embeddings
from marquee.operators.recurrent import Recurrent
from marquee.operators.topk import topk
from marquee.operators.vectors import inner_product_topk
from marquee.plans.prep import Prepared, prepare
from marquee.plans.retrieval import indexed_topk
from marquee.plans.sequences import MAX_LEN, active_universe_rows, holdout_sequence_rows, next_item_example_rows
from marquee.sources.outputs import output_folder, store

# Width of the two-tower vectors.
TT_DIM = 64
# Users and items of the bounded training set whose vectors are exported.
TT_USERS, TT_ITEMS = 50000, 30000
# Recurrent model defaults: embedding width, hidden width, epochs, passes that a
# block makes in each, mini-batch rows, and the rates of the GRU and of the items.
SEQ_DIM, SEQ_HIDDEN, SEQ_EPOCHS, SEQ_PASSES, SEQ_BATCH, SEQ_LR, SEQ_ITEM_LR = 64, 128, 2, 2, 256, 0.003, 0.03


@dataclass
class TwoTower:
    users: DataFrame   # user_idx, vec
    items: DataFrame   # item_idx, vec
    losses: list


def two_tower_pairs(prepared: Prepared, users: int = TT_USERS, items: int = TT_ITEMS, recent: int = 0) -> DataFrame:
    """Train rows of the active universe; with ``recent`` only each user's newest so many."""
    universe = active_universe_rows(prepared.interactions, users, items).where(F.col("split") == "train")
    keyed = prepared.train.select("user_idx", "item_idx", "user_time_rank").join(
        universe.select("user_idx", "item_idx"), ["user_idx", "item_idx"], "left_semi")
    newest = topk(keyed, ["user_idx"], [F.col("user_time_rank").desc()], recent if recent > 0 else None)
    return newest.select("user_idx", "item_idx")


def fit_two_tower_model(prepared: Prepared, pairs: DataFrame | None = None, dim: int = TT_DIM, seed: int = 42) -> TwoTower:
    """Vectors of all ids in ``pairs``; by default in the whole train split, so that every train user has one."""
    if pairs is None:
        pairs = prepared.train.select("user_idx", "item_idx").distinct()
    return TwoTower(*fit_embeddings(pairs, dim, seed=seed))


def two_tower_topk(model: TwoTower, seen: DataFrame | None, k: int = 200) -> DataFrame:
    """Top ``k`` items per user with a vector by dot product, ``seen`` pairs removed."""
    return inner_product_topk(model.users, model.items, k, exclude=seen).select(
        "user_idx", "item_idx", "rank", "score")


def embedding_table(model: TwoTower) -> DataFrame:
    return model.users.select(F.lit("user").alias("kind"), F.col("user_idx").alias("idx"), "vec").unionByName(
        model.items.select(F.lit("item").alias("kind"), F.col("item_idx").alias("idx"), "vec"))


# Recurrent model.

@dataclass
class SequenceModel:
    weights: Recurrent
    width: int
    report: list   # (epoch, train_loss, val_loss, train_rows, val_rows)


def fit_sequence(prepared: Prepared, dim: int = SEQ_DIM, hidden: int = SEQ_HIDDEN, epochs: int = SEQ_EPOCHS,
                 passes: int = SEQ_PASSES, batch: int = SEQ_BATCH, lr: float = SEQ_LR, item_lr: float = SEQ_ITEM_LR,
                 seed: int = 42, width: int = MAX_LEN) -> SequenceModel:
    """Fit on next-item examples of the train split; validation loss per epoch on the val targets.

    The weights after the last epoch are kept, whatever the validation loss.
    """
    train = next_item_example_rows(prepared.train, width).checkpoint()
    val = holdout_sequence_rows(prepared.train, prepared.val, width).checkpoint()
    model = recurrent.starting_model(prepared.items.select("item_idx"), dim, hidden, seed)
    rows, report = train.count(), []
    for epoch in range(epochs):
        model, loss = recurrent.averaged_round(model, train, passes, batch, lr, item_lr, seed + epoch)
        report.append((epoch + 1, loss, *recurrent.mean_loss(model, val), rows))
    return SequenceModel(model, width, [(epoch, loss, val_loss, rows, n) for epoch, loss, val_loss, n, rows in report])


def sequence_topk(model: SequenceModel, prepared: Prepared, k: int = 200, index_path: str | None = None) -> DataFrame:
    """Top ``k`` next items per user after their newest train items, found through an index of the items.

    Train items come after all others and only fill up lists that would be
    shorter than ``k``.  ``score`` is the softmax over the list.
    """
    spark = prepared.train.sparkSession
    seen = prepared.train.select("user_idx", "item_idx").distinct()
    users = recurrent.query_vectors(model.weights, holdout_sequence_rows(prepared.train, prepared.val, model.width)).checkpoint()
    items = recurrent.item_heads(model.weights)
    fresh = indexed_topk(users, items, k, output_folder(spark, index_path, "sequence-index"), exclude=seen).select(
        "user_idx", "item_idx", "score", F.lit(0).alias("old")).checkpoint()
    full = fresh.groupBy("user_idx").count().where(F.col("count") >= k)
    short = users.join(full, "user_idx", "left_anti").withColumnRenamed("vec", "state")
    old = seen.join(short, "user_idx").join(items, "item_idx").select(
        "user_idx", "item_idx", recurrent.dot("state", "vec").alias("score"), F.lit(1).alias("old"))
    best = topk(fresh.union(old), ["user_idx"], [F.col("old"), F.col("score").desc(), F.col("item_idx")], k)
    user = Window.partitionBy("user_idx")
    share = F.exp(F.col("score") - F.max("score").over(user))
    return best.withColumn("score", share).withColumn("score", F.col("score") / F.sum("score").over(user)).select(
        "user_idx", "item_idx", "rank", "score")


# Jobs over a root folder.

def fit_two_tower(spark: SparkSession, root: str) -> DataFrame:
    """Learned vectors of the active universe: ``(kind, idx, vec)`` for users and items."""
    prepared = prepare(spark, root)
    return embedding_table(fit_two_tower_model(prepared, two_tower_pairs(prepared)))


def export_embeddings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vectors for every user and item of the two-tower training set; fails naming ids without one."""
    prepared = prepare(spark, root)
    pairs = two_tower_pairs(prepared)
    model = fit_two_tower_model(prepared, pairs)
    users = export_vectors(model.users, pairs, "user_idx", "user")
    items = export_vectors(model.items, pairs, "item_idx", "item")
    table = users.select(F.lit("user").alias("kind"), F.col("user_idx").alias("idx"), "vec").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("item_idx").alias("idx"), "vec"))
    return store(table, output_folder(spark, out, "embeddings"), "embeddings")


def two_tower_candidates(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    prepared = prepare(spark, root)
    return two_tower_topk(fit_two_tower_model(prepared), prepared.train.select("user_idx", "item_idx"), k)


def fit_sequence_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit the recurrent model, store the last epoch's weights, report loss per epoch."""
    model = fit_sequence(prepare(spark, root))
    target = output_folder(spark, path, "sequence-model")
    recurrent.save_model(model.weights, target)
    return spark.createDataFrame(
        [(e, tl, vl, tr, vr, target) for e, tl, vl, tr, vr in model.report],
        "epoch int, train_loss double, val_loss double, train_rows long, val_rows long, model_path string")


def sequence_candidates(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    prepared = prepare(spark, root)
    return sequence_topk(fit_sequence(prepared), prepared, k)
