"""Offline quality metrics: recall, NDCG and ROC AUC as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import dcg_gain, ideal_dcg
from marquee.operators.joins import user_side
from marquee.operators.ordinal import with_running_sum

DEFAULT_KS = (10, 20, 50)


def _ks(ks) -> F.Column:
    return F.explode(F.array(*[F.lit(int(k)) for k in ks]))


def user_metrics(recs: DataFrame, truth: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """Per (truth user, k): hits, recall, NDCG and NDCG against the hits found.

    ``recs`` is ``(user_idx, item_idx, rank)``, ``truth`` ``(user_idx, item_idx)``.
    A user's truth meets the user's recommendations as one row, so lists that
    are dealt by user stay where they are, and only hits are joined by item.
    """
    truth = truth.select("user_idx", "item_idx").distinct()
    relevant = truth.groupBy("user_idx").agg(F.collect_set("item_idx").alias("_relevant"))
    hits = recs.select("user_idx", "item_idx", "rank").join(user_side(relevant), "user_idx").where(
        F.array_contains("_relevant", F.col("item_idx"))).drop("_relevant")
    found = truth.join(hits, ["user_idx", "item_idx"], "left")
    per_k = found.select("user_idx", "rank", _ks(ks).alias("k"))
    hit = F.col("rank").isNotNull() & (F.col("rank") <= F.col("k"))
    agg = per_k.groupBy("user_idx", "k").agg(
        F.count(F.lit(1)).alias("n_truth"),
        F.count_if(hit).alias("hits"),
        F.sum(F.when(hit, dcg_gain("rank")).otherwise(F.lit(0.0))).alias("dcg"),
    )
    ideal = ideal_dcg(F.least(F.col("n_truth"), F.col("k")))
    found_ideal = ideal_dcg(F.col("hits"))
    return agg.select(
        "user_idx", F.col("k").cast("int").alias("k"), F.col("hits").cast("long").alias("hits"),
        (F.col("hits") / F.col("n_truth")).alias("recall"),
        F.when(ideal > 0, F.col("dcg") / ideal).otherwise(F.lit(0.0)).alias("ndcg"),
        F.when(F.col("hits") > 0, F.col("dcg") / found_ideal).otherwise(F.lit(0.0)).alias("ndcg_found"),
    )


def mean_metrics(per_user: DataFrame, keys=("k",)) -> DataFrame:
    """Mean recall and NDCG per ``keys`` with the number of users evaluated."""
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users_evaluated"),
        F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"))


def next_item_metrics(recs: DataFrame, targets: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """Hit rate and NDCG of each user's single target, over users with recs and a target."""
    users = recs.select("user_idx").distinct()
    pop = targets.select("user_idx", F.col("target").alias("item_idx")).join(users, "user_idx", "left_semi")
    return mean_metrics(user_metrics(recs, pop, ks)).select(
        "k", "users_evaluated", "recall", "ndcg")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC with ties counting one half: ``(auc, positives, negatives)``.

    Rows are grouped by distinct score; a prefix sum of negatives over the
    sorted scores (without a single-partition window) gives, for each score,
    the negatives ranked below it.  0.0 when either class is empty.
    """
    by_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    below = with_running_sum(by_score, ["s"], "neg", "neg_below")
    wins = below.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("w"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return wins.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("w") / (F.col("positives").cast("double") * F.col("negatives")))
        .otherwise(F.lit(0.0)).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))
