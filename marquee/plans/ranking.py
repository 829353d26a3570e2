"""Training tables and the learned ranker.

Pair features join per-user and per-item feature tables to candidate pairs;
missing values become 0.  The ranker is a set of boosted trees over a locked
feature order, stored with its fit statistics.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.boosting import BoostedTrees, fit_boosted_trees, from_frame, probability
from marquee.operators.joins import item_side, user_side
from marquee.plans.blending import Retrievers, prior_candidates, retrievers
from marquee.plans.evaluation import EVAL_CTE
from marquee.plans.features import genre_affinity_v1_table, popularity_bucket_table
from marquee.sources.eventlog import write_once
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_stored

USER4 = ["user_interactions", "user_conf_sum", "user_conf_decay_sum", "user_days_since_last"]
ITEM4 = ["item_interactions", "item_conf_sum", "item_conf_decay_sum", "item_days_since_last"]

# Locked feature orders of the ranker presets.
FEATURES_V1 = ["pop_bucket", "user_genre_aff", "item_pop_conf", "item_genre_count"]
FEATURES_V2 = USER4 + ITEM4 + ["item_genre_count", "user_item_genre_aff", "user_item_genre_aff_decay"]
FEATURES_V3 = ["blend_score", "has_tt", "has_seq", "has_v2"] + USER4 + ITEM4
FEATURES_V4 = (["blend_score", "has_tt", "has_seq", "has_v2", "short_term_boost", "sess_hot", "sess_warm",
                "sess_cold"] + USER4 + ITEM4)

# Boosted-tree presets: learning rate, trees, minimum rows per leaf; depth 6, seed 42.
PRESETS = {
    "v1": {"features": FEATURES_V1, "step": 0.06, "trees": 200, "min_leaf": 20},
    "v2": {"features": FEATURES_V2, "step": 0.05, "trees": 250, "min_leaf": 20},
    "v3_val": {"features": FEATURES_V3, "step": 0.08, "trees": 250, "min_leaf": 20},
    "v3_test": {"features": FEATURES_V3, "step": 0.08, "trees": 200, "min_leaf": 20},
    "v4_val": {"features": FEATURES_V4, "step": 0.08, "trees": 250, "min_leaf": 50},
    "v4_test": {"features": FEATURES_V4, "step": 0.05, "trees": 200, "min_leaf": 20},
}


def with_genre_means(pairs: DataFrame, item_genres: DataFrame, affinity: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add the mean over the item's genres of the user's affinity columns; missing counts 0, no genres gives 0.

    ``cols`` maps columns of ``affinity`` to the added ones.  A user's
    affinities are one map and an item's genres one list, so pairs stay single rows.
    """
    genres = item_genres.groupBy("item_idx").agg(F.sort_array(F.collect_set("genre")).alias("_genres"))
    users = affinity.groupBy("user_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", F.struct(*cols)))).alias("_affinity"))
    rows = pairs.join(item_side(genres), "item_idx", "left").join(user_side(users), "user_idx", "left")

    def mean(column: str):
        total = F.aggregate("_genres", F.lit(0.0), lambda sum_, genre: sum_ + F.coalesce(
            F.try_element_at("_affinity", genre)[column], F.lit(0.0)))
        return F.coalesce(total / F.size("_genres"), F.lit(0.0))

    return rows.withColumns({name: mean(column) for column, name in cols.items()}).drop("_genres", "_affinity")


AFFINITY_MEANS = {"user_genre_aff": "user_item_genre_aff", "user_genre_aff_decay": "user_item_genre_aff_decay"}


def pair_genre_affinity_rows(r: Retrievers, pairs: DataFrame) -> DataFrame:
    return with_genre_means(pairs.select("user_idx", "item_idx"), r.store.item_genres, r.store.genre_affinity, AFFINITY_MEANS)


def item_genre_counts(r: Retrievers) -> DataFrame:
    return r.store.item_genres.groupBy("item_idx").agg(F.first("item_genre_count").alias("item_genre_count"))


def pair_features_v1_rows(r: Retrievers, pairs: DataFrame) -> DataFrame:
    pop = popularity_bucket_table(r.train).select("item_idx", "pop_bucket", "item_pop_conf")
    items = item_side(pop.join(item_genre_counts(r), "item_idx", "full"))
    out = with_genre_means(pairs.select("user_idx", "item_idx"), r.store.item_genres, genre_affinity_v1_table(r.train, r.store.item_genres),
                           {"user_genre_aff": "mean_aff"}).join(items, "item_idx", "left")
    return out.select("user_idx", "item_idx",
                      F.coalesce("pop_bucket", F.lit(0)).cast("int").alias("pop_bucket"),
                      F.col("mean_aff").alias("user_genre_aff"),
                      F.coalesce("item_pop_conf", F.lit(0.0)).alias("item_pop_conf"),
                      F.coalesce("item_genre_count", F.lit(0)).cast("double").alias("item_genre_count"))


def with_user_item_features(r: Retrievers, pairs: DataFrame) -> DataFrame:
    """Attach USER4 and ITEM4, null where there are none."""
    return pairs.join(item_side(r.store.item_features.select("item_idx", *ITEM4)), "item_idx", "left").join(
        user_side(r.store.user_features.select("user_idx", *USER4)), "user_idx", "left")


def pair_features_v2_rows(r: Retrievers, pairs: DataFrame) -> DataFrame:
    out = with_user_item_features(r, pair_genre_affinity_rows(r, pairs)).join(item_side(item_genre_counts(r)), "item_idx", "left")
    return out.select("user_idx", "item_idx",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES_V2])


def sample_pairs(train: DataFrame, pop: DataFrame, negatives: int = 2, min_conf: float = 0.1,
                 pool: int = 5000, max_pos: int = 50, seed: int = 42, draws: int = 20) -> DataFrame:
    """Positives plus up to ``negatives`` popular negatives drawn per positive.

    Up to ``max_pos`` positives per user (chosen by a seeded hash).  Negatives
    are drawn with replacement from the ``pool`` items with the largest
    confidence sums by hashing (seed, user, positive, draw) to a pool slot;
    draws hitting one of the user's positives are rejected, and the first
    ``negatives`` surviving draws of at most ``draws`` are kept.  A user's
    positives are one row, where all draws are made and judged; the pool is
    bounded by its parameter, so it is a constant of the plan.
    """
    def hashed(*keys) -> Column:
        return F.xxhash64(F.lit(seed), "user_idx", *keys)

    slots = [str(r.item_idx) for r in pop.where(F.col("pop_rank") <= pool).orderBy("pop_rank").select("item_idx").collect()]
    drawable = F.split(F.lit(",".join(slots)), ",").cast("array<int>")
    users = train.where(F.col("confidence") >= min_conf).groupBy("user_idx").agg(F.collect_set("item_idx").alias("positives"))
    by_hash = F.sort_array(F.transform("positives", lambda i: F.struct(hashed(i).alias("h"), i.alias("item_idx"))))
    used = users.select("user_idx", "positives", F.explode(F.slice(by_hash, 1, max_pos)["item_idx"]).alias("item_idx"))
    drawn = F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), lambda draw: F.get(
        drawable, F.pmod(hashed("item_idx", draw), F.lit(max(1, len(slots)))).cast("int")))
    kept = F.slice(F.filter(drawn, lambda i: ~F.array_contains("positives", i)), 1, negatives)

    def labelled(label: int):
        return lambda i: F.struct(i.alias("item_idx"), F.lit(label).alias("label"))

    rows = used.select("user_idx", F.explode(F.concat(
        F.array(labelled(1)(F.col("item_idx"))), F.transform(kept, labelled(0)))).alias("r")).select("user_idx", "r.*")
    return rows.join(item_side(pop.select("item_idx", "pop_bucket")), "item_idx", "left").select(
        "user_idx", "item_idx", "label", F.coalesce("pop_bucket", F.lit(4)).alias("pop_bucket"))


@dataclass(frozen=True)
class Ranker:
    """Fitted trees and the order of the features that they read."""

    trees: BoostedTrees
    features: list[str]


def fit_ranker(df: DataFrame, features: list[str], step: float = 0.08, trees: int = 250,
               min_leaf: int = 20, depth: int = 6, seed: int = 42, label: str = "label") -> Ranker:
    """Pointwise boosted-tree classifier over ``features`` in the given order."""
    return Ranker(fit_boosted_trees(df, features, label, trees, step, min_leaf, depth, seed), list(features))


def positive_probability(model: Ranker, df: DataFrame, name: str = "ranker_score") -> DataFrame:
    return df.withColumn(name, probability(model.trees, model.features))


def save_ranker(spark: SparkSession, model: Ranker, stats: dict, path: str) -> None:
    """Store the trees and a JSON metadata file with the locked feature order."""
    folder = f"model-{uuid.uuid4().hex}"
    model.trees.frame(spark).coalesce(1).write.parquet(os.path.join(path, folder))
    meta = {"features": model.features, "folder": folder, **stats}
    meta_row = spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1)
    write_once(meta_row.write, os.path.join(path, "meta"), "text")


def ranker_exists(spark: SparkSession, path: str) -> bool:
    """Whether a ranker was stored completely at ``path``; its metadata is written last."""
    return read_stored(spark, os.path.join(path, "meta"), "text") is not None


def load_ranker(spark: SparkSession, path: str) -> tuple[Ranker, dict]:
    meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
    return Ranker(from_frame(spark.read.parquet(os.path.join(path, meta["folder"]))), meta["features"]), meta


def fit_stats(fitted: DataFrame, held_out: DataFrame, model: Ranker, seed: int = 42) -> dict:
    """AUC on held-out rows (NaN unless they have both labels), and size and positive rate of the fitted rows."""
    from marquee.operators.metrics import roc_auc

    auc = roc_auc(positive_probability(model, held_out), "ranker_score").first()
    counts = fitted.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("rate")).first()
    return {"auc": float("nan") if auc is None or auc.auc is None else float(auc.auc), "rows": int(counts.n),
            "positive_rate": float(counts.rate or 0.0), "seed": seed, "feature_count": len(model.features)}


# Jobs over a root folder.

def pair_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    return pair_genre_affinity_rows(r, prior_candidates(r))


def pair_features_v1(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    return pair_features_v1_rows(r, prior_candidates(r))


def pair_features_v2(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    return pair_features_v2_rows(r, prior_candidates(r))


def sample_training_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    r = retrievers(spark, root)
    return store(sample_pairs(r.train, popularity_bucket_table(r.train)), output_folder(spark, out, "ranking"), "training_pairs")


PAIRS_CTE = EVAL_CTE + """,
pairs AS (SELECT user_idx, item_idx FROM prior),
pair_genre_aff AS (
    SELECT p.user_idx, p.item_idx,
           coalesce(avg(coalesce(a.user_genre_aff, 0.0)), 0.0) AS user_item_genre_aff,
           coalesce(avg(coalesce(a.user_genre_aff_decay, 0.0)), 0.0) AS user_item_genre_aff_decay
    FROM pairs p LEFT JOIN item_genres g USING (item_idx)
    LEFT JOIN genre_affinity a ON a.user_idx = p.user_idx AND a.genre = g.genre
    GROUP BY 1, 2
),
genre_counts AS (SELECT DISTINCT item_idx, item_genre_count FROM item_genres)
"""
PAIR_GENRE_AFFINITY_SQL = "WITH " + PAIRS_CTE + """
SELECT user_idx, item_idx,
       CASE WHEN EXISTS (SELECT 1 FROM item_genres g WHERE g.item_idx = p.item_idx) THEN user_item_genre_aff ELSE 0.0 END
           AS user_item_genre_aff,
       CASE WHEN EXISTS (SELECT 1 FROM item_genres g WHERE g.item_idx = p.item_idx) THEN user_item_genre_aff_decay
            ELSE 0.0 END AS user_item_genre_aff_decay
FROM pair_genre_aff p"""
PAIR_FEATURES_V1_SQL = "WITH " + PAIRS_CTE + """,
v1aff AS (
    SELECT p.user_idx, p.item_idx, avg(coalesce(a.user_genre_aff, 0.0)) AS user_genre_aff
    FROM pairs p JOIN item_genres g USING (item_idx)
    LEFT JOIN genre_affinity_v1 a ON a.user_idx = p.user_idx AND a.genre = g.genre
    GROUP BY 1, 2
)
SELECT p.user_idx, p.item_idx, CAST(coalesce(b.pop_bucket, 0) AS INTEGER) AS pop_bucket,
       coalesce(v.user_genre_aff, 0.0) AS user_genre_aff, coalesce(b.item_pop_conf, 0.0) AS item_pop_conf,
       CAST(coalesce(c.item_genre_count, 0) AS DOUBLE) AS item_genre_count
FROM pairs p LEFT JOIN popularity_buckets b USING (item_idx) LEFT JOIN v1aff v USING (user_idx, item_idx)
LEFT JOIN genre_counts c USING (item_idx)"""
PAIR_FEATURES_V2_SQL = "WITH " + PAIRS_CTE + """
SELECT p.user_idx, p.item_idx,
       CAST(coalesce(u.user_interactions, 0) AS DOUBLE) AS user_interactions,
       coalesce(u.user_conf_sum, 0.0) AS user_conf_sum, coalesce(u.user_conf_decay_sum, 0.0) AS user_conf_decay_sum,
       coalesce(u.user_days_since_last, 0.0) AS user_days_since_last,
       CAST(coalesce(i.item_interactions, 0) AS DOUBLE) AS item_interactions,
       coalesce(i.item_conf_sum, 0.0) AS item_conf_sum, coalesce(i.item_conf_decay_sum, 0.0) AS item_conf_decay_sum,
       coalesce(i.item_days_since_last, 0.0) AS item_days_since_last,
       CAST(coalesce(c.item_genre_count, 0) AS DOUBLE) AS item_genre_count,
       CASE WHEN c.item_idx IS NULL THEN 0.0 ELSE coalesce(a.user_item_genre_aff, 0.0) END AS user_item_genre_aff,
       CASE WHEN c.item_idx IS NULL THEN 0.0 ELSE coalesce(a.user_item_genre_aff_decay, 0.0) END
           AS user_item_genre_aff_decay
FROM pairs p LEFT JOIN user_features u USING (user_idx) LEFT JOIN item_features i USING (item_idx)
LEFT JOIN genre_counts c USING (item_idx) LEFT JOIN pair_genre_aff a USING (user_idx, item_idx)"""
