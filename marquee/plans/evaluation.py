"""Holdout truth, labels, splits of labelled rows and offline metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics, splits
from marquee.operators.joins import user_side
from marquee.plans.blending import BLEND_CTE, prior_candidates, retrievers
from marquee.plans.prep import prepare
from marquee.plans.sequences import holdout_sequence_rows
from marquee.plans.retrieval import item_knn, item_neighbor_table, popular_candidates


def truth_rows(test: DataFrame) -> DataFrame:
    """Relevant items per user: holdout rows with positive confidence."""
    return test.where(F.col("confidence") > 0).select("user_idx", "item_idx").distinct()


def label_rows(cands: DataFrame, truth: DataFrame) -> DataFrame:
    """``label`` 1 when (user, item) is in the truth, else 0; truth not retrieved adds no row."""
    relevant = truth.groupBy("user_idx").agg(F.collect_set("item_idx").alias("_relevant"))
    return cands.join(user_side(relevant), "user_idx", "left").withColumn(
        "label", F.coalesce(F.array_contains("_relevant", F.col("item_idx")), F.lit(False)).cast("int")).drop("_relevant")


def labelled_prior_candidates(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    return label_rows(prior_candidates(r), truth_rows(r.prepared.test)).select(
        "user_idx", "item_idx", "rank", "label")


# Jobs over a root folder.

def holdout_truth(spark: SparkSession, root: str) -> DataFrame:
    return truth_rows(prepare(spark, root).test)


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    return labelled_prior_candidates(spark, root)


def stratified_split(spark: SparkSession, root: str, frac: float = 0.2, seed: int = 42) -> DataFrame:
    return splits.stratified_split(labelled_prior_candidates(spark, root), frac, seed).select(
        "user_idx", "item_idx", "label", "part")


def prefix_split(spark: SparkSession, root: str, frac: float = 0.8) -> DataFrame:
    return splits.prefix_split(labelled_prior_candidates(spark, root), ["user_idx", "rank"], frac).select(
        "user_idx", "item_idx", "label", "part")


def user_hash_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.user_hash_split(labelled_prior_candidates(spark, root)).select(
        "user_idx", "item_idx", "label", "part")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the reciprocal candidate position as a score over labelled candidates."""
    rows = labelled_prior_candidates(spark, root).withColumn("score", F.lit(1.0) / F.col("rank"))
    return metrics.roc_auc(rows)


def user_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepare(spark, root)
    recs = item_knn(prepared.train, item_neighbor_table(prepared.train).checkpoint(), 50)
    return metrics.user_metrics(recs, truth_rows(prepared.test))


def next_item_evaluation(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepare(spark, root)
    recs = item_knn(prepared.train, item_neighbor_table(prepared.train).checkpoint(), 50)
    return metrics.next_item_metrics(recs, holdout_sequence_rows(prepared.train, prepared.val))


def compare_models(models: list[tuple[str, DataFrame]], truth: DataFrame, ks=metrics.DEFAULT_KS) -> DataFrame:
    """Mean recall and NDCG per (model, k) over the users with truth."""
    per_model = [metrics.user_metrics(recs, truth, ks).withColumn("model", F.lit(name)) for name, recs in models]
    return metrics.mean_metrics(reduce(DataFrame.unionByName, per_model), ("model", "k")).select(
        "model", "k", "users_evaluated", "recall", "ndcg")


def compare_baselines(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepare(spark, root)
    train = prepared.train
    return compare_models([
        ("popular", popular_candidates(train, 50)),
        ("item_knn", item_knn(train, item_neighbor_table(train).checkpoint(), 50)),
    ], truth_rows(prepared.test))


EVAL_CTE = BLEND_CTE + """,
truth AS (SELECT DISTINCT user_idx, item_idx FROM test WHERE confidence > 0),
labelled AS (
    SELECT p.user_idx, p.item_idx, p.rank, CASE WHEN t.user_idx IS NULL THEN 0 ELSE 1 END AS label
    FROM prior p LEFT JOIN truth t USING (user_idx, item_idx)
),
ks AS (SELECT unnest([10, 20, 50]) AS k),
knn_user_metrics AS (
    SELECT user_idx, k, hits, hits / n AS recall,
           CASE WHEN ideal > 0 THEN dcg / ideal ELSE 0.0 END AS ndcg,
           CASE WHEN hits > 0 THEN dcg / found_ideal ELSE 0.0 END AS ndcg_found
    FROM (
        SELECT t.user_idx, ks.k, count(*) AS n, count(*) FILTER (WHERE r.rank <= ks.k) AS hits,
               coalesce(sum(CASE WHEN r.rank <= ks.k THEN 1.0 / log2(r.rank + 1) END), 0.0) AS dcg,
               (SELECT coalesce(sum(1.0 / log2(x + 1)), 0.0) FROM range(1, least(count(*), ks.k) + 1) t2(x)) AS ideal,
               (SELECT coalesce(sum(1.0 / log2(x + 1)), 0.0)
                FROM range(1, count(*) FILTER (WHERE r.rank <= ks.k) + 1) t3(x)) AS found_ideal
        FROM truth t CROSS JOIN ks LEFT JOIN item_knn r USING (user_idx, item_idx)
        GROUP BY t.user_idx, ks.k)
)
"""

HOLDOUT_TRUTH_SQL = "WITH " + EVAL_CTE + "SELECT user_idx, item_idx FROM truth"
LABEL_CANDIDATES_SQL = "WITH " + EVAL_CTE + "SELECT user_idx, item_idx, rank, label FROM labelled"
USER_HASH_SPLIT_SQL = "WITH " + EVAL_CTE + """
SELECT user_idx, item_idx, label,
       CASE WHEN (CAST(user_idx AS BIGINT) * 2654435761) % 100 < 20 THEN 'valid' ELSE 'train' END AS part
FROM labelled"""
PREFIX_SPLIT_SQL = "WITH " + EVAL_CTE + """
SELECT user_idx, item_idx, label,
       CASE WHEN row_number() OVER (ORDER BY user_idx, rank) - 1 < floor(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'valid' END AS part
FROM labelled"""
ROC_AUC_SQL = "WITH " + EVAL_CTE + """,
s AS (SELECT 1.0 / rank AS score, label FROM labelled),
pairs AS (
    SELECT sum(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END * p.c * n.c) AS w
    FROM (SELECT score, count(*) AS c FROM s WHERE label = 1 GROUP BY score) p,
         (SELECT score, count(*) AS c FROM s WHERE label = 0 GROUP BY score) n
),
counts AS (SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM s)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives) ELSE 0.0 END AS auc,
       positives, negatives
FROM counts, pairs"""
USER_RANKING_METRICS_SQL = "WITH " + EVAL_CTE + """
SELECT user_idx, CAST(k AS INTEGER) AS k, hits, recall, ndcg, ndcg_found FROM knn_user_metrics"""
COMPARE_BASELINES_SQL = "WITH " + EVAL_CTE + """,
pop_user_metrics AS (
    SELECT t.user_idx, ks.k, count(*) FILTER (WHERE r.rank <= ks.k) / count(*) AS recall,
           coalesce(sum(CASE WHEN r.rank <= ks.k THEN 1.0 / log2(r.rank + 1) END), 0.0)
             / (SELECT sum(1.0 / log2(x + 1)) FROM range(1, least(count(*), ks.k) + 1) t2(x)) AS ndcg
    FROM truth t CROSS JOIN ks LEFT JOIN popular_items r USING (user_idx, item_idx)
    GROUP BY t.user_idx, ks.k
)
SELECT 'popular' AS model, CAST(k AS INTEGER) AS k, count(*) AS users_evaluated, avg(recall) AS recall,
       avg(ndcg) AS ndcg FROM pop_user_metrics GROUP BY k
UNION ALL
SELECT 'item_knn', CAST(k AS INTEGER), count(*), avg(recall), avg(ndcg) FROM knn_user_metrics GROUP BY k"""
NEXT_ITEM_EVALUATION_SQL = "WITH " + EVAL_CTE + """,
pop AS (
    SELECT user_idx, target FROM (SELECT h.user_idx, v.item_idx AS target FROM val v
        JOIN (SELECT DISTINCT user_idx FROM train WHERE user_time_rank <= greatest(user_event_count - 2, 0)) h
        USING (user_idx))
    WHERE user_idx IN (SELECT user_idx FROM item_knn)
)
SELECT CAST(ks.k AS INTEGER) AS k, count(*) AS users_evaluated,
       avg(CASE WHEN r.rank <= ks.k THEN 1.0 ELSE 0.0 END) AS recall,
       avg(CASE WHEN r.rank <= ks.k THEN 1.0 / log2(r.rank + 1) ELSE 0.0 END) AS ndcg
FROM pop p CROSS JOIN ks LEFT JOIN item_knn r ON r.user_idx = p.user_idx AND r.item_idx = p.target
GROUP BY ks.k"""
