"""Blends of the deterministic retrievers and list import/export."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.blend import minmax_normalize, pack_lists, priority_union, reciprocal_rank, unpack_lists
from marquee.operators.candidates import popular_list, same_list_for_all
from marquee.plans.features import FeatureStore, build_feature_store
from marquee.plans.prep import Prepared, prepare
from marquee.plans.retrieval import RETRIEVAL_CTE, genre_neighbors, item_knn, item_neighbor_table, train_users
from marquee.session import kept_by_column
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_table

# Reciprocal-rank weights of the deterministic sources, in source order.
RRF_WEIGHTS = [("pop", 0.4), ("item_item", 1.0), ("genre_nb", 0.8)]
# Users whose lists share a task; blends have a few hundred rows per user.
USERS_PER_TASK = 20_000


@dataclass
class Retrievers:
    """Prepared tables, feature store and the three deterministic retrievers.

    Each user's own lists are stored once, as a row of arrays, the first time a
    job asks for them, so blends, labels and features built on the same lists do
    not recompute the retrieval.  Of the popular list, which is the same for all
    users, only the list is kept.  Users are dealt to the same tasks for every
    list before the lists become rows, so blends don't shuffle these rows.
    """

    prepared: Prepared
    store: FeatureStore
    movies: DataFrame
    _lists: dict = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        return self.prepared.train

    def _once(self, key, build) -> DataFrame:
        if key not in self._lists:
            self._lists[key] = build()
        return self._lists[key]

    def _stored(self, name: str, build) -> DataFrame:
        return self._once(name, lambda: kept_by_column(build(), f"retrieved-{name}"))

    @cached_property
    def user_tasks(self) -> int:
        """Tasks to which users are dealt: enough for a task to hold its users' lists in memory."""
        least = int(self.movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return max(least, math.ceil(self.prepared.users.count() / USERS_PER_TASK))

    def _user_lists(self, name: str, build, detail: str) -> DataFrame:
        """``user_idx, item_idx, rank`` and ``detail`` of the stored lists."""
        packed = self._stored(name, lambda: pack_lists(build(), {"items": "item_idx", "details": detail}))
        return packed.repartition(self.user_tasks, "user_idx").select("user_idx", "details", F.posexplode("items").alias("_at", "item_idx")).select(
            "user_idx", "item_idx", (F.col("_at") + 1).alias("rank"), F.get("details", F.col("_at")).alias(detail))

    @property
    def neighbors(self) -> DataFrame:
        """The item-neighbour table, computed only when a list needs it."""
        return self._stored("neighbors", lambda: item_neighbor_table(self.train))

    def popular_list(self, k: int) -> DataFrame:
        return self._once(("pop", k), lambda: popular_list(self.train, k).checkpoint())

    def popular(self, k: int) -> DataFrame:
        return same_list_for_all(train_users(self.train), self.popular_list(k), self.user_tasks)

    def item_item(self, k: int) -> DataFrame:
        return self._user_lists(f"item_item_{k}", lambda: item_knn(self.train, self.neighbors, k), "score")

    def genre(self, k: int) -> DataFrame:
        return self._user_lists(f"genre_{k}", lambda: genre_neighbors(
            self.train, self.store.item_genres, self.store.genre_priors, k=k), "genre")


def retrievers(spark: SparkSession, root: str, ratings: str = "ratings") -> Retrievers:
    prepared = prepare(spark, root, ratings)
    movies = read_table(spark, root, "movies")
    store = build_feature_store(prepared.train, prepared.items, movies)
    return Retrievers(prepared, store, movies)


def rrf_blend(r: Retrievers, k: int = 200, per_source: int = 50) -> DataFrame:
    return reciprocal_rank([
        ("pop", 0.4, r.popular(per_source)),
        ("item_item", 1.0, r.item_item(per_source)),
        ("genre_nb", 0.8, r.genre(per_source)),
    ], k, dealt=True)


def prior_candidates(r: Retrievers, k: int = 200) -> DataFrame:
    """Popular, item-neighbour and genre lists merged in that priority order, best ``k``.

    The popular list is the same for every train user (seen items stay in),
    and every user of the other lists is a train user.  When it already holds
    ``k`` items, the merge is exactly that list, so the other sources are not
    computed; the check counts a global top-k of at most ``k`` rows.
    """
    if r.popular_list(k).count() >= k:
        return r.popular(k).select("user_idx", "item_idx", "rank", F.lit("pop").alias("source"),
                                   F.lit(1.0).alias("score"))
    return priority_union([("pop", r.popular(k)), ("item_item", r.item_item(k)), ("genre_nb", r.genre(k))], k)


# Jobs over a root folder.

def reciprocal_rank_blend(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    return rrf_blend(retrievers(spark, root), k)


def generate_prior_candidates(spark: SparkSession, root: str, k: int = 200, out: str | None = None) -> DataFrame:
    """The merged prior candidates; also stored as one row of ordered lists per user."""
    cands = prior_candidates(retrievers(spark, root), k).checkpoint()
    store(pack_lists(cands, {"candidates": "item_idx", "v2_scores": "score", "v2_sources": "source"}),
          output_folder(spark, out, "candidates"), "prior_candidates")
    return cands


def minmax_normalize_scores(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    cands = r.popular(50).withColumn("source", F.lit("pop")).unionByName(
        r.item_item(50).withColumn("source", F.lit("item_item")))
    return minmax_normalize(cands).select("user_idx", "source", "item_idx", "norm_score")


def pack_candidate_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lists = pack_lists(reciprocal_rank_blend(spark, root),
                       {"items": "item_idx", "scores": "score", "sources": "sources"})
    return store(lists, output_folder(spark, out, "candidates"), "candidate_lists")


def unpack_candidate_lists(spark: SparkSession, root: str, max_k: int = 200) -> DataFrame:
    return unpack_lists(pack_candidate_lists(spark, root), max_k=max_k)


BLEND_CTE = RETRIEVAL_CTE + """,
pop50 AS (SELECT * FROM popular_items), ii50 AS (SELECT * FROM item_knn),
gn50 AS (SELECT user_idx, item_idx, rank FROM genre_candidates),
rrf_union AS (
    SELECT user_idx, item_idx, rank, 0 AS so, 'pop' AS source, 0.4 / rank AS c FROM pop50
    UNION ALL SELECT user_idx, item_idx, rank, 1, 'item_item', 1.0 / rank FROM ii50
    UNION ALL SELECT user_idx, item_idx, rank, 2, 'genre_nb', 0.8 / rank FROM gn50
),
rrf_agg AS (
    SELECT user_idx, item_idx,
           coalesce(max(CASE WHEN so = 0 THEN c END), 0.0) + coalesce(max(CASE WHEN so = 1 THEN c END), 0.0)
             + coalesce(max(CASE WHEN so = 2 THEN c END), 0.0) AS score,
           string_agg(source, ',' ORDER BY so) AS sources,
           min((so, rank)) AS f
    FROM rrf_union GROUP BY 1, 2
),
rrf AS (
    SELECT * FROM (
        SELECT user_idx, item_idx, score, sources,
               CAST(row_number() OVER (PARTITION BY user_idx ORDER BY floor(score * 1e9 + 0.5) DESC, f)
                    AS INTEGER) AS rank
        FROM rrf_agg) WHERE rank <= 200
),
prior_union AS (
    SELECT user_idx, item_idx, rank, 0 AS so, 'pop' AS source FROM popular_200
    UNION ALL SELECT user_idx, item_idx, rank, 1, 'item_item' FROM knn_200
    UNION ALL SELECT user_idx, item_idx, rank, 2, 'genre_nb' FROM genre_200
),
prior AS (
    SELECT * FROM (
        SELECT user_idx, item_idx, source, 1.0 AS score,
               CAST(row_number() OVER (PARTITION BY user_idx ORDER BY f) AS INTEGER) AS rank
        FROM (SELECT user_idx, item_idx, arg_min_null(source, (so, rank)) AS source, min((so, rank)) AS f
              FROM prior_union GROUP BY 1, 2)) WHERE rank <= 200
)
"""

RECIPROCAL_RANK_BLEND_SQL = "WITH " + BLEND_CTE + "SELECT user_idx, item_idx, rank, score, sources FROM rrf"
GENERATE_PRIOR_CANDIDATES_SQL = "WITH " + BLEND_CTE + "SELECT user_idx, item_idx, rank, source, score FROM prior"
MINMAX_NORMALIZE_SCORES_SQL = "WITH " + BLEND_CTE + """,
mm AS (SELECT user_idx, 'pop' AS source, item_idx, score FROM pop50
       UNION ALL SELECT user_idx, 'item_item', item_idx, score FROM ii50)
SELECT user_idx, source, item_idx,
       CASE WHEN max(score) OVER w - min(score) OVER w < 1e-12 THEN 0.0
            ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS norm_score
FROM mm WINDOW w AS (PARTITION BY user_idx, source)"""
UNPACK_CANDIDATE_LISTS_SQL = "WITH " + BLEND_CTE + """
SELECT user_idx, item_idx, rank, score, sources AS source FROM rrf"""
