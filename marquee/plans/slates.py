"""Slate jobs: feedback filters, re-rankers, diversity, reasons and home rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import first_genre, genre_tokens
from marquee.operators import slates as sl
from marquee.operators.candidates import popular_list, with_unseen
from marquee.operators.joins import item_side, user_side
from marquee.operators.topk import global_topk, topk
from marquee.plans.blending import BLEND_CTE, prior_candidates, retrievers, rrf_blend
from marquee.plans.catalog import attach_catalog_items
from marquee.plans.feedback import (
    app_log_events, feedback_events, liked_genre_rows, v3_events, v4_events,
)
from marquee.operators import feedback as fb
from marquee.plans.features import item_feature_table, time_decay
from marquee.plans.prep import Prepared, prepare
from marquee.plans.retrieval import train_users
from marquee.plans.sequences import holdout_sequence_rows, session_feature_rows
from marquee.sources.tables import read_table


def to_index(state: DataFrame, prepared: Prepared, user: str = "userId", item: str = "movieId") -> DataFrame:
    """Map raw user and movie ids to dense indices; unmapped ids are dropped."""
    return (state.join(prepared.users.withColumnRenamed("userId", user), user)
            .join(prepared.items.withColumnRenamed("movieId", item), item))


def item_genre_sets(r) -> DataFrame:
    """``(item_idx, genres array)`` from the item genre table."""
    return r.store.item_genres.groupBy("item_idx").agg(F.sort_array(F.collect_list("genre")).alias("genres"))


def catalog_genre_lists(prepared: Prepared, movies: DataFrame) -> DataFrame:
    """``(item_idx, genres array)``: catalogue genres split on '|' and trimmed."""
    return attach_catalog_items(prepared.items, movies).select("item_idx", genre_tokens("genres").alias("genres"))


def suppressed_slate(r, events: DataFrame) -> DataFrame:
    """The blend without items that the user watched, skipped or liked."""
    state = to_index(fb.state_v4(v4_events(events)), r.prepared)
    return sl.drop_flagged(rrf_blend(r), state, ["watched", "skipped", "liked"])


def liked_by_index(log: DataFrame, prepared: Prepared) -> DataFrame:
    liked = liked_genre_rows(log.where(F.col("log") == "feedback"))
    mapped = liked.join(prepared.users.withColumnRenamed("userId", "user_id"), "user_id")
    return mapped.groupBy("user_idx").agg(F.collect_set("genre").alias("liked"))


def boosted_slate(r, log: DataFrame, boost: float = 0.08) -> DataFrame:
    """The blend's first 20 items, reordered in favour of the genres that the user's likes name."""
    slate = rrf_blend(r).where(F.col("rank") <= 20)
    return sl.boost_genres(slate, catalog_genre_lists(r.prepared, r.movies), liked_by_index(log, r.prepared), boost)


def diversified_slate(r, k: int = 20, lam: float = 0.75) -> DataFrame:
    """Genre cap (3 per first genre, overflow kept at the end), then MMR to ``k`` items."""
    return sl.mmr(capped_slate(r), item_genre_sets(r), k, lam)


# Jobs over a root folder.

def suppress_feedback(spark: SparkSession, root: str) -> DataFrame:
    return suppressed_slate(retrievers(spark, root), feedback_events(spark, root)).select(
        "user_idx", "item_idx", "rank", "score")


def positional_rerank(spark: SparkSession, root: str, boost: float = 0.25, k: int = 20) -> DataFrame:
    r = retrievers(spark, root)
    state = to_index(fb.state_v3(v3_events(feedback_events(spark, root))), r.prepared)
    return sl.positional_rerank(prior_candidates(r), state, boost, k)


def boost_liked_genres(spark: SparkSession, root: str, boost: float = 0.08) -> DataFrame:
    return boosted_slate(retrievers(spark, root), app_log_events(spark, root), boost)


def capped_slate(r, max_per_genre: int = 3) -> DataFrame:
    slate = rrf_blend(r).where(F.col("rank") <= 50)
    firsts = attach_catalog_items(r.prepared.items, r.movies).select("item_idx", first_genre("genres").alias("first_genre"))
    return sl.genre_cap(slate, firsts, max_per_genre, keep_overflow=True)


def genre_cap(spark: SparkSession, root: str, max_per_genre: int = 3) -> DataFrame:
    return capped_slate(retrievers(spark, root), max_per_genre).select("user_idx", "item_idx", "rank", "overflow")


def mmr_rerank(spark: SparkSession, root: str, k: int = 20, lam: float = 0.75) -> DataFrame:
    r = retrievers(spark, root)
    slate = rrf_blend(r).where(F.col("rank") <= 50)
    return sl.mmr(slate, item_genre_sets(r), k, lam)


def diversify_slate(spark: SparkSession, root: str, k: int = 20, lam: float = 0.75) -> DataFrame:
    return diversified_slate(retrievers(spark, root), k, lam)


def reason_tags(spark: SparkSession, root: str) -> DataFrame:
    r = retrievers(spark, root)
    return sl.reason_tags(rrf_blend(r), r.store.item_genres, r.store.genre_affinity)


def trending_items(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    prepared = prepare(spark, root)
    feats = item_feature_table(time_decay(prepared.train)).select(
        "item_idx", (F.col("item_interactions") + F.lit(0.1) * F.col("item_conf_sum")).alias("trend_score"))
    top = global_topk(feats, [F.col("trend_score").desc(), F.col("item_idx").asc()], limit)
    catalog = attach_catalog_items(prepared.items, read_table(spark, root, "movies"))
    return top.join(catalog.select("item_idx", "movieId", "title"), "item_idx", "left").select(
        F.col("rank").cast("int").alias("rank"), "item_idx", "movieId", "title", "trend_score")


def because_you_watched_row(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    r = retrievers(spark, root)
    prepared = r.prepared
    catalog = attach_catalog_items(prepared.items, r.movies)
    session = session_feature_rows(holdout_sequence_rows(prepared.train, prepared.val), catalog)
    sets = item_genre_sets(r)
    seeds = session.join(sets.withColumnRenamed("item_idx", "last_item_idx"), "last_item_idx", "left").select(
        "user_idx", F.coalesce("genres", F.array().cast("array<string>")).alias("seed"))
    slate = rrf_blend(r).join(item_side(sets), "item_idx", "left").join(user_side(seeds), "user_idx")
    empty = F.array().cast("array<string>")
    keep = (F.size("seed") == 0) | F.arrays_overlap(F.coalesce("genres", empty), F.col("seed"))
    return topk(slate.where(keep).withColumnRenamed("rank", "_old"), ["user_idx"], [F.col("_old").asc()], limit).select(
        "user_idx", "item_idx", "rank")


def slate_diff(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The popular slate before and after the user's seen items are taken out."""
    train = prepare(spark, root).train
    lists = with_unseen(train_users(train), popular_list(train, 200), train)

    def first(column: str):
        return F.transform(F.slice(column, 1, k), lambda c: c["item_idx"])

    return sl.slate_diff(lists.select("user_idx", first("listed").alias("before"), first("unseen").alias("after")))


SLATES_CTE = BLEND_CTE + """,
item_idx_map AS (SELECT userId, user_idx FROM user_map),
v4e AS (SELECT * FROM feedback_events WHERE app_version = 'v4' AND movieId IS NOT NULL),
v4state AS (
    SELECT userId, movieId,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('like', 'remove_like')) = 'like', false) AS liked,
        coalesce(bool_or(event = 'watched'), false) AS watched,
        coalesce(bool_or(event = 'skip'), false) AS skipped
    FROM v4e GROUP BY 1, 2
),
v4idx AS (SELECT u.user_idx, i.item_idx, s.* FROM v4state s JOIN user_map u USING (userId) JOIN item_map i USING (movieId)),
v3e AS (SELECT userId, movieId, lower(trim(event)) AS event, ts, event_seq FROM feedback_events
        WHERE app_version = 'v3' AND movieId IS NOT NULL),
v3state AS (
    SELECT userId, movieId,
        coalesce(arg_max_null(event, (ts, event_seq)) FILTER (WHERE event IN ('like', 'unlike')) = 'like', false) AS liked,
        coalesce(arg_max_null(event, (ts, event_seq)) FILTER (WHERE event IN ('watched', 'unwatch')) = 'watched', false)
            AS watched
    FROM v3e GROUP BY 1, 2
),
v3idx AS (SELECT u.user_idx, i.item_idx, s.* FROM v3state s JOIN user_map u USING (userId) JOIN item_map i USING (movieId)),
item_genre_sets AS (SELECT item_idx, list(genre) AS genres FROM item_genres GROUP BY 1)
"""

SUPPRESS_FEEDBACK_SQL = "WITH " + SLATES_CTE + """
SELECT user_idx, item_idx, CAST(row_number() OVER (PARTITION BY user_idx ORDER BY rank) AS INTEGER) AS rank, score
FROM rrf r WHERE NOT EXISTS (SELECT 1 FROM v4idx s WHERE s.user_idx = r.user_idx AND s.item_idx = r.item_idx
                             AND (s.watched OR s.skipped OR s.liked))"""
POSITIONAL_RERANK_SQL = "WITH " + SLATES_CTE + """
SELECT user_idx, item_idx, rank, score FROM (
    SELECT user_idx, item_idx, score,
           CAST(row_number() OVER (PARTITION BY user_idx ORDER BY floor(score * 1e9 + 0.5) DESC, old) AS INTEGER) AS rank
    FROM (SELECT p.user_idx, p.item_idx, p.rank AS old,
                 CASE WHEN coalesce(s.liked, false) THEN (1.0 / p.rank) * 1.25 ELSE 1.0 / p.rank END AS score
          FROM prior p LEFT JOIN v3idx s USING (user_idx, item_idx)
          WHERE NOT coalesce(s.watched, false)))
WHERE rank <= 20"""
GENRE_CAP_SQL = "WITH " + SLATES_CTE + """,
firsts AS (
    SELECT item_idx, coalesce(
        list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda t: trim(t)), lambda t: t <> '')[1],
        '__unknown__') AS fg
    FROM catalog
),
numbered AS (
    SELECT r.user_idx, r.item_idx, r.rank,
           row_number() OVER (PARTITION BY r.user_idx, coalesce(f.fg, '__unknown__') ORDER BY r.rank) > 3 AS overflow
    FROM rrf r LEFT JOIN firsts f USING (item_idx) WHERE r.rank <= 50
)
SELECT user_idx, item_idx,
       CAST(row_number() OVER (PARTITION BY user_idx ORDER BY overflow, rank) AS INTEGER) AS rank, overflow
FROM numbered"""
REASON_TAGS_SQL = "WITH " + SLATES_CTE + """,
best AS (
    SELECT r.user_idx, r.item_idx, min((-a.user_genre_aff, g.genre)) AS b
    FROM rrf r JOIN item_genres g USING (item_idx) JOIN genre_affinity a USING (user_idx, genre)
    GROUP BY 1, 2
)
SELECT r.user_idx, r.item_idx,
       list_concat(
           list_filter(list_transform(string_split(r.sources, ','), lambda s:
               CASE s WHEN 'pop' THEN 'Trending now' WHEN 'item_item' THEN 'Similar to your taste'
                      WHEN 'als' THEN 'People like you watched this' WHEN 'genre_nb' THEN 'Matches your genres' END),
               lambda x: x IS NOT NULL),
           CASE WHEN -b.b[1] >= 0.10 THEN ['Because you like ' || b.b[2]] ELSE [] END)[1:3] AS reasons
FROM rrf r LEFT JOIN best b USING (user_idx, item_idx)"""
TRENDING_ITEMS_SQL = "WITH " + SLATES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trend_score DESC, item_idx) AS INTEGER) AS rank, item_idx, movieId, title,
       trend_score
FROM (SELECT f.item_idx, c.movieId, c.title, f.item_interactions + 0.1 * f.item_conf_sum AS trend_score
      FROM item_features f LEFT JOIN catalog c USING (item_idx))
ORDER BY trend_score DESC, item_idx LIMIT 20"""
SLATE_DIFF_SQL = "WITH " + SLATES_CTE + """,
b AS (SELECT user_idx, item_idx, rank AS old_rank FROM popular_200 WHERE rank <= 20),
a AS (SELECT * FROM (
        SELECT user_idx, item_idx,
               CAST(row_number() OVER (PARTITION BY user_idx ORDER BY rank) AS INTEGER) AS new_rank
        FROM popular_200 p WHERE NOT EXISTS (
            SELECT 1 FROM train t WHERE t.user_idx = p.user_idx AND t.item_idx = p.item_idx))
      WHERE new_rank <= 20)
SELECT coalesce(b.user_idx, a.user_idx) AS user_idx, coalesce(b.item_idx, a.item_idx) AS item_idx,
       CASE WHEN b.old_rank IS NOT NULL AND a.new_rank IS NOT NULL THEN 'common'
            WHEN b.old_rank IS NOT NULL THEN 'removed' ELSE 'added' END AS status,
       b.old_rank, a.new_rank, b.old_rank - a.new_rank AS move
FROM b FULL OUTER JOIN a USING (user_idx, item_idx)"""
