"""Candidate generation jobs: popularity, item neighbours, genres, vectors."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.candidates import (
    cooccurrence, exclude_seen, exclude_seen_or_all, neighbor_scores, popular_list, same_list_for_all,
)
from marquee.operators.joins import item_side
from marquee.operators.topk import topk
from marquee.operators.vectors import (
    approx_inner_product_topk as approx_topk, build_ivf_index, cells_to_probe, inner_product_topk as exact_topk,
)
from marquee.plans.features import FEATURES_CTE, build_feature_store
from marquee.plans.prep import prepare
from marquee.sources.eventlog import write_once
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_stored, read_table

NEIGHBORS_K = 100


def train_users(train: DataFrame) -> DataFrame:
    return train.select("user_idx").distinct()


def popular_candidates(train: DataFrame, k: int = 50) -> DataFrame:
    """The top-k positive-count list for every user with a train row; seen items stay."""
    return same_list_for_all(train_users(train), popular_list(train, k))


def positive_history(train: DataFrame) -> DataFrame:
    """Train rows with confidence > 0, numbered per user for chunking."""
    rows = train.where(F.col("confidence") > 0).select(
        "user_idx", "item_idx", F.col("confidence").alias("c"), "user_time_rank", "user_event_count")
    # Positions among all of the user's train rows bound the chunks; gaps left
    # by zero-confidence rows only make chunks smaller.
    return rows.select("user_idx", "item_idx", "c",
                       (F.col("user_time_rank") - 1).alias("pos"),
                       F.greatest(F.col("user_event_count") - 2, F.lit(1)).alias("n"))


def item_neighbor_table(train: DataFrame, k: int = NEIGHBORS_K) -> DataFrame:
    """Per item, its ``k`` most co-occurring items by summed confidence products."""
    sims = cooccurrence(positive_history(train))
    return topk(sims, ["item_idx"], [F.col("sim").desc(), F.col("neighbor_idx").asc()], k,
                rank="neighbor_rank")


def item_knn(train: DataFrame, neighbors: DataFrame, k: int = 50) -> DataFrame:
    """Unseen items scored through the neighbour table, best ``k`` per user."""
    history = train.where(F.col("confidence") > 0).select("user_idx", "item_idx", F.col("confidence").alias("c"))
    # The caller materialises the neighbour table, as its rows are counted before they are joined.
    unseen = neighbor_scores(history, neighbors, seen=train.select("user_idx", "item_idx"))
    return topk(unseen, ["user_idx"], [F.col("score").desc(), F.col("item_idx").asc()], k).select(
        "user_idx", "item_idx", "rank", "score")


def genre_neighbors(train: DataFrame, item_genres: DataFrame, priors: DataFrame,
                    top_genres: int = 3, per_genre: int = 200, k: int = 50) -> DataFrame:
    """Items from the prior lists of each user's favourite genres, in genre order."""
    sums = train.select("user_idx", "item_idx", "confidence").join(
        item_side(item_genres.select("item_idx", "genre")), "item_idx"
    ).groupBy("user_idx", "genre").agg(F.sum("confidence").alias("s"))
    fav = topk(sums, ["user_idx"], [F.col("s").desc(), F.col("genre").asc()], top_genres, rank="g_rank")
    # An item at position r of its genre list has at least r - 1 distinct
    # items before it in the merged order, so ranks beyond k can never make
    # the cut: only the first min(per_genre, k) of each list are joined.
    lists = priors.where(F.col("genre_rank") <= min(per_genre, k)).select("genre", "item_idx", "genre_rank")
    # The lists are short and go to the users, whose candidates then stay where they arise.
    cand = fav.select("user_idx", "genre", "g_rank").join(item_side(lists), "genre")
    first = cand.groupBy("user_idx", "item_idx").agg(
        F.min(F.struct("g_rank", "genre_rank", "genre")).alias("f"))
    ranked = topk(first, ["user_idx"], [F.col("f.g_rank").asc(), F.col("f.genre_rank").asc()], k)
    return ranked.select("user_idx", "item_idx", "rank", F.col("f.genre").alias("genre"))


def embedding_vectors(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stand-in vectors: ids divisible by 5 are users (id / 5), the rest items."""
    emb = read_table(spark, root, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vec"))
    users = emb.where(F.pmod("vec_id", F.lit(5)) == 0).select(
        (F.col("vec_id") / 5).cast("int").alias("user_idx"), "vec")
    items = emb.where(F.pmod("vec_id", F.lit(5)) != 0).select(F.col("vec_id").cast("int").alias("item_idx"), "vec")
    return users, items


# Jobs over a root folder.

def popular_items(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return popular_candidates(prepare(spark, root).train, k)


def exclude_seen_items(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    train = prepare(spark, root).train
    return exclude_seen(train_users(train), popular_list(train, k), train)


def seen_filter_with_fallback(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Unseen items of the popular shortlist; users who saw all of it get it whole."""
    train = prepare(spark, root).train
    return exclude_seen_or_all(train_users(train), popular_list(train, k), train)


def item_neighbors(spark: SparkSession, root: str, k: int = NEIGHBORS_K, out: str | None = None) -> DataFrame:
    table = item_neighbor_table(prepare(spark, root).train, k)
    return store(table, output_folder(spark, out, "retrieval"), "item_neighbors")


def item_knn_candidates(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    train = prepare(spark, root).train
    return item_knn(train, item_neighbor_table(train).checkpoint(), k)


def genre_candidates(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    prepared = prepare(spark, root)
    store = build_feature_store(prepared.train, prepared.items, read_table(spark, root, "movies"))
    return genre_neighbors(prepared.train, store.item_genres, store.genre_priors, k=k)


def inner_product_topk(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    users, items = embedding_vectors(spark, root)
    return exact_topk(users, items, k)


def approx_inner_product_topk(spark: SparkSession, root: str, k: int = 200,
                              index_path: str | None = None) -> DataFrame:
    """Retrieval through a stored item index; the index is built once per ``index_path``."""
    users, items = embedding_vectors(spark, root)
    return indexed_topk(users, items, k, output_folder(spark, index_path, "item-index"))


def indexed_topk(users: DataFrame, items: DataFrame, k: int, index_path: str, exclude: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user, without the pairs ``exclude``, through the index at ``index_path``, which is built if there is none.

    The index has a row per cell (``cell, centroid, probes``) and a row per item (``cell, item_idx``).
    """
    spark = users.sparkSession
    if read_stored(spark, index_path) is None:
        centroids, cells = build_ivf_index(items)
        cells = cells.checkpoint()
        probes = cells_to_probe(users, items, centroids, cells, k, exclude=exclude)
        write_once(centroids.withColumn("probes", F.lit(probes)).unionByName(cells, allowMissingColumns=True).write,
                   index_path)
    index = spark.read.parquet(index_path)
    centroids = index.where("item_idx is null")
    probes = centroids.agg(F.max("probes")).first()[0]
    cells = index.where("item_idx is not null").select("item_idx", "cell")
    return approx_topk(users, items, centroids, cells, probes, k, exclude=exclude)


RETRIEVAL_CTE = FEATURES_CTE + """,
popular_list AS (
    SELECT item_idx, CAST(count(*) AS DOUBLE) AS score,
           CAST(row_number() OVER (ORDER BY count(*) DESC, item_idx) AS INTEGER) AS rank
    FROM train WHERE is_positive = 1 GROUP BY item_idx
),
train_users AS (SELECT DISTINCT user_idx FROM train),
popular_200 AS (
    SELECT u.user_idx, p.item_idx, p.rank, p.score FROM train_users u CROSS JOIN popular_list p
    WHERE p.rank <= 200
),
popular_items AS (SELECT * FROM popular_200 WHERE rank <= 50),
pos_rows AS (SELECT user_idx, item_idx, confidence AS c FROM train WHERE confidence > 0),
sims AS (
    SELECT a.item_idx, b.item_idx AS neighbor_idx, sum(a.c * b.c) AS sim
    FROM pos_rows a JOIN pos_rows b USING (user_idx) GROUP BY 1, 2
),
item_neighbors AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY item_idx ORDER BY sim DESC, neighbor_idx)
                       AS INTEGER) AS neighbor_rank FROM sims) WHERE neighbor_rank <= 100
),
knn_scores AS (
    SELECT h.user_idx, n.neighbor_idx AS item_idx, sum(h.c * n.sim) AS score
    FROM pos_rows h JOIN item_neighbors n USING (item_idx) GROUP BY 1, 2
),
knn_ranked AS (
    SELECT user_idx, item_idx, score,
           CAST(row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS INTEGER) AS rank
    FROM knn_scores s WHERE NOT EXISTS (
        SELECT 1 FROM train t WHERE t.user_idx = s.user_idx AND t.item_idx = s.item_idx)
),
knn_200 AS (SELECT user_idx, item_idx, rank, score FROM knn_ranked WHERE rank <= 200),
item_knn AS (SELECT * FROM knn_200 WHERE rank <= 50),
user_genre_all AS (
    SELECT t.user_idx, g.genre, sum(t.confidence) AS s
    FROM train t JOIN item_genres g USING (item_idx) GROUP BY 1, 2
),
fav_genres AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY s DESC, genre) AS g_rank
                   FROM user_genre_all) WHERE g_rank <= 3
),
genre_first AS (
    SELECT user_idx, item_idx, arg_min_null(genre, (g_rank, genre_rank)) AS genre,
           min((g_rank, genre_rank)) AS f
    FROM fav_genres JOIN genre_priors USING (genre)
    WHERE genre_rank <= 200 GROUP BY 1, 2
),
genre_ranked AS (
    SELECT user_idx, item_idx, genre,
           CAST(row_number() OVER (PARTITION BY user_idx ORDER BY f) AS INTEGER) AS rank
    FROM genre_first
),
genre_200 AS (SELECT user_idx, item_idx, rank, genre FROM genre_ranked WHERE rank <= 200),
genre_candidates AS (SELECT * FROM genre_200 WHERE rank <= 50)
"""

POPULAR_ITEMS_SQL = "WITH " + RETRIEVAL_CTE + "SELECT * FROM popular_items"
EXCLUDE_SEEN_ITEMS_SQL = "WITH " + RETRIEVAL_CTE + """
SELECT user_idx, item_idx,
       CAST(row_number() OVER (PARTITION BY user_idx ORDER BY rank) AS INTEGER) AS rank, score
FROM popular_200 p WHERE NOT EXISTS (
    SELECT 1 FROM train t WHERE t.user_idx = p.user_idx AND t.item_idx = p.item_idx)"""
SEEN_FILTER_WITH_FALLBACK_SQL = "WITH " + RETRIEVAL_CTE + """,
short AS (
    SELECT p.*, EXISTS (SELECT 1 FROM train t WHERE t.user_idx = p.user_idx AND t.item_idx = p.item_idx) AS seen
    FROM popular_200 p WHERE p.rank <= 10
),
marked AS (SELECT *, bool_and(seen) OVER (PARTITION BY user_idx) AS fallback FROM short)
SELECT user_idx, item_idx, CAST(row_number() OVER (PARTITION BY user_idx ORDER BY rank) AS INTEGER) AS rank, score, fallback
FROM marked WHERE fallback OR NOT seen"""
ITEM_NEIGHBORS_SQL = "WITH " + RETRIEVAL_CTE + "SELECT * FROM item_neighbors"
ITEM_KNN_CANDIDATES_SQL = "WITH " + RETRIEVAL_CTE + "SELECT * FROM item_knn"
GENRE_CANDIDATES_SQL = "WITH " + RETRIEVAL_CTE + "SELECT * FROM genre_candidates"

VECTORS_CTE = """
vecs AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
user_vecs AS (SELECT CAST(vec_id // 5 AS INTEGER) AS user_idx, v FROM vecs WHERE vec_id % 5 = 0),
item_vecs AS (SELECT CAST(vec_id AS INTEGER) AS item_idx, v FROM vecs WHERE vec_id % 5 <> 0),
ip_scores AS (
    SELECT u.user_idx, i.item_idx, list_dot_product(u.v, i.v) AS score
    FROM user_vecs u CROSS JOIN item_vecs i
)
"""

INNER_PRODUCT_TOPK_SQL = "WITH " + VECTORS_CTE + """
SELECT user_idx, item_idx, rank, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS INTEGER) AS rank
    FROM ip_scores) WHERE rank <= 200"""


def top_unseen_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ``k`` popular items each user has not rated yet, with titles."""
    from marquee.plans.catalog import attach_catalog_items

    prepared = prepare(spark, root)
    popular = popular_list(prepared.train, 200).checkpoint()
    unseen = exclude_seen(train_users(prepared.train), popular, prepared.train).where(F.col("rank") <= k)
    # Only the list's own titles are needed.
    catalog = attach_catalog_items(prepared.items, read_table(spark, root, "movies")).join(
        F.broadcast(popular.select("item_idx")), "item_idx", "left_semi")
    return unseen.join(F.broadcast(catalog.select("item_idx", "movieId", "title")), "item_idx", "left").select(
        "user_idx", "item_idx", "movieId", "title", "rank", "score")


TOP_UNSEEN_TITLES_SQL = "WITH " + RETRIEVAL_CTE + """
SELECT u.user_idx, u.item_idx, c.movieId, c.title, u.rank, u.score FROM (
    SELECT user_idx, item_idx, score,
           CAST(row_number() OVER (PARTITION BY user_idx ORDER BY rank) AS INTEGER) AS rank
    FROM popular_200 p WHERE NOT EXISTS (
        SELECT 1 FROM train t WHERE t.user_idx = p.user_idx AND t.item_idx = p.item_idx)) u
LEFT JOIN catalog c USING (item_idx)
WHERE u.rank <= 10"""
