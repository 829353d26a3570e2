"""Catalog dimension: item index joined to movie titles and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import genre_tokens
from marquee.plans.prep import INTERACTIONS_CTE, prepare
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_table


def movie_rows(movies: DataFrame) -> DataFrame:
    """One row per movieId: the row with the smallest title (by code points)."""
    best = F.min(F.struct("title", "genres")).alias("m")
    return movies.groupBy("movieId").agg(best).select(
        "movieId", F.col("m.title").alias("title"), F.col("m.genres").alias("genres"))


def attach_catalog_items(items: DataFrame, movies: DataFrame) -> DataFrame:
    """``(item_idx, movieId, title, genres)`` for every indexed item.

    A missing movie row, or a null or empty title, becomes 'Item N'.
    """
    joined = items.join(movie_rows(movies), "movieId", "left")
    title = F.when(F.col("title").isNull() | (F.col("title") == ""),
                   F.concat(F.lit("Item "), F.col("item_idx").cast("string"))).otherwise(F.col("title"))
    return joined.select("item_idx", "movieId", title.alias("title"), "genres")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movieId, genres array)``: union of trimmed, non-empty tokens over a movie's rows."""
    return movies.groupBy("movieId").agg(
        F.array_distinct(F.flatten(F.collect_list(genre_tokens("genres")))).alias("genre_list"))


def item_genre_rows(items: DataFrame, movies: DataFrame) -> DataFrame:
    """``(item_idx, genre, item_genre_count)``; items without tokens have no row."""
    lists = items.join(movie_genres(movies), "movieId").where(F.size("genre_list") > 0)
    return lists.select(
        "item_idx", F.explode("genre_list").alias("genre"),
        F.size("genre_list").cast("long").alias("item_genre_count"))


def attach_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Item dimension for every indexed item, stored in ``out`` or a new folder."""
    prepared = prepare(spark, root)
    dim = attach_catalog_items(prepared.items, read_table(spark, root, "movies"))
    return store(dim, output_folder(spark, out, "catalog"), "dim_items")


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Clean title and trailing parenthesised year per movieId."""
    movies = read_table(spark, root, "movies")
    trimmed = movies.select("movieId", F.trim("title").alias("t")).groupBy("movieId").agg(
        F.min("t").alias("t"))
    pattern = r"^(.*)\(([0-9]+)\)$"
    has_year = F.col("t").rlike(pattern)
    year = F.regexp_extract("t", pattern, 2).try_cast("int")
    return trimmed.select(
        "movieId",
        F.when(has_year & year.isNotNull(), F.trim(F.regexp_extract("t", pattern, 1)))
        .otherwise(F.col("t")).alias("clean_title"),
        F.when(has_year, year).alias("year"),
    )


CATALOG_CTE = INTERACTIONS_CTE + """,
movie_best AS (
    SELECT movieId, arg_min_null(title, (title, genres)) AS title, arg_min_null(genres, (title, genres)) AS genres
    FROM movies GROUP BY movieId
),
catalog AS (
    SELECT i.item_idx, i.movieId,
           CASE WHEN m.title IS NULL OR m.title = '' THEN 'Item ' || CAST(i.item_idx AS VARCHAR)
                ELSE m.title END AS title,
           m.genres
    FROM item_map i LEFT JOIN movie_best m USING (movieId)
),
movie_tokens AS (
    SELECT DISTINCT movieId, trim(tok) AS genre
    FROM (SELECT movieId, unnest(string_split(coalesce(genres, ''), '|')) AS tok FROM movies)
    WHERE trim(tok) <> ''
),
item_genres AS (
    SELECT i.item_idx, t.genre, count(*) OVER (PARTITION BY i.item_idx) AS item_genre_count
    FROM item_map i JOIN movie_tokens t USING (movieId)
)
"""

ATTACH_CATALOG_SQL = "WITH " + CATALOG_CTE + "SELECT item_idx, movieId, title, genres FROM catalog"

NORMALIZE_TITLES_SQL = r"""
WITH t AS (SELECT movieId, min(trim(title)) AS t FROM movies GROUP BY movieId)
SELECT movieId,
       CASE WHEN regexp_matches(t, '^(.*)\(([0-9]+)\)$')
                 AND TRY_CAST(regexp_extract(t, '^(.*)\(([0-9]+)\)$', 2) AS INTEGER) IS NOT NULL
            THEN trim(regexp_extract(t, '^(.*)\(([0-9]+)\)$', 1)) ELSE t END AS clean_title,
       CASE WHEN regexp_matches(t, '^(.*)\(([0-9]+)\)$')
            THEN TRY_CAST(regexp_extract(t, '^(.*)\(([0-9]+)\)$', 2) AS INTEGER) END AS year
FROM t
"""
