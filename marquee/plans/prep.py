"""Interaction preparation: clean ratings, dense ids, confidence and time split.

Everything downstream reads the output of :func:`prepare`: one row per kept
(user, movie) pair with dense indices, a positive flag, an implicit confidence
and a leave-last-out split by time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.operators.ordinal import dense_index
from marquee.session import kept_by_column
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_table

POSITIVE_THRESHOLD = 3.5
CONFIDENCE_OFFSET = 2.5
# Ratings that one task sorts in memory, at about 200 bytes each.
RATINGS_PER_TASK = 2_000_000

INTERACTION_COLUMNS = [
    "userId", "movieId", "user_idx", "item_idx", "rating", "timestamp",
    "is_positive", "confidence", "user_time_rank", "user_event_count", "split",
]


@dataclass
class Prepared:
    """The cleaned interaction table and its id maps, each computed when a job first asks for it."""

    known: DataFrame      # valid ratings with both ids, repeats included
    rejected: DataFrame   # ratings rows that failed validation, with a reason

    # Each kind of id is made distinct by itself: a single number is a much cheaper key than one with a kind.
    @cached_property
    def users(self) -> DataFrame:
        """``userId`` long, ``user_idx`` int."""
        return dense_index(self.known, "userId", "user_idx")

    @cached_property
    def items(self) -> DataFrame:
        """``movieId`` long, ``item_idx`` int."""
        return dense_index(self.known, "movieId", "item_idx")

    @property
    def id_maps(self) -> DataFrame:
        """``(kind, raw_id, idx)``: sorted distinct user and movie ids numbered from 0."""
        return self.users.select(F.lit("user").alias("kind"), F.col("userId").alias("raw_id"), F.col("user_idx").alias("idx")).unionByName(
            self.items.select(F.lit("item").alias("kind"), F.col("movieId").alias("raw_id"), F.col("item_idx").alias("idx")))

    @cached_property
    def interactions(self) -> DataFrame:
        """One row per kept (user, movie).

        Jobs scan this table several times and want few of its columns, so it is
        stored once, by column, beside the session's checkpoints.
        """
        return kept_by_column(index_and_split(self.known, self.users, self.items), "interactions")

    @property
    def train(self) -> DataFrame:
        return self.interactions.where(F.col("split") == "train")

    @property
    def val(self) -> DataFrame:
        return self.interactions.where(F.col("split") == "val")

    @property
    def test(self) -> DataFrame:
        return self.interactions.where(F.col("split") == "test")


def rating_rejection(rating: str = "rating"):
    """Why a rating is unusable, or null when it is a half star in 0.5..5.0."""
    r = F.col(rating)
    return (
        F.when(r.isNull(), F.lit("null_rating"))
        .when((r < 0.5) | (r > 5.0), F.lit("out_of_range"))
        .when(F.floor(r * 2) != r * 2, F.lit("not_half_star"))
    )


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rejected rows carry a ``reason``."""
    tagged = ratings.withColumn("reason", rating_rejection())
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return kept, rejected


def dedupe_ratings(kept: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the latest timestamp, then the higher rating.

    The last version of each movie in a user's sorted rows is kept, which takes
    one pass where an aggregate of structs takes two.
    """
    versions = Window.partitionBy("userId").orderBy("movieId", "timestamp", "rating")
    return kept.withColumn("_next", F.lead("movieId").over(versions)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("movieId"))).select("userId", "movieId", "rating", "timestamp")


def dealt_by_user(kept: DataFrame) -> DataFrame:
    """Ratings dealt by user, to more tasks than the session's if it takes them to sort a task's ratings in memory."""
    least = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = math.ceil(kept.count() / RATINGS_PER_TASK)
    return kept.repartition(tasks, "userId") if tasks > least else kept.repartition("userId")


def index_and_split(kept: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """De-duplicated, indexed and weighted rows with their place in the user's history.

    Rows are dealt by user once, which serves every step: a user has at most one
    row per movie.  Indices follow the order of the raw ids, so movies of equal
    time are ordered by either.
    """
    clean = dedupe_ratings(dealt_by_user(kept))
    history = Window.partitionBy("userId").orderBy("timestamp", "movieId")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = clean.withColumns({"user_time_rank": F.row_number().over(history), "user_event_count": F.count(F.lit(1)).over(whole)})
    remaining = F.col("user_event_count") - F.col("user_time_rank")
    return ranked.join(users, "userId").join(broadcast_if_small(items), "movieId").select(
        "userId", "movieId", "user_idx", "item_idx", "rating", "timestamp",
        (F.col("rating") >= POSITIVE_THRESHOLD).cast("int").alias("is_positive"),
        F.greatest(F.col("rating") - CONFIDENCE_OFFSET, F.lit(0.0)).alias("confidence"),
        "user_time_rank", "user_event_count",
        F.when(remaining == 0, "test").when(remaining == 1, "val").otherwise("train").alias("split"),
    )


def prepare_ratings(ratings: DataFrame) -> Prepared:
    """Clean, index, weight and split a ratings DataFrame."""
    kept, rejected = split_ratings(ratings)
    known = kept.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    return Prepared(known, rejected)


def prepare(spark: SparkSession, root: str, ratings: str = "ratings") -> Prepared:
    """Prepare the rating table of that name stored under ``root``."""
    return prepare_ratings(read_table(spark, root, ratings))


def write_prepared(prepared: Prepared, folder: str) -> dict[str, DataFrame]:
    """Store the id maps, the three splits and the quarantined rows; returns the stored tables by name."""
    tables = {name: getattr(prepared, name) for name in ("users", "items", "train", "val", "test")}
    return {name: store(df, folder, name) for name, df in {**tables, "rejected_ratings": prepared.rejected}.items()}


def prepare_interactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned, indexed and split interactions, one row per kept (user, movie).

    The maps, splits and rejected rows are stored in ``out`` or a new folder.
    """
    prepared = prepare(spark, root)
    write_prepared(prepared, output_folder(spark, out, "prepared"))
    return prepared.interactions.select(*INTERACTION_COLUMNS)


def dense_id_maps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``(kind, raw_id, idx)`` for users and items of the kept ratings."""
    prepared, folder = prepare(spark, root), output_folder(spark, out, "prepared")
    store(prepared.users, folder, "users")
    store(prepared.items, folder, "items")
    return prepared.id_maps


# Reference SQL (DuckDB) for the prepared interactions, as a CTE body over a
# ``ratings`` view.  Other jobs' SQL builds on it.
INTERACTIONS_CTE = """
kept_ratings AS (
    SELECT userId, movieId, rating, "timestamp"
    FROM ratings
    WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
      AND floor(rating * 2) = rating * 2
),
deduped AS (
    SELECT userId, movieId, rating, "timestamp" FROM (
        SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                     ORDER BY "timestamp" DESC, rating DESC) AS rn
        FROM kept_ratings) WHERE rn = 1
),
user_map AS (
    SELECT userId, CAST(row_number() OVER (ORDER BY userId) - 1 AS INTEGER) AS user_idx
    FROM (SELECT DISTINCT userId FROM deduped)
),
item_map AS (
    SELECT movieId, CAST(row_number() OVER (ORDER BY movieId) - 1 AS INTEGER) AS item_idx
    FROM (SELECT DISTINCT movieId FROM deduped)
),
ranked AS (
    SELECT d.userId, d.movieId, u.user_idx, i.item_idx, d.rating, d."timestamp",
           CAST(d.rating >= 3.5 AS INTEGER) AS is_positive,
           greatest(d.rating - 2.5, 0.0) AS confidence,
           CAST(row_number() OVER (PARTITION BY u.user_idx ORDER BY d."timestamp", i.item_idx) AS INTEGER)
               AS user_time_rank,
           count(*) OVER (PARTITION BY u.user_idx) AS user_event_count
    FROM deduped d JOIN user_map u USING (userId) JOIN item_map i USING (movieId)
),
interactions AS (
    SELECT *, CASE WHEN user_event_count - user_time_rank = 0 THEN 'test'
                   WHEN user_event_count - user_time_rank = 1 THEN 'val'
                   ELSE 'train' END AS split
    FROM ranked
),
train AS (SELECT * FROM interactions WHERE split = 'train'),
val AS (SELECT * FROM interactions WHERE split = 'val'),
test AS (SELECT * FROM interactions WHERE split = 'test')
"""

PREPARED_INTERACTIONS_SQL = "WITH " + INTERACTIONS_CTE + """
SELECT userId, movieId, user_idx, item_idx, rating, "timestamp", is_positive, confidence,
       user_time_rank, user_event_count, split
FROM interactions
"""

DENSE_ID_MAPS_SQL = "WITH " + INTERACTIONS_CTE + """
SELECT 'user' AS kind, userId AS raw_id, user_idx AS idx FROM user_map
UNION ALL
SELECT 'item' AS kind, movieId AS raw_id, item_idx AS idx FROM item_map
"""
