"""Feature store: decay weights, per-user and per-item features, genre tables.

All features come from the train split.  Time decay uses the largest train
timestamp, a one-row aggregate joined to every row (a broadcast of one row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import SECONDS_PER_DAY, decay_weight
from marquee.operators.joins import item_side
from marquee.operators.ordinal import with_ordinal
from marquee.plans.catalog import CATALOG_CTE, item_genre_rows
from marquee.plans.prep import prepare
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_table

HALF_LIFE_DAYS = 30.0


def time_decay(train: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Train rows with ``max_ts``, ``weight`` and ``conf_decay``."""
    max_ts = train.agg(F.max("timestamp").alias("max_ts"))
    return train.crossJoin(F.broadcast(max_ts)).select(
        "*",
        decay_weight("timestamp", "max_ts", half_life_days).alias("weight"),
    ).withColumn("conf_decay", F.col("confidence") * F.col("weight"))


def _entity_features(decayed: DataFrame, key: str, prefix: str) -> DataFrame:
    return decayed.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_interactions"),
        F.sum("confidence").alias(f"{prefix}_conf_sum"),
        F.sum("conf_decay").alias(f"{prefix}_conf_decay_sum"),
        F.max("timestamp").alias(f"{prefix}_last_ts"),
        F.max("max_ts").alias("_max_ts"),
    ).withColumn(
        f"{prefix}_days_since_last",
        (F.col("_max_ts") - F.col(f"{prefix}_last_ts")) / F.lit(float(SECONDS_PER_DAY)),
    ).drop("_max_ts")


def item_feature_table(decayed: DataFrame) -> DataFrame:
    return _entity_features(decayed, "item_idx", "item")


def user_feature_table(decayed: DataFrame) -> DataFrame:
    return _entity_features(decayed, "user_idx", "user")


def undecayed_user_features(train: DataFrame) -> DataFrame:
    """Count and confidence sum per user; decayed sum copies the sum, recency is 0."""
    agg = train.groupBy("user_idx").agg(
        F.count(F.lit(1)).alias("user_interactions"),
        F.sum("confidence").alias("user_conf_sum"))
    return agg.select("user_idx", "user_interactions", "user_conf_sum",
                      F.col("user_conf_sum").alias("user_conf_decay_sum"),
                      F.lit(0.0).alias("user_days_since_last"))


def genre_prior_table(item_genres: DataFrame, item_features: DataFrame) -> DataFrame:
    """Per (genre, item): plain and decayed sums, ranked by decayed sum within the genre."""
    joined = item_genres.join(item_features, "item_idx").select(
        "genre", "item_idx",
        F.col("item_conf_sum").alias("genre_item_conf"),
        F.col("item_conf_decay_sum").alias("genre_item_conf_decay"))
    w = Window.partitionBy("genre").orderBy(F.col("genre_item_conf_decay").desc(), "item_idx")
    return joined.withColumn("genre_rank", F.row_number().over(w))


def _user_genre_sums(decayed: DataFrame, item_genres: DataFrame) -> DataFrame:
    """Confidence sums per user and genre.

    Ratings are dealt by user before they multiply by genre, so neither the sums
    nor a user's totals are shuffled.  The number of tasks is fixed: by the size
    of the ratings, too few tasks would hold the sums.
    """
    rows = decayed.where(F.col("confidence") > 0).select("user_idx", "item_idx", "confidence", "conf_decay")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "user_idx").join(item_side(item_genres.select("item_idx", "genre")), "item_idx").groupBy(
        "user_idx", "genre").agg(F.sum("confidence").alias("s"), F.sum("conf_decay").alias("d"))


def _share(num: str, den: str):
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(F.col(num) / F.col(den))


def genre_affinity_table(decayed: DataFrame, item_genres: DataFrame) -> DataFrame:
    """A user's share of (decayed) confidence per genre; shares add up to 1."""
    sums = _user_genre_sums(decayed, item_genres).where(F.col("s") > 0)
    w = Window.partitionBy("user_idx")
    tot = sums.withColumn("s_tot", F.sum("s").over(w)).withColumn("d_tot", F.sum("d").over(w))
    return tot.select("user_idx", "genre", _share("s", "s_tot").alias("user_genre_aff"),
                      _share("d", "d_tot").alias("user_genre_aff_decay"))


def genre_affinity_v1_table(train: DataFrame, item_genres: DataFrame) -> DataFrame:
    """Genre confidence over the user's total train confidence (genreless items included)."""
    totals = train.groupBy("user_idx").agg(F.sum("confidence").alias("tot"))
    sums = (
        train.select("user_idx", "item_idx", "confidence")
        .join(item_side(item_genres.select("item_idx", "genre")), "item_idx")
        .groupBy("user_idx", "genre").agg(F.sum("confidence").alias("s"))
        .where(F.col("s") > 0)
    )
    return sums.join(totals, "user_idx").select("user_idx", "genre", _share("s", "tot").alias("user_genre_aff"))


def popularity_bucket_table(train: DataFrame) -> DataFrame:
    """Confidence sum per item, its rank and bucket 1..4 (rank <= 100, 500, 2000, rest).

    The rank is a global ordinal, so no single task sorts the whole catalogue.
    """
    sums = train.groupBy("item_idx").agg(F.sum("confidence").alias("item_pop_conf"))
    ranked = with_ordinal(sums, [F.col("item_pop_conf").desc(), F.col("item_idx").asc()], "_pos")
    rank = (F.col("_pos") + 1).cast("int")
    return ranked.select(
        "item_idx", "item_pop_conf", rank.alias("pop_rank"),
        F.when(rank <= 100, 1).when(rank <= 500, 2).when(rank <= 2000, 3).otherwise(4).alias("pop_bucket"))


@dataclass
class FeatureStore:
    """The five feature tables plus the decayed train rows they come from."""

    decayed: DataFrame
    item_features: DataFrame
    user_features: DataFrame
    item_genres: DataFrame
    genre_priors: DataFrame
    genre_affinity: DataFrame


def build_feature_store(train: DataFrame, items: DataFrame, movies: DataFrame,
                        half_life_days: float = HALF_LIFE_DAYS) -> FeatureStore:
    decayed = time_decay(train, half_life_days)
    item_f = item_feature_table(decayed)
    genres = item_genre_rows(items, movies)
    return FeatureStore(
        decayed=decayed,
        item_features=item_f,
        user_features=user_feature_table(decayed),
        item_genres=genres,
        genre_priors=genre_prior_table(genres, item_f),
        genre_affinity=genre_affinity_table(decayed, genres),
    )


def feature_store(spark: SparkSession, root: str) -> FeatureStore:
    prepared = prepare(spark, root)
    return build_feature_store(prepared.train, prepared.items, read_table(spark, root, "movies"))


def write_feature_store(features: FeatureStore, folder: str) -> dict[str, DataFrame]:
    """The stored tables by name."""
    names = ("item_features", "user_features", "item_genres", "genre_priors", "genre_affinity")
    return {name: store(getattr(features, name), folder, name) for name in names}


# Jobs over a root folder.

def refresh_feature_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the five feature tables in ``out`` or a new folder; return the stored user features."""
    return write_feature_store(feature_store(spark, root), output_folder(spark, out, "features"))["user_features"]


def time_decay_weights(spark: SparkSession, root: str) -> DataFrame:
    decayed = time_decay(prepare(spark, root).train)
    return decayed.select("user_idx", "item_idx", "timestamp", "confidence", "weight", "conf_decay")


def item_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    table = item_feature_table(time_decay(prepare(spark, root).train))
    return store(table, output_folder(spark, out, "features"), "item_features")


def undecayed_features(spark: SparkSession, root: str) -> DataFrame:
    return undecayed_user_features(prepare(spark, root).train)


def item_genres(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    table = item_genre_rows(prepare(spark, root).items, read_table(spark, root, "movies"))
    return store(table, output_folder(spark, out, "features"), "item_genres")


def genre_priors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    table = feature_store(spark, root).genre_priors
    return store(table, output_folder(spark, out, "features"), "genre_priors")


def genre_affinity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    table = feature_store(spark, root).genre_affinity
    return store(table, output_folder(spark, out, "features"), "genre_affinity")


def genre_affinity_v1(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepare(spark, root)
    genres = item_genre_rows(prepared.items, read_table(spark, root, "movies"))
    return genre_affinity_v1_table(prepared.train, genres)


def popularity_buckets(spark: SparkSession, root: str) -> DataFrame:
    return popularity_bucket_table(prepare(spark, root).train)


FEATURES_CTE = CATALOG_CTE + """,
decayed AS (
    SELECT t.*, m.max_ts, pow(0.5, (m.max_ts - t."timestamp") / (30.0 * 86400)) AS weight,
           t.confidence * pow(0.5, (m.max_ts - t."timestamp") / (30.0 * 86400)) AS conf_decay
    FROM train t CROSS JOIN (SELECT max("timestamp") AS max_ts FROM train) m
),
item_features AS (
    SELECT item_idx, count(*) AS item_interactions, sum(confidence) AS item_conf_sum,
           sum(conf_decay) AS item_conf_decay_sum, max("timestamp") AS item_last_ts,
           (max(max_ts) - max("timestamp")) / 86400.0 AS item_days_since_last
    FROM decayed GROUP BY item_idx
),
user_features AS (
    SELECT user_idx, count(*) AS user_interactions, sum(confidence) AS user_conf_sum,
           sum(conf_decay) AS user_conf_decay_sum, max("timestamp") AS user_last_ts,
           (max(max_ts) - max("timestamp")) / 86400.0 AS user_days_since_last
    FROM decayed GROUP BY user_idx
),
genre_priors AS (
    SELECT g.genre, g.item_idx, f.item_conf_sum AS genre_item_conf,
           f.item_conf_decay_sum AS genre_item_conf_decay,
           CAST(row_number() OVER (PARTITION BY g.genre ORDER BY f.item_conf_decay_sum DESC, g.item_idx)
                AS INTEGER) AS genre_rank
    FROM item_genres g JOIN item_features f USING (item_idx)
),
user_genre_sums AS (
    SELECT d.user_idx, g.genre, sum(d.confidence) AS s, sum(d.conf_decay) AS d
    FROM decayed d JOIN item_genres g USING (item_idx)
    WHERE d.confidence > 0 GROUP BY 1, 2
),
genre_affinity AS (
    SELECT user_idx, genre,
           CASE WHEN sum(s) OVER w = 0 THEN 0.0 ELSE s / sum(s) OVER w END AS user_genre_aff,
           CASE WHEN sum(d) OVER w = 0 THEN 0.0 ELSE d / sum(d) OVER w END AS user_genre_aff_decay
    FROM user_genre_sums WHERE s > 0
    WINDOW w AS (PARTITION BY user_idx)
),
genre_affinity_v1 AS (
    SELECT s.user_idx, s.genre, CASE WHEN t.tot = 0 THEN 0.0 ELSE s.s / t.tot END AS user_genre_aff
    FROM (SELECT t.user_idx, g.genre, sum(t.confidence) AS s
          FROM train t JOIN item_genres g USING (item_idx) GROUP BY 1, 2) s
    JOIN (SELECT user_idx, sum(confidence) AS tot FROM train GROUP BY 1) t USING (user_idx)
    WHERE s.s > 0
),
popularity_buckets AS (
    SELECT item_idx, item_pop_conf, pop_rank,
           CASE WHEN pop_rank <= 100 THEN 1 WHEN pop_rank <= 500 THEN 2
                WHEN pop_rank <= 2000 THEN 3 ELSE 4 END AS pop_bucket
    FROM (SELECT item_idx, sum(confidence) AS item_pop_conf,
                 CAST(row_number() OVER (ORDER BY sum(confidence) DESC, item_idx) AS INTEGER) AS pop_rank
          FROM train GROUP BY item_idx)
)
"""

TIME_DECAY_WEIGHTS_SQL = "WITH " + FEATURES_CTE + """
SELECT user_idx, item_idx, "timestamp", confidence, weight, conf_decay FROM decayed"""
ITEM_FEATURES_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM item_features"
USER_FEATURES_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM user_features"
UNDECAYED_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT user_idx, count(*) AS user_interactions, sum(confidence) AS user_conf_sum,
       sum(confidence) AS user_conf_decay_sum, 0.0 AS user_days_since_last
FROM train GROUP BY user_idx"""
ITEM_GENRES_SQL = "WITH " + FEATURES_CTE + "SELECT item_idx, genre, item_genre_count FROM item_genres"
GENRE_PRIORS_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM genre_priors"
GENRE_AFFINITY_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM genre_affinity"
GENRE_AFFINITY_V1_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM genre_affinity_v1"
POPULARITY_BUCKETS_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM popularity_buckets"
