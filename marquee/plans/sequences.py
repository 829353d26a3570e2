"""Histories and next-item examples, cohorts and session features.

Train rows already carry ``user_time_rank`` (1 = oldest) and the user's event
count, so a user's train length is ``max(count - 2, 0)``.  Each job first keeps
only the ranks it needs (at most ``max_len + 1`` per user) and only then groups
by user, so a very heavy user never sends its whole history to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import CATALOG_CTE, attach_catalog_items
from marquee.plans.prep import prepare
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_table

MAX_LEN = 50

def train_length():
    """A user's number of train rows: every row but the val and test ones."""
    return F.greatest(F.col("user_event_count") - F.lit(2), F.lit(0))


def _ordered_items(rows: DataFrame, name: str) -> DataFrame:
    """Per user, item_idx of ``rows`` ordered by user_time_rank, as ``name``."""
    return rows.groupBy("user_idx").agg(
        F.sort_array(F.collect_list(F.struct("user_time_rank", "item_idx"))).alias("_s")
    ).select("user_idx", F.transform("_s", lambda s: s["item_idx"]).alias(name))


def recent_history_rows(train: DataFrame, n: int = MAX_LEN) -> DataFrame:
    """Each user's newest ``n`` train rows (all when n <= 0), ``recency_rank`` from 1."""
    recency = (train_length() - F.col("user_time_rank") + 1).cast("int")
    out = train.withColumn("recency_rank", recency)
    if n > 0:
        out = out.where(F.col("recency_rank") <= n)
    return out.select("user_idx", "item_idx", "timestamp", "confidence", "recency_rank")


def next_item_example_rows(train: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Target = last train item; ``seq`` = up to ``max_len`` items before it, oldest first."""
    n = train_length()
    window = train.where((n >= 2) & (F.col("user_time_rank") >= n - max_len))
    targets = window.where(F.col("user_time_rank") == n).select("user_idx", F.col("item_idx").alias("target"))
    seqs = _ordered_items(window.where(F.col("user_time_rank") < n), "seq")
    return seqs.join(targets, "user_idx").select("user_idx", "seq", "target")


def holdout_sequence_rows(train: DataFrame, holdout: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """``seq`` = last ``max_len`` train items, target = the holdout item; users in both."""
    recent = train.where(F.col("user_time_rank") > train_length() - max_len)
    seqs = _ordered_items(recent, "seq")
    targets = holdout.groupBy("user_idx").agg(
        F.max_by("item_idx", F.struct("user_time_rank", "item_idx")).alias("target"))
    return seqs.join(targets, "user_idx").select("user_idx", "seq", "target")


def pad_sequences(examples: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Newest ``max_len`` items left-padded with 0 to exactly ``max_len``; ``length`` = real items."""
    length = F.least(F.size("seq"), F.lit(max_len))
    newest = F.when(F.size("seq") > max_len, F.slice("seq", -max_len, max_len)).otherwise(F.col("seq"))
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(max_len) - length), newest)
    return examples.select("user_idx", padded.alias("padded"), length.cast("int").alias("length"), "target")


def cohort_rows(train: DataFrame, n: int = 50000) -> DataFrame:
    """Train rows of the ``n`` smallest user indices that have a train row."""
    cohort = train.select("user_idx").distinct().orderBy("user_idx").limit(n)
    return train.join(F.broadcast(cohort), "user_idx", "left_semi").select(
        "user_idx", "item_idx", "timestamp", "confidence")


def active_universe_rows(interactions: DataFrame, users: int = 50000, items: int = 30000) -> DataFrame:
    """Train and val rows of the most active users and, among them, the most frequent items.

    Both cohorts are bounded by their parameters, so they are broadcast.
    """
    train = interactions.where(F.col("split") == "train")
    top_users = (train.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), "user_idx").limit(users).select("user_idx"))
    active_train = train.join(F.broadcast(top_users), "user_idx", "left_semi")
    top_items = (active_train.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), "item_idx").limit(items).select("item_idx"))
    return (
        interactions.where(F.col("split").isin("train", "val"))
        .join(F.broadcast(top_users), "user_idx", "left_semi")
        .join(F.broadcast(top_items), "item_idx", "left_semi")
        .select("user_idx", "item_idx", "timestamp", "confidence", "split")
    )


def session_feature_rows(sequences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Last item, its title, history length, short-term boost and recency bucket per user."""
    L = F.size("seq")
    base = sequences.select(
        "user_idx", F.element_at("seq", -1).alias("last_item_idx"), L.cast("int").alias("last_seq_len"))
    titled = base.join(catalog.select(F.col("item_idx").alias("last_item_idx"), F.col("title").alias("last_title")),
                       "last_item_idx", "left")
    n = F.col("last_seq_len")
    return titled.select(
        "user_idx", "last_item_idx", "last_title", "last_seq_len",
        F.when(n >= 20, 1.0).when(n >= 10, 0.6).when(n >= 5, 0.3).otherwise(0.0).alias("short_term_boost"),
        F.when(n >= 15, "hot").when(n >= 8, "warm").otherwise("cold").alias("session_recency_bucket"),
    )


def session_table(spark: SparkSession, root: str):
    prepared = prepare(spark, root)
    seqs = holdout_sequence_rows(prepared.train, prepared.val)
    catalog = attach_catalog_items(prepared.items, read_table(spark, root, "movies"))
    return prepared, seqs, catalog, session_feature_rows(seqs, catalog)


# Jobs over a root folder.

def recent_history(spark: SparkSession, root: str, n: int = MAX_LEN) -> DataFrame:
    return recent_history_rows(prepare(spark, root).train, n)


def next_item_examples(spark: SparkSession, root: str, max_len: int = MAX_LEN) -> DataFrame:
    return next_item_example_rows(prepare(spark, root).train, max_len)


def holdout_sequences(spark: SparkSession, root: str, max_len: int = MAX_LEN) -> DataFrame:
    prepared = prepare(spark, root)
    return holdout_sequence_rows(prepared.train, prepared.val, max_len)


def padded_sequences(spark: SparkSession, root: str, max_len: int = MAX_LEN) -> DataFrame:
    return pad_sequences(next_item_example_rows(prepare(spark, root).train, max_len), max_len)


def top_user_cohort(spark: SparkSession, root: str, n: int = 50000) -> DataFrame:
    return cohort_rows(prepare(spark, root).train, n)


def active_universe(spark: SparkSession, root: str, users: int = 50000, items: int = 30000) -> DataFrame:
    return active_universe_rows(prepare(spark, root).interactions, users, items)


def session_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return store(session_table(spark, root)[3], output_folder(spark, out, "features"), "session_features")


SEQUENCES_CTE = CATALOG_CTE + """,
train_ranked AS (
    SELECT *, greatest(user_event_count - 2, 0) AS n_train FROM train
),
next_item_examples AS (
    SELECT t.user_idx,
           coalesce(list(h.item_idx ORDER BY h.user_time_rank) FILTER (WHERE h.item_idx IS NOT NULL), [])
               AS seq,
           t.item_idx AS target
    FROM train_ranked t
    LEFT JOIN train_ranked h ON h.user_idx = t.user_idx AND h.user_time_rank < t.user_time_rank
                             AND h.user_time_rank >= t.user_time_rank - 50
    WHERE t.user_time_rank = t.n_train AND t.n_train >= 2
    GROUP BY t.user_idx, t.item_idx
),
holdout_sequences AS (
    SELECT h.user_idx, list(h.item_idx ORDER BY h.user_time_rank) AS seq, v.item_idx AS target
    FROM train_ranked h JOIN val v USING (user_idx)
    WHERE h.user_time_rank > h.n_train - 50
    GROUP BY h.user_idx, v.item_idx
),
session_features AS (
    SELECT s.user_idx, s.seq[-1] AS last_item_idx, c.title AS last_title,
           CAST(len(s.seq) AS INTEGER) AS last_seq_len,
           CASE WHEN len(s.seq) >= 20 THEN 1.0 WHEN len(s.seq) >= 10 THEN 0.6
                WHEN len(s.seq) >= 5 THEN 0.3 ELSE 0.0 END AS short_term_boost,
           CASE WHEN len(s.seq) >= 15 THEN 'hot' WHEN len(s.seq) >= 8 THEN 'warm' ELSE 'cold' END
               AS session_recency_bucket
    FROM holdout_sequences s LEFT JOIN catalog c ON c.item_idx = s.seq[-1]
)
"""

RECENT_HISTORY_SQL = "WITH " + SEQUENCES_CTE + """
SELECT user_idx, item_idx, "timestamp", confidence, recency_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_idx ORDER BY "timestamp" DESC, item_idx DESC)
                 AS INTEGER) AS recency_rank FROM train) WHERE recency_rank <= 50"""
NEXT_ITEM_EXAMPLES_SQL = "WITH " + SEQUENCES_CTE + "SELECT * FROM next_item_examples"
HOLDOUT_SEQUENCES_SQL = "WITH " + SEQUENCES_CTE + "SELECT * FROM holdout_sequences"
PADDED_SEQUENCES_SQL = "WITH " + SEQUENCES_CTE + """
SELECT user_idx,
       list_concat(list_transform(range(50 - least(len(seq), 50)), lambda x: 0), seq[-least(len(seq), 50):])
           AS padded,
       CAST(least(len(seq), 50) AS INTEGER) AS length, target
FROM next_item_examples"""
TOP_USER_COHORT_SQL = "WITH " + SEQUENCES_CTE + """
SELECT user_idx, item_idx, "timestamp", confidence FROM train
WHERE user_idx IN (SELECT DISTINCT user_idx FROM train ORDER BY user_idx LIMIT 50000)"""
ACTIVE_UNIVERSE_SQL = "WITH " + SEQUENCES_CTE + """,
au AS (SELECT user_idx FROM train GROUP BY user_idx ORDER BY count(*) DESC, user_idx LIMIT 50000),
ai AS (SELECT item_idx FROM train WHERE user_idx IN (SELECT user_idx FROM au)
       GROUP BY item_idx ORDER BY count(*) DESC, item_idx LIMIT 30000)
SELECT user_idx, item_idx, "timestamp", confidence, split FROM interactions
WHERE split IN ('train', 'val') AND user_idx IN (SELECT user_idx FROM au)
  AND item_idx IN (SELECT item_idx FROM ai)"""
SESSION_FEATURES_SQL = "WITH " + SEQUENCES_CTE + "SELECT * FROM session_features"
