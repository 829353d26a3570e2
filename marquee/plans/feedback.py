"""Feedback logs: state folds, UI watch/feedback logs and event validation."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import parse_decimal_long
from marquee.operators import feedback as fb
from marquee.operators.topk import topk
from marquee.plans.prep import rating_rejection
from marquee.sources.applogs import parse_log_lines
from marquee.sources.eventlog import append_events, read_events
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import SCHEMAS, read_table

# Canonical interaction vocabulary and device list, exact spellings.
INTERACTION_TYPES = [
    "impression", "click", "play_start", "play_stop", "complete", "like", "dislike", "rating",
    "search", "add_to_watchlist", "remove_from_watchlist", "not_interested",
]
DEVICES = ["tv", "mobile", "web", "tablet", "other"]


def feedback_events(spark: SparkSession, root: str, name: str = "feedback_events") -> DataFrame:
    return read_table(spark, root, name)


def v3_events(events: DataFrame) -> DataFrame:
    return events.where((F.col("app_version") == "v3") & F.col("movieId").isNotNull()).withColumn(
        "event", fb.normalise_event())


def v4_events(events: DataFrame) -> DataFrame:
    return events.where((F.col("app_version") == "v4") & F.col("movieId").isNotNull())


def app_log_events(spark: SparkSession, root: str, name: str = "app_log_lines") -> DataFrame:
    return parse_log_lines(read_table(spark, root, name))


def watch_lines(spark: SparkSession, root: str) -> DataFrame:
    return app_log_events(spark, root).where(F.col("log") == "watch")


def watch_state_rows(watch: DataFrame) -> DataFrame:
    """Latest watch line per (user, movie): largest ts, then larger line_id."""
    return watch.where(F.col("movie_id") >= 0).groupBy("user_id", "movie_id").agg(
        F.max_by("action", F.struct("ts", "line_id")).alias("state"))


def continue_watching_rows(watch: DataFrame) -> DataFrame:
    """Movies whose latest state is watch_start, numbered by first appearance per user."""
    state = watch_state_rows(watch).where(F.col("state") == "watch_start")
    first = watch.where(F.col("movie_id") >= 0).groupBy("user_id", "movie_id").agg(
        F.min("line_id").alias("_first"))
    rows = state.join(first, ["user_id", "movie_id"])
    return topk(rows, ["user_id"], [F.col("_first").asc()], None, rank="position").select(
        "user_id", "movie_id", "position")


def last_watched_rows(watch: DataFrame) -> DataFrame:
    """Movie of each user's newest watch line; on equal ts the earlier line wins."""
    return watch.groupBy("user_id").agg(
        F.max_by("movie_id", F.struct(F.col("ts"), (-F.col("line_id")).alias("neg_line"))).alias("movie_id"))


def liked_genre_rows(feedback: DataFrame, top_n: int = 5) -> DataFrame:
    """Top genres in the context of each user's like actions, ties by first seen."""
    likes = feedback.where(F.col("action") == "like").select(
        "user_id", "line_id", F.split(F.coalesce(F.col("context")["genres"], F.lit("")), r"\|").alias("toks"))
    toks = likes.select("user_id", "line_id", F.posexplode("toks").alias("pos", "genre")).select(
        "user_id", "line_id", "pos", F.trim("genre").alias("genre")).where(F.col("genre") != "")
    counts = toks.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("like_count"), F.min(F.struct("line_id", "pos")).alias("_first"))
    return topk(counts, ["user_id"], [F.col("like_count").desc(), F.col("_first").asc()], top_n).select(
        "user_id", "genre", "like_count", "rank")


def validate_events(events: DataFrame) -> DataFrame:
    """``accepted`` and the first failed check as ``reason`` for each event."""
    it = F.col("interaction_type")
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("item_id").isNull(), "missing_item_id")
        .when(it.isNull(), "missing_interaction_type")
        .when(F.col("ts_unix").isNull(), "missing_ts_unix")
        .when(~it.isin(*INTERACTION_TYPES), "bad_interaction_type")
        .when(F.col("device").isNotNull() & ~F.col("device").isin(*DEVICES), "bad_device")
    )
    return events.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# Jobs over a root folder.

def feedback_state_v3(spark: SparkSession, root: str) -> DataFrame:
    return fb.state_v3(v3_events(feedback_events(spark, root)))


def feedback_state_v4(spark: SparkSession, root: str) -> DataFrame:
    return fb.state_v4(v4_events(feedback_events(spark, root)))


def feedback_state_resettable(spark: SparkSession, root: str) -> DataFrame:
    events = feedback_events(spark, root).withColumn("event", fb.normalise_event())
    return fb.state_resettable(events)


def read_app_logs(spark: SparkSession, root: str) -> DataFrame:
    return app_log_events(spark, root)


def watch_state(spark: SparkSession, root: str) -> DataFrame:
    return watch_state_rows(watch_lines(spark, root))


def continue_watching(spark: SparkSession, root: str) -> DataFrame:
    return continue_watching_rows(watch_lines(spark, root))


def last_watched(spark: SparkSession, root: str) -> DataFrame:
    return last_watched_rows(watch_lines(spark, root))


def liked_genres(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    return liked_genre_rows(app_log_events(spark, root).where(F.col("log") == "feedback"), top_n)


def validate_app_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per event: accepted flag and reason.

    Accepted rows and the quarantined rejects are stored as two tables in ``out`` or a new folder.
    """
    checked, folder = validate_events(read_table(spark, root, "app_events")), output_folder(spark, out, "events")
    accepted = store(checked.where("accepted").drop("accepted", "reason"), folder, "accepted_events")
    rejected = store(checked.where(~F.col("accepted")).drop("accepted"), folder, "rejected_events")
    return accepted.select("event_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")).union(
        rejected.select("event_id", F.lit(False), "reason"))


def merge_event_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rating history with ratings given in the app: the latest of a user and movie wins, then the higher one.

    Stores ``merged_ratings`` and, with a reason each, ``rejected_event_ratings``
    in ``out`` or a new folder beside the checkpoints, and returns the stored table.
    """
    events = validate_events(read_table(spark, root, "app_events")).where(
        F.col("accepted") & (F.col("interaction_type") == "rating"))
    given = events.select(
        parse_decimal_long("user_id").alias("userId"), parse_decimal_long("item_id").alias("movieId"),
        F.col("rating_value").alias("rating"), F.col("ts_unix").alias("timestamp"), F.lit("app_events").alias("source"),
        "event_id", "user_id", "item_id")
    reason = F.when(F.col("userId").isNull(), "bad_user_id").when(F.col("movieId").isNull(), "bad_item_id").otherwise(
        rating_rejection())
    given = given.withColumn("reason", reason)
    history = read_table(spark, root, "ratings").where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & rating_rejection().isNull())
    columns = ["userId", "movieId", "rating", "timestamp", "source"]
    rows = history.withColumn("source", F.lit("ratings")).select(columns).union(given.where("reason is null").select(columns))
    # On a full tie the history wins, as its name is the greater one.
    best = rows.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating", "source")).alias("best"))
    folder = output_folder(spark, out, "ratings")
    store(given.where("reason is not null").select("event_id", "user_id", "item_id", "rating", "timestamp", "reason"),
          folder, "rejected_event_ratings")
    return store(best.select("userId", "movieId", "best.rating", "best.timestamp", "best.source"), folder, "merged_ratings")


def append_feedback_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append the feedback table to a JSON-lines event folder and read the folder back."""
    target = output_folder(spark, folder, "feedback-log")
    append_events(feedback_events(spark, root), target, batch_id=0)
    return read_events(spark, target, SCHEMAS["feedback_events"])


MERGE_EVENT_RATINGS_SQL = """
WITH given AS (
    SELECT trim(user_id, ' ') AS u, trim(item_id, ' ') AS i, rating_value AS rating, ts_unix AS "timestamp" FROM app_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_unix IS NOT NULL AND interaction_type = 'rating'
      AND coalesce(device, 'tv') IN ('tv', 'mobile', 'web', 'tablet', 'other')
),
rows AS (
    SELECT userId, movieId, rating, "timestamp", 'ratings' AS source FROM ratings
    UNION ALL
    SELECT TRY_CAST(u AS BIGINT), TRY_CAST(i AS BIGINT), rating, "timestamp", 'app_events' FROM given
    WHERE regexp_full_match(u, '[0-9]+') AND regexp_full_match(i, '[0-9]+')
)
SELECT userId, movieId, rating, "timestamp", source FROM rows
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC NULLS LAST, rating DESC, source DESC) = 1"""

FEEDBACK_V3_SQL = """
WITH e AS (SELECT userId, movieId, lower(trim(event)) AS event, ts, event_seq FROM feedback_events
           WHERE app_version = 'v3' AND movieId IS NOT NULL),
s AS (SELECT userId, movieId,
        coalesce(arg_max_null(event, (ts, event_seq)) FILTER (WHERE event IN ('like', 'unlike')) = 'like', false) AS liked,
        coalesce(arg_max_null(event, (ts, event_seq)) FILTER (WHERE event IN ('watched', 'unwatch')) = 'watched', false)
            AS watched,
        coalesce(arg_max_null(event, (ts, event_seq)) FILTER (WHERE event IN ('start', 'unstart')) = 'start', false)
            AS st
      FROM e GROUP BY 1, 2)
SELECT userId, movieId, liked, watched, st AND NOT watched AS started FROM s
WHERE liked OR watched OR (st AND NOT watched)"""

FEEDBACK_V4_SQL = """
WITH e AS (SELECT * FROM feedback_events WHERE app_version = 'v4' AND movieId IS NOT NULL),
s AS (SELECT userId, movieId,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('like', 'remove_like')) = 'like', false) AS liked,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('watch_later', 'remove_watch_later'))
                 = 'watch_later', false) AS watch_later,
        coalesce(bool_or(event = 'watched'), false) AS watched,
        coalesce(bool_or(event = 'skip'), false) AS skipped
      FROM e GROUP BY 1, 2)
SELECT * FROM s WHERE liked OR watch_later OR watched OR skipped"""

FEEDBACK_RESETTABLE_SQL = """
WITH e AS (SELECT userId, movieId, lower(trim(event)) AS event, event_seq FROM feedback_events),
r AS (SELECT userId, max(event_seq) AS last_reset FROM e WHERE event = 'reset' GROUP BY 1),
a AS (SELECT e.* FROM e LEFT JOIN r USING (userId)
      WHERE e.movieId IS NOT NULL AND e.event <> 'reset' AND (r.last_reset IS NULL OR e.event_seq > r.last_reset)),
s AS (SELECT userId, movieId,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('like', 'unlike')) = 'like', false) AS liked,
        coalesce(bool_or(event = 'watched'), false) AS watched,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('watch_later', 'remove_watch_later'))
                 = 'watch_later', false) AS wl,
        coalesce(arg_max_null(event, event_seq) FILTER (WHERE event IN ('start', 'remove_start')) = 'start', false) AS st
      FROM a GROUP BY 1, 2)
SELECT userId, movieId, liked, watched, wl AND NOT watched AS watch_later, st AND NOT watched AS started
FROM s WHERE liked OR watched OR (wl AND NOT watched) OR (st AND NOT watched)"""

APP_LOGS_CTE = """
parsed AS (
    SELECT line_id, log, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
    FROM app_log_lines
),
logs AS (
    SELECT line_id, log,
           CAST(j->>'ts' AS BIGINT) AS ts, CAST(j->>'user_id' AS BIGINT) AS user_id,
           CAST(j->>'movie_id' AS BIGINT) AS movie_id,
           CASE WHEN log = 'feedback' THEN j->>'action' WHEN log = 'watch' THEN j->>'event' END AS action,
           j->'context' AS context
    FROM parsed
    WHERE j IS NOT NULL AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.movie_id') IN ('BIGINT', 'UBIGINT')
),
watch AS (SELECT * FROM logs WHERE log = 'watch'),
watch_state AS (
    SELECT user_id, movie_id, arg_max_null(action, (ts, line_id)) AS state
    FROM watch WHERE movie_id >= 0 GROUP BY 1, 2
)
"""

READ_APP_LOGS_SQL = "WITH " + APP_LOGS_CTE + """
SELECT line_id, log, ts, user_id, movie_id, action FROM logs"""
WATCH_STATE_SQL = "WITH " + APP_LOGS_CTE + "SELECT * FROM watch_state"
CONTINUE_WATCHING_SQL = "WITH " + APP_LOGS_CTE + """
SELECT s.user_id, s.movie_id,
       CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY f.first_line) AS INTEGER) AS position
FROM watch_state s JOIN (SELECT user_id, movie_id, min(line_id) AS first_line FROM watch
                         WHERE movie_id >= 0 GROUP BY 1, 2) f USING (user_id, movie_id)
WHERE s.state = 'watch_start'"""
LAST_WATCHED_SQL = "WITH " + APP_LOGS_CTE + """
SELECT user_id, arg_max_null(movie_id, (ts, -line_id)) AS movie_id FROM watch GROUP BY 1"""
LIKED_GENRES_SQL = "WITH " + APP_LOGS_CTE + r""",
likes AS (SELECT user_id, line_id, string_split(coalesce(context->>'genres', ''), '|') AS toks
          FROM logs WHERE log = 'feedback' AND action = 'like'),
toks AS (SELECT user_id, line_id, trim(toks[i]) AS genre, i AS pos
         FROM likes, range(1, len(toks) + 1) t(i) WHERE trim(toks[i]) <> ''),
c AS (SELECT user_id, genre, count(*) AS like_count, min((line_id, pos)) AS f FROM toks GROUP BY 1, 2)
SELECT user_id, genre, like_count, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY like_count DESC, f) AS INTEGER) AS rank
    FROM c) WHERE rank <= 5"""
VALIDATE_APP_EVENTS_SQL = """
SELECT event_id,
       reason IS NULL AS accepted, reason
FROM (SELECT event_id,
        CASE WHEN user_id IS NULL THEN 'missing_user_id'
             WHEN item_id IS NULL THEN 'missing_item_id'
             WHEN interaction_type IS NULL THEN 'missing_interaction_type'
             WHEN ts_unix IS NULL THEN 'missing_ts_unix'
             WHEN interaction_type NOT IN ('impression', 'click', 'play_start', 'play_stop', 'complete', 'like',
                  'dislike', 'rating', 'search', 'add_to_watchlist', 'remove_from_watchlist', 'not_interested')
                  THEN 'bad_interaction_type'
             WHEN device IS NOT NULL AND device NOT IN ('tv', 'mobile', 'web', 'tablet', 'other') THEN 'bad_device'
        END AS reason
      FROM app_events)"""
APPEND_FEEDBACK_EVENTS_SQL = """
SELECT event_seq, ts, userId, movieId, event, app_version, meta FROM feedback_events"""
