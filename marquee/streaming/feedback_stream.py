"""Feedback state kept current while the feedback log arrives as a stream.

The per-(user, movie) v4 state is a streaming aggregate in update mode: the
state store holds each key's running aggregate, so repeated deliveries and
events that are late in ``ts`` change nothing (order is by arrival,
``event_seq``) and no watermark ever drops feedback.  Each micro-batch
appends the keys it changed to a state log, one folder per batch id,
so a batch replayed after a restart is not stored twice.  The current state
is the newest version of each key.

Every so many batches the log is folded into a snapshot with one row per key.
Readers take the newest snapshot and the batches after it, so what they read
follows the number of keys, however long the stream has been running.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import feedback as fb
from marquee.operators.feedback import any_event, latest_is
from marquee.session import checkpoint_dir
from marquee.sources.eventlog import stream_source, write_once
from marquee.sources.tables import SCHEMAS, read_stored, table_path

STATE_COLUMNS = ["userId", "movieId", "liked", "watch_later", "watched", "skipped"]
NEWEST_COLUMNS = ["app_version", "userId", "movieId", "event", "event_seq", "newest"]
# Batches between two snapshots of the state.
SNAPSHOT_EVERY = 20
PROFILE_EVENTS = sorted({*fb.V3_EVENTS, *fb.V4_EVENTS, "remove_start"})


def v4_state_aggregate(events: DataFrame) -> DataFrame:
    """The v4 fold as an aggregate usable on a stream (no flag filter yet)."""
    ev = F.col("event")
    order = F.col("event_seq")
    v4 = events.where((F.col("app_version") == "v4") & F.col("movieId").isNotNull())
    return v4.groupBy("userId", "movieId").agg(
        latest_is(ev, order, "like", "remove_like").alias("liked"),
        latest_is(ev, order, "watch_later", "remove_watch_later").alias("watch_later"),
        any_event(ev, "watched").alias("watched"),
        any_event(ev, "skip").alias("skipped"),
    )


def newest_versions(log: DataFrame) -> DataFrame:
    """The newest version of each key's v4 state."""
    latest = log.groupBy("userId", "movieId").agg(F.max_by(F.struct(*STATE_COLUMNS[2:]), "batch").alias("s"))
    return latest.select("userId", "movieId", "s.*")


def state_log(spark: SparkSession, work: str) -> DataFrame:
    """All versions since the newest snapshot, and that snapshot, with the ``batch`` that each row is from."""
    log = spark.read.parquet(os.path.join(work, "state_log"))
    snapshots = read_stored(spark, os.path.join(work, "snapshots"))
    if snapshots is None:
        return log
    newest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == newest).unionByName(log.where(F.col("batch") > newest))


def _append_versions(work: str, columns: list[str], fold, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.select(*columns).write, os.path.join(work, "state_log", f"batch={batch_id}"))
        if (batch_id + 1) % snapshot_every == 0:
            write_once(fold(state_log(batch.sparkSession, work)).write, os.path.join(work, "snapshots", f"batch={batch_id}"))
    return write


def newest_events(events: DataFrame) -> DataFrame:
    """The newest event of each name per key, by arrival and by time.

    All feedback rules look only at the newest event of each name, so folding
    these rows gives the state of the whole log.  Being maxima, they don't
    depend on the order in which events arrive.
    """
    named = events.withColumn("event", fb.normalise_event()).where(F.col("event").isin(PROFILE_EVENTS))
    return named.groupBy("app_version", "userId", "movieId", "event").agg(
        F.max("event_seq").alias("event_seq"), F.max(F.struct("ts", "event_seq")).alias("newest"))


def newest_of_log(log: DataFrame) -> DataFrame:
    """What :func:`newest_events` gives for all events of the batches in ``log``."""
    return log.groupBy("app_version", "userId", "movieId", "event").agg(
        F.max("event_seq").alias("event_seq"), F.max("newest").alias("newest"))


def run_state_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                     aggregate=v4_state_aggregate, columns: list[str] = STATE_COLUMNS, fold=newest_versions,
                     snapshot_every: int = SNAPSHOT_EVERY):
    """Process every file that has arrived under ``source`` and stop (availableNow).

    ``source`` is a folder that Parquet files of the feedback log arrive in, or
    one such file.

    ``work`` holds the query checkpoint and the state log; running again with
    the same ``work`` resumes from the last committed batch.  ``fold`` makes one
    row per key of the log, for the snapshot after each ``snapshot_every`` batches.
    """
    reader = spark.readStream.schema(SCHEMAS["feedback_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, only = stream_source(spark, source)
    if only:
        reader = reader.option("pathGlobFilter", only)
    events = reader.parquet(folder)
    query = (
        aggregate(events).writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(_append_versions(work, columns, fold, snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_state(spark: SparkSession, work: str) -> DataFrame:
    """Newest version of each key in the state log, keys with a true flag only."""
    return newest_versions(state_log(spark, work)).where(F.col("liked") | F.col("watch_later") | F.col("watched") | F.col("skipped"))


def stream_feedback_state(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the state stream over the stored feedback log and return the resulting state."""
    work = work or os.path.join(checkpoint_dir(spark), f"feedback-stream-{uuid.uuid4().hex}")
    run_state_stream(spark, table_path(root, "feedback_events"), work)
    return current_state(spark, work)


def current_profiles(spark: SparkSession, work: str) -> DataFrame:
    """State under the v3 and the resettable rules, with ``rules`` naming them; keys with a true flag only."""
    log = newest_of_log(state_log(spark, work))
    v3 = log.where((F.col("app_version") == "v3") & F.col("movieId").isNotNull()).select(
        "userId", "movieId", "event", "newest.*")
    flags = ["userId", "movieId", "liked", "watched", "watch_later", "started"]
    return fb.state_v3(v3).withColumn("watch_later", F.lit(False)).select(F.lit("v3").alias("rules"), *flags).union(
        fb.state_resettable(log).select(F.lit("resettable").alias("rules"), *flags))


def stream_feedback_profiles(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the stored feedback log and return the state under both sets of rules; ``work`` resumes a stopped run."""
    work = work or os.path.join(checkpoint_dir(spark), f"feedback-profiles-{uuid.uuid4().hex}")
    run_state_stream(spark, table_path(root, "feedback_events"), work, aggregate=newest_events, columns=NEWEST_COLUMNS,
                     fold=newest_of_log)
    return current_profiles(spark, work)
