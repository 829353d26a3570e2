"""Streaming feedback: the refreshed slates equal the batch computation, across a restart."""

import datetime as dt

from pyspark.sql import functions as F
from marquee.sources.tables import SCHEMAS
from marquee.streaming.feedback_stream import (
    NEWEST_COLUMNS, current_profiles, newest_events, run_state_stream,
)


def _events(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(seq, t0 + dt.timedelta(minutes=m), u, i, e, "v4", None) for seq, m, u, i, e in rows]
    return spark.createDataFrame(data, SCHEMAS["feedback_events"])


def test_profiles_do_not_depend_on_arrival_order_or_restarts(spark, tmp_path):
    # Made-up events; the reset of user 10 arrives after an event that follows it.
    rows = [(1, 0, 10, 100, "watched"), (3, 2, 10, 100, "start"), (2, 1, 10, -1, "reset"), (4, 3, 11, 100, " Like "),
            (4, 3, 11, 100, " Like "), (6, -9, 11, 100, "unlike"), (5, 4, 12, 101, "watch_later")]
    events = _events(spark, rows).withColumn("app_version", F.lit("v3"))
    src, work = str(tmp_path / "events"), str(tmp_path / "work")
    for part in (events.where("event_seq in (3, 6)"), events.where("event_seq not in (3, 6)")):
        part.coalesce(1).write.mode("append").parquet(src)
        run_state_stream(spark, src, work, aggregate=newest_events, columns=NEWEST_COLUMNS)
    got = {tuple(r) for r in current_profiles(spark, work).collect()}
    assert got == {("v3", 10, 100, False, True, False, False), ("v3", 11, 100, True, False, False, False),
                   ("resettable", 10, 100, False, False, False, True), ("resettable", 12, 101, False, False, True, False)}
