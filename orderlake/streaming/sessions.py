"""User sessions from a feed of shop events.

Events may arrive late and twice. A watermark follows the latest event time seen
by a fixed delay: events older than it are left out and counted, and a session
is written once no event can reach it any more, which frees what is held for it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.slices import EPOCH, epoch_micros
from orderlake.streaming.feeds import append_to_files

SESSION_GAP = timedelta(hours=4)
EVENT = "user_id long, event_id long, at timestamp"
# Later than any event; a row with this time closes all sessions.
END_OF_FEED = datetime(9000, 1, 1)


def _interval(span: timedelta) -> str:
    return f"{span // timedelta(microseconds=1)} microseconds"


def _zoneless(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH))


def session_events(events: DataFrame) -> DataFrame:
    """``user_id``, ``event_id`` and the time ``at`` of the events that have a user and a time."""
    return events.where("user_id is not null and ts is not null").select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("event_id").cast("long").alias("event_id"),
        F.timestamp_micros(epoch_micros(F.col("ts").cast("timestamp_ntz"))).alias("at"),
    )


def user_sessions(events: DataFrame, delay: timedelta, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of a stream of :func:`session_events`: a user's events of which none follows the last by more than ``gap``.

    Returns ``user_id``, ``session_start``, ``session_end`` (first and last
    event) and ``n_events``, the distinct event ids. An event that arrives more
    than ``delay`` behind the latest one seen is left out; one in time may
    extend a session or join two. Repeated events are dropped on arrival. Until
    its session closes, the state holds each event's id.
    """
    in_time = events.withWatermark("at", _interval(delay)).dropDuplicates(["user_id", "event_id", "at"])
    # Spark joins sessions that touch, so an event exactly one gap later still belongs to the session.
    session = F.session_window("at", _interval(gap)).alias("session")
    return (
        in_time.groupBy("user_id", session)
        .agg(F.max("at").alias("last"), F.size(F.collect_set("event_id")).cast("long").alias("n_events"))
        .select("user_id", _zoneless(F.col("session.start")).alias("session_start"), _zoneless(F.col("last")).alias("session_end"), "n_events")
    )


def keep_sessions(events: DataFrame, delay: timedelta, folder: str, ended: bool = False, gap: timedelta = SESSION_GAP) -> int:
    """Append the closed sessions of a feed to ``<folder>/table``; returns how many events came too late.

    Progress and open sessions stay in ``<folder>/checkpoint``, so the next call
    goes on where this one stopped. With ``ended`` the feed is over: once it is
    drained, all sessions left are closed, and events that still come are late.
    """
    spark = events.sparkSession
    clock = f"{folder}/clock"
    spark.createDataFrame([], EVENT).write.mode("append").parquet(clock)

    def run() -> int:
        ticks = spark.readStream.schema(EVENT).parquet(clock)
        sessions = user_sessions(session_events(events).unionByName(ticks), delay, gap)
        return append_to_files(sessions, f"{folder}/table", f"{folder}/checkpoint")

    late = run()
    if ended:
        # This row's own session never closes, so it is never written.
        spark.createDataFrame([(None, 0, END_OF_FEED)], EVENT).write.mode("append").parquet(clock)
        late += run()
    return late


def longest_delay(events: DataFrame) -> timedelta:
    """The time that a table of events spans; none of them can be later than that."""
    row = events.agg(F.max(epoch_micros(F.col("ts").cast("timestamp_ntz"))) - F.min(epoch_micros(F.col("ts").cast("timestamp_ntz")))).first()
    return timedelta(microseconds=(row[0] or 0) + 1000)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("user_id long, session_start timestamp_ntz, session_end timestamp_ntz, n_events long").parquet(f"{folder}/table")


# The same sessions from the whole table at once, for DuckDB.
SESSIONS_SQL = """
WITH timed AS (
  SELECT user_id, ts, event_id,
         coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 4 HOUR, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM timed
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS n_events
FROM numbered GROUP BY user_id, session
"""
