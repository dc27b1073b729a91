"""Sessions from a feed in several files: late events, closing, restarts and the exact gap."""

from __future__ import annotations

from datetime import datetime, timedelta

from orderlake.config import fresh_folder
from orderlake.streaming import sessions

START = datetime(2024, 5, 1)
HOUR = timedelta(hours=1)
EVENTS = "event_id long, ts timestamp_ntz, user_id long"


class Feed:
    """A folder of event files, and the sessions written from it."""

    def __init__(self, spark):
        self.spark, self.folder = spark, fresh_folder(spark, "sessions-test")
        self.events = f"{self.folder}/events"

    def arrive(self, *rows, ended=False, delay=2 * HOUR):
        rows = [(i, None if at is None else START + at, user) for i, at, user in rows]
        self.spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(self.events)
        stream = self.spark.readStream.schema(EVENTS).parquet(self.events)
        return sessions.keep_sessions(stream, delay, self.folder, ended)

    def found(self):
        return sorted((r.user_id, r.session_start - START, r.session_end - START, r.n_events) for r in sessions.read_sessions(self.spark, self.folder).collect())


def test_the_gap_is_exact(spark):
    """Four hours still belong to a session, a microsecond more does not; repeated events change nothing."""
    feed, more = Feed(spark), timedelta(microseconds=1)
    late = feed.arrive((1, 0 * HOUR, 1), (2, 4 * HOUR, 1), (2, 4 * HOUR, 1), (3, 0 * HOUR, 2), (4, 4 * HOUR + more, 2), (5, None, 1), (6, 0 * HOUR, None), ended=True)
    assert late == 0
    assert feed.found() == [(1, 0 * HOUR, 4 * HOUR, 2), (2, 0 * HOUR, 0 * HOUR, 1), (2, 4 * HOUR + more, 4 * HOUR + more, 1)]


def test_late_events_and_restarts(spark):
    feed = Feed(spark)
    assert feed.arrive((1, 0 * HOUR, 1), (2, 6 * HOUR, 1)) == 0
    # In time: it joins the two sessions. The next call goes on from the checkpoint.
    assert feed.arrive((3, 4.001 * HOUR, 1)) == 0
    assert feed.arrive((4, 3.9 * HOUR, 1), (5, 3.8 * HOUR, 2), (6, 20 * HOUR, 3)) == 2
    assert feed.found() == [(1, 0 * HOUR, 0 * HOUR, 1), (1, 4.001 * HOUR, 6 * HOUR, 2)]
    assert feed.arrive((7, 21 * HOUR, 3), ended=True) == 0
    assert feed.found()[2:] == [(3, 20 * HOUR, 21 * HOUR, 2)]


def test_closed_sessions_free_their_state(spark):
    """With one user an hour, what is held does not grow with the feed."""
    feed = Feed(spark)
    held = []
    for day in range(3):
        feed.arrive(*[(100 * day + i, (24 * day + i) * HOUR, 100 * day + i) for i in range(24)])
        held.append(spark.read.format("statestore").option("operatorId", 0).load(f"{feed.folder}/checkpoint").count())
    assert held[2] <= held[0] < 24
    assert len(feed.found()) > 48
