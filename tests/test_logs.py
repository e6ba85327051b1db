"""Visits cut from web requests."""

from datetime import datetime, timedelta

from quarry.operators import logs as L


def test_sessions_break_after_more_than_the_silence(spark):
    start = datetime(2026, 3, 1, 0, 10)
    minutes = {"a": [0, 30, 60, 90.5, 91], "b": [0, 0, 29, 75], "c": [5]}
    rows = [(who, start + timedelta(minutes=m), m == 0) for who, times in minutes.items() for m in times]
    got = L.sessions(spark.createDataFrame(rows, "client string, event_time timestamp, has_error boolean")).collect()
    found = sorted((r.client, r.session, (r.ended_at - r.started_at).total_seconds() / 60, r.requests, r.error_requests) for r in got)
    assert found == [("a", 1, 60, 3, 1), ("a", 2, 0.5, 2, 0), ("b", 1, 29, 3, 2), ("b", 2, 0, 1, 0), ("c", 1, 0, 1, 0)]
