"""Booking sessions: equal to a plain loop over each customer's requests, however they arrive."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from conftest import data_dir, norm, rows_of
from marquee.streaming import sessions, stateful

START = dt.datetime(2026, 5, 18, 23, 0)


def _plain(attempts, gap=sessions.GAP):
    """Rows of (request_id, requested_at, showtime_id, email, outcome, seats_booked) by session."""
    by_customer = defaultdict(dict)
    for row in attempts:
        key = (row[3] or "").strip().lower()
        if key:
            by_customer[key][row[0]] = row
    out = []
    for key, rows in by_customer.items():
        runs = []
        for row in sorted(rows.values(), key=lambda r: r[1]):
            if not runs or row[1] - runs[-1][-1][1] > gap:
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            won = [r for r in run if r[4] == "accepted"]
            out.append((key, run[0][1], run[-1][1], len(run), len({r[2] for r in run} - {None}), len(won),
                        sum(r[4] == "seats_taken" for r in run), sum(r[5] for r in won)))
    return sorted(out, key=lambda row: tuple((x is None, str(x)) for x in row))


def _run(spark, scratch, batches, gap=sessions.GAP):
    """The sessions after each of the batches, which arrive as files with a restart in between."""
    folder, path = os.path.join(scratch, "in"), lambda name: os.path.join(scratch, name)
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, sessions.ATTEMPT).coalesce(1).write.parquet(f"{folder}/{number}")
        stream = spark.readStream.schema(sessions.ATTEMPT).parquet(f"{folder}/*")
        sessions.start_booking_sessions(spark, stream, path("out"), path("state"), gap).awaitTermination()
        yield rows_of(sessions.read_sessions(spark, path("out")))


def test_late_requests_join_sessions_over_midnight(spark, scratch_dir):
    # Made-up requests: minutes after 23:00, of one address in different spellings and another one.
    request = lambda i, minutes, email="ann@example.com", outcome="accepted": (
        i, START + dt.timedelta(minutes=minutes), f"s{i % 3}", email, outcome, 2 if outcome == "accepted" else None)
    batches = [
        [request(1, 0), request(2, 30), request(3, 61), request(4, 130, " ANN@example.com ", "seats_taken"), request(5, 0, "bo@example.com")],
        [request(6, 100, outcome="invalid_body"), request(3, 61), request(7, 5, None), request(8, 5, "  ")],
        [request(9, 31), request(10, 75), request(11, -25, "Bo@example.com")],
        [request(9, 31)],
    ]
    seen = []
    for batch, got in zip(batches, _run(spark, scratch_dir, batches)):
        seen += batch
        assert got == _plain(seen)
    assert [(r[0], r[3]) for r in got] == [("ann@example.com", 7), ("bo@example.com", 2)]


def test_a_session_longer_than_the_days_around_a_request_is_kept_whole(spark, scratch_dir):
    every = [(i, START + dt.timedelta(hours=6 * i), "s", "c@example.com", "accepted", 1) for i in range(20)]
    gap = dt.timedelta(hours=6)
    *_, got = _run(spark, scratch_dir, [every[:10] + every[11:], [every[10]]], gap)
    assert got == _plain(every, gap) and len(got) == 1


def test_sessions_follow_live_admission(spark, scratch_dir):
    source, path = data_dir("sf0.001"), lambda name: os.path.join(scratch_dir, name)
    stateful.start_stream_admission(spark, source, path("admitted"), path("state1")).awaitTermination()
    stream = spark.readStream.schema(sessions.ATTEMPT).parquet(path("admitted/attempts/*"))
    sessions.start_booking_sessions(spark, stream, path("out"), path("state2")).awaitTermination()
    assert rows_of(sessions.read_sessions(spark, path("out"))) == rows_of(sessions.booking_sessions(spark, source))
