"""Audit rules against their plain-SQL statements, plus hand-built edge cases."""

import datetime as dt
import itertools

import pytest

from conftest import assert_same, data_dir, duck
from marquee.operators import audit as q
from marquee.sources.store import Store, read_schema

NAMES = ["key_violations", "reference_violations", "composite_reference_violations",
         "check_violations", "not_null_violations", "total_mismatch", "empty_headers",
         "double_sold_seats", "repeated_export_rows", "room_schedule_overlaps",
         "seat_price_mismatch", "audit_booking_store"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(q, name)(spark, source), duck(source), getattr(q, name.upper() + "_SQL"))


def _ts(day, hour, minute=0):
    return dt.datetime(2026, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def test_room_overlaps_equal_brute_force(spark):
    movies = [("m-long", "Long", None, None, None, 200, None),
              ("m-short", "Short", None, None, None, 90, None),
              ("m-zero", "Zero", None, None, None, 0, None),
              ("m-null", "Null", None, None, None, None, None)]
    # Screenings across bin edges (05:00-06:00 UTC, midnight), back to back and nested.
    starts = [("r1", "m-long", _ts(4, 4, 30)), ("r1", "m-short", _ts(4, 6, 10)),
              ("r1", "m-short", _ts(4, 7, 40)), ("r1", "m-long", _ts(4, 22, 30)),
              ("r1", "m-short", _ts(5, 0, 15)), ("r1", "m-zero", _ts(4, 7, 0)),
              ("r1", "m-null", _ts(4, 7, 0)), ("r1", "m-missing", _ts(4, 7, 0)),
              ("r2", "m-short", _ts(4, 11)), ("r2", "m-short", _ts(4, 12, 30)),
              ("r2", "m-long", _ts(4, 11)), ("r3", "m-long", _ts(4, 11))]
    shows = [(f"st-{i:02d}", m, r, s, None, None) for i, (r, m, s) in enumerate(starts)]
    store = Store.of(movies=spark.createDataFrame(movies, read_schema("movies")),
                     showtimes=spark.createDataFrame(shows, read_schema("showtimes")))
    got = sorted(tuple(r) for r in q.build_room_schedule_overlaps(store, bin_hours=6).collect())
    runtime = {m[0]: m[5] for m in movies}
    spans = [(sid, r, s, s + dt.timedelta(minutes=runtime.get(m) or 0))
             for sid, m, r, s, _, _ in shows if (runtime.get(m) or 0) > 0]
    expected = sorted(
        (a[1], a[0], b[0], int((min(a[3], b[3]) - max(a[2], b[2])).total_seconds() // 60))
        for a, b in itertools.permutations(spans, 2)
        if a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3])
    assert got == expected
    assert len(expected) >= 4


def test_check_rules_let_nulls_pass(spark):
    movies = spark.createDataFrame(
        [("m1", "A", None, None, None, None, None), ("m2", "B", None, None, None, 0, None),
         ("m3", "C", None, None, None, -5, None)], read_schema("movies"))
    store = Store.of(movies=movies)
    rows = dict((r.rule + ":" + r.row_id, r.value) for r in q.build_check_violations(
        store.with_tables(**{t: spark.createDataFrame([], read_schema(t)) for t in
                             ["auditoriums", "seats", "showtimes", "bookings", "booking_seats"]})
    ).collect())
    assert rows == {"movies_runtime:m2": "0", "movies_runtime:m3": "-5"}


def test_seat_id_format(spark):
    seats = spark.createDataFrame([
        ("r1-A01", "r1", "A", 1, "standard"), ("r1-A12", "r1", "A", 12, "standard"),
        ("r1-B112", "r1", "B", 112, "standard"), ("r1-B2", "r1", "B", 2, "standard"),
        ("r2-A01", "r1", "A", 1, "standard")], read_schema("seats"))
    bad = {r.seat_id: r.expected_seat_id for r in q.build_seat_id_format(Store.of(seats=seats)).collect()}
    assert bad == {"r1-B2": "r1-B02", "r2-A01": "r1-A01"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seat_id_format_matches_sql_statement(spark, folder):
    source = data_dir(folder)
    assert_same(q.seat_id_format(spark, source), duck(source), q.SEAT_ID_FORMAT_SQL)
