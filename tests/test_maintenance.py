"""Maintenance operators and the jobs that publish store tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, rows_of
from marquee.operators import audit, gold, maintenance as m
from marquee.plans import store_jobs
from marquee.sources.store import STORE_TABLES, Store, read_schema

NAMES = ["apply_showtime_changes", "apply_cancellations", "merge_booking_seats", "recompute_totals",
         "delete_empty_headers", "dedupe_request_retries", "load_booking_store"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(m, name)(spark, source), duck(source), getattr(m, name.upper() + "_SQL"))


def _ts(h, mi=0):
    return dt.datetime(2026, 5, 20, h, mi, tzinfo=dt.timezone.utc)


def test_latest_change_wins_and_new_showings_are_added(spark):
    shows = spark.createDataFrame([
        ("s1", "m1", "r1", _ts(11), 10, 15), ("s2", "m2", "r1", _ts(15), 10, 15)],
        "showtime_id string, movie_id string, auditorium_id string, starts_at timestamp, "
        "price_standard int, price_premium int").select(
        *[F.col(c).cast("decimal(8,2)") if c.startswith("price") else F.col(c)
          for c in ["showtime_id", "movie_id", "auditorium_id", "starts_at", "price_standard", "price_premium"]])
    changes = spark.createDataFrame([
        (1, "s1", "m9", "r1", _ts(11), 11, 16, _ts(1)),
        (3, "s1", "m8", "r1", _ts(12), 12, 17, _ts(2)),   # same changed_at, larger id wins
        (2, "s1", "m7", "r1", _ts(13), 13, 18, _ts(2)),
        (4, "s3", "m3", "r2", _ts(19), 9, 14, _ts(1)),    # a new showing
        (4, "s3", "m3", "r2", _ts(19), 9, 14, _ts(1))],   # repeated row
        "change_id long, showtime_id string, movie_id string, auditorium_id string, "
        "starts_at timestamp, price_standard int, price_premium int, changed_at timestamp"
    ).withColumn("price_standard", F.col("price_standard").cast("decimal(8,2)")) \
     .withColumn("price_premium", F.col("price_premium").cast("decimal(8,2)"))
    out = {r.showtime_id: (r.movie_id, r.starts_at.hour) for r in
           m.build_apply_showtime_changes(shows, changes).collect()}
    assert out == {"s1": ("m8", 12), "s2": ("m2", 15), "s3": ("m3", 19)}


def test_load_refuses_to_replace_its_own_exports(spark, scratch_dir):
    with pytest.raises(ValueError, match="new location"):
        store_jobs.run_load_booking_store(spark, scratch_dir, scratch_dir + "/")


def test_load_job_writes_a_store_that_breaks_no_rule(spark, scratch_dir):
    target = os.path.join(scratch_dir, "store")
    report = {r.table_name: (r.rows_read, r.rows_written)
              for r in store_jobs.run_load_booking_store(spark, data_dir("odd"), target).collect()}
    assert set(report) == set(STORE_TABLES)
    assert all(w <= r for r, w in report.values())
    clean = Store.read(spark, target)
    assert audit.build_audit_counts(clean).filter("violations > 0").count() == 0
    assert audit.build_double_sold_seats(clean).count() == 0
    assert audit.build_total_mismatch(clean).count() == 0
    assert audit.build_empty_headers(clean).count() == 0
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    assert quarantine.filter("rule = 'cancelled_booking'").count() > 0
    dropped = {r.table_name: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    store = Store.read(spark, data_dir("odd"))
    for table, (read, written) in report.items():
        distinct = store.table(table).distinct().count()
        assert distinct - written == dropped.get(table, 0)


def test_jobs_refuse_to_overwrite_their_input(spark, scratch_dir):
    # Work on a private copy: the check must fire before anything is written.
    copy = os.path.join(scratch_dir, "store")
    for table in ("showtimes", "showtime_changes"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")) \
            .write.parquet(os.path.join(copy, f"{table}.parquet"))
    before = spark.read.parquet(os.path.join(copy, "showtimes.parquet")).collect()
    for target in ("showtimes.parquet", "showtimes.parquet/", "."):
        with pytest.raises(ValueError):
            store_jobs.run_apply_showtime_changes(spark, copy, os.path.join(copy, target))
    assert spark.read.parquet(os.path.join(copy, "showtimes.parquet")).collect() == before


def test_cancellation_job_frees_seats_and_reports_unknown(spark, scratch_dir):
    source = data_dir("sf0.01")
    target = os.path.join(scratch_dir, "cancel")
    unknown = store_jobs.run_apply_cancellations(spark, source, target)
    store = Store.read(spark, source)
    expected_unknown = store.cancellations.join(store.bookings, "booking_id", "left_anti").count()
    assert unknown.count() == expected_unknown > 0
    cancelled = m.newly_cancelled(store.bookings, store.cancellations)
    seats = spark.read.parquet(os.path.join(target, "booking_seats.parquet"))
    assert seats.join(cancelled, "booking_id", "left_semi").count() == 0
    bookings = spark.read.parquet(os.path.join(target, "bookings.parquet"))
    assert bookings.join(cancelled, "booking_id", "left_semi").filter("status <> 'CANCELLED'").count() == 0


def test_earliest_live_booking_wins_a_seat(spark):
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    bookings = spark.createDataFrame([
        ("b1", "s1", "A", "a@x.io", "CONFIRMED", 10, t0 + dt.timedelta(hours=2), None),
        ("b2", "s1", "B", "b@x.io", "CONFIRMED", 10, t0 + dt.timedelta(hours=1), None),
        ("b0", "s1", "C", "c@x.io", "CANCELLED", 10, t0, t0),
        ("b3", "s1", "D", "d@x.io", "CONFIRMED", 10, t0 + dt.timedelta(hours=1), None)],
        "booking_id string, showtime_id string, customer_name string, customer_email string, "
        "status string, total_amount int, created_at timestamp, cancelled_at timestamp")
    seats = spark.createDataFrame([("r1-A01", "r1", "A", 1, "standard")], read_schema("seats"))
    shows = spark.createDataFrame([("s1", "m1", "r1", t0, None, None)], read_schema("showtimes"))
    sales = spark.createDataFrame(
        [(b, "r1-A01", "s1", "r1", None) for b in ["b0", "b1", "b2", "b3", "b3"]],
        read_schema("booking_seats"))
    store = Store.of(bookings=bookings, seats=seats, showtimes=shows, booking_seats=sales)
    assert [r.booking_id for r in m.build_merge_booking_seats(store).collect()] == ["b2"]


def test_insert_if_absent_keeps_existing_rows_and_yields_on_either_key(spark):
    cols = "booking_id string, seat_id string, showtime_id string"
    existing = spark.createDataFrame([("b1", "A1", "s1"), ("b2", "A2", "s1")], cols)
    incoming = spark.createDataFrame([
        ("b1", "A9", "s1"),   # new (booking, seat) and new (showtime, seat): kept
        ("b3", "A1", "s1"),   # (showtime, seat) already held: dropped
        ("b2", "A2", "s2"),   # (booking, seat) already held: dropped
        ("b4", "A5", "s1"),   # two newcomers want A5 in s1: the first by booking_id wins
        ("b5", "A5", "s1")], cols)
    out = m.build_insert_if_absent(existing, incoming, [["booking_id", "seat_id"], ["showtime_id", "seat_id"]],
                                   order=["booking_id", "seat_id"])
    assert sorted(map(tuple, out.collect())) == [("b1", "A9", "s1"), ("b4", "A5", "s1")]


def test_repairs_can_be_scoped_to_given_bookings(spark):
    store = Store.read(spark, data_dir("sf0.01"))
    mismatched = audit.build_total_mismatch(store).select("booking_id")
    one = mismatched.limit(1)
    fixed = m.build_recompute_totals(store.bookings, store.booking_seats, scope=one)
    changed = fixed.join(m.unique_bookings(store.bookings).select("booking_id", F.col("total_amount").alias("old")),
                         "booking_id").filter("total_amount <> old")
    assert changed.count() == 1
    empty = audit.build_empty_headers(store).select("booking_id")
    kept = m.build_delete_empty_headers(store.bookings, store.booking_seats, scope=empty.limit(1))
    assert m.unique_bookings(store.bookings).count() - kept.count() == 1


def test_command_line_runs_the_gold_refresh(spark, scratch_dir):
    from marquee.plans.__main__ import main
    target = os.path.join(scratch_dir, "cli")
    main(["gold-refresh", "--source", data_dir("sf0.001"), "--target", target, "--table-prefix", "t_cli_",
          "--as-of", "2026-05-18T00:00:00"])
    assert sorted(os.listdir(target)) == ["demand_by_movie_theater_slot", "revenue_by_day", "showtime_occupancy"]


def test_audit_job_writes_inventory_and_quarantine(spark, scratch_dir):
    target = os.path.join(scratch_dir, "audit")
    inventory = store_jobs.run_audit(spark, data_dir("odd"), target)
    assert rows_of(inventory) == rows_of(audit.build_audit_counts(Store.read(spark, data_dir("odd"))))
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    flagged = {r.rule for r in quarantine.select("rule").distinct().collect()}
    assert {"booking_seats_pk", "seat_booking_header", "bookings_cancelled_at"} <= flagged


def test_insert_if_absent_equals_inserting_one_by_one(spark):
    cols = "a string, b string"
    incoming = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "z"), ("c", "z"), (None, "z"), ("d", None), (None, None)]
    out = m.build_insert_if_absent(spark.createDataFrame([("e", "w")], cols), spark.createDataFrame(incoming, cols),
                                   [["a"], ["b"]], order=["a", "b"])
    held, expected = {("b", "w"), ("a", "e")}, []
    for row in sorted(set(incoming), key=lambda r: [(v is not None, v or "") for v in r]):   # nulls first, as in Spark
        keys = {(name, value) for name, value in zip("ab", row) if value is not None}
        if not keys & held:
            held |= keys
            expected.append(row)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)


def test_quarantine_holds_whole_rows_of_every_broken_rule(spark):
    store = Store.read(spark, data_dir("odd"))
    rows = audit.build_violating_rows(store)
    broken = {r.rule for r in audit.build_audit_counts(store).filter("violations > 0").collect()}
    assert {r.rule for r in rows.select("rule").distinct().collect()} == broken
    nulls = rows.filter("rule = 'bookings.booking_id'").count()
    assert nulls == store.bookings.filter("booking_id is null").count()
    one = rows.filter("table_name = 'booking_seats'").first()
    assert all(f'"{c}":' in one.row for c in store.booking_seats.columns)
