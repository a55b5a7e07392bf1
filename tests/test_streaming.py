"""Streaming jobs: final results equal the batch answers, across batches and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same, data_dir, duck, norm, rows_of
from marquee.sources.store import Store
from marquee.streaming import ledger, live, stateful
from marquee.streaming.sources import latest_rows, read_batches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["live_fill", "live_theater_revenue", "hourly_sales",
                                  "request_rate_per_showtime"])
def test_live_results_match_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(live, name)(spark, source), duck(source), getattr(live, name.upper() + "_SQL"))


def _split_export(source, table, target, parts):
    """Write ``table`` as ``parts`` files in stored order, oldest first."""
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-rows.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(rows.slice(k * size, size), path + ".tmp")
        paths.append(path)
    return paths


def _arrive(paths, upto):
    """Make files arrive in order (distinct modification times)."""
    for k, p in enumerate(paths[:upto]):
        if os.path.exists(p + ".tmp"):
            os.rename(p + ".tmp", p)
            os.utime(p, (1_000_000 + k, 1_000_000 + k))


def _two_runs(start, spark, source, paths, sink, state):
    _arrive(paths, 2)
    start(spark, source, sink, state, max_files_per_trigger=1).awaitTermination()
    _arrive(paths, len(paths))
    start(spark, source, sink, state, max_files_per_trigger=1).awaitTermination()


def _stream_store(scratch, table, parts=4, folder="sf0.001"):
    source = os.path.join(scratch, "src")
    paths = _split_export(data_dir(folder), table, source, parts)
    for other in ("movies", "theaters", "auditoriums", "seats", "showtimes", "bookings", "booking_seats"):
        if other != table:
            os.symlink(os.path.join(data_dir(folder), f"{other}.parquet"),
                       os.path.join(source, f"{other}.parquet"))
    return source, paths


def test_live_fill_survives_restart_and_split(spark, scratch_dir):
    source, paths = _stream_store(scratch_dir, "booking_seats")
    sink, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    _two_runs(live.start_live_fill, spark, source, paths, sink, state)
    got = latest_rows(spark, sink, ["showtime_id"])
    assert_same(got, duck(data_dir("sf0.001")), live.LIVE_FILL_SQL)


def test_hourly_sales_survives_restart_and_split(spark, scratch_dir):
    source, paths = _stream_store(scratch_dir, "bookings")
    sink, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    _two_runs(live.start_hourly_sales, spark, source, paths, sink, state)
    assert_same(latest_rows(spark, sink, ["window_start"]), duck(data_dir("sf0.001")), live.HOURLY_SALES_SQL)


def test_seat_claims_keep_first_in_stored_order(spark, scratch_dir):
    source, paths = _stream_store(scratch_dir, "booking_seats", parts=3)
    sink, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    _two_runs(stateful.start_seat_claim_dedup, spark, source, paths, sink, state)
    got = read_batches(spark, os.path.join(sink, "rows")).select(*stateful.SEAT_SALE_COLUMNS)
    seen, keep = set(), []
    for r in pq.read_table(os.path.join(data_dir("sf0.001"), "booking_seats.parquet")).to_pylist():
        if (r["showtime_id"], r["seat_id"]) not in seen:
            seen.add((r["showtime_id"], r["seat_id"]))
            keep.append(tuple(norm(v) for v in r.values()))
    assert rows_of(got) == sorted(keep, key=lambda row: tuple((x is None, str(x)) for x in row))


def test_late_and_repeated_requests_are_decided_once(spark, scratch_dir):
    """Rows of the odd tables lie weeks out of order; a restart in between changes nothing."""
    source, paths = _stream_store(scratch_dir, "booking_requests", parts=3, folder="odd")
    sink, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    _two_runs(stateful.start_stream_admission, spark, source, paths, sink, state)
    ids = read_batches(spark, os.path.join(sink, "decisions")).select("request_id")
    expected = Store.read(spark, data_dir("odd")).booking_requests.select("request_id").distinct().count()
    assert (ids.count(), ids.distinct().count()) == (expected, expected)
    again = os.path.join(os.path.dirname(paths[0]), "part-900.parquet")   # the first file arrives a second time
    pq.write_table(pq.read_table(paths[0]), again)
    stateful.start_stream_admission(spark, source, sink, state).awaitTermination()
    assert read_batches(spark, os.path.join(sink, "decisions")).count() == expected


def test_ledger_reads_only_the_dates_asked_for_and_merges_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger, "MERGE_FOLDERS", 3)
    log = ledger.Ledger(spark, os.path.join(scratch_dir, "log"), "id long")
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, part string")
    ids = lambda dates, batch: sorted(r.id for r in log.read(dates, batch).collect())
    for batch in range(5):
        log.add(rows((batch, "2026-05-18"), *([(100, "2026-05-19")] if batch == 0 else [])), batch)
        log.merge(["2026-05-18"], batch)
    assert (ids(["2026-05-18"], 5), ids(["2026-05-19"], 5), ids(["2026-05-20"], 5)) == ([0, 1, 2, 3, 4], [100], [])
    assert ids(["2026-05-18"], 2) == [0, 1]   # a batch that is tried again sees only those before it
    files = log.read(["2026-05-18"], 5).inputFiles()
    assert files and all("part=2026-05-18" in f for f in files)
    assert len({os.path.dirname(f) for f in files}) < 5
    log.add(rows((7, "2026-05-18")), 4)
    assert ids(["2026-05-18"], 4) == [0, 1, 2, 3]


@pytest.mark.parametrize("table, start, keys, name", [
    ("bookings", live.start_hourly_sales, ["window_start"], "HOURLY_SALES_SQL"),
    ("booking_requests", live.start_request_rate, ["showtime_id", "window_start"], "REQUEST_RATE_PER_SHOWTIME_SQL")])
def test_rates_count_rows_that_arrive_weeks_late(spark, scratch_dir, table, start, keys, name):
    source, paths = _stream_store(scratch_dir, table, parts=3, folder="odd")
    sink, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    _two_runs(start, spark, source, paths, sink, state)
    assert_same(latest_rows(spark, sink, keys), duck(data_dir("odd")), getattr(live, name))
