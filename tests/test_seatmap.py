"""Seat maps, booking detail, free blocks and row order."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, rows_of
from marquee.operators import seatmap as q
from marquee.sources.store import Store, read_schema

NAMES = ["seat_map_rows", "seat_map", "booking_detail", "showtimes_by_day", "best_free_block",
         "weighted_row_order"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(q, name)(spark, source), duck(source), getattr(q, name.upper() + "_SQL"))


def _small_store(spark, sold):
    start = dt.datetime(2026, 6, 1, 19, tzinfo=dt.timezone.utc)
    seats = [(f"r1-{row}{n:02d}", "r1", row, n, "premium" if row == "B" else "standard")
             for row in "ABC" for n in range(1, 7)]
    seats.append(("r1-A07", "r1", "A", 7, "accessible"))
    return Store.of(
        seats=spark.createDataFrame(seats, read_schema("seats")),
        showtimes=spark.createDataFrame(
            [("s1", "m1", "r1", start, None, None), ("s2", "m1", "r-empty", start, None, None)],
            read_schema("showtimes")),
        movies=spark.createDataFrame([("m1", "T", None, None, None, None, None)], read_schema("movies")),
        auditoriums=spark.createDataFrame([("r1", "t1", "One", 3, 7), ("r-empty", "t1", "Two", 2, 2)],
                                          read_schema("auditoriums")),
        booking_seats=spark.createDataFrame([("b", s, "s1", "r1", None) for s in sold],
                                            read_schema("booking_seats")))


def test_room_without_seats_has_empty_rows(spark):
    maps = {r.showtime_id: r for r in q.build_seat_map(_small_store(spark, [])).collect()}
    assert maps["s2"].rows == []
    assert [r.row_label for r in maps["s1"].rows] == ["A", "B", "C"]
    assert [s.seat_number for s in maps["s1"].rows[0].seats] == list(range(1, 8))


def test_blocks_prefer_middle_row_and_fall_back(spark):
    # Rows A (7 seats), B and C (6 each); preference order B, A, C.
    # Free runs: B01-B02; A01-A04 and A06-A07; C01-C02 and C05-C06.
    sold = [f"r1-B{n:02d}" for n in range(3, 7)] + ["r1-A05", "r1-C03", "r1-C04"]
    out = {r.party_size: (r.block_size, r.row_label, r.seat_ids)
           for r in q.build_best_free_block(_small_store(spark, sold)).collect() if r.showtime_id == "s1"}
    assert out == {
        1: (1, "B", ["r1-B02"]),                            # nearer the centre of a 6-seat row
        2: (2, "B", ["r1-B01", "r1-B02"]),
        3: (3, "A", ["r1-A02", "r1-A03", "r1-A04"]),        # B too small, A centred within A01-A04
        4: (4, "A", ["r1-A01", "r1-A02", "r1-A03", "r1-A04"]),
        5: (4, "A", ["r1-A01", "r1-A02", "r1-A03", "r1-A04"]),  # no 5 anywhere: falls back to 4
    }


def test_full_room_gives_null_blocks(spark):
    sold = [f"r1-{row}{n:02d}" for row in "ABC" for n in range(1, 7)] + ["r1-A07"]
    rows = [r for r in q.build_best_free_block(_small_store(spark, sold)).collect() if r.showtime_id == "s1"]
    assert len(rows) == 5 and all(r.block_size is None and r.seat_ids is None for r in rows)


def test_seat_maps_publish_one_document_per_showtime(spark, scratch_dir):
    source = data_dir("sf0.001")
    out = q.publish_seat_maps(spark, source, os.path.join(scratch_dir, "maps"))
    docs, maps = spark.read.parquet(out), q.seat_map(spark, source)
    read_back = docs.select("showtime_id", F.from_json("document", maps.schema).alias("map"))
    assert read_back.filter("showtime_id <> map.showtime_id").count() == 0
    assert rows_of(read_back.select("map.*")) == rows_of(maps)
