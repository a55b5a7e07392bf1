"""Gold tables against their plain-SQL statements, on a regular and an odd export."""

import pytest

from conftest import assert_same, data_dir, duck
from marquee.operators import gold

CASES = [
    (gold.showtime_occupancy, gold.SHOWTIME_OCCUPANCY_SQL),
    (gold.demand_by_movie_theater_slot, gold.DEMAND_BY_MOVIE_THEATER_SLOT_SQL),
    (gold.revenue_by_day, gold.REVENUE_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_gold_matches_reference_sql(spark, folder, query, sql):
    source = data_dir(folder)
    assert_same(query(spark, source), duck(source), sql)


def test_store_reads_catalog_tables(spark):
    from marquee.sources.store import STORE_TABLES, Store, table_path
    source = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS cinema_test")
    for t in STORE_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS cinema_test.{t} USING parquet LOCATION '{table_path(source, t)}'")
    from conftest import rows_of
    by_catalog = gold.build_showtime_occupancy(Store.from_catalog(spark, "cinema_test"))
    assert rows_of(by_catalog) == rows_of(gold.showtime_occupancy(spark, source))


def _tiny_store(spark, sold, capacity=(20, 20)):
    import datetime as dt
    from pyspark.sql import functions as F
    from marquee.sources.store import Store, read_schema
    t = lambda d, h: dt.datetime(2026, 5, d, h, tzinfo=dt.timezone.utc)
    movies = spark.createDataFrame([("m1", "One", None, None, None, 100, None),
                                    ("m2", "Two", "Drama", None, None, 100, None)], read_schema("movies"))
    theaters = spark.createDataFrame([("t1", "Hall", "Town", None)], read_schema("theaters"))
    rooms = spark.createDataFrame([("r1", "t1", "Room 1", capacity[0], 1), ("r2", "t1", "Room 2", capacity[1], 1)],
                                  read_schema("auditoriums"))
    shows = spark.createDataFrame([
        ("s1", "m1", "r1", t(10, 19), 10, 15), ("s2", "m1", "r2", t(10, 11), 10, 15),
        ("s3", "m2", "r1", t(20, 22), 10, 15)],
        "showtime_id string, movie_id string, auditorium_id string, starts_at timestamp, ps int, pp int").select(
        "showtime_id", "movie_id", "auditorium_id", "starts_at",
        F.col("ps").cast("decimal(8,2)").alias("price_standard"),
        F.col("pp").cast("decimal(8,2)").alias("price_premium"))
    seats = spark.createDataFrame(sold, read_schema("booking_seats"))
    return Store.of(movies=movies, theaters=theaters, auditoriums=rooms, showtimes=shows, booking_seats=seats)


def test_occupancy_semantics_on_hand_built_rows(spark):
    from decimal import Decimal
    sold = [(f"b{i}", f"r1-{i}", "s1", "r1", Decimal("10.00")) for i in range(19)]
    sold.append(("b0", "r1-0", "s1", "r1", Decimal("10.00")))          # exact copy: counted once
    rows = {r.showtime_id: r for r in gold.build_showtime_occupancy(_tiny_store(spark, sold)).collect()}
    assert rows["s1"].seats_sold == 19 and rows["s1"].occupancy_pct == 95.0 and rows["s1"].is_sellout
    assert rows["s2"].seats_sold == 0 and rows["s2"].revenue == 0 and not rows["s2"].is_sellout  # kept
    assert rows["s1"].genre is None and rows["s3"].time_slot == "late" and rows["s2"].time_slot == "matinee"
    assert rows["s1"].is_settled and not rows["s3"].is_settled


def test_rounding_is_exact_for_large_denominators(spark):
    from pyspark.sql import functions as F
    from marquee.functions import pct
    # 94.95% exactly with a denominator far beyond six decimal digits, and just below it.
    df = spark.createDataFrame([(1899 * 10**9, 2000 * 10**9), (1899 * 10**9 - 1, 2000 * 10**9),
                                (7, 8), (0, 5), (3, 0)], "n long, d long")
    got = [r.p for r in df.select(pct("n", "d").alias("p")).collect()]
    assert got == [95.0, 94.9, 87.5, 0.0, None]


def test_sellout_at_exactly_94_95(spark):
    from decimal import Decimal
    # 1899 of 2000 seats = 94.95% before rounding.
    sold = [(f"b{i}", f"r1-{i}", "s1", "r1", Decimal("1.00")) for i in range(1899)]
    rows = {r.showtime_id: r for r in gold.build_showtime_occupancy(
        _tiny_store(spark, sold, capacity=(2000, 20))).collect()}
    assert rows["s1"].occupancy_pct == 95.0 and rows["s1"].is_sellout


def test_revenue_by_day_counts_capacity_once_per_showtime(spark):
    from decimal import Decimal
    sold = [("b1", f"r1-{i}", "s1", "r1", Decimal("10.00")) for i in range(5)]
    sold += [("b2", "r2-1", "s2", "r2", Decimal("10.00"))]
    day = [r for r in gold.build_revenue_by_day(_tiny_store(spark, sold)).collect() if r.show_date.day == 10][0]
    assert (day.showtimes_offered, day.seats_offered, day.seats_sold, day.bookings) == (2, 40, 6, 2)
    assert day.occupancy_pct == 15.0 and day.is_settled


def test_zero_capacity_room_gives_null_percentage(spark):
    rows = {r.showtime_id: r for r in gold.build_showtime_occupancy(
        _tiny_store(spark, [], capacity=(0, 20))).collect()}
    assert rows["s1"].occupancy_pct is None and rows["s1"].is_sellout is False
