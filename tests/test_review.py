"""Prices in force, projections looked back on, and the audience of the programme."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from marquee.operators import audience, review
from marquee.sources.store import Store, read_schema


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, folder):
    source = data_dir(folder)
    assert_same(review.mischarged_seats(spark, source), duck(source), review.MISCHARGED_SEATS_SQL)
    assert_same(audience.audience_cube(spark, source), duck(source), audience.AUDIENCE_CUBE_SQL)
    rounded = review.projection_backtest(spark, source).select(
        "days_ahead", "showtimes", *[F.round(c, 9).alias(c) for c in ("mean_error", "mean_abs_error")])
    assert_same(rounded, duck(source), review.PROJECTION_BACKTEST_SQL)


def test_audience_of_other_dimensions_equals_distinct_counts(spark):
    source = data_dir("sf0.001")
    cube = audience.audience_cube(spark, source, dimensions=("show_date", "title"))
    whole = cube.where("grouped_by = ''").first()
    assert cube.groupBy("grouped_by").agg(F.sum("bookings").alias("n")).select("n").distinct().collect() == [(whole.bookings,)]
    assert {r.grouped_by for r in cube.select("grouped_by").distinct().collect()} == {"", "show_date", "title", "show_date,title"}


def test_price_in_force_follows_the_latest_change_before_the_sale(spark):
    at = lambda hour: dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc)
    frame = lambda name, rows: spark.createDataFrame(rows, read_schema(name))
    price = lambda p: (Decimal(p), Decimal(p) + 5)
    changes = [(i, "s", "m", "r", at(20), *price(p), at(hour)) for i, p, hour in ((1, 11, 4), (2, 12, 8), (3, 13, 8), (4, 99, 12))]
    changes += changes[:1] + [(9, "new", "m", "r", at(20), *price(7), at(6))]
    sales = [("b1", 3, "s"), ("b2", 4, "s"), ("b3", 9, "s"), ("b4", 5, "new"), ("b5", 7, "new")]
    store = Store.of(
        showtimes=frame("showtimes", [("s", "m", "r", at(20), *price(10))]), showtime_changes=frame("showtime_changes", changes),
        seats=frame("seats", [("a", "r", "A", 1, "premium")]),
        bookings=frame("bookings", [(b, s, "n", "e", "CONFIRMED", Decimal(1), at(hour), None) for b, hour, s in sales]),
        booking_seats=frame("booking_seats", [(b, "a", s, "r", Decimal(1)) for b, _, s in sales]))
    got = {r.booking_id: (int(r.price_in_force), r.change_id) for r in review.build_mischarged_seats(store).collect()}
    # The fourth booking was made before its showing had a price.
    assert got == {"b1": (15, None), "b2": (16, 1), "b3": (18, 3), "b5": (12, 9)}
