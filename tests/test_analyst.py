"""Analyst queries against their plain-SQL statements on a regular and an odd export."""

import pytest

from conftest import assert_same, data_dir, duck
from marquee.operators import analyst as a

CASES = {
    "occupancy_rollup": (a.occupancy_rollup, a.OCCUPANCY_ROLLUP_SQL),
    "add_showings": (a.add_showings, a.ADD_SHOWINGS_SQL),
    "add_showings_in_city": (a.add_showings_in_city, a.ADD_SHOWINGS_IN_CITY_SQL),
    "lowest_occupancy_theater": (a.lowest_occupancy_theater, a.LOWEST_OCCUPANCY_THEATER_SQL),
    "upcoming_fill": (a.upcoming_fill, a.UPCOMING_FILL_SQL),
    "sold_out_shows": (a.sold_out_shows, a.SOLD_OUT_SHOWS_SQL),
    "revenue_trend": (a.revenue_trend, a.REVENUE_TREND_SQL),
    "idle_room_slots": (a.idle_room_slots, a.IDLE_ROOM_SLOTS_SQL),
    "never_scheduled": (a.never_scheduled, a.NEVER_SCHEDULED_SQL),
    "revenue_by_movie": (a.revenue_by_movie, a.REVENUE_BY_MOVIE_SQL),
    "showtimes_per_movie": (a.showtimes_per_movie, a.SHOWTIMES_PER_MOVIE_SQL),
    "occupancy_by_window": (a.occupancy_by_window, a.OCCUPANCY_BY_WINDOW_SQL),
    "top_demand": (a.top_demand, a.TOP_DEMAND_SQL),
    "bookable_showtimes": (a.bookable_showtimes, a.BOOKABLE_SHOWTIMES_SQL),
    "theaters_for_movie": (a.theaters_for_movie, a.THEATERS_FOR_MOVIE_SQL),
    "slots_per_movie": (a.slots_per_movie, a.SLOTS_PER_MOVIE_SQL),
    "movie_meta_labels": (a.movie_meta_labels, a.MOVIE_META_LABELS_SQL),
    "showtime_display_labels": (a.showtime_display_labels, a.SHOWTIME_DISPLAY_LABELS_SQL),
    "booking_lead_time": (a.booking_lead_time, a.BOOKING_LEAD_TIME_SQL),
    "daily_sales": (a.daily_sales, a.DAILY_SALES_SQL),
    "bookings_by_customer": (a.bookings_by_customer, a.BOOKINGS_BY_CUSTOMER_SQL),
    "malformed_emails": (a.malformed_emails, a.MALFORMED_EMAILS_SQL),
    "seat_inventory": (a.seat_inventory, a.SEAT_INVENTORY_SQL),
    "projected_final_occupancy": (a.projected_final_occupancy, a.PROJECTED_FINAL_OCCUPANCY_SQL),
    "fill_curve_by_lead_day": (a.fill_curve_by_lead_day, a.FILL_CURVE_BY_LEAD_DAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, folder, name):
    query, sql = CASES[name]
    source = data_dir(folder)
    assert_same(query(spark, source), duck(source), sql)


def test_filters_of_bookable_showtimes(spark):
    source = data_dir("sf0.01")
    every = a.bookable_showtimes(spark, source)
    first = every.select("movie_id", "theater_id").first()
    some = a.bookable_showtimes(spark, source, movie_id=first.movie_id, theater_id=first.theater_id)
    expected = every.filter((every.movie_id == first.movie_id) & (every.theater_id == first.theater_id))
    assert some.count() == expected.count() > 0
    assert a.bookable_showtimes(spark, source, movie_id="no-such-movie").count() == 0


def test_unknown_city_gives_no_rows(spark):
    assert a.add_showings_in_city(spark, data_dir("sf0.01"), city="Nowhere").count() == 0
