"""Seat sales as the analytics read them.

An exported seat row can be repeated (an exact copy); every analytic counts it
once.  Cancelled bookings are not filtered: a cancellation deletes the seat
rows, so whatever seat rows remain are sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_seat_rows(booking_seats: DataFrame) -> DataFrame:
    """booking_seats with exact copies collapsed (map-side pre-aggregated)."""
    return booking_seats.dropDuplicates()


def showtime_sales(booking_seats: DataFrame, with_bookings: bool = False) -> DataFrame:
    """Seats sold and revenue per showtime_id (optionally distinct bookings).

    Aggregates in stages with partial aggregation so that a showtime holding
    a large share of all rows is pre-combined on the map side instead of
    landing whole on one reducer.
    """
    rows = distinct_seat_rows(booking_seats)
    if not with_bookings:
        return rows.groupBy("showtime_id").agg(
            F.count(F.lit(1)).alias("seats_sold"), F.sum("price").alias("revenue"))
    per_booking = rows.groupBy("showtime_id", "booking_id").agg(
        F.count(F.lit(1)).alias("seats"), F.sum("price").alias("revenue"))
    return per_booking.groupBy("showtime_id").agg(
        F.sum("seats").alias("seats_sold"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("bookings"))
