"""Follow-up on bookings and rooms: refunds at stake, changed shows, seat popularity, late bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import ts_literal
from marquee.operators.analyst import unique_bookings
from marquee.operators.maintenance import latest_changes, newly_cancelled
from marquee.operators.sales import distinct_seat_rows
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store


def refund_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that requested cancellations would remove, per theater and show date.

    Seats of unknown rooms or showtimes are kept, under a null theater or date.
    """
    use_utc(spark)
    store = Store.read(spark, source_dir)
    seats = distinct_seat_rows(store.booking_seats).join(
        newly_cancelled(store.bookings, store.cancellations), "booking_id", "left_semi")
    shows = (store.showtimes.select("showtime_id", F.to_date("starts_at").alias("show_date"), "auditorium_id")
             .join(store.auditoriums.select("auditorium_id", "theater_id"), "auditorium_id", "left")
             .join(store.theaters.select("theater_id", F.col("name").alias("theater_name")), "theater_id", "left")
             .select("showtime_id", "show_date", "theater_name",
                     F.when(F.col("theater_name").isNotNull(), F.col("theater_id")).alias("theater_id")))
    per_booking = (seats.select("booking_id", "showtime_id", "price").join(shows, "showtime_id", "left")
                   .groupBy("theater_id", "show_date", "theater_name", "booking_id")
                   .agg(F.count(F.lit(1)).alias("seats"), F.sum("price").alias("amount")))
    return per_booking.groupBy("theater_id", "show_date", "theater_name").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("seats").alias("seats"),
        F.sum("amount").cast("decimal(18,2)").alias("refund_amount"))


def seat_heatmap(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Share of a room's settled showtimes in which each of its seats was sold."""
    use_utc(spark)
    store = Store.read(spark, source_dir)
    settled = store.showtimes.filter(F.col("starts_at") < ts_literal(as_of)).select("showtime_id", "auditorium_id")
    shows = settled.groupBy("auditorium_id").agg(F.count(F.lit(1)).alias("settled_showtimes"))
    sold = (store.booking_seats.select("showtime_id", "seat_id").distinct().join(settled, "showtime_id")
            .groupBy("auditorium_id", "seat_id").agg(F.count(F.lit(1)).alias("sold")))
    n, total = F.coalesce("sold", F.lit(0)), F.coalesce("settled_showtimes", F.lit(0))
    return (store.seats.join(shows, "auditorium_id", "left").join(sold, ["auditorium_id", "seat_id"], "left")
            .select("auditorium_id", "row_label", "seat_number", total.alias("settled_showtimes"),
                    n.alias("sold_showtimes"), F.when(total > 0, n / total).alias("sold_share")))


def no_show_candidates(spark: SparkSession, source_dir: str, as_of=AS_OF, minutes: int = 15) -> DataFrame:
    """Confirmed bookings made within ``minutes`` of the start of a showtime that has since started."""
    use_utc(spark)
    store = Store.read(spark, source_dir)
    apart = F.abs(F.unix_micros("starts_at") - F.unix_micros("created_at"))
    late = (unique_bookings(store.bookings).filter(F.col("status") == "CONFIRMED")
            .join(store.showtimes.filter(F.col("starts_at") < ts_literal(as_of)).select("showtime_id", "starts_at"),
                  "showtime_id")
            .filter(apart <= minutes * 60_000_000))
    seats = store.booking_seats.groupBy("booking_id").agg(F.sort_array(F.collect_set("seat_id")).alias("seat_ids"))
    return late.join(seats, "booking_id", "left").select(
        "booking_id", "showtime_id", "customer_name", "customer_email", "created_at", "starts_at",
        F.coalesce("seat_ids", F.array().cast("array<string>")).alias("seat_ids"))


def build_schedule_change_notices(store: Store, as_of=AS_OF) -> DataFrame:
    """Confirmed bookings of coming shows whose start, movie or room changed.

    ``lost_seat_ids`` are the booking's seats that the new room lacks.
    """
    moved = ["starts_at", "movie_id", "auditorium_id"]
    old = store.showtimes.filter(F.col("starts_at") > ts_literal(as_of)).select(
        "showtime_id", *[F.col(c).alias(f"old_{c}") for c in moved])
    new = latest_changes(store.showtime_changes).select("showtime_id", *[F.col(c).alias(f"new_{c}") for c in moved])
    same = F.struct(*[f"old_{c}" for c in moved]) == F.struct(*[f"new_{c}" for c in moved])
    affected = (unique_bookings(store.bookings).filter(F.col("status") == "CONFIRMED")
                .select("booking_id", "showtime_id", "customer_name", "customer_email")
                .join(old.join(new, "showtime_id").filter(~same), "showtime_id"))
    held = store.booking_seats.select("booking_id", "seat_id").join(
        affected.select("booking_id", F.col("new_auditorium_id").alias("auditorium_id")), "booking_id")
    lost = (held.join(store.seats.select("seat_id", "auditorium_id"), ["seat_id", "auditorium_id"], "left_anti")
            .groupBy("booking_id").agg(F.sort_array(F.collect_set("seat_id")).alias("lost_seat_ids")))
    return affected.join(lost, "booking_id", "left").select(
        "booking_id", "showtime_id", "customer_name", "customer_email",
        *[f"{age}_{c}" for c in moved for age in ("old", "new")],
        F.coalesce("lost_seat_ids", F.array().cast("array<string>")).alias("lost_seat_ids"))


def schedule_change_notices(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Customers to notify after schedule changes, with the seats their new room lacks."""
    use_utc(spark)
    return build_schedule_change_notices(Store.read(spark, source_dir), as_of)


# --- The same results stated as plain SQL (DuckDB), for tests -------------------------------

REFUND_EXPOSURE_SQL = """
SELECT t.theater_id, CAST(timezone('UTC', s.starts_at) AS DATE) AS show_date, t.name AS theater_name,
       count(DISTINCT x.booking_id) AS bookings, count(*) AS seats, CAST(sum(x.price) AS DECIMAL(18,2)) AS refund_amount
FROM (SELECT DISTINCT * FROM booking_seats) x LEFT JOIN showtimes s ON s.showtime_id = x.showtime_id
LEFT JOIN auditoriums a ON a.auditorium_id = s.auditorium_id LEFT JOIN theaters t ON t.theater_id = a.theater_id
WHERE x.booking_id IN (SELECT booking_id FROM bookings WHERE status = 'CONFIRMED')
  AND x.booking_id IN (SELECT booking_id FROM cancellations)
GROUP BY ALL"""

SEAT_HEATMAP_SQL = """
WITH settled AS (SELECT * FROM showtimes WHERE starts_at < TIMESTAMPTZ '2026-05-18 00:00:00+00'),
x AS (SELECT se.seat_id, count(DISTINCT s.showtime_id) AS total,
             count(DISTINCT CASE WHEN b.seat_id IS NOT NULL THEN s.showtime_id END) AS sold
      FROM seats se LEFT JOIN settled s ON s.auditorium_id = se.auditorium_id
      LEFT JOIN booking_seats b ON b.showtime_id = s.showtime_id AND b.seat_id = se.seat_id GROUP BY se.seat_id)
SELECT auditorium_id, row_label, seat_number, total AS settled_showtimes, sold AS sold_showtimes,
       CASE WHEN total > 0 THEN sold / total END AS sold_share
FROM seats JOIN x USING (seat_id)"""

NO_SHOW_CANDIDATES_SQL = """
SELECT b.booking_id, b.showtime_id, b.customer_name, b.customer_email, b.created_at, s.starts_at,
       coalesce((SELECT list_sort(list(DISTINCT x.seat_id)) FROM booking_seats x WHERE x.booking_id = b.booking_id), []) AS seat_ids
FROM (SELECT DISTINCT ON (booking_id) * FROM bookings) b JOIN showtimes s ON s.showtime_id = b.showtime_id
WHERE b.status = 'CONFIRMED' AND s.starts_at < TIMESTAMPTZ '2026-05-18 00:00:00+00'
  AND abs(epoch_us(s.starts_at) - epoch_us(b.created_at)) <= 15 * 60 * 1000000"""

SCHEDULE_CHANGE_NOTICES_SQL = """
WITH w AS (SELECT DISTINCT ON (showtime_id) * FROM showtime_changes ORDER BY showtime_id, changed_at DESC, change_id DESC)
SELECT b.booking_id, b.showtime_id, b.customer_name, b.customer_email, s.starts_at AS old_starts_at,
       w.starts_at AS new_starts_at, s.movie_id AS old_movie_id, w.movie_id AS new_movie_id,
       s.auditorium_id AS old_auditorium_id, w.auditorium_id AS new_auditorium_id,
       coalesce((SELECT list_sort(list(DISTINCT x.seat_id)) FROM booking_seats x WHERE x.booking_id = b.booking_id
                 AND NOT EXISTS (SELECT 1 FROM seats y WHERE y.seat_id = x.seat_id AND y.auditorium_id = w.auditorium_id)),
                []) AS lost_seat_ids
FROM (SELECT DISTINCT ON (booking_id) * FROM bookings) b
JOIN showtimes s ON s.showtime_id = b.showtime_id JOIN w ON w.showtime_id = s.showtime_id
WHERE b.status = 'CONFIRMED' AND s.starts_at > TIMESTAMPTZ '2026-05-18 00:00:00+00'
  AND (s.starts_at <> w.starts_at OR s.movie_id <> w.movie_id OR s.auditorium_id <> w.auditorium_id)"""
