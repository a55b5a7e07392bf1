"""Looking back: prices charged against those in force, and projections against what came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import seat_price
from marquee.operators.analyst import SOLD_SHARE_BY_DAYS_AHEAD
from marquee.operators.gold import build_showtime_occupancy
from marquee.operators.maintenance import unique_bookings
from marquee.operators.sales import distinct_seat_rows
from marquee.operators.sql_text import OCCUPANCY_CTE, utc
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store


def build_mischarged_seats(store: Store) -> DataFrame:
    """Seats sold at another price than the one in force when their booking was made.

    A showing has few price changes, so they travel with it as one list, from which each
    sale takes the latest before it.  Later changes never affect a sale.
    """
    change = F.struct("changed_at", "change_id", "price_standard", "price_premium")
    changes = store.showtime_changes.groupBy("showtime_id").agg(F.collect_set(change).alias("changes"))
    prices = (store.showtimes.select("showtime_id", "price_standard", "price_premium").join(changes, "showtime_id", "full"))
    sold = (distinct_seat_rows(store.booking_seats)
            .join(unique_bookings(store.bookings).select("booking_id", "created_at"), "booking_id")
            .join(store.seats.select("seat_id", "seat_type"), "seat_id")
            .join(prices, "showtime_id"))
    latest = F.array_max(F.filter("changes", lambda c: c["changed_at"] <= F.col("created_at")))
    in_force = lambda kind: F.when(F.col("latest").isNull(), F.col(kind)).otherwise(F.col(f"latest.{kind}"))
    priced = sold.withColumn("latest", latest).withColumn(
        "price_in_force", seat_price("seat_type", in_force("price_standard"), in_force("price_premium")))
    return priced.where("price <> price_in_force").select(
        "booking_id", "seat_id", "showtime_id", "price", "price_in_force",
        (F.col("price") - F.col("price_in_force")).cast("decimal(9,2)").alias("overcharge"), F.col("latest.change_id").alias("change_id"))


def mischarged_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats charged at another price than the one in force at the time of booking."""
    use_utc(spark)
    return build_mischarged_seats(Store.read(spark, source_dir))


def build_projection_backtest(store: Store, as_of=AS_OF) -> DataFrame:
    """Mean error, in points of occupancy, of projections made 0 to 6 days before shows that have been played."""
    days = range(len(SOLD_SHARE_BY_DAYS_AHEAD))
    played = build_showtime_occupancy(store, as_of).where("is_settled and capacity > 0").select(
        "showtime_id", "capacity", "seats_sold")
    early = [F.count_if(F.col("created_at") < F.date_sub(F.to_date("starts_at"), d).cast("timestamp")) for d in days]
    sold = (distinct_seat_rows(store.booking_seats).select("booking_id", "showtime_id")
            .join(unique_bookings(store.bookings).select("booking_id", "created_at"), "booking_id")
            .join(store.showtimes.select("showtime_id", "starts_at"), "showtime_id")
            .groupBy("showtime_id").agg(F.array(*early).alias("sold")))
    then = lambda d: F.coalesce(F.col("sold")[d], F.lit(0))
    errors = [F.least(F.lit(100.0), 100 * then(d) / F.col("capacity") / F.lit(share)) - 100 * F.col("seats_sold") / F.col("capacity")
              for d, share in enumerate(SOLD_SHARE_BY_DAYS_AHEAD)]
    means = played.join(sold, "showtime_id", "left").agg(
        F.count("*").alias("showtimes"), F.array(*map(F.avg, errors)).alias("mean"),
        F.array(*[F.avg(F.abs(e)) for e in errors]).alias("absolute"))
    return means.select("showtimes", F.posexplode(F.arrays_zip("mean", "absolute")).alias("days_ahead", "error")).select(
        "days_ahead", "showtimes", F.col("error.mean").alias("mean_error"), F.col("error.absolute").alias("mean_abs_error"))


def projection_backtest(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """How far the projected final occupancy was off, by days before the show."""
    use_utc(spark)
    return build_projection_backtest(Store.read(spark, source_dir), as_of)


# --- The same results stated as plain SQL (DuckDB), for tests -------------------------------

MISCHARGED_SEATS_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, created_at FROM bookings),
s AS (SELECT x.*, b.created_at, se.seat_type FROM (SELECT DISTINCT * FROM booking_seats) x
      JOIN b ON b.booking_id = x.booking_id JOIN seats se ON se.seat_id = x.seat_id),
p AS (SELECT showtime_id, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS at, NULL AS change_id, price_standard, price_premium FROM showtimes
      UNION ALL SELECT DISTINCT showtime_id, changed_at, change_id, price_standard, price_premium FROM showtime_changes),
f AS (SELECT s.*, p.change_id, CASE WHEN seat_type = 'premium' THEN price_premium ELSE price_standard END AS price_in_force,
             row_number() OVER (PARTITION BY s.booking_id, s.seat_id, s.showtime_id, s.auditorium_id, s.price
                                ORDER BY p.at DESC, p.change_id DESC) AS n
      FROM s JOIN p ON p.showtime_id = s.showtime_id AND p.at <= s.created_at)
SELECT booking_id, seat_id, showtime_id, price, price_in_force, CAST(price - price_in_force AS DECIMAL(9,2)) AS overcharge, change_id
FROM f WHERE n = 1 AND price <> price_in_force"""

PROJECTION_BACKTEST_SQL = f"""
WITH {OCCUPANCY_CTE},
d AS (SELECT range AS days_ahead, [0.92, 0.78, 0.62, 0.48, 0.38, 0.30, 0.24][range + 1] AS sold_share FROM range(0, 7)),
b AS (SELECT DISTINCT ON (booking_id) booking_id, created_at FROM bookings),
s AS (SELECT x.showtime_id, b.created_at FROM (SELECT DISTINCT * FROM booking_seats) x JOIN b ON b.booking_id = x.booking_id),
r AS (SELECT d.days_ahead, o.showtime_id, 100.0::DOUBLE * any_value(seats_sold) / any_value(capacity) AS actual,
             least(100.0::DOUBLE, 100.0::DOUBLE * count(s.created_at) / any_value(capacity) / any_value(sold_share)) AS projected
      FROM d JOIN occ o ON o.is_settled AND o.capacity > 0
      LEFT JOIN s ON s.showtime_id = o.showtime_id AND {utc('s.created_at')} < o.show_date - CAST(d.days_ahead AS INTEGER)
      GROUP BY d.days_ahead, o.showtime_id)
SELECT CAST(d.days_ahead AS INTEGER) AS days_ahead, count(r.showtime_id) AS showtimes, round(avg(projected - actual), 9) AS mean_error,
       round(avg(abs(projected - actual)), 9) AS mean_abs_error
FROM d LEFT JOIN r ON r.days_ahead = d.days_ahead GROUP BY d.days_ahead"""
