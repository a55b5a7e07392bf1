"""The three gold tables: showtime occupancy, demand by slot, revenue by day.

``showtime_occupancy`` has one row per showtime (movie, room and theater
known), including showtimes that sold nothing.  ``demand_by_movie_theater_slot``
rolls the settled rows up to movie x theater x time slot and is what the
programming questions ("where should we add showings?") read.
``revenue_by_day`` is one row per show date and theater.  All rolled-up
percentages are ratios of sums, never averages of percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import day_name, money_per, pct, time_slot, ts_literal
from marquee.operators.sales import showtime_sales
from marquee.operators.sql_text import DEMAND_CTE, OCCUPANCY_CTE, REVENUE_BY_DAY_CTE
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store

SHOWTIME_OCCUPANCY_COMMENT = (
    "One row per showtime with capacity, seats sold, revenue and occupancy; "
    "showtimes nobody booked are kept with zero sales.")
SHOWTIME_OCCUPANCY_COLUMNS = {
    "showtime_id": "Showtime key",
    "movie_id": "Movie shown",
    "title": "Movie title as stored",
    "genre": "Movie genre as stored, null when unknown",
    "theater_id": "Theater of the room",
    "theater_name": "Theater name as stored",
    "city": "Theater city",
    "auditorium_id": "Screening room",
    "auditorium_name": "Room name as stored",
    "starts_at": "Start time (UTC instant)",
    "show_date": "UTC calendar date of the start",
    "day_of_week": "English weekday name of show_date",
    "time_slot": "matinee (11h), afternoon (15h), evening (19h), late (22h) or other, by UTC hour",
    "capacity": "row_count * seats_per_row of the room",
    "seats_sold": "Distinct seat rows sold for the showtime",
    "seats_available": "capacity - seats_sold (negative when oversold)",
    "occupancy_pct": "100 * seats_sold / capacity rounded half-up to one decimal",
    "revenue": "Sum of the sold seats' prices",
    "price_standard": "Price of standard and accessible seats",
    "price_premium": "Price of premium seats",
    "is_sellout": "Rounded occupancy_pct >= 95",
    "is_settled": "Show started before the as-of time",
}

DEMAND_COMMENT = (
    "Settled demand per movie, theater and time slot; a missing combination "
    "was never scheduled, it is not zero demand.")
DEMAND_COLUMNS = {
    "movie_id": "Movie key",
    "title": "Movie title",
    "genre": "Movie genre (null is its own value)",
    "theater_id": "Theater key",
    "theater_name": "Theater name",
    "city": "Theater city",
    "time_slot": "Named time slot",
    "showtimes_offered": "Settled showtimes",
    "seats_offered": "Sum of capacity",
    "seats_sold": "Sum of seats sold",
    "occupancy_pct": "100 * seats_sold / seats_offered, half-up to one decimal",
    "sellouts": "Showtimes that sold out",
    "sellout_rate": "100 * sellouts / showtimes_offered, half-up to one decimal",
    "revenue": "Sum of revenue",
    "revenue_per_showtime": "revenue / showtimes_offered, half-up to cents",
}

REVENUE_BY_DAY_COMMENT = "One row per show date and theater with sales and occupancy."
REVENUE_BY_DAY_COLUMNS = {
    "show_date": "UTC date of the shows",
    "theater_id": "Theater key",
    "theater_name": "Theater name",
    "city": "Theater city",
    "showtimes_offered": "Showtimes that day",
    "bookings": "Distinct bookings holding seats, summed over the showtimes",
    "seats_sold": "Seat rows sold",
    "seats_offered": "Sum of showtime capacities, once per showtime",
    "occupancy_pct": "100 * seats_sold / seats_offered, half-up to one decimal",
    "revenue": "Sum of seat prices",
    "is_settled": "The day's last show started before the as-of time",
}


def rooms(store: Store) -> DataFrame:
    """Rooms whose theater exists, with theater name, city and capacity."""
    theaters = store.theaters.select(
        "theater_id", F.col("name").alias("theater_name"), "city")
    return (store.auditoriums
            .select("auditorium_id", "theater_id",
                    F.col("name").alias("auditorium_name"),
                    (F.col("row_count") * F.col("seats_per_row")).alias("capacity"))
            .join(theaters, "theater_id"))


def build_showtime_occupancy(store: Store, as_of=AS_OF) -> DataFrame:
    """One row per showtime whose movie, room and theater exist."""
    movies = store.movies.select("movie_id", "title", "genre")
    sales = showtime_sales(store.booking_seats)
    sold = F.coalesce(F.col("seats_sold"), F.lit(0)).cast("bigint")
    occupancy = pct(sold, F.col("capacity"))
    return (store.showtimes
            .join(movies, "movie_id")
            .join(rooms(store), "auditorium_id")
            .join(sales, "showtime_id", "left")
            .select(
                "showtime_id", "movie_id", "title", "genre", "theater_id",
                "theater_name", "city", "auditorium_id", "auditorium_name",
                "starts_at",
                F.to_date("starts_at").alias("show_date"),
                day_name("starts_at").alias("day_of_week"),
                time_slot("starts_at").alias("time_slot"),
                F.col("capacity").cast("int").alias("capacity"),
                sold.alias("seats_sold"),
                (F.col("capacity") - sold).cast("bigint").alias("seats_available"),
                occupancy.alias("occupancy_pct"),
                F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                "price_standard", "price_premium",
                F.coalesce(occupancy >= 95, F.lit(False)).alias("is_sellout"),
                (F.col("starts_at") < ts_literal(as_of)).alias("is_settled"),
            ))


def build_demand(occupancy: DataFrame) -> DataFrame:
    """Settled occupancy rows rolled up to movie x theater x time slot."""
    settled = occupancy.filter(F.col("is_settled"))
    agg = settled.groupBy("movie_id", "theater_id", "time_slot").agg(
        F.any_value("title").alias("title"),
        F.any_value("genre").alias("genre"),
        F.any_value("theater_name").alias("theater_name"),
        F.any_value("city").alias("city"),
        F.count(F.lit(1)).alias("showtimes_offered"),
        F.sum("capacity").cast("bigint").alias("seats_offered"),
        F.sum("seats_sold").cast("bigint").alias("seats_sold"),
        F.count_if("is_sellout").alias("sellouts"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    return agg.select(
        "movie_id", "title", "genre", "theater_id", "theater_name", "city",
        "time_slot", "showtimes_offered", "seats_offered", "seats_sold",
        pct("seats_sold", "seats_offered").alias("occupancy_pct"),
        "sellouts",
        pct("sellouts", "showtimes_offered").alias("sellout_rate"),
        "revenue",
        money_per("revenue", "showtimes_offered").alias("revenue_per_showtime"),
    )


def build_revenue_by_day(store: Store, as_of=AS_OF) -> DataFrame:
    """Show date x theater: showtimes, bookings, seats, revenue, occupancy."""
    sales = showtime_sales(store.booking_seats, with_bookings=True)
    shows = (store.showtimes.select("showtime_id", "auditorium_id", "starts_at")
             .join(rooms(store), "auditorium_id")
             .join(sales, "showtime_id", "left")
             .withColumn("show_date", F.to_date("starts_at")))
    agg = shows.groupBy("show_date", "theater_id").agg(
        F.any_value("theater_name").alias("theater_name"),
        F.any_value("city").alias("city"),
        F.count(F.lit(1)).alias("showtimes_offered"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("seats_sold"), F.lit(0)).cast("bigint").alias("seats_sold"),
        F.sum("capacity").cast("bigint").alias("seats_offered"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.max("starts_at").alias("last_start"),
    )
    return agg.select(
        "show_date", "theater_id", "theater_name", "city", "showtimes_offered",
        "bookings", "seats_sold", "seats_offered",
        pct("seats_sold", "seats_offered").alias("occupancy_pct"),
        "revenue",
        (F.col("last_start") < ts_literal(as_of)).alias("is_settled"),
    )


def showtime_occupancy(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per showtime: capacity, seats sold, revenue, occupancy, sell-out and settled flags."""
    use_utc(spark)
    return build_showtime_occupancy(Store.read(spark, source_dir), as_of)


def demand_by_movie_theater_slot(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Settled demand per movie, theater and time slot: showtimes, seats, occupancy, sell-outs, revenue."""
    use_utc(spark)
    return build_demand(build_showtime_occupancy(Store.read(spark, source_dir), as_of))


def revenue_by_day(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per show date and theater: showtimes, bookings, seats, occupancy and revenue."""
    use_utc(spark)
    return build_revenue_by_day(Store.read(spark, source_dir), as_of)


# --- The same results stated as plain SQL (DuckDB), for tests -----------------

SHOWTIME_OCCUPANCY_SQL = f"WITH {OCCUPANCY_CTE}\nSELECT * FROM occ"
DEMAND_BY_MOVIE_THEATER_SLOT_SQL = f"WITH {DEMAND_CTE}\nSELECT * FROM demand"
REVENUE_BY_DAY_SQL = f"WITH {REVENUE_BY_DAY_CTE}\nSELECT * FROM rbd"
