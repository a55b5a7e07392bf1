"""Analyst questions answered from the store and the gold tables.

Programming questions (where to add showings, which theater is weakest, which
movies a theater never shows, which rooms stand idle), sales listings
(upcoming fill, sell-outs, revenue trend and per-movie revenue) and the
catalogue views the booking pages read (bookable showtimes, theaters showing a
movie, display labels).  Rankings are broken by key columns so that a top-k
list is the same on every run.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import SLOTS, pct, time_slot, ts_literal, trim_space
from marquee.functions import email_is_well_formed
from marquee.operators.gold import build_demand, build_revenue_by_day, build_showtime_occupancy, rooms
from marquee.operators.sales import distinct_seat_rows, showtime_sales
from marquee.operators.sql_text import (
    AS_OF_SQL, DEMAND_CTE, OCCUPANCY_CTE, REVENUE_BY_DAY_CTE, pct_sql, slot_sql, utc)
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store

DAY_MICROS = 86_400_000_000


def _store(spark: SparkSession, source_dir: str) -> Store:
    use_utc(spark)
    return Store.read(spark, source_dir)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- Rollups over the demand table ---------------------------------------------------

def build_occupancy_rollup(demand: DataFrame) -> DataFrame:
    """Demand rolled up to (city, theater, slot), (city, theater), (city) and all."""
    agg = demand.rollup("city", "theater_id", "time_slot").agg(
        F.grouping_id().alias("gid"),
        F.sum("showtimes_offered").cast("bigint").alias("showtimes_offered"),
        F.sum("seats_offered").cast("bigint").alias("seats_offered"),
        F.sum("seats_sold").cast("bigint").alias("seats_sold"),
        F.sum("sellouts").cast("bigint").alias("sellouts"),
    )
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return agg.select(
        level.cast("int").alias("level"), "city", "theater_id", "time_slot",
        "showtimes_offered", "seats_offered", "seats_sold", "sellouts",
        pct("seats_sold", "seats_offered").alias("occupancy_pct"),
        pct("sellouts", "showtimes_offered").alias("sellout_rate"))


def occupancy_rollup(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Settled occupancy and sellout rate by city, theater and slot, plus a total."""
    return build_occupancy_rollup(build_demand(build_showtime_occupancy(_store(spark, source_dir), as_of)))


def _add_showings_order() -> list:
    return [F.col("occupancy_pct").desc_nulls_last(), F.col("sellout_rate").desc_nulls_last(),
            F.col("movie_id"), F.col("theater_id"), F.col("time_slot")]


def build_add_showings(demand: DataFrame, city: str | None = None, k: int = 10,
                       min_showtimes: int = 3) -> DataFrame:
    """Top-k (movie, theater, slot) by settled occupancy, then sellout rate."""
    rows = demand.filter(F.col("showtimes_offered") >= min_showtimes)
    if city is not None:
        rows = rows.filter(F.col("city") == F.lit(city))
    return _ranked(rows, _add_showings_order(), k).select(
        "rank", "movie_id", "title", "theater_id", "theater_name", "city", "time_slot",
        "showtimes_offered", "occupancy_pct", "sellout_rate", "revenue_per_showtime")


def add_showings(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The ten movie x theater x slot combinations most worth more showings."""
    return build_add_showings(build_demand(build_showtime_occupancy(_store(spark, source_dir), as_of)))


def add_showings_in_city(spark: SparkSession, source_dir: str, city: str = "Port Alder",
                         as_of=AS_OF) -> DataFrame:
    """The add-showings ranking restricted to one city (matched exactly)."""
    return build_add_showings(build_demand(build_showtime_occupancy(_store(spark, source_dir), as_of)),
                              city=city)


def build_lowest_occupancy_theater(demand: DataFrame) -> DataFrame:
    """The theater with the lowest settled occupancy and each movie it showed."""
    theater = demand.groupBy("theater_id").agg(
        F.any_value("theater_name").alias("theater_name"), F.any_value("city").alias("city"),
        F.sum("seats_sold").alias("t_sold"), F.sum("seats_offered").alias("t_offered"))
    lowest = (theater.filter(F.col("t_offered") > 0)
              .orderBy((F.col("t_sold") / F.col("t_offered")).asc(), "theater_id").limit(1))
    movies = demand.groupBy("theater_id", "movie_id").agg(
        F.any_value("title").alias("title"),
        F.sum("showtimes_offered").cast("bigint").alias("showtimes_offered"),
        F.sum("seats_sold").cast("bigint").alias("seats_sold"),
        F.sum("seats_offered").cast("bigint").alias("seats_offered"))
    return movies.join(lowest, "theater_id").select(
        "theater_id", "theater_name", "city",
        pct("t_sold", "t_offered").alias("theater_occupancy_pct"),
        "movie_id", "title", "showtimes_offered", "seats_sold", "seats_offered",
        pct("seats_sold", "seats_offered").alias("occupancy_pct"))


def lowest_occupancy_theater(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The theater with the lowest settled occupancy and each movie's occupancy there."""
    return build_lowest_occupancy_theater(
        build_demand(build_showtime_occupancy(_store(spark, source_dir), as_of)))


def upcoming_fill(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Upcoming showtimes in start order with their partial sales."""
    occ = build_showtime_occupancy(_store(spark, source_dir), as_of)
    return (occ.filter(~F.col("is_settled"))
            .select("showtime_id", "starts_at", "title", "theater_name", "auditorium_name",
                    "time_slot", "capacity", "seats_sold", "seats_available", "occupancy_pct")
            .orderBy("starts_at", "showtime_id"))


def sold_out_shows(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Showtimes whose rounded occupancy reached 95%, settled or upcoming."""
    occ = build_showtime_occupancy(_store(spark, source_dir), as_of)
    return occ.filter(F.col("is_sellout")).select(
        "showtime_id", "title", "theater_name", "city", "starts_at", "time_slot",
        "capacity", "seats_sold", "occupancy_pct", "is_settled")


def build_revenue_trend(revenue_by_day: DataFrame) -> DataFrame:
    running = (Window.partitionBy("theater_id").orderBy("show_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return revenue_by_day.select(
        "theater_id", "theater_name", "show_date", "revenue",
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
        "seats_sold", "is_settled")


def revenue_trend(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily revenue per theater with its running total, in date order."""
    return build_revenue_trend(build_revenue_by_day(_store(spark, source_dir), as_of))


def build_idle_room_slots(store: Store, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Every room x named slot over the next ``days`` days with its showings."""
    start = ts_literal(as_of)
    end = start + F.expr(f"INTERVAL {days} DAYS")
    slot_names = F.array(*[F.lit(name) for name, _ in SLOTS])
    grid = rooms(store).select(
        "theater_id", "theater_name", "auditorium_id", "auditorium_name",
        F.explode(slot_names).alias("time_slot"))
    shows = (store.showtimes
             .filter((F.col("starts_at") >= start) & (F.col("starts_at") < end))
             .select("auditorium_id", time_slot("starts_at").alias("time_slot"))
             .groupBy("auditorium_id", "time_slot").agg(F.count(F.lit(1)).alias("showings")))
    return (grid.join(shows, ["auditorium_id", "time_slot"], "left")
            .select("theater_id", "theater_name", "auditorium_id", "auditorium_name", "time_slot",
                    F.coalesce("showings", F.lit(0)).cast("bigint").alias("showings"))
            .withColumn("is_idle", F.col("showings") == 0))


def idle_room_slots(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Rooms and named slots running nothing over the next seven days."""
    return build_idle_room_slots(_store(spark, source_dir), as_of)


def build_never_scheduled(demand: DataFrame) -> DataFrame:
    """Movie x theater pairs that both have settled demand, but never together.

    The answer is every such pair, so it is made by pairing the movies (a
    catalogue that does not grow with the sales) with the theaters, minus the
    pairs that played.  Spark broadcasts the movie side only when its measured
    size is under the broadcast threshold (adaptive execution re-checks it at
    run time); otherwise the pairing runs as a partitioned product.
    """
    movie = demand.groupBy("movie_id").agg(
        F.any_value("title").alias("title"),
        F.sum("seats_sold").alias("m_sold"), F.sum("seats_offered").alias("m_offered"),
        F.sum("showtimes_offered").cast("bigint").alias("movie_showtimes"))
    theater = demand.groupBy("theater_id").agg(
        F.any_value("theater_name").alias("theater_name"), F.any_value("city").alias("city"))
    played = demand.select("movie_id", "theater_id").distinct()
    pairs = theater.crossJoin(movie).join(played, ["movie_id", "theater_id"], "left_anti")
    return pairs.select(
        "movie_id", "title", "theater_id", "theater_name", "city",
        pct("m_sold", "m_offered").alias("movie_occupancy_pct"), "movie_showtimes")


def never_scheduled(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Programming opportunities: movies with settled demand a theater never showed."""
    return build_never_scheduled(build_demand(build_showtime_occupancy(_store(spark, source_dir), as_of)))


def build_revenue_by_movie(store: Store) -> DataFrame:
    sales = showtime_sales(store.booking_seats)
    per_show = (store.showtimes.select("showtime_id", "movie_id")
                .join(store.movies.select("movie_id", "title"), "movie_id")
                .join(sales, "showtime_id", "left"))
    return per_show.groupBy("title").agg(
        F.count(F.lit(1)).alias("showtimes"),
        F.coalesce(F.sum("seats_sold"), F.lit(0)).cast("bigint").alias("seats_sold"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def revenue_by_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Showtimes, seats and revenue per title; null revenue when nothing sold."""
    return build_revenue_by_movie(_store(spark, source_dir))


def showtimes_per_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of showtimes per movie title (equal titles share a row)."""
    store = _store(spark, source_dir)
    return (store.showtimes.select("movie_id")
            .join(store.movies.select("movie_id", "title"), "movie_id")
            .groupBy("title").agg(F.count(F.lit(1)).alias("showtimes")))


def build_occupancy_by_window(occupancy: DataFrame) -> DataFrame:
    period = F.when(F.col("is_settled"), "past").otherwise("upcoming")
    agg = occupancy.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("shows"),
        F.sum("seats_sold").cast("bigint").alias("sold"),
        F.sum("capacity").alias("capacity"))
    return agg.select("period", "shows", "sold", pct("sold", "capacity").alias("pct"))


def occupancy_by_window(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Showtimes and rolled-up occupancy, past versus upcoming."""
    return build_occupancy_by_window(build_showtime_occupancy(_store(spark, source_dir), as_of))


def build_top_demand(occupancy: DataFrame, k: int = 6) -> DataFrame:
    agg = (occupancy.filter(F.col("is_settled"))
           .groupBy("title", "theater_name").agg(
               F.count(F.lit(1)).alias("shows"),
               F.sum("seats_sold").alias("sold"), F.sum("capacity").alias("capacity"))
           .withColumn("pct", pct("sold", "capacity")))
    order = [F.col("pct").desc_nulls_last(), F.col("title"), F.col("theater_name")]
    return _ranked(agg, order, k).select("rank", "title", "theater_name", "shows", "pct")


def top_demand(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The six title x theater-name pairs with the highest settled occupancy."""
    return build_top_demand(build_showtime_occupancy(_store(spark, source_dir), as_of))


# --- Catalogue views -----------------------------------------------------------------

def build_bookable_showtimes(store: Store, as_of=AS_OF, movie_id: str | None = None,
                             theater_id: str | None = None) -> DataFrame:
    """Showtimes starting strictly after ``as_of`` with names, optionally filtered."""
    shows = store.showtimes.filter(F.col("starts_at") > ts_literal(as_of))
    if movie_id is not None:
        shows = shows.filter(F.col("movie_id") == F.lit(movie_id))
    out = (shows
           .join(store.movies.select("movie_id", F.col("title").alias("movie_title")), "movie_id")
           .join(rooms(store).drop("capacity", "city"), "auditorium_id"))
    if theater_id is not None:
        out = out.filter(F.col("theater_id") == F.lit(theater_id))
    return out.select(
        "showtime_id", "movie_id", "auditorium_id", "starts_at", "price_standard",
        "price_premium", "movie_title", "theater_id", "theater_name", "auditorium_name")


def bookable_showtimes(spark: SparkSession, source_dir: str, as_of=AS_OF,
                       movie_id: str | None = None, theater_id: str | None = None) -> DataFrame:
    """Showtimes open for booking, in start, theater and room order."""
    return (build_bookable_showtimes(_store(spark, source_dir), as_of, movie_id, theater_id)
            .orderBy("starts_at", "theater_name", "auditorium_name", "showtime_id"))


def theaters_for_movie(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Per movie, the theaters with at least one bookable showtime and how many."""
    store = _store(spark, source_dir)
    shows = build_bookable_showtimes(store, as_of)
    return (shows.groupBy("movie_id", "theater_id").agg(F.count(F.lit(1)).alias("upcoming_showtimes"))
            .join(store.theaters.select("theater_id", F.col("name").alias("theater_name"), "city"),
                  "theater_id")
            .select("movie_id", "theater_id", "theater_name", "city", "upcoming_showtimes"))


def build_slots_per_movie(store: Store) -> DataFrame:
    shows = (store.showtimes.select("movie_id", time_slot("starts_at").alias("time_slot"))
             .join(store.movies.select("movie_id", "title"), "movie_id"))
    return shows.groupBy("movie_id").agg(
        F.any_value("title").alias("title"),
        F.sort_array(F.collect_set("time_slot")).alias("slots"),
        F.count(F.lit(1)).alias("showtimes"))


def slots_per_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each movie, the sorted set of time slots it is programmed in."""
    return build_slots_per_movie(_store(spark, source_dir))


def movie_meta_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue line per movie: genre, rating and runtime joined by ' · '."""
    movies = _store(spark, source_dir).movies
    runtime = F.when(F.col("runtime_min").isNotNull() & (F.col("runtime_min") != 0),
                     F.concat(F.col("runtime_min").cast("string"), F.lit(" min")))
    meta = F.concat_ws(" · ", F.nullif(F.col("genre"), F.lit("")),
                       F.nullif(F.col("rating"), F.lit("")), runtime)
    return movies.select("movie_id", "title", meta.alias("meta"))


def showtime_display_labels(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """UTC day heading, date, time and dollar labels of bookable showtimes."""
    shows = build_bookable_showtimes(_store(spark, source_dir), as_of)
    time_label = F.concat(F.date_format("starts_at", "h:mm a"), F.lit(" UTC"))
    return shows.select(
        "showtime_id",
        F.date_format("starts_at", "yyyy-MM-dd").alias("date_key"),
        F.date_format("starts_at", "EEEE, MMMM d").alias("long_date"),
        F.concat(F.date_format("starts_at", "EEE, MMM d"), F.lit(" · "), time_label)
        .alias("date_time_label"),
        time_label.alias("time_label"),
        _dollars("price_standard").alias("price_standard_label"),
        _dollars("price_premium").alias("price_premium_label"))


def _dollars(price) -> F.Column:
    """'$' and the amount with exactly two decimals, e.g. '$12.00' or '$-3.50'."""
    return F.concat(F.lit("$"), F.col(price).cast("decimal(38,2)").cast("string"))


# --- Bookings over time and per customer ---------------------------------------------

def unique_bookings(bookings: DataFrame) -> DataFrame:
    """Booking headers once per booking_id (exported copies are identical)."""
    return bookings.dropDuplicates(["booking_id"])


def floor_days(later, earlier) -> F.Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative if earlier > later)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int")


def booking_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of whole days between booking and show."""
    store = _store(spark, source_dir)
    rows = (unique_bookings(store.bookings).select("showtime_id", "status", "created_at")
            .join(store.showtimes.select("showtime_id", "starts_at"), "showtime_id"))
    return rows.groupBy(floor_days("starts_at", "created_at").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings made per UTC day with the confirmed amount."""
    bookings = unique_bookings(_store(spark, source_dir).bookings)
    confirmed = F.col("status") == "CONFIRMED"
    return bookings.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(confirmed).alias("confirmed"),
        F.coalesce(F.sum(F.when(confirmed, F.col("total_amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("confirmed_amount"))


def bookings_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, seats and spend per customer email (trimmed, lower-cased)."""
    store = _store(spark, source_dir)
    seats = (distinct_seat_rows(store.booking_seats)
             .groupBy("booking_id").agg(F.count(F.lit(1)).alias("seats")))
    confirmed = F.col("status") == "CONFIRMED"
    rows = (unique_bookings(store.bookings)
            .withColumn("email_key", F.lower(trim_space("customer_email")))
            .filter(F.col("email_key") != "")
            .join(seats, "booking_id", "left"))
    return rows.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(confirmed).alias("confirmed"),
        F.coalesce(F.sum(F.when(confirmed, F.col("seats"))), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum(F.when(confirmed, F.col("total_amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("spend"),
        F.max("created_at").alias("last_booking_at"))


def malformed_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails in bookings and requests failing the booking form's shape check."""
    store = _store(spark, source_dir)
    bookings = (unique_bookings(store.bookings)
                .filter(~email_is_well_formed("customer_email"))
                .select(F.lit("bookings").alias("source"), F.col("booking_id").alias("record_id"),
                        F.col("customer_email").alias("email")))
    requests = (store.booking_requests
                .select("request_id", F.col("customer.email").alias("email"))
                .filter(F.col("email").isNotNull())
                .dropDuplicates(["request_id"])
                .filter(~email_is_well_formed("email"))
                .select(F.lit("booking_requests").alias("source"),
                        F.col("request_id").cast("string").alias("record_id"), "email"))
    return bookings.unionByName(requests)


def seat_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per room: declared capacity, seat rows present by type, and the gap."""
    store = _store(spark, source_dir)
    seat_type = F.col("seat_type")
    counts = store.seats.groupBy("auditorium_id").agg(
        F.count(F.lit(1)).alias("seat_rows"),
        F.count_if(seat_type == "standard").alias("standard"),
        F.count_if(seat_type == "premium").alias("premium"),
        F.count_if(seat_type == "accessible").alias("accessible"))
    rooms_ = store.auditoriums.select(
        "auditorium_id", "theater_id", (F.col("row_count") * F.col("seats_per_row")).alias("capacity"))
    out = rooms_.join(counts, "auditorium_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "auditorium_id", "theater_id", F.col("capacity").cast("int").alias("capacity"),
        z("seat_rows").alias("seat_rows"), z("standard").alias("standard"),
        z("premium").alias("premium"), z("accessible").alias("accessible"),
        (z("seat_rows") - z("standard") - z("premium") - z("accessible")).alias("other_type"),
        (F.col("capacity") - z("seat_rows")).cast("bigint").alias("missing"))


# --- Selling curve -------------------------------------------------------------------

# Share of a showtime's final sales already made 0, 1, ..., 6 days ahead (and beyond).
SOLD_SHARE_BY_DAYS_AHEAD = (0.92, 0.78, 0.62, 0.48, 0.38, 0.30, 0.24)


def sold_share(days_ahead) -> F.Column:
    shares = F.array(*[F.lit(s) for s in SOLD_SHARE_BY_DAYS_AHEAD])
    idx = F.least(F.greatest(days_ahead, F.lit(0)), F.lit(len(SOLD_SHARE_BY_DAYS_AHEAD) - 1))
    return F.element_at(shares, idx + 1)


def build_projected_final_occupancy(occupancy: DataFrame, as_of=AS_OF) -> DataFrame:
    days_ahead = F.datediff("show_date", F.to_date(ts_literal(as_of))).cast("int")
    share = sold_share(F.col("days_ahead"))
    share_pct = F.round(share * 100).cast("long")
    uncapped = pct(F.col("seats_sold") * 100, F.col("capacity") * share_pct)
    projected = F.when(uncapped > 100, 100.0).otherwise(uncapped)
    return (occupancy.filter(~F.col("is_settled"))
            .withColumn("days_ahead", days_ahead)
            .select("showtime_id", "starts_at", "days_ahead", "seats_sold", "capacity", "occupancy_pct",
                    share.alias("sold_share"), projected.alias("projected_pct")))


def projected_final_occupancy(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Final occupancy projected from current sales and the lead-time selling curve."""
    return build_projected_final_occupancy(build_showtime_occupancy(_store(spark, source_dir), as_of), as_of)


def build_fill_curve(store: Store, as_of=AS_OF, max_days: int = 14) -> DataFrame:
    """Share of settled showtimes' final seats already sold L days ahead, L = 0..max_days."""
    rows = (distinct_seat_rows(store.booking_seats).select("booking_id", "showtime_id")
            .join(store.showtimes.filter(F.col("starts_at") < ts_literal(as_of))
                  .select("showtime_id", "starts_at"), "showtime_id")
            .join(unique_bookings(store.bookings).select("booking_id", "created_at"), "booking_id"))
    lead = F.least(floor_days("starts_at", "created_at"), F.lit(max_days + 1))
    hist = rows.groupBy(lead.alias("lead")).agg(F.count(F.lit(1)).alias("n"))
    curve = (hist.select(F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("lead_days"), "lead", "n")
             .groupBy("lead_days").agg(
                 F.sum(F.when(F.col("lead") >= F.col("lead_days"), F.col("n")).otherwise(0))
                 .cast("bigint").alias("seats_sold_by_then"),
                 F.sum("n").alias("total")))
    # Every day has its row, also when no settled seat was sold.
    days = store.bookings.sparkSession.range(max_days + 1).select(F.col("id").cast("int").alias("lead_days"))
    return days.join(curve, "lead_days", "left").select(
        "lead_days", F.coalesce("seats_sold_by_then", F.lit(0)).alias("seats_sold_by_then"),
        (F.col("seats_sold_by_then") / F.col("total")).alias("share"))


def fill_curve_by_lead_day(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """How settled showtimes filled over the last two weeks before their start."""
    return build_fill_curve(_store(spark, source_dir), as_of)


# --- The same results stated as plain SQL (DuckDB), for tests ---------------------------

OCCUPANCY_ROLLUP_SQL = f"""WITH {DEMAND_CTE},
r AS (
  SELECT CAST(3 - (grouping(city) + grouping(theater_id) + grouping(time_slot)) AS INTEGER) AS level,
         city, theater_id, time_slot,
         CAST(sum(showtimes_offered) AS BIGINT) AS showtimes_offered,
         CAST(sum(seats_offered) AS BIGINT) AS seats_offered,
         CAST(sum(seats_sold) AS BIGINT) AS seats_sold, CAST(sum(sellouts) AS BIGINT) AS sellouts
  FROM demand GROUP BY ROLLUP (city, theater_id, time_slot))
SELECT level, city, theater_id, time_slot, showtimes_offered, seats_offered, seats_sold, sellouts,
       {pct_sql('seats_sold', 'seats_offered')} AS occupancy_pct,
       {pct_sql('sellouts', 'showtimes_offered')} AS sellout_rate
FROM r"""

_ADD_SHOWINGS_SELECT = """
SELECT CAST(row_number() OVER (ORDER BY occupancy_pct DESC, sellout_rate DESC, movie_id, theater_id,
                                time_slot) AS INTEGER) AS rank,
       movie_id, title, theater_id, theater_name, city, time_slot, showtimes_offered, occupancy_pct,
       sellout_rate, revenue_per_showtime
FROM demand WHERE showtimes_offered >= 3 {extra}
ORDER BY rank LIMIT 10"""

ADD_SHOWINGS_SQL = f"WITH {DEMAND_CTE}" + _ADD_SHOWINGS_SELECT.format(extra="")
ADD_SHOWINGS_IN_CITY_SQL = f"WITH {DEMAND_CTE}" + _ADD_SHOWINGS_SELECT.format(
    extra="AND city = 'Port Alder'")

LOWEST_OCCUPANCY_THEATER_SQL = f"""WITH {DEMAND_CTE},
th AS (
  SELECT theater_id, any_value(theater_name) AS theater_name, any_value(city) AS city,
         sum(seats_sold) AS t_sold, sum(seats_offered) AS t_offered
  FROM demand GROUP BY theater_id),
lowest AS (
  SELECT * FROM th WHERE t_offered > 0
  ORDER BY CAST(t_sold AS DOUBLE) / t_offered, theater_id LIMIT 1),
mv AS (
  SELECT theater_id, movie_id, any_value(title) AS title,
         CAST(sum(showtimes_offered) AS BIGINT) AS showtimes_offered,
         CAST(sum(seats_sold) AS BIGINT) AS seats_sold, CAST(sum(seats_offered) AS BIGINT) AS seats_offered
  FROM demand GROUP BY theater_id, movie_id)
SELECT l.theater_id, l.theater_name, l.city, {pct_sql('l.t_sold', 'l.t_offered')} AS theater_occupancy_pct,
       m.movie_id, m.title, m.showtimes_offered, m.seats_sold, m.seats_offered,
       {pct_sql('m.seats_sold', 'm.seats_offered')} AS occupancy_pct
FROM mv m JOIN lowest l ON l.theater_id = m.theater_id"""

UPCOMING_FILL_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT showtime_id, starts_at, title, theater_name, auditorium_name, time_slot, capacity, seats_sold,
       seats_available, occupancy_pct
FROM occ WHERE NOT is_settled ORDER BY starts_at, showtime_id"""

SOLD_OUT_SHOWS_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT showtime_id, title, theater_name, city, starts_at, time_slot, capacity, seats_sold, occupancy_pct,
       is_settled
FROM occ WHERE is_sellout"""

REVENUE_TREND_SQL = f"""WITH {REVENUE_BY_DAY_CTE}
SELECT theater_id, theater_name, show_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY theater_id ORDER BY show_date) AS DECIMAL(38,2))
         AS cumulative_revenue,
       seats_sold, is_settled
FROM rbd"""

IDLE_ROOM_SLOTS_SQL = f"""
WITH slots(time_slot) AS (VALUES ('matinee'), ('afternoon'), ('evening'), ('late')),
shows AS (
  SELECT auditorium_id, {slot_sql('starts_at')} AS time_slot, count(*) AS showings
  FROM showtimes
  WHERE starts_at >= {AS_OF_SQL} AND starts_at < {AS_OF_SQL} + INTERVAL 7 DAY
  GROUP BY ALL)
SELECT a.theater_id, t.name AS theater_name, a.auditorium_id, a.name AS auditorium_name, s.time_slot,
       CAST(coalesce(x.showings, 0) AS BIGINT) AS showings, coalesce(x.showings, 0) = 0 AS is_idle
FROM auditoriums a JOIN theaters t ON t.theater_id = a.theater_id
CROSS JOIN slots s
LEFT JOIN shows x ON x.auditorium_id = a.auditorium_id AND x.time_slot = s.time_slot"""

NEVER_SCHEDULED_SQL = f"""WITH {DEMAND_CTE},
mv AS (
  SELECT movie_id, any_value(title) AS title, sum(seats_sold) AS m_sold, sum(seats_offered) AS m_offered,
         CAST(sum(showtimes_offered) AS BIGINT) AS movie_showtimes
  FROM demand GROUP BY movie_id),
th AS (SELECT theater_id, any_value(theater_name) AS theater_name, any_value(city) AS city
       FROM demand GROUP BY theater_id)
SELECT m.movie_id, m.title, t.theater_id, t.theater_name, t.city,
       {pct_sql('m.m_sold', 'm.m_offered')} AS movie_occupancy_pct, m.movie_showtimes
FROM mv m CROSS JOIN th t
WHERE NOT EXISTS (SELECT 1 FROM demand d WHERE d.movie_id = m.movie_id AND d.theater_id = t.theater_id)"""

REVENUE_BY_MOVIE_SQL = """
WITH bs AS (SELECT DISTINCT * FROM booking_seats)
SELECT m.title, CAST(count(DISTINCT s.showtime_id) AS BIGINT) AS showtimes,
       CAST(count(bs.seat_id) AS BIGINT) AS seats_sold,
       CAST(round(sum(bs.price), 2) AS DECIMAL(28,2)) AS revenue
FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id
LEFT JOIN bs ON bs.showtime_id = s.showtime_id
GROUP BY m.title"""

SHOWTIMES_PER_MOVIE_SQL = """
SELECT m.title, CAST(count(*) AS BIGINT) AS showtimes
FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id GROUP BY m.title"""

OCCUPANCY_BY_WINDOW_SQL = f"""WITH {OCCUPANCY_CTE},
w AS (SELECT CASE WHEN is_settled THEN 'past' ELSE 'upcoming' END AS period,
             CAST(count(*) AS BIGINT) AS shows, CAST(sum(seats_sold) AS BIGINT) AS sold,
             sum(capacity) AS cap
      FROM occ GROUP BY 1)
SELECT period, shows, sold, {pct_sql('sold', 'cap')} AS pct FROM w"""

TOP_DEMAND_SQL = f"""WITH {OCCUPANCY_CTE},
g AS (SELECT title, theater_name, CAST(count(*) AS BIGINT) AS shows,
             {pct_sql('sum(seats_sold)', 'sum(capacity)')} AS pct
      FROM occ WHERE is_settled GROUP BY title, theater_name)
SELECT CAST(row_number() OVER (ORDER BY pct DESC, title, theater_name) AS INTEGER) AS rank,
       title, theater_name, shows, pct
FROM g ORDER BY rank LIMIT 6"""

_BOOKABLE_CTE = f"""
bookable AS (
  SELECT s.showtime_id, s.movie_id, s.auditorium_id, s.starts_at, s.price_standard, s.price_premium,
         m.title AS movie_title, a.theater_id, t.name AS theater_name, a.name AS auditorium_name,
         t.city
  FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id
  JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
  JOIN theaters t ON t.theater_id = a.theater_id
  WHERE s.starts_at > {AS_OF_SQL})"""

BOOKABLE_SHOWTIMES_SQL = f"""WITH {_BOOKABLE_CTE}
SELECT showtime_id, movie_id, auditorium_id, starts_at, price_standard, price_premium, movie_title,
       theater_id, theater_name, auditorium_name
FROM bookable ORDER BY starts_at, theater_name, auditorium_name, showtime_id"""

THEATERS_FOR_MOVIE_SQL = f"""WITH {_BOOKABLE_CTE}
SELECT movie_id, theater_id, any_value(theater_name) AS theater_name, any_value(city) AS city,
       CAST(count(*) AS BIGINT) AS upcoming_showtimes
FROM bookable GROUP BY movie_id, theater_id"""

SLOTS_PER_MOVIE_SQL = f"""
SELECT s.movie_id, any_value(m.title) AS title, list_sort(list_distinct(list({slot_sql('s.starts_at')})))
         AS slots, CAST(count(*) AS BIGINT) AS showtimes
FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id GROUP BY s.movie_id"""

MOVIE_META_LABELS_SQL = """
SELECT movie_id, title,
       concat_ws(' · ', nullif(genre, ''), nullif(rating, ''),
                 CASE WHEN runtime_min IS NOT NULL AND runtime_min <> 0 THEN runtime_min || ' min' END) AS meta
FROM movies"""

SHOWTIME_DISPLAY_LABELS_SQL = f"""WITH {_BOOKABLE_CTE}
SELECT showtime_id, strftime({utc('starts_at')}, '%Y-%m-%d') AS date_key,
       strftime({utc('starts_at')}, '%A, %B ') || day({utc('starts_at')}) AS long_date,
       strftime({utc('starts_at')}, '%a, %b ') || day({utc('starts_at')}) || ' · '
         || strftime({utc('starts_at')}, '%-I:%M %p') || ' UTC' AS date_time_label,
       strftime({utc('starts_at')}, '%-I:%M %p') || ' UTC' AS time_label,
       '$' || CAST(price_standard AS VARCHAR) AS price_standard_label,
       '$' || CAST(price_premium AS VARCHAR) AS price_premium_label
FROM bookable"""

BOOKING_LEAD_TIME_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings)
SELECT CAST(floor((epoch_us(s.starts_at) - epoch_us(b.created_at)) / 86400000000.0) AS INTEGER) AS lead_days,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE b.status = 'CANCELLED') AS BIGINT) AS cancelled
FROM b JOIN showtimes s ON s.showtime_id = b.showtime_id GROUP BY 1"""

DAILY_SALES_SQL = f"""
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings)
SELECT CAST({utc('created_at')} AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'CONFIRMED') AS BIGINT) AS confirmed,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'CONFIRMED'), 0) AS DECIMAL(20,2))
         AS confirmed_amount
FROM b GROUP BY 1"""

BOOKINGS_BY_CUSTOMER_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
seats AS (SELECT booking_id, count(*) AS seats FROM (SELECT DISTINCT * FROM booking_seats) GROUP BY 1),
k AS (SELECT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS email_key, b.*, s.seats
      FROM b LEFT JOIN seats s ON s.booking_id = b.booking_id)
SELECT email_key, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'CONFIRMED') AS BIGINT) AS confirmed,
       CAST(coalesce(sum(seats) FILTER (WHERE status = 'CONFIRMED'), 0) AS BIGINT) AS seats,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'CONFIRMED'), 0) AS DECIMAL(20,2)) AS spend,
       max(created_at) AS last_booking_at
FROM k WHERE email_key <> '' GROUP BY email_key"""

_EMAIL_OK = "regexp_full_match(regexp_replace({e}, '^\\s+|\\s+$', '', 'g'), '[^\\s@]+@[^\\s@]+\\.[^\\s@]+')"

MALFORMED_EMAILS_SQL = f"""
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
r AS (SELECT DISTINCT ON (request_id) request_id, customer.email AS email FROM booking_requests
      WHERE customer.email IS NOT NULL)
SELECT 'bookings' AS source, booking_id AS record_id, customer_email AS email FROM b
WHERE NOT coalesce({_EMAIL_OK.format(e='customer_email')}, false)
UNION ALL
SELECT 'booking_requests', CAST(request_id AS VARCHAR), email FROM r
WHERE NOT coalesce({_EMAIL_OK.format(e='email')}, false)"""

SEAT_INVENTORY_SQL = """
WITH c AS (SELECT auditorium_id, count(*) AS seat_rows,
                  count(*) FILTER (WHERE seat_type = 'standard') AS standard,
                  count(*) FILTER (WHERE seat_type = 'premium') AS premium,
                  count(*) FILTER (WHERE seat_type = 'accessible') AS accessible
           FROM seats GROUP BY 1)
SELECT a.auditorium_id, a.theater_id, a.row_count * a.seats_per_row AS capacity,
       CAST(coalesce(seat_rows, 0) AS BIGINT) AS seat_rows, CAST(coalesce(standard, 0) AS BIGINT) AS standard,
       CAST(coalesce(premium, 0) AS BIGINT) AS premium, CAST(coalesce(accessible, 0) AS BIGINT) AS accessible,
       CAST(coalesce(seat_rows, 0) - coalesce(standard, 0) - coalesce(premium, 0) - coalesce(accessible, 0)
            AS BIGINT) AS other_type,
       CAST(a.row_count * a.seats_per_row - coalesce(seat_rows, 0) AS BIGINT) AS missing
FROM auditoriums a LEFT JOIN c ON c.auditorium_id = a.auditorium_id"""

PROJECTED_FINAL_OCCUPANCY_SQL = f"""WITH {OCCUPANCY_CTE},
p AS (SELECT *, CAST(show_date - DATE '2026-05-18' AS INTEGER) AS days_ahead FROM occ WHERE NOT is_settled),
q AS (SELECT *, [92, 78, 62, 48, 38, 30, 24][least(greatest(days_ahead, 0), 6) + 1] AS share_pct FROM p)
SELECT showtime_id, starts_at, days_ahead, seats_sold, capacity, occupancy_pct,
       share_pct / 100.0 AS sold_share,
       least(100.0, {pct_sql('seats_sold * 100', 'capacity * share_pct')}) AS projected_pct
FROM q"""

FILL_CURVE_BY_LEAD_DAY_SQL = f"""
WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, created_at FROM bookings),
r AS (SELECT s.starts_at, b.created_at
      FROM (SELECT DISTINCT * FROM booking_seats) bs
      JOIN showtimes s ON s.showtime_id = bs.showtime_id AND s.starts_at < {AS_OF_SQL}
      JOIN b ON b.booking_id = bs.booking_id),
l AS (SELECT range AS lead_days FROM range(0, 15))
SELECT CAST(l.lead_days AS INTEGER) AS lead_days,
       CAST(count(*) FILTER (WHERE r.created_at <= r.starts_at - l.lead_days * INTERVAL 1 DAY) AS BIGINT)
         AS seats_sold_by_then,
       count(*) FILTER (WHERE r.created_at <= r.starts_at - l.lead_days * INTERVAL 1 DAY) / count(*) AS share
FROM l CROSS JOIN r GROUP BY l.lead_days"""
