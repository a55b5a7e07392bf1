"""Seat-level views: seat maps, booking confirmations, free blocks, row order.

The seat map pairs each showtime with the seats of its room; a seat is booked
when a seat-sale row names that (showtime, seat).  Nested results are built
bottom-up with ``collect_list`` of structs sorted by ``array_sort`` — the size
of each nested array is bounded by a room's seats or a movie's day — and
published as one JSON document per showtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import seat_price, ts_literal
from marquee.operators.analyst import build_bookable_showtimes, unique_bookings
from marquee.operators.sales import distinct_seat_rows
from marquee.operators.sql_text import AS_OF_SQL
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store

PARTY_SIZES = 5


def _store(spark: SparkSession, source_dir: str) -> Store:
    use_utc(spark)
    return Store.read(spark, source_dir)


def sold_seats(booking_seats: DataFrame) -> DataFrame:
    """Distinct (showtime_id, seat_id) pairs that any seat-sale row names."""
    return booking_seats.select("showtime_id", "seat_id").distinct()


def build_seat_map_rows(store: Store, showtimes: DataFrame | None = None) -> DataFrame:
    """One row per showtime and seat of its room, priced, with the booked flag."""
    shows = (showtimes if showtimes is not None else store.showtimes).select(
        "showtime_id", "auditorium_id", "price_standard", "price_premium")
    seats = store.seats.select("seat_id", "auditorium_id", "row_label", "seat_number", "seat_type")
    booked = sold_seats(store.booking_seats).withColumn("is_booked", F.lit(True))
    return (shows.join(seats, "auditorium_id")
            .join(booked, ["showtime_id", "seat_id"], "left")
            .select("showtime_id", "seat_id", "row_label", "seat_number", "seat_type",
                    seat_price("seat_type", "price_standard", "price_premium").alias("price"),
                    F.coalesce("is_booked", F.lit(False)).alias("is_booked")))


def seat_map_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seat map flattened: showtime x seat of its room, price and booked flag."""
    return build_seat_map_rows(_store(spark, source_dir))


def build_seat_map(store: Store, showtime_id: str | None = None) -> DataFrame:
    """Header plus rows of seats (ordered) per showtime whose movie and room exist; one showtime if its id is given."""
    shows = (_only(store.showtimes, "showtime_id", showtime_id)
             .join(store.movies.select("movie_id", F.col("title").alias("movie_title")), "movie_id")
             .join(store.auditoriums.select("auditorium_id", F.col("name").alias("auditorium_name")),
                   "auditorium_id"))
    flat = build_seat_map_rows(store, shows)
    seat = F.struct("seat_number", "seat_id", "seat_type", "price",
                    F.when(F.col("is_booked"), "booked").otherwise("available").alias("status"))
    per_row = flat.groupBy("showtime_id", "row_label").agg(F.array_sort(F.collect_list(seat)).alias("s"))
    seats_out = F.transform(F.col("s"), lambda x: F.struct(
        x["seat_id"].alias("seat_id"), x["seat_number"].alias("seat_number"),
        x["seat_type"].alias("seat_type"), x["price"].alias("price"), x["status"].alias("status")))
    rows = per_row.groupBy("showtime_id").agg(F.array_sort(F.collect_list(
        F.struct("row_label", seats_out.alias("seats")))).alias("rows"))
    empty = F.array().cast("array<struct<row_label:string,seats:array<struct<seat_id:string,"
                           "seat_number:int,seat_type:string,price:decimal(8,2),status:string>>>>")
    return (shows.join(rows, "showtime_id", "left")
            .select("showtime_id", "movie_id", "movie_title", "auditorium_name", "starts_at",
                    "price_standard", "price_premium", F.coalesce("rows", empty).alias("rows")))


def _only(rows: DataFrame, key: str, value: str | None) -> DataFrame:
    return rows if value is None else rows.filter(F.col(key) == F.lit(value))


def seat_map(spark: SparkSession, source_dir: str, showtime_id: str | None = None) -> DataFrame:
    """Seat map as the booking screen shows it, of every showtime or of the one asked for."""
    return build_seat_map(_store(spark, source_dir), showtime_id)


def publish_seat_maps(spark: SparkSession, source_dir: str, target: str) -> str:
    """Write one JSON document per showtime (header and nested rows)."""
    from marquee.plans.publish import publish
    maps = build_seat_map(_store(spark, source_dir))
    return publish(maps.select("showtime_id", F.to_json(F.struct(*maps.columns)).alias("document")),
                   target)


def build_booking_detail(store: Store, booking_id: str | None = None) -> DataFrame:
    seats = (distinct_seat_rows(store.booking_seats).select("booking_id", "seat_id", "price")
             .join(store.seats.select("seat_id", "row_label", "seat_number", "seat_type"), "seat_id"))
    per_booking = seats.groupBy("booking_id").agg(F.array_sort(F.collect_list(F.struct(
        "row_label", "seat_number", "seat_id", "seat_type", "price"))).alias("s"))
    seats_out = F.transform(F.col("s"), lambda x: F.struct(
        x["seat_id"].alias("seat_id"), x["row_label"].alias("row_label"),
        x["seat_number"].alias("seat_number"), x["seat_type"].alias("seat_type"),
        x["price"].alias("price")))
    empty = F.array().cast("array<struct<seat_id:string,row_label:string,seat_number:int,"
                           "seat_type:string,price:decimal(8,2)>>")
    return (unique_bookings(_only(store.bookings, "booking_id", booking_id))
            .join(per_booking, "booking_id", "left")
            .select("booking_id", "showtime_id", "customer_name", "customer_email", "status",
                    "total_amount", "created_at", "cancelled_at",
                    F.coalesce(seats_out, empty).alias("seats")))


def booking_detail(spark: SparkSession, source_dir: str, booking_id: str | None = None) -> DataFrame:
    """Bookings with their header and their seats in row and number order; one booking if its id is given."""
    return build_booking_detail(_store(spark, source_dir), booking_id)


def build_showtimes_by_day(store: Store, as_of=AS_OF) -> DataFrame:
    shows = build_bookable_showtimes(store, as_of).withColumn("show_date", F.to_date("starts_at"))
    item = F.struct("starts_at", "theater_name", "auditorium_name", "showtime_id", "theater_id")
    grouped = shows.groupBy("movie_id", "show_date").agg(F.array_sort(F.collect_list(item)).alias("s"))
    out = F.transform(F.col("s"), lambda x: F.struct(
        x["showtime_id"].alias("showtime_id"), x["starts_at"].alias("starts_at"),
        x["theater_id"].alias("theater_id"), x["theater_name"].alias("theater_name"),
        x["auditorium_name"].alias("auditorium_name")))
    return grouped.select("movie_id", "show_date", out.alias("showtimes"))


def showtimes_by_day(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Per movie and UTC day, its bookable showtimes in time order."""
    return build_showtimes_by_day(_store(spark, source_dir), as_of)


# --- Row preference, free blocks and weighted row order -----------------------------------

def room_rows(seats: DataFrame) -> DataFrame:
    """Per room and row: index i among the room's sorted row labels, R rows, preference k.

    A row is preferred by its distance from the middle row floor(R/2), ties to
    the front (smaller i); k = 0 is the most preferred row.
    """
    rows = seats.select("auditorium_id", "row_label").distinct()
    by_label = Window.partitionBy("auditorium_id").orderBy("row_label")
    rows = (rows.withColumn("i", F.row_number().over(by_label) - 1)
            .withColumn("R", F.count(F.lit(1)).over(Window.partitionBy("auditorium_id"))))
    rows = rows.withColumn("pref", F.abs(F.col("i") - F.floor(F.col("R") / 2)))
    by_pref = Window.partitionBy("auditorium_id").orderBy("pref", "i")
    return rows.withColumn("k", F.row_number().over(by_pref) - 1)


def build_best_free_block(store: Store, as_of=AS_OF, parties: int = PARTY_SIZES) -> DataFrame:
    """Best block of adjacent free seats per bookable showtime and party size 1..parties.

    Seats of a row are numbered by position 0..n-1 (seat_number order).  Free
    runs are found as gaps-and-islands (position minus rank among free seats);
    within a run the block of size s closest to the row centre starts at the
    clamp of (n - s)/2 rounded down.  The first row in preference order with a
    block of size s wins; a party falls back to smaller sizes when nothing fits.
    """
    seats = store.seats.select("seat_id", "auditorium_id", "row_label", "seat_number")
    by_number = Window.partitionBy("auditorium_id", "row_label").orderBy("seat_number", "seat_id")
    layout = (seats.withColumn("pos", F.row_number().over(by_number) - 1)
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("auditorium_id", "row_label"))))
    shows = (store.showtimes.filter(F.col("starts_at") > ts_literal(as_of))
             .select("showtime_id", "auditorium_id")
             .join(store.seats.select("auditorium_id").distinct(), "auditorium_id", "left_semi"))
    booked = sold_seats(store.booking_seats).withColumn("taken", F.lit(True))
    free = (shows.join(layout, "auditorium_id")
            .join(booked, ["showtime_id", "seat_id"], "left")
            .filter(F.col("taken").isNull()))
    island = F.col("pos") - F.row_number().over(
        Window.partitionBy("showtime_id", "auditorium_id", "row_label").orderBy("pos"))
    runs = (free.withColumn("island", island)
            .groupBy("showtime_id", "auditorium_id", "row_label", "island").agg(
                F.min("pos").alias("a"), F.count(F.lit(1)).alias("len"), F.first("n").alias("n")))
    size = F.explode(F.sequence(F.lit(1), F.least(F.col("len"), F.lit(parties))))
    cand = runs.select("*", size.alias("s"))
    last_start = F.col("a") + F.col("len") - F.col("s")
    start = F.greatest(F.col("a"), F.least(last_start, F.floor((F.col("n") - F.col("s")) / 2)))
    cand = cand.withColumn("start", start.cast("int")).withColumn(
        "dist2", F.abs(2 * F.col("start") + F.col("s") - F.col("n")))
    ranked = cand.join(room_rows(store.seats).select("auditorium_id", "row_label", "k"),
                       ["auditorium_id", "row_label"])
    best_per_size = ranked.groupBy("showtime_id", "auditorium_id", "s").agg(
        F.min(F.struct("k", "dist2", "start", "row_label")).alias("b"))
    party = F.explode(F.sequence(F.col("s"), F.lit(parties)))
    per_party = (best_per_size.select("*", party.alias("party_size"))
                 .groupBy("showtime_id", "auditorium_id", "party_size").agg(
                     F.max(F.struct("s", "b")).alias("p")))
    row_ids = layout.groupBy("auditorium_id", "row_label").agg(
        F.array_sort(F.collect_list(F.struct("pos", "seat_id"))).alias("ids"))
    chosen = (per_party.select("showtime_id", "auditorium_id", "party_size",
                               F.col("p.s").alias("block_size"), F.col("p.b.row_label").alias("row_label"),
                               F.col("p.b.start").alias("start"))
              .join(row_ids, ["auditorium_id", "row_label"])
              .withColumn("seat_ids", F.transform(
                  F.slice("ids", F.col("start") + 1, F.col("block_size")), lambda x: x["seat_id"])))
    grid = shows.select("showtime_id", F.explode(F.sequence(F.lit(1), F.lit(parties))).alias("party_size"))
    return (grid.join(chosen, ["showtime_id", "party_size"], "left")
            .select("showtime_id", F.col("party_size").cast("int"), F.col("block_size").cast("int"),
                    "row_label", "seat_ids"))


def best_free_block(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Best adjacent free block per bookable showtime and party size 1 to 5."""
    return build_best_free_block(_store(spark, source_dir), as_of)


def build_weighted_row_order(seats: DataFrame, salt: str = "seed") -> DataFrame:
    """Reproducible weighted random order of each room's rows (Efraimidis-Spirakis).

    Weight = R - k (k the row's preference rank); the uniform draw u comes from
    the first 32 bits of an MD5 of (room, row, salt), and rows are ordered by
    u^(1/weight) descending.  Deterministic, so every run and engine agrees.
    """
    rows = room_rows(seats)
    h = F.conv(F.substring(F.md5(F.concat_ws(":", "auditorium_id", "row_label", F.lit(salt))), 1, 8),
               16, 10).cast("double")
    weight = (F.col("R") - F.col("k")).cast("int")
    key = F.pow((h + 0.5) / float(2 ** 32), 1.0 / weight)
    keyed = rows.select("auditorium_id", "row_label", weight.alias("weight"), key.alias("key"))
    order = Window.partitionBy("auditorium_id").orderBy(F.col("key").desc(), F.col("row_label"))
    return keyed.select("auditorium_id", "row_label", "weight",
                        F.row_number().over(order).cast("int").alias("sample_rank"))


def weighted_row_order(spark: SparkSession, source_dir: str, salt: str = "seed") -> DataFrame:
    """Weighted random order of each room's rows, favouring the middle rows."""
    return build_weighted_row_order(_store(spark, source_dir).seats, salt)


# --- The same results stated as plain SQL (DuckDB), for tests -----------------------------

_SEAT_ROWS_CTE = """
booked AS (SELECT DISTINCT showtime_id, seat_id FROM booking_seats),
flat AS (
  SELECT s.showtime_id, se.seat_id, se.row_label, se.seat_number, se.seat_type,
         CASE WHEN se.seat_type = 'premium' THEN s.price_premium ELSE s.price_standard END AS price,
         b.seat_id IS NOT NULL AS is_booked
  FROM showtimes s JOIN seats se ON se.auditorium_id = s.auditorium_id
  LEFT JOIN booked b ON b.showtime_id = s.showtime_id AND b.seat_id = se.seat_id)"""

SEAT_MAP_ROWS_SQL = f"WITH {_SEAT_ROWS_CTE}\nSELECT * FROM flat"

SEAT_MAP_SQL = f"""WITH {_SEAT_ROWS_CTE},
r AS (
  SELECT showtime_id, row_label,
         list({{'seat_id': seat_id, 'seat_number': seat_number, 'seat_type': seat_type, 'price': price,
               'status': CASE WHEN is_booked THEN 'booked' ELSE 'available' END}}
              ORDER BY seat_number, seat_id) AS seats
  FROM flat GROUP BY showtime_id, row_label),
m AS (SELECT showtime_id, list({{'row_label': row_label, 'seats': seats}} ORDER BY row_label) AS rows
      FROM r GROUP BY showtime_id)
SELECT s.showtime_id, s.movie_id, mv.title AS movie_title, a.name AS auditorium_name, s.starts_at,
       s.price_standard, s.price_premium, coalesce(m.rows, []) AS rows
FROM showtimes s JOIN movies mv ON mv.movie_id = s.movie_id
JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
LEFT JOIN m ON m.showtime_id = s.showtime_id"""

BOOKING_DETAIL_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
s AS (
  SELECT bs.booking_id,
         list({'seat_id': bs.seat_id, 'row_label': se.row_label, 'seat_number': se.seat_number,
               'seat_type': se.seat_type, 'price': bs.price}
              ORDER BY se.row_label, se.seat_number, bs.seat_id, se.seat_type, bs.price) AS seats
  FROM (SELECT DISTINCT * FROM booking_seats) bs JOIN seats se ON se.seat_id = bs.seat_id
  GROUP BY bs.booking_id)
SELECT b.booking_id, b.showtime_id, b.customer_name, b.customer_email, b.status, b.total_amount,
       b.created_at, b.cancelled_at, coalesce(s.seats, []) AS seats
FROM b LEFT JOIN s ON s.booking_id = b.booking_id"""

SHOWTIMES_BY_DAY_SQL = f"""
WITH x AS (
  SELECT s.showtime_id, s.movie_id, s.starts_at, a.theater_id, t.name AS theater_name,
         a.name AS auditorium_name
  FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id
  JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
  JOIN theaters t ON t.theater_id = a.theater_id
  WHERE s.starts_at > {AS_OF_SQL})
SELECT movie_id, CAST(timezone('UTC', starts_at) AS DATE) AS show_date,
       list({{'showtime_id': showtime_id, 'starts_at': starts_at, 'theater_id': theater_id,
              'theater_name': theater_name, 'auditorium_name': auditorium_name}}
            ORDER BY starts_at, theater_name, auditorium_name, showtime_id) AS showtimes
FROM x GROUP BY ALL"""

_ROWS_CTE = """
rws AS (
  SELECT auditorium_id, row_label, i, R, abs(i - R // 2) AS pref,
         row_number() OVER (PARTITION BY auditorium_id ORDER BY abs(i - R // 2), i) - 1 AS k
  FROM (SELECT auditorium_id, row_label,
               row_number() OVER (PARTITION BY auditorium_id ORDER BY row_label) - 1 AS i,
               count(*) OVER (PARTITION BY auditorium_id) AS R
        FROM (SELECT DISTINCT auditorium_id, row_label FROM seats)))"""

BEST_FREE_BLOCK_SQL = f"""
WITH shows AS (
  SELECT showtime_id, auditorium_id FROM showtimes
  WHERE starts_at > {AS_OF_SQL} AND auditorium_id IN (SELECT auditorium_id FROM seats)),
layout AS (
  SELECT seat_id, auditorium_id, row_label,
         row_number() OVER (PARTITION BY auditorium_id, row_label ORDER BY seat_number, seat_id) - 1 AS pos,
         count(*) OVER (PARTITION BY auditorium_id, row_label) AS n
  FROM seats),
{_ROWS_CTE},
free AS (
  SELECT sh.showtime_id, l.* FROM shows sh JOIN layout l ON l.auditorium_id = sh.auditorium_id
  WHERE NOT EXISTS (SELECT 1 FROM booking_seats b WHERE b.showtime_id = sh.showtime_id AND b.seat_id = l.seat_id)),
sizes AS (SELECT range AS s FROM range(1, 6)),
blocks AS (
  SELECT f.showtime_id, f.auditorium_id, f.row_label, f.pos AS start, z.s, f.n
  FROM free f CROSS JOIN sizes z
  WHERE (SELECT count(*) FROM free g WHERE g.showtime_id = f.showtime_id AND g.auditorium_id = f.auditorium_id
         AND g.row_label = f.row_label AND g.pos BETWEEN f.pos AND f.pos + z.s - 1) = z.s),
best_s AS (
  SELECT DISTINCT ON (b.showtime_id, b.s) b.showtime_id, b.s, b.row_label, b.start, b.auditorium_id
  FROM blocks b JOIN rws r ON r.auditorium_id = b.auditorium_id AND r.row_label = b.row_label
  ORDER BY b.showtime_id, b.s, r.pref, r.i, abs(2 * b.start + b.s - b.n), b.start),
parties AS (SELECT range AS p FROM range(1, 6)),
pick AS (
  SELECT DISTINCT ON (b.showtime_id, p.p) b.showtime_id, p.p, b.s, b.row_label, b.start, b.auditorium_id
  FROM best_s b JOIN parties p ON b.s <= p.p ORDER BY b.showtime_id, p.p, b.s DESC)
SELECT sh.showtime_id, CAST(p.p AS INTEGER) AS party_size, CAST(k.s AS INTEGER) AS block_size, k.row_label,
       (SELECT list(l.seat_id ORDER BY l.pos) FROM layout l
        WHERE l.auditorium_id = k.auditorium_id AND l.row_label = k.row_label
          AND l.pos BETWEEN k.start AND k.start + k.s - 1) AS seat_ids
FROM shows sh CROSS JOIN parties p LEFT JOIN pick k ON k.showtime_id = sh.showtime_id AND k.p = p.p"""

WEIGHTED_ROW_ORDER_SQL = f"""
WITH {_ROWS_CTE},
keyed AS (
  SELECT auditorium_id, row_label, CAST(R - k AS INTEGER) AS weight,
         pow((CAST(('0x' || substr(md5(auditorium_id || ':' || row_label || ':seed'), 1, 8)) AS UBIGINT) + 0.5)
             / 4294967296.0, 1.0 / (R - k)) AS key
  FROM rws)
SELECT auditorium_id, row_label, weight,
       CAST(row_number() OVER (PARTITION BY auditorium_id ORDER BY key DESC, row_label) AS INTEGER) AS sample_rank
FROM keyed"""
