"""Store maintenance: change feeds, cancellations, repairs and the clean load.

Each operator is a pure DataFrame-to-DataFrame function; the jobs in
``marquee.plans`` write their results.  Where the store would pick one row
out of several (latest change, earliest booking), the pick is an aggregation
of ``max``/``min`` over a struct ordered by the deciding columns, which Spark
pre-aggregates on the map side, so a key holding many rows is never sorted or
gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.analyst import unique_bookings
from marquee.operators.audit import (COMPOSITE_RULES, _check_rules, not_null_columns)
from marquee.operators.sales import distinct_seat_rows
from marquee.session import durable, use_utc
from marquee.sources.store import SCHEMAS, STORE_TABLES, Store

BOOKING_COLUMNS = SCHEMAS["bookings"].fieldNames()


def _store(spark: SparkSession, source_dir: str) -> Store:
    use_utc(spark)
    return Store.read(spark, source_dir)


# --- Schedule change feed -----------------------------------------------------------

def latest_changes(changes: DataFrame) -> DataFrame:
    """The change each showing ends with: the latest by changed_at, then change_id."""
    return (changes.groupBy("showtime_id")
            .agg(F.max(F.struct("changed_at", "change_id", *[c for c in changes.columns if c not in
                                                             ("changed_at", "change_id", "showtime_id")])).alias("last"))
            .select("showtime_id", "last.*"))


def build_apply_showtime_changes(showtimes: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: each showing takes its latest change (changed_at, then change_id)."""
    values = ["movie_id", "auditorium_id", "starts_at", "price_standard", "price_premium"]
    current = showtimes.select(
        "showtime_id", F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("at"),
                                F.lit(None).cast("long").alias("id"), *values).alias("v"))
    changed = changes.select(
        "showtime_id", F.struct(F.lit(1).alias("p"), F.col("changed_at").alias("at"),
                                F.col("change_id").alias("id"), *values).alias("v"))
    latest = current.unionByName(changed).groupBy("showtime_id").agg(F.max("v").alias("v"))
    return latest.select("showtime_id", *[F.col("v." + c).alias(c) for c in values])


def apply_showtime_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The showtimes table after applying the schedule change feed."""
    store = _store(spark, source_dir)
    return build_apply_showtime_changes(store.showtimes, store.showtime_changes)


# --- Cancellations -------------------------------------------------------------------

def earliest_cancellations(cancellations: DataFrame) -> DataFrame:
    return cancellations.groupBy("booking_id").agg(F.min("requested_at").alias("cancel_at"))


def build_apply_cancellations(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Confirmed bookings with a cancellation become CANCELLED at its earliest time."""
    rows = unique_bookings(bookings).join(earliest_cancellations(cancellations), "booking_id", "left")
    cancel = (F.col("status") == "CONFIRMED") & F.col("cancel_at").isNotNull()
    return rows.select(
        "booking_id", "showtime_id", "customer_name", "customer_email",
        F.when(cancel, F.lit("CANCELLED")).otherwise(F.col("status")).alias("status"),
        "total_amount", "created_at",
        F.when(cancel, F.col("cancel_at")).otherwise(F.col("cancelled_at")).alias("cancelled_at"))


def newly_cancelled(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """booking_id of confirmed bookings that a cancellation request names."""
    return (bookings.filter(F.col("status") == "CONFIRMED").select("booking_id")
            .join(cancellations.select("booking_id"), "booking_id", "left_semi").distinct())


def unknown_cancellations(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancellation requests naming a booking that does not exist."""
    return cancellations.join(bookings.select("booking_id"), "booking_id", "left_anti")


def apply_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings after applying cancellation requests (header kept, total kept)."""
    store = _store(spark, source_dir)
    return build_apply_cancellations(store.bookings, store.cancellations)


# --- Seat sales, totals and headers --------------------------------------------------

def build_merge_booking_seats(store: Store) -> DataFrame:
    """At most one sale per showtime seat: the earliest live, consistent booking wins."""
    live = (store.bookings.filter(~F.col("status").eqNullSafe("CANCELLED"))
            .select("booking_id", "showtime_id", "created_at")
            .groupBy("booking_id", "showtime_id").agg(F.min("created_at").alias("created_at")))
    candidates = (distinct_seat_rows(store.booking_seats)
                  .join(live, ["booking_id", "showtime_id"])
                  .join(store.seats.select("seat_id", "auditorium_id").distinct(),
                        ["seat_id", "auditorium_id"], "left_semi")
                  .join(store.showtimes.select("showtime_id", "auditorium_id").distinct(),
                        ["showtime_id", "auditorium_id"], "left_semi"))
    return _earliest_per_seat(candidates)


def _earliest_per_seat(candidates: DataFrame) -> DataFrame:
    """Per (showtime_id, seat_id) the row whose booking has the least (created_at, booking_id)."""
    winner = candidates.groupBy("showtime_id", "seat_id").agg(
        F.min(F.struct("created_at", "booking_id", "auditorium_id", "price")).alias("w"))
    return winner.select(F.col("w.booking_id").alias("booking_id"), "seat_id", "showtime_id",
                         F.col("w.auditorium_id").alias("auditorium_id"), F.col("w.price").alias("price"))


def merge_booking_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat-sale table with one sale per showtime seat."""
    return build_merge_booking_seats(_store(spark, source_dir))


def _in_scope(bookings: DataFrame, scope: DataFrame | None) -> DataFrame:
    """Flag ``_scoped``: the booking is among ``scope`` (all bookings when no scope)."""
    if scope is None:
        return bookings.withColumn("_scoped", F.lit(True))
    ids = scope.select("booking_id").distinct().withColumn("_scoped", F.lit(True))
    return (bookings.join(ids, "booking_id", "left")
            .withColumn("_scoped", F.coalesce("_scoped", F.lit(False))))


def build_recompute_totals(bookings: DataFrame, booking_seats: DataFrame,
                           scope: DataFrame | None = None) -> DataFrame:
    """Confirmed totals set to their seat prices; ``scope`` limits it to given booking ids."""
    totals = distinct_seat_rows(booking_seats).groupBy("booking_id").agg(F.sum("price").alias("seat_total"))
    rows = _in_scope(unique_bookings(bookings), scope).join(totals, "booking_id", "left")
    total = F.when((F.col("status") == "CONFIRMED") & F.col("_scoped"),
                   F.coalesce(F.col("seat_total"), F.lit(0))).otherwise(F.col("total_amount"))
    return rows.select("booking_id", "showtime_id", "status",
                       total.cast("decimal(10,2)").alias("total_amount"), "created_at", "cancelled_at")


def recompute_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed totals reset to the sum of their seat prices."""
    store = _store(spark, source_dir)
    return build_recompute_totals(store.bookings, store.booking_seats)


def build_delete_empty_headers(bookings: DataFrame, booking_seats: DataFrame,
                               scope: DataFrame | None = None) -> DataFrame:
    """Bookings minus empty, uncancelled headers; ``scope`` limits deletion to given ids."""
    holders = booking_seats.select("booking_id").distinct().withColumn("has_seats", F.lit(True))
    rows = _in_scope(unique_bookings(bookings), scope).join(holders, "booking_id", "left")
    keep = (F.col("status").eqNullSafe("CANCELLED") | F.col("has_seats").isNotNull()
            | ~F.col("_scoped"))
    return rows.filter(keep).select(*BOOKING_COLUMNS)


def delete_empty_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings without the headers that ended with no seats and were not cancelled."""
    store = _store(spark, source_dir)
    return build_delete_empty_headers(store.bookings, store.booking_seats)


def build_dedupe_request_retries(requests: DataFrame) -> DataFrame:
    cols = requests.columns
    agg = requests.groupBy("request_id").agg(
        F.any_value(F.struct(*[c for c in cols if c != "request_id"])).alias("r"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("request_id", *[F.col("r." + c).alias(c) for c in cols if c != "request_id"],
                      "copies")


def dedupe_request_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per booking request with the number of copies received."""
    return build_dedupe_request_retries(_store(spark, source_dir).booking_requests)


# --- Clean load of the whole store ---------------------------------------------------

def _first_failure(table: str, df: DataFrame) -> DataFrame:
    """Add ``_rule``: the first not-null or value rule the row breaks, else null."""
    rule = None
    tests = [(f"{table}.{c}", F.col(c).isNull()) for c in not_null_columns(table)]
    tests += [(name, ~F.coalesce(cond, F.lit(True)))
              for name, t, cond, _ in _check_rules() if t == table]
    for name, failed in reversed(tests):
        rule = F.when(failed, F.lit(name)).otherwise(rule if rule is not None else F.lit(None))
    return df.withColumn("_rule", rule if rule is not None else F.lit(None).cast("string"))


def _require(df: DataFrame, parent: DataFrame, keys: list[str], rule: str) -> DataFrame:
    """Tag rows (not yet tagged) whose ``keys`` are missing among ``parent`` rows."""
    present = parent.select(*keys).distinct().withColumn("_ok", F.lit(True))
    return (df.join(present, keys, "left")
            .withColumn("_rule", F.when(F.col("_rule").isNull() & F.col("_ok").isNull(), F.lit(rule))
                        .otherwise(F.col("_rule")))
            .drop("_ok"))


def _split(df: DataFrame, table: str, columns: list[str]):
    kept = df.filter(F.col("_rule").isNull()).select(*columns)
    dropped = df.filter(F.col("_rule").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
        F.to_json(F.struct(*columns)).alias("row"))
    return kept, dropped


def build_clean_store(store: Store, stage=lambda df: df):
    """The store's rows that its rules admit, and the dropped rows with their rule.

    Steps: collapse exact copies; drop rows breaking a not-null or value rule;
    drop rows whose references miss among the kept parents (parents first);
    drop seat rows of cancelled bookings and keep one sale per showtime seat
    (earliest booking); reset confirmed totals to their seat prices; drop
    confirmed headers left without seats.  ``stage`` is applied to
    intermediate tables (a checkpoint in the load job) to cut the lineage.
    Returns ``(kept tables by name, quarantine rows)``.
    """
    cols = {t: SCHEMAS[t].fieldNames() for t in STORE_TABLES}
    tagged = {t: _first_failure(t, store.table(t).dropDuplicates()) for t in STORE_TABLES}
    kept, dropped = {}, []

    def settle(table, df):
        k, d = _split(stage(df), table, cols[table])
        kept[table] = k
        dropped.append(d)

    settle("theaters", tagged["theaters"])
    settle("movies", tagged["movies"])
    settle("auditoriums", _require(tagged["auditoriums"], kept["theaters"], ["theater_id"],
                                   "auditoriums_theater"))
    rooms = kept["auditoriums"].withColumnRenamed("theater_id", "_t")
    settle("seats", _require(tagged["seats"], rooms, ["auditorium_id"], "seats_room"))
    shows = _require(tagged["showtimes"], kept["movies"], ["movie_id"], "showtimes_movie")
    settle("showtimes", _require(shows, rooms, ["auditorium_id"], "showtimes_room"))
    headers, dropped_headers = _split(
        stage(_require(tagged["bookings"], kept["showtimes"], ["showtime_id"], "bookings_showtime")),
        "bookings", cols["bookings"])
    dropped.append(dropped_headers)

    seats = tagged["booking_seats"]
    parents = {"bookings": headers, "seats": kept["seats"], "showtimes": kept["showtimes"]}
    for rule, parent, keys in COMPOSITE_RULES:
        seats = _require(seats, parents[parent], list(keys), rule)
    live = headers.filter(F.col("status") != "CANCELLED").select("booking_id", "created_at")
    seats = (seats.join(live.withColumn("_live", F.lit(True)), "booking_id", "left")
             .withColumn("_rule", F.when(F.col("_rule").isNull() & F.col("_live").isNull(),
                                         F.lit("cancelled_booking")).otherwise(F.col("_rule")))
             .drop("_live"))
    seats = stage(seats)
    candidates = seats.filter(F.col("_rule").isNull())
    winners = stage(_earliest_per_seat(candidates))
    losers = (candidates.join(winners.select("booking_id", "seat_id"), ["booking_id", "seat_id"], "left_anti")
              .withColumn("_rule", F.lit("booking_seats_show_seat")))
    kept["booking_seats"] = winners.select(*cols["booking_seats"])
    dropped.append(_split(seats.filter(F.col("_rule").isNotNull()), "booking_seats",
                          cols["booking_seats"])[1])
    dropped.append(_split(losers, "booking_seats", cols["booking_seats"])[1])

    totals = kept["booking_seats"].groupBy("booking_id").agg(F.sum("price").alias("seat_total"))
    confirmed = F.col("status") == "CONFIRMED"
    final = (headers.join(totals, "booking_id", "left")
             .withColumn("total_amount", F.when(confirmed, F.coalesce("seat_total", F.lit(0)))
                         .otherwise(F.col("total_amount")).cast("decimal(10,2)"))
             .withColumn("_rule", F.when((F.col("status") != "CANCELLED") & F.col("seat_total").isNull(),
                                         F.lit("empty_header"))))
    settle("bookings", final)
    quarantine = reduce(lambda a, b: a.unionByName(b), dropped)
    return kept, quarantine


def build_load_report(store: Store, kept: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in STORE_TABLES:
        parts.append(store.table(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("r"),
                                           F.lit(0).alias("w")))
        parts.append(kept[t].select(F.lit(t).alias("table_name"), F.lit(0).alias("r"),
                                    F.lit(1).alias("w")))
    counts = reduce(lambda a, b: a.unionByName(b), parts).groupBy("table_name").agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("w").cast("bigint").alias("rows_written"))
    return counts


def load_booking_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and rows a clean load keeps, per store table."""
    store = _store(spark, source_dir)
    kept, _ = build_clean_store(store)
    return build_load_report(store, kept)


# --- The same results stated as plain SQL (DuckDB), for tests ----------------------------

APPLY_SHOWTIME_CHANGES_SQL = """
WITH w AS (
  SELECT DISTINCT ON (showtime_id) showtime_id, movie_id, auditorium_id, starts_at, price_standard,
         price_premium
  FROM showtime_changes ORDER BY showtime_id, changed_at DESC, change_id DESC)
SELECT * FROM w
UNION ALL
SELECT s.showtime_id, s.movie_id, s.auditorium_id, s.starts_at, s.price_standard, s.price_premium
FROM showtimes s WHERE s.showtime_id NOT IN (SELECT showtime_id FROM w)"""

APPLY_CANCELLATIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
c AS (SELECT booking_id, min(requested_at) AS cancel_at FROM cancellations GROUP BY 1)
SELECT b.booking_id, b.showtime_id, b.customer_name, b.customer_email,
       CASE WHEN b.status = 'CONFIRMED' AND c.cancel_at IS NOT NULL THEN 'CANCELLED' ELSE b.status END AS status,
       b.total_amount, b.created_at,
       CASE WHEN b.status = 'CONFIRMED' AND c.cancel_at IS NOT NULL THEN c.cancel_at ELSE b.cancelled_at END
         AS cancelled_at
FROM b LEFT JOIN c ON c.booking_id = b.booking_id"""

MERGE_BOOKING_SEATS_SQL = """
WITH cand AS (
  SELECT bs.*, b.created_at
  FROM (SELECT DISTINCT * FROM booking_seats) bs
  JOIN (SELECT booking_id, showtime_id, min(created_at) AS created_at FROM bookings
        WHERE status IS DISTINCT FROM 'CANCELLED' GROUP BY 1, 2) b
    ON b.booking_id = bs.booking_id AND b.showtime_id = bs.showtime_id
  WHERE EXISTS (SELECT 1 FROM seats s WHERE s.seat_id = bs.seat_id AND s.auditorium_id = bs.auditorium_id)
    AND EXISTS (SELECT 1 FROM showtimes t WHERE t.showtime_id = bs.showtime_id
                AND t.auditorium_id = bs.auditorium_id))
SELECT DISTINCT ON (showtime_id, seat_id) booking_id, seat_id, showtime_id, auditorium_id, price
FROM cand ORDER BY showtime_id, seat_id, created_at, booking_id"""

RECOMPUTE_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
t AS (SELECT booking_id, sum(price) AS seat_total FROM (SELECT DISTINCT * FROM booking_seats) GROUP BY 1)
SELECT b.booking_id, b.showtime_id, b.status,
       CAST(CASE WHEN b.status = 'CONFIRMED' THEN coalesce(t.seat_total, 0) ELSE b.total_amount END
            AS DECIMAL(10,2)) AS total_amount,
       b.created_at, b.cancelled_at
FROM b LEFT JOIN t ON t.booking_id = b.booking_id"""

DELETE_EMPTY_HEADERS_SQL = """
SELECT DISTINCT ON (booking_id) * FROM bookings b
WHERE status IS NOT DISTINCT FROM 'CANCELLED'
   OR EXISTS (SELECT 1 FROM booking_seats s WHERE s.booking_id = b.booking_id)"""

DEDUPE_REQUEST_RETRIES_SQL = """
SELECT request_id, any_value(requested_at) AS requested_at, any_value(showtime_id) AS showtime_id,
       any_value(seat_ids) AS seat_ids, any_value(customer) AS customer, any_value(channel) AS channel,
       CAST(count(*) AS BIGINT) AS copies
FROM booking_requests GROUP BY request_id"""

_NOT_NULL_TEST = {t: " AND ".join(f"{c} IS NOT NULL" for c in not_null_columns(t)) for t in STORE_TABLES}

LOAD_BOOKING_STORE_SQL = f"""
WITH th AS (SELECT DISTINCT * FROM theaters WHERE {_NOT_NULL_TEST['theaters']}),
mv AS (SELECT DISTINCT * FROM movies WHERE {_NOT_NULL_TEST['movies']} AND NOT coalesce(runtime_min <= 0, false)),
au AS (SELECT DISTINCT * FROM auditoriums WHERE {_NOT_NULL_TEST['auditoriums']}
       AND row_count > 0 AND seats_per_row > 0 AND theater_id IN (SELECT theater_id FROM th)),
se AS (SELECT DISTINCT * FROM seats WHERE {_NOT_NULL_TEST['seats']} AND seat_number > 0
       AND seat_type IN ('standard', 'premium', 'accessible') AND auditorium_id IN (SELECT auditorium_id FROM au)),
st AS (SELECT DISTINCT * FROM showtimes WHERE {_NOT_NULL_TEST['showtimes']} AND price_standard >= 0
       AND price_premium >= 0 AND movie_id IN (SELECT movie_id FROM mv)
       AND auditorium_id IN (SELECT auditorium_id FROM au)),
bk AS (SELECT DISTINCT * FROM bookings WHERE {_NOT_NULL_TEST['bookings']}
       AND status IN ('CONFIRMED', 'CANCELLED') AND total_amount >= 0
       AND (status = 'CANCELLED') = (cancelled_at IS NOT NULL)
       AND showtime_id IN (SELECT showtime_id FROM st)),
bs AS (SELECT DISTINCT x.*, b.created_at FROM booking_seats x
       JOIN bk b ON b.booking_id = x.booking_id AND b.showtime_id = x.showtime_id AND b.status <> 'CANCELLED'
       WHERE {_NOT_NULL_TEST['booking_seats'].replace('booking_id', 'x.booking_id').replace('showtime_id', 'x.showtime_id')}
       AND x.price >= 0
       AND EXISTS (SELECT 1 FROM se WHERE se.seat_id = x.seat_id AND se.auditorium_id = x.auditorium_id)
       AND EXISTS (SELECT 1 FROM st WHERE st.showtime_id = x.showtime_id AND st.auditorium_id = x.auditorium_id)),
bs_kept AS (SELECT DISTINCT ON (showtime_id, seat_id) * FROM bs ORDER BY showtime_id, seat_id, created_at, booking_id),
bk_kept AS (SELECT * FROM bk WHERE status = 'CANCELLED' OR booking_id IN (SELECT booking_id FROM bs_kept))
SELECT 'movies' AS table_name, CAST((SELECT count(*) FROM movies) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM mv) AS BIGINT) AS rows_written
UNION ALL SELECT 'theaters', (SELECT count(*) FROM theaters), (SELECT count(*) FROM th)
UNION ALL SELECT 'auditoriums', (SELECT count(*) FROM auditoriums), (SELECT count(*) FROM au)
UNION ALL SELECT 'seats', (SELECT count(*) FROM seats), (SELECT count(*) FROM se)
UNION ALL SELECT 'showtimes', (SELECT count(*) FROM showtimes), (SELECT count(*) FROM st)
UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings), (SELECT count(*) FROM bk_kept)
UNION ALL SELECT 'booking_seats', (SELECT count(*) FROM booking_seats), (SELECT count(*) FROM bs_kept)"""


# --- Insert if absent ------------------------------------------------------------------------

def build_insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[list[str]],
                           order: list[str], stage=durable) -> DataFrame:
    """Rows of ``incoming`` to append so that no key of ``keys`` is held twice.

    The result is that of inserting the rows one by one in ``order``: a row is left out
    if an existing or an inserted row holds one of its keys.  A key with a null is never
    held.  Every round inserts the rows that come first for all of their keys and leaves
    out those that share a key with them; rows that only lost to a row left out go on.
    """
    place = F.struct(*order, *[c for c in incoming.columns if c not in order])
    pending = incoming.dropDuplicates()
    for key in keys:
        pending = pending.join(existing.select(*key).distinct(), key, "left_anti")
    pending = stage(pending.select(*incoming.columns, place.alias("_place")))
    inserted = [pending.limit(0)]
    while not pending.isEmpty():
        first = pending
        for key in keys:
            earliest = pending.groupBy(*key).agg(F.min("_place").alias("_first"))
            first = (first.join(earliest, key, "left")
                     .filter(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).drop("_first"))
        first = stage(first.select(*pending.columns))
        inserted.append(first)
        for key in [["_place"], *keys]:
            pending = pending.join(first.select(*key).distinct(), key, "left_anti")
        pending = stage(pending.select(*first.columns))
    return reduce(lambda a, b: a.unionByName(b), inserted).select(*incoming.columns)
