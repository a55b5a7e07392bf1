"""Data-quality audit of the booking store.

A database rejects rows that break its keys, references and value rules; the
exported tables are not guarded, so each rule becomes a query returning the
rows (or key values) that break it.  ``audit_counts`` gathers every rule with
its number of violations, and the load job quarantines the violating rows.
Every rule is an aggregation or an anti-join: no row is ever compared with
all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.analyst import unique_bookings
from marquee.operators.sales import distinct_seat_rows
from marquee.session import use_utc
from marquee.sources.store import SCHEMAS, STORE_TABLES, Store

# Primary keys and unique rules of the store: name, table, key columns.
KEY_RULES = (
    ("movies_pk", "movies", ("movie_id",)),
    ("theaters_pk", "theaters", ("theater_id",)),
    ("auditoriums_pk", "auditoriums", ("auditorium_id",)),
    ("seats_pk", "seats", ("seat_id",)),
    ("seats_position", "seats", ("auditorium_id", "row_label", "seat_number")),
    ("seats_seat_room", "seats", ("seat_id", "auditorium_id")),
    ("showtimes_pk", "showtimes", ("showtime_id",)),
    ("showtimes_show_room", "showtimes", ("showtime_id", "auditorium_id")),
    ("bookings_pk", "bookings", ("booking_id",)),
    ("bookings_booking_show", "bookings", ("booking_id", "showtime_id")),
    ("booking_seats_pk", "booking_seats", ("booking_id", "seat_id")),
    ("booking_seats_show_seat", "booking_seats", ("showtime_id", "seat_id")),
)

# Single-column references: name, child table, column, parent table, parent key.
REFERENCE_RULES = (
    ("auditoriums_theater", "auditoriums", "theater_id", "theaters", "theater_id"),
    ("seats_room", "seats", "auditorium_id", "auditoriums", "auditorium_id"),
    ("showtimes_movie", "showtimes", "movie_id", "movies", "movie_id"),
    ("showtimes_room", "showtimes", "auditorium_id", "auditoriums", "auditorium_id"),
    ("bookings_showtime", "bookings", "showtime_id", "showtimes", "showtime_id"),
)

# Composite references of a seat sale: name, parent table, shared columns.
COMPOSITE_RULES = (
    ("seat_booking_header", "bookings", ("booking_id", "showtime_id")),
    ("seat_in_room", "seats", ("seat_id", "auditorium_id")),
    ("seat_room_of_show", "showtimes", ("showtime_id", "auditorium_id")),
)

SEAT_TYPES = ("standard", "premium", "accessible")
BOOKING_STATUSES = ("CONFIRMED", "CANCELLED")


def _check_rules():
    """Value rules: name, table, condition that must not be false, tested value."""
    c = F.col
    cancel_match = (c("status") == "CANCELLED") == c("cancelled_at").isNotNull()
    cancel_value = F.concat_ws("|", c("status"),
                               F.when(c("cancelled_at").isNotNull(), "set").otherwise("null"))
    return (
        ("movies_runtime", "movies", c("runtime_min") > 0, c("runtime_min")),
        ("auditoriums_rows", "auditoriums", c("row_count") > 0, c("row_count")),
        ("auditoriums_width", "auditoriums", c("seats_per_row") > 0, c("seats_per_row")),
        ("seats_number", "seats", c("seat_number") > 0, c("seat_number")),
        ("seats_type", "seats", c("seat_type").isin(*SEAT_TYPES), c("seat_type")),
        ("showtimes_price_standard", "showtimes", c("price_standard") >= 0, c("price_standard")),
        ("showtimes_price_premium", "showtimes", c("price_premium") >= 0, c("price_premium")),
        ("bookings_status", "bookings", c("status").isin(*BOOKING_STATUSES), c("status")),
        ("bookings_total", "bookings", c("total_amount") >= 0, c("total_amount")),
        ("bookings_cancelled_at", "bookings", cancel_match, cancel_value),
        ("booking_seats_price", "booking_seats", c("price") >= 0, c("price")),
    )


def row_id(table: str) -> F.Column:
    """Identifier of a row in reports: its first column, or booking|seat for seat sales."""
    if table == "booking_seats":
        return F.concat_ws("|", F.col("booking_id"), F.col("seat_id"))
    return F.col(SCHEMAS[table].fieldNames()[0])


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- Rules --------------------------------------------------------------------------

def build_key_violations(store: Store) -> DataFrame:
    """Key values held by two or more rows; a key with a null is no value.

    One scan of each table lists its rows' values for all its key rules, and one
    aggregation counts them all.
    """
    held = []
    for table in dict.fromkeys(t for _, t, _ in KEY_RULES):
        values = [(rule, F.array(*[F.col(k).cast("string") for k in keys])) for rule, t, keys in KEY_RULES if t == table]
        pairs = F.array(*[F.when(F.forall(value, lambda k: k.isNotNull()),
                                 F.struct(F.lit(rule).alias("rule"), value.alias("key"))) for rule, value in values])
        held.append(store.table(table).select(F.inline(F.array_compact(pairs))))
    return (_union(held).groupBy("rule", "key").agg(F.count(F.lit(1)).alias("rows")).filter("rows >= 2")
            .select("rule", F.concat_ws("|", "key").alias("key_value"), "rows"))


def build_reference_violations(store: Store) -> DataFrame:
    out = []
    for rule, child, column, parent, key in REFERENCE_RULES:
        parents = store.table(parent).select(F.col(key).alias(column)).distinct()
        bad = (store.table(child).filter(F.col(column).isNotNull())
               .join(parents, column, "left_anti"))
        out.append(bad.select(F.lit(rule).alias("rule"), row_id(child).alias("row_id"),
                              F.col(column).alias("missing_value")))
    return _union(out).distinct()


def build_composite_violations(store: Store) -> DataFrame:
    """Seat sales failing a composite reference, all three rules in one pass over the sales."""
    rows = distinct_seat_rows(store.booking_seats)
    for rule, parent, keys in COMPOSITE_RULES:
        present = store.table(parent).select(*keys).distinct().withColumn("_ok_" + rule, F.lit(True))
        rows = rows.join(present, list(keys), "left")
    failed = F.array_compact(F.array(*[F.when(F.col("_ok_" + rule).isNull(), F.lit(rule))
                                       for rule, _, _ in COMPOSITE_RULES]))
    return rows.select(F.explode(failed).alias("rule"), "booking_id", "seat_id", "showtime_id",
                       "auditorium_id")


def check_failures(store: Store) -> list[tuple[str, str, DataFrame]]:
    """(rule, table, failing rows) for every value rule; a null operand passes."""
    return [(rule, table, store.table(table).filter(~F.coalesce(cond, F.lit(True))))
            for rule, table, cond, _ in _check_rules()]


def build_check_violations(store: Store) -> DataFrame:
    """Rows breaking a value rule; each table is scanned once for all its rules."""
    out = []
    rules = _check_rules()
    for table in dict.fromkeys(t for _, t, _, _ in rules):
        failures = F.array(*[
            F.when(~F.coalesce(cond, F.lit(True)),
                   F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))
            for rule, t, cond, value in rules if t == table])
        out.append(store.table(table)
                   .select(row_id(table).alias("row_id"), F.explode(F.array_compact(failures)).alias("f"))
                   .select(F.col("f.rule").alias("rule"), "row_id", F.col("f.value").alias("value")))
    return _union(out).distinct()


def build_not_null_violations(store: Store) -> DataFrame:
    out = []
    for table in STORE_TABLES:
        cols = not_null_columns(table)
        counts = store.table(table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        out.append(counts.unpivot([], cols, "column_name", "null_rows")
                   .select(F.lit(table).alias("table_name"), "column_name",
                           F.col("null_rows").cast("bigint").alias("null_rows")))
    return _union(out)


def build_violating_rows(store: Store) -> DataFrame:
    """Every row that breaks a rule, whole: ``rule, table_name, row`` (JSON, nulls included).

    A row appears once for each rule it breaks; a repeated key brings all rows that hold it.
    """
    def rows(rule, table: str, broken: DataFrame) -> DataFrame:
        whole = F.to_json(F.struct(*SCHEMAS[table].fieldNames()), {"ignoreNullFields": "false"})
        return broken.select(rule.alias("rule"), F.lit(table).alias("table_name"), whole.alias("row"))

    out = []
    for table in STORE_TABLES:
        failed = [F.when(F.col(c).isNull(), F.lit(f"{table}.{c}")) for c in not_null_columns(table)]
        failed += [F.when(~F.coalesce(cond, F.lit(True)), F.lit(rule)) for rule, t, cond, _ in _check_rules() if t == table]
        out.append(rows(F.col("_rule"), table,
                        store.table(table).withColumn("_rule", F.explode(F.array_compact(F.array(*failed))))))
    for rule, table, keys in KEY_RULES:
        repeated = store.table(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        out.append(rows(F.lit(rule), table, store.table(table).join(repeated, list(keys), "left_semi")))
    for rule, child, column, parent, key in REFERENCE_RULES:
        parents = store.table(parent).select(F.col(key).alias(column))
        out.append(rows(F.lit(rule), child, store.table(child).filter(F.col(column).isNotNull())
                        .join(parents, column, "left_anti")))
    for rule, parent, keys in COMPOSITE_RULES:
        out.append(rows(F.lit(rule), "booking_seats",
                        store.booking_seats.join(store.table(parent).select(*keys), list(keys), "left_anti")))
    return _union(out)


def seat_totals(booking_seats: DataFrame) -> DataFrame:
    """Sum of seat prices and seat rows per booking_id (exact copies once)."""
    return distinct_seat_rows(booking_seats).groupBy("booking_id").agg(
        F.sum("price").alias("seat_total"), F.count(F.lit(1)).alias("seat_rows"))


def build_total_mismatch(store: Store) -> DataFrame:
    rows = (unique_bookings(store.bookings).filter(F.col("status") == "CONFIRMED")
            .join(seat_totals(store.booking_seats), "booking_id", "left"))
    seat_total = F.coalesce(F.col("seat_total"), F.lit(0)).cast("decimal(18,2)")
    return (rows.select("booking_id", "showtime_id", "total_amount", seat_total.alias("seat_total"),
                        F.coalesce(F.col("seat_rows"), F.lit(0)).cast("bigint").alias("seat_rows"))
            .filter(F.col("total_amount") != F.col("seat_total")))


def build_empty_headers(store: Store) -> DataFrame:
    with_seats = store.booking_seats.select("booking_id")
    return (unique_bookings(store.bookings)
            .filter(~F.col("status").eqNullSafe("CANCELLED"))
            .join(with_seats, "booking_id", "left_anti")
            .select("booking_id", "showtime_id", "status", "total_amount", "created_at"))


def build_double_sold_seats(store: Store) -> DataFrame:
    holders = distinct_seat_rows(store.booking_seats).select(
        "showtime_id", "seat_id", "booking_id").distinct()
    contested = (holders.groupBy("showtime_id", "seat_id").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= 2).select("showtime_id", "seat_id"))
    cancelled = store.bookings.groupBy("booking_id").agg(
        F.max(F.col("status") == "CANCELLED").alias("is_cancelled"))
    rows = (holders.join(contested, ["showtime_id", "seat_id"], "left_semi")
            .join(cancelled, "booking_id", "left"))
    return rows.groupBy("showtime_id", "seat_id").agg(
        F.sort_array(F.collect_list("booking_id")).alias("booking_ids"),
        F.count_if(F.coalesce(F.col("is_cancelled"), F.lit(False))).alias("cancelled_holders"))


EXPORTED_TABLES = STORE_TABLES + ("booking_requests", "showtime_changes", "cancellations")


def build_repeated_export_rows(store: Store, tables=EXPORTED_TABLES) -> DataFrame:
    out = []
    for table in tables:
        df = store.table(table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        out.append(groups.agg(F.sum("n").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                   .select(F.lit(table).alias("table_name"),
                           F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                           F.col("distinct_rows").cast("bigint"),
                           (F.coalesce("stored_rows", F.lit(0)) - F.col("distinct_rows"))
                           .cast("bigint").alias("copies")))
    return _union(out)


MINUTE_MICROS = 60_000_000


def build_room_schedule_overlaps(store: Store, bin_hours: int = 6) -> DataFrame:
    """Pairs of showtimes in one room whose [start, start + runtime) intersect.

    A range join: each screening is listed under every ``bin_hours`` bin of
    its room it touches, pairs are formed only within a (room, bin), and each
    pair is kept in the single bin holding the later start, so a room's
    schedule is never paired with itself as a whole.
    """
    bin_micros = bin_hours * 3600 * 1_000_000
    shows = (store.showtimes.select("showtime_id", "auditorium_id", "starts_at", "movie_id")
             .join(store.movies.select("movie_id", "runtime_min"), "movie_id")
             .filter(F.col("runtime_min") > 0)
             .select("showtime_id", "auditorium_id",
                     F.unix_micros("starts_at").alias("s"),
                     (F.unix_micros("starts_at") + F.col("runtime_min").cast("long") * MINUTE_MICROS)
                     .alias("e")))
    first_bin = F.floor(F.col("s") / bin_micros).cast("long")
    last_bin = F.floor((F.col("e") - 1) / bin_micros).cast("long")
    binned = shows.withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))
    a = binned.alias("a")
    b = binned.alias("b")
    pairs = a.join(b, (F.col("a.auditorium_id") == F.col("b.auditorium_id"))
                   & (F.col("a.bin") == F.col("b.bin"))
                   & (F.col("a.showtime_id") < F.col("b.showtime_id"))
                   & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e")))
    later_start = F.greatest(F.col("a.s"), F.col("b.s"))
    overlap = F.least(F.col("a.e"), F.col("b.e")) - later_start
    return (pairs.filter(F.floor(later_start / bin_micros).cast("long") == F.col("a.bin"))
            .select(F.col("a.auditorium_id").alias("auditorium_id"),
                    F.col("a.showtime_id").alias("first_showtime_id"),
                    F.col("b.showtime_id").alias("second_showtime_id"),
                    ((overlap - F.pmod(overlap, F.lit(MINUTE_MICROS))) / MINUTE_MICROS)
                    .cast("bigint").alias("overlap_minutes")))


def build_seat_price_mismatch(store: Store) -> DataFrame:
    from marquee.functions import seat_price
    rows = (distinct_seat_rows(store.booking_seats)
            .join(store.showtimes.select("showtime_id", "price_standard", "price_premium"), "showtime_id")
            .join(store.seats.select("seat_id", "seat_type"), "seat_id"))
    expected = seat_price("seat_type", "price_standard", "price_premium")
    return (rows.select("booking_id", "seat_id", "showtime_id", "seat_type", "price",
                        expected.alias("expected"))
            .filter(F.col("price") != F.col("expected")))


def build_audit_counts(store: Store) -> DataFrame:
    """Every key, reference, value and not-null rule with its violation count."""
    parts = []
    keys = build_key_violations(store).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    parts.append(_with_all_rules(keys, [r for r, _, _ in KEY_RULES], kind=F.when(
        F.col("rule").endswith("_pk"), "primary key").otherwise("unique")))
    refs = _union([build_reference_violations(store).select("rule"),
                   build_composite_violations(store).select("rule")])
    parts.append(_with_all_rules(
        refs.groupBy("rule").agg(F.count(F.lit(1)).alias("violations")),
        [r[0] for r in REFERENCE_RULES] + [r[0] for r in COMPOSITE_RULES], kind=F.lit("foreign key")))
    names = [r[0] for r in _check_rules()] + [f"{t}.{c}" for t in STORE_TABLES for c in not_null_columns(t)]
    parts.append(_with_all_rules(_count_broken_values(store), names, kind=F.when(
        F.col("rule").contains("."), "not null").otherwise("check")))
    return _union(parts)


def _count_broken_values(store: Store) -> DataFrame:
    """Violations of every value and not-null rule, from one scan of each table.

    Exact copies count once for value rules; every null counts.
    """
    broken = []
    for table in STORE_TABLES:
        found = lambda failed, rule, value: F.when(failed, F.struct(F.lit(rule).alias("rule"), value.alias("value")))
        nulls = [found(F.col(c).isNull(), f"{table}.{c}", F.lit(None).cast("string")) for c in not_null_columns(table)]
        checks = [found(~F.coalesce(cond, F.lit(True)), rule, value.cast("string"))
                  for rule, t, cond, value in _check_rules() if t == table]
        broken.append(store.table(table).select(row_id(table).alias("row_id"), F.inline(F.array_compact(F.array(*nulls, *checks)))))
    rows = _union(broken).groupBy("rule", "row_id", "value").agg(F.count(F.lit(1)).alias("rows"))
    every_row = F.col("rule").contains(".")   # not-null rules are named table.column
    return rows.groupBy("rule").agg(F.sum(F.when(every_row, F.col("rows")).otherwise(1)).alias("violations"))


def _with_all_rules(counts: DataFrame, rules: list[str], kind) -> DataFrame:
    """Counts per rule, zeros included, with the rule's kind."""
    names = counts.sparkSession.createDataFrame([(r,) for r in rules], "rule string")
    return (names.join(counts, "rule", "left")
            .select("rule", kind.alias("kind"),
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


# --- Entry points over a source folder ------------------------------------------------

def _store(spark: SparkSession, source_dir: str) -> Store:
    use_utc(spark)
    return Store.read(spark, source_dir)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more rows, per primary key and unique rule."""
    return build_key_violations(_store(spark, source_dir))


def reference_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose single-column reference names a missing row."""
    return build_reference_violations(_store(spark, source_dir))


def composite_reference_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat sales whose header, seat room or showtime room disagree."""
    return build_composite_violations(_store(spark, source_dir))


def check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking a value rule (sizes, money, closed sets, cancellation time)."""
    return build_check_violations(_store(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per declared not-null column, zeros included."""
    return build_not_null_violations(_store(spark, source_dir))


def total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed bookings whose total is not the sum of their seat prices."""
    return build_total_mismatch(_store(spark, source_dir))


def empty_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings not cancelled that hold no seats (abandoned checkouts)."""
    return build_empty_headers(_store(spark, source_dir))


def double_sold_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Showtime seats held by two or more bookings."""
    return build_double_sold_seats(_store(spark, source_dir))


def repeated_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored, distinct and copied row counts per exported table."""
    return build_repeated_export_rows(_store(spark, source_dir))


def room_schedule_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Showtime pairs in one room whose screenings overlap in time."""
    return build_room_schedule_overlaps(_store(spark, source_dir))


def seat_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold seats whose price is not the showtime's price for the seat type."""
    return build_seat_price_mismatch(_store(spark, source_dir))


def audit_booking_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint inventory: every rule of the store with its violation count."""
    return build_audit_counts(_store(spark, source_dir))


# --- The same results stated as plain SQL (DuckDB), for tests ----------------------------

def _row_id_sql(table: str) -> str:
    if table == "booking_seats":
        return "concat_ws('|', booking_id, seat_id)"
    return SCHEMAS[table].fieldNames()[0]


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, concat_ws('|', {', '.join(keys)}) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {table} "
    f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in keys)} "
    f"GROUP BY {', '.join(keys)} HAVING count(*) >= 2"
    for rule, table, keys in KEY_RULES)

REFERENCE_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, {_row_id_sql(child)} AS row_id, c.{column} AS missing_value "
    f"FROM {child} c WHERE c.{column} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"
    for rule, child, column, parent, key in REFERENCE_RULES) + ")"

COMPOSITE_REFERENCE_VIOLATIONS_SQL = (
    "WITH bs AS (SELECT DISTINCT * FROM booking_seats)\n" + "\nUNION ALL\n".join(
        f"SELECT '{rule}' AS rule, booking_id, seat_id, showtime_id, auditorium_id FROM bs "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
        + " AND ".join(f"p.{k} = bs.{k}" for k in keys) + ")"
        for rule, parent, keys in COMPOSITE_RULES))

CHECK_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join([
    "SELECT 'movies_runtime' AS rule, movie_id AS row_id, CAST(runtime_min AS VARCHAR) AS value "
    "FROM movies WHERE runtime_min <= 0",
    "SELECT 'auditoriums_rows', auditorium_id, CAST(row_count AS VARCHAR) FROM auditoriums WHERE row_count <= 0",
    "SELECT 'auditoriums_width', auditorium_id, CAST(seats_per_row AS VARCHAR) FROM auditoriums "
    "WHERE seats_per_row <= 0",
    "SELECT 'seats_number', seat_id, CAST(seat_number AS VARCHAR) FROM seats WHERE seat_number <= 0",
    "SELECT 'seats_type', seat_id, seat_type FROM seats "
    "WHERE seat_type NOT IN ('standard', 'premium', 'accessible')",
    "SELECT 'showtimes_price_standard', showtime_id, CAST(price_standard AS VARCHAR) FROM showtimes "
    "WHERE price_standard < 0",
    "SELECT 'showtimes_price_premium', showtime_id, CAST(price_premium AS VARCHAR) FROM showtimes "
    "WHERE price_premium < 0",
    "SELECT 'bookings_status', booking_id, status FROM bookings WHERE status NOT IN ('CONFIRMED', 'CANCELLED')",
    "SELECT 'bookings_total', booking_id, CAST(total_amount AS VARCHAR) FROM bookings WHERE total_amount < 0",
    "SELECT 'bookings_cancelled_at', booking_id, status || '|' || "
    "CASE WHEN cancelled_at IS NULL THEN 'null' ELSE 'set' END FROM bookings "
    "WHERE (status = 'CANCELLED') <> (cancelled_at IS NOT NULL)",
    "SELECT 'booking_seats_price', concat_ws('|', booking_id, seat_id), CAST(price AS VARCHAR) "
    "FROM booking_seats WHERE price < 0",
]) + ")"

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows FROM {table}"
    for table in STORE_TABLES for col in not_null_columns(table))

TOTAL_MISMATCH_SQL = """
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM bookings WHERE status = 'CONFIRMED'),
s AS (SELECT booking_id, sum(price) AS seat_total, count(*) AS seat_rows
      FROM (SELECT DISTINCT * FROM booking_seats) GROUP BY booking_id)
SELECT b.booking_id, b.showtime_id, b.total_amount,
       CAST(coalesce(s.seat_total, 0) AS DECIMAL(18,2)) AS seat_total,
       CAST(coalesce(s.seat_rows, 0) AS BIGINT) AS seat_rows
FROM b LEFT JOIN s ON s.booking_id = b.booking_id
WHERE b.total_amount <> coalesce(s.seat_total, 0)"""

EMPTY_HEADERS_SQL = """
SELECT DISTINCT ON (booking_id) booking_id, showtime_id, status, total_amount, created_at
FROM bookings b
WHERE status IS DISTINCT FROM 'CANCELLED'
  AND NOT EXISTS (SELECT 1 FROM booking_seats s WHERE s.booking_id = b.booking_id)"""

DOUBLE_SOLD_SEATS_SQL = """
WITH h AS (SELECT DISTINCT showtime_id, seat_id, booking_id FROM booking_seats),
c AS (SELECT booking_id, bool_or(status = 'CANCELLED') AS is_cancelled FROM bookings GROUP BY 1)
SELECT h.showtime_id, h.seat_id, list_sort(list(h.booking_id)) AS booking_ids,
       CAST(count(*) FILTER (WHERE c.is_cancelled) AS BIGINT) AS cancelled_holders
FROM h LEFT JOIN c ON c.booking_id = h.booking_id
GROUP BY h.showtime_id, h.seat_id HAVING count(*) >= 2"""

REPEATED_EXPORT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS stored_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS copies"
    for t in EXPORTED_TABLES)

ROOM_SCHEDULE_OVERLAPS_SQL = """
WITH s AS (
  SELECT st.showtime_id, st.auditorium_id, st.starts_at AS s,
         st.starts_at + m.runtime_min * INTERVAL 1 MINUTE AS e
  FROM showtimes st JOIN movies m ON m.movie_id = st.movie_id WHERE m.runtime_min > 0)
SELECT a.auditorium_id, a.showtime_id AS first_showtime_id, b.showtime_id AS second_showtime_id,
       CAST(floor((epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 60000000.0) AS BIGINT)
         AS overlap_minutes
FROM s a JOIN s b ON a.auditorium_id = b.auditorium_id AND a.showtime_id < b.showtime_id
WHERE a.s < b.e AND b.s < a.e"""

SEAT_PRICE_MISMATCH_SQL = """
WITH r AS (
  SELECT bs.booking_id, bs.seat_id, bs.showtime_id, se.seat_type, bs.price,
         CASE WHEN se.seat_type = 'premium' THEN st.price_premium ELSE st.price_standard END AS expected
  FROM (SELECT DISTINCT * FROM booking_seats) bs
  JOIN showtimes st ON st.showtime_id = bs.showtime_id
  JOIN seats se ON se.seat_id = bs.seat_id)
SELECT * FROM r WHERE price <> expected"""

AUDIT_BOOKING_STORE_SQL = (
    "WITH kv AS (" + KEY_VIOLATIONS_SQL + "),\n"
    "rv AS (" + REFERENCE_VIOLATIONS_SQL + "),\n"
    "cv AS (" + COMPOSITE_REFERENCE_VIOLATIONS_SQL.replace(
        "WITH bs AS (SELECT DISTINCT * FROM booking_seats)\n",
        "SELECT * FROM (WITH bs AS (SELECT DISTINCT * FROM booking_seats)\n") + ")),\n"
    "ck AS (" + CHECK_VIOLATIONS_SQL + "),\n"
    "nn AS (" + NOT_NULL_VIOLATIONS_SQL + ")\n"
    + "\nUNION ALL\n".join(
        [f"SELECT '{r}' AS rule, '{'primary key' if r.endswith('_pk') else 'unique'}' AS kind, "
         f"CAST((SELECT count(*) FROM kv WHERE rule = '{r}') AS BIGINT) AS violations"
         for r, _, _ in KEY_RULES]
        + [f"SELECT '{r}', 'foreign key', CAST((SELECT count(*) FROM rv WHERE rule = '{r}') AS BIGINT)"
           for r, *_ in REFERENCE_RULES]
        + [f"SELECT '{r}', 'foreign key', CAST((SELECT count(*) FROM cv WHERE rule = '{r}') AS BIGINT)"
           for r, *_ in COMPOSITE_RULES]
        + [f"SELECT '{r}', 'check', CAST((SELECT count(*) FROM ck WHERE rule = '{r}') AS BIGINT)"
           for r in ("movies_runtime", "auditoriums_rows", "auditoriums_width", "seats_number",
                     "seats_type", "showtimes_price_standard", "showtimes_price_premium",
                     "bookings_status", "bookings_total", "bookings_cancelled_at", "booking_seats_price")]
        + ["SELECT table_name || '.' || column_name, 'not null', null_rows FROM nn"]))


# --- Seat id format ------------------------------------------------------------------------

def expected_seat_id(auditorium_id, row_label, seat_number) -> F.Column:
    """``<auditorium_id>-<row><number>``, the number at least two digits (A01, A10, A112)."""
    return F.concat(F.col(auditorium_id), F.lit("-"), F.col(row_label),
                    F.format_string("%02d", F.col(seat_number)))


def build_seat_id_format(store: Store) -> DataFrame:
    """Seats whose id does not spell out their room, row and number."""
    expected = expected_seat_id("auditorium_id", "row_label", "seat_number")
    return (store.seats.select("seat_id", "auditorium_id", "row_label", "seat_number",
                               expected.alias("expected_seat_id"))
            .filter(~F.col("seat_id").eqNullSafe(F.col("expected_seat_id"))))


def seat_id_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats whose id is not <auditorium_id>-<row><two-digit number>."""
    return build_seat_id_format(_store(spark, source_dir))


SEAT_ID_FORMAT_SQL = """
SELECT seat_id, auditorium_id, row_label, seat_number,
       auditorium_id || '-' || row_label || CASE WHEN seat_number BETWEEN 0 AND 9 THEN '0' ELSE '' END
         || CAST(seat_number AS VARCHAR) AS expected_seat_id
FROM seats
WHERE seat_id IS DISTINCT FROM (auditorium_id || '-' || row_label
      || CASE WHEN seat_number BETWEEN 0 AND 9 THEN '0' ELSE '' END || CAST(seat_number AS VARCHAR))"""
