"""Live counters and rates over arriving seat sales, bookings and requests.

Each job has a ``start_*`` function that starts the streaming query (any
trigger, restartable from its checkpoint) and a function of
``(spark, source_dir)`` that runs it over everything available, then returns
the final result table.  Counts are written to an idempotent per-batch changelog.  Rows
count however late they arrive, so no stream has a watermark.  Counts per showtime or theater
are streaming aggregations whose keys stay in RocksDB state; those per window of time keep
the ids they have counted in a ledger by day, of which a micro-batch reads only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.gold import rooms
from marquee.session import durable, run_folder, temporary_tables, use_utc
from marquee.sources.store import Store
from marquee.streaming.ledger import Ledger
from marquee.streaming.sources import changelog_writer, latest_rows, stream_table


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, mode: str = "update",
           processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(changelog_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- Seats sold and revenue per showtime -------------------------------------------------

def live_fill_stream(sales: DataFrame) -> DataFrame:
    """Seats and revenue per showtime; a re-sent identical sale counts once."""
    return (sales.dropDuplicates(["booking_id", "seat_id"])
            .groupBy("showtime_id").agg(F.count(F.lit(1)).alias("seats_sold"),
                                        F.sum("price").cast("decimal(18,2)").alias("revenue")))


def start_live_fill(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    sales = stream_table(spark, source_dir, "booking_seats", max_files_per_trigger)
    return _start(live_fill_stream(sales), sink, checkpoint, available_now)


def live_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats sold and revenue per showtime, counted live from arriving seat sales."""
    use_utc(spark)
    run = run_folder(spark, "live_fill")
    _run_to_end(start_live_fill(spark, source_dir, f"{run}/out", f"{run}/state"))
    return latest_rows(spark, f"{run}/out", ["showtime_id"])


# --- Seats sold and revenue per theater and show date -------------------------------------

def live_theater_revenue_stream(sales: DataFrame, store: Store) -> DataFrame:
    schedule = (store.showtimes.select("showtime_id", "auditorium_id",
                                       F.to_date("starts_at").alias("show_date"))
                .join(rooms(store).select("auditorium_id", "theater_id"), "auditorium_id"))
    return (sales.dropDuplicates(["booking_id", "seat_id"])
            .join(schedule, "showtime_id")
            .groupBy("theater_id", "show_date").agg(
                F.count(F.lit(1)).alias("seats_sold"),
                F.sum("price").cast("decimal(18,2)").alias("revenue")))


def start_live_theater_revenue(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    sales = stream_table(spark, source_dir, "booking_seats", max_files_per_trigger)
    store = Store.read(spark, source_dir)
    # The schedule is fixed reference data: join it once, not in every micro-batch.
    schedule = durable(store.showtimes.join(store.auditoriums.select("auditorium_id", "theater_id")
                                            .join(store.theaters.select("theater_id"), "theater_id"),
                                            "auditorium_id"))
    df = live_theater_revenue_stream(sales, store.with_tables(showtimes=schedule.select(
        *store.showtimes.columns)))
    return _start(df, sink, checkpoint, available_now)


def live_theater_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats and revenue per theater and show date from arriving seat sales."""
    use_utc(spark)
    run = run_folder(spark, "live_theater_revenue")
    _run_to_end(start_live_theater_revenue(spark, source_dir, f"{run}/out", f"{run}/state"))
    return latest_rows(spark, f"{run}/out", ["theater_id", "show_date"])


# --- Counts per window of event time -----------------------------------------------------

def _start_windows(rows: DataFrame, ledger: Ledger, keys: list[str], counts: list[Column], sink: str, checkpoint: str,
                   available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Counts each ``id`` once in its window; ``rows`` hold the ledger's columns and ``part``, their day."""
    write_counts = changelog_writer(sink)

    @temporary_tables()
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = durable(batch.dropDuplicates(["id"]))
        days = [r.part for r in arrived.select("part").distinct().collect()]
        earlier = ledger.read(days, batch_id)
        new = durable(arrived.join(earlier.select("id"), "id", "left_anti"))
        ledger.add(new, batch_id)
        whole = earlier.unionByName(new.drop("part")).join(new.select(*keys).distinct(), keys, "left_semi")
        write_counts(whole.groupBy(*keys).agg(*counts), batch_id)
        ledger.merge(days, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time or "1 minute")).start()


def _day(ts: str) -> Column:
    return F.date_format(ts, "yyyy-MM-dd").alias("part")


def start_hourly_sales(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Distinct bookings and their amount per UTC hour of created_at."""
    bookings = stream_table(spark, source_dir, "bookings", max_files_per_trigger).select(
        F.col("booking_id").alias("id"), F.date_trunc("hour", "created_at").alias("window_start"), "total_amount", _day("created_at"))
    ledger = Ledger(spark, f"{checkpoint}/counted", "id string, window_start timestamp, total_amount decimal(10,2)")
    counts = [(F.first("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.count("*").alias("bookings"),
              F.sum("total_amount").cast("decimal(20,2)").alias("amount")]
    return _start_windows(bookings, ledger, ["window_start"], counts, sink, checkpoint, available_now, processing_time)


def hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings made per hour, from the booking headers read as a stream."""
    use_utc(spark)
    run = run_folder(spark, "hourly_sales")
    _run_to_end(start_hourly_sales(spark, source_dir, f"{run}/out", f"{run}/state"))
    return latest_rows(spark, f"{run}/out", ["window_start"])


def start_request_rate(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Distinct requests per showtime in ten-minute windows of requested_at."""
    requests = (stream_table(spark, source_dir, "booking_requests", max_files_per_trigger).filter(F.col("showtime_id").isNotNull())
                .select(F.col("request_id").alias("id"), "showtime_id",
                        F.window("requested_at", "10 minutes")["start"].alias("window_start"), _day("requested_at")))
    ledger = Ledger(spark, f"{checkpoint}/counted", "id long, showtime_id string, window_start timestamp")
    return _start_windows(requests, ledger, ["showtime_id", "window_start"], [F.count("*").alias("requests")], sink, checkpoint,
                          available_now, processing_time)


def request_rate_per_showtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per showtime and ten-minute window, to spot demand surges."""
    use_utc(spark)
    run = run_folder(spark, "request_rate")
    _run_to_end(start_request_rate(spark, source_dir, f"{run}/out", f"{run}/state"))
    return latest_rows(spark, f"{run}/out", ["showtime_id", "window_start"])


# --- Final results stated as plain SQL (DuckDB), for tests ----------------------------------

LIVE_FILL_SQL = """
SELECT showtime_id, CAST(count(*) AS BIGINT) AS seats_sold, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT ON (booking_id, seat_id) * FROM booking_seats) GROUP BY showtime_id"""

LIVE_THEATER_REVENUE_SQL = """
SELECT a.theater_id, CAST(timezone('UTC', s.starts_at) AS DATE) AS show_date,
       CAST(count(*) AS BIGINT) AS seats_sold, CAST(sum(bs.price) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT ON (booking_id, seat_id) * FROM booking_seats) bs
JOIN showtimes s ON s.showtime_id = bs.showtime_id
JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
JOIN theaters t ON t.theater_id = a.theater_id
GROUP BY ALL"""

HOURLY_SALES_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS bookings, CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT DISTINCT ON (booking_id) * FROM bookings) GROUP BY ALL"""

REQUEST_RATE_PER_SHOWTIME_SQL = """
SELECT showtime_id, timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', requested_at))) AS window_start,
       CAST(count(*) AS BIGINT) AS requests
FROM (SELECT DISTINCT ON (request_id) * FROM booking_requests) WHERE showtime_id IS NOT NULL GROUP BY ALL"""
