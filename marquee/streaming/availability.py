"""Free seats of coming showtimes, kept current by a stream of sales and one of cancellations.

Both streams meet in one aggregation by booking, whose state knows the booking's seats and
whether it was cancelled, whichever came first.  A micro-batch writes the bookings it
touched below their show date and recounts the showtimes they are for, reading only the
dates concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import ts_literal
from marquee.operators.sql_text import AS_OF_SQL
from marquee.session import durable, run_folder, use_utc
from marquee.sources.store import AS_OF, Store
from marquee.streaming.live import _run_to_end
from marquee.streaming.sources import changelog_writer, latest_rows, stream_table

HELD = "booking_id string, showtime_id string, seat_id string, cancelled boolean, _batch_id long, show_date date"


def _coming(store: Store, as_of) -> DataFrame:
    return store.showtimes.filter(F.col("starts_at") > ts_literal(as_of)).select(
        "showtime_id", "auditorium_id", F.to_date("starts_at").alias("show_date"))


def bookings_stream(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per booking, its seats so far and whether a cancellation names it."""
    seat = F.struct("showtime_id", "seat_id")
    events = sales.select("booking_id", seat.alias("seat"), F.lit(False).alias("cancelled"))
    ends = cancellations.select("booking_id", F.lit(None).cast(events.schema["seat"].dataType).alias("seat"),
                                F.lit(True).alias("cancelled"))
    return events.unionByName(ends).groupBy("booking_id").agg(
        F.collect_set("seat").alias("seats"), F.max("cancelled").alias("cancelled"))


def start_seat_availability(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, as_of=AS_OF,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Write new counts of taken seats to ``sink/taken`` as sales and cancellations arrive."""
    store = Store.read(spark, source_dir)
    coming = durable(_coming(store, as_of))
    room_seats = durable(store.seats.select("seat_id", "auditorium_id").distinct())
    write_counts = changelog_writer(f"{sink}/taken")

    def recount(bookings: DataFrame, batch_id: int) -> None:
        # Seats count in the room of their showtime, whatever room the sale names.
        held = (bookings.select("booking_id", "cancelled", F.inline("seats"))
                .join(coming, "showtime_id").join(room_seats, ["seat_id", "auditorium_id"], "left_semi"))
        (held.select("booking_id", "showtime_id", "seat_id", "cancelled", "show_date").write.mode("overwrite")
         .partitionBy("show_date").parquet(f"{sink}/held/_batch_id={batch_id}"))
        log = spark.read.schema(HELD).parquet(f"{sink}/held")
        touched = log.filter(F.col("_batch_id") == batch_id).select("show_date", "showtime_id").distinct()
        seats = (log.filter(F.col("_batch_id") <= batch_id).join(touched, ["show_date", "showtime_id"])
                 .groupBy("showtime_id", "seat_id", "booking_id").agg(F.max("cancelled").alias("free"))
                 .groupBy("showtime_id", "seat_id").agg(F.min("free").alias("free")))
        write_counts(seats.groupBy("showtime_id").agg(F.count_if(~F.col("free")).alias("seats_taken")), batch_id)

    sales = stream_table(spark, source_dir, "booking_seats", max_files_per_trigger)
    cancellations = stream_table(spark, source_dir, "cancellations", max_files_per_trigger)
    writer = (bookings_stream(sales, cancellations).writeStream.outputMode("update").foreachBatch(recount)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time or "1 minute")).start()


def seat_availability(spark: SparkSession, store: Store, sink: str, as_of=AS_OF) -> DataFrame:
    """Seats in total, taken and free for every coming showtime, by the counts written so far."""
    rooms = store.seats.groupBy("auditorium_id").agg(F.countDistinct("seat_id").alias("seats"))
    total, taken = F.coalesce("seats", F.lit(0)), F.coalesce("seats_taken", F.lit(0))
    return (_coming(store, as_of).join(rooms, "auditorium_id", "left")
            .join(latest_rows(spark, f"{sink}/taken", ["showtime_id"]), "showtime_id", "left")
            .select("showtime_id", total.alias("seats_total"), taken.alias("seats_taken"), (total - taken).alias("seats_free")))


def live_seat_availability(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Seats still free for each coming showtime, from both streams run over all that has arrived."""
    use_utc(spark)
    run = run_folder(spark, "seat_availability")
    _run_to_end(start_seat_availability(spark, source_dir, f"{run}/out", f"{run}/state", as_of))
    return seat_availability(spark, Store.read(spark, source_dir), f"{run}/out", as_of)


# --- The final result stated as plain SQL (DuckDB), for tests ----------------------------------

LIVE_SEAT_AVAILABILITY_SQL = f"""
WITH x AS (
  SELECT s.showtime_id,
         (SELECT count(DISTINCT seat_id) FROM seats e WHERE e.auditorium_id = s.auditorium_id) AS total,
         (SELECT count(DISTINCT b.seat_id) FROM booking_seats b
          JOIN seats e ON e.seat_id = b.seat_id AND e.auditorium_id = s.auditorium_id
          WHERE b.showtime_id = s.showtime_id AND b.booking_id NOT IN (SELECT booking_id FROM cancellations)) AS taken
  FROM showtimes s WHERE s.starts_at > {AS_OF_SQL})
SELECT showtime_id, total AS seats_total, taken AS seats_taken, total - taken AS seats_free FROM x"""
