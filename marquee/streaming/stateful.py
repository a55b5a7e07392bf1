"""Streams that remember: first claim per seat, request validation, live admission.

What has been decided is kept in ledgers by show date.  Each micro-batch leaves out what
earlier ones decided for its dates and applies the batch rules to the rest.  So a row counts
however late it arrives, a repeated row is decided once, and a retried micro-batch replaces
its own results, which have one folder for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.admission import OUTPUT_COLUMNS, build_validation, count_accepted, decide
from marquee.operators.maintenance import build_dedupe_request_retries
from marquee.plans.admission_job import accepted_rows
from marquee.session import durable, path_exists, run_folder, temporary_tables, use_utc
from marquee.sources.store import SCHEMAS, Store, read_schema
from marquee.streaming.ledger import Ledger, with_part
from marquee.streaming.live import _run_to_end
from marquee.streaming.sources import read_batches, stream_table

SEAT_SALE_COLUMNS = SCHEMAS["booking_seats"].fieldNames()
QUARANTINE_COLUMNS = ["request_id", "requested_at", "showtime_id", "outcome", "detail"]
# Seats sold before the stream began have no request.
DECIDED = "request_id long, showtime_id string, accepted boolean, seat_ids array<string>"


def _start(spark: SparkSession, rows: DataFrame, showtimes: DataFrame, ledger: Ledger, decide, sink: str, checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Runs ``decide(arrived, earlier, batch_id)`` on each micro-batch.

    ``earlier`` is what the ledger holds for the dates of the arrived rows.  The tables that
    ``decide`` yields go below the sink, the last one, named None, to the ledger.
    """
    @temporary_tables()
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = durable(batch)
        parts = [r.part for r in with_part(arrived.select("showtime_id").distinct(), showtimes).select("part").distinct().collect()]
        for name, df in decide(arrived, ledger.read(parts, batch_id), batch_id):
            if name is None:
                ledger.add(with_part(df, showtimes), batch_id)
            else:
                df.write.mode("overwrite").parquet(f"{sink}/{name}/_batch_id={batch_id}")
        ledger.merge(parts, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time or "1 minute")).start()


# --- First claim per showtime seat ---------------------------------------------------

def start_seat_claim_dedup(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep a seat sale only if no earlier one, in stored order, claimed that showtime seat."""
    seat = ["showtime_id", "seat_id"]

    def first_claims(sales: DataFrame, held: DataFrame, batch_id: int):
        first = sales.groupBy(*seat).agg(F.min(F.struct("_order", F.struct(*SEAT_SALE_COLUMNS).alias("row"))).alias("first"))
        kept = durable(first.join(held, seat, "left_anti").select("first.row.*"))
        yield "rows", kept
        yield None, kept.select(*seat)

    sales = stream_table(spark, source_dir, "booking_seats", max_files_per_trigger, with_position=True)
    return _start(spark, sales, Store.read(spark, source_dir).showtimes, Ledger(spark, f"{sink}/claims", "showtime_id string, seat_id string"),
                  first_claims, sink, checkpoint, available_now, processing_time)


def stream_seat_claim_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seat sales kept by first-claim dedup over the whole stream."""
    use_utc(spark)
    run = run_folder(spark, "seat_claims")
    _run_to_end(start_seat_claim_dedup(spark, source_dir, f"{run}/out", f"{run}/state"))
    return read_batches(spark, f"{run}/out/rows").select(*SEAT_SALE_COLUMNS)


# --- Validation of arriving requests -------------------------------------------------------

def start_request_validation(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Quarantine invalid requests with their reason; forward the valid ones.

    Writes ``sink/quarantine`` and ``sink/valid`` (the valid requests as they
    arrived, for admission).  A request_id is judged once.
    """
    store = Store.read(spark, source_dir)

    def judge(requests: DataFrame, judged_before: DataFrame, batch_id: int):
        new = build_dedupe_request_retries(requests).drop("copies").join(judged_before.select("request_id"), "request_id", "left_anti")
        judged = durable(build_validation(new, store))
        yield "quarantine", judged.filter(F.col("outcome").isNotNull()).select(*QUARANTINE_COLUMNS)
        yield "valid", (new.join(judged.filter(F.col("outcome").isNull()), "request_id", "left_semi")
                        .select(*SCHEMAS["booking_requests"].fieldNames()))
        yield None, judged.select("request_id", "showtime_id")

    requests = stream_table(spark, source_dir, "booking_requests", max_files_per_trigger)
    return _start(spark, requests, store.showtimes, Ledger(spark, f"{sink}/judged", "request_id long, showtime_id string"),
                  judge, sink, checkpoint, available_now, processing_time)


def stream_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid requests with their reason, from requests validated as they arrive."""
    use_utc(spark)
    run = run_folder(spark, "request_validation")
    _run_to_end(start_request_validation(spark, source_dir, f"{run}/out", f"{run}/state"))
    return read_batches(spark, f"{run}/out/quarantine").select(*QUARANTINE_COLUMNS)


# --- Live admission -------------------------------------------------------------------------

def _seats_sold_before(ledger: Ledger, store: Store) -> None:
    """Enters the store's seat sales, once, so that micro-batches find them by date like all others."""
    done = f"{ledger.folder}-begun"
    if not path_exists(ledger.spark, done):
        sold = store.booking_seats.groupBy("showtime_id").agg(F.collect_set("seat_id").alias("seat_ids")).select(
            F.lit(None).cast("long").alias("request_id"), "showtime_id", F.lit(False).alias("accepted"), "seat_ids")
        ledger.add(with_part(sold, store.showtimes), -1)
        ledger.spark.range(1).write.parquet(done)


def start_stream_admission(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None, requests_folder: str | None = None) -> StreamingQuery:
    """Decide requests as they arrive; write decisions and the accepted headers and seats.

    ``sink/attempts`` has each request with its outcome, for the sessions of customers.

    Requests come from the source, or from ``requests_folder``: the ``valid`` folder that
    request validation writes.
    """
    store = Store.read(spark, source_dir)
    ledger = Ledger(spark, f"{sink}/decided", DECIDED)
    _seats_sold_before(ledger, store)
    numbers = durable(count_accepted(store.bookings))

    def admit(requests: DataFrame, earlier: DataFrame, batch_id: int):
        new = requests.join(earlier.select("request_id"), "request_id", "left_anti")
        sold = earlier.select("showtime_id", F.explode("seat_ids").alias("seat_id"))
        accepted = earlier.groupBy("showtime_id").agg(F.count_if("accepted").alias("accepted")).unionByName(numbers)
        accepted = accepted.groupBy("showtime_id").agg(F.sum("accepted").alias("accepted"))
        now = store.with_tables(booking_seats=sold)
        decisions = decide(new, now, accepted_before=accepted)
        yield "decisions", decisions.select(*OUTPUT_COLUMNS)
        written = spark.read.parquet(f"{sink}/decisions/_batch_id={batch_id}")
        headers, seats = accepted_rows(decisions, new)
        yield "bookings", headers
        yield "booking_seats", seats
        asked = build_dedupe_request_retries(new.select("request_id", "requested_at", F.col("customer.email").alias("email")))
        yield "attempts", written.join(asked, "request_id").select(
            "request_id", "requested_at", "showtime_id", "email", "outcome", "seats_booked")
        is_accepted = F.col("outcome") == "accepted"
        yield None, decisions.filter(is_accepted).select(
            "request_id", "showtime_id", F.lit(True).alias("accepted"), F.col("seats.seat_id").alias("seat_ids")).unionByName(
            written.filter(~is_accepted).select("request_id", "showtime_id", F.lit(False).alias("accepted"),
                                                F.lit(None).cast("array<string>").alias("seat_ids")))

    if requests_folder is None:
        requests = stream_table(spark, source_dir, "booking_requests", max_files_per_trigger)
    else:
        reader = spark.readStream.schema(read_schema("booking_requests"))
        requests = (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(
            f"{requests_folder}/*")
    return _start(spark, requests, store.showtimes, ledger, admit, sink, checkpoint, available_now, processing_time)


def stream_booking_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decisions of the live admission stream over every arrived request."""
    use_utc(spark)
    run = run_folder(spark, "stream_admission")
    _run_to_end(start_stream_admission(spark, source_dir, f"{run}/out", f"{run}/state"))
    return read_batches(spark, f"{run}/out/decisions").select(*OUTPUT_COLUMNS)
