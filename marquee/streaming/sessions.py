"""Customers' booking requests grouped into sessions as they arrive: how many tries a booking takes.

A request belongs to the session of the customer's request before it if it follows within
the gap.  Requests already seen are kept in a ledger by day.  A micro-batch reads the days
around its own rows, and further days only while a session reaches beyond them, so a
request counts however late it arrives and may join two sessions into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import trim_space
from marquee.operators.admission import admit_bookings
from marquee.session import durable, run_folder, temporary_tables, use_utc
from marquee.streaming.ledger import Ledger
from marquee.streaming.live import _run_to_end
from marquee.streaming.sources import changelog_writer, latest_rows, stream_table

# A booking request with what admission decided.
ATTEMPT = "request_id long, requested_at timestamp, showtime_id string, email string, outcome string, seats_booked int"
GAP = dt.timedelta(minutes=30)
SESSION = ["email_key", "started_at"]
OUTPUT_COLUMNS = [*SESSION, "ended_at", "requests", "showtimes", "accepted", "seats_taken", "seats_booked"]


def _stretch(gap: dt.timedelta) -> Column:
    """The start of the stretch of time, as long as the gap, in which a request lies."""
    time = F.unix_micros("requested_at")
    return time - F.pmod(time, F.lit(gap // dt.timedelta(microseconds=1)))


def session_starts(attempts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The start of the session to which a customer's requests of one stretch belong.

    Requests of one stretch are never more than the gap apart.  So only stretches have to be
    put in order, and an address with very many requests is no more work than any other.
    """
    stretches = attempts.groupBy("email_key", _stretch(gap).alias("stretch")).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    in_order = Window.partitionBy("email_key").orderBy("stretch")
    before = F.lag("last").over(in_order)
    starts = stretches.withColumn("start", F.when(before.isNull() | (F.col("first") > before + F.lit(gap)), F.col("first")))
    return starts.select("email_key", "stretch", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))


def build_sessions(attempts: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row for each session of ``attempts``, which have an ``email_key`` and say whether they are ``new``."""
    accepted = F.col("outcome") == "accepted"
    return (attempts.withColumn("stretch", _stretch(gap)).join(session_starts(attempts, gap), ["email_key", "stretch"])
            .groupBy(*SESSION).agg(
                F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
                F.count_distinct("showtime_id").alias("showtimes"), F.count_if(accepted).alias("accepted"),
                F.count_if(F.col("outcome") == "seats_taken").alias("seats_taken"),
                F.coalesce(F.sum(F.when(accepted, F.col("seats_booked"))), F.lit(0)).cast("long").alias("seats_booked"),
                F.max("new").alias("new")))


def _days(rows: DataFrame, first: str, last: str, gap: dt.timedelta) -> set[str]:
    """The days on which requests may lie that share a session with ``rows``."""
    days = F.explode(F.sequence(F.to_date(F.col(first) - F.lit(gap)), F.to_date(F.col(last) + F.lit(gap))))
    return {str(r.day) for r in rows.select(days.alias("day")).distinct().collect()}


def start_booking_sessions(spark: SparkSession, attempts: DataFrame, sink: str, checkpoint: str, gap: dt.timedelta = GAP,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the sessions of ``attempts`` up to date; read them with :func:`read_sessions`.

    ``attempts`` is a stream with the columns of ``ATTEMPT``, such as the ``attempts`` folder
    that live admission writes.  Requests without an email address are left out, and one that
    arrives again counts once.
    """
    ledger = Ledger(spark, f"{checkpoint}/counted", ATTEMPT.replace("email string", "email_key string"))
    write_sessions = changelog_writer(sink)
    rows = (attempts.withColumn("email_key", F.lower(trim_space("email"))).filter(F.col("email_key") != "")
            .select(*ledger.schema.fieldNames(), F.date_format("requested_at", "yyyy-MM-dd").alias("part")))

    @temporary_tables()
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = durable(batch.dropDuplicates(["request_id"]))
        parts = sorted(r.part for r in arrived.select("part").distinct().collect())
        new = durable(arrived.join(ledger.read(parts, batch_id).select("request_id"), "request_id", "left_anti"))
        needed, days = _days(new, "requested_at", "requested_at", gap), None
        while days != needed:
            days = needed
            earlier = ledger.read(sorted(days), batch_id).join(new.select("email_key").distinct(), "email_key", "left_semi")
            together = earlier.withColumn("new", F.lit(False)).unionByName(new.drop("part").withColumn("new", F.lit(True)))
            changed = durable(build_sessions(together, gap).filter("new").drop("new"))
            needed = days | _days(changed, "started_at", "ended_at", gap)
        # Starts that are none any more, as their session has been joined to one before.
        now = session_starts(together, gap).withColumnRenamed("started_at", "now")
        joined = (session_starts(earlier, gap).join(now, ["email_key", "stretch"]).filter(F.col("started_at") != F.col("now"))
                  .select(*SESSION, F.lit(0).cast("long").alias("requests")).distinct())
        write_sessions(changed.unionByName(joined, allowMissingColumns=True), batch_id)
        ledger.add(new, batch_id)
        ledger.merge(parts, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time or "1 minute")).start()


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """All sessions as they are now."""
    return latest_rows(spark, sink, SESSION).filter("requests > 0").select(*OUTPUT_COLUMNS)


def decided_requests(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The booking requests as a stream, with the outcomes of deciding them all in order."""
    decisions = durable(admit_bookings(spark, source_dir).select("request_id", "outcome", "seats_booked"))
    requests = stream_table(spark, source_dir, "booking_requests", max_files_per_trigger)
    return requests.withColumn("email", F.col("customer.email")).join(decisions, "request_id")


def booking_sessions(spark: SparkSession, source_dir: str, gap: dt.timedelta = GAP) -> DataFrame:
    """Each customer's booking requests by session, with how many were accepted or lost their seats."""
    use_utc(spark)
    run = run_folder(spark, "booking_sessions")
    _run_to_end(start_booking_sessions(spark, decided_requests(spark, source_dir), f"{run}/out", f"{run}/state", gap))
    return read_sessions(spark, f"{run}/out")
