"""Jobs that rewrite store tables: clean load, change feed, cancellations, audit.

Each job reads from one location and writes to another; a table is never
overwritten by a plan that reads it.  Intermediate results of the multi-step
load are checkpointed in the cluster's checkpoint folder so a lost executor
recomputes one step, not the whole chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import audit, catalogue, maintenance
from marquee.plans.publish import overlaps, publish, put_in_place, register, same_form, write_bucketed, write_version
from marquee.session import checkpoint_root, durable, temporary_tables, use_utc
from marquee.sources.store import STORE_TABLES, Store, table_path

# Tables that are read and joined by showtime.
BUCKETED = ("showtimes", "booking_seats")


@temporary_tables()
def run_load_booking_store(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load the seven exports into a consistent store under ``target_dir``.

    Writes each table whole (laid out like the exports, so the target is a
    store folder itself), the dropped rows with their rule to ``quarantine``,
    and returns rows read and written per table.
    """
    if overlaps(target_dir, {same_form(source_dir)}):
        raise ValueError(f"{target_dir} holds the exports this load reads; write to a new location instead")
    use_utc(spark)
    checkpoint_root(spark)
    store = Store.read(spark, source_dir)
    kept, quarantine = maintenance.build_clean_store(store, stage=durable)
    target = target_dir.rstrip("/")
    for table in STORE_TABLES:
        publish(kept[table], table_path(target, table))
    publish(quarantine, f"{target}/quarantine")
    written = Store.read(spark, target)
    report = maintenance.build_load_report(store, {t: written.table(t) for t in STORE_TABLES})
    return report


def run_apply_showtime_changes(spark: SparkSession, source_dir: str, target_location: str) -> str:
    """Write the showtimes table with the change feed applied to a new location."""
    store = Store.read(spark, source_dir)
    return publish(maintenance.build_apply_showtime_changes(store.showtimes, store.showtime_changes),
                   target_location)


def register_store(spark: SparkSession, source_dir: str, namespace: str) -> None:
    """Register the seven store tables under ``source_dir`` as external tables of ``namespace``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for table in STORE_TABLES:
        register(spark, f"{namespace}.{table}", table_path(source_dir, table), Store.read(spark, source_dir).table(table),
                 None, {}, [])


def bucket_sales(spark: SparkSession, namespace: str, tables_dir: str, buckets: int) -> None:
    """Keep the showtimes and seat sales of ``namespace`` in buckets by showtime.

    Sales per showtime are then counted and joined where they lie, without a shuffle, and the
    seat map of one showtime reads one bucket.  A room bounds the sales of a showtime, so
    buckets are about equal; choose their number for some 128 MB of sales each.  Later
    versions of the tables keep the buckets.
    """
    for name in BUCKETED:
        table = f"{namespace}.{name}"
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; only external tables can be written anew")
        beside = write_bucketed(spark.table(table), f"{tables_dir.rstrip('/')}/{name}/{uuid.uuid4().hex}", table, "showtime_id", buckets)
        spark.sql(f"DROP TABLE {table}")   # its files stay
        spark.sql(f"ALTER TABLE {beside} RENAME TO {table}")


def replace_showtimes(spark: SparkSession, namespace: str, feeds_dir: str, tables_dir: str) -> None:
    """Apply the change feed and put the new showtimes in place of those of ``namespace``."""
    use_utc(spark)
    changed = maintenance.build_apply_showtime_changes(
        Store.from_catalog(spark, namespace).showtimes, Store.read(spark, feeds_dir).showtime_changes)
    put_in_place(spark, {f"{namespace}.showtimes": write_version(changed, f"{tables_dir.rstrip('/')}/showtimes",
                                                                        f"{namespace}.showtimes")})


@temporary_tables()
def run_upsert_catalogue(spark: SparkSession, namespace: str, delivery_dir: str, tables_dir: str) -> DataFrame:
    """Put the catalogue tables with the delivery applied in place of the old; returns rows by table and action."""
    upserted = catalogue.build_upsert_catalogue(Store.from_catalog(spark, namespace), Store.read(spark, delivery_dir))
    upserted = {table: durable(rows) for table, rows in upserted.items()}
    put_in_place(spark, {f"{namespace}.{table}": write_version(rows.drop("action"), f"{tables_dir.rstrip('/')}/{table}")
                         for table, rows in upserted.items()})
    report = catalogue.upsert_report(upserted).groupBy("table_name", "action").count()
    return spark.createDataFrame(report.collect(), report.schema)   # a row for each table and action


def run_apply_cancellations(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Cancel bookings on request; free their seats; report unknown cancellations.

    Writes ``bookings`` and ``booking_seats`` (seat rows of newly cancelled
    bookings removed) under ``target_dir`` and returns the cancellations that
    named no booking.
    """
    store = Store.read(spark, source_dir)
    cancelled = maintenance.newly_cancelled(store.bookings, store.cancellations)
    target = target_dir.rstrip("/")
    publish(maintenance.build_apply_cancellations(store.bookings, store.cancellations),
            table_path(target, "bookings"))
    publish(store.booking_seats.join(cancelled, "booking_id", "left_anti"),
            table_path(target, "booking_seats"))
    unknown = maintenance.unknown_cancellations(store.bookings, store.cancellations)
    publish(unknown, f"{target}/unknown_cancellations")
    return spark.read.parquet(f"{target}/unknown_cancellations")


def run_audit(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write each rule's violating rows to a quarantine table and return the inventory."""
    use_utc(spark)
    store = Store.read(spark, source_dir)
    target = target_dir.rstrip("/")
    publish(audit.build_violating_rows(store), f"{target}/quarantine")
    return publish_and_read(audit.build_audit_counts(store), f"{target}/inventory")


def publish_and_read(df: DataFrame, location: str) -> DataFrame:
    publish(df, location)
    return df.sparkSession.read.parquet(location)
