"""Versions of the booking store: every run's tables switched at once, earlier ones kept.

A store folder holds the files of each table version and a log.  An entry of the log names
the version of every table, so whoever reads one entry sees tables that belong together.
The entry is written last and whole.  Reports of a past moment read the versions of then.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.copies import without_copies
from marquee.plans.daily_update import DECIDED, build_daily_update
from marquee.session import durable, path_exists, run_folder, temporary_tables, use_utc
from marquee.sources.store import AS_OF, FEEDS, STORE_TABLES, Store

LOG = "entry int, valid_from timestamp, table_name string, version int, path string, row_count long, checksum string"
# When the daily run is made, unless told otherwise.
RUNS = (AS_OF, AS_OF + dt.timedelta(days=1), AS_OF + dt.timedelta(days=15))
# The column by which a feed's rows are taken.
STAMPS = {"showtime_changes": "changed_at", "cancellations": "requested_at", "booking_requests": "requested_at"}


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The versions in place after each switch: one row for each entry and table."""
    return spark.read.schema(LOG).json(f"{folder}/log")


def _entry(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> list:
    rows = read_log(spark, folder)
    if at is not None:
        rows = rows.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(at)))
    last = rows.agg(F.max("entry")).first()[0]
    if last is None:
        raise LookupError(f"{folder} held no store at {at}")
    return rows.where(F.col("entry") == last).collect()


def read_store(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> tuple[Store, DataFrame]:
    """The store as of ``at`` (now, if left out), and the ids of the requests it has decided."""
    tables = {r.table_name: spark.read.parquet(r.path) for r in _entry(spark, folder, at)}
    return Store(tables, spark), tables["decided"]


def _append_log(spark: SparkSession, folder: str, number: int, rows: list[dict]) -> None:
    """Makes the entry visible in one step; fails if another run has made it meanwhile."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    draft, final = path(f"{folder}/log/_draft-{uuid.uuid4().hex}"), path(f"{folder}/log/{number:08d}.json")
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(draft, False)
    out.write(bytearray("\n".join(map(json.dumps, rows)).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise FileExistsError(f"{folder} was changed by another run")


def commit(spark: SparkSession, folder: str, tables: dict[str, DataFrame], valid_from: dt.datetime | None = None) -> None:
    """Put new versions of ``tables`` in place, all at once; a table with the rows it had keeps its version."""
    before = {r.table_name: r.asDict() for r in _entry(spark, folder)} if path_exists(spark, f"{folder}/log") else {}
    number = 1 + max((r["entry"] for r in before.values()), default=0)
    entry = dict(before)
    for name, rows in tables.items():
        path = f"{folder}/{name}/{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(path)
        written = spark.read.parquet(path)
        columns = sorted(written.columns)
        # Sums don't depend on the order of rows, nor on how they are spread over files.
        sums = written.agg(F.count("*").alias("n"), *[
            F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]).first()
        known = before.get(name)
        if known is None or [known["row_count"], known["checksum"]] != [sums.n, f"{sums[1]},{sums[2]}"]:
            entry[name] = {"version": known["version"] + 1 if known else 1, "path": path, "row_count": sums.n,
                           "checksum": f"{sums[1]},{sums[2]}"}
    stamp = valid_from and valid_from.astimezone(dt.timezone.utc).isoformat()
    _append_log(spark, folder, number, [
        {**row, "table_name": name, "entry": number, "valid_from": stamp} for name, row in entry.items()])


@temporary_tables()
def create(spark: SparkSession, folder: str, source: Store) -> None:
    """Version 1 of the seven tables, exact copies of a row once."""
    commit(spark, folder, {**{name: without_copies(source.table(name)) for name in STORE_TABLES},
                           "decided": spark.createDataFrame([], DECIDED)})


@temporary_tables()
def advance(spark: SparkSession, folder: str, feeds: Store, at: dt.datetime) -> None:
    """One daily run at ``at``: schedule changes, cancellations and new requests through the latest store."""
    store, decided = read_store(spark, folder)
    update = build_daily_update(store.with_tables(**{name: feeds.table(name) for name in FEEDS}), decided)
    commit(spark, folder, {"showtimes": update.showtimes, "bookings": update.bookings,
                           "booking_seats": update.booking_seats, "decided": update.decided}, at)


def replay(spark: SparkSession, folder: str, source: Store, runs: tuple[dt.datetime, ...]) -> None:
    """Version 1 from ``source``, then a daily run at each of the times with the feed rows stamped since the last."""
    create(spark, folder, source)
    since = None
    for at in runs:
        due = lambda c: (F.col(c) < F.lit(at)) & (F.lit(True) if since is None else F.col(c) >= F.lit(since))
        advance(spark, folder, Store.of(**{name: source.table(name).where(due(c)) for name, c in STAMPS.items()}), at)
        since = at


def history(log: DataFrame) -> DataFrame:
    """When each version of each store table was in place."""
    versions = log.where(F.col("table_name").isin(*STORE_TABLES)).groupBy("table_name", "version").agg(
        F.min(F.struct("entry", "valid_from")).alias("first"), F.max("row_count").alias("row_count"))
    valid_from = F.col("first.valid_from")
    return versions.select("table_name", "version", valid_from.alias("valid_from"),
                           F.lead(valid_from).over(Window.partitionBy("table_name").orderBy("version")).alias("valid_to"), "row_count")


def store_version_history(spark: SparkSession, source_dir: str, runs: tuple[dt.datetime, ...] = RUNS) -> DataFrame:
    """The versions of the store's tables over some daily runs."""
    use_utc(spark)
    folder = run_folder(spark, "store-versions")
    replay(spark, folder, Store.read(spark, source_dir), runs)
    return history(durable(read_log(spark, folder)))
