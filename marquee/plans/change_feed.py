"""What changed between two versions of the store, and how to bring a copy up to date with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import changed_keys, key_columns, table_changes
from marquee.plans.daily_update import build_daily_update, updated
from marquee.session import durable, use_utc
from marquee.sources.store import STORE_TABLES, Store


def store_changes(old: Store, new: Store, values: bool = True) -> dict[str, DataFrame]:
    """The changes of each table, with the new ``values`` or without; a table that both versions share has none and is not read."""
    compare = table_changes if values else changed_keys
    return {name: compare(old.table(name), new.table(name), key_columns(name))
            for name in STORE_TABLES if old.table(name) is not new.table(name)}


def write_feed(changes: dict[str, DataFrame], folder: str) -> None:
    """Write the feed of each table, new values included, below the new folder."""
    for name, rows in changes.items():
        rows.write.parquet(f"{folder}/{name}")


def apply_feed(copy: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """A copy of the old version brought to the new one."""
    return copy.distinct().join(changes.select(*keys), keys, "left_anti").select(*copy.columns).unionByName(
        changes.where("change <> 'delete'").select("row.*"))


def summary(changes: dict[str, DataFrame]) -> DataFrame:
    """All tables' changes in one: ``table_name, row_id, seat_id, change, changed_columns``."""
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(name).alias("table_name"), F.col(key_columns(name)[0]).alias("row_id"),
        (F.col("seat_id") if name == "booking_seats" else F.lit(None).cast("string")).alias("seat_id"), "change", "changed_columns")
        for name, rows in changes.items()])


def store_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that the daily run inserts, updates or deletes."""
    use_utc(spark)
    store = Store.read(spark, source_dir)
    new = updated(store, build_daily_update(store))
    # Bookings are read twice, and the new ones are joined to their requests.
    return summary(store_changes(store, new.with_tables(bookings=durable(new.bookings)), values=False))
