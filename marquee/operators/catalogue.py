"""Upserts of the catalogue: deliveries of movies, theaters, rooms and seats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.store import SCHEMAS, Store

# Columns that a delivery may change in a known row.  A seat stays where it is; only its type can change.
CHANGEABLE = {
    "movies": ("title", "synopsis", "genre", "rating", "runtime_min", "poster_url"),
    "theaters": ("name", "city", "address"),
    "auditoriums": ("theater_id", "name", "row_count", "seats_per_row"),
    "seats": ("seat_type",),
}
LABELS = {"movies": "title", "theaters": "name", "auditoriums": "name", "seats": "row_label"}


def build_upsert(stored: DataFrame, delivered: DataFrame, columns: list[str], changeable: tuple[str, ...]) -> DataFrame:
    """The table after the delivery, with ``action``: inserted, updated or unchanged.

    Rows meet by the first of ``columns``.  An unknown row is added whole; a known one takes
    the delivered values of the ``changeable`` columns, nulls included.  Of several
    delivered rows with one id, the greatest counts.
    """
    key = columns[0]
    new = delivered.groupBy(key).agg(F.max(F.struct(*columns)).alias("new"))
    both = stored.select(key, F.struct(*columns).alias("old")).join(new, key, "full")
    known, named = F.col("old").isNotNull(), F.col("new").isNotNull()
    value = lambda c: F.when(~known | (named & F.lit(c in changeable)), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))
    changed = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in changeable])
    action = F.when(~known, "inserted").when(named & changed, "updated").otherwise("unchanged")
    return both.select(*[value(c).alias(c) for c in columns], action.alias("action"))


def build_upsert_catalogue(store: Store, delivery: Store) -> dict[str, DataFrame]:
    """The four catalogue tables after ``delivery``, each with the ``action`` taken on its rows."""
    return {table: build_upsert(store.table(table), delivery.table(table), SCHEMAS[table].fieldNames(), changeable)
            for table, changeable in CHANGEABLE.items()}


def upsert_report(upserted: dict[str, DataFrame]) -> DataFrame:
    """One row for each row of the new catalogue: its table, id, label, seat type and the action taken."""
    return reduce(lambda a, b: a.unionByName(b), [rows.select(
        F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), F.col(LABELS[table]).alias("label"),
        (F.col("seat_type") if table == "seats" else F.lit(None).cast("string")).alias("seat_type"), "action")
        for table, rows in upserted.items()])
