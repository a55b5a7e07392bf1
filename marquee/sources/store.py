"""The booking store's tables, read with their declared schemas.

Each export is one Parquet dataset named after its table below a source
folder.  Reading with the declared schema (never inferred) keeps types stable
however the files were written and lets the scan prune columns and push
filters down.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Point in time the store export was taken; shows before it have been played.
AS_OF = _dt.datetime(2026, 5, 18, 0, 0, 0, tzinfo=_dt.timezone.utc)

PRICE = T.DecimalType(8, 2)
TOTAL = T.DecimalType(10, 2)


def _f(name, dtype, nullable=True, comment=None):
    meta = {"comment": comment} if comment else {}
    return T.StructField(name, dtype, nullable, meta)


SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        _f("movie_id", T.StringType(), False, "Movie key"),
        _f("title", T.StringType(), False, "Title as published"),
        _f("synopsis", T.StringType()),
        _f("genre", T.StringType()),
        _f("rating", T.StringType()),
        _f("runtime_min", T.IntegerType()),
        _f("poster_url", T.StringType()),
    ]),
    "theaters": T.StructType([
        _f("theater_id", T.StringType(), False, "Theater key"),
        _f("name", T.StringType(), False),
        _f("city", T.StringType(), False),
        _f("address", T.StringType()),
    ]),
    "auditoriums": T.StructType([
        _f("auditorium_id", T.StringType(), False, "Screening room key"),
        _f("theater_id", T.StringType(), False),
        _f("name", T.StringType(), False),
        _f("row_count", T.IntegerType(), False),
        _f("seats_per_row", T.IntegerType(), False),
    ]),
    "seats": T.StructType([
        _f("seat_id", T.StringType(), False, "Seat key"),
        _f("auditorium_id", T.StringType(), False),
        _f("row_label", T.StringType(), False),
        _f("seat_number", T.IntegerType(), False),
        _f("seat_type", T.StringType(), False),
    ]),
    "showtimes": T.StructType([
        _f("showtime_id", T.StringType(), False, "Showtime key"),
        _f("movie_id", T.StringType(), False),
        _f("auditorium_id", T.StringType(), False),
        _f("starts_at", T.TimestampType(), False),
        _f("price_standard", PRICE, False),
        _f("price_premium", PRICE, False),
    ]),
    "bookings": T.StructType([
        _f("booking_id", T.StringType(), False, "Booking key"),
        _f("showtime_id", T.StringType(), False),
        _f("customer_name", T.StringType(), False),
        _f("customer_email", T.StringType(), False),
        _f("status", T.StringType(), False),
        _f("total_amount", TOTAL, False),
        _f("created_at", T.TimestampType(), False),
        _f("cancelled_at", T.TimestampType()),
    ]),
    "booking_seats": T.StructType([
        _f("booking_id", T.StringType(), False),
        _f("seat_id", T.StringType(), False),
        _f("showtime_id", T.StringType(), False),
        _f("auditorium_id", T.StringType(), False),
        _f("price", PRICE, False),
    ]),
    "booking_requests": T.StructType([
        _f("request_id", T.LongType(), False, "Assigned in arrival order"),
        _f("requested_at", T.TimestampType(), False),
        _f("showtime_id", T.StringType()),
        _f("seat_ids", T.ArrayType(T.StringType())),
        _f("customer", T.StructType([
            _f("name", T.StringType()),
            _f("email", T.StringType()),
        ])),
        _f("channel", T.StringType()),
    ]),
    "showtime_changes": T.StructType([
        _f("change_id", T.LongType(), False),
        _f("showtime_id", T.StringType(), False),
        _f("movie_id", T.StringType(), False),
        _f("auditorium_id", T.StringType(), False),
        _f("starts_at", T.TimestampType(), False),
        _f("price_standard", PRICE, False),
        _f("price_premium", PRICE, False),
        _f("changed_at", T.TimestampType(), False),
    ]),
    "cancellations": T.StructType([
        _f("booking_id", T.StringType(), False),
        _f("requested_at", T.TimestampType(), False),
        _f("reason", T.StringType()),
    ]),
}

# The seven tables of the booking store, parents before children.
STORE_TABLES = ("movies", "theaters", "auditoriums", "seats", "showtimes",
                "bookings", "booking_seats")
FEEDS = ("booking_requests", "showtime_changes", "cancellations")


def read_schema(name: str) -> T.StructType:
    """Declared schema with every column nullable, as files may break NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata)
                         for f in SCHEMAS[name].fields])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One export read with its declared schema."""
    return spark.read.schema(read_schema(name)).parquet(table_path(source_dir, name))


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """A catalog table, named by parameter (never pasted into SQL text), cast to its schema."""
    df = spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": f"{namespace}.{name}"})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in read_schema(name).fields])


@dataclass
class Store:
    """The store's tables and feeds as DataFrames.

    Built either from a source folder (:meth:`read`) or from DataFrames a caller
    already holds (:meth:`of`), so every operator runs the same on exported
    files, on tables written by an earlier job and on small hand-built frames.
    """

    frames: dict[str, DataFrame] = field(default_factory=dict)
    spark: SparkSession | None = None
    source_dir: str | None = None
    namespace: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Store":
        return cls({}, spark, source_dir)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Store":
        """Tables registered in a catalog as ``<namespace>.<table>`` (e.g. ``cinema.store``)."""
        return cls({}, spark, None, namespace)

    @classmethod
    def of(cls, **frames: DataFrame) -> "Store":
        return cls(dict(frames))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["frames"]
        if name not in frames:
            if self.spark is None:
                raise KeyError(f"table {name} was not given")
            if self.namespace is not None:
                frames[name] = read_catalog_table(self.spark, self.namespace, name)
            else:
                frames[name] = read_table(self.spark, self.source_dir, name)
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Store":
        """A copy where the given tables replace the stored ones."""
        out = Store(dict(self.frames), self.spark, self.source_dir, self.namespace)
        out.frames.update(frames)
        return out
