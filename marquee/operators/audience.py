"""How many different customers each part of the programme reaches.

Counts of customers don't add up: one person may see films of several genres.  Sets of
customers do, so each finest group keeps its set as bitmaps, and every coarser level is the
union of those.  Customers who see the same things get neighbouring numbers, so that most
bitmaps of a group are either well filled or absent.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import trim_space
from marquee.operators.gold import build_showtime_occupancy
from marquee.operators.maintenance import unique_bookings
from marquee.operators.programming import CUBE_DIMENSIONS
from marquee.operators.sql_text import OCCUPANCY_CTE
from marquee.session import durable, use_utc
from marquee.sources.store import Store


def build_audience_cube(occupancy: DataFrame, bookings: DataFrame,
                        dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Different customers and their confirmed bookings for every subset of ``dimensions``.

    Dimensions are text or date columns of the occupancy table.  ``grouped_by`` names the
    subset a row belongs to; the other dimensions are null there.
    """
    made = (unique_bookings(bookings).where("status = 'CONFIRMED'")
            .select("showtime_id", F.lower(trim_space("customer_email")).alias("email_key")).where("email_key <> ''"))
    finest = durable(made.join(occupancy.select("showtime_id", *dimensions), "showtime_id")
                     .groupBy(*dimensions, "email_key").agg(F.count("*").alias("bookings")))
    numbers = durable(finest.groupBy("email_key").agg(F.min(F.struct(*dimensions, F.lit(0))).alias("home"))
                      .repartitionByRange("home").sortWithinPartitions("home")
                      .select("email_key", F.monotonically_increasing_id().alias("number")))
    sets = finest.join(numbers, "email_key").groupBy(*dimensions, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"), F.sum("bookings").alias("bookings"))
    subsets = [subset for n in range(len(dimensions) + 1) for subset in combinations(dimensions, n)]
    levels = sets.groupingSets([[F.col("bucket"), *map(F.col, subset)] for subset in subsets], "bucket", *dimensions).agg(
        F.grouping_id().alias("left_out"), F.bitmap_or_agg("customers").alias("customers"), F.sum("bookings").alias("bookings"))
    # The first dimension has the highest bit, set where it is left out.
    inside = [F.when(F.col("left_out").bitwiseAND(F.lit(1 << n)) == 0, F.lit(d))
              for n, d in zip(reversed(range(len(dimensions))), dimensions)]
    return (levels.groupBy(F.concat_ws(",", *inside).alias("grouped_by"), *dimensions)
            .agg(F.sum(F.bitmap_count("customers")).alias("customers"), F.sum("bookings").alias("bookings")))


def audience_cube(spark: SparkSession, source_dir: str, dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Different customers and bookings by genre, city, weekday and time slot, at every level of detail."""
    use_utc(spark)
    store = Store.read(spark, source_dir)
    return build_audience_cube(build_showtime_occupancy(store), store.bookings, dimensions)


# --- The same result stated as plain SQL (DuckDB), for tests -------------------------------

AUDIENCE_CUBE_SQL = f"""
WITH {OCCUPANCY_CTE},
b AS (SELECT DISTINCT ON (booking_id) * FROM bookings),
r AS (SELECT o.genre, o.city, o.day_of_week, o.time_slot, lower(regexp_replace(b.customer_email, '^\\s+|\\s+$', '', 'g')) AS email_key
      FROM b JOIN occ o ON o.showtime_id = b.showtime_id WHERE b.status = 'CONFIRMED')
SELECT concat_ws(',', CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END,
                 CASE WHEN grouping(time_slot) = 0 THEN 'time_slot' END) AS grouped_by,
       genre, city, day_of_week, time_slot, count(DISTINCT email_key) AS customers, count(*) AS bookings
FROM r WHERE email_key <> '' GROUP BY CUBE (genre, city, day_of_week, time_slot)"""
