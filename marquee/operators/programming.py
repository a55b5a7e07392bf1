"""What to programme: settled demand over any dimensions, and a movie for every idle room and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import pct
from marquee.operators.analyst import build_idle_room_slots
from marquee.operators.gold import build_demand, build_showtime_occupancy
from marquee.operators.sql_text import AS_OF_SQL, DEMAND_CTE, OCCUPANCY_CTE, pct_sql, slot_sql
from marquee.session import use_utc
from marquee.sources.store import AS_OF, Store

CUBE_DIMENSIONS = ("genre", "city", "day_of_week", "time_slot")


def build_demand_cube(occupancy: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Settled demand for every subset of ``dimensions``, text or date columns of the occupancy table.

    ``grouped_by`` names the subset a row belongs to; the other dimensions are null there.
    Showtimes are first added up to the finest groups, so only those are repeated for
    every subset.
    """
    finest = occupancy.filter("is_settled").groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("showtimes_offered"), F.sum("capacity").alias("seats_offered"),
        F.sum("seats_sold").alias("seats_sold"), F.count_if("is_sellout").alias("sellouts"),
        F.sum("revenue").alias("revenue"))
    sums = ["showtimes_offered", "seats_offered", "seats_sold", "sellouts"]
    cells = finest.cube(*dimensions).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    # The first dimension has the highest bit, set where it is left out.
    inside = [F.when(F.col("left_out").bitwiseAND(F.lit(1 << n)) == 0, F.lit(d))
              for n, d in zip(reversed(range(len(dimensions))), dimensions)]
    return cells.select(
        F.concat_ws(",", *inside).alias("grouped_by"), *dimensions, *sums,
        pct("seats_sold", "seats_offered").alias("occupancy_pct"),
        pct("sellouts", "showtimes_offered").alias("sellout_rate"), "revenue")


def demand_cube(spark: SparkSession, source_dir: str, as_of=AS_OF,
                dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Settled demand rolled up over every combination of the dimensions."""
    use_utc(spark)
    return build_demand_cube(build_showtime_occupancy(Store.read(spark, source_dir), as_of), dimensions)


def build_idle_slot_programme(store: Store, as_of=AS_OF, min_showtimes: int = 3) -> DataFrame:
    """For every idle room and slot of the coming week, the movie that sold best in that theater and slot.

    Movies with fewer than ``min_showtimes`` settled shows there are no proof of demand.
    A room and slot without a candidate keeps its row.
    """
    highest_first = lambda c: F.coalesce(-F.col(c), F.lit(float("inf")))
    proposal = ["movie_id", "title", "showtimes_offered", "occupancy_pct", "sellout_rate", "revenue_per_showtime"]
    best = (build_demand(build_showtime_occupancy(store, as_of)).filter(F.col("showtimes_offered") >= min_showtimes)
            .groupBy("theater_id", "time_slot").agg(F.min(F.struct(
                highest_first("occupancy_pct").alias("a"), highest_first("sellout_rate").alias("b"), *proposal)).alias("best")))
    capacity = store.auditoriums.select("auditorium_id", (F.col("row_count") * F.col("seats_per_row")).alias("capacity"))
    return (build_idle_room_slots(store, as_of).filter("is_idle").join(capacity, "auditorium_id")
            .join(best, ["theater_id", "time_slot"], "left")
            .select("auditorium_id", "time_slot", "theater_id", "capacity", *[f"best.{c}" for c in proposal]))


def idle_slot_programme(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """What to show in every idle room and slot of the coming week."""
    use_utc(spark)
    return build_idle_slot_programme(Store.read(spark, source_dir), as_of)


# --- The same results stated as plain SQL (DuckDB), for tests -------------------------------

DEMAND_CUBE_SQL = f"""
WITH {OCCUPANCY_CTE},
c AS (
  SELECT concat_ws(',', CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                   CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END,
                   CASE WHEN grouping(time_slot) = 0 THEN 'time_slot' END) AS grouped_by,
         genre, city, day_of_week, time_slot, count(*) AS showtimes_offered,
         CAST(sum(capacity) AS BIGINT) AS seats_offered, CAST(sum(seats_sold) AS BIGINT) AS seats_sold,
         count(*) FILTER (WHERE is_sellout) AS sellouts, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM occ WHERE is_settled GROUP BY CUBE (genre, city, day_of_week, time_slot))
SELECT grouped_by, genre, city, day_of_week, time_slot, showtimes_offered, seats_offered, seats_sold, sellouts,
       {pct_sql('seats_sold', 'seats_offered')} AS occupancy_pct,
       {pct_sql('sellouts', 'showtimes_offered')} AS sellout_rate, revenue
FROM c"""

IDLE_SLOT_PROGRAMME_SQL = f"""
WITH {DEMAND_CTE},
idle AS (
  SELECT a.auditorium_id, z.time_slot, a.theater_id, a.row_count * a.seats_per_row AS capacity
  FROM auditoriums a JOIN theaters t ON t.theater_id = a.theater_id
  CROSS JOIN (SELECT unnest(['matinee', 'afternoon', 'evening', 'late']) AS time_slot) z
  WHERE NOT EXISTS (
    SELECT 1 FROM showtimes s WHERE s.auditorium_id = a.auditorium_id AND {slot_sql('s.starts_at')} = z.time_slot
      AND s.starts_at >= {AS_OF_SQL} AND s.starts_at < {AS_OF_SQL} + INTERVAL 7 DAY)),
best AS (
  SELECT DISTINCT ON (theater_id, time_slot) * FROM demand WHERE showtimes_offered >= 3
  ORDER BY theater_id, time_slot, occupancy_pct DESC NULLS LAST, sellout_rate DESC NULLS LAST, movie_id)
SELECT i.auditorium_id, i.time_slot, i.theater_id, i.capacity, b.movie_id, b.title, b.showtimes_offered,
       b.occupancy_pct, b.sellout_rate, b.revenue_per_showtime
FROM idle i LEFT JOIN best b ON b.theater_id = i.theater_id AND b.time_slot = i.time_slot"""
