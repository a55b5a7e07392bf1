"""Demand model: fit multiplicative factors to settled sales, score every showtime.

Seats sold by a settled showtime are modelled as Poisson with mean

    capacity x movie x theater x slot x weekend

and fitted by iterative proportional fitting (each sweep sets one factor per
level to sold / expected-without-it).  A small prior draws levels with few
seats towards average demand; without it, factors of levels that sold nothing, and of those
met only there, would run away from each other without end.  The data are first reduced to cells — one row per
(movie, theater, slot, weekend) with summed seats — so every sweep is a few
small aggregations however many showtimes there are.  Factors are reported
relative to the strongest theater, the best slot and weekdays, so a movie's
factor reads as its expected share of the house in the best slot of the
strongest theater on a weekday.

The expectation for a showtime multiplies its factors; an upcoming showtime
is further scaled by the share of final sales usually made by its days ahead
(the lead-time selling curve).  No expectation exceeds a full house, and a
showtime with a level that no settled showtime had has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import ts_literal, weekend_flag
from marquee.operators.analyst import sold_share
from marquee.operators.gold import build_showtime_occupancy
from marquee.session import durable, use_utc
from marquee.sources.store import AS_OF, Store

DIMENSIONS = ("movie_id", "theater_id", "time_slot", "weekend")
# The fit has settled when a sweep moves no cell's expected occupancy by more than this share of the house.
TOLERANCE = 5e-4
# Every level counts as if this many more seats had been expected, and sold, at average demand.
PRIOR_SEATS = 10.0


def with_weekend(occupancy: DataFrame) -> DataFrame:
    return occupancy.withColumn("weekend", F.when(weekend_flag("starts_at"), "weekend").otherwise("weekday"))


def demand_cells(occupancy: DataFrame) -> DataFrame:
    """Settled seats sold and offered per (movie, theater, slot, weekend)."""
    return (with_weekend(occupancy.filter(F.col("is_settled") & (F.col("capacity") > 0)))
            .groupBy(*DIMENSIONS).agg(F.sum("seats_sold").cast("double").alias("sold"),
                                      F.sum("capacity").cast("double").alias("offered"),
                                      F.count(F.lit(1)).alias("showtimes")))


def fit_factors(cells: DataFrame) -> dict[str, DataFrame]:
    """Factors per level of each dimension (unnormalised) of saved ``cells``, relative to average demand."""
    total = cells.agg(F.sum("sold").alias("sold"), F.sum("offered").alias("offered")).first()
    average = (total.sold or 0.0) / (total.offered or 1.0)
    factors = {d: cells.select(d).distinct().withColumn("f_" + d, F.lit(1.0)) for d in DIMENSIONS}
    product = lambda columns: reduce(lambda a, b: a * b, [F.col(c) for c in columns], F.lit(average))
    change = float("inf")
    while change > TOLERANCE:
        for d in DIMENSIONS:
            joined = reduce(lambda df, o: df.join(factors[o].select(o, "f_" + o), o), DIMENSIONS, cells)
            exposure = F.col("offered") * product("f_" + o for o in DIMENSIONS if o != d)
            factors[d] = durable(joined.groupBy(d).agg(
                ((F.sum("sold") + PRIOR_SEATS) / (F.sum(exposure) + PRIOR_SEATS)).alias("f_" + d),
                F.first("f_" + d).alias("old_" + d)))
        joined = reduce(lambda df, o: df.join(factors[o], o), DIMENSIONS, cells)
        moved = F.abs(product("f_" + d for d in DIMENSIONS) - product("old_" + d for d in DIMENSIONS))
        change = joined.agg(F.max(moved)).first()[0] or 0.0
    average_into_movies = factors["movie_id"].withColumn("f_movie_id", F.col("f_movie_id") * average)
    return {**factors, "movie_id": average_into_movies}


def normalise(factors: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Theater, slot and weekend relative to their best level (weekday = 1); scale into movies.

    The reference levels are single numbers, fetched as such.
    """
    refs = {d: factors[d].agg(F.max("f_" + d)).first()[0] for d in ("theater_id", "time_slot")}
    refs["weekend"] = (factors["weekend"].filter(F.col("weekend") == "weekday")
                       .agg(F.max("f_weekend")).first()[0])
    refs = {d: (r if r else 1.0) for d, r in refs.items()}
    out = {d: factors[d].select(d, (F.col("f_" + d) / F.lit(r)).alias("f_" + d)) for d, r in refs.items()}
    scale = 1.0
    for r in refs.values():
        scale *= r
    out["movie_id"] = factors["movie_id"].select("movie_id", (F.col("f_movie_id") * F.lit(scale)).alias("f_movie_id"))
    return out


def build_fit_demand_factors(occupancy: DataFrame) -> DataFrame:
    """One row per dimension level: its factor and the settled sales behind it."""
    cells = durable(demand_cells(occupancy))
    factors = normalise(fit_factors(cells))
    parts = []
    for d in DIMENSIONS:
        support = cells.groupBy(d).agg(F.sum("showtimes").alias("showtimes"),
                                       F.sum("sold").cast("bigint").alias("seats_sold"),
                                       F.sum("offered").cast("bigint").alias("seats_offered"))
        parts.append(factors[d].join(support, d).select(
            F.lit(d.replace("_id", "")).alias("dimension"), F.col(d).cast("string").alias("level"),
            F.col("f_" + d).alias("factor"), "showtimes", "seats_sold", "seats_offered"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def fit_demand_factors(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Multiplicative demand factors per movie, theater, time slot and weekend."""
    use_utc(spark)
    return build_fit_demand_factors(build_showtime_occupancy(Store.read(spark, source_dir), as_of))


def build_demand_expectation(occupancy: DataFrame, factors: DataFrame, as_of=AS_OF) -> DataFrame:
    """Expected and actual occupancy of every showtime from the fitted factors."""
    f = {d: factors.filter(F.col("dimension") == d.replace("_id", ""))
         .select(F.col("level").alias(d), F.col("factor").alias("f_" + d)) for d in DIMENSIONS}
    rows = reduce(lambda df, d: df.join(f[d], d, "left"), DIMENSIONS, with_weekend(occupancy))
    final = F.col("f_movie_id") * F.col("f_theater_id") * F.col("f_time_slot") * F.col("f_weekend")
    days_ahead = F.datediff("show_date", F.to_date(ts_literal(as_of)))
    lead = F.when(F.col("is_settled"), F.lit(1.0)).otherwise(sold_share(days_ahead))
    at_most_full = lambda share: F.when(share > 1, 1.0).otherwise(share)
    expected = at_most_full(final * lead)
    return rows.select(
        "showtime_id", "movie_id", "theater_id", "time_slot", F.col("weekend") == "weekend",
        "is_settled", F.when(~F.col("is_settled"), days_ahead).cast("int").alias("days_ahead"),
        F.round(100 * at_most_full(final), 1).alias("expected_final_pct"),
        lead.alias("lead_share"),
        F.round(100 * expected, 1).alias("expected_pct"),
        "occupancy_pct",
        F.round(F.col("occupancy_pct") - 100 * expected, 1).alias("gap_pct"),
    ).withColumnRenamed("(weekend = weekend)", "is_weekend")


def demand_expectation(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Expected occupancy per showtime from the fitted demand model, beside actual sales."""
    use_utc(spark)
    occupancy = durable(build_showtime_occupancy(Store.read(spark, source_dir), as_of))
    factors = durable(build_fit_demand_factors(occupancy))
    return build_demand_expectation(occupancy, factors, as_of)
