"""Demand model: planted factors are recovered; the fit predicts held-out shows."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.operators import demand
from marquee.operators.gold import build_showtime_occupancy
from marquee.sources.store import Store

# Made-up factors, planted in made-up showtimes for the round trip.
MOVIES = {"m1": 0.62, "m2": 0.37, "m3": 0.11}
THEATERS = {"t1": 1.0, "t2": 0.71}
SLOTS = {"matinee": 0.33, "evening": 1.0, "late": 0.68}
WEEKEND = 1.4
HOUR = {"matinee": 11, "evening": 19, "late": 22}


def test_round_trip_recovers_planted_factors(spark):
    rows = []
    for (m, fm), (t, ft), (s, fs), day in itertools.product(
            MOVIES.items(), THEATERS.items(), SLOTS.items(), [4, 7]):   # 2026-05-04 Monday, 05-07... see below
        start = dt.datetime(2026, 5, day, HOUR[s], tzinfo=dt.timezone.utc)
        weekend = start.weekday() in (4, 5, 6)
        capacity = 1_000_000
        sold = round(capacity * fm * ft * fs * (WEEKEND if weekend else 1.0))
        rows.append((m, t, s, start, capacity, sold, True))
    occ = spark.createDataFrame(
        rows, "movie_id string, theater_id string, time_slot string, starts_at timestamp, "
              "capacity int, seats_sold long, is_settled boolean")
    assert occ.filter(F.dayofweek("starts_at").isin(1, 6, 7)).count() == 0
    # 2026-05-04 and 05-07 are a Monday and a Thursday: add the same cells on Saturday 05-09.
    weekend_rows = [(m, t, s, st.replace(day=9), cap, round(sold * WEEKEND), True)
                    for m, t, s, st, cap, sold, _ in rows if st.day == 4]
    occ = occ.unionByName(spark.createDataFrame(weekend_rows, occ.schema))
    got = {(r.dimension, r.level): r.factor for r in demand.build_fit_demand_factors(occ).collect()}
    expected = {**{("movie", k): v for k, v in MOVIES.items()}, **{("theater", k): v for k, v in THEATERS.items()},
                **{("time_slot", k): v for k, v in SLOTS.items()},
                ("weekend", "weekday"): 1.0, ("weekend", "weekend"): WEEKEND}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-4), key


def _deviance(rows):
    """Poisson deviance of predicted seat counts."""
    total = 0.0
    for sold, mu in rows:
        mu = max(mu, 1e-9)
        total += 2 * ((sold * math.log(sold / mu) if sold > 0 else 0.0) - (sold - mu))
    return total


def test_fitted_model_predicts_held_out_shows(spark):
    occ = build_showtime_occupancy(Store.read(spark, data_dir("sf0.1")))
    settled = occ.filter("is_settled AND capacity > 0")
    hashed = F.abs(F.hash("showtime_id")) % 5
    train, test = settled.filter(hashed != 0), settled.filter(hashed == 0)
    factors = demand.build_fit_demand_factors(train)
    scored = demand.build_demand_expectation(test, factors).filter("expected_final_pct IS NOT NULL")
    pairs = scored.join(test.select("showtime_id", "seats_sold", "capacity"), "showtime_id").select(
        "seats_sold", (F.col("capacity") * F.col("expected_final_pct") / 100).alias("mu"), "capacity").collect()
    assert len(pairs) > 100
    rate = sum(p.seats_sold for p in pairs) / sum(p.capacity for p in pairs)
    model = _deviance([(p.seats_sold, p.mu) for p in pairs])
    baseline = _deviance([(p.seats_sold, rate * p.capacity) for p in pairs])
    assert model < 0.6 * baseline


def test_fit_settles_where_a_slot_sold_nothing_for_one_movie(spark, monkeypatch):
    """Another movie is shown only in that slot: without a prior its factor would grow for ever."""
    cells = spark.createDataFrame([("m1", "t", "evening", "weekday", 50.0, 100.0, 1), ("m1", "t", "late", "weekday", 0.0, 100.0, 1),
                                   ("m2", "t", "late", "weekday", 30.0, 100.0, 1)],
                                  "movie_id string, theater_id string, time_slot string, weekend string, sold double, offered double, showtimes int")
    written = []
    save = demand.durable
    monkeypatch.setattr(demand, "durable", lambda df: written.append(1) or save(df))
    factors = {r[0]: r[1] for d, df in demand.fit_factors(cells).items() if d in ("movie_id", "time_slot") for r in df.collect()}
    assert len(written) <= 30 * len(demand.DIMENSIONS)
    assert factors["m1"] * factors["late"] < factors["m2"] * factors["late"] < factors["m1"] * factors["evening"]
