"""Demand over any dimensions and the programme of idle slots."""

import pytest

from conftest import assert_same, data_dir, duck
from marquee.operators import gold, programming


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["demand_cube", "idle_slot_programme"])
def test_matches_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(programming, name)(spark, source), duck(source), getattr(programming, name.upper() + "_SQL"))


def test_every_subset_of_chosen_dimensions_has_the_same_totals(spark):
    cube = programming.demand_cube(spark, data_dir("sf0.001"), dimensions=("show_date", "title"))
    totals = cube.groupBy("grouped_by").agg({"seats_sold": "sum", "showtimes_offered": "sum", "revenue": "sum"}).collect()
    assert {r.grouped_by for r in totals} == {"", "show_date", "title", "show_date,title"}
    assert len({tuple(r)[1:] for r in totals}) == 1
    settled = gold.showtime_occupancy(spark, data_dir("sf0.001")).filter("is_settled").count()
    assert cube.filter("grouped_by = ''").first().showtimes_offered == settled
