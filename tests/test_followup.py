"""Refund exposure, seat heatmap, late bookings and change notices against their SQL statements."""

import pytest

from conftest import assert_same, data_dir, duck
from marquee.operators import followup


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["refund_exposure", "seat_heatmap", "no_show_candidates", "schedule_change_notices"])
def test_matches_sql_statement(spark, folder, name):
    source = data_dir(folder)
    assert_same(getattr(followup, name)(spark, source), duck(source), getattr(followup, name.upper() + "_SQL"))
