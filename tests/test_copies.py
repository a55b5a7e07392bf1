"""Copies of rows and rows that a small table names are found without a shuffle of the large table."""

from conftest import data_dir
from marquee.plans import versions
from marquee.sources.store import Store


def test_first_version_of_the_store_shuffles_only_rows_that_may_be_copies(spark, scratch_dir, monkeypatch):
    plans = {}
    monkeypatch.setattr(versions, "commit", lambda spark, folder, tables: plans.update(
        {name: df._jdf.queryExecution().executedPlan().toString() for name, df in tables.items()}))
    versions.create(spark, scratch_dir, Store.read(spark, data_dir("sf0.001")))
    for name in ("bookings", "booking_seats"):
        kept = next(line for line in plans[name].splitlines() if "LeftAnti" in line)
        assert "BroadcastHashJoin" in kept
