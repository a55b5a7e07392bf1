"""Free seats from two streams: in any order, in any split, and across restarts."""

import os

import pytest

from conftest import assert_same, data_dir, duck
from marquee.sources.store import Store
from marquee.streaming import availability
from test_streaming import _arrive, _split_export


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, folder):
    assert_same(availability.live_seat_availability(spark, data_dir(folder)), duck(data_dir(folder)),
                availability.LIVE_SEAT_AVAILABILITY_SQL)


@pytest.mark.parametrize("first", ["booking_seats", "cancellations"])
def test_either_stream_may_come_first(spark, scratch_dir, first):
    source, sink = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    arriving = {table: _split_export(data_dir("odd"), table, source, 2) for table in ("booking_seats", "cancellations")}
    for other in ("seats", "showtimes"):
        os.symlink(os.path.join(data_dir("odd"), f"{other}.parquet"), os.path.join(source, f"{other}.parquet"))
    for table in sorted(arriving, key=lambda name: name != first):
        _arrive(arriving[table], 2)
        availability.start_seat_availability(spark, source, sink, os.path.join(scratch_dir, "state"),
                                             max_files_per_trigger=1).awaitTermination()
    assert_same(availability.seat_availability(spark, Store.read(spark, source), sink), duck(data_dir("odd")),
                availability.LIVE_SEAT_AVAILABILITY_SQL)
