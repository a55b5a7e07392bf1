"""Store versions, the change feed between them, and requests that are decided only once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from marquee.operators import gold
from marquee.plans import  versions
from marquee.sources.store import AS_OF, STORE_TABLES, Store


def test_versions_repeat_old_reports(spark, scratch_dir):
    source = Store.read(spark, data_dir("sf0.001"))
    folder, day = f"{scratch_dir}/store", dt.timedelta(days=1)
    runs = (AS_OF, AS_OF + day, AS_OF + 15 * day)
    versions.create(spark, folder, source)
    report = lambda at=None: rows_of(gold.build_showtime_occupancy(versions.read_store(spark, folder, at)[0]))
    reports, since = [report()], AS_OF - 999 * day
    for at in runs:
        feeds = {n: source.table(n).where((F.col(c) >= F.lit(since)) & (F.col(c) < F.lit(at))) for n, c in versions.STAMPS.items()}
        versions.advance(spark, folder, Store.of(**feeds), at)
        reports.append(report())
        since = at
    moments = [AS_OF - day, AS_OF, AS_OF + 14 * day, AS_OF + 15 * day]
    assert [report(at) for at in moments] == reports
    history = versions.history(versions.read_log(spark, folder)).collect()
    for name in STORE_TABLES:
        own = sorted((r for r in history if r.table_name == name), key=lambda r: r.version)
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert own[0].valid_from is None and own[-1].valid_to is None
        assert [r.valid_to for r in own[:-1]] == [r.valid_from for r in own[1:]]
        assert own[-1].row_count == versions.read_store(spark, folder)[0].table(name).count()
    assert len([r for r in history if r.table_name == "booking_seats"]) > 2
    assert len([r for r in history if r.table_name == "movies"]) == 1
    assert rows_of(versions.store_version_history(spark, data_dir("sf0.001"))) == rows_of(versions.history(versions.read_log(spark, folder)))
    with pytest.raises(FileExistsError):
        versions._append_log(spark, folder, 2, [])


GOLD = ("showtime_occupancy", "revenue_by_day", "demand_by_movie_theater_slot")
