"""Plan shape: filters reach the Parquet scan and scans read only the columns used."""

from conftest import data_dir
from marquee.operators import analyst, audit, gold, seatmap


def _physical(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_bookable_showtimes_push_the_time_filter_to_the_scan(spark, capsys):
    plan = _physical(analyst.bookable_showtimes(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(starts_at), GreaterThan(starts_at," in plan


def test_showtimes_per_movie_reads_two_columns(spark, capsys):
    plan = _physical(analyst.showtimes_per_movie(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<movie_id:string>" in plan
    assert "ReadSchema: struct<movie_id:string,title:string>" in plan


def test_occupancy_pre_aggregates_seat_sales_before_the_join(spark, capsys):
    plan = _physical(gold.showtime_occupancy(spark, data_dir("sf0.001")), capsys)
    assert "partial_count" in plan and "synopsis" not in plan


def test_one_seat_map_and_one_booking_reach_the_scans_by_id(spark, capsys):
    for query, key in ((seatmap.seat_map, "showtime_id"), (seatmap.booking_detail, "booking_id")):
        plan = _physical(query(spark, data_dir("sf0.001"), "wanted"), capsys)
        scans = [line for line in plan.splitlines() if "FileScan" in line and key in line]
        assert len(scans) >= 2 and all(f"EqualTo({key},wanted)" in line for line in scans)


def test_repeated_keys_are_found_in_one_scan_of_each_table(spark, capsys):
    plan = _physical(audit.key_violations(spark, data_dir("sf0.001")), capsys)
    assert plan.count("FileScan") == len({table for _, table, _ in audit.KEY_RULES})
