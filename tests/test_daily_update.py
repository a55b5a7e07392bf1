"""The daily run and catalogue upserts over a store registered in the catalog."""

import os

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from marquee.operators import catalogue
from marquee.plans import store_jobs
from marquee.sources.store import SCHEMAS, Store, read_schema


def test_delivery_changes_only_what_it_may(spark, scratch_dir):
    source, delivery = data_dir("sf0.001"), os.path.join(scratch_dir, "delivery")
    exports = Store.read(spark, source)
    seat, movie = exports.seats.filter("seat_type = 'standard'").first(), exports.movies.orderBy("movie_id").first()
    rows = {"seats": [(seat.seat_id, "elsewhere", "Z", 99, "accessible"), ("new", "r", "A", 1, "standard")],
            "movies": [(movie.movie_id, movie.title, None, None, None, 77, None)], "theaters": [], "auditoriums": []}
    for table, values in rows.items():
        spark.createDataFrame(values, read_schema(table)).write.parquet(os.path.join(delivery, f"{table}.parquet"))
    store_jobs.register_store(spark, source, "t_catalogue")
    run = lambda: {(r.table_name, r.action): r["count"] for r in store_jobs.run_upsert_catalogue(
        spark, "t_catalogue", delivery, os.path.join(scratch_dir, "tables")).collect()}
    first = run()
    assert (first[("seats", "inserted")], first[("seats", "updated")], first[("movies", "updated")]) == (1, 1, 1)
    store = Store.from_catalog(spark, "t_catalogue")
    assert tuple(store.seats.filter(F.col("seat_id") == seat.seat_id).first()) == (*tuple(seat)[:4], "accessible")
    assert tuple(store.movies.filter(F.col("movie_id") == movie.movie_id).first()) == rows["movies"][0]
    assert store.theaters.count() == exports.theaters.count()
    assert {action for _, action in run()} == {"unchanged"}
    assert set(catalogue.CHANGEABLE["seats"]) < set(SCHEMAS["seats"].fieldNames())


def test_change_feed_replaces_the_showtimes(spark, scratch_dir):
    source = data_dir("sf0.001")
    store_jobs.register_store(spark, source, "t_changes")
    store_jobs.replace_showtimes(spark, "t_changes", source, scratch_dir)
    store = Store.read(spark, source)
    expected = store_jobs.maintenance.build_apply_showtime_changes(store.showtimes, store.showtime_changes)
    assert rows_of(Store.from_catalog(spark, "t_changes").showtimes) == rows_of(expected)
