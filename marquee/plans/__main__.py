"""Run a job from the command line (``python -m marquee.plans`` or spark-submit).

    spark-submit marquee/plans/__main__.py gold-refresh --source s3://exports/day --target s3://gold \\
        [--as-of 2026-05-18T00:00:00+00:00]
    spark-submit marquee/plans/__main__.py load-store --source s3://exports/day --target s3://store
    spark-submit marquee/plans/__main__.py admit --store s3://store --requests s3://incoming \\
        --decisions s3://decisions/run-42
    spark-submit marquee/plans/__main__.py audit --source s3://store --target s3://audit
    spark-submit marquee/plans/__main__.py cancel --source s3://exports/day --target s3://store/next
    spark-submit marquee/plans/__main__.py register --source s3://store --namespace cinema
    spark-submit marquee/plans/__main__.py bucket-sales --namespace cinema --tables s3://versions --buckets 512
    spark-submit marquee/plans/__main__.py change-showtimes --namespace cinema --feeds s3://incoming --tables s3://versions
    spark-submit marquee/plans/__main__.py upsert-catalogue --namespace cinema --delivery s3://delivery --tables s3://versions
    spark-submit marquee/plans/__main__.py daily-update --namespace cinema --feeds s3://incoming --tables s3://versions \\
        --target s3://gold [--as-of 2026-05-18T00:00:00+00:00]

Jobs with ``--namespace`` work on catalog tables and put new versions of them in place.

The session comes from the launcher's configuration (cluster, memory, and the
shared ``spark.checkpoint.dir``); the engine adds its own settings on top.
"""

from __future__ import annotations

import argparse
import datetime as dt

from marquee.plans import admission_job, daily_update, gold_refresh, store_jobs
from marquee.session import build_session
from marquee.sources.store import AS_OF


def _as_of(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee.plans")
    jobs = parser.add_subparsers(dest="job", required=True)
    gold = jobs.add_parser("gold-refresh", help="write the three gold tables")
    gold.add_argument("--source", required=True)
    gold.add_argument("--target", required=True)
    gold.add_argument("--as-of", type=_as_of, default=AS_OF)
    gold.add_argument("--table-prefix", default="gold_")
    load = jobs.add_parser("load-store", help="load the exports into a consistent store")
    load.add_argument("--source", required=True)
    load.add_argument("--target", required=True)
    admit = jobs.add_parser("admit", help="decide booking requests and append the sales")
    admit.add_argument("--store", required=True)
    admit.add_argument("--requests", required=True)
    admit.add_argument("--decisions", required=True)
    audit = jobs.add_parser("audit", help="write the constraint inventory and quarantine")
    audit.add_argument("--source", required=True)
    audit.add_argument("--target", required=True)
    for name, text, options in (
            ("cancel", "cancel bookings on request", ("source", "target")),
            ("register", "register a store's tables in the catalog", ("source", "namespace")),
            ("change-showtimes", "apply the schedule change feed", ("namespace", "feeds", "tables")),
            ("upsert-catalogue", "apply a catalogue delivery", ("namespace", "delivery", "tables")),
            ("daily-update", "changes, cancellations, requests and gold tables", ("namespace", "feeds", "tables", "target"))):
        job = jobs.add_parser(name, help=text)
        for option in options:
            job.add_argument(f"--{option}", required=True)
    job.add_argument("--as-of", type=_as_of, default=AS_OF)
    buckets = jobs.add_parser("bucket-sales", help="keep showtimes and seat sales in buckets by showtime")
    buckets.add_argument("--namespace", required=True)
    buckets.add_argument("--tables", required=True)
    buckets.add_argument("--buckets", type=int, required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"marquee-{args.job}")
    if args.job == "gold-refresh":
        gold_refresh.run(spark, args.source, args.target, args.as_of, args.table_prefix)
    elif args.job == "load-store":
        store_jobs.run_load_booking_store(spark, args.source, args.target).show(truncate=False)
    elif args.job == "admit":
        decisions = admission_job.run(spark, args.store, args.requests, args.decisions)
        decisions.groupBy("outcome").count().show(truncate=False)
    elif args.job == "audit":
        store_jobs.run_audit(spark, args.source, args.target).filter("violations > 0").show(100, False)
    elif args.job == "cancel":
        store_jobs.run_apply_cancellations(spark, args.source, args.target).show(truncate=False)
    elif args.job == "register":
        store_jobs.register_store(spark, args.source, args.namespace)
    elif args.job == "bucket-sales":
        store_jobs.bucket_sales(spark, args.namespace, args.tables, args.buckets)
    elif args.job == "change-showtimes":
        store_jobs.replace_showtimes(spark, args.namespace, args.feeds, args.tables)
    elif args.job == "upsert-catalogue":
        store_jobs.run_upsert_catalogue(spark, args.namespace, args.delivery, args.tables).show(truncate=False)
    elif args.job == "daily-update":
        daily_update.run(spark, args.namespace, args.feeds, args.tables, args.target, args.as_of)


if __name__ == "__main__":
    main()
