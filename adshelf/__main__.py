"""Command line: run the daily work against a store, or any report.

    python -m adshelf daily --tables DIR --store PATH [--run-date YYYY-MM-DD] [--k 20]
    python -m adshelf backfill --tables DIR --store PATH --first YYYY-MM-DD --last YYYY-MM-DD
    python -m adshelf catch-up --tables DIR --store PATH --first YYYY-MM-DD --last YYYY-MM-DD
    python -m adshelf load-staged --tables DIR --store PATH
    python -m adshelf report NAME --tables DIR [--output PATH] [--show N]
    python -m adshelf list

``--tables`` is a folder of Parquet tables named after the tables they hold.
``daily``, ``backfill``, ``catch-up`` and ``load-staged`` update the store at
``--store`` in place (creating it if absent). ``report`` runs one of the jobs in
``adshelf.plans.jobs`` and writes its result as Parquet to ``--output`` (a new
folder; an existing one is an error) or shows its first rows. Spark settings come from ``spark-submit`` or the environment;
without a master, a local session is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from adshelf.plans import jobs
from adshelf.plans.daily import backfill_recommendations, catch_up_runs, daily_recommendations, next_run_date
from adshelf.plans.loading import load_staged_scores
from adshelf.schemas import DEFAULT_K
from adshelf.session import build_session
from adshelf.sources.tables import read_table


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def report_names() -> list[str]:
    """Names accepted by ``report``: every job in ``adshelf.plans.jobs``."""
    return sorted(n.removesuffix("_job") for n in dir(jobs) if n.endswith("_job"))


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adshelf", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "catch-up", "load-staged"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--store", required=True)
        p.add_argument("--k", type=int, default=DEFAULT_K)
        if name == "daily":
            p.add_argument("--run-date", type=_day)
        if name in ("backfill", "catch-up"):
            p.add_argument("--first", type=_day, required=True)
            p.add_argument("--last", type=_day, required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output")
    rep.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)

    if args.command == "list":
        print("\n".join(report_names()))
        return
    spark = _session()
    if args.command == "report":
        result = getattr(jobs, f"{args.name}_job")(spark, args.tables)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return
    if args.command == "load-staged":
        load_staged_scores(spark, read_table(spark, args.tables, "staged_scores"), args.store)
        return
    logs = [read_table(spark, args.tables, t) for t in ("ads_views", "product_views", "advertiser_ids")]
    if args.command == "daily":
        run_date = args.run_date or next_run_date(spark, args.store)
        daily_recommendations(spark, *logs, args.store, run_date, args.k)
    elif args.command == "backfill":
        backfill_recommendations(spark, *logs, args.store, args.first, args.last, args.k)
    else:
        catch_up_runs(spark, *logs, args.store, args.first, args.last, args.k)


if __name__ == "__main__":
    main()
