"""Alerts for lists that never came, raised while the store fills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.operators.activity import active_list
from adshelf.schemas import MISSING_LIST_ALERTS, MODELS
from adshelf.session import unique_path
from adshelf.sources.versions import announce, newest_publication, read_partitions, remove_folder, write_version
from adshelf.streaming.jobs import run_until_caught_up


def finished_days(dates: list[dt.date], first_day: dt.date, last_day: dt.date | None) -> list[tuple[dt.date, dt.date]]:
    """Each day from ``first_day`` to ``last_day`` that is before the newest of ``dates``, with
    the earliest of ``dates`` after it. ``dates`` are in order."""
    until = dates[-1] - dt.timedelta(days=1)
    days = (min(until, last_day) if last_day else until) - first_day
    over = [first_day + dt.timedelta(days=i) for i in range(days.days + 1)]
    return [(day, next(d for d in dates if d > day)) for day in over]


def missing_on(days: list[tuple[dt.date, dt.date]], lists: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """One alert for each active advertiser, model and day of ``days`` without a row in ``lists``."""
    cases = [
        F.struct(F.lit(m).alias("model"), F.lit(day).alias("day"), F.lit(noticed).alias("noticed"))
        for day, noticed in days
        for m in MODELS
    ]
    wanted = active_list(advertiser_ids).distinct().select("advertiser_id", F.inline(F.array(*cases)))
    return wanted.join(lists.withColumnRenamed("date", "day"), ["advertiser_id", "model", "day"], "left_anti")


def alert_missing_lists(
    spark: SparkSession,
    lists: DataFrame,
    advertiser_ids: DataFrame,
    path: str,
    first_day: dt.date,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Follow the stored lists as they arrive in date order, and report every active advertiser
    that got no list from a model on a day that is over. Returns all alerts so far.

    A day is over once a row with a later date arrives; its alerts are published with the
    micro-batch that brings this row. ``noticed`` is the earliest such date. Rows that come
    after their day was over don't take its alerts back, and rows without a date are skipped.

    Only the lists of the newest day are remembered between micro-batches. They are published
    together with the alerts, and a micro-batch that was published before a stop is skipped
    when it comes again, so each missed day is reported once. The stream's checkpoint lies
    beside the alerts in ``path``.
    """
    alerts = f"{path}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        old = newest_publication(spark, alerts)
        known = old["notes"]
        if known.get("micro_batch", -1) >= batch_id:
            return
        # The stream's own session gives every shuffle its full number of partitions, and so writes as
        # many files, however few rows there are. The caller's session works on stored rows instead.
        arrived = unique_path(path, "arrived")
        rows = batch.select("advertiser_id", "model", "date").where(F.col("date").isNotNull())
        try:
            rows.write.parquet(arrived)
            came = spark.read.schema(rows.schema).parquet(arrived)
            since = first_day
            if known:
                newest = dt.date.fromisoformat(known["day"])
                came = came.where(F.col("date") >= F.lit(newest)).unionByName(spark.read.parquet(known["lists"]))
                since = max(since, newest)
            dates = sorted(r.date for r in came.select("date").distinct().collect())
            if not dates:
                return
            days = finished_days(dates, since, last_day)
            over = came.where(F.col("date") < F.lit(dates[-1]))
            fresh = write_version(missing_on(days, over, advertiser_ids), alerts, "day") if days else {}
            open_lists = unique_path(path, "newest_day")
            came.where(F.col("date") == F.lit(dates[-1])).distinct().write.parquet(open_lists)
            notes = {"micro_batch": batch_id, "day": dates[-1].isoformat(), "lists": open_lists}
            announce(spark, alerts, old["number"] + 1, old["partitions"] | fresh, notes)
        finally:
            remove_folder(spark, arrived)

    run_until_caught_up(lists, f"{path}/checkpoint", on_batch, "append")
    return read_partitions(spark, alerts, MISSING_LIST_ALERTS, "day")
