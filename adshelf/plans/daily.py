"""The daily run, backfill and catch-up.

One daily run is one lazy plan: quarantine the log rows that can never be stored,
semi-join both logs to the active list, score, cut the top k per advertiser,
round, union the two models and upsert the dated lists into the store. The logs
are never filtered by date: the run date is only the label of the lists, so
unchanged logs give the same lists on every day.

That is why backfill and catch-up score the logs **once** and then apply one
labelled upsert per day, in date order: each day's work after the first is a
small stamp-and-merge of at most ``2 * k`` rows per advertiser, not a rescoring of
the logs. Every completed day is appended to a run log kept inside the store
folder, so a backfill that stops continues after its last completed day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from adshelf.functions import next_day_label
from adshelf.operators.activity import quarantine_log_rows, storable
from adshelf.operators.scoring import lists_from_scores, run_lists
from adshelf.schemas import DEFAULT_K
from adshelf.session import checkpoint_root, new_work_dir, unique_path
from adshelf.sources.store import STORE_COLUMNS, check_constraints, read_store, upsert

log = logging.getLogger(__name__)

RUN_LOG = "_runs"
RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("label", DateType(), True),
        StructField("finished_at", TimestampType(), False),
    ]
)


def write_quarantine(ads_views: DataFrame, product_views: DataFrame, work: str) -> str:
    """Write the log rows that can never be stored (NULL or over-long IDs) to a new
    quarantine folder inside ``work``; returns its path."""
    path = unique_path(work, "quarantine")
    quarantine_log_rows(ads_views, product_views).write.parquet(path)
    return path


def score_lists(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Both models' lists in store layout with a NULL date, checkpointed so that
    every labelled upsert reuses them instead of rescoring the logs, and checked
    once against the store's constraints (stamping a date cannot break them)."""
    checkpoint_root(ads_views.sparkSession)
    lists = run_lists(storable(ads_views), storable(product_views), advertiser_ids, None, k)
    lists = lists.checkpoint(eager=True)
    check_constraints(lists.withColumn("date", F.lit(dt.date(2000, 1, 1))))
    return lists


def stamp(lists: DataFrame, label: dt.date) -> DataFrame:
    """The scored lists labelled with one run date."""
    return lists.withColumn("date", F.lit(label).cast("date")).select(STORE_COLUMNS)


def daily_recommendations(
    spark: SparkSession,
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    store_path: str,
    run_date: dt.date,
    k: int = DEFAULT_K,
    work_dir: str | None = None,
) -> DataFrame:
    """One daily run for ``run_date``; returns the whole store afterwards.

    Writes the quarantine table to ``work_dir``, then upserts both lists into the
    store in one commit (both models share the date's partition). A rerun with the
    same inputs leaves the store unchanged.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "daily")
    write_quarantine(ads_views, product_views, work)
    lists = run_lists(storable(ads_views), storable(product_views), advertiser_ids, run_date, k)
    upsert(spark, store_path, lists)
    log.info("daily run for %s upserted into %s", run_date, store_path)
    return read_store(spark, store_path)


def daily_from_scores(
    spark: SparkSession,
    ctr_scores: DataFrame,
    view_scores: DataFrame,
    advertiser_ids: DataFrame,
    store_path: str,
    run_date: dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The daily run from running per-product scores instead of the raw logs.

    Logs are never filtered by date and late rows count, so a daily run over raw
    logs rescans all of them every day. When the per-product counts are kept
    current incrementally (``adshelf.streaming``), the run reads one row per
    product instead of one per event; the lists and the upsert are the same.
    """
    lists = lists_from_scores(ctr_scores, view_scores, advertiser_ids, run_date, k)
    upsert(spark, store_path, lists)
    log.info("daily run for %s from running scores upserted into %s", run_date, store_path)
    return read_store(spark, store_path)


def completed_labels(spark: SparkSession, store_path: str, run_id: str) -> set[dt.date]:
    """Labels that an unfinished run with ``run_id`` has already applied to the store.

    A finished run is logged with a NULL label, and what was logged before it is over.
    """
    try:
        log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{store_path}/{RUN_LOG}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    own = log.where(F.col("run_id") == F.lit(run_id)).orderBy("finished_at").select("label").collect()
    labels = [r.label for r in own]
    ends = [i for i, label in enumerate(labels) if label is None]
    return set(labels[ends[-1] + 1 :] if ends else labels)


def _log_completed(spark: SparkSession, store_path: str, run_id: str, label: dt.date | None) -> None:
    row = spark.range(1).select(
        F.lit(run_id).alias("run_id"), F.lit(label).cast("date").alias("label"), F.current_timestamp().alias("finished_at")
    )
    row.write.mode("append").parquet(f"{store_path}/{RUN_LOG}")


def day_range(first_ds: dt.date, last_ds: dt.date) -> list[dt.date]:
    """Every day from ``first_ds`` to ``last_ds`` inclusive."""
    return [first_ds + dt.timedelta(days=i) for i in range((last_ds - first_ds).days + 1)]


def backfill_recommendations(
    spark: SparkSession,
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    store_path: str,
    first_ds: dt.date,
    last_ds: dt.date,
    k: int = DEFAULT_K,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """One labelled run per day from ``first_ds`` to ``last_ds``, in date order.

    The run for day ``ds`` is labelled ``ds + 1``. Each day is upserted on its own
    and recorded in the store's run log under ``run_id`` (by default the range and
    k), so calling again after a stop skips the days already applied. A run without a
    ``run_id`` of its own is over once it finishes, and calling again applies every day
    anew; a named run can be extended and never repeats a day. Returns the
    whole store after the last run.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "backfill")
    named = run_id is not None
    run_id = run_id or f"backfill:{first_ds.isoformat()}:{last_ds.isoformat()}:k{k}"
    labels = [next_day_label(ds) for ds in day_range(first_ds, last_ds)]
    done = completed_labels(spark, store_path, run_id)
    todo = [label for label in labels if label not in done]
    log.info("backfill %s: %d labels, %d already applied", run_id, len(labels), len(labels) - len(todo))
    if todo:
        write_quarantine(ads_views, product_views, work)
        lists = score_lists(ads_views, product_views, advertiser_ids, k)
        for label in todo:
            upsert(spark, store_path, stamp(lists, label), checked=True, dates=[label])
            _log_completed(spark, store_path, run_id, label)
            log.info("backfill %s: label %s applied", run_id, label)
    if not named:
        _log_completed(spark, store_path, run_id, None)
    return read_store(spark, store_path)


def stored_labels(spark: SparkSession, store_path: str, labels: list[dt.date]) -> set[dt.date]:
    """Which of ``labels`` already hold at least one stored row (any advertiser or
    model). The filter is on the partition column, so only those folders are listed."""
    return {r.date for r in read_store(spark, store_path, labels).select("date").distinct().collect()}


def catch_up_runs(
    spark: SparkSession,
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    store_path: str,
    first_ds: dt.date,
    last_ds: dt.date,
    k: int = DEFAULT_K,
    work_dir: str | None = None,
) -> DataFrame:
    """Run only the days of a range whose label has no stored rows yet, in order.

    A label is done when the store holds any row dated that day, even if some
    advertisers lack lists there; done labels are never touched. Calling it again
    with the same range changes nothing.
    """
    checkpoint_root(spark)
    labels = [next_day_label(ds) for ds in day_range(first_ds, last_ds)]
    done = stored_labels(spark, store_path, labels)
    todo = [label for label in labels if label not in done]
    log.info("catch-up %s..%s: running %s", first_ds, last_ds, [d.isoformat() for d in todo])
    if todo:
        work = work_dir or new_work_dir(spark, "catch_up")
        write_quarantine(ads_views, product_views, work)
        lists = score_lists(ads_views, product_views, advertiser_ids, k)
        for label in todo:
            upsert(spark, store_path, stamp(lists, label), checked=True, dates=[label])
    return read_store(spark, store_path)


def next_run_date(spark: SparkSession, store_path: str, default: dt.date | None = None) -> dt.date:
    """The day after the newest stored list: the next label of the daily schedule."""
    latest = read_store(spark, store_path).agg(F.max("date").alias("d")).first().d
    if latest is None:
        return default or dt.date.today()
    return latest + dt.timedelta(days=1)
