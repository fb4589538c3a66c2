"""Reports over the service's request log, and the service's answers in bulk.

``bulk_lookup`` and ``bulk_history`` answer every logged request as the endpoints
would have on the request's own day. History has a one-sided date bound
(``date >= day - 7``); rather than joining each request to all of its
advertiser's stored rows and filtering (a join whose output grows with the
advertiser's whole history), each request is first expanded to the stored dates
inside its window, so the join with the store is an equi-join on
(advertiser, date). The distinct stored dates are one row per calendar day, a
size bound that holds at any scale, so that small table is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.schemas import HISTORY_DAYS

# Time buckets are counted from this local time, so they do not depend on the
# session time zone.
EPOCH = dt.datetime(1970, 1, 1)

LOOKUP = "recommendations"
HISTORY = "history"
STATS = "stats"


def _request_day(reqs: DataFrame) -> DataFrame:
    return reqs.withColumn("today", F.to_date("requested_at"))


def request_volume(reqs: DataFrame) -> DataFrame:
    """Requests per (day, endpoint), retries included, and distinct advertisers."""
    return reqs.groupBy(F.to_date("requested_at").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("advertiser_id").alias("advertisers")
    )


def top_requested_advertisers(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` advertisers with the most requests (ties by ID), with positions.

    Counting is a distributed aggregate; the cut is a take-ordered (each task keeps
    its own top ``k``), so only ``k`` rows per task reach the final ordering.
    """
    counts = (
        reqs.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = [F.desc("requests"), F.asc("advertiser_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select("advertiser_id", "requests", F.row_number().over(Window.orderBy(*order)).alias("position"))


def bulk_lookup(reqs: DataFrame, recs: DataFrame) -> DataFrame:
    """Every lookup request answered with its day's list (exact advertiser and model
    match; invalid models and unknown advertisers give no rows)."""
    lookups = _request_day(reqs.where(F.col("endpoint") == F.lit(LOOKUP))).select(
        "request_id", "advertiser_id", "model", F.col("today").alias("date")
    )
    return lookups.join(recs, ["advertiser_id", "model", "date"]).select("request_id", "product_id", "metric", "date")


def _history_windows(reqs: DataFrame, recs: DataFrame, days: int) -> DataFrame:
    """(request_id, advertiser_id, date) for every stored date inside the request's
    window, for requests about advertisers that have lists at all."""
    histories = _request_day(reqs.where(F.col("endpoint") == F.lit(HISTORY))).where(
        F.col("advertiser_id").isNotNull()
    )
    histories = histories.join(recs.select("advertiser_id"), "advertiser_id", "left_semi")
    stored_dates = recs.select("date").distinct()
    return histories.join(
        F.broadcast(stored_dates), F.col("date") >= F.date_sub(F.col("today"), days), "inner"
    ).select("request_id", "advertiser_id", "date")


def bulk_history(reqs: DataFrame, recs: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Every history request answered with its advertiser's rows dated on or after
    the request day minus ``days`` (no upper bound), both models."""
    windows = _history_windows(reqs, recs, days)
    return windows.join(recs, ["advertiser_id", "date"]).select("request_id", "product_id", "metric", "date", "model")


def unanswered_requests(reqs: DataFrame, recs: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Lookup and history requests that the service answered with no rows.

    Answers are not materialised: a lookup is answered when its list exists, a
    history request when its advertiser's latest stored date is inside the
    window, so both are anti-joins against small per-list or per-advertiser keys.
    """
    cols = ["request_id", "requested_at", "endpoint", "advertiser_id", "model"]
    lists = recs.select("advertiser_id", "model", F.col("date").alias("today")).distinct()
    lookups = _request_day(reqs.where(F.col("endpoint") == F.lit(LOOKUP)))
    unanswered_lookups = lookups.join(lists, ["advertiser_id", "model", "today"], "left_anti").select(cols)
    latest = recs.groupBy("advertiser_id").agg(F.max("date").alias("latest"))
    histories = _request_day(reqs.where(F.col("endpoint") == F.lit(HISTORY)))
    in_window = (histories["advertiser_id"] == latest["advertiser_id"]) & (
        latest["latest"] >= F.date_sub(histories["today"], days)
    )
    unanswered_histories = histories.join(latest, in_window, "left_anti").select(cols)
    return unanswered_lookups.unionByName(unanswered_histories)


def request_retries(reqs: DataFrame, window_seconds: int = 5, bucket_seconds: int = 60) -> DataFrame:
    """Client retries and the first request of each retry chain.

    Requests of one (endpoint, advertiser, model) signature, NULLs equal, are
    ordered by time, then id. A request is a retry when its predecessor in that
    order is at most ``window_seconds`` earlier (any earlier request inside the
    window implies the predecessor is); a chain starts at each request that is
    not a retry, and ``first_request_id`` is the start of the row's chain.

    One signature can hold a large share of all requests (every ``stats`` request
    has the same one), so rows are ordered within (signature, time bucket) rather
    than within the whole signature. What crosses a bucket boundary, the
    predecessor of a bucket's first row and the chain start carried into it, comes
    from one summary row per (signature, bucket), ordered per signature: a window
    over buckets, not over requests.
    """
    sig = ["endpoint", "advertiser_id", "model"]
    key = [*sig, "bucket"]
    rows = reqs.select(
        "request_id",
        "requested_at",
        *sig,
        F.floor(
            F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("requested_at"))
            / F.lit(bucket_seconds * 1_000_000)
        )
        .cast("long")
        .alias("bucket"),
    )
    in_bucket = Window.partitionBy(*key).orderBy("requested_at", "request_id")
    buckets_of_sig = Window.partitionBy(*sig).orderBy("bucket")

    # Predecessor of each row: inside the bucket, or the previous bucket's last row.
    last_in_bucket = rows.groupBy(*key).agg(F.max("requested_at").alias("last_at"))
    carried_at = last_in_bucket.select(*key, F.lag("last_at").over(buckets_of_sig).alias("carried_at"))
    prev_at = F.coalesce(F.lag("requested_at").over(in_bucket), F.col("carried_at"))
    gap = F.timestamp_diff("MICROSECOND", prev_at, F.col("requested_at"))
    flagged = _join_null_safe(rows, carried_at, key).withColumn(
        "retry", F.coalesce(gap <= F.lit(window_seconds * 1_000_000), F.lit(False))
    )

    # Chain start: the latest non-retry so far in the bucket, else carried in.
    starts = (
        flagged.where(~F.col("retry"))
        .groupBy(*key)
        .agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("last_start"))
    )
    carried_start = _join_null_safe(last_in_bucket.select(*key), starts, key, "left").select(
        *key,
        F.last("last_start", ignorenulls=True)
        .over(buckets_of_sig.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried_start"),
    )
    start_so_far = F.last(F.when(~F.col("retry"), F.col("request_id")), ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chained = _join_null_safe(flagged, carried_start, key).withColumn(
        "first_request_id", F.coalesce(start_so_far, F.col("carried_start"))
    )
    return chained.where(F.col("retry")).select("request_id", "first_request_id")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` comparing NULLs as equal, keeping one copy of each key."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def lookup_hit_rate(reqs: DataFrame, recs: DataFrame) -> DataFrame:
    """Per request day and requested model: lookups, lookups answered with a list,
    and the share answered. Invalid model names keep their own rows, so their
    traffic is visible. A lookup is answered when its list exists, so it is
    matched against the distinct stored lists, one row per key."""
    lookups = _request_day(reqs.where(F.col("endpoint") == F.lit(LOOKUP)))
    lists = recs.select("advertiser_id", "model", F.col("date").alias("today")).distinct()
    marked = lookups.join(lists.withColumn("_hit", F.lit(1)), ["advertiser_id", "model", "today"], "left")
    return (
        marked.groupBy(F.col("today").alias("day"), "model")
        .agg(F.count(F.lit(1)).alias("lookups"), F.count("_hit").alias("answered"))
        .withColumn("hit_rate", F.col("answered") / F.col("lookups"))
    )


def request_list_age(reqs: DataFrame, recs: DataFrame) -> DataFrame:
    """For each lookup request: the newest stored list date of its advertiser and
    model on or before the request day, and its age in days (both NULL when no
    list existed yet), to size how far behind the daily runs were.

    The newest list is found once per advertiser, model and day that was asked about, by
    walking the days in order: a window over days, not over requests. The requests then
    join it by equality.
    """
    key = ["advertiser_id", "model", "day"]
    lookups = _request_day(reqs.where(F.col("endpoint") == F.lit(LOOKUP))).select(
        "request_id", "advertiser_id", "model", F.col("today").alias("day")
    )
    asked = lookups.where(F.col("advertiser_id").isNotNull() & F.col("model").isNotNull()).select(*key).distinct()
    lists = recs.select("advertiser_id", "model", F.col("date").alias("day")).distinct()
    days = asked.withColumn("list_date", F.lit(None).cast("date")).unionByName(lists.withColumn("list_date", F.col("day")))
    so_far = F.max("list_date").over(Window.partitionBy("advertiser_id", "model").orderBy("day"))
    newest = days.withColumn("newest_list", so_far).where(F.col("list_date").isNull()).select(*key, "newest_list")
    return lookups.join(newest, key, "left").select(
        "request_id", *key, "newest_list", F.datediff("day", "newest_list").cast("long").alias("age_days")
    )
