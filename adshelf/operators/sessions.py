"""Bursts of requests about one advertiser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.operators.requests import EPOCH


def request_sessions(reqs: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions of requests about one advertiser, each at most ``gap_seconds`` after the one
    before, with their number of ``requests`` and of different ``answers``.

    An answer depends on endpoint, model and day, so a cache that holds a session's answers
    serves all its requests. Midnight ends no session. Requests about no advertiser are left out.

    Requests in one time slot as long as the gap always share a session. They are combined
    first, so that what is put in order per advertiser grows with the calendar and not with a
    busy advertiser's requests.
    """
    slot = F.floor(F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), "requested_at") / gap_seconds)
    slots = (
        reqs.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id", slot.alias("slot"), "endpoint", "model", F.to_date("requested_at").alias("day"))
        .agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("advertiser_id").orderBy("slot")
    before = F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(in_order.rangeBetween(0, 0))
    slots = slots.withColumn("before", before).withColumn("begins", begins)
    within = F.col("begins") <= F.col("before") + F.make_dt_interval(secs=F.lit(gap_seconds))
    opened = F.when(~F.coalesce(within, F.lit(False)), F.col("begins"))
    started = F.max("opened").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    return (
        slots.withColumn("opened", opened)
        .withColumn("started_at", started)
        .groupBy("advertiser_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("requests"),
            F.count_distinct(F.struct("endpoint", "model", "day")).alias("answers"),
        )
    )
