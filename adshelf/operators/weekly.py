"""The weekly report of every active advertiser."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.operators.activity import active_list, score_active
from adshelf.operators.log_reports import tagged_logs
from adshelf.operators.requests import LOOKUP
from adshelf.schemas import LIST, PRODUCT

COUNTS = ["ad_rows", "clicks", "views"]


def weekly_advertiser_report(
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    recs: DataFrame,
    reqs: DataFrame,
    week_start: dt.date,
) -> DataFrame:
    """One row per active advertiser about the seven days from ``week_start``.

    ``ad_rows``, ``clicks`` and ``views`` stand beside those of the week before (``prev_*``).
    ``listed_clicks`` are the clicks on products that a stored list of that day holds, and
    ``new_products`` those that no log shows on an earlier day. ``lists`` counts the stored lists
    of the week, ``lookups`` the requests for one, and ``answered`` those that found it.

    Both logs are counted per product in one pass, inside the scan tasks first, so a busy
    advertiser's rows never meet in one task.
    """
    day = dt.timedelta(days=1)

    def in_week(date: Column, weeks_ago: int = 0) -> Column:
        first = week_start - 7 * weeks_ago * day
        return date.between(first, first + 6 * day)

    def totals(weeks_ago: int, prefix: str = "") -> list[Column]:
        return [F.sum(F.when(in_week(F.col("date"), weeks_ago), F.col(c)).otherwise(0)).alias(prefix + c) for c in COUNTS]

    logs = tagged_logs(ads_views, product_views, *PRODUCT, "date").where(F.col("date") <= week_start + 6 * day)
    products = score_active(
        logs, advertiser_ids, lambda rows: rows.groupBy(*PRODUCT).agg(*totals(0), *totals(1, "prev_"), F.min("date").alias("since"))
    )
    traffic = products.groupBy("advertiser_id").agg(
        *[F.sum(prefix + c).alias(prefix + c) for prefix in ("", "prev_") for c in COUNTS],
        F.count_if(F.col("product_id").isNotNull() & (F.col("since") >= week_start)).alias("new_products"),
    )

    stored = recs.where(in_week(F.col("date")))
    clicks = ads_views.where((F.col("type") == "click") & in_week(F.col("date"))).groupBy(*PRODUCT, "date").count()
    listed = clicks.join(stored, [*PRODUCT, "date"], "left_semi").groupBy("advertiser_id")
    listed = listed.agg(F.sum("count").alias("listed_clicks"))

    delivered = stored.select(*LIST).distinct()
    lists = delivered.groupBy("advertiser_id").agg(F.count("*").alias("lists"))
    asked = reqs.where(F.col("endpoint") == LOOKUP).withColumn("date", F.to_date("requested_at"))
    asked = asked.where(in_week(F.col("date"))).groupBy(*LIST).agg(F.count("*").alias("n"))
    asked = asked.join(delivered.withColumn("found", F.lit(True)), LIST, "left").groupBy("advertiser_id")
    asked = asked.agg(F.sum("n").alias("lookups"), F.sum(F.when(F.col("found"), F.col("n"))).alias("answered"))

    report = active_list(advertiser_ids).distinct()
    for part in (traffic, listed, lists, asked):
        report = report.join(part, "advertiser_id", "left")
    columns = [*COUNTS, *[f"prev_{c}" for c in COUNTS], "listed_clicks", "new_products", "lists", "lookups", "answered"]
    return report.select("advertiser_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])
