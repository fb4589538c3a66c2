"""Reports over the raw event logs.

Where a report needs counts from both logs, the logs are tagged and unioned and
then grouped once, rather than aggregated separately and full-outer-joined: the
union feeds one partial aggregate per partition and one shuffle. Where a report
is about active advertisers, the semi-join to the active list runs once, on the
union.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions import click_flag, is_long, untrimmed
from adshelf.operators.activity import active_list, fits_broadcast, score_active
from adshelf.operators.scoring import views_by_product


def _exact(c: str, value: str) -> Column:
    return F.col(c).eqNullSafe(F.lit(value)).cast("long")


def advertiser_ctr(ads_views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Overall CTR of each active advertiser's ads (any product, NULL included)."""
    def per_advertiser(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("advertiser_id").isNotNull())
            .groupBy("advertiser_id")
            .agg(F.count(F.lit(1)).alias("ad_rows"), F.sum(click_flag("type")).cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("ad_rows"))
        )

    return score_active(ads_views, advertiser_ids, per_advertiser)


def tagged_logs(ads_views: DataFrame, product_views: DataFrame, *keys: str) -> DataFrame:
    """Both logs in one frame with per-row indicator counts."""
    ads = ads_views.select(
        *keys,
        F.lit(1).cast("long").alias("ad_rows"),
        _exact("type", "impression").alias("impressions"),
        _exact("type", "click").alias("clicks"),
        F.lit(0).cast("long").alias("views"),
    )
    views = product_views.select(
        *keys,
        F.lit(0).cast("long").alias("ad_rows"),
        F.lit(0).cast("long").alias("impressions"),
        F.lit(0).cast("long").alias("clicks"),
        F.lit(1).cast("long").alias("views"),
    )
    return ads.unionByName(views)


def advertiser_daily_activity(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per (advertiser, event date) over all advertisers: impressions, clicks, other
    ad rows and product views. A NULL date is its own group; counts default to 0."""
    return (
        tagged_logs(ads_views, product_views, "advertiser_id", "date")
        .where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id", "date")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum(F.col("ad_rows") - F.col("impressions") - F.col("clicks")).alias("other_ad_rows"),
            F.sum("views").alias("views"),
        )
    )


def product_engagement(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Per product of each active advertiser: ad rows, clicks, page views and CTR
    (NULL when the product has no ad rows), from both logs side by side."""
    tagged = tagged_logs(ads_views, product_views, "advertiser_id", "product_id").where(
        F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull()
    )

    def per_product(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("advertiser_id", "product_id")
            .agg(F.sum("ad_rows").alias("ad_rows"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views"))
            .withColumn("ctr", F.when(F.col("ad_rows") > 0, F.col("clicks") / F.col("ad_rows")))
        )

    return score_active(tagged, advertiser_ids, per_product)


def _both_logs_products(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """(advertiser, product) rows of both logs with log presence flags."""
    ads = ads_views.select("advertiser_id", "product_id", F.lit(1).alias("in_ads"), F.lit(0).alias("in_views"))
    views = product_views.select("advertiser_id", "product_id", F.lit(0).alias("in_ads"), F.lit(1).alias("in_views"))
    return ads.unionByName(views).where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())


def catalog_size(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Distinct products per active advertiser: in either log, in the ad log and
    in the view log. Products are first made distinct per pair (spread over all
    tasks by the pair's hash), then counted per advertiser."""
    def flags(rows: DataFrame) -> DataFrame:
        return rows.groupBy("advertiser_id", "product_id").agg(
            F.max("in_ads").alias("in_ads"), F.max("in_views").alias("in_views")
        )

    pairs = score_active(_both_logs_products(ads_views, product_views), advertiser_ids, flags)
    return pairs.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("in_ads").cast("long").alias("advertised"),
        F.sum("in_views").cast("long").alias("viewed"),
    )


def approx_distinct_products(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, lg_size: int = 14
) -> DataFrame:
    """HyperLogLog estimate of ``catalog_size.products`` per active advertiser.

    One pass, no shuffle of raw products: each task keeps a sketch of at most
    ``2 ** lg_size`` slots per advertiser and only sketches are merged. Small catalogs
    are kept as lists of hashes, so their estimates are practically exact.
    """
    def sketch(rows: DataFrame) -> DataFrame:
        return rows.groupBy("advertiser_id").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_size)).cast("double").alias("products_estimate")
        )

    return score_active(_both_logs_products(ads_views, product_views), advertiser_ids, sketch)


def approx_view_count_quantiles(
    product_views: DataFrame, advertiser_ids: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile of per-product view counts per active advertiser.

    ``percentile_approx`` returns a value present in the data whose rank is within
    ``n / accuracy`` of the exact rank, from a mergeable sketch per task.
    """
    counts = score_active(product_views, advertiser_ids, views_by_product)
    return counts.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx("view_count", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("view_count", 0.9, accuracy).cast("long").alias("p90"),
    )


def approx_heavy_products(ads_views: DataFrame, advertiser_ids: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of an active advertiser's ad rows.

    One pass, and no pair is shuffled: each task keeps a frequent-items sketch per
    advertiser, and only sketches are merged. A sketch that tracks ``m`` products counts each
    at most ``3.5 / m`` of the advertiser's rows too high and never too low, so with the size
    chosen here no product of ``share`` is missed and none below nine tenths of it is
    reported. The advertiser's total is exact.
    """
    most = math.ceil(1 / (0.9 * share))
    tracked = math.ceil(3.5 / (0.1 * share))

    def sketch(rows: DataFrame) -> DataFrame:
        named = rows.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
        top = F.call_function("approx_top_k", F.col("product_id"), F.lit(most), F.lit(tracked))
        return named.groupBy("advertiser_id").agg(F.count("*").alias("n"), top.alias("top"))

    found = score_active(ads_views, advertiser_ids, sketch).select("advertiser_id", "n", F.inline("top"))
    return found.where(F.col("count") >= F.lit(share) * F.col("n")).select(
        "advertiser_id",
        F.col("item").alias("product_id"),
        F.col("count").alias("est_rows"),
        (F.col("count") / F.col("n")).alias("share"),
    )


def inactive_advertiser_activity(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame
) -> DataFrame:
    """Traffic of advertisers missing from the active list (exact match, so case or
    white-space variants of an active ID count as inactive). Counted per advertiser
    first, then anti-joined, so the join sees one row per advertiser."""
    per_advertiser = (
        tagged_logs(ads_views, product_views, "advertiser_id")
        .where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            F.sum("ad_rows").alias("ad_rows"),
            F.sum("clicks").alias("clicks"),
            F.sum("views").alias("view_rows"),
        )
    )
    active = advertiser_ids.where(F.col("advertiser_id").isNotNull()).select("advertiser_id")
    return per_advertiser.join(active, "advertiser_id", "left_anti")


QUALITY_CHECKS = (
    "rows",
    "null_advertiser",
    "null_product",
    "null_date",
    "long_id",
    "untrimmed_id",
    "inactive",
    "repeated",
    "odd_type",
)


def _log_quality(log: DataFrame, log_name: str, advertiser_ids: DataFrame) -> DataFrame:
    cols = log.columns
    # Identical rows are grouped first (NULLs group together), so the log is
    # scanned once: every check is a sum of row multiplicities.
    grouped = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    active = active_list(advertiser_ids).distinct().withColumn("_active", F.lit(True))
    if fits_broadcast(advertiser_ids):
        active = F.broadcast(active)
    flagged = grouped.join(active, "advertiser_id", "left")
    a, p, n = F.col("advertiser_id"), F.col("product_id"), F.col("n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    checks = {
        "rows": F.sum(n),
        "null_advertiser": rows_where(a.isNull()),
        "null_product": rows_where(p.isNull()),
        "null_date": rows_where(F.col("date").isNull()),
        "long_id": rows_where(is_long(a) | is_long(p)),
        "untrimmed_id": rows_where(untrimmed(a) | untrimmed(p)),
        "inactive": rows_where(a.isNotNull() & F.col("_active").isNull()),
        "repeated": F.sum(n - F.lit(1)),
        "odd_type": (
            rows_where(~F.coalesce(F.col("type").isin("click", "impression"), F.lit(False)))
            if "type" in cols
            else F.lit(0)
        ),
    }
    wide = flagged.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in checks.items()])
    if "type" not in cols:
        wide = wide.drop("odd_type")
    names = [c for c in QUALITY_CHECKS if c in wide.columns]
    return wide.select(
        F.lit(log_name).alias("log"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in names])).alias("e"),
    ).select("log", "e.check", "e.rows")


def log_quality_report(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Data-quality counts per log and check, run before scoring.

    Checks: rows, null_advertiser, null_product, null_date, long_id (an ID over 20
    characters), untrimmed_id (leading or trailing white space), inactive
    (non-NULL advertiser not on the active list), repeated (rows minus distinct
    rows) and, for the ad log, odd_type (type not exactly 'click' or
    'impression'). Every check appears, with 0 when nothing matches.
    """
    return _log_quality(ads_views, "ads_views", advertiser_ids).unionByName(
        _log_quality(product_views, "product_views", advertiser_ids)
    )


def silent_feeds(
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """The unbroken runs of days from ``first_day`` to ``last_day`` (both inclusive) on
    which a log has no row of an active advertiser.

    Logs shrink to the distinct days of each advertiser inside the scan tasks. The days
    just outside the range are added for every active advertiser, and each gap between
    neighbouring days is one silence, so an advertiser without any row gets one gap
    over the whole range.
    """
    outside = [first_day - dt.timedelta(days=1), last_day + dt.timedelta(days=1)]
    edges = active_list(advertiser_ids).distinct().withColumn("day", F.explode(F.array(*[F.lit(d) for d in outside])))

    def silences(log: DataFrame, name: str) -> DataFrame:
        within = log.where(F.col("date").between(first_day, last_day)).select("advertiser_id", F.col("date").alias("day"))
        days = score_active(within, advertiser_ids, lambda rows: rows.distinct()).unionByName(edges)
        following = F.lead("day").over(Window.partitionBy("advertiser_id").orderBy("day"))
        gaps = days.withColumn("next_day", following).withColumn("days", F.datediff("next_day", "day") - 1)
        return gaps.where(F.col("days") > 0).select(
            F.lit(name).alias("log"),
            "advertiser_id",
            F.date_add("day", 1).alias("from_day"),
            F.date_sub("next_day", 1).alias("to_day"),
            F.col("days").cast("long").alias("days"),
        )

    return silences(ads_views, "ads_views").unionByName(silences(product_views, "product_views"))
