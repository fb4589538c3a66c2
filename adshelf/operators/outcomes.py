"""How well recommendation lists foresee the traffic of their day.

A list is useful when the products on it are the ones that draw clicks and views on
the day it is for. ``stored_list_outcomes`` looks at the lists that were served,
``backtest_models`` at the lists both models would have made on every day of the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.operators.activity import score_active, storable
from adshelf.operators.log_reports import tagged_logs
from adshelf.operators.scoring import rank_within
from adshelf.schemas import DEFAULT_K, LIST, MODELS, PRODUCT, TOP_CTR, TOP_PRODUCT
from adshelf.session import checkpoint_root

COUNTS = ["ad_rows", "clicks", "views"]


def stored_list_outcomes(recs: DataFrame, ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per stored list (advertiser, model, date): its products' ad rows, clicks and views
    on that day, and the same (``all_*``) for the advertiser's whole traffic that day.

    The logs are counted per product and day first, so a busy advertiser reaches the
    joins as one row per product. Lists without traffic stay, with counts of 0 and a
    NULL click-through rate.
    """
    day = ["advertiser_id", "date"]
    logs = tagged_logs(ads_views, product_views, *PRODUCT, "date")
    logs = logs.where(F.col("advertiser_id").isNotNull() & F.col("date").isNotNull())
    traffic = logs.groupBy(*PRODUCT, "date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    whole = traffic.groupBy(*day).agg(*[F.sum(c).alias(f"all_{c}") for c in COUNTS])
    listed = recs.select("advertiser_id", "product_id", "date", "model").join(traffic, [*PRODUCT, "date"], "left")
    lists = listed.groupBy(*LIST).agg(
        F.count(F.lit(1)).alias("products"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    )
    joined = lists.join(whole, day, "left")
    return joined.select(
        *LIST,
        "products",
        *COUNTS,
        *[F.coalesce(f"all_{c}", F.lit(0)).alias(f"all_{c}") for c in COUNTS],
        F.when(F.col("ad_rows") > 0, F.col("clicks") / F.col("ad_rows")).alias("ctr"),
        F.when(F.col("all_ad_rows") > 0, F.col("all_clicks") / F.col("all_ad_rows")).alias("all_ctr"),
    )


def compare_models(outcomes: DataFrame, z: float = 1.96) -> DataFrame:
    """One row: the click-through rates of both models' lists, their ``difference`` and the
    interval from ``low`` to ``high`` that holds the true difference in 95 of 100 cases.

    If the interval holds 0, the difference may be chance. ``outcomes`` are those of
    ``stored_list_outcomes``. An advertiser's days are alike, so the error is judged by how
    much whole advertisers differ. Without ads of a model, or with one advertiser, what can't be
    told is NULL.
    """
    models = {1: TOP_CTR, 2: TOP_PRODUCT}
    sums = {
        f"{name}_{k}": F.sum(F.when(F.col("model") == model, F.col(column)).otherwise(0))
        for k, model in models.items()
        for name, column in (("a", "ad_rows"), ("c", "clicks"))
    }
    own = outcomes.where(F.col("model").isin(*models.values())).groupBy("advertiser_id")
    own = own.agg(*[total.alias(name) for name, total in sums.items()])
    whole = own.agg(F.count("*").alias("advertisers"), *[F.sum(name).alias(f"all_{name}") for name in sums])
    whole = whole.select("*", *[F.try_divide(f"all_c_{k}", f"all_a_{k}").alias(f"ctr_{k}") for k in models])

    def share(k: int) -> Column:
        return F.try_divide(F.col(f"c_{k}") - F.col(f"ctr_{k}") * F.col(f"a_{k}"), F.col(f"all_a_{k}"))

    # ``whole`` and ``spread`` are one row each.
    spread = own.join(F.broadcast(whole), F.lit(True)).agg(F.sum(F.pow(share(1) - share(2), F.lit(2))).alias("spread"))
    groups = F.col("advertisers")
    error = F.sqrt(F.try_divide(groups, groups - 1) * F.col("spread"))
    difference = F.col("ctr_1") - F.col("ctr_2")
    return whole.join(F.broadcast(spread), F.lit(True)).select(
        "advertisers",
        "ctr_1",
        "ctr_2",
        difference.alias("difference"),
        (difference - z * error).alias("low"),
        (difference + z * error).alias("high"),
    )


def lists_before(daily: DataFrame, rows: str, score: str, dates: list[dt.date], k: int) -> DataFrame:
    """For each of ``dates``, every advertiser's top ``k`` products by all earlier days.

    ``daily`` holds counts per product and day. A product's running counts change only
    on days with ``rows`` of it, and each state is repeated for the dates it is current
    on. That happens inside the tasks that hold the product, and the top-k cut runs
    there too, so at most ``k`` rows per advertiser and date leave a task.
    """
    so_far = Window.partitionBy(*PRODUCT).orderBy("date")
    states = daily.where(F.col(rows) > 0).select(
        *PRODUCT,
        F.col("date").alias("since"),
        F.lead("date").over(so_far).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
    )
    current = F.filter(
        F.array(*[F.lit(d) for d in dates]).cast("array<date>"),
        lambda d: (d > F.col("since")) & (F.col("until").isNull() | (d <= F.col("until"))),
    )
    scored = states.withColumn("ctr", F.col("clicks") / F.col("ad_rows")).select(
        *PRODUCT, F.col(score).alias("score"), F.explode(current).alias("date")
    )
    position = rank_within(["advertiser_id", "date"], F.desc("score"), F.asc("product_id"))
    return scored.withColumn("position", position).where(F.col("position") <= F.lit(k)).drop("score")


def backtest_models(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Replay both models over the logs' own days: per date and model, how many lists
    there were and how many of the day's clicks and views fell on listed products.

    A day's lists are made from earlier days only. Rows without a date or with IDs that
    can't be stored are left out. The distinct dates, one per calendar day, are the
    only thing collected.
    """
    checkpoint_root(ads_views.sparkSession)
    logs = storable(tagged_logs(ads_views, product_views, *PRODUCT, "date")).where(F.col("date").isNotNull())
    daily = score_active(
        logs, advertiser_ids, lambda rows: rows.groupBy(*PRODUCT, "date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    ).checkpoint(eager=True)
    dates = sorted(r.date for r in daily.select("date").distinct().collect())

    ctr = lists_before(daily, "ad_rows", "ctr", dates, k).withColumn("model", F.lit(TOP_CTR))
    views = lists_before(daily, "views", "views", dates, k).withColumn("model", F.lit(TOP_PRODUCT))
    caught = ctr.unionByName(views).join(daily, [*PRODUCT, "date"], "left")
    caught = caught.groupBy("date", "model").agg(
        F.count_if(F.col("position") == 1).alias("lists"),
        F.sum("clicks").alias("listed_clicks"),
        F.sum("views").alias("listed_views"),
    )
    days = daily.groupBy("date").agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"))
    days = days.withColumn("model", F.explode(F.array(*[F.lit(m) for m in MODELS])))
    return days.join(caught, ["date", "model"], "left").select(
        "date",
        "model",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("lists", "clicks", "listed_clicks", "views", "listed_views")
        ],
    )
