"""Per-product scores and the two recommendation models.

Scores are plain grouped aggregates, planned as a partial (map-side) aggregate, a
shuffle on the product pair and a final aggregate, so a busy advertiser's rows
collapse to one row per product per partition before anything moves.

The top-k cut is ``row_number`` over a window partitioned by advertiser, filtered
against a literal ``k``. Catalyst turns that into a partial ``WindowGroupLimit``
before the shuffle on advertiser and a final one after it, so each partition sends
at most ``k`` rows per advertiser, whatever the advertiser's size. Ties go to the
smaller product_id in binary string order; ``row_number`` (not ``rank``) keeps
exactly ``k`` rows when scores tie across the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions import click_flag, round_metric
from adshelf.operators.activity import active_list, drop_null_keys, score_active
from adshelf.schemas import DEFAULT_K, PRODUCT, TOP_CTR, TOP_PRODUCT


def ctr_by_product(active_ads: DataFrame) -> DataFrame:
    """ad_rows, clicks and ctr = clicks / ad_rows for every (advertiser, product).

    Every row counts in the denominator, whatever its type (NULL included); only
    type exactly 'click' counts as a click. Rows with a NULL ID are ignored.
    """
    return (
        drop_null_keys(active_ads)
        .groupBy(PRODUCT)
        .agg(F.count(F.lit(1)).alias("ad_rows"), F.sum(click_flag("type")).cast("long").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("ad_rows"))
    )


def views_by_product(active_views: DataFrame) -> DataFrame:
    """view_count = number of view rows for every (advertiser, product)."""
    return drop_null_keys(active_views).groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("view_count"))


def rank_within(partition: list[str] | str, *order: Column) -> Column:
    """1-based position by ``order`` within ``partition``, without gaps."""
    return F.row_number().over(Window.partitionBy(partition).orderBy(*order))


def top_k(scores: DataFrame, score: str, k: int = DEFAULT_K, position: str | None = None) -> DataFrame:
    """The ``k`` highest-``score`` products of each advertiser, ties to the smaller
    product_id. With ``position`` set, the rank is kept in that column."""
    ranked = scores.withColumn("_position", rank_within("advertiser_id", F.desc(score), F.asc("product_id")))
    kept = ranked.where(F.col("_position") <= F.lit(k))
    if position:
        return kept.withColumnRenamed("_position", position)
    return kept.drop("_position")


def label_top(scores: DataFrame, score: str, run_date: dt.date | None, k: int, model: str) -> DataFrame:
    """The top ``k`` of per-product ``scores`` per advertiser in model-list layout:
    advertiser_id, product_id, the score, date = ``run_date``, model."""
    return top_k(scores.select(*PRODUCT, score), score, k).select(
        "advertiser_id",
        "product_id",
        score,
        F.lit(run_date).cast("date").alias("date"),
        F.lit(model).alias("model"),
    )


def compute_top_ctr(active_ads: DataFrame, run_date: dt.date, k: int = DEFAULT_K) -> DataFrame:
    """CTR model: each advertiser's ``k`` products with the highest unrounded CTR,
    labelled with ``run_date`` and model 'top_ctr'.

    ``active_ads`` is the ad log already filtered to active advertisers. The log is
    not filtered by date: the run date is only a label.
    """
    return label_top(ctr_by_product(active_ads), "ctr", run_date, k, TOP_CTR)


def compute_top_product(active_views: DataFrame, run_date: dt.date, k: int = DEFAULT_K) -> DataFrame:
    """Popularity model: each advertiser's ``k`` most viewed products, labelled with
    ``run_date`` and model 'top_product'."""
    return label_top(views_by_product(active_views), "view_count", run_date, k, TOP_PRODUCT)


def top_ctr_for(
    ads_views: DataFrame, advertiser_ids: DataFrame, run_date: dt.date | None, k: int = DEFAULT_K
) -> DataFrame:
    """The CTR model over a raw ad log and the active list (see ``score_active``
    for how the list is applied). The top-k cut is per advertiser, so with a large
    list it runs before the semi-join and only ``k`` rows per advertiser reach it."""
    return score_active(
        ads_views, advertiser_ids, lambda rows: label_top(ctr_by_product(rows), "ctr", run_date, k, TOP_CTR)
    )


def top_product_for(
    product_views: DataFrame, advertiser_ids: DataFrame, run_date: dt.date | None, k: int = DEFAULT_K
) -> DataFrame:
    """The popularity model over a raw view log and the active list."""
    return score_active(
        product_views,
        advertiser_ids,
        lambda rows: label_top(views_by_product(rows), "view_count", run_date, k, TOP_PRODUCT),
    )


def to_recommendations(model_list: DataFrame, score: str) -> DataFrame:
    """A model's list in store layout: the score becomes ``metric``, rounded to five
    places after ranking (ranking always uses the unrounded score)."""
    return model_list.select(
        F.col("advertiser_id").cast("string").alias("advertiser_id"),
        F.col("product_id").cast("string").alias("product_id"),
        round_metric(F.col(score).cast("double")).alias("metric"),
        F.col("date").cast("date").alias("date"),
        F.col("model").cast("string").alias("model"),
    )


def run_lists(
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    run_date: dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Both models' lists for one run in store layout, as one lazy plan.

    The logs should already hold only storable rows (see ``operators.activity``).
    """
    ctr = top_ctr_for(ads_views, advertiser_ids, run_date, k)
    views = top_product_for(product_views, advertiser_ids, run_date, k)
    return to_recommendations(ctr, "ctr").unionByName(to_recommendations(views, "view_count"))


def lists_from_scores(
    ctr_scores: DataFrame,
    view_scores: DataFrame,
    advertiser_ids: DataFrame,
    run_date: dt.date | None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Both models' lists in store layout from per-product scores kept elsewhere
    (``ctr_by_product`` and ``views_by_product`` shapes, such as the tables the
    streaming jobs keep current), instead of from the raw logs.

    Scores of all advertisers may be passed; the active list is applied here, to
    one row per product. Products with IDs the store cannot hold should not be in
    the scores (the streaming jobs read quarantined logs the same way).
    """
    active = active_list(advertiser_ids)
    ctr = label_top(ctr_scores.join(active, "advertiser_id", "left_semi"), "ctr", run_date, k, TOP_CTR)
    views = label_top(
        view_scores.join(active, "advertiser_id", "left_semi"), "view_count", run_date, k, TOP_PRODUCT
    )
    return to_recommendations(ctr, "ctr").unionByName(to_recommendations(views, "view_count"))


def daily_ctr_by_product(active_ads: DataFrame) -> DataFrame:
    """ad_rows, clicks and ctr per (advertiser, product, event date); a NULL date is
    its own group. Summed over dates, ad_rows and clicks give ``ctr_by_product``."""
    return (
        drop_null_keys(active_ads)
        .groupBy("advertiser_id", "product_id", "date")
        .agg(F.count(F.lit(1)).alias("ad_rows"), F.sum(click_flag("type")).cast("long").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("ad_rows"))
    )


def daily_views_by_product(active_views: DataFrame) -> DataFrame:
    """views per (advertiser, product, event date); a NULL date is its own group."""
    return (
        drop_null_keys(active_views)
        .groupBy("advertiser_id", "product_id", "date")
        .agg(F.count(F.lit(1)).alias("views"))
    )
