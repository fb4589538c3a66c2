"""Filtering the raw logs: active advertisers, and the rows that can never be stored.

"Active" means listed in ``advertiser_ids``. IDs are compared exactly: an ID that
differs only in case or white space is a different advertiser, and NULL matches
nothing. The active list is joined as a left semi-join, so an advertiser listed
twice never doubles log rows and repeated log rows stay repeated.

How the list is joined depends on its size, which is checked before planning:

* A list of at most ``broadcast_max_advertisers()`` IDs (one short string each)
  is broadcast, and log rows of inactive advertisers are dropped inside the scan
  tasks, before anything is shuffled.
* A longer list is never broadcast. Joining raw log rows to it would shuffle the
  log by advertiser, and the aggregation after it would inherit that
  partitioning, putting all rows of a busy advertiser into one task. Instead the
  log is scored first (partial aggregation spreads a busy advertiser over tasks
  by product) and the per-product scores, one row per product rather than per
  event, are semi-joined to the list (``score_active``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions import is_long

NULL_KEY = "null_key"
LONG_KEY = "long_key"

# Largest active list that is broadcast to every task: one ID of about 20
# characters per advertiser, so two million IDs is about 40 MB. The session
# setting ``adshelf.active.broadcastMaxAdvertisers`` overrides it.
BROADCAST_MAX_ADVERTISERS = 2_000_000
BROADCAST_CONF = "adshelf.active.broadcastMaxAdvertisers"


def broadcast_max_advertisers(df: DataFrame) -> int:
    """The broadcast bound for the active list in ``df``'s session."""
    return int(df.sparkSession.conf.get(BROADCAST_CONF, str(BROADCAST_MAX_ADVERTISERS)))


def active_list(advertiser_ids: DataFrame) -> DataFrame:
    """The non-NULL active IDs (a listed twice ID stays twice; semi-joins ignore it)."""
    return advertiser_ids.select("advertiser_id").where(F.col("advertiser_id").isNotNull())


def fits_broadcast(advertiser_ids: DataFrame) -> bool:
    """True when the active list is within the broadcast bound (counted, at most
    bound + 1 rows read)."""
    bound = broadcast_max_advertisers(advertiser_ids)
    return active_list(advertiser_ids).limit(bound + 1).count() <= bound


def filter_active(log: DataFrame, advertiser_ids: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Rows of ``log`` whose advertiser_id is exactly on the active list.

    The list is broadcast when it fits the bound (checked unless ``broadcast`` is
    given); otherwise the planner joins it like any other table.
    """
    active = active_list(advertiser_ids)
    if broadcast is None:
        broadcast = fits_broadcast(advertiser_ids)
    if broadcast:
        active = F.broadcast(active)
    return log.join(active, "advertiser_id", "left_semi").select(log.columns)


def score_active(log: DataFrame, advertiser_ids: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``score`` applied to the active advertisers' rows of ``log``.

    ``score`` must group by advertiser_id (with any other keys) and keep it in its
    output, so that filtering before or after it gives the same rows. A small
    list filters first, by broadcast; a large one filters the scores.
    """
    if fits_broadcast(advertiser_ids):
        return score(filter_active(log, advertiser_ids, broadcast=True))
    return score(log).join(active_list(advertiser_ids), "advertiser_id", "left_semi")


def drop_null_keys(log: DataFrame) -> DataFrame:
    """Rows with both an advertiser_id and a product_id (grouping ignores the rest)."""
    return log.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())


def quarantine_reason(advertiser: str = "advertiser_id", product: str = "product_id") -> Column:
    """'null_key' when an ID is NULL, else 'long_key' when one is over 20 characters,
    else NULL (the row can be stored)."""
    a, p = F.col(advertiser), F.col(product)
    return (
        F.when(a.isNull() | p.isNull(), F.lit(NULL_KEY))
        .when(is_long(a) | is_long(p), F.lit(LONG_KEY))
        .otherwise(F.lit(None).cast("string"))
    )


def storable(log: DataFrame) -> DataFrame:
    """Rows whose IDs are present and short enough to be stored."""
    return log.where(quarantine_reason().isNull())


def quarantined(log: DataFrame, log_name: str) -> DataFrame:
    """Rows of one log that can never be stored, with the log name and the reason.

    The output has the quarantine layout (log, advertiser_id, product_id, type,
    date, reason); ``type`` is NULL for a log without it.
    """
    type_col = F.col("type") if "type" in log.columns else F.lit(None).cast("string")
    return (
        log.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(
            F.lit(log_name).alias("log"),
            "advertiser_id",
            "product_id",
            type_col.alias("type"),
            "date",
            "reason",
        )
    )


def quarantine_log_rows(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """The rows of both logs that can never be stored, one output row per input row."""
    return quarantined(ads_views, "ads_views").unionByName(quarantined(product_views, "product_views"))
