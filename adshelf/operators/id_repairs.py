"""Suggest the active advertiser that an unknown ID in the logs was probably meant to be.

Comparing every unknown ID with every active one would not scale. Two texts that differ by one
character become equal once that character is deleted, so both sides list their shortened forms
and are joined on them; only what meets there is compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.operators.activity import active_list
from adshelf.operators.log_reports import inactive_advertiser_activity


def _folded(name: str) -> Column:
    return F.translate(name, ascii_lowercase, ascii_uppercase)


def _shortened(name: str) -> Column:
    """The text itself and all its forms with one character deleted."""
    text, length = F.col(name), F.length(name)

    def without(i: Column) -> Column:  # the place after the last deletes nothing
        return F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, length))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), length), without))


def suggest_id_repairs(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Pairs of an unknown ID and an active ID at most one edit apart, with the traffic at stake.

    An edit adds, removes or replaces one character (a code point, white space included).
    Letters a-z equal A-Z: ``edits`` is 0 where only they differ. ``candidates`` is the number of
    active IDs suggested for the unknown one; a single candidate is the safest repair. Unknown
    IDs close to no active ID have no row.
    """
    active = active_list(advertiser_ids).distinct().select(F.col("advertiser_id").alias("active_id"))
    active = active.withColumn("meant", _folded("active_id"))
    # Only lengths within one of an active ID's can match; there are few distinct lengths.
    lengths = active.select(F.explode(F.array(*[F.length("meant") + d for d in (-1, 0, 1)])).alias("length")).distinct()
    unknown = inactive_advertiser_activity(ads_views, product_views, advertiser_ids)
    unknown = unknown.withColumn("written", _folded("advertiser_id")).withColumn("length", F.length("written"))
    unknown = unknown.join(lengths, "length", "left_semi")

    unknown = unknown.select(
        F.col("advertiser_id").alias("unknown_id"), "written", "ad_rows", "view_rows",
        F.explode(_shortened("written")).alias("form"),
    )
    met = unknown.join(active.select("*", F.explode(_shortened("meant")).alias("form")), "form")
    close = met.where(F.levenshtein("written", "meant") <= 1).drop("form").distinct()
    return close.select(
        "unknown_id",
        "active_id",
        (F.col("written") != F.col("meant")).cast("int").alias("edits"),
        F.count("*").over(Window.partitionBy("unknown_id")).alias("candidates"),
        "ad_rows",
        "view_rows",
    )
