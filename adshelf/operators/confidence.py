"""Click-through rates that can be trusted for rarely shown products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ctr_confidence(products: DataFrame, z: float = 1.645) -> DataFrame:
    """``expected_ctr`` and ``low_ctr`` of every product, from the counts of ``ctr_by_product``.

    A product shown a few times says little, so its rate is pulled towards its advertiser's.
    How far depends on how much the advertiser's products differ beyond chance: their spread
    gives ``r``, from 0 (all alike) to 1. ``low_ctr`` is the lower end of the interval that
    ``z`` standard errors span (1.645: the true rate is higher in 95 of 100 cases). Advertisers
    do not influence each other, and the rates used for ranking stay as they are.
    """
    n, c = F.col("ad_rows"), F.col("clicks")
    # One row per advertiser, joined back: a window would gather a busy one in one task.
    totals = products.groupBy("advertiser_id").agg(
        (F.count("*") - 1).alias("others"),
        F.sum(n).alias("all_rows"),
        (F.sum(c) / F.sum(n)).alias("m"),
        F.sum(c * c / n).alias("squares"),
        F.sum(n.cast("double") * n).alias("row_squares"),
    )
    m, rows, others = F.col("m"), F.col("all_rows"), F.col("others")
    spread = F.try_divide(F.col("squares") - rows * m * m, m * (1 - m)) - others
    differ = F.coalesce(F.try_divide(spread, rows - F.col("row_squares") / rows - others), F.lit(0.0))
    totals = totals.select("advertiser_id", "m", F.greatest(F.lit(0.0), F.least(F.lit(1.0), differ)).alias("r"))

    r, e, u = F.col("r"), F.col("expected_ctr"), F.col("u")
    error = F.sqrt(F.greatest(e * (1 - e), F.lit(0.0)) * u + z * z * u * u / 4)
    return (
        products.join(totals, "advertiser_id")
        .withColumn("expected_ctr", (r * c + (1 - r) * m) / (r * n + 1 - r))
        .withColumn("u", r / (r * n + 1 - r))
        .select(
            "advertiser_id",
            "product_id",
            "ad_rows",
            "clicks",
            "expected_ctr",
            F.when(e == 0, F.lit(0.0)).otherwise(e * e / (e + z * z * u / 2 + z * error)).alias("low_ctr"),
        )
    )
