"""How many views each product will draw in the week ahead, learned from the view log.

The log is counted once per product. A linear model then learns, from how the last week
followed from the days before it, how far to trust a product's last week and how far its
longer average, and applies that to the week ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.operators.activity import drop_null_keys, score_active
from adshelf.schemas import PRODUCT

HISTORY_DAYS = 16


def weekly_views(
    product_views: DataFrame, advertiser_ids: DataFrame, last_day: dt.date, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """View counts around ``last_day`` for each product of an active advertiser seen by then.

    ``last_week`` and ``next_week`` hold the views of the seven days up to ``last_day`` and after
    it, ``week_before`` those of the seven days before the last week. ``usual`` and
    ``usual_before`` are the average views a week over the ``history_days`` up to ``last_day``
    and up to a week earlier. The log should reach back ``history_days`` and a week.
    """
    age = F.date_diff(F.lit(last_day), F.col("date"))

    def between(first: int, last: int) -> Column:
        return F.count_if(age.between(first, last))

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*PRODUCT).agg(
            between(-7, -1).alias("next_week"),
            between(0, 6).alias("last_week"),
            between(7, 13).alias("week_before"),
            (between(0, history_days - 1) * 7 / history_days).alias("usual"),
            (between(7, history_days + 6) * 7 / history_days).alias("usual_before"),
            F.count_if(age >= 0).alias("seen"),
            F.count_if(age >= 7).alias("seen_before"),
        )

    dated = drop_null_keys(product_views).where(F.col("date").isNotNull())
    return score_active(dated, advertiser_ids, count).where(F.col("seen") > 0)


def fit_forecast(weeks: DataFrame) -> PipelineModel:
    """Learn last week's views from the weeks before it. Save the model with its ``save``."""
    known = weeks.where(F.col("seen_before") > 0).select(
        F.col("week_before").alias("recent"), F.col("usual_before").alias("usual"), F.col("last_week").alias("views")
    )
    features = VectorAssembler(inputCols=["recent", "usual"], outputCol="features")
    model = LinearRegression(labelCol="views", predictionCol="expected").fit(features.transform(known))
    return PipelineModel([features, model])


def forecast_views(weeks: DataFrame, model: PipelineModel) -> DataFrame:
    """``expected_views`` of each product in the seven days after the last one counted."""
    now = weeks.select(*PRODUCT, F.col("last_week").alias("recent"), "usual")
    return model.transform(now).select(*PRODUCT, F.greatest("expected", F.lit(0.0)).alias("expected_views"))


def forecast_errors(weeks: DataFrame, model: PipelineModel) -> DataFrame:
    """Summed squared errors over the following week, once it is in the log: of the forecast, and
    of expecting each product's last week again."""
    both = weeks.join(forecast_views(weeks, model), PRODUCT)
    return both.agg(
        F.sum(F.pow(F.col("expected_views") - F.col("next_week"), 2)).alias("squared_error"),
        F.sum(F.pow(F.col("last_week") - F.col("next_week"), 2)).cast("double").alias("repeated_week_error"),
    )
