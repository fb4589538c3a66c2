"""Staged model outputs: parsing, rejection, batch refusal and the rows a load applies.

Staged rows are text as read from files. A row is *rejected* when its metric is
not a finite decimal number or its date is not a valid ``YYYY-MM-DD`` day
(optionally followed by `` 00:00:00``). A *batch* is refused as a whole when any
of its parsed rows has a NULL or over-long advertiser_id, product_id or model.
Within a batch a key given twice takes the row with the larger ``row_seq``; across
batches, later batches overwrite earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions import is_long, parse_metric, parse_staged_date, round_metric
from adshelf.schemas import KEY

STORE_COLUMNS = ["advertiser_id", "product_id", "metric", "date", "model"]


def _parsed_columns(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {"_metric": parse_metric("metric"), "_date": parse_staged_date("date")}
    )


def parse_staged_scores(staged: DataFrame) -> DataFrame:
    """Rows whose metric and date parse, with the metric rounded as stored (five
    places, exact halves to even) and the date as a day. Keys are copied as they
    are, even when too long or repeated; batch refusal is not applied here."""
    return (
        _parsed_columns(staged)
        .where(F.col("_metric").isNotNull() & F.col("_date").isNotNull())
        .select(
            "row_seq",
            "batch_id",
            "advertiser_id",
            "product_id",
            round_metric("_metric").alias("metric"),
            F.col("_date").alias("date"),
            "model",
        )
    )


def rejected_staged_rows(staged: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, with which of metric and date failed to parse."""
    return (
        _parsed_columns(staged)
        .select(
            "row_seq",
            "batch_id",
            F.col("_metric").isNull().alias("bad_metric"),
            F.col("_date").isNull().alias("bad_date"),
        )
        .where(F.col("bad_metric") | F.col("bad_date"))
    )


def rejection_reason() -> Column:
    """'bad_metric_and_date', 'bad_metric' or 'bad_date' for a rejected row."""
    return (
        F.when(F.col("bad_metric") & F.col("bad_date"), F.lit("bad_metric_and_date"))
        .when(F.col("bad_metric"), F.lit("bad_metric"))
        .otherwise(F.lit("bad_date"))
    )


def refused_batches(parsed: DataFrame) -> DataFrame:
    """Batches holding a parsed row with a NULL or over-long key string.

    ``parsed`` is ``parse_staged_scores`` output. A row may count in both columns.
    Repeated keys do not refuse a batch.
    """
    null_key = F.col("advertiser_id").isNull() | F.col("product_id").isNull() | F.col("model").isNull()
    long_key = is_long("advertiser_id") | is_long("product_id") | is_long("model")
    return (
        parsed.groupBy("batch_id")
        .agg(F.count_if(null_key).alias("null_keys"), F.count_if(long_key).alias("long_keys"))
        .where(F.col("null_keys") + F.col("long_keys") > 0)
    )


def accepted_batch_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows of batches that are not refused, each key once per batch (the
    row with the larger row_seq). Keeps batch_id for per-batch use."""
    refused = refused_batches(parsed).select("batch_id")
    accepted = parsed.join(refused, "batch_id", "left_anti")
    return accepted.groupBy("batch_id", *KEY).agg(
        F.max_by("metric", "row_seq").alias("metric"), F.max("row_seq").alias("row_seq")
    )


def load_rows(parsed: DataFrame) -> DataFrame:
    """The rows a load applies to the store, one per key.

    Applying batches one after another in batch_id order leaves, for every key,
    the value of the last batch that carries it, and within that batch the row
    with the larger row_seq. So the whole load is one aggregate ordered by
    (batch_id, row_seq) and one upsert, instead of one store rewrite per batch.
    """
    refused = refused_batches(parsed).select("batch_id")
    accepted = parsed.join(refused, "batch_id", "left_anti")
    order = F.struct("batch_id", "row_seq")
    return accepted.groupBy(*KEY).agg(F.max_by("metric", order).alias("metric")).select(STORE_COLUMNS)


def staged_vs_store_diff(parsed: DataFrame, recs: DataFrame) -> DataFrame:
    """Per applied batch, against the current store: keys it would insert, update
    (a different rounded metric; a stored NaN always differs) or leave equal."""
    rows = accepted_batch_rows(parsed)
    stored = recs.select(*KEY, F.col("metric").alias("stored"), F.lit(True).alias("present"))
    joined = rows.join(stored, KEY, "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    same = present & ~F.isnan(F.col("stored")) & F.coalesce(F.col("stored") == F.col("metric"), F.lit(False))
    return joined.groupBy("batch_id").agg(
        F.count_if(~present).alias("inserts"),
        F.count_if(present & ~same).alias("updates"),
        F.count_if(same).alias("unchanged"),
    )


def store_changes(parsed: DataFrame, recs: DataFrame) -> DataFrame:
    """What each batch adds to the store or changes in it, one row per batch and key.

    ``recs`` is the store before the first batch; a later batch is compared with what the
    earlier ones left. ``old_metric`` is NULL for an insert. Keys whose metric stays equal
    give no row; a stored NaN or NULL is always changed, because loaded metrics are finite.
    """
    rows = accepted_batch_rows(parsed)
    stored = recs.select(*KEY, F.struct(F.col("metric").alias("metric")).alias("stored"))
    earlier = F.lag(F.struct("metric")).over(Window.partitionBy(*KEY).orderBy("batch_id"))
    compared = rows.join(stored, KEY, "left").withColumn("old", F.coalesce(earlier, "stored"))
    return compared.where(F.col("old").isNull() | ~F.col("old.metric").eqNullSafe(F.col("metric"))).select(
        "batch_id",
        *KEY,
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("old.metric").alias("old_metric"),
        F.col("metric").alias("new_metric"),
    )
