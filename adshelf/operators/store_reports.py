"""Read queries over the recommendations store.

All take the store as a ``DataFrame`` (``sources.store.read_store``) and return a
``DataFrame``; nothing is collected. Date-bounded reads filter on the partition
column, so the scan prunes to the folders they need.

Agreement between the models is computed without a self-join where only counts
are needed: the store key is unique, so a (advertiser, product, date) group with
``n`` rows under distinct models holds ``n * (n - 1)`` ordered pairs of rows with
different models. Counting per model first (``n^2 - sum(c_model^2)``) keeps that
exact even if a key were ever stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions import is_long
from adshelf.operators.ordering import with_global_position
from adshelf.operators.scoring import rank_within
from adshelf.schemas import DEFAULT_K, HISTORY_DAYS, LIST, MODELS, TOP_CTR, TOP_PRODUCT

SLOT = ["advertiser_id", "product_id", "date"]


def _unusable(metric: Column) -> Column:
    return metric.isNull() | F.isnan(metric)


def metric_order(metric: str = "metric") -> list[Column]:
    """Metric descending with NaN and NULL after every number, then product_id."""
    m = F.col(metric)
    return [_unusable(m).asc(), m.desc_nulls_last(), F.col("product_id").asc()]


# ---------------------------------------------------------------- service reads


def _day(today: dt.date | None) -> Column:
    """``today`` as a date column; the session's current date when not given."""
    return F.current_date() if today is None else F.lit(today).cast("date")


def recommendations_for(
    recs: DataFrame, advertiser_id: str, model: str, today: dt.date | None = None
) -> DataFrame:
    """Today's list for one advertiser and one model (the lookup endpoint).

    Exact comparisons; no fallback to an older day; ``model`` is not validated, so
    an unknown model simply returns no rows. Lists longer than k come back whole.
    ``today`` defaults to the current date, as the service uses.
    """
    return recs.where(
        (F.col("date") == _day(today))
        & (F.col("advertiser_id") == F.lit(advertiser_id))
        & (F.col("model") == F.lit(model))
    ).select("product_id", "metric", "date")


def recommendation_history(
    recs: DataFrame, advertiser_id: str, today: dt.date | None = None, days: int = HISTORY_DAYS
) -> DataFrame:
    """One advertiser's rows dated on or after ``today - days``, newest first.

    There is no upper bound: rows dated after ``today`` are returned too, so the
    window is ``days + 1`` calendar days plus any future ones. ``today`` defaults
    to the current date.
    """
    since = F.date_sub(_day(today), days)
    return (
        recs.where((F.col("date") >= since) & (F.col("advertiser_id") == F.lit(advertiser_id)))
        .select("product_id", "metric", "date", "model")
        .orderBy(F.desc("date"), F.asc("model"), *metric_order()[:2], F.asc("product_id"))
    )


def advertiser_count(recs: DataFrame) -> DataFrame:
    """Exact number of distinct advertiser IDs in the store (0 when empty)."""
    return recs.agg(F.count_distinct("advertiser_id").cast("long").alias("advertiser_count"))


def approx_advertiser_count(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``advertiser_count`` (relative standard error ``rsd``)."""
    return recs.agg(F.approx_count_distinct("advertiser_id", rsd).cast("double").alias("advertiser_count_estimate"))


def model_pairs(recs: DataFrame) -> DataFrame:
    """Every ordered pair of store rows with equal advertiser, product and date and
    different models, both metrics side by side (an equi-join on the slot with a
    model inequality; each slot holds at most one row per model)."""
    r1 = recs.select(*SLOT, F.col("model").alias("model_1"), F.col("metric").alias("metric_1"))
    r2 = recs.select(*SLOT, F.col("model").alias("model_2"), F.col("metric").alias("metric_2"))
    return r1.join(r2, SLOT, "inner").where(F.col("model_1") != F.col("model_2")).select(
        *SLOT, "model_1", "model_2", "metric_1", "metric_2"
    )


def _slot_pairs(recs: DataFrame) -> DataFrame:
    """Ordered cross-model pairs per (advertiser, product, date), only where > 0."""
    per_model = recs.groupBy(*SLOT, "model").agg(F.count(F.lit(1)).alias("c"))
    per_slot = per_model.groupBy(*SLOT).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("c")).alias("same_model_pairs")
    )
    return per_slot.select(*SLOT, (F.col("n") * F.col("n") - F.col("same_model_pairs")).alias("pairs")).where(
        F.col("pairs") > 0
    )


def match_count_by_advertiser(recs: DataFrame) -> DataFrame:
    """match_count per advertiser with at least one cross-model pair."""
    return _slot_pairs(recs).groupBy("advertiser_id").agg(F.sum("pairs").cast("long").alias("match_count"))


def match_counts(recs: DataFrame) -> DataFrame:
    """match_count per advertiser, most agreement first, with its 1-based position
    (ties by advertiser_id). The global position is computed range by range, so
    no task holds all advertisers."""
    counts = match_count_by_advertiser(recs)
    return with_global_position(counts, [F.desc("match_count"), F.asc("advertiser_id")])


def recommendation_stats(recs: DataFrame) -> DataFrame:
    """One row: ``advertiser_count`` and ``matching_stats``, the sorted list of
    (advertiser_id, match_count) for advertisers whose models agree at least once.

    Both parts are aggregated in parallel; only the final list, one element per
    agreeing advertiser, is assembled in one place because the response is one
    document. The count survives an empty match list (and an empty store gives
    0 and an empty list).
    """
    counts = match_count_by_advertiser(recs)
    advertisers = recs.select("advertiser_id").distinct().join(counts, "advertiser_id", "left")
    entry = F.when(
        F.col("match_count").isNotNull(),
        F.struct((-F.col("match_count")).alias("k"), "advertiser_id", "match_count"),
    )
    return advertisers.agg(
        F.count(F.lit(1)).cast("long").alias("advertiser_count"),
        F.transform(
            F.sort_array(F.collect_list(entry)),
            lambda e: F.struct(e["advertiser_id"].alias("advertiser_id"), e["match_count"].alias("match_count")),
        ).alias("matching_stats"),
    )


def overlap_by_date(recs: DataFrame) -> DataFrame:
    """Per (advertiser, date): products listed under two or more distinct models."""
    per_product = recs.groupBy(*SLOT).agg(F.count_distinct("model").alias("models"))
    return (
        per_product.where(F.col("models") >= 2)
        .groupBy("advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def shared_products(recs: DataFrame) -> DataFrame:
    """Products both models list for an advertiser on a date, both metrics side by side."""
    is_ctr = F.col("model") == F.lit(TOP_CTR)
    is_views = F.col("model") == F.lit(TOP_PRODUCT)
    return (
        recs.where(F.col("model").isin(TOP_CTR, TOP_PRODUCT))
        .groupBy("advertiser_id", "date", "product_id")
        .agg(
            F.count_if(is_ctr).alias("n_ctr"),
            F.count_if(is_views).alias("n_views"),
            F.first(F.when(is_ctr, F.col("metric")), ignorenulls=True).alias("ctr"),
            F.first(F.when(is_views, F.col("metric")), ignorenulls=True).alias("views"),
        )
        .where((F.col("n_ctr") > 0) & (F.col("n_views") > 0))
        .select("advertiser_id", "date", "product_id", "ctr", "views")
    )


def distinct_run_dates(recs: DataFrame) -> DataFrame:
    """Every date with at least one stored row (NaN-only dates included)."""
    return recs.select("date").distinct()


def ranked_recommendations(recs: DataFrame) -> DataFrame:
    """Every store row with its 1-based position in its list: metric descending,
    NaN after all numbers, ties by product_id. Long lists keep all rows."""
    return recs.withColumn("position", rank_within(LIST, *metric_order()))


def oversized_lists(recs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Lists holding more than ``k`` rows (reloads never delete)."""
    return recs.groupBy(*LIST).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > F.lit(k))


def store_summary_by_date(recs: DataFrame) -> DataFrame:
    """Per (date, model): advertisers with lists, rows and unusable metrics."""
    return recs.groupBy("date", "model").agg(
        F.count_distinct("advertiser_id").alias("advertisers"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_unusable(F.col("metric"))).alias("nan_metrics"),
    )


def store_integrity_check(recs: DataFrame) -> DataFrame:
    """Rows whose values break their model's meaning, with the first problem found:
    missing_metric, unknown_model, ctr_out_of_range, bad_count, long_key."""
    m, model = F.col("metric"), F.col("model")
    problem = (
        F.when(_unusable(m), F.lit("missing_metric"))
        .when(~model.isin(*MODELS), F.lit("unknown_model"))
        .when((model == F.lit(TOP_CTR)) & ((m < 0) | (m > 1)), F.lit("ctr_out_of_range"))
        .when((model == F.lit(TOP_PRODUCT)) & ((m < 0) | (m != F.floor(m))), F.lit("bad_count"))
        .when(is_long("advertiser_id") | is_long("product_id") | is_long("model"), F.lit("long_key"))
    )
    return (
        recs.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("advertiser_id", "product_id", "model", "date", "metric", "problem")
    )


def advertiser_run_coverage(recs: DataFrame) -> DataFrame:
    """Per (advertiser, model): first and last stored date, distinct dates, and the
    calendar days in between without a stored row."""
    return (
        recs.groupBy("advertiser_id", "model")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("dates"),
        )
        .withColumn(
            "gaps",
            (F.datediff("last_date", "first_date") + F.lit(1) - F.col("dates")).cast("long"),
        )
    )


def list_changes(recs: DataFrame) -> DataFrame:
    """Day-over-day churn of each (advertiser, model) list against its previous
    stored date: products added, removed and kept. Metrics are ignored.

    The previous list is re-keyed to the date that follows it, so the comparison
    is one full outer join on (advertiser, model, date, product) rather than a
    join per pair of dates.
    """
    lists = recs.select(*LIST).distinct()
    by_list = Window.partitionBy("advertiser_id", "model").orderBy("date")
    dates = lists.select(
        *LIST,
        F.lag("date").over(by_list).alias("prev_date"),
        F.lead("date").over(by_list).alias("next_date"),
    )
    products = recs.select(*LIST, "product_id").distinct()
    current = products.withColumn("now", F.lit(1))
    previous = (
        products.join(dates.where(F.col("next_date").isNotNull()), LIST)
        .select("advertiser_id", "model", F.col("next_date").alias("date"), "product_id")
        .withColumn("before", F.lit(1))
    )
    both = current.join(previous, [*LIST, "product_id"], "full_outer")
    counts = both.groupBy(*LIST).agg(
        F.count_if(F.col("now").isNotNull() & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("now").isNull() & F.col("before").isNotNull()).alias("removed"),
        F.count_if(F.col("now").isNotNull() & F.col("before").isNotNull()).alias("kept"),
    )
    return (
        counts.join(dates.where(F.col("prev_date").isNotNull()).select(*LIST, "prev_date"), LIST)
        .select("advertiser_id", "model", "date", "prev_date", "added", "removed", "kept")
    )


def list_rank_changes(recs: DataFrame) -> DataFrame:
    """For each product kept in a list since the list's previous stored date: its
    position then and now, and how far it moved (positive = moved up).

    Positions are those of ``ranked_recommendations``; as in ``list_changes``, the
    previous list is re-keyed to the date that follows it, so the comparison is
    one equi-join on (advertiser, model, date, product).
    """
    ranked = ranked_recommendations(recs).select(*LIST, "product_id", "position")
    by_list = Window.partitionBy("advertiser_id", "model").orderBy("date")
    dates = recs.select(*LIST).distinct().select(
        *LIST, F.lag("date").over(by_list).alias("prev_date"), F.lead("date").over(by_list).alias("next_date")
    )
    previous = ranked.join(dates.where(F.col("next_date").isNotNull()), LIST).select(
        "advertiser_id",
        "model",
        F.col("next_date").alias("date"),
        F.col("date").alias("prev_date"),
        "product_id",
        F.col("position").alias("prev_position"),
    )
    return ranked.join(previous, [*LIST, "product_id"]).select(
        "advertiser_id",
        "model",
        "date",
        "prev_date",
        "product_id",
        "position",
        "prev_position",
        (F.col("prev_position") - F.col("position")).alias("moved"),
    )


def missing_lists(advertiser_ids: DataFrame, recs: DataFrame, day: dt.date) -> DataFrame:
    """Active advertisers and models with no stored row dated ``day``."""
    wanted = (
        advertiser_ids.where(F.col("advertiser_id").isNotNull())
        .select("advertiser_id")
        .distinct()
        .select("advertiser_id", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    )
    present = recs.where(F.col("date") == F.lit(day).cast("date")).select("advertiser_id", "model")
    return wanted.join(present, ["advertiser_id", "model"], "left_anti")


def recommendation_payloads(recs: DataFrame) -> DataFrame:
    """One document per stored list, for a serving cache.

    ``products`` holds the list's (product_id, metric) pairs ordered by metric
    descending, NaN last, then product_id; ``payload`` is the JSON document
    ``{"recommendations": [{product_id, metric, date}, ...]}`` in the same order.
    Lists are small (about k rows), so each is assembled within one group.
    Standard JSON has no NaN: a NaN metric is written as the string "NaN", which
    ``float()`` reads back as NaN; a NULL metric is written as ``null``.
    """
    m = F.col("metric")
    grouped = recs.groupBy(*LIST).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    _unusable(m).alias("unusable"),
                    (-F.coalesce(m, F.lit(0.0))).alias("neg_metric"),
                    F.col("product_id"),
                    m.alias("metric"),
                )
            )
        ).alias("items")
    )
    products = F.transform(
        "items", lambda e: F.struct(e["product_id"].alias("product_id"), e["metric"].alias("metric"))
    )
    day = F.date_format("date", "yyyy-MM-dd")
    documents = F.transform(
        "items",
        lambda e: F.struct(
            e["product_id"].alias("product_id"), e["metric"].alias("metric"), day.alias("date")
        ),
    )
    return grouped.select(
        "advertiser_id",
        "model",
        "date",
        products.alias("products"),
        F.to_json(F.struct(documents.alias("recommendations")), {"ignoreNullFields": "false"}).alias("payload"),
    )


def list_freshness(advertiser_ids: DataFrame, recs: DataFrame, newest: dt.date) -> DataFrame:
    """Per active advertiser and model: the newest date with a stored list, and how
    many days it lies behind ``newest`` (the store's newest date); both NULL when
    the advertiser never had a list under that model."""
    wanted = (
        advertiser_ids.where(F.col("advertiser_id").isNotNull())
        .select("advertiser_id")
        .distinct()
        .select("advertiser_id", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    )
    latest = recs.groupBy("advertiser_id", "model").agg(F.max("date").alias("last_date"))
    return wanted.join(latest, ["advertiser_id", "model"], "left").select(
        "advertiser_id",
        "model",
        "last_date",
        F.datediff(F.lit(newest).cast("date"), F.col("last_date")).cast("long").alias("days_behind"),
    )


def write_payloads(payloads: DataFrame, path: str) -> str:
    """Write one JSON line per list (advertiser_id, model, date, payload) to the
    new export folder at ``path`` (an existing folder is an error, never
    replaced), partitioned by date so a cache loader can pick up one day's
    documents."""
    payloads.select("advertiser_id", "model", "date", "payload").write.partitionBy("date").json(path)
    return path
