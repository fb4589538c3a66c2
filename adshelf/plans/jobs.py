"""Ready-to-run jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``advertiser_ids``,
``ads_views``, ``product_views``, ``recommendations``, ``staged_scores`` and
``lookup_requests``. Read-only reports return their result directly. Jobs that
change the store work on a copy of ``recommendations`` written under the shared
checkpoint folder (the input folder is never written) and return the store
afterwards.

Where a query takes parameters, the job derives them from the tables so it runs
on any data: the run date is the day after the newest stored list (the next
label of the daily schedule), a lookup asks about the advertiser with the most
stored rows, and so on. The functions in ``operators`` and ``plans`` take every
parameter explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.operators import log_reports, outcomes, requests, staged, store_reports
from adshelf.operators.activity import filter_active, quarantine_log_rows, score_active
from adshelf.operators.confidence import ctr_confidence
from adshelf.operators.forecast import fit_forecast, forecast_errors, forecast_views, weekly_views
from adshelf.operators.id_repairs import suggest_id_repairs
from adshelf.operators.scoring import (
    ctr_by_product,
    daily_ctr_by_product,
    daily_views_by_product,
    top_ctr_for,
    top_product_for,
    views_by_product,
)
from adshelf.operators.sessions import request_sessions
from adshelf.operators.trends import (
    daily_catalogs,
    rolling_catalog_size,
    traffic_shifts,
    trending_products,
    updated_heat,
)
from adshelf.operators.weekly import weekly_advertiser_report
from adshelf.plans.changes import export_store_changes, read_changes
from adshelf.plans.daily import (
    backfill_recommendations,
    catch_up_runs,
    daily_recommendations,
)
from adshelf.plans.ingest import compact_by_date, ingest_log, read_raw
from adshelf.plans.loading import load_staged_scores
from adshelf.schemas import ADS_VIEWS, DEFAULT_K, PRODUCT_VIEWS, TOP_CTR, TOP_CTR_LIST, TOP_PRODUCT_LIST
from adshelf.session import new_work_dir
from adshelf.sources.csv_io import read_csv, write_csv
from adshelf.sources.sql import adhoc_sql
from adshelf.sources.store import write_store
from adshelf.sources.tables import read_table, table_path

# ------------------------------------------------------------------ parameters


def latest_list_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The newest date in ``recommendations``."""
    d = read_table(spark, tables_dir, "recommendations").agg(F.max("date").alias("d")).first().d
    if d is None:
        raise ValueError("the recommendations table is empty")
    return d


def default_run_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The next label of the daily schedule: the day after the newest stored list."""
    return latest_list_date(spark, tables_dir) + dt.timedelta(days=1)


def busiest_advertiser(spark: SparkSession, tables_dir: str) -> str:
    """The advertiser with the most stored rows (ties to the smaller ID)."""
    recs = read_table(spark, tables_dir, "recommendations")
    row = recs.groupBy("advertiser_id").count().orderBy(F.desc("count"), F.asc("advertiser_id")).first()
    return row.advertiser_id


def _copy_store(spark: SparkSession, tables_dir: str, work: str) -> str:
    return write_store(read_table(spark, tables_dir, "recommendations"), f"{work}/store")


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "ads_views"),
        read_table(spark, tables_dir, "product_views"),
        read_table(spark, tables_dir, "advertiser_ids"),
    )


# ------------------------------------------------------------- the daily tasks


def filter_active_ads_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-log rows of active advertisers; also written as a headed CSV intermediate."""
    ads, _, active = _logs(spark, tables_dir)
    out = filter_active(ads, active)
    write_csv(out, f"{new_work_dir(spark, 'active_ads_views')}/active_ads_views.csv")
    return out


def filter_active_product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-view rows of active advertisers; also written as a headed CSV intermediate."""
    _, views, active = _logs(spark, tables_dir)
    out = filter_active(views, active)
    write_csv(out, f"{new_work_dir(spark, 'active_product_views')}/active_product_views.csv")
    return out


def compute_top_ctr_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The CTR model for the next run date, handed on as a headed CSV intermediate
    and read back from it by column name."""
    ads, _, active = _logs(spark, tables_dir)
    lists = top_ctr_for(ads, active, default_run_date(spark, tables_dir), k)
    path = write_csv(lists, f"{new_work_dir(spark, 'top_ctr')}/top_ctr.csv")
    return read_csv(spark, path, TOP_CTR_LIST)


def compute_top_product_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The popularity model for the next run date, via its headed CSV intermediate."""
    _, views, active = _logs(spark, tables_dir)
    lists = top_product_for(views, active, default_run_date(spark, tables_dir), k)
    path = write_csv(lists, f"{new_work_dir(spark, 'top_products')}/top_products.csv")
    return read_csv(spark, path, TOP_PRODUCT_LIST)


def daily_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run for the next run date, upserted into a copy of the store."""
    work = new_work_dir(spark, "daily_recommendations")
    store = _copy_store(spark, tables_dir, work)
    ads, views, active = _logs(spark, tables_dir)
    return daily_recommendations(
        spark, ads, views, active, store, default_run_date(spark, tables_dir), work_dir=work
    )


def backfill_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill over days whose labels run from the day before the newest list to
    two days after it, so both existing and new lists are written."""
    latest = latest_list_date(spark, tables_dir)
    work = new_work_dir(spark, "backfill")
    store = _copy_store(spark, tables_dir, work)
    ads, views, active = _logs(spark, tables_dir)
    return backfill_recommendations(
        spark,
        ads,
        views,
        active,
        store,
        latest - dt.timedelta(days=2),
        latest + dt.timedelta(days=1),
        work_dir=work,
    )


def catch_up_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up over labels from two days before the newest list to two days after
    it: the stored labels are left alone, the two new ones are run."""
    latest = latest_list_date(spark, tables_dir)
    work = new_work_dir(spark, "catch_up")
    store = _copy_store(spark, tables_dir, work)
    ads, views, active = _logs(spark, tables_dir)
    return catch_up_runs(
        spark,
        ads,
        views,
        active,
        store,
        latest - dt.timedelta(days=3),
        latest + dt.timedelta(days=1),
        work_dir=work,
    )


def load_staged_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every staged batch into a copy of the store."""
    work = new_work_dir(spark, "load_staged_scores")
    store = _copy_store(spark, tables_dir, work)
    return load_staged_scores(spark, read_table(spark, tables_dir, "staged_scores"), store, work_dir=work)


# ------------------------------------------------------------------ log reports


def ctr_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, ad rows and CTR of every product of every active advertiser, before any top-k cut."""
    ads, _, active = _logs(spark, tables_dir)
    return score_active(ads, active, ctr_by_product)


def views_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View count of every product of every active advertiser, before any top-k cut."""
    _, views, active = _logs(spark, tables_dir)
    return score_active(views, active, views_by_product)


def daily_ctr_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per product of each active advertiser per event day, to show the trend behind the all-time ranking."""
    ads, _, active = _logs(spark, tables_dir)
    return score_active(ads, active, daily_ctr_by_product)


def daily_views_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per product of each active advertiser per event day."""
    _, views, active = _logs(spark, tables_dir)
    return score_active(views, active, daily_views_by_product)


def advertiser_ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall CTR of each active advertiser's ads."""
    ads, _, active = _logs(spark, tables_dir)
    return log_reports.advertiser_ctr(ads, active)


def advertiser_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks, other ad rows and views per advertiser and event day, for dashboards."""
    ads, views, _ = _logs(spark, tables_dir)
    return log_reports.advertiser_daily_activity(ads, views)


def product_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad rows, clicks, views and CTR side by side per product of each active advertiser."""
    return log_reports.product_engagement(*_logs(spark, tables_dir))


def catalog_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products each active advertiser shows, overall and per log."""
    return log_reports.catalog_size(*_logs(spark, tables_dir))


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of each active advertiser's distinct products across both logs."""
    return log_reports.approx_distinct_products(*_logs(spark, tables_dir))


def approx_view_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of product view counts per active advertiser, for sizing lists."""
    _, views, active = _logs(spark, tables_dir)
    return log_reports.approx_view_count_quantiles(views, active)


def approx_heavy_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products drawing at least 1% of an active advertiser's ad rows."""
    ads, _, active = _logs(spark, tables_dir)
    return log_reports.approx_heavy_products(ads, active)


def inactive_advertiser_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic of advertisers missing from the active list, which the daily run drops."""
    return log_reports.inactive_advertiser_activity(*_logs(spark, tables_dir))


def log_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per log and check, for operators before the daily run."""
    return log_reports.log_quality_report(*_logs(spark, tables_dir))


def silent_feeds_job(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2025, 3, 3),
    last_day: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Stretches of days on which an active advertiser's log feed sent nothing."""
    return log_reports.silent_feeds(*_logs(spark, tables_dir), first_day, last_day)


def backtest_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's clicks and views both models' lists would have caught."""
    return outcomes.backtest_models(*_logs(spark, tables_dir))


def ctr_confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's CTR pulled towards its advertiser's rate, with a lower bound."""
    return ctr_confidence(ctr_by_product_job(spark, tables_dir))


def suggest_id_repairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active IDs that unknown advertiser IDs in the logs were probably meant to be."""
    return suggest_id_repairs(*_logs(spark, tables_dir))


def rolling_catalog_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products in the week and the four weeks up to each day, from one
    stored summary per active advertiser and day."""
    path = f"{new_work_dir(spark, 'daily_catalogs')}/catalogs"
    daily_catalogs(*_logs(spark, tables_dir)).write.parquet(path)
    return rolling_catalog_size(spark.read.parquet(path))


def traffic_shifts_job(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2025, 2, 17),
    last_day: dt.date = dt.date(2025, 4, 13),
) -> DataFrame:
    """Stretches of steady traffic of each active advertiser and log; a new one starts with a shift."""
    return traffic_shifts(*_logs(spark, tables_dir), first_day, last_day)


def trending_products_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Products gaining or losing interest, from a stored table of decayed views that the next
    day's run can update with newly arrived rows alone."""
    _, views, active = _logs(spark, tables_dir)
    path = f"{new_work_dir(spark, 'product_heat')}/heat"
    updated_heat(None, views, as_of).write.parquet(path)
    return trending_products(spark.read.parquet(path), active, as_of)


def forecast_product_views_job(
    spark: SparkSession, tables_dir: str, last_day: dt.date = dt.date(2025, 3, 25)
) -> DataFrame:
    """Expected views of each active advertiser's products in the seven days after ``last_day``.
    The model and its errors are kept in the run's work folder."""
    active, views = read_table(spark, tables_dir, "advertiser_ids"), read_table(spark, tables_dir, "product_views")
    work = new_work_dir(spark, "forecast_product_views")
    weekly_views(views, active, last_day).write.parquet(f"{work}/weeks")
    weeks = spark.read.parquet(f"{work}/weeks")
    model = fit_forecast(weeks)
    model.save(f"{work}/model")
    forecast_errors(weeks, model).write.parquet(f"{work}/errors")
    return forecast_views(weeks, model)


def quarantine_log_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined rows of both logs, written as the quarantine table."""
    ads, views, _ = _logs(spark, tables_dir)
    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    quarantine_log_rows(ads, views).write.parquet(path)
    return spark.read.parquet(path)


def ingest_ads_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the ad log as a typed table partitioned by event date."""
    work = new_work_dir(spark, "ingest_ads_views")
    raw = read_raw(spark, table_path(tables_dir, "ads_views"), ADS_VIEWS)
    return ingest_log(spark, raw, f"{work}/ads_views", f"{work}/quarantine")


def ingest_product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the view log as a typed table partitioned by event date."""
    work = new_work_dir(spark, "ingest_product_views")
    raw = read_raw(spark, table_path(tables_dir, "product_views"), PRODUCT_VIEWS)
    return ingest_log(spark, raw, f"{work}/product_views", f"{work}/quarantine")


def compact_ads_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad log re-laid out by event date."""
    work = new_work_dir(spark, "compact_ads_views")
    return compact_by_date(spark, read_table(spark, tables_dir, "ads_views"), f"{work}/ads_views")


# ---------------------------------------------------------------- store reports


def _recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recommendations")


def advertiser_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct advertisers in the store (the statistics endpoint's count)."""
    return store_reports.advertiser_count(_recs(spark, tables_dir))


def approx_advertiser_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct advertisers in the store."""
    return store_reports.approx_advertiser_count(_recs(spark, tables_dir))


def model_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of store rows where both models list the same product for the same advertiser and date."""
    return store_reports.model_pairs(_recs(spark, tables_dir))


def match_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the two models agree per advertiser, most agreement first, with positions."""
    return store_reports.match_counts(_recs(spark, tables_dir))


def recommendation_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics document: distinct advertisers and the sorted per-advertiser agreement counts."""
    return store_reports.recommendation_stats(_recs(spark, tables_dir))


def overlap_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products both models list per advertiser and date."""
    return store_reports.overlap_by_date(_recs(spark, tables_dir))


def shared_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products both models list for an advertiser on a date, with both metrics."""
    return store_reports.shared_products(_recs(spark, tables_dir))


def distinct_run_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates for which the store holds any list."""
    return store_reports.distinct_run_dates(_recs(spark, tables_dir))


def ranked_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store row with its position in its list (the store keeps no rank)."""
    return store_reports.ranked_recommendations(_recs(spark, tables_dir))


def oversized_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists holding more than 20 rows, left behind because reloads never delete."""
    return store_reports.oversized_lists(_recs(spark, tables_dir))


def store_summary_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date and model: advertisers with lists, rows and unusable metrics."""
    return store_reports.store_summary_by_date(_recs(spark, tables_dir))


def store_integrity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows whose values break their model's meaning, for repair before serving."""
    return store_reports.store_integrity_check(_recs(spark, tables_dir))


def advertiser_run_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and model: first and last stored date, dates stored and days missing."""
    return store_reports.advertiser_run_coverage(_recs(spark, tables_dir))


def list_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day churn of each list: products added, removed and kept since the previous stored date."""
    return store_reports.list_changes(_recs(spark, tables_dir))


def list_rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each product kept in a list moved since the list's previous stored date."""
    return store_reports.list_rank_changes(_recs(spark, tables_dir))


def stored_list_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the products of each stored list did in the logs on the day the list was for."""
    ads, views, _ = _logs(spark, tables_dir)
    return outcomes.stored_list_outcomes(_recs(spark, tables_dir), ads, views)


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one model's stored lists draw a truly higher click-through rate than the other's."""
    return outcomes.compare_models(stored_list_outcomes_job(spark, tables_dir))


def weekly_advertiser_report_job(
    spark: SparkSession, tables_dir: str, week_start: dt.date = dt.date(2025, 3, 17)
) -> DataFrame:
    """Each active advertiser's week: traffic, new products, clicks on listed products, lists and lookups."""
    reqs = read_table(spark, tables_dir, "lookup_requests")
    return weekly_advertiser_report(*_logs(spark, tables_dir), _recs(spark, tables_dir), reqs, week_start)


def missing_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active advertisers without a list on the newest stored date."""
    day = latest_list_date(spark, tables_dir)
    return store_reports.missing_lists(read_table(spark, tables_dir, "advertiser_ids"), _recs(spark, tables_dir), day)


def recommendations_for_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CTR list of the advertiser with the most stored rows, on the newest date."""
    return store_reports.recommendations_for(
        _recs(spark, tables_dir),
        busiest_advertiser(spark, tables_dir),
        TOP_CTR,
        latest_list_date(spark, tables_dir),
    )


def recommendation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the advertiser with the most stored rows, asked the day before the
    newest stored date (so one later date is included)."""
    return store_reports.recommendation_history(
        _recs(spark, tables_dir),
        busiest_advertiser(spark, tables_dir),
        latest_list_date(spark, tables_dir) - dt.timedelta(days=1),
    )


def recommendation_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored list as a JSON document, also written to an export folder (one
    JSON line per list, partitioned by date)."""
    payloads = store_reports.recommendation_payloads(_recs(spark, tables_dir))
    store_reports.write_payloads(payloads, f"{new_work_dir(spark, 'payloads')}/payloads")
    return payloads


# ---------------------------------------------------------------- staged scores


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_scores")


def parse_staged_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged model outputs whose metric and date parse, metric rounded as stored."""
    return staged.parse_staged_scores(_staged(spark, tables_dir))


def rejected_staged_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that cannot be loaded, with which field failed to parse."""
    return staged.rejected_staged_rows(_staged(spark, tables_dir))


def refused_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches the store would refuse as a whole (a NULL or over-long key)."""
    return staged.refused_batches(staged.parse_staged_scores(_staged(spark, tables_dir)))


def staged_vs_store_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: keys it would insert, update or leave equal in the current store."""
    return staged.staged_vs_store_diff(staged.parse_staged_scores(_staged(spark, tables_dir)), _recs(spark, tables_dir))


def export_store_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of the staged batches: each key that a batch adds to the store or changes."""
    feed = f"{new_work_dir(spark, 'export_store_changes')}/changes"
    return read_changes(spark, export_store_changes(spark, _staged(spark, tables_dir), _recs(spark, tables_dir), feed))


# ---------------------------------------------------------------- request log


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")


def request_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day and endpoint, with distinct advertisers asked about."""
    return requests.request_volume(_requests(spark, tables_dir))


def top_requested_advertisers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 advertisers drawing the most requests."""
    return requests.top_requested_advertisers(_requests(spark, tables_dir))


def request_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client retries (the same request again within 5 seconds) and the first request of each chain."""
    return requests.request_retries(_requests(spark, tables_dir))


def request_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of requests about one advertiser and how many different answers they needed."""
    return request_sessions(_requests(spark, tables_dir))


def bulk_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup request answered as the lookup endpoint would have on its day."""
    return requests.bulk_lookup(_requests(spark, tables_dir), _recs(spark, tables_dir))


def bulk_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged history request answered as the history endpoint would have on its day."""
    return requests.bulk_history(_requests(spark, tables_dir), _recs(spark, tables_dir))


def unanswered_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup and history requests the service answered with no rows (its not-found responses)."""
    return requests.unanswered_requests(_requests(spark, tables_dir), _recs(spark, tables_dir))


def lookup_hit_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lookup requests answered with a list, per request day and model."""
    return requests.lookup_hit_rate(_requests(spark, tables_dir), _recs(spark, tables_dir))


def request_list_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the newest list was when each lookup request arrived."""
    return requests.request_list_age(_requests(spark, tables_dir), _recs(spark, tables_dir))


def list_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each active advertiser's newest list per model lags the store's newest date."""
    return store_reports.list_freshness(
        read_table(spark, tables_dir, "advertiser_ids"), _recs(spark, tables_dir), latest_list_date(spark, tables_dir)
    )


# -------------------------------------------------------------------- ad hoc SQL

# A representative ad-hoc question: per stored date, how many advertisers and
# lookups, joining the store to the request log.
ADHOC_EXAMPLE = """
WITH lookups AS (
  SELECT to_date(requested_at) AS date, model, COUNT(*) AS lookups
  FROM lookup_requests
  WHERE endpoint = 'recommendations'
  GROUP BY 1, 2
)
SELECT r.date, r.model,
       COUNT(DISTINCT r.advertiser_id) AS advertisers,
       COUNT(*) AS rows,
       COALESCE(MAX(l.lookups), 0) AS lookups
FROM recommendations r
LEFT JOIN lookups l ON l.date = r.date AND l.model = r.model
GROUP BY r.date, r.model
"""


def adhoc_sql_job(spark: SparkSession, tables_dir: str, query: str = ADHOC_EXAMPLE) -> DataFrame:
    """Run an ad-hoc SQL statement over the tables (by default, lists and lookups per stored date)."""
    return adhoc_sql(spark, tables_dir, query)
