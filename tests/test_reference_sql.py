"""Every job that has reference SQL returns exactly the rows the SQL states.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from compare import TABLES, diff, duckdb_rows, spark_rows
from conftest import data_dir

from adshelf.operators.activity import BROADCAST_CONF
from adshelf.plans import job_sql, jobs

JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(job_sql)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower() + "_job")
)


def test_every_reference_statement_has_a_job():
    statements = {n[: -len("_SQL")].lower() for n in dir(job_sql) if n.endswith("_SQL") and not n.startswith("_")}
    streamed = {n for n in statements if n.startswith("stream_")}
    assert statements - streamed == set(JOBS_WITH_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folder, name):
    tables_dir = data_dir(folder)
    got = spark_rows(getattr(jobs, name + "_job")(spark, tables_dir))
    want = duckdb_rows(tables_dir, getattr(job_sql, name.upper() + "_SQL"), TABLES)
    assert diff(got, want) is None, diff(got, want)


# Jobs whose plan depends on whether the active list may be broadcast.
ACTIVE_LIST_JOBS = [
    "compute_top_ctr",
    "compute_top_product",
    "daily_recommendations",
    "ctr_by_product",
    "views_by_product",
    "daily_ctr_by_product",
    "daily_views_by_product",
    "advertiser_ctr",
    "product_engagement",
    "catalog_size",
    "log_quality_report",
    "filter_active_ads_views",
]


@pytest.fixture()
def large_active_list(spark):
    """Treat every active list as too large to broadcast."""
    spark.conf.set(BROADCAST_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_CONF)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ACTIVE_LIST_JOBS)
def test_job_matches_reference_sql_without_broadcast(spark, large_active_list, folder, name):
    tables_dir = data_dir(folder)
    got = spark_rows(getattr(jobs, name + "_job")(spark, tables_dir))
    want = duckdb_rows(tables_dir, getattr(job_sql, name.upper() + "_SQL"), TABLES)
    assert diff(got, want) is None, diff(got, want)
