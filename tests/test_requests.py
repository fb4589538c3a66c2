"""Request-log queries under partitionings that stress their boundaries."""

from __future__ import annotations

import pytest
from compare import TABLES, diff, duckdb_rows, spark_rows
from conftest import data_dir

from adshelf.operators.requests import request_retries
from adshelf.plans import job_sql
from adshelf.sources.tables import read_table


@pytest.mark.parametrize("bucket_seconds", [1, 7, 86400 * 365])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retry_chains_do_not_depend_on_time_buckets(spark, folder, bucket_seconds):
    tables_dir = data_dir(folder)
    got = request_retries(read_table(spark, tables_dir, "lookup_requests"), 5, bucket_seconds)
    want = duckdb_rows(tables_dir, job_sql.REQUEST_RETRIES_SQL, TABLES)
    assert diff(spark_rows(got), want) is None, diff(spark_rows(got), want)


def test_retry_chain_crossing_buckets(spark):
    # Made-up requests: a chain of stats requests 4 s apart across several
    # 7-second buckets, then a gap, then a new chain.
    import datetime as dt

    t0 = dt.datetime(2025, 3, 3, 12, 0, 0)
    times = [0, 4, 8, 12, 16, 30, 33]
    reqs = spark.createDataFrame(
        [(i + 1, t0 + dt.timedelta(seconds=s), "stats", None, None) for i, s in enumerate(times)],
        "request_id bigint, requested_at timestamp_ntz, endpoint string, advertiser_id string, model string",
    )
    got = {(r.request_id, r.first_request_id) for r in request_retries(reqs, 5, 7).collect()}
    assert got == {(2, 1), (3, 1), (4, 1), (5, 1), (7, 6)}
