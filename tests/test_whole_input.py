"""Inputs in every layout, repeated runs, and text with line breaks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adshelf.functions.scalar import parse_date, parse_metric, parse_staged_date
from adshelf.operators.log_reports import approx_distinct_products
from adshelf.plans import jobs
from adshelf.plans.daily import backfill_recommendations
from adshelf.schemas import ADS_VIEWS, PRODUCT_VIEWS, TABLES
from adshelf.sources.csv_io import read_csv, write_csv
from adshelf.sources.store import write_store
from adshelf.streaming import jobs as stream_jobs
from compare import diff, spark_rows
from conftest import data_dir

STREAMS = [
    (stream_jobs.stream_active_ads_views_job, jobs.filter_active_ads_views_job),
    (stream_jobs.stream_ctr_by_product_job, jobs.ctr_by_product_job),
    (stream_jobs.stream_request_volume_job, jobs.request_volume_job),
    (stream_jobs.stream_load_staged_scores_job, jobs.load_staged_scores_job),
]


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    """The tables as folders of three files each, their rows shuffled."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        table = spark.read.schema(schema).parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream, batch", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_tables_of_many_files(spark, part_files, stream, batch):
    want = batch(spark, part_files)
    assert diff(spark_rows(stream(spark, part_files).select(want.columns)), spark_rows(want)) is None


def test_top_list_stream_of_an_empty_table_is_empty(spark, scratch):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert stream_jobs.stream_top_ctr_job(spark, scratch).count() == 0


def test_finished_backfill_applies_corrected_logs(spark, scratch):
    day = dt.date(2025, 3, 10)
    active = spark.createDataFrame([("A",)], "advertiser_id string")
    views = spark.createDataFrame([], PRODUCT_VIEWS)
    store = write_store(spark.createDataFrame([], TABLES["recommendations"]), f"{scratch}/store")
    first = spark.createDataFrame([("A", "p", "click", day)], ADS_VIEWS)
    corrected = first.union(spark.createDataFrame([("A", "p", "impression", day)], ADS_VIEWS))
    for ads, ctr in ((first, 1.0), (corrected, 0.5)):
        rows = backfill_recommendations(spark, ads, views, active, store, day, day).collect()
        assert [r.metric for r in rows] == [ctr]


def test_text_after_a_number_or_date_is_refused(spark):
    rows = spark.createDataFrame([("0.5\n", "2025-01-01\n"), ("0.5", "2025-01-01")], "m string, d string")
    got = rows.select(parse_metric("m"), parse_staged_date("d")).collect()
    assert [tuple(r) for r in got] == [(None, None), (0.5, dt.date(2025, 1, 1))]
    dates = spark.createDataFrame([("2024-11-26 junk",), ("2024",), ("2024-11-26T08:00:00",)], "d string")
    assert [r[0] for r in dates.select(parse_date("d")).collect()] == [None, None, dt.date(2024, 11, 26)]


def test_csv_keeps_line_breaks(spark, scratch):
    rows = spark.createDataFrame([("A", "p\nq", "click", dt.date(2025, 3, 10))], ADS_VIEWS)
    assert read_csv(spark, write_csv(rows, f"{scratch}/log"), ADS_VIEWS).collect() == rows.collect()


def test_small_catalogs_are_estimated_within_five_percent(spark):
    products = spark.range(3000).select(
        F.col("id").cast("string").alias("advertiser_id"), F.explode(F.sequence(F.lit(1), F.col("id") % 19 + 2)).alias("n")
    )
    views = products.select("advertiser_id", F.concat_ws("-", "advertiser_id", "n").alias("product_id"))
    ads = views.withColumns({"type": F.lit("click"), "date": F.lit(None).cast("date")})
    active = views.select("advertiser_id").distinct()
    got = approx_distinct_products(ads, views.withColumn("date", F.lit(None).cast("date")), active)
    exact = F.col("advertiser_id").cast("long") % 19 + 2
    assert got.count() == 3000
    assert got.filter(F.abs(F.col("products_estimate") - exact) > 0.05 * exact).count() == 0
