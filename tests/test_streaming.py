"""Streaming jobs: final results equal the batch jobs, also across a restart."""

from __future__ import annotations

import pytest
from compare import TABLES, diff, duckdb_rows, spark_rows
from conftest import data_dir

from adshelf.operators.activity import filter_active
from adshelf.operators.scoring import ctr_by_product
from adshelf.plans import job_sql
from adshelf.schemas import ADS_VIEWS, PRODUCT
from adshelf.sources.tables import read_table
from adshelf.streaming import jobs as stream_jobs
from adshelf.streaming.jobs import keyed_sink, read_stream, run_until_caught_up, running_ctr
from adshelf.streaming.tables import read_keyed

STREAMED = [
    ("stream_active_ads_views", "FILTER_ACTIVE_ADS_VIEWS_SQL"),
    ("stream_ctr_by_product", "CTR_BY_PRODUCT_SQL"),
    ("stream_views_by_product", "STREAM_VIEWS_BY_PRODUCT_SQL"),
    ("stream_top_ctr", "STREAM_TOP_CTR_SQL"),
    ("stream_top_product", "STREAM_TOP_PRODUCT_SQL"),
    ("stream_advertiser_daily_activity", "ADVERTISER_DAILY_ACTIVITY_SQL"),
    ("stream_request_volume", "REQUEST_VOLUME_SQL"),
    ("stream_load_staged_scores", "LOAD_STAGED_SCORES_SQL"),
]


@pytest.mark.parametrize("name,sql", STREAMED)
def test_stream_final_result_matches_batch(spark, name, sql):
    tables_dir = data_dir("sf0.001")
    got = spark_rows(getattr(stream_jobs, name + "_job")(spark, tables_dir))
    want = duckdb_rows(tables_dir, getattr(job_sql, sql), TABLES)
    assert diff(got, want) is None, diff(got, want)


def test_running_ctr_survives_a_restart(spark, scratch):
    tables_dir = data_dir("odd")
    ads = read_table(spark, tables_dir, "ads_views")
    active = read_table(spark, tables_dir, "advertiser_ids")
    landing = f"{scratch}/landing"
    first, second = ads.randomSplit([0.5, 0.5], seed=7)
    out, checkpoint = f"{scratch}/ctr", f"{scratch}/checkpoint"

    def catch_up():
        stream = running_ctr(filter_active(read_stream(spark, landing, ADS_VIEWS), active))
        run_until_caught_up(stream, checkpoint, keyed_sink(spark, out, PRODUCT), "update")
        return read_keyed(spark, out, stream.schema)

    first.coalesce(1).write.mode("append").parquet(landing)
    catch_up()
    second.coalesce(1).write.mode("append").parquet(landing)
    got = spark_rows(catch_up())
    want = spark_rows(ctr_by_product(filter_active(ads, active)))
    assert diff(got, want) is None, diff(got, want)


def test_staged_batches_split_across_files_are_applied_whole(spark, scratch):
    from pyspark.sql import functions as F

    from adshelf.plans.loading import load_staged_scores
    from adshelf.schemas import STAGED_SCORES
    from adshelf.sources.store import read_store, write_store
    from adshelf.streaming.jobs import stream_load_batches

    tables_dir = data_dir("odd")
    staged = read_table(spark, tables_dir, "staged_scores")
    recs = read_table(spark, tables_dir, "recommendations")
    landing = f"{scratch}/landing"
    # Cut the staged rows into files at row_seq boundaries that fall inside batches.
    bounds = staged.select(F.percentile_approx("row_seq", [0.3, 0.55, 0.8])).first()[0]
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = staged
        if edges[i] is not None:
            part = part.where(F.col("row_seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("row_seq") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(landing)
    streamed = stream_load_batches(
        spark,
        read_stream(spark, landing, STAGED_SCORES),
        write_store(recs, f"{scratch}/streamed"),
        f"{scratch}/checkpoint",
        f"{scratch}/work",
    )
    batch = load_staged_scores(spark, staged, write_store(recs, f"{scratch}/batch"), f"{scratch}/batch-work")
    assert diff(spark_rows(streamed), spark_rows(batch)) is None
    assert read_store(spark, f"{scratch}/streamed").count() == batch.count()


def test_continuous_query_publishes_as_files_land(spark, scratch):
    ads = read_table(spark, data_dir("sf0.001"), "ads_views")
    active = read_table(spark, data_dir("sf0.001"), "advertiser_ids")
    landing, out = f"{scratch}/landing", f"{scratch}/ctr"
    ads.coalesce(1).write.parquet(landing)
    running = running_ctr(filter_active(read_stream(spark, landing, ADS_VIEWS), active))
    query = stream_jobs.start_continuous(
        running, f"{scratch}/checkpoint", keyed_sink(spark, out, PRODUCT), "update", "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark_rows(read_keyed(spark, out, running.schema))
    assert diff(got, spark_rows(ctr_by_product(filter_active(ads, active)))) is None


def test_daily_run_from_running_scores_equals_the_run_from_logs(spark, scratch):
    import datetime as dt

    from adshelf.operators.activity import storable
    from adshelf.plans.daily import daily_from_scores, daily_recommendations
    from adshelf.schemas import PRODUCT_VIEWS
    from adshelf.sources.store import write_store
    from adshelf.streaming.jobs import running_views

    tables_dir = data_dir("odd")
    ads = read_table(spark, tables_dir, "ads_views")
    views = read_table(spark, tables_dir, "product_views")
    active = read_table(spark, tables_dir, "advertiser_ids")
    recs = read_table(spark, tables_dir, "recommendations")
    run_date = dt.date(2025, 3, 24)
    for name, frame in (("ads", storable(ads)), ("views", storable(views))):
        frame.coalesce(1).write.parquet(f"{scratch}/landing-{name}")
    ctr_stream = running_ctr(filter_active(read_stream(spark, f"{scratch}/landing-ads", ADS_VIEWS), active))
    # View scores of every advertiser: the active list is applied by the daily run.
    view_stream = running_views(read_stream(spark, f"{scratch}/landing-views", PRODUCT_VIEWS))
    run_until_caught_up(
        ctr_stream, f"{scratch}/cp-ctr", keyed_sink(spark, f"{scratch}/ctr", PRODUCT), "update"
    )
    run_until_caught_up(
        view_stream, f"{scratch}/cp-views", keyed_sink(spark, f"{scratch}/views", PRODUCT), "update"
    )
    from_scores = daily_from_scores(
        spark,
        read_keyed(spark, f"{scratch}/ctr", ctr_stream.schema),
        read_keyed(spark, f"{scratch}/views", view_stream.schema),
        active,
        write_store(recs, f"{scratch}/store-a"),
        run_date,
    )
    from_logs = daily_recommendations(spark, ads, views, active, write_store(recs, f"{scratch}/store-b"), run_date)
    assert diff(spark_rows(from_scores), spark_rows(from_logs)) is None


def test_keyed_table_grows_its_buckets_and_keeps_other_keys(spark, scratch):
    from adshelf.sources.versions import discard, published
    from adshelf.streaming.tables import merge_by_key

    path, own = f"{scratch}/keyed", []
    for turn in range(4):
        rows = spark.range(turn * 50, turn * 50 + 100).selectExpr("IF(id = 0, NULL, id) AS id", f"{turn} AS turn")
        own.append(merge_by_key(spark, rows, path, ["id"], bucket_rows=20))
    left = discard(spark, path, own, keep=1)
    assert set(published(spark, path)[1].values()) <= set(left) and len(left) < len(own)
    got = {r.id: r.turn for r in read_keyed(spark, path, rows.schema).collect()}
    assert got == {i or None: min(i // 50, 3) for i in range(250)}
    one = spark.createDataFrame([(7,)], "id long")
    some = {r.id for r in read_keyed(spark, path, rows.schema, one).collect()}
    assert 7 in some and len(some) < 100
