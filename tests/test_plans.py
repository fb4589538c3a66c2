"""The physical plans have the shape the scale design relies on."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from conftest import data_dir

from adshelf.operators import store_reports
from adshelf.operators.activity import filter_active
from adshelf.operators.scoring import compute_top_ctr, compute_top_product
from adshelf.sources.store import read_store, write_store
from adshelf.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_is_cut_before_the_shuffle_and_stays_on_the_jvm(spark):
    tables = data_dir("sf0.01")
    ads = read_table(spark, tables, "ads_views")
    active = read_table(spark, tables, "advertiser_ids")
    text = plan(compute_top_ctr(filter_active(ads, active), dt.date(2025, 3, 24)))
    assert "LeftSemi" in text
    assert text.count("WindowGroupLimit") >= 2
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,type:string>" in text


def test_view_model_prunes_the_date_column(spark):
    tables = data_dir("sf0.01")
    views = read_table(spark, tables, "product_views")
    active = read_table(spark, tables, "advertiser_ids")
    text = plan(compute_top_product(filter_active(views, active), dt.date(2025, 3, 24)))
    assert "ReadSchema: struct<advertiser_id:string,product_id:string>" in text


def test_store_reads_prune_date_partitions(spark, scratch):
    store = write_store(read_table(spark, data_dir("sf0.01"), "recommendations"), f"{scratch}/store")
    recs = read_store(spark, store)
    text = plan(store_reports.recommendation_history(recs, "X", dt.date(2025, 3, 20)))
    assert "PartitionFilters: [isnotnull(date" in text
    text = plan(store_reports.recommendations_for(recs, "X", "top_ctr", dt.date(2025, 3, 20)))
    assert "PartitionFilters" in text and "2025-03-20" in text


def test_large_active_list_is_joined_after_the_top_k_cut(spark):
    from adshelf.operators.activity import BROADCAST_CONF
    from adshelf.operators.scoring import top_ctr_for

    tables = data_dir("sf0.01")
    spark.conf.set(BROADCAST_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = top_ctr_for(read_table(spark, tables, "ads_views"), read_table(spark, tables, "advertiser_ids"), None)
        text = plan(df)
    finally:
        spark.conf.unset(BROADCAST_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "LeftSemi" in text and "BroadcastExchange" not in text
    assert text.count("WindowGroupLimit") >= 2


def test_small_active_list_is_broadcast_before_any_shuffle(spark):
    from adshelf.operators.scoring import top_ctr_for

    tables = data_dir("sf0.01")
    df = top_ctr_for(read_table(spark, tables, "ads_views"), read_table(spark, tables, "advertiser_ids"), None)
    text = plan(df)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_upsert_reads_only_the_dates_it_touches(spark, scratch):
    from adshelf.schemas import RECOMMENDATIONS
    from adshelf.sources.store import merge_rows, touched_dates

    store = write_store(read_table(spark, data_dir("sf0.01"), "recommendations"), f"{scratch}/store")
    batch = spark.createDataFrame(
        [("A", "p1", 0.5, dt.date(2025, 3, 20), "top_ctr"), ("A", "p1", 0.5, dt.date(2025, 3, 22), "top_ctr")],
        RECOMMENDATIONS,
    ).checkpoint(eager=True)
    text = plan(merge_rows(read_store(spark, store), batch, touched_dates(batch)))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert any("2025-03-20" in f and "2025-03-22" in f for f in filters), filters
