"""Queries without a fixed SQL statement: exact round trips and brute-force checks."""

from __future__ import annotations

import json
import math

from compare import TABLES, diff, duckdb_rows, spark_rows
from conftest import data_dir

from adshelf.plans import jobs
from adshelf.sources.sql import adhoc_sql
from adshelf.sources.tables import read_table


def _key(metric):
    unusable = metric is None or (isinstance(metric, float) and math.isnan(metric))
    return (unusable, 0.0 if unusable else -metric)


def test_payloads_round_trip_every_stored_list(spark):
    tables_dir = data_dir("sf0.01")
    lists = {}
    for r in read_table(spark, tables_dir, "recommendations").collect():
        lists.setdefault((r.advertiser_id, r.model, r.date), []).append((r.product_id, r.metric))
    payloads = jobs.recommendation_payloads_job(spark, tables_dir).collect()
    assert len(payloads) == len(lists)
    for p in payloads:
        want = sorted(lists[(p.advertiser_id, p.model, p.date)], key=lambda x: (*_key(x[1]), x[0]))
        got = [(e.product_id, e.metric) for e in p.products]
        assert [g[0] for g in got] == [w[0] for w in want]
        doc = json.loads(p.payload)["recommendations"]
        assert [d["product_id"] for d in doc] == [w[0] for w in want]
        assert {d["date"] for d in doc} == {p.date.isoformat()}
        for d, (_, metric) in zip(doc, want):
            value = float(d["metric"])
            assert (math.isnan(value) and math.isnan(metric)) or value == metric


def test_adhoc_sql_runs_any_statement_over_the_tables(spark):
    tables_dir = data_dir("sf0.01")
    query = """
        SELECT a.advertiser_id, COUNT(*) AS ad_rows, COUNT(DISTINCT a.product_id) AS products
        FROM ads_views a JOIN advertiser_ids i ON a.advertiser_id = i.advertiser_id
        WHERE a.date >= DATE '2025-03-10'
        GROUP BY a.advertiser_id
    """
    got = spark_rows(adhoc_sql(spark, tables_dir, query))
    want = duckdb_rows(tables_dir, query, TABLES)
    assert diff(got, want) is None, diff(got, want)


def test_adhoc_sql_binds_named_parameters(spark):
    tables_dir = data_dir("sf0.01")
    got = adhoc_sql(
        spark, tables_dir, "SELECT COUNT(*) AS n FROM recommendations WHERE model = :model", {"model": "top_ctr"}
    ).first().n
    want = duckdb_rows(tables_dir, "SELECT COUNT(*) FROM recommendations WHERE model = 'top_ctr'", TABLES)[1][0][0]
    assert got == want


def test_compacted_log_is_laid_out_by_date(spark):
    import io
    from contextlib import redirect_stdout

    from pyspark.sql import functions as F

    from adshelf.plans.ingest import current_version

    tables_dir = data_dir("odd")
    out = jobs.compact_ads_views_job(spark, tables_dir)
    files = out.select(F.input_file_name().alias("f"), "date").distinct().collect()
    dates_per_file = {}
    for r in files:
        dates_per_file.setdefault(r.f, set()).add(r.date)
    assert all(len(d) == 1 for d in dates_per_file.values())
    assert any(None in d for d in dates_per_file.values())
    root = out.inputFiles()[0].split("/v-")[0]
    day = spark.read.parquet(current_version(spark, root)).where(F.col("date") == "2025-03-10")
    buf = io.StringIO()
    with redirect_stdout(buf):
        day.explain("formatted")
    assert "PartitionFilters: [isnotnull(date" in buf.getvalue()


def test_payload_export_writes_one_document_per_list(spark, scratch):
    from adshelf.operators.store_reports import recommendation_payloads, write_payloads

    recs = read_table(spark, data_dir("odd"), "recommendations")
    payloads = recommendation_payloads(recs)
    path = write_payloads(payloads, f"{scratch}/export")
    exported = spark.read.json(path).collect()
    lists = recs.select("advertiser_id", "model", "date").distinct().count()
    assert len(exported) == lists
    by_list = {(r.advertiser_id, r.model, r.date): r.payload for r in payloads.collect()}
    for r in exported:
        assert json.loads(r.payload) == json.loads(by_list[(r.advertiser_id, r.model, r.date)])
