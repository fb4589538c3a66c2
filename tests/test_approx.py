"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir

from adshelf.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_advertiser_count_estimate(spark, tables_dir):
    exact = jobs.advertiser_count_job(spark, tables_dir).first().advertiser_count
    est = jobs.approx_advertiser_count_job(spark, tables_dir).first().advertiser_count_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_products_estimate(spark, tables_dir):
    exact = {r.advertiser_id: r.products for r in jobs.catalog_size_job(spark, tables_dir).collect()}
    est = {r.advertiser_id: r.products_estimate for r in jobs.approx_distinct_products_job(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_view_count_quantiles(spark, tables_dir):
    counts = {}
    for r in jobs.views_by_product_job(spark, tables_dir).collect():
        counts.setdefault(r.advertiser_id, []).append(r.view_count)
    got = {r.advertiser_id: r for r in jobs.approx_view_count_quantiles_job(spark, tables_dir).collect()}
    assert set(got) == set(counts)
    for a, values in counts.items():
        v = sorted(values)
        n = len(v)
        assert got[a].products == n
        for q, est in ((0.5, got[a].p50), (0.9, got[a].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_products(spark, tables_dir):
    pairs = jobs.ctr_by_product_job(spark, tables_dir).collect()
    totals = {}
    for r in pairs:
        totals[r.advertiser_id] = totals.get(r.advertiser_id, 0) + r.ad_rows
    got = {(r.advertiser_id, r.product_id): r for r in jobs.approx_heavy_products_job(spark, tables_dir).collect()}
    for r in pairs:
        n, f = totals[r.advertiser_id], r.ad_rows
        key = (r.advertiser_id, r.product_id)
        if f >= 0.01 * n:
            assert key in got
        if f < 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key].est_rows - f) <= 0.001 * n
            assert got[key].share == pytest.approx(got[key].est_rows / n)
