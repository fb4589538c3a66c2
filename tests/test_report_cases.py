"""Every report on small logs, lists and requests, with its rows worked out by hand.

The rows are made up for these tests: missing values, repeated rows, IDs that differ only
in case or white space, and ties.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from compare import _norm

from adshelf.operators import log_reports, outcomes, requests, store_reports
from adshelf.operators.activity import filter_active, quarantine_log_rows, score_active
from adshelf.operators.scoring import daily_ctr_by_product, daily_views_by_product
from adshelf.schemas import ADS_VIEWS, ADVERTISER_IDS, LOOKUP_REQUESTS, PRODUCT_VIEWS, RECOMMENDATIONS

D1, D2, D4 = dt.date(2024, 11, 25), dt.date(2024, 11, 26), dt.date(2024, 11, 28)
NAN, LONG = float("nan"), "X" * 21

ADS = [
    ("A", "p1", "click", D1),
    ("A", "p1", "click", D1),
    ("A", "p1", "impression", D1),
    ("A", "p1", "CLICK", D1),
    ("A", "p2", None, D2),
    ("A", None, "click", D1),
    ("B", "p1", "impression", None),
    ("a", "p1", "click", D1),
    ("A ", "p1", "impression", D1),
    (None, "p1", "click", D1),
    (LONG, "p1", "click", D2),
]
VIEWS = [("A", "p1", D1), ("A", "p1", D1), ("A", "p3", D2), ("B", None, D1), ("a", "p1", D1), (None, None, None)]
ACTIVE = [("A",), ("A",), ("B",), ("C",), (None,)]
RECS = [
    ("A", "p1", 0.5, D1, "top_ctr"),
    ("A", "p2", 0.5, D1, "top_ctr"),
    ("A", "p1", 3.0, D1, "top_product"),
    ("A", "p2", NAN, D4, "top_ctr"),
    ("A", "p3", 0.2, D4, "top_ctr"),
    ("a", "p1", 0.1, D1, "top_ctr"),
]
NINE = dt.datetime(2024, 11, 25, 9)
REQUESTS = [
    (1, NINE, "recommendations", "A", "top_ctr"),
    (2, NINE + dt.timedelta(seconds=3), "recommendations", "A", "top_ctr"),
    (3, NINE, "recommendations", "a", "TOP_CTR"),
    (4, NINE + dt.timedelta(days=3), "recommendations", None, "top_ctr"),
    (5, NINE + dt.timedelta(days=8), "history", "A", None),
    (6, NINE + dt.timedelta(days=11), "history", "A", None),
    (7, NINE, "stats", None, None),
    (8, NINE, "history", "a", None),
]
D9, D12 = dt.date(2024, 12, 3), dt.date(2024, 12, 6)

LOG_CASES = {
    "active ads": (lambda a, v, ids: filter_active(a, ids), ADS[:7]),
    "active views": (lambda a, v, ids: filter_active(v, ids), VIEWS[:4]),
    "daily ctr": (
        lambda a, v, ids: score_active(a, ids, daily_ctr_by_product),
        [("A", "p1", D1, 4, 2, 0.5), ("A", "p2", D2, 1, 0, 0.0), ("B", "p1", None, 1, 0, 0.0)],
    ),
    "daily views": (
        lambda a, v, ids: score_active(v, ids, daily_views_by_product),
        [("A", "p1", D1, 2), ("A", "p3", D2, 1)],
    ),
    "advertiser ctr": (
        lambda a, v, ids: log_reports.advertiser_ctr(a, ids),
        [("A", 6, 3, 0.5), ("B", 1, 0, 0.0)],
    ),
    "daily activity": (
        lambda a, v, ids: log_reports.advertiser_daily_activity(a, v),
        [
            ("A", D1, 1, 3, 1, 2),
            ("A", D2, 0, 0, 1, 1),
            ("B", None, 1, 0, 0, 0),
            ("B", D1, 0, 0, 0, 1),
            ("a", D1, 0, 1, 0, 1),
            ("A ", D1, 1, 0, 0, 0),
            (LONG, D2, 0, 1, 0, 0),
        ],
    ),
    "engagement": (
        log_reports.product_engagement,
        [("A", "p1", 4, 2, 2, 0.5), ("A", "p2", 1, 0, 0, 0.0), ("A", "p3", 0, 0, 1, None), ("B", "p1", 1, 0, 0, 0.0)],
    ),
    "inactive": (
        log_reports.inactive_advertiser_activity,
        [("a", 1, 1, 1), ("A ", 1, 0, 0), (LONG, 1, 1, 0)],
    ),
    "quality": (
        log_reports.log_quality_report,
        [("ads_views", c, n) for c, n in zip(log_reports.QUALITY_CHECKS, (11, 1, 1, 1, 1, 1, 3, 1, 2))]
        + [("product_views", c, n) for c, n in zip(log_reports.QUALITY_CHECKS, (6, 1, 2, 1, 0, 0, 1, 1))],
    ),
    "quarantine": (
        lambda a, v, ids: quarantine_log_rows(a, v),
        [
            ("ads_views", "A", None, "click", D1, "null_key"),
            ("ads_views", None, "p1", "click", D1, "null_key"),
            ("ads_views", LONG, "p1", "click", D2, "long_key"),
            ("product_views", "B", None, None, D1, "null_key"),
            ("product_views", None, None, None, None, "null_key"),
        ],
    ),
    "silent feeds": (
        lambda a, v, ids: log_reports.silent_feeds(a, v, ids, D1, D4),
        [
            ("ads_views", "A", dt.date(2024, 11, 27), D4, 2),
            ("ads_views", "B", D1, D4, 4),
            ("ads_views", "C", D1, D4, 4),
            ("product_views", "A", dt.date(2024, 11, 27), D4, 2),
            ("product_views", "B", D2, D4, 3),
            ("product_views", "C", D1, D4, 4),
        ],
    ),
}

STORE_CASES = {
    "overlap": (store_reports.overlap_by_date, [("A", D1, 1)]),
    "shared": (store_reports.shared_products, [("A", D1, "p1", 0.5, 3.0)]),
    "dates": (store_reports.distinct_run_dates, [(D1,), (D4,)]),
    "oversized": (lambda r: store_reports.oversized_lists(r, 1), [("A", "top_ctr", D1, 2), ("A", "top_ctr", D4, 2)]),
    "summary": (
        store_reports.store_summary_by_date,
        [(D1, "top_ctr", 2, 3, 0), (D1, "top_product", 1, 1, 0), (D4, "top_ctr", 1, 2, 1)],
    ),
    "coverage": (
        store_reports.advertiser_run_coverage,
        [("A", "top_ctr", D1, D4, 2, 2), ("A", "top_product", D1, D1, 1, 0), ("a", "top_ctr", D1, D1, 1, 0)],
    ),
    "changes": (store_reports.list_changes, [("A", "top_ctr", D4, D1, 1, 1, 1)]),
}

REQUEST_CASES = {
    "volume": (
        lambda q, r: requests.request_volume(q),
        [
            (D1, "recommendations", 3, 2),
            (D4, "recommendations", 1, 0),
            (D9, "history", 1, 1),
            (D12, "history", 1, 1),
            (D1, "stats", 1, 0),
            (D1, "history", 1, 1),
        ],
    ),
    "top": (lambda q, r: requests.top_requested_advertisers(q, 2), [("A", 4, 1), ("a", 2, 2)]),
    "retries": (lambda q, r: requests.request_retries(q), [(2, 1)]),
    "lookup": (requests.bulk_lookup, [(i, p, 0.5, D1) for i in (1, 2) for p in ("p1", "p2")]),
    "history": (
        requests.bulk_history,
        [(5, "p2", NAN, D4, "top_ctr"), (5, "p3", 0.2, D4, "top_ctr"), (8, "p1", 0.1, D1, "top_ctr")],
    ),
    "unanswered": (requests.unanswered_requests, [REQUESTS[i] for i in (2, 3, 5)]),
    "hit rate": (
        requests.lookup_hit_rate,
        [(D1, "top_ctr", 2, 2, 1.0), (D1, "TOP_CTR", 1, 0, 0.0), (D4, "top_ctr", 1, 0, 0.0)],
    ),
}


def check(result, want) -> None:
    assert Counter(_norm(tuple(r)) for r in result.collect()) == Counter(_norm(r) for r in want)


@pytest.fixture(scope="module")
def logs(spark):
    tables = (ADS, ADS_VIEWS), (VIEWS, PRODUCT_VIEWS), (ACTIVE, ADVERTISER_IDS)
    return [spark.createDataFrame(rows, schema) for rows, schema in tables]


@pytest.fixture(scope="module")
def recs(spark):
    return spark.createDataFrame(RECS, RECOMMENDATIONS)


@pytest.mark.parametrize("case", LOG_CASES)
def test_log_report(logs, case):
    report, want = LOG_CASES[case]
    check(report(*logs), want)


@pytest.mark.parametrize("case", STORE_CASES)
def test_store_report(recs, case):
    report, want = STORE_CASES[case]
    check(report(recs), want)


@pytest.mark.parametrize("case", REQUEST_CASES)
def test_request_report(spark, recs, case):
    report, want = REQUEST_CASES[case]
    check(report(spark.createDataFrame(REQUESTS, LOOKUP_REQUESTS), recs), want)


def test_lists_that_active_advertisers_lack(logs, recs):
    none = [(a, m) for a in "BC" for m in ("top_ctr", "top_product")]
    check(store_reports.missing_lists(logs[2], recs, D4), [("A", "top_product"), *none])
    behind = [("A", "top_ctr", D4, 0), ("A", "top_product", D1, 3), *((a, m, None, None) for a, m in none)]
    check(store_reports.list_freshness(logs[2], recs, D4), behind)


def test_stored_lists_beside_the_traffic_of_their_day(logs, recs):
    want = [
        ("A", "top_ctr", D1, 2, 4, 2, 2, 5, 3, 2, 0.5, 0.6),
        ("A", "top_product", D1, 1, 4, 2, 2, 5, 3, 2, 0.5, 0.6),
        ("A", "top_ctr", D4, 2, 0, 0, 0, 0, 0, 0, None, None),
        ("a", "top_ctr", D1, 1, 1, 1, 1, 1, 1, 1, 1.0, 1.0),
    ]
    check(outcomes.stored_list_outcomes(recs, *logs[:2]), want)


def test_backtest_uses_earlier_days_only(spark, logs):
    ads = [("p1", "click", D1), ("p2", "impression", D1), ("p1", "click", D2), ("p2", "click", D2), ("p2", "click", D4)]
    views = [("p2", D1), ("p3", D1), ("p2", D2), ("p3", D2), ("p3", D2), ("p3", D4)]
    got = outcomes.backtest_models(
        spark.createDataFrame([("A", *r) for r in ads], ADS_VIEWS),
        spark.createDataFrame([("A", *r) for r in views], PRODUCT_VIEWS),
        logs[2],
        k=1,
    )
    want = [
        (D1, "top_ctr", 0, 1, 0, 2, 0),
        (D1, "top_product", 0, 1, 0, 2, 0),
        (D2, "top_ctr", 1, 2, 1, 3, 0),
        (D2, "top_product", 1, 2, 1, 3, 1),
        (D4, "top_ctr", 1, 1, 0, 1, 0),
        (D4, "top_product", 1, 1, 0, 1, 1),
    ]
    check(got, want)


def test_backtest_of_empty_logs_is_empty(spark, logs):
    none = spark.createDataFrame([], ADS_VIEWS), spark.createDataFrame([], PRODUCT_VIEWS)
    assert outcomes.backtest_models(*none, logs[2]).collect() == []
