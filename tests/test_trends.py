"""Trends, ID repairs, trusted click-through rates and request sessions against plain versions.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from compare import duckdb_rows
from conftest import data_dir

from adshelf.operators.confidence import ctr_confidence
from adshelf.operators.id_repairs import suggest_id_repairs
from adshelf.operators.sessions import request_sessions
from adshelf.plans import jobs, trend_sql
from adshelf.schemas import ADS_VIEWS, ADVERTISER_IDS, LOOKUP_REQUESTS, PRODUCT_VIEWS
from adshelf.sources.tables import read_table

DAY = dt.date(2025, 3, 3)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


# ------------------------------------------------------------------ ID repairs


def fold(text: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in text)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_id_repairs_equal_comparing_every_pair(spark):
    draw = random.Random(1)
    ids = ["".join(draw.choices("aAbBé😀 ", k=draw.randint(0, 5))) for _ in range(300)]
    active = [(i,) for i in [*ids[:60], *ids[:10], None]]
    ads = [(draw.choice([*ids, None]), "p", "click", DAY) for _ in range(500)]
    views = [(draw.choice([*ids, "x" * 50]), None, None) for _ in range(500)]
    got = suggest_id_repairs(
        spark.createDataFrame(ads, ADS_VIEWS),
        spark.createDataFrame(views, PRODUCT_VIEWS),
        spark.createDataFrame(active, ADVERTISER_IDS),
    )
    known = set(ids[:60])
    in_ads, in_views = Counter(r[0] for r in ads), Counter(r[0] for r in views)
    want = []
    for unknown in (set(in_ads) | set(in_views)) - known - {None}:
        close = [a for a in known if one_edit(fold(unknown), fold(a))]
        want += [
            (unknown, a, int(fold(unknown) != fold(a)), len(close), in_ads[unknown], in_views[unknown]) for a in close
        ]
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)


# -------------------------------------------------------------------- catalogs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_catalogs_are_within_five_percent(spark, folder):
    tables_dir = data_dir(folder)
    _, rows = duckdb_rows(tables_dir, trend_sql.EXACT_ROLLING_CATALOG_SIZE_SQL)
    want = {(a, d): (week, month) for a, d, week, month in rows}
    got = {(r.advertiser_id, r.date): (r.products_7d, r.products_28d) for r in jobs.rolling_catalog_size_job(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    for key, exact in want.items():
        assert got[key] == pytest.approx(exact, rel=0.05)


# -------------------------------------------------------------- traffic shifts


def plain_stretches(counts: list[int], first: int = 0) -> list[tuple[int, int, int, float]]:
    n, rows = len(counts), sum(counts)
    uneven = [abs(n * sum(counts[:t]) - t * rows) for t in range(1, n)]
    strength = max(uneven) / (n * math.sqrt(rows)) if uneven and rows else 0.0
    if strength <= 2:
        return [(first, n, rows, pytest.approx(strength))]
    cut = uneven.index(max(uneven)) + 1
    return plain_stretches(counts[:cut], first) + plain_stretches(counts[cut:], first + cut)


# ------------------------------------------------------------------------ heat


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trending_products_equal_the_reference_statement(spark, folder):
    tables_dir = data_dir(folder)
    _, rows = duckdb_rows(tables_dir, trend_sql.TRENDING_PRODUCTS_SQL)
    want = {r[:2]: r[2:] for r in rows}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.trending_products_job(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    assert np.allclose([got[k] for k in want], [want[k] for k in want], rtol=1e-9, atol=0)


# ------------------------------------------------------------------ confidence


def test_trusted_rates_of_a_worked_case(spark):
    # A: 60 rows with 15 clicks, m = 0.25. The sum of n * (c/n - m)^2 is 2 * 20 * 0.25^2 = 2.5,
    # so r = (2.5 / 0.1875 - 2) / (60 - 20 - 2) = 0.298246. B's products are alike: r = 0.
    rows = [("A", "p1", 20, 10), ("A", "p2", 20, 0), ("A", "p3", 20, 5), ("B", "q1", 4, 1), ("B", "q2", 8, 2), ("C", "z", 9, 0)]
    counts = spark.createDataFrame(rows, "advertiser_id string, product_id string, ad_rows long, clicks long")
    got = {r.product_id: (r.expected_ctr, r.low_ctr) for r in ctr_confidence(counts).collect()}
    r = (2.5 / 0.1875 - 2) / 38
    for product, clicks in [("p1", 10), ("p2", 0), ("p3", 5)]:
        weight = r * 20 + 1 - r
        e, u = (r * clicks + (1 - r) * 0.25) / weight, r / weight
        # The lower bound x solves (e - x)^2 = z^2 * u * x * (1 - x), up to its (1 + z^2 u) form.
        expected, low = got[product]
        assert expected == pytest.approx(e)
        assert (e - low) ** 2 == pytest.approx(1.645**2 * u * low * (1 - low)) and 0 <= low <= e
    assert got["q1"] == pytest.approx((0.25, 0.25)) and got["q2"] == pytest.approx((0.25, 0.25))
    assert got["z"] == (0.0, 0.0)


# -------------------------------------------------------------------- sessions


def test_sessions_equal_a_plain_loop(spark):
    draw = random.Random(4)
    midnight = dt.datetime(2025, 3, 4)
    times = [-301, 0, 299, 300, 301, 600, 600, 901, 1202]
    rows = [("A", midnight + dt.timedelta(seconds=s)) for s in times]
    rows += [(draw.choice(["A", "a", None]), midnight + dt.timedelta(seconds=draw.randint(-40_000, 90_000), microseconds=draw.choice([0, 1]))) for _ in range(600)]
    rows = [(i, at, draw.choice(["recommendations", "history"]), a, draw.choice(["top_ctr", None])) for i, (a, at) in enumerate(rows)]
    want = []
    for a in ["A", "a"]:
        own = sorted((r for r in rows if r[3] == a), key=lambda r: r[1])
        sessions = []
        for r in own:
            if sessions and r[1] - sessions[-1][-1][1] <= dt.timedelta(minutes=5):
                sessions[-1].append(r)
            else:
                sessions.append([r])
        want += [(a, s[0][1], s[-1][1], len(s), len({(r[2], r[4], r[1].date()) for r in s})) for s in sessions]
    got = request_sessions(spark.createDataFrame(rows, LOOKUP_REQUESTS))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_every_request_about_an_advertiser_is_in_a_session(spark):
    tables_dir = data_dir("sf0.01")
    asked = read_table(spark, tables_dir, "lookup_requests").where("advertiser_id IS NOT NULL").count()
    assert sum(r.requests for r in jobs.request_sessions_job(spark, tables_dir).collect()) == asked
