"""Properties on generated logs, checked against brute-force Python versions.

The generated IDs and types are made up for the tests; they deliberately include
NULLs, case and white-space variants, over-long IDs and unknown types.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adshelf.operators import store_reports
from adshelf.operators.activity import filter_active
from adshelf.operators.scoring import compute_top_ctr, compute_top_product
from adshelf.schemas import ADS_VIEWS, ADVERTISER_IDS, PRODUCT_VIEWS, RECOMMENDATIONS

RUN = dt.date(2025, 3, 24)
ADVERTISERS = st.sampled_from(["A", "B", "a", "A ", "C", None])
PRODUCTS = st.sampled_from(["p1", "p2", "p3", "P1", " p1", "p1" + "x" * 20, "0012", None])
TYPES = st.sampled_from(["click", "impression", "CLICK", "click ", "", "view", None])
DAYS = st.sampled_from([dt.date(2025, 3, 3), dt.date(2025, 4, 5), None])
ACTIVE = [("A",), ("B",), ("B",), (None,)]

ads_rows = st.lists(st.tuples(ADVERTISERS, PRODUCTS, TYPES, DAYS), max_size=60)
view_rows = st.lists(st.tuples(ADVERTISERS, PRODUCTS, DAYS), max_size=60)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_top(scores: dict, k: int) -> set:
    by_adv = defaultdict(list)
    for (a, p), v in scores.items():
        by_adv[a].append((p, v))
    out = set()
    for a, items in by_adv.items():
        items.sort(key=lambda x: (-x[1], x[0].encode()))
        out |= {(a, p, v) for p, v in items[:k]}
    return out


def brute_ctr(rows, active):
    rows_n, clicks = Counter(), Counter()
    for a, p, t, _ in rows:
        if a in active and p is not None:
            rows_n[(a, p)] += 1
            clicks[(a, p)] += t == "click"
    return {key: clicks[key] / n for key, n in rows_n.items()}


@SLOW
@given(rows=ads_rows, k=st.integers(1, 3))
def test_top_ctr_matches_brute_force(spark, rows, k):
    active = {a for (a,) in ACTIVE if a is not None}
    ads = spark.createDataFrame(rows, ADS_VIEWS)
    got = compute_top_ctr(filter_active(ads, spark.createDataFrame(ACTIVE, ADVERTISER_IDS)), RUN, k).collect()
    assert {(r.advertiser_id, r.product_id, r.ctr) for r in got} == brute_top(brute_ctr(rows, active), k)
    assert all(0 <= r.ctr <= 1 and r.advertiser_id in active for r in got)
    assert max(Counter(r.advertiser_id for r in got).values(), default=0) <= k


@SLOW
@given(rows=view_rows)
def test_top_product_is_independent_of_partitioning(spark, rows):
    active_df = spark.createDataFrame(ACTIVE, ADVERTISER_IDS)
    views = spark.createDataFrame(rows, PRODUCT_VIEWS)
    one = compute_top_product(filter_active(views.coalesce(1), active_df), RUN, 2).collect()
    many = compute_top_product(filter_active(views.repartition(7).orderBy(F.rand(1)), active_df), RUN, 2).collect()
    assert {tuple(r) for r in one} == {tuple(r) for r in many}
    counts = Counter((a, p) for a, p, _ in rows if a in {"A", "B"} and p is not None)
    assert {(r.advertiser_id, r.product_id, r.view_count) for r in one} == brute_top(counts, 2)


store_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.sampled_from(["p1", "p2", "p3"]),
        st.sampled_from([0.5, 0.25, float("nan")]),
        st.sampled_from([dt.date(2025, 3, 4), dt.date(2025, 3, 5)]),
        st.sampled_from(["top_ctr", "top_product", "other"]),
    ),
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[4], r[3]),
)


@SLOW
@given(rows=store_rows)
def test_join_free_agreement_counts_equal_the_self_join(spark, rows):
    recs = spark.createDataFrame(rows, RECOMMENDATIONS)
    from_pairs = Counter(r.advertiser_id for r in store_reports.model_pairs(recs).collect())
    counted = {r.advertiser_id: r.match_count for r in store_reports.match_counts(recs).collect()}
    assert counted == dict(from_pairs)
    positions = sorted(r.position for r in store_reports.match_counts(recs).collect())
    assert positions == list(range(1, len(counted) + 1))
    two_models = [r for r in rows if r[4] != "other"]
    if two_models:
        limited = spark.createDataFrame(two_models, RECOMMENDATIONS)
        assert all(r.match_count % 2 == 0 for r in store_reports.match_counts(limited).collect())
