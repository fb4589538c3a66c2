"""Hand-worked cases for the semantics that are easy to get wrong.

All inputs are small rows built here; the IDs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from adshelf.functions import parse_metric, parse_staged_date, round_metric
from adshelf.operators import store_reports
from adshelf.operators.scoring import compute_top_ctr, to_recommendations, top_k
from adshelf.operators.staged import load_rows, parse_staged_scores
from adshelf.plans.daily import backfill_recommendations, catch_up_runs, daily_recommendations
from adshelf.schemas import ADS_VIEWS, ADVERTISER_IDS, PRODUCT_VIEWS, RECOMMENDATIONS, STAGED_SCORES
from adshelf.sources.csv_io import read_csv, write_csv
from adshelf.sources.store import StoreConstraintError, read_store, upsert, write_store

D = dt.date
RUN = D(2024, 11, 26)

ACTIVE = [("A",), ("B",), ("B",), ("D",)]
ADS = [
    ("A", "p1", "click", D(2024, 11, 20)),
    ("A", "p1", "impression", D(2024, 11, 20)),
    ("A", "p1", "impression", D(2024, 11, 21)),
    ("A", "p2", "click", D(2024, 12, 19)),
    ("A", "p2", None, D(2024, 11, 20)),
    ("A", "p3", "CLICK", D(2024, 11, 20)),
    ("A", "p4", "impression", D(2024, 11, 20)),
    ("A", None, "click", D(2024, 11, 20)),
    ("B", "p3", "impression", D(2024, 11, 20)),
    ("B", "p2", "impression", D(2024, 11, 20)),
    ("B", "p1", "impression", D(2024, 11, 20)),
    ("C", "p1", "click", D(2024, 11, 20)),
]
VIEWS = [
    ("A", "p1", D(2024, 11, 20)),
    ("A", "p1", D(2024, 11, 20)),
    ("A", "p1", D(2024, 11, 20)),
    ("A", "p4", D(2024, 11, 21)),
    ("A", "p3", D(2024, 11, 22)),
    ("B", "p9", D(2024, 11, 20)),
    ("B", "p9", D(2024, 12, 1)),
    ("C", "p1", D(2024, 11, 20)),
]
EXPECTED = {
    ("A", "p2", 0.5, RUN, "top_ctr"),
    ("A", "p1", 0.33333, RUN, "top_ctr"),
    ("B", "p1", 0.0, RUN, "top_ctr"),
    ("B", "p2", 0.0, RUN, "top_ctr"),
    ("A", "p1", 3.0, RUN, "top_product"),
    ("A", "p3", 1.0, RUN, "top_product"),
    ("B", "p9", 2.0, RUN, "top_product"),
}


@pytest.fixture()
def logs(spark):
    return (
        spark.createDataFrame(ADS, ADS_VIEWS),
        spark.createDataFrame(VIEWS, PRODUCT_VIEWS),
        spark.createDataFrame(ACTIVE, ADVERTISER_IDS),
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def run_once(spark, logs, scratch, k=2, run_date=RUN):
    ads, views, active = logs
    return daily_recommendations(spark, ads, views, active, f"{scratch}/store", run_date, k, work_dir=scratch)


def test_daily_run_matches_the_worked_example(spark, logs, scratch):
    assert rows(run_once(spark, logs, scratch)) == EXPECTED


def test_rerun_changes_nothing(spark, logs, scratch):
    first = rows(run_once(spark, logs, scratch))
    assert rows(run_once(spark, logs, scratch)) == first


def test_stats_of_the_worked_example(spark, logs, scratch):
    stats = store_reports.recommendation_stats(run_once(spark, logs, scratch)).first()
    assert stats.advertiser_count == 2
    assert [tuple(e) for e in stats.matching_stats] == [("A", 2)]


def test_ranking_uses_unrounded_ctr(spark):
    scores = spark.createDataFrame(
        [("A", "p1", 0.333331), ("A", "p2", 0.333334)], "advertiser_id string, product_id string, ctr double"
    )
    listed = to_recommendations(
        top_k(scores, "ctr", 1).withColumns({"date": F.lit(RUN), "model": F.lit("top_ctr")}), "ctr"
    ).collect()
    assert [(r.product_id, r.metric) for r in listed] == [("p2", 0.33333)]


def test_ties_go_to_the_smaller_product_id(spark):
    ads = [("A", p, "impression", RUN) for p in ["p3", "p1", "p2", "P9", "p1 "]]
    top = compute_top_ctr(spark.createDataFrame(ads, ADS_VIEWS), RUN, 3).collect()
    assert [r.product_id for r in top] == ["P9", "p1", "p1 "]


def test_rounding_matches_python(spark):
    values = [1 / 64, 3 / 64, 1 / 320, 3 / 320, 5e-06, 1 / 200000, 0.123455, 2 / 3, 1234.567891, -5e-06, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_metric("x").alias("r")).collect()]
    assert got == [round(v, 5) for v in values]
    assert got[:5] == [0.01562, 0.04688, 0.00313, 0.00937, 0.00001]


def test_rounding_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    got = [r.r for r in df.select(round_metric("x").alias("r")).collect()]
    assert math.isnan(got[0]) and got[1] is None


def test_metric_and_date_parsing(spark):
    texts = ["0.5", "12", "1e-3", "-2.5E+2", ".5", "abc", "", None, "NaN", "Infinity", "1e999", " 1", "1.5d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_metric("t").alias("v")).collect()]
    assert got == [0.5, 12.0, 0.001, -250.0, 0.5, None, None, None, None, None, None, None, None]
    days = ["2024-11-26", "2024-11-26 00:00:00", "2024-02-30", "junk", "", None, "2024-11-26 01:00:00", "2024-1-2"]
    df = spark.createDataFrame([(t,) for t in days], "t string")
    got = [r.v for r in df.select(parse_staged_date("t").alias("v")).collect()]
    assert got == [D(2024, 11, 26), D(2024, 11, 26), None, None, None, None, None, None]


def test_upsert_never_deletes(spark, logs, scratch):
    store = f"{scratch}/store"
    run_once(spark, logs, scratch)
    batch = spark.createDataFrame(
        [("A", "p1", 0.9, RUN, "top_ctr"), ("A", "p7", 0.8, RUN, "top_ctr")], RECOMMENDATIONS
    )
    upsert(spark, store, batch)
    after = read_store(spark, store)
    assert after.count() == 8
    lst = rows(after.where((F.col("advertiser_id") == "A") & (F.col("model") == "top_ctr")))
    assert {(r[1], r[2]) for r in lst} == {("p1", 0.9), ("p7", 0.8), ("p2", 0.5)}


@pytest.mark.parametrize(
    "bad",
    [
        [("A" * 21, "p1", 0.1, RUN, "top_ctr")],
        [("A", "p1", 0.1, RUN, "top_ctr"), ("A", "p1", 0.2, RUN, "top_ctr")],
        [("A", None, 0.1, RUN, "top_ctr")],
    ],
)
def test_refused_batch_leaves_store_unchanged(spark, logs, scratch, bad):
    store = f"{scratch}/store"
    before = rows(run_once(spark, logs, scratch))
    with pytest.raises(StoreConstraintError):
        upsert(spark, store, spark.createDataFrame(bad, RECOMMENDATIONS))
    assert rows(read_store(spark, store)) == before


def test_history_window_has_no_upper_bound(spark):
    recs = spark.createDataFrame(
        [("A", "p1", 1.0, D(2024, 11, 18) + dt.timedelta(days=i), "top_ctr") for i in range(10)], RECOMMENDATIONS
    )
    got = [r.date for r in store_reports.recommendation_history(recs, "A", D(2024, 11, 26)).collect()]
    assert got == [D(2024, 11, 27) - dt.timedelta(days=i) for i in range(9)]


def test_lookup_reads_today_only_and_does_not_validate_model(spark, logs, scratch):
    store = run_once(spark, logs, scratch)
    assert store_reports.recommendations_for(store, "A", "top_ctr", D(2024, 11, 27)).count() == 0
    assert store_reports.recommendations_for(store, "A", "top_products", RUN).count() == 0
    assert store_reports.recommendations_for(store, "A", "top_ctr", RUN).count() == 2


def test_backfill_labels_each_day_with_the_next(spark, logs, scratch):
    ads, views, active = logs
    store = backfill_recommendations(
        spark, ads, views, active, f"{scratch}/store", D(2024, 11, 20), D(2024, 11, 22), 2, work_dir=scratch
    )
    by_date = {}
    for r in store.collect():
        by_date.setdefault(r.date, set()).add((r.advertiser_id, r.product_id, r.metric, r.model))
    assert sorted(by_date) == [D(2024, 11, 21), D(2024, 11, 22), D(2024, 11, 23)]
    assert len({frozenset(v) for v in by_date.values()}) == 1


def test_backfill_resumes_after_last_completed_day(spark, logs, scratch):
    ads, views, active = logs
    store = f"{scratch}/store"
    backfill_recommendations(
        spark, ads, views, active, store, D(2024, 11, 20), D(2024, 11, 21), 2, work_dir=scratch, run_id="r"
    )
    # The same backfill run, extended by a day: only the new day is applied, so a
    # change made to an already applied day survives.
    marker = spark.createDataFrame([("A", "p1", 0.75, D(2024, 11, 21), "top_ctr")], RECOMMENDATIONS)
    upsert(spark, store, marker)
    out = backfill_recommendations(
        spark, ads, views, active, store, D(2024, 11, 20), D(2024, 11, 22), 2, work_dir=scratch, run_id="r"
    )
    assert {r.date for r in out.collect()} == {D(2024, 11, 21), D(2024, 11, 22), D(2024, 11, 23)}
    assert ("A", "p1", 0.75, D(2024, 11, 21), "top_ctr") in rows(out)
    assert ("A", "p1", 0.33333, D(2024, 11, 23), "top_ctr") in rows(out)


def test_catch_up_runs_only_missing_labels_and_is_idempotent(spark, logs, scratch):
    ads, views, active = logs
    store = f"{scratch}/store"
    write_store(spark.createDataFrame([("Z", "q", 1.0, D(2024, 11, 22), "top_ctr")], RECOMMENDATIONS), store)
    out = catch_up_runs(spark, ads, views, active, store, D(2024, 11, 20), D(2024, 11, 22), 2, work_dir=scratch)
    by_date = {}
    for r in out.collect():
        by_date.setdefault(r.date, []).append(r)
    assert len(by_date[D(2024, 11, 22)]) == 1
    assert len(by_date[D(2024, 11, 21)]) == 7 and len(by_date[D(2024, 11, 23)]) == 7
    assert rows(catch_up_runs(spark, ads, views, active, store, D(2024, 11, 20), D(2024, 11, 22), 2)) == rows(out)


def test_csv_binds_by_name_and_keeps_ids_as_text(spark, scratch):
    path = f"{scratch}/ads.csv"
    with open(path, "w") as f:
        f.write("date,type,product_id,advertiser_id\n2024-11-26,click,001234,NA\n")
    got = read_csv(spark, path, ADS_VIEWS).collect()
    assert [tuple(r) for r in got] == [("NA", "001234", "click", D(2024, 11, 26))]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    tricky = [
        (" A", "p1 ", "", D(2024, 11, 26)),
        ("B", None, "click", None),
        ("C,D", 'x"y', "view ", D(2024, 11, 27)),
        ("001234", "NA", None, D(2024, 11, 28)),
    ]
    df = spark.createDataFrame(tricky, ADS_VIEWS)
    back = read_csv(spark, write_csv(df, f"{scratch}/tricky.csv"), ADS_VIEWS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(tricky, key=str)


def test_staged_rows_reject_refuse_and_resolve(spark):
    staged = spark.createDataFrame(
        [
            (1, 1, "A", "p1", "0.123456", "2024-11-26", "top_ctr"),
            (2, 1, "A", "p1", "0.5", "2024-11-26 00:00:00", "top_ctr"),
            (3, 1, "A", "p2", "abc", "2024-11-26", "top_ctr"),
            (4, 1, "A", "p3", "0.1", "2024-02-30", "top_ctr"),
            (5, 2, "A", "p1", "0.25", "2024-11-26", "top_ctr"),
            (6, 2, "A" * 21, "p1", "0.25", "2024-11-26", "top_ctr"),
            (7, 3, "B", "p1", "3", "2024-11-27", "top_product"),
        ],
        STAGED_SCORES,
    )
    parsed = parse_staged_scores(staged)
    assert sorted(r.row_seq for r in parsed.collect()) == [1, 2, 5, 6, 7]
    got = rows(load_rows(parsed))
    assert got == {("A", "p1", 0.5, RUN, "top_ctr"), ("B", "p1", 3.0, D(2024, 11, 27), "top_product")}


def test_payloads_parse_back(spark):
    recs = spark.createDataFrame(
        [
            ("A", "p2", 0.5, RUN, "top_ctr"),
            ("A", "p1", float("nan"), RUN, "top_ctr"),
            ("A", "p3", 0.5, RUN, "top_ctr"),
            ("A", "p0", 0.9, RUN, "top_ctr"),
        ],
        RECOMMENDATIONS,
    )
    row = store_reports.recommendation_payloads(recs).first()
    assert [p.product_id for p in row.products] == ["p0", "p2", "p3", "p1"]
    doc = json.loads(row.payload)["recommendations"]
    assert [d["product_id"] for d in doc] == ["p0", "p2", "p3", "p1"]
    assert [d["date"] for d in doc] == ["2024-11-26"] * 4
    assert doc[0]["metric"] == 0.9


def test_empty_inputs_give_empty_typed_results(spark, scratch):
    ads = spark.createDataFrame([], ADS_VIEWS)
    views = spark.createDataFrame([], PRODUCT_VIEWS)
    active = spark.createDataFrame([], ADVERTISER_IDS)
    store = daily_recommendations(spark, ads, views, active, f"{scratch}/store", RUN, work_dir=scratch)
    assert store.count() == 0
    stats = store_reports.recommendation_stats(store).first()
    assert stats.advertiser_count == 0 and list(stats.matching_stats) == []


def test_an_update_that_stops_before_it_is_published_is_never_seen(spark, logs, scratch):
    from adshelf.sources.store import merge_rows
    from adshelf.sources.versions import write_version

    store = f"{scratch}/store"
    run_once(spark, logs, scratch)
    batch = spark.createDataFrame([("A", "p7", 0.8, RUN, "top_ctr")], RECOMMENDATIONS)
    write_version(merge_rows(read_store(spark, store), batch, [RUN]), store, "date")
    assert rows(read_store(spark, store)) == EXPECTED
    other = ("B", "p1", 0.1, D(2024, 11, 27), "top_ctr")
    upsert(spark, store, spark.createDataFrame([other], RECOMMENDATIONS))
    assert rows(read_store(spark, store)) == EXPECTED | {other}
    with pytest.raises(FileExistsError):
        write_store(batch, store)


def test_null_metrics_in_the_store(spark):
    from adshelf.operators.staged import staged_vs_store_diff

    recs = spark.createDataFrame(
        [("A", "p1", None, RUN, "top_ctr"), ("A", "p2", float("nan"), RUN, "top_ctr"), ("A", "p3", 0.5, RUN, "top_ctr")],
        RECOMMENDATIONS,
    )
    staged = spark.createDataFrame(
        [
            (1, 1, "A", "p1", "0.1", RUN.isoformat(), "top_ctr"),
            (2, 1, "A", "p2", "0.2", RUN.isoformat(), "top_ctr"),
            (3, 1, "A", "p3", "0.5", RUN.isoformat(), "top_ctr"),
            (4, 1, "A", "p4", "0.5", RUN.isoformat(), "top_ctr"),
        ],
        STAGED_SCORES,
    )
    diff = staged_vs_store_diff(parse_staged_scores(staged), recs).first()
    assert (diff.inserts, diff.updates, diff.unchanged) == (1, 2, 1)
    doc = json.loads(store_reports.recommendation_payloads(recs).first().payload)["recommendations"]
    assert [d["product_id"] for d in doc] == ["p3", "p1", "p2"]
    assert doc[1]["metric"] is None and doc[2]["metric"] == "NaN"
    problems = {r.product_id: r.problem for r in store_reports.store_integrity_check(recs).collect()}
    assert problems == {"p1": "missing_metric", "p2": "missing_metric"}
    ranked = {r.product_id: r.position for r in store_reports.ranked_recommendations(recs).collect()}
    assert ranked["p3"] == 1


def test_command_line_runs_the_daily_work_and_reports(spark, scratch):
    from adshelf.__main__ import main, report_names

    tables = f"{scratch}/tables"
    spark.createDataFrame(ADS, ADS_VIEWS).write.parquet(f"{tables}/ads_views.parquet")
    spark.createDataFrame(VIEWS, PRODUCT_VIEWS).write.parquet(f"{tables}/product_views.parquet")
    spark.createDataFrame(ACTIVE, ADVERTISER_IDS).write.parquet(f"{tables}/advertiser_ids.parquet")
    store = f"{scratch}/store"
    main(["daily", "--tables", tables, "--store", store, "--run-date", RUN.isoformat(), "--k", "2"])
    assert rows(read_store(spark, store)) == EXPECTED
    main(["catch-up", "--tables", tables, "--store", store, "--first", "2024-11-25", "--last", "2024-11-26", "--k", "2"])
    assert {r.date for r in read_store(spark, store).collect()} == {RUN, D(2024, 11, 27)}
    assert "recommendation_stats" in report_names()


def test_general_date_parsing_takes_listed_formats(spark):
    from adshelf.functions import parse_date

    texts = ["2024-11-26", "2024-11-26 00:00:00", "2024-11-26T08:30:00", "11/26/2024", "2024-02-30", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t", ("MM/dd/yyyy",)).alias("d")).collect()]
    assert got == [RUN, RUN, RUN, RUN, None, None, None]


def test_service_reads_default_to_the_current_date(spark):
    today = spark.range(1).select(F.current_date().alias("d")).first().d
    recs = spark.createDataFrame(
        [("A", "p1", 0.5, today, "top_ctr"), ("A", "p2", 0.4, today - dt.timedelta(days=9), "top_ctr")],
        RECOMMENDATIONS,
    )
    assert [r.product_id for r in store_reports.recommendations_for(recs, "A", "top_ctr").collect()] == ["p1"]
    assert [r.product_id for r in store_reports.recommendation_history(recs, "A").collect()] == ["p1"]


def test_rank_changes_and_list_age(spark):
    from adshelf.operators.requests import request_list_age

    d1, d2 = D(2024, 11, 25), D(2024, 11, 27)
    recs = spark.createDataFrame(
        [
            ("A", "p1", 0.9, d1, "top_ctr"),
            ("A", "p2", 0.5, d1, "top_ctr"),
            ("A", "p2", 0.9, d2, "top_ctr"),
            ("A", "p1", 0.1, d2, "top_ctr"),
            ("A", "p3", 0.5, d2, "top_ctr"),
        ],
        RECOMMENDATIONS,
    )
    changes = store_reports.list_rank_changes(recs).collect()
    moves = {(r.product_id, r.prev_position, r.position, r.moved) for r in changes}
    assert moves == {("p2", 2, 1, 1), ("p1", 1, 3, -2)}
    # Made-up lookup requests before, between and after the two lists.
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 11, 24, 9), "recommendations", "A", "top_ctr"),
            (2, dt.datetime(2024, 11, 26, 9), "recommendations", "A", "top_ctr"),
            (3, dt.datetime(2024, 11, 27, 9), "recommendations", "A", "top_ctr"),
            (4, dt.datetime(2024, 11, 27, 9), "recommendations", "A", "TOP_CTR"),
            (5, dt.datetime(2024, 11, 27, 9), "history", "A", None),
        ],
        "request_id bigint, requested_at timestamp_ntz, endpoint string, advertiser_id string, model string",
    )
    ages = {r.request_id: (r.newest_list, r.age_days) for r in request_list_age(reqs, recs).collect()}
    assert ages == {1: (None, None), 2: (d1, 1), 3: (d2, 0), 4: (None, None)}
