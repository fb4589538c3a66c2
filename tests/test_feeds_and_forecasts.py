"""Missing-list alerts, the store's change feed and the view forecast."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from compare import diff, spark_rows
from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adshelf.operators.forecast import fit_forecast, forecast_errors, forecast_views, weekly_views
from adshelf.operators.staged import load_rows, parse_staged_scores
from adshelf.plans.changes import export_store_changes, read_changes
from adshelf.schemas import KEY, RECOMMENDATIONS
from adshelf.sources.store import merge_rows
from adshelf.sources.tables import read_table
from adshelf.streaming import alerts
from adshelf.streaming.jobs import read_stream


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


class Landing:
    """Lists that arrive day by day, followed by a job that may stop and start again."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.active = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "advertiser_id string")

    def arrive(self, *lists):
        rows = [(advertiser, "p", 1.0, date, model) for advertiser, model, date in lists]
        self.spark.createDataFrame(rows, RECOMMENDATIONS).coalesce(1).write.mode("append").parquet(f"{self.folder}/in")

    def follow(self):
        arriving = read_stream(self.spark, f"{self.folder}/in", RECOMMENDATIONS, files_per_trigger=1)
        found = alerts.alert_missing_lists(self.spark, arriving, self.active, f"{self.folder}/out", day(4), day(8))
        return sorted(tuple(r) for r in found.collect())


def test_missing_lists_are_reported_once_when_their_day_is_over(spark, scratch, monkeypatch):
    landing = Landing(spark, scratch)
    landing.arrive(("A", "top_ctr", day(4)), ("X", "top_ctr", day(4)), ("A", "top_ctr", None))
    assert landing.follow() == []
    landing.arrive(("A", "top_product", day(4)), ("B", "top_ctr", day(4)))
    assert landing.follow() == []
    # Nothing came for the 5th, so it is over together with the 4th.
    landing.arrive(("A", "top_ctr", day(6)), ("A", "top_product", day(6)), ("B", "top_ctr", day(6)))
    first = [("B", "top_product", day(4), day(6))]
    first += [(a, m, day(5), day(6)) for a in "AB" for m in ("top_ctr", "top_product")]
    assert landing.follow() == sorted(first)
    # The job stops just after it has published the next day's alerts; Spark then repeats the micro-batch.
    landing.arrive(("B", "top_ctr", day(7)))

    def stopped(*args):
        announce(*args)
        raise RuntimeError("stopped")

    announce = alerts.announce
    monkeypatch.setattr(alerts, "announce", stopped)
    with pytest.raises(Exception, match="stopped"):
        landing.follow()
    monkeypatch.setattr(alerts, "announce", announce)
    second = sorted([*first, ("B", "top_product", day(6), day(7))])
    assert landing.follow() == second
    # The 9th and later are outside the range; the 8th had no lists at all.
    landing.arrive(("A", "top_ctr", day(20)))
    last = [(a, m, day(8), day(20)) for a in "AB" for m in ("top_ctr", "top_product")]
    last += [("A", "top_ctr", day(7), day(20)), ("A", "top_product", day(7), day(20)), ("B", "top_product", day(7), day(20))]
    assert landing.follow() == sorted([*second, *last])


def test_a_small_day_is_kept_in_one_file(spark, scratch):
    landing = Landing(spark, scratch)
    landing.active = spark.range(40).selectExpr("concat('A', id) AS advertiser_id")
    for n in (4, 5):
        landing.arrive(*[(f"A{i}", "top_ctr", day(n)) for i in range(40)])
    assert landing.follow() == sorted((f"A{i}", "top_product", day(4), day(5)) for i in range(40))
    out = Path(scratch) / "out"
    kept = [*out.glob("newest_day-*"), *out.glob("alerts/version=*/day=*")]
    assert [len(list(folder.glob("*.parquet"))) for folder in kept] == [1, 1, 1]
    assert not list(out.glob("arrived-*"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_in_batch_order_give_the_loaded_store(spark, scratch, folder):
    staged = read_table(spark, data_dir(folder), "staged_scores")
    recs = read_table(spark, data_dir(folder), "recommendations")
    changes = read_changes(spark, export_store_changes(spark, staged, recs, f"{scratch}/feed"))
    newest = changes.groupBy(*KEY).agg(F.max_by("new_metric", "batch_id").alias("metric"))
    patched = recs.join(newest, KEY, "left_anti").unionByName(newest)
    loaded = load_rows(parse_staged_scores(staged))
    dates = [r.date for r in loaded.select("date").distinct().collect()]
    want = merge_rows(recs, loaded, dates).unionByName(recs.where(~F.col("date").isin(dates)))
    assert diff(spark_rows(patched.select(want.columns)), spark_rows(want)) is None


def test_a_batch_exported_again_replaces_its_changes(spark, scratch):
    recs = spark.createDataFrame([("A", "p", float("nan"), day(4), "m"), ("A", "q", 2.0, day(4), "m")], RECOMMENDATIONS)

    def staged(*rows):
        columns = "row_seq long, batch_id long, advertiser_id string, product_id string, metric string, date string, model string"
        return spark.createDataFrame([(i, b, "A", p, m, "2025-03-04", "m") for i, (b, p, m) in enumerate(rows)], columns)

    def feed(after=None):
        rows = read_changes(spark, f"{scratch}/feed", after).drop("advertiser_id", "model", "date").collect()
        return sorted(tuple(r) for r in rows)

    both = staged((1, "p", "1"), (1, "q", "2"), (1, "r", "3"), (2, "r", "3"), (2, "q", "5"), (2, "q", "4"))
    export_store_changes(spark, both, recs, f"{scratch}/feed")
    rows = feed()
    assert str(rows) == str([(1, "p", "update", float("nan"), 1.0), (1, "r", "insert", None, 3.0), (2, "q", "update", 2.0, 4.0)])
    assert feed(after=1) == [(2, "q", "update", 2.0, 4.0)]
    export_store_changes(spark, staged((2, "q", "2")), recs, f"{scratch}/feed")
    assert feed(after=1) == [] and len(feed()) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week_and_ignores_later_rows(spark, scratch, folder):
    views, active = (read_table(spark, data_dir(folder), name) for name in ("product_views", "advertiser_ids"))
    weeks = weekly_views(views, active, day(25)).checkpoint()
    model = fit_forecast(weeks)
    errors = forecast_errors(weeks, model).first()
    assert errors.squared_error <= 0.85 * errors.repeated_week_error
    model.save(f"{scratch}/model")
    known = weekly_views(views.where(F.col("date") <= day(25)), active, day(25))
    again = forecast_views(known, PipelineModel.load(f"{scratch}/model"))
    assert diff(spark_rows(again), spark_rows(forecast_views(weeks, model))) is None
    assert again.where("expected_views IS NULL OR expected_views < 0").isEmpty()


def test_weeks_are_counted_up_to_the_last_day(spark):
    rows = [("A", "p", day(d)) for d in (1, 8, 9, 15, 15, 16, 22, 23)] + [("A", "late", day(16)), ("X", "p", day(15))]
    views = spark.createDataFrame(rows, "advertiser_id string, product_id string, date date")
    active = spark.createDataFrame([("A",)], "advertiser_id string")
    (row,) = weekly_views(views, active, day(15), history_days=14).collect()
    assert (row.next_week, row.last_week, row.week_before, row.usual, row.usual_before) == (2, 3, 1, 2.0, 1.0)
