"""Published tables: many updates, and runs that stop half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adshelf.operators.log_reports import approx_heavy_products
from adshelf.schemas import ADS_VIEWS, RECOMMENDATIONS, STAGED_SCORES
from adshelf.sources.csv_io import read_csv
from adshelf.sources.store import read_store, store_notes, upsert, write_store
from adshelf.sources.versions import announce, newest_publication, published
from adshelf.streaming import jobs as stream_jobs

DAY = dt.date(2025, 3, 10)


def test_the_newest_publication_wins_across_folders(spark, scratch):
    assert published(spark, scratch) == (0, {})
    for number in (1, 2, 998, 999, 1000, 1001, 12_345):
        announce(spark, scratch, number, {"a": f"v{number}"}, {"n": number})
        assert newest_publication(spark, scratch) == {"number": number, "partitions": {"a": f"v{number}"}, "notes": {"n": number}}
    with pytest.raises(FileExistsError):
        announce(spark, scratch, 12_345, {})


def test_a_publication_that_stops_half_way_is_never_read(spark, scratch):
    import os

    announce(spark, scratch, 999, {"a": "v1"})
    os.makedirs(f"{scratch}/_published/{1:012d}")
    with open(f"{scratch}/_published/{1:012d}/{1000:015d}-x.tmp", "w") as f:
        f.write('{"number": 10')
    assert published(spark, scratch) == (999, {"a": "v1"})


def test_updates_keep_the_notes_of_others(spark, scratch):
    store = write_store(spark.createDataFrame([("A", "p1", 0.5, DAY, "top_ctr")], RECOMMENDATIONS), f"{scratch}/store")
    upsert(spark, store, spark.createDataFrame([("A", "p2", 0.4, DAY, "top_ctr")], RECOMMENDATIONS), notes={"x": 1})
    upsert(spark, store, spark.createDataFrame([("A", "p3", 0.3, DAY, "top_ctr")], RECOMMENDATIONS), notes={"y": 2})
    assert store_notes(spark, store) == {"x": 1, "y": 2}
    assert read_store(spark, store).count() == 3


@pytest.mark.parametrize("stop", ["before", "after"])
def test_a_stop_around_the_store_repeats_no_batch(spark, scratch, monkeypatch, stop):
    """The first run stops just before or after the store is published; the second ends the job."""
    rows = [(1, 1, "A", "p1", "0.5", "2025-03-20", "top_ctr"), (2, 1, "A", "p2", "abc", "2025-03-20", "top_ctr")]
    spark.createDataFrame(rows, STAGED_SCORES).write.parquet(f"{scratch}/landing")
    store = write_store(spark.createDataFrame([], RECOMMENDATIONS), f"{scratch}/store")
    upserts = []

    def stopping(*args, **kwargs):
        upserts.append(1)
        if stop == "after":
            upsert(*args, **kwargs)
        raise InterruptedError

    def load():
        staged = stream_jobs.read_stream(spark, f"{scratch}/landing", STAGED_SCORES)
        return stream_jobs.stream_load_batches(spark, staged, store, f"{scratch}/checkpoint", f"{scratch}/work")

    monkeypatch.setattr(stream_jobs, "upsert", stopping)
    with pytest.raises(InterruptedError):
        load()
    monkeypatch.setattr(stream_jobs, "upsert", lambda *args, **kwargs: (upserts.append(1), upsert(*args, **kwargs)))
    assert [tuple(r) for r in load().collect()] == [("A", "p1", 0.5, dt.date(2025, 3, 20), "top_ctr")]
    assert len(upserts) == (2 if stop == "before" else 1)
    assert [r.row_seq for r in spark.read.parquet(f"{scratch}/work/rejected").collect()] == [2]


def test_csv_dates_must_look_like_dates(spark, scratch):
    dates = ["2024-11-26", "2024-11-26 junk", "2024", "2024-02-30", "", "2024-11-26T08:00:00"]
    with open(f"{scratch}/ads.csv", "w") as f:
        f.write("advertiser_id,product_id,type,date\n" + "".join(f"A,p{i},click,{d}\n" for i, d in enumerate(dates)))
    for line_breaks in (True, False):
        got = read_csv(spark, f"{scratch}/ads.csv", ADS_VIEWS, line_breaks).orderBy("product_id").collect()
        assert [r.date for r in got] == [dt.date(2024, 11, 26), None, None, None, None, dt.date(2024, 11, 26)]


def test_a_large_csv_file_without_line_breaks_is_split(spark, scratch, monkeypatch):
    with open(f"{scratch}/ads.csv", "w") as f:
        f.write("advertiser_id,product_id,type,date\n" + "A,p1,click,2024-11-26\n" * 50_000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        split = read_csv(spark, f"{scratch}/ads.csv", ADS_VIEWS, line_breaks=False)
        assert split.select(F.spark_partition_id()).distinct().count() > 4
        assert split.filter("date = DATE'2024-11-26'").count() == 50_000
        assert read_csv(spark, f"{scratch}/ads.csv", ADS_VIEWS).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_heavy_products_among_many_rare_ones(spark):
    """Each of 8 products draws 1.25% of the rows, and 90,000 others one row each."""
    ads = spark.range(100_000).selectExpr(
        "'A' AS advertiser_id", "IF(id < 10000, concat('heavy', id % 8), concat('p', id)) AS product_id",
        "'click' AS type", "DATE'2025-03-10' AS date",
    ).repartition(7)
    found = approx_heavy_products(ads, spark.createDataFrame([("A",)], "advertiser_id string"))
    got = {r.product_id: r.est_rows for r in found.collect()}
    assert set(got) == {f"heavy{i}" for i in range(8)}
    assert all(1250 <= n <= 1350 for n in got.values())
