"""Landing raw log files: binding by name, quarantine, and replacement on rerun.

The CSV rows below are made up for the test, with deliberately bad IDs.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from adshelf.plans.ingest import current_version, ingest_log, read_raw
from adshelf.schemas import ADS_VIEWS

RAW = """date,product_id,type,advertiser_id,extra
2025-03-03,p1,click,A,x
2025-03-03,p1,click,A,x
2025-03-04, p2,impression,A,y
,p3,view,B,z
2025-03-05,,click,B,z
2025-03-05,p4,,,z
2025-03-06,p5xxxxxxxxxxxxxxxxxxxxxx,click,B,z
2025-03-06,001234,"",NA,z
"""


def test_ingest_splits_rows_and_reruns_replace_output(spark, scratch):
    src = f"{scratch}/raw.csv"
    with open(src, "w") as f:
        f.write(RAW)
    raw = read_raw(spark, src, ADS_VIEWS, fmt="csv")
    out, quarantine = f"{scratch}/ads_views", f"{scratch}/quarantine"
    accepted = ingest_log(spark, raw, out, quarantine)
    got = Counter(tuple(r) for r in accepted.collect())
    assert got == Counter(
        [
            ("A", "p1", "click", dt.date(2025, 3, 3)),
            ("A", "p1", "click", dt.date(2025, 3, 3)),
            ("A", " p2", "impression", dt.date(2025, 3, 4)),
            ("B", "p3", "view", None),
            ("NA", "001234", "", dt.date(2025, 3, 6)),
        ]
    )
    rejected = spark.read.parquet(current_version(spark, quarantine)).collect()
    assert Counter(r.reason for r in rejected) == Counter({"null_key": 2, "long_key": 1})
    assert len(rejected) + accepted.count() == raw.count()
    layout = spark.read.parquet(current_version(spark, out))
    assert layout.select(F.input_file_name()).distinct().count() >= 4
    again = ingest_log(spark, raw, out, quarantine)
    assert Counter(tuple(r) for r in again.collect()) == got
    assert spark.read.schema(ADS_VIEWS).parquet(current_version(spark, out)).count() == sum(got.values())
