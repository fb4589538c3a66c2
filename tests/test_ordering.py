"""Global positions computed range by range equal a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adshelf.operators.ordering import with_global_position


def test_global_position_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(f"a{i:05d}", rng.randint(0, 30)) for i in range(5000)]
    df = spark.createDataFrame(rows, "advertiser_id string, match_count long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_global_position(df.repartition(13), [F.desc("match_count"), F.asc("advertiser_id")])
        got_rows = {(r.advertiser_id, r.position) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got_rows == {(a, i + 1) for i, (a, _) in enumerate(expected)}
