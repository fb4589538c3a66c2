"""Keyed result tables that streaming queries keep current.

A streaming aggregate in ``update`` mode hands each micro-batch the new running
values of the keys it touched. ``merge_by_key`` writes them into a Parquet table
clustered into hash buckets of the key: only the buckets a micro-batch touches
are read, merged (new values replace old ones per key, other keys are kept), written
once and published together (``adshelf.sources.versions``), so a stop never loses a key.
Merging running totals is idempotent, so a micro-batch replayed after a failure leaves
the same table.

The number of buckets follows the table: when they have grown too large on average, the
next merge deals all rows to more of them. A bucket's name tells both its number and how
many there are, such as ``64-3``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from adshelf.sources.versions import announce, published, read_partitions, write_version

BUCKET = "bucket"
BUCKET_ROWS = 1_000_000


def bucket_of(keys: list[str], buckets: int) -> Column:
    """Name of a key's hash bucket; NULL key parts hash consistently."""
    return F.concat(F.lit(f"{buckets}-"), F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string"))


def _buckets(partitions: dict[str, str]) -> int:
    return int(next(iter(partitions)).split("-")[0]) if partitions else 0


def _read_buckets(spark: SparkSession, path: str, schema: StructType, only: list[str] | None) -> DataFrame:
    return read_partitions(spark, path, StructType([*schema.fields]).add(BUCKET, StringType()), BUCKET, only).drop(BUCKET)


def read_keyed(spark: SparkSession, path: str, schema: StructType, holding: DataFrame | None = None) -> DataFrame:
    """The current table; empty when nothing is published. With ``holding``, rows of the
    columns that the table is bucketed by, only the buckets of those keys are read."""
    only = None
    if holding is not None:
        buckets = _buckets(published(spark, path)[1])
        only = [r[0] for r in holding.select(bucket_of(holding.columns, max(buckets, 1))).distinct().collect()]
    return _read_buckets(spark, path, schema, only)


def _null_safe_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    replace_keys: list[str],
    bucket_keys: list[str] | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> str:
    """Upsert ``updates`` into the keyed table at ``path``; returns the version written.

    Rows whose ``replace_keys`` match an update are replaced by the updates; key columns
    compare NULL-safely. ``replace_keys`` may be a prefix of the key, to replace whole
    groups (a whole top-k list, say). Rows are bucketed by ``bucket_keys`` (default
    ``replace_keys``), which must be a part of them: bucketing by advertiser keeps each
    advertiser's rows together so a reader can fetch just the advertisers it needs.
    Buckets hold at most ``bucket_rows`` rows on average; a busy one is written by several tasks.
    """
    bucket_keys = bucket_keys or replace_keys
    schema = updates.schema
    number, partitions = published(spark, path)
    buckets = _buckets(partitions)
    touched = [r[0] for r in updates.select(bucket_of(bucket_keys, max(buckets, 1))).distinct().collect()]
    old = _read_buckets(spark, path, schema, touched)
    fresh = updates.count()
    # The whole table is only counted when the touched buckets are full.
    if not buckets or old.count() + fresh > bucket_rows * len(touched):
        every = read_keyed(spark, path, schema)
        needed = -(-(every.count() + fresh) // bucket_rows)
        if needed > buckets:
            old, partitions, buckets = every, {}, 2 * needed
    replaced = updates.select(*replace_keys).distinct()
    kept = old.join(replaced, _null_safe_key(old, replaced, replace_keys), "left_anti")
    merged = kept.unionByName(updates).withColumn(BUCKET, bucket_of(bucket_keys, buckets))
    written = write_version(merged.repartitionByRange(BUCKET, *replace_keys), path, BUCKET)
    announce(spark, path, number + 1, partitions | written)
    return next(iter(written.values()))
