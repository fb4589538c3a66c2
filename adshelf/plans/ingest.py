"""Landing raw logs as typed, validated tables, and re-laying out the ad log.

Outputs are published as versions: each run writes a complete new version folder
under the output root and only then appends the version to the root's
``_versions`` log. Readers take the newest published version, so a run that stops
half-way is never seen, a rerun replaces the previous output for readers instead
of adding to it, and nothing is deleted while a reader may still use it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from adshelf.operators.activity import quarantine_reason
from adshelf.sources.csv_io import read_csv

VERSIONS = "_versions"
VERSIONS_SCHEMA = StructType(
    [StructField("version", StringType(), False), StructField("published_at", TimestampType(), False)]
)


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Raw log files bound to ``schema`` by column name (Parquet or headed CSV, a record a line)."""
    if fmt == "csv":
        return read_csv(spark, path, schema, line_breaks=False)
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def publish(spark: SparkSession, root: str, write) -> str:
    """Write a new version under ``root`` with ``write(path)``, then publish it."""
    version = f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write(f"{root}/{version}")
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{root}/{VERSIONS}")
    return f"{root}/{version}"


def current_version(spark: SparkSession, root: str) -> str:
    """Path of the newest published version under ``root``."""
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/{VERSIONS}")
    latest = versions.orderBy(F.desc("published_at"), F.desc("version")).first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return f"{root}/{latest.version}"


def split_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): accepted rows are unchanged; quarantined rows carry
    a reason, 'null_key' or 'long_key'. Together they are the input as a multiset."""
    tagged = log.withColumn("reason", quarantine_reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def _write_by_date(log: DataFrame, path: str) -> None:
    """Write ``log`` partitioned by event date.

    Rows are dealt by ranges of date, advertiser and product. A range holds few dates and
    a busy date spans many ranges, so the number of files follows the amount of data, in
    whatever order the rows came, and no day goes through one task.
    """
    ranged = log.repartitionByRange("date", "advertiser_id", "product_id").sortWithinPartitions("date")
    ranged.write.partitionBy("date").parquet(path)


def ingest_log(
    spark: SparkSession,
    raw: DataFrame,
    output_root: str,
    quarantine_root: str,
) -> DataFrame:
    """Land one raw log: accepted rows partitioned by event date, the rest in the
    quarantine with a reason. Returns the accepted rows as published."""
    accepted, rejected = split_log(raw)
    publish(spark, quarantine_root, lambda p: rejected.write.parquet(p))
    published = publish(spark, output_root, lambda p: _write_by_date(accepted, p))
    return spark.read.schema(raw.schema).parquet(published).select(raw.columns)


def compact_by_date(spark: SparkSession, log: DataFrame, output_root: str) -> DataFrame:
    """Rewrite a log clustered and partitioned by event date (NULL dates in their
    own partition), so day-bounded reads prune to their days. Every row is kept.
    The new layout is published only once it is complete."""
    published = publish(spark, output_root, lambda p: _write_by_date(log, p))
    return spark.read.schema(log.schema).parquet(published).select(log.columns)
