"""The recommendations store: a Parquet table partitioned by list date.

Layout. One partition per ``date``; both models of a day live in the same one, so one
daily run touches exactly one partition and commits both lists together. Reads that
bound the date (lookup, history, catch-up detection) prune to the folders they need,
and rows are sorted by advertiser within a partition so Parquet row-group statistics
skip the other advertisers.

Upsert. The store has a primary key ``(advertiser_id, product_id, model, date)``.
An upsert replaces the metric of keys it carries, adds new keys and deletes
nothing. It reads only the partitions the batch touches, writes their merged rows once
as a new version and publishes it (``adshelf.sources.versions``): readers see the old
store or the new one, also when the job stops half-way. Partitions the batch does not
touch are never read or rewritten, so the cost of a run does not grow with history.
Jobs assume one writer at a time, like the daily schedule does.

Constraints. Before anything is written, a batch with a NULL key, a key column
longer than 20 characters or a key given twice is refused with an error; the
store stays unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions import is_long
from adshelf.schemas import KEY, MAX_ID_LENGTH, RECOMMENDATIONS
from adshelf.session import checkpoint_root
from adshelf.sources.versions import announce, newest_publication, published, read_partitions, write_version

STORE_COLUMNS = [f.name for f in RECOMMENDATIONS.fields]


class StoreConstraintError(ValueError):
    """A batch breaks the store's key or length limits; nothing was written."""


def read_store(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """The store as a typed frame (only the lists of ``dates``, when given); a store that
    does not exist yet reads as empty."""
    only = None if dates is None else [d.isoformat() for d in dates]
    return read_partitions(spark, path, RECOMMENDATIONS, "date", only)


def store_notes(spark: SparkSession, path: str) -> dict:
    """What the updates so far have noted down with the store."""
    return newest_publication(spark, path)["notes"]


def create_store(spark: SparkSession, path: str) -> str:
    """Create an empty store at ``path`` unless one is already there."""
    if not published(spark, path)[0]:
        announce(spark, path, 1, {})
    return path


def write_store(df: DataFrame, path: str) -> str:
    """Write ``df`` as a whole new store at ``path``; an existing store is an error."""
    if published(df.sparkSession, path)[0]:
        raise FileExistsError(f"there is a store at {path}")
    announce(df.sparkSession, path, 1, write_version(_layout(df.select(STORE_COLUMNS)), path, "date"))
    return path


def _layout(df: DataFrame) -> DataFrame:
    """Range-partition by (date, advertiser) and sort within tasks.

    Each task writes one contiguous range of dates and advertisers, so a date's
    folder holds files with disjoint advertiser ranges (row-group statistics
    skip the other advertisers), and a large date is split over as many tasks
    as its size needs instead of going through one; adaptive execution merges
    the ranges of a small batch into a few files.
    """
    return df.repartitionByRange("date", "advertiser_id").sortWithinPartitions(
        "date", "advertiser_id", "model", "product_id"
    )


def constraint_violations(batch: DataFrame) -> DataFrame:
    """One row counting the batch's NULL keys, over-long key strings and repeated
    keys, with the batch's distinct dates (at most one per calendar day)."""
    null_key = F.lit(False)
    for c in KEY:
        null_key = null_key | F.col(c).isNull()
    long_key = is_long("advertiser_id") | is_long("product_id") | is_long("model")
    per_key = batch.groupBy(KEY).agg(
        F.count("*").alias("n"),
        F.max(null_key.cast("int")).alias("null_key"),
        F.max(long_key.cast("int")).alias("long_key"),
    )
    return per_key.agg(
        F.coalesce(F.sum("null_key"), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("long_key"), F.lit(0)).alias("long_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).alias("repeated_keys"),
        F.collect_set("date").alias("dates"),
    )


def check_constraints(batch: DataFrame) -> list:
    """Raise ``StoreConstraintError`` when the batch cannot be stored as a whole;
    otherwise return its distinct dates (found by the same pass)."""
    row = constraint_violations(batch).first()
    if row is not None and (row.null_keys or row.long_keys or row.repeated_keys):
        raise StoreConstraintError(
            f"batch refused: {row.null_keys} NULL keys, {row.long_keys} keys over "
            f"{MAX_ID_LENGTH} characters, {row.repeated_keys} repeated keys"
        )
    return sorted(d for d in (row.dates if row is not None else []) if d is not None)


def touched_dates(batch: DataFrame) -> list:
    """The distinct dates of a batch: at most one per calendar day, so a list that
    stays small however many rows the batch holds."""
    return sorted(r.date for r in batch.select("date").distinct().collect())


def merge_rows(old: DataFrame, batch: DataFrame, dates: list) -> DataFrame:
    """Rows of the touched partitions after the upsert: the batch, plus every old
    row of a touched date whose key the batch does not carry.

    ``dates`` are the batch's dates; filtering the store on them is a partition
    filter, so only those folders are read.
    """
    batch = batch.select(STORE_COLUMNS)
    old_touched = old.where(F.col("date").isin(dates))
    return old_touched.join(batch, KEY, "left_anti").select(STORE_COLUMNS).unionByName(batch)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    checked: bool = False,
    dates: list | None = None,
    notes: dict | None = None,
) -> str:
    """Upsert ``batch`` into the store at ``path``; returns the store path.

    The batch is checkpointed once (it is usually the end of a long scoring plan
    and is needed by the check and the merge), checked, merged with the touched
    partitions, and published. A caller that has already materialised and checked the
    batch passes ``checked=True``, and may pass the batch's ``dates`` when it knows them.
    ``notes`` are published with the store (see ``store_notes``) and replace those of the
    same name.
    """
    checkpoint_root(spark)
    create_store(spark, path)
    batch = batch.select(STORE_COLUMNS)
    if not checked:
        batch = batch.checkpoint(eager=True)
        dates = check_constraints(batch)
    if dates is None:
        dates = touched_dates(batch)
    merged = merge_rows(read_store(spark, path, dates), batch, dates)
    old = newest_publication(spark, path)
    partitions = old["partitions"] | write_version(_layout(merged), path, "date")
    announce(spark, path, old["number"] + 1, partitions, old["notes"] | (notes or {}))
    return path
