"""A change feed of the store, for caches that refresh only what a load has changed.

The changes are kept by batch. A consumer remembers the last batch that it has seen and
reads only later ones, and exporting a batch again replaces its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from adshelf.operators.staged import parse_staged_scores, store_changes
from adshelf.schemas import STORE_CHANGES
from adshelf.session import checkpoint_root
from adshelf.sources.store import touched_dates
from adshelf.sources.versions import announce, newest_publication, read_partitions, write_version

BATCH = "batch"


def export_store_changes(spark: SparkSession, staged: DataFrame, recs: DataFrame, path: str) -> str:
    """Add the changes that loading ``staged`` makes to the feed at ``path``; returns ``path``.

    ``recs`` is the store before the first of the batches. Every batch in ``staged`` replaces
    what the feed held for it, also when it changes nothing now. Only the days that the
    batches touch are read from the store.
    """
    checkpoint_root(spark)
    parsed = parse_staged_scores(staged).checkpoint(eager=True)
    before = recs.where(F.col("date").isin(touched_dates(parsed)))
    changes = store_changes(parsed, before).withColumn(BATCH, F.col("batch_id").cast("string"))
    exported = {str(r.batch_id) for r in staged.select("batch_id").distinct().collect()}
    old = newest_publication(spark, path)
    kept = {batch: version for batch, version in old["partitions"].items() if batch not in exported}
    announce(spark, path, old["number"] + 1, kept | write_version(changes, path, BATCH))
    return path


def read_changes(spark: SparkSession, path: str, after: int | None = None) -> DataFrame:
    """The feed's changes; with ``after``, only those of later batches."""
    batches = newest_publication(spark, path)["partitions"]
    wanted = [b for b in batches if after is None or int(b) > after]
    schema = StructType([*STORE_CHANGES.fields]).add(BATCH, StringType())
    return read_partitions(spark, path, schema, BATCH, wanted).drop(BATCH)
