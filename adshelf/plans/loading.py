"""Loading staged model outputs into the store.

The load parses every staged row, writes the rejected rows with their batch and
reason, reports refused batches, and upserts what the batches apply. Because the
batches are applied in ``batch_id`` order and a later batch overwrites the keys it
shares with an earlier one, the applied rows are resolved in one aggregate and
merged in one upsert: the store is rewritten once per load, not once per batch,
and a refused batch never contributes a row. Rerunning the load after a stop
gives the same store (the upsert is idempotent).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators.staged import (
    load_rows,
    parse_staged_scores,
    refused_batches,
    rejected_staged_rows,
    rejection_reason,
)
from adshelf.session import checkpoint_root, new_work_dir, unique_path
from adshelf.sources.store import read_store, upsert

log = logging.getLogger(__name__)


def load_staged_scores(
    spark: SparkSession,
    staged: DataFrame,
    store_path: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Load ``staged`` into the store at ``store_path``; returns the store afterwards.

    Side outputs in new folders under ``work_dir``: ``rejected-*`` (row_seq,
    batch_id, bad_metric, bad_date, reason) and ``refused_batches-*`` (batch_id,
    null_keys, long_keys).
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "load_staged")
    rejected = unique_path(work, "rejected")
    rejected_staged_rows(staged).withColumn("reason", rejection_reason()).write.parquet(rejected)
    parsed = parse_staged_scores(staged).checkpoint(eager=True)
    refused_batches(parsed).write.parquet(unique_path(work, "refused_batches"))
    upsert(spark, store_path, load_rows(parsed))
    log.info("staged scores loaded into %s; rejected rows and refused batches under %s", store_path, work)
    return read_store(spark, store_path)
