"""Cut a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.llm.common import stored, whole_text

ROW_BYTES = 16


def balanced_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Documents are taken in the order of ``key``. The corpus is sorted by ranges, each
    range's total is taken, and the totals of the ranges before it give every document
    its place in the whole byte line, which is cut at equal targets. A document lies in
    the shard that holds its middle byte, so a shard misses its target by less than one
    document at each end. ``slot`` numbers a shard's documents from 0.

    A size is the text's UTF-8 length plus ROW_BYTES; a NULL text has length 0. Equal
    or NULL keys are put in order by text and then by place in the input, so repeated
    rows keep a slot each and even one key for all rows spreads over all ranges.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(whole_text(text)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole_text(text)).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place"),
    )
    order = ["key", "text_crc32", "place"]
    ranged = stored(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "shard-ranges"
    )
    # One row per range: their number is the session's number of shuffle partitions.
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(so_far), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ranged.join(F.broadcast(before), "range").select(
        "key",
        "size",
        "text_crc32",
        F.least(F.floor(middle * n_shards / F.col("all_bytes")), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("position"),
    )
    placed = stored(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
