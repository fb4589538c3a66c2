"""A global 1-based position without funnelling every row through one task.

``row_number`` over an unpartitioned window moves all rows into a single task.
Here the rows are sorted with Spark's range partitioning instead (each task gets
one contiguous range of the order), numbered within their range, and shifted by
the number of rows in all earlier ranges. The ranges are fixed by a checkpoint
before they are counted, so both steps see the same partitioning; the table of
per-range counts has one row per task and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.session import checkpoint_root


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based rank in ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    ranged = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
    )
