"""Ad-hoc SQL over the registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adshelf.sources.tables import register_views


def adhoc_sql(spark: SparkSession, tables_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run any row-returning Spark SQL statement over the known tables, registered
    as views under their own names; ``args`` binds named parameters (``:name``)."""
    register_views(spark, tables_dir)
    return spark.sql(query, args=args or None)
