"""Reading the input tables with their declared schemas.

Parquet binds columns by name, so a declared schema both fixes the types and
prunes the scan to the named columns; Catalyst narrows it further to the columns a
query uses and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adshelf.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``adshelf.schemas.TABLES``) with its schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several known tables at once."""
    return [read_table(spark, tables_dir, n) for n in names]


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the known tables as temporary views named after the tables."""
    names = list(TABLES) if names is None else names
    for n in names:
        read_table(spark, tables_dir, n).createOrReplaceTempView(n)
    return names
