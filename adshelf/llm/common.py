"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.session import new_work_dir
from adshelf.sources.tables import table_path

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table of the folder ``tables_dir``, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    Later steps then read the files instead of computing the plan again, a lost
    executor takes nothing with it, and the planner knows the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str) -> Column:
    """The text column, NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def words_of(text: str) -> Column:
    """The words of a text column, in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def without(docs: DataFrame, value: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``value`` stands in ``gone``, a stored table of one
    column. Neither table's column names matter; rows with a NULL value stay."""
    rows = docs.select(F.struct("*").alias("doc"), value.alias("value"))
    gone = broadcast_if_small(gone.toDF("gone"))
    return rows.join(gone, F.col("value") == F.col("gone"), "left_anti").select("doc.*")


def broadcast_if_small(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has ``most`` narrow rows at most; beyond that
    the planner joins by shuffling. Give it a stored table, which is counted quickly."""
    return F.broadcast(df) if df.count() <= most else df
