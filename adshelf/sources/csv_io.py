"""Headed CSV input and output.

CSV columns are read as text and bound to the declared schema **by header name**:
Spark binds an explicit CSV schema by position, which would silently swap
reordered columns. IDs stay text (no type sniffing, so ``001234`` keeps its zeros
and ``NA`` stays ``NA``); only an empty field is NULL. A value that doesn't have the
form of its column's type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType

from adshelf.functions import parse_date

# Stands in for a quoted empty field while parsing, so that it can be told apart
# from an unquoted empty field (NULL); it never reaches the output.
QUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files and bind their columns to ``schema`` by name.

    A column of the schema missing from the file is an error; extra file columns
    are ignored. Dates are ISO days, with a time or without.

    With ``line_breaks`` quoted fields may hold some, and each file is read by one task.
    Without, a large file is split over many tasks, and a record ends with its line.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", QUOTED_EMPTY)
        .option("inferSchema", False)
        .option("multiLine", line_breaks)
        .option("enforceSchema", False)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")

    def bind(name: str, dtype: DataType) -> Column:
        text = F.when(F.col(name) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(name))
        if isinstance(dtype, StringType):
            return text.alias(name)
        return (parse_date(text) if isinstance(dtype, DateType) else text.try_cast(dtype)).alias(name)

    return raw.select([bind(f.name, f.dataType) for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV files, replacing what was at ``path``.

    Dates are written as ISO days; white space inside values is kept (Spark
    trims it by default when writing CSV); an empty field stands for NULL and a
    quoted empty field for the empty string. By default an existing ``path`` is
    an error; pass ``mode="overwrite"`` to replace it.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path
