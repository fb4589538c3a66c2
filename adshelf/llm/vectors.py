"""Steps that operators on embeddings share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOTS = 64


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the usable vectors (0 if there are none)."""
    lengths = vectors.filter(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def matrix(column: pa.ListArray) -> np.ndarray:
    """A row for each vector; all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    """The rows ``values`` added up for each of ``keys``."""

    def add(rows: pa.Table) -> pa.Table:
        total = matrix(rows.column("values").combine_chunks()).sum(axis=0)
        return pa.table({**{k: rows.column(k).slice(0, 1) for k in keys}, "values": [total]})

    return parts.groupBy(*keys).applyInArrow(add, ", ".join(f"{k} int" for k in keys) + ", values array<double>")


def moments(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum; exact for vectors of whole numbers."""
    whole = "bigint" in dict(vectors.dtypes)[vector]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            n += batch.num_rows
            total = total + matrix(batch.column(0)).sum(axis=0, dtype=np.int64 if whole else np.float64)
        if n:
            place = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([place, pa.array([n] * len(total)), pa.array(total)], ["i", "n", "total"])

    parts = vectors.select(vector).mapInArrow(add, f"i int, n long, total {'long' if whole else 'double'}")
    rows = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows])


def covariance(vectors: DataFrame, vector: str, n: int, mean: np.ndarray) -> np.ndarray:
    """The covariance matrix (divisor ``n``) of vectors with this ``mean``.

    A task sends one matrix, and matrices are added up row by row in two rounds, so what
    meets in a task or in the driver depends on the vectors' length, not on their number.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            total += centred.T @ centred
        lot = np.full(len(mean), TaskContext.get().partitionId() % LOTS, np.int32)
        rows = pa.ListArray.from_arrays(np.arange(len(mean) + 1, dtype=np.int32) * len(mean), total.ravel())
        yield pa.RecordBatch.from_arrays([np.arange(len(mean), dtype=np.int32), lot, rows], ["i", "lot", "values"])

    parts = vectors.select(vector).mapInArrow(multiply, "i int, lot int, values array<double>")
    found = np.zeros((len(mean), len(mean)))
    for r in _added(_added(parts, "i", "lot").drop("lot"), "i").collect():
        found[r["i"]] = r["values"]
    return (found + found.T) / (2 * max(n, 1))
