"""Whiten embeddings: independent components of equal variance.

The covariance is summed over all vectors on the cluster. Its eigenvectors are found in
single precision, which is quick, and brought to double precision by a few rounds of matrix
products (the refinement of Ogita and Aishima). Eigenvalues too close to be told apart that
way form clusters, which are solved on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.vectors import covariance, matrix, moments

ROUNDS = 8


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One round: eigenvalues of the symmetric ``a``, better eigenvectors than the columns
    of ``x``, and how far ``x`` was off."""
    missing = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(missing))
    off = np.linalg.norm(s - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(missing, 2)
    gap = values - values[:, None]
    close = np.abs(gap) <= 2 * off
    x = x + x @ np.where(close, missing / 2, (s + values * missing) / np.where(close, 1, gap))
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    cuts = np.flatnonzero(-np.diff(values) > 2 * off) + 1
    for cluster in np.split(np.arange(len(a)), cuts):
        if len(cluster) > 1:
            own = x[:, cluster]
            shifted = own.T @ (a @ own - own * values[cluster].mean())
            x[:, cluster] = own @ np.linalg.eigh((shifted + shifted.T) / 2)[1][:, ::-1]
    return values, x, off


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    scale = np.abs(a).max(initial=0) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    best = np.inf
    for _ in range(ROUNDS):
        values, x, off = refine(a, x)
        if off > best / 2:  # rounding errors are all that is left
            break
        best = off
    return values * scale, x / np.linalg.norm(x, axis=0)


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on.

    ``sums`` are exact for whole numbers. ``values`` are the components' variances, largest
    first, ``axes`` their directions (a column each), and ``total`` is the whole variance.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    total: float


def fit_whitening(vectors: DataFrame, vector: str, components: int | None = None) -> Whitening:
    """Fit on all of ``vectors``, which are of one length and finite.

    Keeps the ``components`` of most variance (all when None). Directions without variance
    can't be scaled to one and are left out, so equal or single vectors have no component.
    """
    n, sums = moments(vectors, vector)
    if not n:
        return Whitening(0, sums, np.empty(0), np.empty((0, 0)), 0.0)
    varied = covariance(vectors, vector, n, sums / n)
    values, axes = eigenvectors(varied)
    kept = np.flatnonzero(values > values.max() * len(values) * 1e-15)[:components]
    return Whitening(n, sums, values[kept], axes[:, kept], float(np.trace(varied)))


def whiten(vectors: DataFrame, vector: str, fit: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with the column ``name``: each vector's components of mean 0 and variance 1.

    A column of that name is replaced. Every row is whitened on its own, repeated rows alike.
    """
    kept = [c for c in vectors.columns if c != name]
    rows = vectors.select(F.struct(*kept).alias("row"), F.col(vector).alias("vector"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty((batch.num_rows, len(fit.values)))
            if found.size:
                found = (matrix(batch.column("vector")) - fit.sums / fit.n) @ fit.axes / np.sqrt(fit.values)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(fit.values)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "found"])

    done = rows.mapInArrow(project, f"row {rows.schema['row'].dataType.simpleString()}, found array<double>")
    return done.select(*[F.col("row")[c].alias(c) for c in kept], F.col("found").alias(name))


def identity_error(whitened: DataFrame, name: str = "whitened") -> float:
    """How far the covariance of the whitened vectors is from the identity at most."""
    n, sums = moments(whitened, name)
    if not n or not len(sums):
        return 0.0
    return float(np.abs(covariance(whitened, name, n, sums / n) - np.eye(len(sums))).max())
