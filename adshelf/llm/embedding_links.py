"""Link embeddings that point almost the same way, with an epsilon grid order join.

Unit vectors are sorted by the cells of a grid over their leading principal dimensions, as
wide as two linked vectors can lie apart. In that order near vectors form intervals, and
intervals are joined by halving them: two whose cells are not neighbours hold no link, two
whose spans are close enough hold nothing but links, and only the others are multiplied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored
from adshelf.llm.components import components
from adshelf.llm.vectors import matrix, usable, usual_length
from adshelf.llm.whitening import fit_whitening

GRID_DIMENSIONS = 6
BLOCK_BYTES = 16 << 20
LEAF = 512
ROUNDING = 1e-6


def united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of everyone's group, after each of ``a`` has joined its ``b``."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]


class Intervals:
    """Joins intervals of sorted unit vectors, exactly."""

    def __init__(self, unit: np.ndarray, cells: np.ndarray, cosine: float):
        self.unit, self.cells, self.cosine = unit, cells, cosine
        self.angle = np.arccos(cosine) - ROUNDING
        self.spans: dict[tuple[int, int], tuple] = {}
        self.n_links = np.zeros(len(unit), np.int64)
        self.root = np.arange(len(unit))

    def span(self, a: int, b: int) -> tuple:
        """An interval's lowest and highest cell, its middle direction, and the widest angle to it."""
        if (a, b) not in self.spans:
            own = self.unit[a:b]
            middle = own.sum(axis=0)
            middle /= max(np.linalg.norm(middle), 1e-300)
            radius = np.arccos(np.clip((own @ middle).min(), -1, 1))
            self.spans[a, b] = self.cells[a:b].min(axis=0), self.cells[a:b].max(axis=0), middle, radius
        return self.spans[a, b]

    def join(self, a: int, b: int, c: int, d: int) -> None:
        """Count the links between a..b and c..d, which are the same interval or apart."""
        if a == b or c == d:
            return
        (low, high, middle, radius), (low_2, high_2, middle_2, radius_2) = self.span(a, b), self.span(c, d)
        if (low > high_2 + 1).any() or (low_2 > high + 1).any():
            return
        if np.arccos(np.clip(middle @ middle_2, -1, 1)) + radius + radius_2 <= self.angle:
            self.n_links[a:b] += d - c - (a == c)
            if a != c:
                self.n_links[c:d] += b - a
            both = np.concatenate([np.arange(a, b), np.arange(c, d)])
            self.root = united(self.root, both, np.full(len(both), a))
        elif max(b - a, d - c) <= LEAF:
            linked = self.unit[a:b] @ self.unit[c:d].T >= self.cosine
            if a == c:
                np.fill_diagonal(linked, False)
            one, two = np.nonzero(linked)
            self.n_links[a:b] += linked.sum(axis=1)
            if a != c:
                self.n_links[c:d] += linked.sum(axis=0)
            self.root = united(self.root, one + a, two + c)
        elif a == c:
            half = (a + b) // 2
            self.join(a, half, a, half)
            self.join(a, half, half, b)
            self.join(half, b, half, b)
        elif b - a >= d - c:
            self.join(a, (a + b) // 2, c, d)
            self.join((a + b) // 2, b, c, d)
        else:
            self.join(a, b, c, (c + d) // 2)
            self.join(a, b, (c + d) // 2, d)


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` with a unique ``place`` in the order of label and cells, and the ``block`` of
    the label that they fall into."""
    order = ["label", "cells", "id"]
    # A hash last, so that one frequent vector spreads over ranges.
    ranged = rows.repartitionByRange(*order, F.xxhash64("vector")).sortWithinPartitions(*order)
    placed = stored(
        ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")),
        "grid-order",
    )
    # One row per range and label that meet.
    parts = placed.groupBy("range", "label").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    so_far = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    parts = stored(
        parts.select(F.col("range").alias("of"), F.col("label").alias("in"), (before - F.col("first")).alias("shift")),
        "grid-ranges",
    )
    shifted = placed.join(broadcast_if_small(parts), (F.col("range") == F.col("of")) & (F.col("label") == F.col("in")))
    block = F.floor((F.col("place") + F.col("shift")) / block_rows)
    return shifted.select("place", "id", "label", "cells", "vector", block.alias("block"))


def _near_blocks(blocked: DataFrame) -> DataFrame:
    """(label, i, j) of every two blocks of a label whose cells are equal or neighbours."""
    dims = range(GRID_DIMENSIONS)
    lowest = F.array(*[F.min(F.get("cells", F.lit(k))) for k in dims])
    highest = F.array(*[F.max(F.get("cells", F.lit(k))) for k in dims])
    blocks = stored(blocked.groupBy("label", "block").agg(lowest.alias("low"), highest.alias("high")), "blocks")
    one = blocks.select("label", F.col("block").alias("i"), "low", "high")
    two = blocks.select("label", F.col("block").alias("j"), F.col("low").alias("low_2"), F.col("high").alias("high_2"))
    near = F.forall(
        F.arrays_zip("low", "high", "low_2", "high_2"),
        lambda x: (x["low"] <= x["high_2"] + 1) & (x["low_2"] <= x["high"] + 1),
    )
    return one.join(two, "label").filter((F.col("i") <= F.col("j")) & near).select("label", "i", "j")


def _block_links(blocked: DataFrame, cosine: float) -> DataFrame:
    """For every two near blocks: ``place``, its number of links ``n`` there, and ``root``, the
    first place that its links lead to. Vectors without a link have no row."""
    pairs = stored(_near_blocks(blocked), "block-pairs")
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))

    def link(both: pa.Table) -> pa.Table:
        both = both.sort_by("place")
        vectors = matrix(both.column("vector").combine_chunks()).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        block = both.column("block").to_numpy()
        first, n = int(np.searchsorted(block, block[0], side="right")), len(block)
        intervals = Intervals(unit, matrix(both.column("cells").combine_chunks()), cosine)
        intervals.join(0, first, *((0, n) if first == n else (first, n)))
        at = np.flatnonzero(intervals.n_links)
        place = both.column("place").to_numpy()
        return pa.table({"place": place[at], "n": intervals.n_links[at], "root": place[intervals.root[at]]})

    dealt = blocked.join(broadcast_if_small(sides), ["label", "block"])
    return dealt.groupBy("label", "i", "j").applyInArrow(link, "place long, n long, root long")


def link_embeddings(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked when their labels are equal and the cosine of their vectors is at
    least ``cosine`` (above 0), in double precision. A component is what chains of links
    connect; its id is its smallest key, and the row with that key is ``kept``.

    Rows with a NULL label link with nothing, nor do vectors that are NULL, zero, of another
    length than most, or hold NULL or non-finite entries. Repeated rows are vectors of their
    own. A NULL key alone in its component has a NULL id and is kept.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    length = usual_length(rows, "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    fits = usable("vector") & (F.size("vector") == length) & F.col("label").isNotNull()
    rows = rows.withColumn("norm", F.when(fits, norm)).withColumn("joins", F.expr("coalesce(norm > 0 AND norm < double('inf'), false)"))
    alone = rows.filter("NOT joins").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    # The norm stands in an array so that it is computed once a vector, not once an entry.
    unit = F.zip_with("vector", F.array_repeat("norm", F.size("vector")), lambda x, norm: x.cast("double") / norm)
    joining = rows.filter("joins").select("id", "label", "vector", unit.alias("unit"))

    axes = fit_whitening(joining, "unit", GRID_DIMENSIONS).axes
    width = float(np.sqrt(2 - 2 * cosine) + ROUNDING)

    def grid(batches):
        for batch in batches:
            cells = np.zeros((batch.num_rows, GRID_DIMENSIONS), np.int32)
            if axes.size:
                cells[:, : axes.shape[1]] = np.floor(matrix(batch.column("unit")) @ axes / width)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * GRID_DIMENSIONS)
            yield batch.drop_columns("unit").append_column("cells", pa.ListArray.from_arrays(ends, pa.array(cells.ravel())))

    kinds = ", ".join(f"{c} {kind}" for c, kind in joining.drop("unit").dtypes)
    placed = joining.mapInArrow(grid, f"{kinds}, cells array<int>")
    blocked = _in_blocks(placed, max(1, BLOCK_BYTES // (8 * max(length, 1))))
    links = stored(_block_links(blocked, cosine), "vector-links")

    roots = components(links.filter("place <> root").select(F.col("place").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("place").agg(F.sum("n").alias("n_links")).join(roots, F.col("place") == F.col("node"))
    found = blocked.select("place", "id").join(counted.select("place", "n_links", "root"), "place", "left")
    found = stored(found, "linked-vectors")
    lowest = stored(
        found.filter("root IS NOT NULL").groupBy(F.col("root").alias("of")).agg(F.min("id").alias("lowest")), "components"
    )
    together = found.join(broadcast_if_small(lowest), F.col("root") == F.col("of"), "left")
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component")
    every = together.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component).union(alone)
    return every.select(
        F.col("id").alias(key),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
