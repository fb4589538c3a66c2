"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (``a``, ``b``).

    Each round points every node to the neighbour with the smallest random number (or
    to itself) and replaces both ends of all links by what they point to. Links inside
    a component shrink by a constant factor a round, so a few rounds do, whatever its
    shape. Every round is written, and only the number of links left is looked at.
    """
    edges = stored(links.select("a", "b").distinct(), "links")
    roots = stored(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots"
    )
    turn = 0
    while not edges.isEmpty():
        draw = F.struct(F.xxhash64(F.lit(turn), "b").alias("draw"), F.col("b"))
        both = edges.select("a", draw.alias("to")).union(
            edges.select(F.col("b").alias("a"), F.struct(F.xxhash64(F.lit(turn), "a").alias("draw"), F.col("a")))
        )
        lowest = both.groupBy("a").agg(F.min("to").alias("to"))
        itself = F.struct(F.xxhash64(F.lit(turn), "a").alias("draw"), F.col("a").alias("b"))
        up = stored(lowest.select(F.col("a").alias("at"), F.least("to", itself)["b"].alias("up")), "pointers")
        roots = stored(
            roots.join(up, F.col("root") == F.col("at"), "left").select("node", F.coalesce("up", "root").alias("root")),
            "roots",
        )
        moved = edges.join(up, F.col("a") == F.col("at")).select(F.col("up").alias("a"), "b")
        moved = moved.join(up, F.col("b") == F.col("at")).select("a", F.col("up").alias("b"))
        edges = stored(
            moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
        turn += 1
    return roots
