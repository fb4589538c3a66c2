"""Drop lines that a site repeats on many of its pages.

Menus, banners and footers stand on a large share of one site's pages and on no
other's. For each site the pages holding a line are divided by all its pages, and
lines above a ratio go. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import WORD, stored


def _key(line: Column) -> Column:
    """A number that stands for a line, ignoring white space at its ends. Spark finds equal
    numbers in long arrays by hashing, but compares structs one by one."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.xxhash64(bare)


def site_boilerplate(docs: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """Per site, the keys of the lines on more than ``ratio`` of its pages.

    Each page counts a line once. Counts are combined in every task before the
    shuffle on (site, line). A site's list is short by nature: with L lines on the
    average page at most L / ``ratio`` lines can pass.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    pages = docs.select(F.col(site).alias("site"), F.array_distinct(F.transform(lines, _key)).alias("keys"))
    totals = docs.groupBy(F.col(site).alias("site")).agg(F.count("*").alias("pages"))
    totals = totals.select(F.col("site").alias("of_site"), "pages")
    counts = pages.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    common = counts.filter(F.col("n") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("of_site")))
    return (
        common.filter(F.col("n") > ratio * F.col("pages"))
        .groupBy(F.col("site").alias("of_site"))
        .agg(F.collect_list("key").alias("boilerplate"))
    )


def drop_site_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """``docs`` with each text's site-wide lines removed and ``n_lines_dropped`` added.

    A line goes when it stands on at least ``min_pages`` pages of its site and on more
    than ``ratio`` of them, wherever it stands in the text; other lines stay unchanged
    and in order, blank ones too. A NULL text stays NULL, documents with a NULL site
    form one site, and repeated rows count as pages of their own.
    """
    # Written first, so that the join knows how small the lists are.
    lists = stored(site_boilerplate(docs, site, text, ratio, min_pages), "site-lines")
    kept = [c for c in docs.columns if c != "n_lines_dropped"]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(site).alias("site"), F.split(text, "\n").alias("lines"))
    rows = rows.join(lists, F.col("site").eqNullSafe(F.col("of_site")), "left")
    here = F.array_intersect(F.transform("lines", _key), F.col("boilerplate"))
    rows = rows.withColumn("here", F.when(F.col("boilerplate").isNotNull(), here)).drop("boilerplate")
    left = F.filter("lines", lambda line: ~F.array_contains("here", _key(line)))
    rows = rows.withColumn("left", F.when(F.size("here") > 0, left).otherwise(F.col("lines")))
    return rows.select(
        *[(F.array_join("left", "\n") if c == text else F.col("doc")[c]).alias(c) for c in kept],
        F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("long").alias("n_lines_dropped"),
    )
