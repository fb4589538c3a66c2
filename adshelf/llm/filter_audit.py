"""Show how text filters interact: what each one removes in every order they could run in.

Documents that fail the same filters leave at the same step, so the corpus is first counted
by part and set of failed filters. A matrix of these sets and one with the place of every
filter in every order then combine by minimum: a document leaves at the earliest place of a
filter that it fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored, whole_text, words_of

PARTS_AT_ONCE = 100


def text_failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``key``, ``part`` and five booleans per document, true where it fails the filter:

    - ``short``: under 50 words
    - ``repetitive``: under 65 distinct words in 100 (case counts)
    - ``shouting``: over 5 letters A-Z in 100 characters
    - ``symbols``: one of ``#$%&*|`` somewhere
    - ``copied``: a document with a smaller key has the same text

    A NULL text is empty. Rows that share a key, and those with a NULL key, are never copies
    of one another.
    """
    n_words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    rows = docs.select(F.col(key).alias("key"), F.col(part).alias("part"), whole_text(text).alias("text"))
    measured = rows.withColumn("words", words_of("text")).select(
        "key",
        "part",
        F.xxhash64("text").alias("a"),
        F.xxhash64(F.lit(1), "text").alias("b"),
        (n_words < 50).alias("short"),
        (100 * distinct < 65 * n_words).alias("repetitive"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
    )
    measured = stored(measured, "text-failures")
    # Combined in every task first, so one text on a third of all rows is a single row here.
    texts = measured.groupBy("a", "b").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    first = stored(texts.filter("n > 1").select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), "first"), "copied-texts")
    same = (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b"))
    return measured.join(broadcast_if_small(first), same, "left").select(
        F.col("key").alias(key),
        F.col("part").alias(part),
        "short", "repetitive", "shouting", "symbols",
        F.coalesce(F.col("key") > F.col("first"), F.lit(False)).alias("copied"),
    )


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders (a row each: the filter at every step), whether each set of failed filters
    (a row each, numbered by its bits) holds each filter, and at which step (from 0) a
    document with that set leaves in each order, ``n_filters`` if it stays."""
    orders = np.array(list(permutations(range(n_filters))))
    place = np.argsort(orders, axis=1)
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1 == 1
    return orders, fails, np.where(fails[:, None], place, n_filters).min(axis=2)


def audit_filters(judged: DataFrame, filters: dict[str, str], part: str, lost: list[str]) -> DataFrame:
    """What every filter does at every step of every order, for each part of a corpus.

    ``judged`` has a row per document with a boolean column for each filter (true: fails)
    and for each kind of document in ``lost``. ``filters`` gives each of these columns a
    letter, and an order is spelled with them. Rows: ``part`` (NULL: the empty text),
    ``filter_order``, ``step`` from 1 and these numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but gone before), ``unique_fails``
    (failing no other), ``<kind>_lost`` (removed by it, of that kind) and ``shapley`` (removed
    by its filter, added up over all orders). NULL counts as false. An empty table has no parts.
    """
    k, names = len(filters), [f"{kind}_lost" for kind in lost]
    failed = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters)), F.lit(0))
    sums = [F.count("*").alias("n"), *[F.count_if(F.col(kind)).alias(name) for kind, name in zip(lost, names)]]
    parts = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    counts = judged.select(parts, failed.alias("failed"), *lost).groupBy("part", "failed").agg(*sums)
    # At most 2 ** k rows a part.
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", *names)).alias("sets"))
    orders, fails, leaves = removal_steps(k)
    spelled = ["".join(list(filters.values())[f] for f in order) for order in orders]
    columns = ["kept", "removed", "redundant", "unique_fails", *names, "shapley"]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = batch.column("sets")
        owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy(zero_copy_only=False))
        failed, *values = (x.to_numpy(zero_copy_only=False) for x in sets.flatten().flatten())
        weights = np.zeros((len(values), len(sets), 1 << k), np.int64)
        weights[:, owner, failed] = values
        steps = np.arange(k)
        removed = np.tensordot(weights, (leaves[..., None] == steps).astype(np.int64), 1)
        gone_before = fails[:, orders] & (leaves[..., None] < steps)
        by_filter = np.zeros((len(sets), k), np.int64)
        np.add.at(by_filter, (slice(None), orders), removed[0])
        found = [
            weights[0].sum(axis=1)[:, None, None] - removed[0].cumsum(axis=2),
            removed[0],
            np.tensordot(weights[0], gone_before.astype(np.int64), 1),
            weights[0][:, 1 << orders],
            *removed[1:],
            by_filter[:, orders],
        ]
        each = len(orders) * k
        return pa.RecordBatch.from_arrays(
            [
                batch.column("part").take(pa.array(np.repeat(np.arange(len(sets)), each))),
                pa.array(np.tile(np.repeat(spelled, k), len(sets))),
                pa.array(np.tile(steps + 1, len(sets) * len(orders)).astype(np.int32)),
                *[pa.array(x.ravel()) for x in found],
            ],
            ["part", "filter_order", "step", *columns],
        )

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                yield count(batch.slice(at, PARTS_AT_ONCE))

    longs = ", ".join(f"{c} long" for c in columns)
    return by_part.mapInArrow(audit, f"part string, filter_order string, step int, {longs}")
