"""Remove passages that an earlier document already holds.

Grouping every window of words of a large corpus would shuffle more than the corpus.
Counts from a count-min sketch, which can be too high but never too low, first tell
which windows may repeat; only those are then grouped exactly, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored
from adshelf.llm.words import GOLDEN, mix, row_of, runs, text_batches, word_hashes

PLANES = 2
SEGMENT_BITS = 16
BUFFERED = 2_000_000
BROADCAST_WINDOWS = 200_000
MULTIPLIERS = np.array([[GOLDEN], [0xD1342543DE82EF95]], np.uint64)


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, and for every window: its first word there, its row, its
    place in the row's text, and its anchor.

    A window of w words holds several shorter runs of w // 2 + 1 words. The anchor is
    the smallest of their hashes: equal windows have equal anchors, and neighbours
    mostly share theirs, so counting anchors takes a fraction of the work and still
    never counts a window too low.
    """
    hashes, first = word_hashes(texts)
    short = window // 2 + 1
    lowest, size, span = runs(hashes, short), 1, window - short + 1
    while size < span:
        step = min(size, span - size)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        size += step
    rows = row_of(first)
    whole = np.flatnonzero(rows[: len(lowest)] == rows[window - 1 :]) if len(lowest) else np.empty(0, np.int64)
    row = rows[whole]
    return hashes, whole, row, whole - first[row], lowest[whole]


def _told_apart(hashes: np.ndarray, begins: np.ndarray, window: int) -> np.ndarray:
    """128 bits that stand for all words of each window, as two numbers. Windows that differ
    in one word always differ here."""
    both = np.zeros((2, len(begins)), np.uint64)
    for k in range(window):
        both = both * MULTIPLIERS + hashes[begins + k]
    return mix(both).view(np.int64)


def _new_anchor(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where a window's anchor differs from that of the window before it."""
    return np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))[: len(row)]


def _cells(anchors: np.ndarray, plane: int, bits: int) -> np.ndarray:
    return (mix(anchors + np.uint64(plane) * GOLDEN) >> np.uint64(64 - bits)).astype(np.uint32)


def repeated_cells(docs: DataFrame, text: str, window: int, bits: int) -> np.ndarray:
    """The merged sketch as bits: for each plane, the cells counted twice or more.

    Each task sends the cells it counted in short segments, and segments are summed
    where they meet. The result has ``PLANES * 2 ** bits`` bits however large the
    corpus is, which bounds what is collected here and broadcast later.
    """
    edges = np.arange((1 << (bits - SEGMENT_BITS)) + 1, dtype=np.int64) << SEGMENT_BITS

    def sketch(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        for plane in range(PLANES):
            cells = np.sort(_cells(anchors, plane, bits))
            ends = (2 * np.searchsorted(cells, edges)).astype(np.int32)
            low = (cells & np.uint32((1 << SEGMENT_BITS) - 1)).astype(np.uint16)
            counted = pa.BinaryArray.from_buffers(
                pa.binary(), len(edges) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(low.tobytes())]
            )
            segment = pa.array(np.arange(len(edges) - 1, dtype=np.int32) + plane * (len(edges) - 1))
            full = pa.array(np.diff(ends) > 0)
            yield pa.RecordBatch.from_arrays([segment, counted], ["segment", "cells"]).filter(full)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in text_batches(batches, "text"):
            _, _, row, _, anchor = _windows(batch.column("text"), window)
            held.append(anchor[_new_anchor(row, anchor)])
            n += len(held[-1])
            if n >= BUFFERED:
                yield from sketch(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from sketch(np.concatenate(held))

    def merge(parts: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(parts.column("cells").to_pylist()), np.uint16)
        twice = np.packbits(np.bincount(cells, minlength=1 << SEGMENT_BITS) > 1, bitorder="little")
        return pa.table({"segment": parts.column("segment").slice(0, 1), "twice": pa.array([twice.tobytes()])})

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "segment int, cells binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment int, twice binary")
    found = np.zeros((PLANES * (len(edges) - 1), (1 << SEGMENT_BITS) // 8), np.uint8)
    for r in merged.toLocalIterator():
        found[r["segment"]] = np.frombuffer(r["twice"], np.uint8)
    return found.reshape(PLANES, -1)


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def repeated_windows(docs: DataFrame, key: str, text: str, window: int, bits: int) -> DataFrame:
    """Per row (by ``row``, a hash of key and text) the ``starts`` of its windows whose
    words also stand in a document with a smaller key."""
    # As bytes, which a worker reads in place; an array would take twice its size for a moment.
    planes = [plane.tobytes() for plane in repeated_cells(docs, text, window, bits)]
    sketch = docs.sparkSession.sparkContext.broadcast(planes)

    def may_repeat(anchor: np.ndarray) -> np.ndarray:
        yes = np.ones(len(anchor), bool)
        for plane, counted in enumerate(np.frombuffer(held, np.uint8) for held in sketch.value):
            cell = _cells(anchor, plane, bits)
            yes &= (counted[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return yes

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            hashes, begins, row, place, anchor = _windows(batch.column("text"), window)
            fresh = _new_anchor(row, anchor)
            keep = np.flatnonzero(may_repeat(anchor[fresh])[np.cumsum(fresh) - 1]) if len(row) else row
            rows = pa.array(row[keep])
            a, b = _told_apart(hashes, begins[keep], window)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(a),
                    pa.array(b),
                    batch.column("key").take(rows),
                    batch.column("row").take(rows),
                    pa.array(place[keep].astype(np.int32)),
                ],
                ["a", "b", "key", "row", "start"],
            )

    rows = docs.select(F.col(key).alias("key"), _row_key(key, text).alias("row"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    found = rows.mapInArrow(candidates, f"a long, b long, key {kind}, row long, start int")
    # The smallest key is combined in every task first. It is written before it is joined, so
    # that a passage on a third of all documents is no burden: few shared windows are
    # broadcast, and in a join of many, adaptive execution can split the passage's rows.
    groups = found.groupBy("a", "b").agg(F.min("key").alias("earliest"), F.count("*").alias("n"))
    shared = stored(groups.filter("n > 1").drop("n"), "shared-windows")
    later = found.join(broadcast_if_small(shared, BROADCAST_WINDOWS), ["a", "b"]).filter(F.col("key") > F.col("earliest"))
    starts = stored(later.groupBy("row").agg(F.collect_list("start").alias("starts")), "repeated-windows")
    sketch.unpersist()
    return starts


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, sketch_bits: int = 28
) -> DataFrame:
    """``docs`` without the words that an earlier document already holds in sequence.

    A word goes when any ``window`` consecutive words around it also stand, in the same
    sequence, in a document with a smaller key; documents are compared as they came in.
    The words that stay are joined by single spaces. Adds ``n_words`` and ``n_removed``
    (columns with these names are replaced).

    A larger sketch (``sketch_bits``) lets fewer unique windows through to the exact
    step; it never changes the result. A NULL text becomes empty. Rows with a NULL key
    have no earlier or later document and keep all words; rows that share a key do not
    count as earlier than one another.
    """
    starts = repeated_windows(docs, key, text, window, sketch_bits)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def keep_first(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for value, begins in zip(texts, starts):
            words = (value or "").encode().split()
            n = len(words)
            if begins is not None:
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, begins, 1)
                np.add.at(edge, np.asarray(begins) + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:n]) == 0)]
            out.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(F.struct(*kept).alias("doc"), _row_key(key, text).alias("row"))
    # Texts that keep all their words needn't be shuffled to learn that.
    cut = broadcast_if_small(starts.select("row"))
    whole = rows.join(cut, "row", "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))
    rows = whole.union(rows.join(cut, "row", "left_semi").join(starts, "row"))
    rows = rows.withColumn("out", keep_first(F.col("doc")[text], "starts"))
    return rows.select(
        *[(F.col("out.text") if c == text else F.col("doc")[c]).alias(c) for c in kept],
        "out.n_words",
        "out.n_removed",
    )
