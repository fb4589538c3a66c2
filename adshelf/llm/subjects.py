"""Deal documents to shards by subject, so that related ones meet at any corpus size.

Subjects are centres of the words of all documents (spherical k-means over hashed words,
rare words weighing more). Every document goes to its closest subject. A subject
too large for one shard is split by which subjects come next, so the closest documents
stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored
from adshelf.llm.words import row_of, text_batches, word_hashes

SLOTS = 1 << 16
DIMENSIONS = 1024
SUBJECTS = 256
LONGEST_START = 10_000
STEPS = 3
AT_ONCE = 2000
MOST_TASKS = 20_000


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each text's words, end to end, and where each text begins."""
    hashes, first = word_hashes(pc.utf8_lower(texts))
    return (hashes >> np.uint64(48)).astype(np.uint16), first


@dataclass
class Subjects:
    """What each word slot weighs, and the centre of each subject."""

    weight: np.ndarray
    centres: np.ndarray

    def vectors(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row per text: its words' weights, added up in DIMENSIONS places."""
        found = np.empty((len(first) - 1, DIMENSIONS), np.float32)
        for a in range(0, len(found), AT_ONCE):
            own = first[a : a + AT_ONCE + 1]
            part = slots[own[0] : own[-1]]
            n = len(own) - 1
            added = np.bincount(row_of(own) * DIMENSIONS + part % DIMENSIONS, self.weight[part], n * DIMENSIONS)
            found[a : a + n] = added.reshape(n, DIMENSIONS)
        return found

    def closest(self, texts: pa.Array) -> np.ndarray:
        """The three closest subjects of each text as one number, the closest first."""
        slots, first = word_slots(texts)
        paths = [np.empty(0, np.int32)]
        for a in range(0, len(texts), AT_ONCE):
            own = first[a : a + AT_ONCE + 1]
            likeness = self.vectors(slots, own) @ self.centres.T
            path = np.zeros(len(likeness), np.int32)
            for _ in range(3):
                best = likeness.argmax(axis=1)
                path = path * SUBJECTS + best.astype(np.int32)
                likeness[np.arange(len(best)), best] = -np.inf
            paths.append(path)
        return np.concatenate(paths)


def _holders(rows: DataFrame) -> np.ndarray:
    """The number of documents that hold each word slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(SLOTS, np.int64)
        for slots, first in _slot_parts(batches):
            pairs = np.sort(row_of(first).astype(np.uint32) * np.uint32(SLOTS) + slots)
            fresh = np.concatenate(([True], pairs[1:] != pairs[:-1]))[: len(pairs)]
            holders += np.bincount(pairs[fresh] % SLOTS, minlength=SLOTS)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"slot": held.astype(np.int32), "n": holders[held]})

    total = np.zeros(SLOTS, np.int64)
    counted = rows.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    for r in counted.collect():  # SLOTS rows at most
        total[r["slot"]] = r["n"]
    return total


def _slot_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The stored word slots of up to AT_ONCE documents at a time, and where each begins."""
    for batch in text_batches(batches, "slots"):
        for a in range(0, batch.num_rows, AT_ONCE):
            held = batch.column("slots").slice(a, AT_ONCE)
            first = np.concatenate(([0], np.cumsum(pc.binary_length(held).to_numpy(zero_copy_only=False) // 2)))
            yield np.frombuffer(b"".join(held.to_pylist()), "<u2"), first


def _moved(rows: DataFrame, subjects: Subjects) -> np.ndarray:
    """The centres of the documents that are closest to each centre of ``subjects``."""
    shared = rows.sparkSession.sparkContext.broadcast(subjects)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value.centres
        sums = np.zeros(centres.shape, np.float32)
        for slots, first in _slot_parts(batches):
            vectors = shared.value.vectors(slots, first)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            best = (vectors @ centres.T).argmax(axis=1)
            order = np.argsort(best, kind="stable")
            found, begins = np.unique(best[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], begins)
        found = np.flatnonzero(sums.any(axis=1))
        held = pa.array([sums[k].tobytes() for k in found], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), held], ["subject", "total"])

    def merge(parts: pa.Table) -> pa.Table:
        totals = np.frombuffer(b"".join(parts.column("total").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        total = np.sort(totals, axis=0).sum(axis=0)  # the same in whatever order the parts come
        return pa.table({"subject": parts.column("subject").slice(0, 1), "total": pa.array([total.tobytes()])})

    kinds = "subject int, total binary"
    centres = subjects.centres.copy()
    for r in rows.mapInArrow(add_up, kinds).groupBy("subject").applyInArrow(merge, kinds).collect():
        total = np.frombuffer(r["total"], np.float32)
        centres[r["subject"]] = total / max(np.linalg.norm(total), 1e-9)
    shared.unpersist()
    return centres


def learn_subjects(docs: DataFrame, n_docs: int, n_subjects: int) -> Subjects:
    """Subjects of all ``docs`` (columns ``text`` and ``order``, a hash).

    The words of every document count for the weights, and every document moves the centre
    it is closest to, in each of STEPS steps. The centres start at the documents of lowest
    ``order`` among those of up to LONGEST_START words.
    """

    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            slots, first = word_slots(batch.column("text"))
            held = pa.array([slots[a:b].astype("<u2").tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("order"), held], ["order", "slots"])

    rows = stored(docs.select("order", "text").mapInArrow(slots_of, "order long, slots binary"), "subject-words")
    holders = _holders(rows.select("slots"))
    # A word of one document links nothing. Signs let words that share a place cancel out.
    weight = np.where(holders > 1, np.log(max(n_docs, 1) / np.maximum(holders, 1)), 0)
    weight[(np.arange(SLOTS) // DIMENSIONS) % 2 == 1] *= -1
    subjects = Subjects(weight, np.zeros((n_subjects, DIMENSIONS), np.float32))
    start = rows.filter(F.octet_length("slots").between(2, 2 * LONGEST_START)).orderBy("order", "slots").limit(n_subjects)
    for slots, first in _slot_parts(start.select("slots").toArrow().to_batches()):
        vectors = subjects.vectors(slots, first)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        free = np.flatnonzero(~subjects.centres.any(axis=1))[: len(vectors)]
        subjects.centres[free] = vectors[: len(free)]
    for _ in range(STEPS):
        subjects.centres = _moved(rows.select("slots"), subjects)
    return subjects


def deal_by_subject(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """``docs`` (with ``text``, not NULL, and ``order``, a hash of the row) and their ``shard``.

    A shard holds about ``shard_bytes`` of text at most. Only documents with the same three
    closest subjects are told apart by their hash, where they don't fit one shard.
    """
    total, n_docs = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    n_shards = -(-total // shard_bytes)
    if n_shards <= 1:
        return docs.withColumn("shard", F.lit(0).cast("long"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_subjects(docs, n_docs, min(n_shards, SUBJECTS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            yield batch.append_column("path", pa.array(shared.value.closest(batch.column("text")), pa.int32()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    found = stored(docs.mapInArrow(find, f"{kinds}, path int"), "subjects")
    subject = F.shiftright("path", 16)
    paths = found.groupBy("path").agg(F.sum(F.octet_length("text") + 1).alias("bytes")).withColumn("subject", subject)
    own = Window.partitionBy("subject")
    before = own.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        paths.select(
            F.col("path").alias("of_path"), "subject", "bytes",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("before"),
            F.sum("bytes").over(own).alias("subject_bytes"),
        ),
        "subject-places",
    )
    part = F.pmod("order", F.lit(1 << 20)) / (1 << 20)
    shards = F.ceil(F.col("subject_bytes") / shard_bytes)
    shard = F.floor((F.col("before") + part * F.col("bytes")) * shards / F.col("subject_bytes"))
    dealt = found.join(broadcast_if_small(places), F.col("path") == F.col("of_path"))
    dealt = dealt.select(*docs.columns, (F.col("subject").cast("long") * (1 << 20) + shard).alias("shard"))
    return dealt.repartition(min(n_shards, MOST_TASKS), "shard")  # about one shard a task
