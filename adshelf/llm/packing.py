"""Pack documents into training sequences together with documents on the same subject.

Documents are dealt to shards by subject. Each shard has a BM25 index of its own, and every
sequence starts with a document and is filled with the unused documents that match its
most telling words best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import whole_text
from adshelf.llm.subjects import deal_by_subject
from adshelf.llm.tokens import gather, word_tokenizer
from adshelf.llm.words import text_batches

SHARD_BYTES = 16 << 20
QUERY_TERMS = 8
FEW = 64
K1, B = 1.2, 0.75


class Bm25Index:
    """BM25 weights of the terms of a shard's documents, by document and by term."""

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        n = len(first) - 1
        length = np.diff(first)
        # In place and in 32 bits where they do: two of these may share an executor's memory.
        packed = np.repeat(np.arange(n) << 32, length)
        packed |= ids
        packed.sort()
        fresh = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1]))[: len(packed)])
        times = np.diff(fresh, append=len(packed)).astype(np.float32)
        packed = packed[fresh]
        self.doc, self.term = (packed >> 32).astype(np.int32), packed.astype(np.int32)
        del packed, fresh
        self.of_doc = np.searchsorted(self.doc, np.arange(n + 1, dtype=np.int32))
        held = np.bincount(self.term)
        rare = np.log(1 + (n - held + 0.5) / (held + 0.5)).astype(np.float32)
        usual = (K1 * (1 - B + B * length / max(length.mean(), 1)) if n else length).astype(np.float32)
        self.weight = times * np.float32(K1 + 1)
        self.weight /= times + usual[self.doc]
        self.weight *= rare[self.term]
        by_term = np.argsort(self.term, kind="stable")
        self.posted, self.score = self.doc[by_term], self.weight[by_term]
        self.of_term = np.concatenate(([0], np.cumsum(held)))

    def neighbours(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """The ``unused`` documents that share the most telling terms of ``doc``, best match first.

        The best few mostly fill a sequence; the others are only sorted when needed.
        """
        own = slice(self.of_doc[doc], self.of_doc[doc + 1])
        terms, weight = self.term[own], self.weight[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS]]
        at = [slice(self.of_term[t], self.of_term[t + 1]) for t in terms]
        posted = np.concatenate([self.posted[s] for s in at])
        total = np.bincount(posted, weights=np.concatenate([self.score[s] for s in at]))
        matches = np.flatnonzero((total > 0) & unused[: len(total)])
        total = -total[matches]
        if len(total) > FEW:
            best = np.argpartition(total, FEW)
            yield from matches[best[:FEW][np.argsort(total[best[:FEW]], kind="stable")]].tolist()
            matches, total = matches[best[FEW:]], total[best[FEW:]]
        yield from matches[np.argsort(total, kind="stable")].tolist()


def fill_sequences(ids: np.ndarray, first: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece.

    Long documents fill sequences of their own first. What is left of each document
    seeds a sequence or fills one; the last piece is cut to fit, and its rest stays
    available, so only a shard's last sequence can be short.
    """
    length = np.diff(first)
    sequence = 0
    for doc in np.flatnonzero(length >= size):
        for start in range(0, length[doc] - size + 1, size):
            yield int(doc), start, size, sequence, 0
            sequence += 1
    index = Bm25Index(ids, first)
    unused = length % size > 0
    at = (length // size * size).tolist()
    length = length.tolist()
    seed = 0
    while True:
        while seed < len(length) and at[seed] == length[seed]:
            seed += 1
        if seed == len(length):
            return
        filled = 0
        for doc in _candidates(seed, index, unused):
            taken = min(length[doc] - at[doc], size - filled)
            if taken:
                yield doc, at[doc], taken, sequence, filled
                at[doc] += taken
                filled += taken
                unused[doc] = at[doc] < length[doc]
            if filled == size:
                break
        sequence += 1


def _candidates(seed: int, index: Bm25Index, unused: np.ndarray) -> Iterator[int]:
    """The seed, its neighbours, and then whatever comes next."""
    yield seed
    yield from index.neighbours(seed, unused)
    for doc in range(seed + 1, len(unused)):
        if unused[doc]:
            yield doc


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 1024, end: int = 0
) -> DataFrame:
    """Pieces of documents in sequences of ``size`` token ids.

    ``tokenizer`` is a byte-level BPE vocabulary file that every executor can read. Each
    document is its text's ids followed by the id ``end``; a NULL or empty text is just
    that. A row is one piece: the document's ``key``, ``start`` and ``length`` in the
    document, its ``ids`` (little-endian 32-bit numbers), ``doc_tokens`` of the whole
    document, and its ``sequence_id`` and ``offset`` there. Every id lies in one piece.

    Shards hold about 16 MB of text at most and are dealt by subject, so that documents
    find related ones at any corpus size. Copies of one text count as related: remove them
    first. Rows with equal or NULL keys are packed like any others.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pack(shard: pa.Table) -> pa.Table:
        order = np.lexsort([shard.column("order").to_numpy()])
        shard = shard.take(pa.array(order))
        words = word_tokenizer(tokenizer)
        parts, sizes = [], []
        for batch in text_batches(shard.to_batches(), "text", 2 << 20):
            ids, first = words.encode(batch.column("text"))
            parts.append(np.insert(ids, first[1:], end))
            sizes.append(np.diff(first) + 1)
        ids, first = np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        doc, start, length, sequence, offset = np.array(list(fill_sequences(ids, first, size)), np.int64).T
        begin = first[doc] + start
        ends = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
        pieces = gather(ids, begin, length).astype("<u4", copy=False)
        held = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(pieces)])
        return pa.table(
            {
                "key": shard.column("key").take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids": held,
                "doc_tokens": np.diff(first)[doc],
                "sequence_id": (shard.column("shard")[0].as_py() << 32) + sequence,
                "offset": offset,
            }
        )

    mixed = F.xxhash64(key, text)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"), mixed.alias("order"))
    packed = deal_by_subject(rows, SHARD_BYTES).groupBy("shard").applyInArrow(
        pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("key", key)
