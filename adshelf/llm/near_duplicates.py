"""Group documents whose texts are near copies of one another.

A text is a bag of five-word shingles, and two texts are near copies when their
weighted Jaccard similarity (shared shingles over all shingles, with repeats) reaches
a threshold. BagMinHash signatures find the candidates, and every link is verified on
the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored, without
from adshelf.llm.components import components
from adshelf.llm.words import GOLDEN, mix, row_of, runs, text_batches, word_hashes

SHINGLE = 5
BANDS, BAND_ROWS = 25, 5
CROWD = 16
BLOCK = 1000
HASH_BITS = 44
TICKS = float(1 << 24)


def bags(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count) of every distinct shingle of each text.

    A text of one to four words has all its words as its only shingle.
    """
    n_words = np.diff(first)
    rows = row_of(first)
    shingles = runs(hashes, SHINGLE)
    inside = np.flatnonzero(rows[: len(shingles)] == rows[SHINGLE - 1 :]) if len(shingles) else np.empty(0, np.int64)
    owner, values = [rows[inside]], [shingles[inside]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(n_words == n)
        owner.append(short)
        values.append(runs(hashes, n)[first[short]] if len(short) else np.empty(0, np.uint64))
    low = np.concatenate(values) >> np.uint64(64 - HASH_BITS)
    packed = np.sort((np.concatenate(owner).astype(np.uint64) << np.uint64(HASH_BITS)) | low)
    fresh = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1]))) if len(packed) else packed.astype(int)
    counts = np.diff(fresh, append=len(packed))
    packed = packed[fresh]
    return (packed >> np.uint64(HASH_BITS)).astype(np.int64), packed & np.uint64((1 << HASH_BITS) - 1), counts


def bag_min_hash(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures: ``size`` numbers per text, equal in two texts at one place
    with a probability of their weighted Jaccard similarity.

    The weights 1, 2, 3... of a shingle are cut into the levels [0,1), [1,2), [2,4),
    [4,8)... and every (shingle, level) drives its own Poisson process, as fast as its
    level is wide. A point falls on a random place of the signature and a random weight
    of its level, and counts in the texts whose shingle weighs more. A place keeps its
    earliest point. Processes stop as soon as they can't be earliest anywhere, so a long
    text costs little more than one point for each shingle.
    """
    n_levels = 1 + np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    process = np.repeat(np.arange(len(count)), n_levels)
    level = np.arange(len(process)) - np.repeat(np.cumsum(n_levels) - n_levels, n_levels)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(below, 1)
    row, weight = text[process], count[process]
    state = mix(shingle[process] + level.astype(np.uint64) * GOLDEN)
    time = np.zeros(len(process), np.int64)
    place = np.zeros(len(process), np.int64)
    counts_here = np.zeros(len(process), bool)

    def next_point(at: np.ndarray) -> None:
        state[at] += GOLDEN
        one, two = mix(state[at]), mix(state[at] ^ GOLDEN)
        wait = -np.log(((one >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[at]
        time[at] += np.rint(wait * TICKS).astype(np.int64)  # whole ticks are the same on every machine
        place[at] = ((two >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        spot = (two & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32
        counts_here[at] = below[at] + spot * width[at] < weight[at]

    never = np.iinfo(np.int64).max
    earliest = np.full(n_texts * size, never, np.int64)
    total = np.maximum(np.bincount(text, weights=count, minlength=n_texts), 1)
    until = size * (np.log(size) + 2) / total * TICKS
    filled = np.bincount(text, minlength=n_texts) == 0
    next_point(np.arange(len(process)))
    while not filled.all():
        going = np.flatnonzero(~filled[row] & (time < until[row]))
        while len(going):
            hit = going[counts_here[going]]
            np.minimum.at(earliest, row[hit] * size + place[hit], time[hit])
            next_point(going)
            going = going[time[going] < until[row[going]]]
        filled |= earliest.reshape(n_texts, size).max(axis=1) <= until
        until = np.where(filled, until, until * 1.5)
    return earliest.reshape(n_texts, size)


def _signed(docs: DataFrame) -> DataFrame:
    """Per document two hashes of its words in sequence and one hash for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            hashes, first = word_hashes(batch.column("text"))
            n = batch.num_rows
            place = (np.arange(len(hashes)) - first[row_of(first)]).astype(np.uint64)
            copy = np.zeros((2, n), np.uint64)
            for k in range(2):
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes + (np.uint64(2) * place + np.uint64(k)) * GOLDEN), out=sums[1:])
                copy[k] = sums[first[1:]] - sums[first[:-1]]
            text, shingle, count = bags(hashes, first)
            signature = bag_min_hash(text, shingle, count, n, BANDS * BAND_ROWS).astype(np.uint64)
            keys = np.zeros((n, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys * GOLDEN + signature[:, k::BAND_ROWS])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * GOLDEN).view(np.int64)
            has_words = np.diff(first) > 0
            offsets = np.concatenate(([0], np.cumsum(has_words * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(copy[0].view(np.int64)),
                    pa.array(copy[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has_words].ravel())),
                ],
                ["id", "copy_a", "copy_b", "bands"],
            )

    return docs.mapInArrow(sign, f"id {_kind(docs)}, copy_a long, copy_b long, bands array<long>")


def _kind(docs: DataFrame) -> str:
    return docs.schema["id"].dataType.simpleString()


def _shingled(docs: DataFrame) -> DataFrame:
    """Per document its shingles as a set of numbers, the n-th repeat as one of its own,
    so that sharing a number means sharing one more repeat."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            text, shingle, count = bags(*word_hashes(batch.column("text")))
            repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            numbers = mix(np.repeat(shingle, count) + repeat.astype(np.uint64) * GOLDEN).view(np.int64)
            sizes = np.bincount(text, weights=count, minlength=batch.num_rows).astype(np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers))],
                ["id", "shingles"],
            )

    return docs.mapInArrow(shingles, f"id {_kind(docs)}, shingles array<long>")


def spanning_links(owner: np.ndarray, shingle: np.ndarray, n: int, similarity: float) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs among ``n`` texts connect.

    One text at a time is held against all others over an inverted index of the
    shingles, exactly. Texts found similar join one group, and the search ends when one
    group is left, so a crowd of near copies costs a step or two.
    """
    order = np.argsort(shingle, kind="stable")
    posted = owner[order]
    values, begin = np.unique(shingle[order], return_index=True)
    end = np.append(begin[1:], len(posted))
    term = np.searchsorted(values, shingle)
    own = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[own], np.arange(n + 1))
    size = np.diff(first)
    group, links = np.arange(n), []
    for i in range(n):
        if (group == group[0]).all():
            break
        terms = term[own[first[i] : first[i + 1]]]
        lengths = end[terms] - begin[terms]
        at = np.repeat(begin[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(posted[at], minlength=n)
        for j in np.flatnonzero(shared >= similarity * (size[i] + size - shared)):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _crowded_links(members: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """Links within buckets of many texts. A bucket is cut into blocks and every two
    blocks meet in one task, so its size is not limited by a task's memory."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.select(
        "band", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    ).join(shingled, "id")
    kind = shingled.schema["id"].dataType.simpleString()

    def link(bucket: pa.Table) -> pa.Table:
        lists = bucket.column("shingles").combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        found = spanning_links(owner, lists.flatten().to_numpy(), len(lists), similarity)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": bucket.column("id").take(pa.array(a)), "b": bucket.column("id").take(pa.array(b))})

    return members.groupBy("band", "i", "j").applyInArrow(link, f"a {kind}, b {kind}")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """``key`` and ``group`` (the smallest key among its near copies) of every document.

    Texts with the same words in sequence are copies, texts without words too. Of each
    set of copies one stands for all. Texts that agree on a band of their signatures
    are compared: every two in small buckets, and in large ones as many as it takes to
    connect all that are similar. A group is what chains of similar texts connect.

    Rows with a NULL key can't be named; their group is NULL. Rows that share a key are
    one document whose group follows from any of its texts.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    named = rows.filter(F.col("id").isNotNull())
    signed = stored(_signed(named), "signatures")
    copies = signed.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first"))
    member = stored(signed.join(copies, ["copy_a", "copy_b"]).select("id", "first"), "copies")

    first = member.filter("id = first").select("id").distinct()
    banded = signed.join(first, "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(banded.join(shared, "band").distinct(), "buckets")

    candidates = stored(members.select("id").distinct(), "candidates")
    texts = named.join(broadcast_if_small(candidates), "id", "left_semi")
    shingled = stored(_shingled(texts), "shingles")
    small = members.filter(F.col("n") <= CROWD)
    pairs = (
        small.select("band", F.col("id").alias("a"))
        .join(small.select("band", F.col("id").alias("b")), "band")
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )
    pairs = pairs.join(shingled.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    pairs = pairs.join(shingled.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    similar = overlap >= similarity * (F.size("of_a") + F.size("of_b") - overlap)
    links = pairs.filter(similar).select("a", "b")
    links = links.union(_crowded_links(members.filter(F.col("n") > CROWD), shingled, similarity))

    roots = components(links)
    linked = member.join(roots, F.col("first") == F.col("node"), "left")
    linked = linked.select("id", F.coalesce("root", "first").alias("root"))
    lowest = linked.groupBy("root").agg(F.min("id").alias("group"))
    grouped = linked.join(lowest, "root").groupBy("id").agg(F.min("group").alias("group"))
    unnamed = rows.filter(F.col("id").isNull()).select("id", F.col("id").alias("group"))
    return grouped.union(unnamed).select(F.col("id").alias(key), "group")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with only the document of the smallest key of every group of near copies.

    Rows with a NULL key can't be named as copies and stay; rows that share a key stay or
    go together.
    """
    groups = near_duplicate_groups(docs, key, text, similarity).filter(F.col("group") != F.col(key))
    return without(docs, F.col(key), stored(groups.select(key), "near-copies"))
