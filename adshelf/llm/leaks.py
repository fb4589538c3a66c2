"""Find documents that hold passages of a benchmark, small edits included.

Every 13-word passage of a benchmark item is a segment, compared by its letters and
digits. By the q-gram lemma a passage that differs from a segment by k edits still
shares a known number of its q-grams, all near one diagonal. Segments overlap a lot, so
the q-grams of larger pieces are indexed; those that a text shares are counted in
overlapping bands of diagonals, and only segments that reach their number are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import WORD, stored, without
from adshelf.llm.words import GOLDEN, row_of, runs, text_batches, text_bytes, word_hashes

Q = 8
WORDS = 13
FEWEST_WORDS = 5
SEGMENT = 100
SHORTEST = 32
PIECE = 2 * SEGMENT
EDITS = 0.08
FILTER_BITS = 22
ITEMS_AT_ONCE = 20_000
ALIGNED = 20_000

# ASCII letters and digits, and every byte of other characters.
TOLD_APART = np.zeros(256, bool)
TOLD_APART[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = True
TOLD_APART[128:] = True


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts without white space and punctuation, end to end, and where
    each begins."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    kept = np.flatnonzero(TOLD_APART[data])
    return data[kept], np.searchsorted(kept, bounds)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """Every Q = 8 consecutive bytes as one number."""
    grams = codes.astype(np.uint64)
    for width in (1, 2, 4):
        grams = (grams[:-width] << np.uint64(8 * width)) | grams[width:] if len(grams) > width else grams[:0]
    return grams


@dataclass
class Segments:
    """The benchmark's pieces with an index of their q-grams, and the segments in each."""

    holders: list[set[int]]
    codes: np.ndarray
    piece_begin: np.ndarray
    first_segment: np.ndarray
    start: np.ndarray
    size: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    begin: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    likely: np.ndarray


def segments_of(words: np.ndarray) -> np.ndarray:
    """(start, size) of an item's segments, given where its words begin and the last ends.

    These are all runs of WORDS words, with SHORTEST to SEGMENT letters, and half-overlapping
    runs of SEGMENT letters, which may hold more edits; a shorter item is one such run.
    """
    a, b = words[0], words[-1]
    start = words[:-WORDS]
    end = np.clip(words[WORDS:], start + SHORTEST, start + SEGMENT)
    runs = np.stack([start, end - start], axis=1)[end <= b]
    starts = np.array([*range(a, b - SEGMENT, SEGMENT // 2), max(a, b - SEGMENT)])
    return np.unique(np.concatenate([runs, np.stack([starts, np.minimum(b - starts, SEGMENT)], axis=1)]), axis=0)


def index_segments(texts: list[str]) -> Segments | None:
    """Cut items into half-overlapping pieces, so that each segment lies in one, and index
    them; None when all items are too short."""
    owners: dict[tuple[bytes, bytes], set[int]] = {}  # items often share pieces, and repetitive ones repeat theirs
    split = [re.findall(WORD, text) for text in texts]
    data, words = letters(pa.array([word for own in split for word in own], pa.string()))
    last = np.cumsum([len(own) for own in split])
    for i, own in enumerate(split):
        begins = words[last[i] - len(own) : last[i] + 1]
        a, b = begins[0], begins[-1]
        if b - a < SHORTEST:
            continue
        segments = segments_of(begins)
        pieces = np.arange(a, max(b - SEGMENT, a + 1), SEGMENT)
        cuts = [*np.searchsorted(segments[:, 0], pieces), len(segments)]
        for s, k, end in zip(pieces, cuts, cuts[1:]):
            inside = (segments[k:end] - [s, 0]).astype(np.uint8)
            owners.setdefault((data[s : min(s + PIECE, b)].tobytes(), inside.tobytes()), set()).add(i)
    if not owners:
        return None
    codes = [np.frombuffer(code, np.uint8) for code, _ in owners]
    start, size = np.frombuffer(b"".join(inside for _, inside in owners), np.uint8).reshape(-1, 2).T.astype(int)
    edits = (size * EDITS).astype(int)
    grams = [qgrams(c) for c in codes]
    piece = np.repeat(np.arange(len(codes)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    order = np.argsort(np.concatenate(grams), kind="stable")
    values, begin = np.unique(np.concatenate(grams)[order], return_index=True)
    likely = np.zeros(1 << FILTER_BITS, bool)
    likely[_slot(values)] = True
    return Segments(
        list(owners.values()), np.concatenate(codes), np.cumsum([0, *map(len, codes)]),
        np.cumsum([0, *(len(inside) // 2 for _, inside in owners)]), start, size, edits, size - Q + 1 - edits * Q,
        values, np.append(begin, len(order)), piece[order], place[order], likely,
    )


def spoken_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words without case and punctuation, and each text's first word."""
    return word_hashes(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^a-z0-9\x{80}-\x{10FFFF}]+", " "))


@dataclass
class ShortItems:
    """Items too short for segments: for each number of words, the hashes of such items in
    order and their indices."""

    by_words: dict[int, tuple[np.ndarray, np.ndarray]]

    def found_in(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, 0) of every item whose words stand in a text in sequence."""
        if not self.by_words:
            return
        hashes, first = spoken_words(texts)
        rows = row_of(first)
        for n, (known, items) in self.by_words.items():
            whole = runs(hashes, n)
            begin, end = np.searchsorted(known, whole), np.searchsorted(known, whole, side="right")
            hit = np.flatnonzero((begin < end) & (rows[: len(whole)] == rows[n - 1 :][: len(whole)]))
            for i in hit:
                yield from ((int(rows[i]), int(item), 0) for item in items[begin[i] : end[i]])


def index_short_items(texts: list[str]) -> ShortItems:
    """The items of FEWEST_WORDS words or more that have under SHORTEST letters and digits."""
    held = pa.array(texts, pa.string())
    n_letters = np.diff(letters(held)[1])
    hashes, first = spoken_words(held)
    n_words = np.diff(first)
    short = (n_letters < SHORTEST) & (n_words >= FEWEST_WORDS)
    found = {}
    for n in np.unique(n_words[short]):
        items = np.flatnonzero(short & (n_words == n))
        whole = runs(hashes, n)[first[items]]
        order = np.argsort(whole, kind="stable")
        found[int(n)] = whole[order], items[order]
    return ShortItems(found)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * GOLDEN) >> np.uint64(64 - FILTER_BITS)


def _ranges(begin: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``times`` consecutive numbers from each ``begin`` on, end to end."""
    return np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())


def candidate_bands(codes: np.ndarray, bounds: np.ndarray, index: Segments) -> tuple[np.ndarray, ...]:
    """(text, piece, segment, first diagonal) of each band with enough shared q-grams."""
    grams = qgrams(codes)
    at = np.flatnonzero(index.likely[_slot(grams)])
    found = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    same = index.grams[found] == grams[at]
    at, found = at[same], found[same]

    width = 2 * int(index.edits.max()) + 1
    apart = PIECE + 2 * width  # texts are moved apart, so that no band reaches into two
    moved = bounds + apart * np.arange(1, len(bounds) + 1)
    at = at + apart * (np.searchsorted(bounds, at, side="right"))
    times = index.begin[found + 1] - index.begin[found]
    posting = _ranges(index.begin[found], times)
    place = index.place[posting]
    band = (np.repeat(at, times) - place) // width
    bands = int(moved[-1]) // width + 1
    keys = (index.piece[posting] * bands + band) * 256 + place
    keys = np.sort(np.concatenate([keys, keys - 256]))  # each band is two widths wide and starts one after the last
    group = keys >> 8
    least = int(index.needed.min())
    fresh = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))[: len(group)])
    times = np.diff(fresh, append=len(group))
    fresh, times = fresh[times >= least], times[times >= least]
    keys, group = keys[_ranges(fresh, times)], group[fresh]

    piece, band = group // bands, group % bands
    times = index.first_segment[piece + 1] - index.first_segment[piece]
    segment = _ranges(index.first_segment[piece], times)
    group, piece, band = np.repeat(group, times), np.repeat(piece, times), np.repeat(band, times)
    first = group * 256 + index.start[segment]
    shared = np.searchsorted(keys, first + index.size[segment] - Q + 1) - np.searchsorted(keys, first)
    enough = shared >= index.needed[segment]
    piece, segment, diagonal = piece[enough], segment[enough], band[enough] * width
    text = np.searchsorted(moved - apart, diagonal, side="right") - 1
    return text, piece, segment, diagonal - apart * (text + 1)


def banded_edits(pattern: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """The least edits that turn each row of ``pattern`` into a part of its ``passage``,
    over the diagonals that fit; all rows are aligned at once."""
    n, size = pattern.shape
    band = passage.shape[1] - size
    shift = np.arange(band)
    cost = np.zeros((n, band), np.int32)
    for i in range(size):
        drop = np.concatenate([cost[:, 1:], np.full((n, 1), size, np.int32)], axis=1) + 1
        cost = np.minimum(cost + (passage[:, i : i + band] != pattern[:, i : i + 1]), drop)
        cost = np.minimum.accumulate(cost - shift, axis=1) + shift
    return cost.min(axis=1)


def leaks_in(texts: pa.Array, index: Segments) -> list[tuple[int, int, int]]:
    """(text, item, edits) of every benchmark item of which a segment stands in a text."""
    codes, bounds = letters(texts)
    text, piece, segment, diagonal = candidate_bands(codes, bounds, index)
    found: dict[tuple[int, int], int] = {}
    band = 2 * (2 * int(index.edits.max()) + 1)
    begin = index.piece_begin[piece] + index.start[segment]
    for size in np.unique(index.size[segment]):
        every = np.flatnonzero(index.size[segment] == size)
        for of in np.split(every, range(ALIGNED, len(every), ALIGNED)):
            place = (diagonal + index.start[segment])[of, None] + np.arange(size + band)
            inside = (place >= bounds[text[of], None]) & (place < bounds[text[of] + 1, None])
            passage = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], 0)
            edits = banded_edits(index.codes[begin[of, None] + np.arange(size)], passage)
            for k in np.flatnonzero(edits <= index.edits[segment[of]]):
                t, e = int(text[of[k]]), int(edits[k])
                for i in index.holders[piece[of[k]]]:
                    found[t, i] = min(e, found.get((t, i), e))
    return [(t, i, e) for (t, i), e in found.items()]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``doc`` (the document's other columns), ``item`` and ``edits`` for every benchmark
    item of which a document holds a passage.

    A passage counts when it equals 13 consecutive words of the item (or 100 letters and
    digits, or the whole item, where those are shorter) but for 8 edits in 100; case, white
    space and punctuation don't matter. An item of under 32 letters and digits counts where
    all its words stand in sequence without an edit, if it has 5 words or more; fewer prove
    nothing and are never found. ``edits`` is that of the closest passage. NULL texts hold
    nothing; repeated rows are reported each.

    The benchmark is searched in blocks of a fixed number of items, one pass over the
    documents each, so what a task holds doesn't grow with the benchmark.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    n_blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    others = F.struct(*[c for c in docs.columns if c != text])
    rows = docs.select(others.alias("doc"), F.col(text).alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, item {dict(items.dtypes)['item']}, edits int"
    found = spark.createDataFrame([], schema)
    for k in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).collect()
        names, texts = [r["item"] for r in block], [r["text"] for r in block]
        index, short = index_segments(texts), index_short_items(texts)
        if index is None and not short.by_words:
            continue
        shared = spark.sparkContext.broadcast((names, index, short))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index, short = shared.value
            for batch in text_batches(batches, "text"):
                hits = leaks_in(batch.column("text"), index) if index else []
                hits += set(short.found_in(batch.column("text")))
                if hits:
                    text, at, edits = zip(*hits)
                    held = pa.array([names[i] for i in at], item_type)
                    docs_hit = batch.column("doc").take(pa.array(text))
                    yield pa.RecordBatch.from_arrays([docs_hit, held, pa.array(edits, pa.int32())], ["doc", "item", "edits"])

        item_type = pa.array(names).type
        found = found.union(rows.mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage (see ``find_leaks``)."""
    row = F.xxhash64(key, text)
    found = find_leaks(docs.select(row.alias("row"), F.col(text).alias("text")), benchmark)
    return without(docs, row, stored(found.select("doc.row").distinct(), "leaks"))
