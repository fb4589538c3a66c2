"""Hash the words of whole Arrow batches of text with numpy.

A word is a run of anything but the six ASCII white-space characters. Words get 64-bit
hashes that are the same in every task, and runs of words get theirs from them, so
that operators can compare passages without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BYTES_AT_ONCE = 1 << 18  # hashing takes some 50 times that in memory
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (two multiply-and-shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# A random number per byte value (none for white space) and per place in a word.
BYTES = np.where(SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN))
PLACES = mix(np.arange(1, BLOCK + 1, dtype=np.uint64)) | np.uint64(1)


def text_batches(batches: Iterable[pa.RecordBatch], text: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text begins (NULL: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _block_end(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut."""
    stop = int(bounds[np.searchsorted(bounds, at)]) if at < len(data) else len(data)
    while at < stop:
        space = SPACE[data[at : min(at + 4096, stop)]]
        if space.any():
            return at + int(space.argmax())
        at += len(space)
    return stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the index of each text's first word (with the end)."""
    data, bounds = text_bytes(texts)
    begins, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = _block_end(data, bounds, min(at + BYTES_AT_ONCE, len(data)))
        part = data[at:end]
        space = SPACE[part]
        fresh = np.concatenate(([True], space[:-1]))
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        fresh[inner] = True
        first = np.flatnonzero(fresh & ~space)
        if len(first):
            place = np.arange(first[0], len(part)) - np.repeat(first, np.diff(first, append=len(part)))
            place &= BLOCK - 1
            sums = np.add.reduceat(BYTES[part[first[0] :]] * PLACES[place], first - first[0])
            begins.append(first + at)
            hashes.append(mix(sums))
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words, also across texts."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * GOLDEN + hashes[k : k + n]
    return mix(out)


def row_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
