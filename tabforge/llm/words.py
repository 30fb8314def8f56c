"""Vectorised words, word hashes and word-window hashes over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space and
0x09-0x0D), which in UTF-8 never cuts a character.  All functions work on the
column's byte buffer, so the cost per word is a few array operations rather
than Python objects.  Hashes are 64-bit polynomial fingerprints: equal words
(or word sequences) always share one, different ones collide with a chance of
about 2^-64 a pair.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``data``: UTF-8 bytes of all texts; ``starts`` and ``ends``: byte range of
    each word in ``data``; ``offsets``: first word of each text, and the total.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's byte offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        bounds = text_bytes(batch[column])[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(column, lower: bool = False, punctuation: bool = True) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first.

    Without ``punctuation``, ASCII punctuation separates words as blanks do.
    """
    data, bounds = text_bytes(column)
    if lower:
        data = data + ((data - np.uint8(65) < 26).astype(np.uint8) << 5)
    inside = np.ones(len(data) + 2, np.bool_)
    inside[0] = inside[-1] = False
    np.logical_and(data != 32, data - np.uint8(9) > 4, out=inside[1:-1])
    if not punctuation:
        inside[1:-1] &= ~np.isin(np.arange(256), list(string.punctuation.encode()))[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]  # a text's end also ends its last word
    closes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.empty(max(n, 1), np.uint64)
    out[0] = 1
    have = 1
    while have < n:
        step = np.uint64(pow(base, have, 1 << 64))
        more = min(have, n - have)
        np.multiply(out[:more], step, out=out[have:have + more])
        have += more
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(MIX[0])
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX[1])
    x ^= x >> np.uint64(31)
    return x


def hash_words(words: Words, block: int = 1 << 20) -> np.ndarray:
    """One 64-bit hash per word."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        first = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, first + block, "right")))
        part = words.data[first:words.ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers(len(part), BASE), out=sums[1:])
        s, e = words.starts[at:to] - first, words.ends[at:to] - first
        inverse = _powers(len(part), pow(BASE, -1, 1 << 64))
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` consecutive words, by its first word.

    Windows that cross from one text into the next are included; callers
    drop them with ``window_starts``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    weight = 1
    width, done = 1, 0
    run = hashes  # run[i]: hash of the `width` words from i on, by doubling
    while True:
        if size & width:
            total += run[done:done + n] * np.uint64(weight)
            weight = weight * pow(BASE, width, 1 << 64) % (1 << 64)
            done += width
        if done == size:
            return mix(total)
        run = run[:-width] + run[width:] * np.uint64(pow(BASE, width, 1 << 64))
        width *= 2


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Mask over words: true where a window of ``size`` words fits in its text."""
    fits = np.zeros(int(offsets[-1]) + 1, np.int32)
    lengths = np.diff(offsets) - size + 1
    full = lengths > 0
    np.add.at(fits, offsets[:-1][full], 1)
    np.add.at(fits, offsets[:-1][full] + lengths[full], -1)
    return np.cumsum(fits[:-1]) > 0


def shingle_sets(column, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text, as sorted hashes, and their offsets.

    A text with fewer words is one shingle of all its words; one without
    words has none.
    """
    words = split_words(column, lower)
    hashes = hash_words(words)
    windows = hash_windows(hashes, size)
    counts = np.diff(words.offsets)
    parts = []
    for first, n in zip(words.offsets[:-1].tolist(), counts.tolist()):
        if n >= size:
            part = np.sort(windows[first:first + n - size + 1])
            parts.append(part[np.r_[True, part[1:] != part[:-1]]])
        elif n:
            parts.append(hash_windows(hashes[first:first + n], n) ^ np.uint64(n))
        else:
            parts.append(hashes[:0])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts or [hashes[:0]]), np.r_[0, np.cumsum(sizes)]
