"""Vectorised word handling for Arrow batches of text.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, taken from
the UTF-8 text unchanged.  Texts are handled as one byte buffer per batch slice, so no
Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: bounds the memory of a task, whatever a batch holds.
SLICE_BYTES = 4 << 20
_PIECE = 1 << 19
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, and powers of an odd base with their inverses."""
    per_byte = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    base = 0xD6E8FEB86659FD93
    powers = np.cumprod(np.full(_PIECE, base, dtype=np.uint64))
    inverses = np.cumprod(np.full(_PIECE, pow(base, -1, 1 << 64), dtype=np.uint64))
    return per_byte, powers, inverses


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), sorted by start and by end."""
    per_byte, powers, inverses = _tables()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = int(np.searchsorted(ends, first + _PIECE, side="right"))
        if j <= i:  # one span longer than a piece
            digest = hashlib.blake2b(buf[first:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        last = int(ends[j - 1])
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(per_byte[buf[first:last]] * powers[:last - first], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * inverses[np.minimum(s, _PIECE - 1)]
        i = j
    return mix64(out)


@dataclass
class Texts:
    """The texts of one slice: their bytes and where each row's text starts."""

    buf: np.ndarray
    offsets: np.ndarray  # of rows, one more than there are rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row have their flag set."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self) -> Words:
        n = len(self.buf)
        edge = np.ones(n + 1, dtype=bool)  # a word can't go on across these positions
        edge[1:] = IS_SPACE[self.buf]
        inside = ~edge[1:]
        edge[self.offsets] = True
        starts = np.flatnonzero(inside & edge[:-1])
        after = np.ones(n + 1, dtype=bool)
        after[:-1] = ~inside
        after[self.offsets] = True
        ends = np.flatnonzero(inside & after[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """The words of a slice: byte spans, and the index of each row's first word."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are rows

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.texts.rows), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.buf, self.starts, self.ends)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; NULL counts as an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(buf[at[0]:at[-1]], at - at[0])


def sliced(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        at = texts_of(batch.column(text)).offsets
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row, wherever they stand."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[k:k + n]
    return mix64(out)


def run_starts(first: np.ndarray, width: int) -> np.ndarray:
    """The words that start a run of ``width`` words inside one row."""
    inside = np.ones(int(first[-1]), dtype=bool)
    for k in range(1, width):  # the last words of each row
        last = first[1:] - k
        inside[last[last >= first[:-1]]] = False
    return np.flatnonzero(inside)


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one row, and where each run starts."""
    starts = run_starts(first, width)
    return run_hashes(hashes, width)[starts], starts


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how many equal keys stand before it, and whether it occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    begins = np.flatnonzero(~same[:-1])
    ordinal, several = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    ordinal[order] = np.arange(len(keys)) - np.repeat(begins, np.diff(np.append(begins, len(keys))))
    several[order] = same[:-1] | same[1:]
    return ordinal, several


def in_row(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of the same row."""
    return mix64(keys + mix64(row.astype(np.uint64) + np.uint64(1)))
