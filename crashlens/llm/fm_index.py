"""A compressed full-text index over word sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the text is held in a wavelet matrix: one bit vector per
binary digit of the words' numbers, 64 bits to an integer, with a running count for each.
A backward search step narrows, for all patterns together, the range of suffixes that start
with what was read so far.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by prefix doubling."""
    n, width = len(symbols), 1
    _, rank = np.unique(symbols, return_inverse=True)
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[:max(n - width, 0)] = rank[width:] + 1
        pairs = rank * (n + 1) + behind
        order = np.argsort(pairs, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(pairs[order]) != 0))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        width *= 2


class _Bits:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        low = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & low)


class FMIndex:
    """An index of ``symbols`` (integers), each suffix belonging to an owner."""

    def __init__(self, symbols: np.ndarray, owners: np.ndarray) -> None:
        order = suffix_order(symbols)
        transform = symbols[order - 1]  # the symbol before each suffix; the last one before the first
        self.size = len(symbols)
        top = int(symbols.max(initial=0))
        self.starts = np.append(0, np.cumsum(np.bincount(symbols, minlength=top + 1)))
        self.levels: list[_Bits] = []
        self.digits = max(1, top.bit_length())
        for digit in reversed(range(self.digits)):
            bits = transform >> digit & 1
            self.levels.append(_Bits(bits))
            transform = np.concatenate([transform[bits == 0], transform[bits == 1]])
        self.least = [owners[order]]  # least owner of 1, 2, 4, ... suffixes in a row
        while 2 << len(self.least) - 1 <= self.size:
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of ``symbol`` followed by what [low, high) starts with."""
        begin, low, high = np.zeros_like(low), low, high
        for digit, bits in zip(reversed(range(self.digits)), self.levels, strict=True):
            one = symbol >> digit & 1 == 1
            ones = bits.ones(np.concatenate([begin, low, high])).reshape(3, -1)
            begin, low, high = (np.where(one, bits.zeros + n, at - n) for n, at in zip(ones, (begin, low, high), strict=True))
        return self.starts[symbol] + low - begin, self.starts[symbol] + high - begin

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least owner in each range of suffixes, none of them empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=self.least[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self.least[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def earlier_matches(index: FMIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray,
                    width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least ``width`` symbols of text[start:end] that also occur under a smaller owner.

    A window is ``width`` symbols of a pattern; first and last are the undecided windows at
    either side.  A window is read backwards from its end for as long as a smaller owner has
    what was read: the matching statistic of that end.  Read from the last window's end, a
    match decides every window inside it.  Read from the first window's end, a stop decides
    every window that covers the place it stopped at.  The sides take turns, except that the
    last one goes on while it stops early.  Returns (pattern, start, end) for each match.
    """
    found = []
    active = np.flatnonzero(ends - starts >= width)
    first, last = starts[active].copy(), ends[active] - width
    leading = np.zeros(len(active), dtype=bool)  # whether the first window is being read
    at, low, high = last + width, np.zeros(len(active), np.int64), np.full(len(active), index.size)
    while len(active):
        more = at > first
        new_low, new_high = index.extend(low, high, text[np.where(more, at - 1, 0)])
        more &= new_low < new_high
        checked = np.flatnonzero(more)
        more[checked] = index.least_owner(new_low[checked], new_high[checked]) < owners[active[checked]]
        low, high, at = np.where(more, new_low, 0), np.where(more, new_high, index.size), at - more
        stopped = np.flatnonzero(~more)
        if not len(stopped):
            continue
        place, head = at[stopped], leading[stopped]
        end = np.where(head, first[stopped], last[stopped]) + width
        match = end - place >= width
        found.append((active[stopped[match]], place[match], end[match]))
        first[stopped] = np.where(head, np.where(match, first[stopped] + 1, place), first[stopped])
        last[stopped] = np.where(head, last[stopped], np.where(match, place, last[stopped]) - 1)
        leading[stopped] = ~head & (end - place > 8)
        at[stopped] = np.where(leading[stopped], first[stopped], last[stopped]) + width
        going = first <= last
        active, first, last, leading, at, low, high = (x[going] for x in (active, first, last, leading, at, low, high))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found or [((), (), ())], strict=True))
