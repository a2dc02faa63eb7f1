"""Word and word-window hashes over UTF-8 bytes, in numpy.

Words are runs of bytes other than ASCII white space. ``joined`` keeps them apart by one
space, so that equal bytes between two word starts mean equal word sequences.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Bytes hashed at once; bounds the temporary arrays.
HASHED_BYTES = 1 << 20
SPACE, LINE = 32, 10
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def byte_weights(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random 64-bit values by byte, and odd factors by position within a word."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 2**64, 256, np.uint64), draw.integers(0, 2**64, 1 << 14, np.uint64) | np.uint64(1)


def joined(text: bytes) -> bytes:
    """The words of ``text`` kept apart by one space (bytes.split cuts at 0x20 and 0x09-0x0D)."""
    return b" ".join(text.split())


class Words:
    """The words of many texts in one buffer: bounds, text number and 64-bit hash of each."""

    def __init__(self, texts: list[bytes], seed: int = 0):
        """``texts`` are as ``joined`` leaves them."""
        self.buffer = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.buffer, np.uint8)
        gap = (data == SPACE) | (data == LINE)
        ends = np.flatnonzero(gap)
        starts = np.append(0, ends[:-1] + 1)
        line = np.cumsum(data[ends] == LINE) - (data[ends] == LINE)
        real = starts < ends  # an empty text has no word
        self.starts, self.ends, self.text = starts[real], ends[real], line[real]
        self.hashes = np.empty(len(self.starts), np.uint64)
        values, factors = byte_weights(seed)
        first = 0
        while first < len(self.starts):
            stop = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + HASHED_BYTES)))
            low, high = self.starts[first], self.ends[stop - 1]
            begins = self.starts[first:stop] - low
            place = np.arange(high - low) - np.repeat(begins, np.diff(np.append(begins, high - low)))
            weighed = (values[data[low:high]] ^ mixed((place >> 14).astype(np.uint64))) * factors[place & 0x3FFF]
            weighed[gap[low:high]] = 0
            self.hashes[first:stop] = mixed(np.add.reduceat(weighed, begins))
            first = stop

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words at which ``size`` words of one text begin."""
        if len(self.text) < size:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.text[: len(self.text) - size + 1] == self.text[size - 1 :])

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of every ``size`` consecutive words, by number of the first word."""
        count = max(0, len(self.hashes) - size + 1)
        total = np.zeros(count, np.uint64)
        for shift in range(size):
            total *= ODD
            total += self.hashes[shift : shift + count]
        return mixed(total)


def runs(numbers: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the runs of consecutive ``numbers`` with equal ``same`` values."""
    if not len(numbers):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.diff(numbers) != 1
    for values in same:
        cut |= values[1:] != values[:-1]
    cuts = np.flatnonzero(cut) + 1
    return np.append(0, cuts), np.append(cuts, len(numbers)) - 1
