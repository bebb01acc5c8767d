"""Sorting of suffixes by hashes of their beginnings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others' bits, for choosing and dealing by them."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


@lru_cache(maxsize=4)
def _tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte values, the powers of an odd base modulo 2^64, and their inverses."""
    rng = np.random.default_rng(seed)
    values = rng.integers(1, 1 << 64, 256, dtype=np.uint64)
    base = int(rng.integers(1 << 40, 1 << 63)) | 1
    powers = [np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return values, *powers


class PrefixHashes:
    """Hashes of any part of a text, from polynomial hashes of its prefixes."""

    def __init__(self, text: np.ndarray, seed: int = 0):
        values, powers, self.inverse = _tables(seed, 1 << max(len(text), 1).bit_length())
        self.prefix = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(values[text] * powers[:len(text)], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def all(self, length: int) -> np.ndarray:
        """Hashes of the parts of ``length`` bytes that start at each place."""
        whole = self.prefix[length:] - self.prefix[:-length]
        return whole * self.inverse[:len(whole)]


class SuffixSorter:
    """Sorts suffixes of a text within groups, looking no further than ``length`` bytes into them."""

    def __init__(self, text: np.ndarray, length: int, seed: int = 0):
        self.text, self.length, self.hashes = text, length, PrefixHashes(text, seed)

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffixes at ``a`` sort before those at ``b``, with ``ties`` where they are equal."""
        out = ties.copy()
        open_ = np.flatnonzero(self.hashes.of(a, self.length) != self.hashes.of(b, self.length))
        a, b = a[open_], b[open_]
        same, differ = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (same + differ) // 2
            equal = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            same, differ = np.where(equal, middle, same), np.where(equal, differ, middle)
        out[open_] = self.text[a + same] < self.text[b + same]
        return out

    def order(self, places: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``places`` sorted by their suffixes within each group, which holds the items ``first`` to ``end``.

        A merge sort that merges all runs of a width at once: an item's new
        place is its place in its own run plus the number of items of the
        neighbouring run that go before it, found by binary search.
        """
        places, at = places.copy(), np.arange(len(places))
        width, most = 1, int((end - first).max(initial=0))
        while width < most:
            active = np.flatnonzero(end - first > width)
            start, stop = first[active], end[active]
            run, own = np.divmod(at[active] - start, width)
            low = np.minimum(start + (run ^ 1) * width, stop)
            begin, high = low.copy(), np.minimum(low + width, stop)
            item, left = places[active], run % 2 == 1
            search = np.flatnonzero(low < high)
            while len(search):
                middle = (low[search] + high[search]) // 2
                before = self._before(places[middle], item[search], left[search])
                low[search[before]] = middle[before] + 1
                high[search[~before]] = middle[~before]
                search = search[low[search] < high[search]]
            # An odd run's neighbour comes first; an even run without one stays where it is.
            places[start + (run & ~1) * width + own + low - begin] = item
            width *= 2
        return places

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes agree over the whole length; raises ``HashCollision`` if the bytes say otherwise."""
        found = self.hashes.of(a, self.length) == self.hashes.of(b, self.length)
        x, y = a[found], b[found]
        for at in range(self.length):
            if (self.text[x + at] != self.text[y + at]).any():
                raise HashCollision
        return found


class HashCollision(Exception):
    """Different strings had the same hash; sort again with another seed."""
