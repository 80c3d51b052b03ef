"""FM-index of a sequence of words: finds phrases without reading the sequence again."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order. Symbol 0 ends a suffix; earlier zeros come first.

    Suffixes are sorted by as many symbols as fit into 64 bits, then those still equal by twice as
    many, and so on, with the places that the second halves already have as keys.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    step = max(1, min(63 // bits, n))
    keys, open_ = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(step):
        ahead = np.zeros(n, np.int64)
        ahead[: n - i] = symbols[i:]
        keys = (keys << bits) | np.where(open_, ahead, 0)
        open_ &= ahead > 0
    order = np.argsort(keys, kind="stable")
    head = np.append(True, (np.diff(keys[order]) != 0) | ~open_[order[1:]])
    place = np.empty(n, np.int64)
    while True:
        group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
        place[order] = group
        rest = np.flatnonzero(~(head & np.append(head[1:], True)))
        if not len(rest):
            return order
        keys = group[rest] * n + place[order[rest] + step]
        again = np.argsort(keys, kind="stable")
        order[rest], keys = order[rest][again], keys[again]
        head[rest] = np.append(True, np.diff(keys) != 0)
        step *= 2


class WordIndex:
    """The Burrows-Wheeler transform of a sequence, with counts in a wavelet tree and sampled positions.

    `symbols` are numbers below `size`, ending in 0. A 0 separates texts and occurs in no phrase. The
    tree's nodes lie side by side, one array for each bit: a node's zeros move to the front, its ones
    behind all zeros, so that following a symbol's bits counts the symbol.
    """

    def __init__(self, symbols: np.ndarray, size: int, sample: int = 16):
        order = sorted_suffixes(symbols)
        self.last = symbols[order - 1]
        starts = np.append(True, symbols[:-1] == 0) | (np.arange(len(symbols)) % sample == 0)
        self.kept = np.append(0, np.cumsum(starts[order], dtype=np.int32))
        self.positions = order[starts[order]]
        self.bits = range(max(1, (size - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros, level = [], [], self.last
        for bit in self.bits:
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(one, dtype=np.int32)))
            self.zeros.append(len(level) - int(self.ones[-1][-1]))
            level = np.concatenate((level[~one], level[one]))
        alphabet = np.arange(size)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))[:size] - self._follow(alphabet, np.zeros(size, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            before = ones[at]
            at = np.where(symbols >> bit & 1, zeros + before, at - before)
        return at

    def before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the first suffix that begins with a symbol and continues like row `at` or a later one."""
        return self.first[symbols] + self._follow(symbols, at)

    def rows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the suffixes that begin with each phrase, from and up to; phrases are padded with 0 in front.

        Searches backwards from the last symbols. A phrase that ends nowhere is given up at once.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            alive = alive[(low[alive] < high[alive]) & (symbols[alive] > 0)]
            low[alive], high[alive] = self.before(symbols[alive], low[alive]), self.before(symbols[alive], high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: steps back to the nearest position that was kept."""
        found, at, waiting, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(waiting):
            here = at[waiting]
            known = self.kept[here + 1] > self.kept[here]
            found[waiting[known]] = self.positions[self.kept[here[known]]] + steps
            waiting, here, steps = waiting[~known], here[~known], steps + 1
            at[waiting] = self.before(self.last[here], here)
        return found

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of a phrase and the position of its first word, for every occurrence."""
        low, high = self.rows(phrases)
        times = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), times)
        rows = np.arange(len(which)) + np.repeat(low - np.cumsum(times) + times, times)
        return which, self.locate(rows)
