"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    The symbol 0 separates: each occurrence sorts as a value of its own below all
    others, so suffixes differ at the latest where the shorter run ends.
    """
    size = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks), symbols + np.int64(breaks.sum())).astype(np.int64)
    reach = 0
    while True:
        key = rank << 32
        if reach:
            key[:-reach] |= rank[reach:]
        order = np.argsort(key)
        changed = np.diff(key[order]) != 0
        rank[order] = np.concatenate(([1], 1 + np.cumsum(changed)))
        if changed.all():
            return order
        reach = max(1, 2 * reach)
        if reach >= size:
            return order


class WaveletRank:
    """How often a symbol occurs before a position, by one bit vector for each bit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first, last = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros + before[first], first - before[first])
            last = np.where(one, zeros + before[last], last - before[last])
        return last - first


class FMIndex:
    """Finds where patterns occur in `symbols`, a sequence of runs that each end in 0.

    Every `every`-th text position and the start of each run keep their place;
    other places are found by walking back to one of those.
    """

    def __init__(self, symbols: np.ndarray, every: int = 8):
        order = suffix_order(symbols)
        self.size, largest = len(symbols), int(symbols.max())
        self.last = symbols[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        self.ranks = WaveletRank(self.last, largest)
        kept = (order % every == 0) | (self.last == 0)
        self.sample = np.where(kept, order, -1)

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, row)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, position) of every occurrence.

        Pattern i is the last lengths[i] symbols of row i; none of them is 0.
        """
        active = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size, dtype=np.int64)
        for step in range(1, patterns.shape[1] + 1):
            going = active[lengths[active] >= step]
            symbol = patterns[going, -step]
            known = symbol < len(self.smaller) - 1
            low[going[~known]] = high[going[~known]] = 0
            going, symbol = going[known], symbol[known]
            low[going], high[going] = self._back(symbol, low[going]), self._back(symbol, high[going])
            active = active[high[active] > low[active]]
        counts = high[active] - low[active]
        firsts = np.concatenate(([0], np.cumsum(counts)[:-1])) if len(active) else counts
        rows = np.arange(counts.sum()) + np.repeat(low[active] - firsts, counts)
        return np.repeat(active, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(open_):
            found = self.sample[rows]
            done = found >= 0
            places[open_[done]] = found[done] + steps
            open_, rows = open_[~done], rows[~done]
            rows = self._back(self.last[rows], rows)
            steps += 1
        return places
