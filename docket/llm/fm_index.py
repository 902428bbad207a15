"""A compressed full-text index over word numbers: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Counts the occurrences of word sequences of up to ``depth`` words by backward search.

    ``words`` are numbers from 0 on; 0 separates texts and is never searched.
    Suffixes are sorted by their first words only, at least ``depth`` of them,
    which is all that patterns of that length can tell apart.
    """

    def __init__(self, words: np.ndarray, depth: int):
        rank, step = words.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while step < depth:
            later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])[:len(rank)]
            key = rank * (int(rank.max()) + 1) + later
            order = np.argsort(key)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            step *= 2
        last = words[order - 1].astype(np.int64)
        symbols = int(words.max()) + 1
        self.size, self.levels = len(words), max(1, (symbols - 1).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (last >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view(np.uint64)
            counts = np.bitwise_count(packed).astype(np.int32)
            self.bits.append(packed)
            self.before.append(np.cumsum(counts, dtype=np.int32) - counts)
            self.zeros.append(int(len(bit) - bit.sum()))
            last = np.concatenate([last[~bit], last[bit]])
        smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=symbols))])[:-1]
        self.shift = smaller - self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow each word's bits through the levels of the wavelet matrix."""
        for i, level in enumerate(range(self.levels - 1, -1, -1)):
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = self.before[i][block] + np.bitwise_count(self.bits[i][block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(word >> level & 1, self.zeros[i] + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes for patterns with one more word in front."""
        both = self._down(np.concatenate([word, word]), np.concatenate([low, high])) + np.tile(self.shift[word], 2)
        return both[:len(word)], both[len(word):]


def repeated_runs(index: FMIndex, words: np.ndarray, begin: np.ndarray, end: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matching statistics of stretches of the indexed text: where runs of ``length`` words occur twice.

    Returns the number of the stretch and the first and last start of each range
    of such runs. A pattern grows to the left while it occurs at least twice; when
    it no longer does, no run that holds it can, and the search goes on before it.
    """
    number = np.arange(len(begin))
    live = end - begin >= length
    number, begin, right = number[live], begin[live], end[live].copy()
    at, low, high = right.copy(), np.zeros(len(number), np.int64), np.full(len(number), index.size)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(number):
        new_low, new_high = index.extend(words[at - 1], low, high)
        twice = new_high - new_low >= 2
        stop = ~twice | (at - 1 == begin)
        first = np.where(twice, at - 1, at)
        hit = stop & (right - first >= length)
        found.append((number[hit], first[hit], right[hit] - length))
        # A run that starts further left must end before the pattern that failed.
        again = np.minimum(right - 1, at - 1 + length)
        right = np.where(stop, again, right)
        at = np.where(stop, right, at - 1)
        low, high = np.where(stop, 0, new_low), np.where(stop, index.size, new_high)
        done = stop & (twice | (right - begin < length))
        keep = ~done
        number, begin, right, at, low, high = (x[keep] for x in (number, begin, right, at, low, high))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (number, number, number)
