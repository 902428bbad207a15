"""Merge rules of a byte-level BPE vocabulary, applied to many words at once with numpy."""

from __future__ import annotations

import heapq
import json

import numpy as np

_NONE = np.int32(2**31 - 1)
_WIDTHS = (8, 16, 32, 64)


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each of the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """The vocabulary and merge rules of a tokenizer file (JSON).

    Holds arrays of a few megabytes, so it can be sent to every executor.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.first = np.array([vocab[x] for x in letters], np.int32)
        self.last = np.array([vocab[x + end] for x in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        code = {letter: b for b, letter in enumerate(letters)}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in vocab.items():
            if token not in self.special:
                self.strings[number] = bytes(code[x] for x in token.removesuffix(end))
        self.ends_word = {n for t, n in vocab.items() if end and t.endswith(end)}
        for token, number in self.special.items():
            self.strings[number] = token.encode()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a number above all ranks where no rule joins it."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], _NONE)

    def _merge_block(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as rows of symbols padded with -1, and their number per row."""
        out, rows = np.full(symbols.shape, -1, np.int32), np.arange(len(symbols))
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            live = best != _NONE
            if not live.all():
                out[rows[~live], :symbols.shape[1]] = symbols[~live]
                rows, symbols, ranks, at, best = rows[live], symbols[live], ranks[live], at[live], best[live]
                if not len(rows):
                    break
            each, column = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, column + (column > at[:, None]), axis=1)
            symbols[each, at] = self.merged[best]
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            ranks[left, at[left] - 1] = self._rank(symbols[left, at[left] - 1], symbols[left, at[left]])
            ranks[right, at[right]] = self._rank(symbols[right, at[right]], symbols[right, at[right] + 1])
        return out, (out >= 0).sum(axis=1)

    def _merge_long(self, word: bytes) -> list[int]:
        """Ids of one long word by a queue of pairs, in time that grows little faster than its length."""
        symbols = self.first[np.frombuffer(word, np.uint8)].tolist()
        symbols[-1] = int(self.last[word[-1]])
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        ranks = self._rank(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        queue = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r = int(self._rank(np.array([symbols[x]]), np.array([symbols[y]]))[0])
                    if r != _NONE:
                        heapq.heappush(queue, (r, x, symbols[x], symbols[y]))
        return [s for s in symbols if s >= 0]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words end to end, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in _WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                text = np.array([words[i] for i in rows], f"S{width}").view(np.uint8).reshape(len(rows), width)
                symbols = np.where(np.arange(width) < sizes[rows, None], self.first[text], np.int32(-1))
                end = sizes[rows] - 1
                symbols[np.arange(len(rows)), end] = self.last[text[np.arange(len(rows)), end]]
                ids, counts[rows] = self._merge_block(symbols)
                parts.append((rows, ids[ids >= 0]))
        for i in np.flatnonzero(sizes > _WIDTHS[-1]):
            ids = self._merge_long(words[i])
            counts[i] = len(ids)
            parts.append((np.array([i]), np.array(ids, np.int32)))
        starts = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int32)
        for rows, ids in parts:
            out[ragged(starts[rows], counts[rows])] = ids
        return out, counts


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all runs that begin at ``starts`` and have ``counts`` entries, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())
