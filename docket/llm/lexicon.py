"""A minimal acyclic transducer from words to token ids, kept in one memory-mapped file.

Words that end alike share their last states. Each edge counts the words that
sort before its own, so the sum along a path is the word's number, and that
number finds the word's ids.
"""

from __future__ import annotations

import io

import numpy as np

from docket.llm.bpe import ragged


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file of a lexicon: words (not empty) and their ids."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    edges: list[tuple] = []  # of each finished state: whether a word ends there, then its edges
    sizes: list[int] = []    # words that can be read from it

    def finish(node: list) -> int:
        key = tuple(node)
        if key not in known:
            known[key] = len(edges)
            edges.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1:]))
        return known[key]

    open_nodes: list[list] = [[0]]
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:
            node = open_nodes.pop()
            open_nodes[-1].append((last[len(open_nodes) - 1], finish(node)))
        open_nodes.extend([0] for _ in word[shared:])
        if word:
            open_nodes[-1][0] = 1
        last = word
    root = finish(open_nodes[0])

    table = []
    for state, (ends, *out) in enumerate(edges):
        skipped = ends
        for letter, target in out:
            table.append((state << 8 | letter, target, skipped))
            skipped += sizes[target]
    keys, targets, skips = np.array(sorted(table), np.int64).reshape(-1, 3).T
    final = np.array([e[0] for e in edges], np.int64)
    counts = np.array([len(entries[w]) for w in words], np.int64)
    ids = np.array([i for w in words for i in entries[w]], np.int64)
    parts = [np.array([root]), keys, targets, skips, final, counts, np.cumsum(counts) - counts, ids]
    buffer = io.BytesIO()
    np.save(buffer, np.concatenate([np.array([len(p) for p in parts]), *parts]).astype(np.int64))
    return buffer.getvalue()


class Lexicon:
    """A compiled lexicon, read from its file as far as look-ups touch it."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        bounds = np.cumsum([8, *data[:8]])
        root, self.keys, self.targets, self.skips, self.final, self.counts, self.starts, self.ids = (
            data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
        self.root = int(root[0])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 where the lexicon lacks it; all words step in parallel."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.flatnonzero((sizes > 0) & (sizes <= 64))
        if not len(rows):
            return found
        width = int(sizes[rows].max())
        text = np.array([words[i] for i in rows], f"S{width}").view(np.uint8).reshape(len(rows), width)
        state, number, live = np.full(len(rows), self.root), np.zeros(len(rows), np.int64), np.arange(len(rows))
        for step in range(width + 1):
            over = sizes[rows[live]] == step
            done = live[over & (self.final[state] == 1)]
            found[rows[done]] = number[done]
            live, state = live[~over], state[~over]
            if not len(live):
                break
            key = state << 8 | text[live, step].astype(np.int64)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            live, at = live[hit], at[hit]
            number[live] += self.skips[at]
            state = self.targets[at]
        return found

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words end to end, and the number of ids of each."""
        counts = self.counts[numbers]
        return self.ids[ragged(self.starts[numbers], counts)], counts
