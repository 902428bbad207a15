"""Benchmark items in training documents: a BM25 index of the items, queried by every passage.

The index holds the items cut into pieces of at most half a passage, so some
passage covers each piece. Scores are divided by the least score that a copy
of the piece can have, so a copy always reaches 1. Most passages are ruled out
early, as in block-max WAND: a piece can only reach 1 if the passage holds one
of its pivot terms (the rare terms without which the others do not suffice),
and a block of pieces only if the sum of its terms' best scores does. What
remains is scored, and every item found is verified on the whole document by
its word shingles, for its question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.bpe import ragged
from docket.llm.storage import Workspace
from docket.llm.words import shingle_hashes, text_slices, word_hashes

PIECE_WORDS = 64
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: A question or answer alone must overlap at least this much.
MIN_PART_OVERLAP = 0.5
#: Text of the items held in one index; larger benchmarks are searched in several passes.
INDEX_BYTES = 16 << 20
BLOCK_PIECES = 64
_K1, _B = 1.2, 0.75

MATCH = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class BenchmarkIndex:
    """Inverted index of benchmark items with per-block best scores."""

    def __init__(self, item_ids: list[int | None], texts: list[str], min_overlap: float = MIN_OVERLAP):
        self.min_overlap = min_overlap
        words, first = word_hashes(pa.array(texts, pa.string()), fold_case=True, skip_marks=True)
        self.item_ids = item_ids
        self.shingles, owner = shingle_hashes(words, first, SHINGLE_WORDS)
        self.item_first = np.searchsorted(owner, np.arange(len(texts) + 1))

        sizes = np.diff(first)
        self.piece_item = np.repeat(np.arange(len(texts)), -(-sizes // PIECE_WORDS))
        piece = (np.arange(len(words)) - np.repeat(first[:-1], sizes)) // PIECE_WORDS
        piece += np.repeat(np.cumsum(-(-sizes // PIECE_WORDS)) - -(-sizes // PIECE_WORDS), sizes)
        self.terms, term = np.unique(words, return_inverse=True)
        n_pieces = len(self.piece_item)
        keys, tf = np.unique(term.astype(np.int64) * max(1, n_pieces) + piece, return_counts=True)
        term, piece = np.divmod(keys, max(1, n_pieces))
        df = np.bincount(term, minlength=len(self.terms))[term]
        length = np.bincount(piece, weights=tf, minlength=n_pieces)
        norm = _K1 * (1 - _B + _B * length / max(1.0, length.mean() if n_pieces else 1.0))
        score = np.log1p((n_pieces - df + 0.5) / (df + 0.5)) * tf * (_K1 + 1) / (tf + norm[piece])

        order = np.lexsort((score, piece))
        total = np.cumsum(score[order])
        bounds = np.searchsorted(piece[order], np.arange(n_pieces + 1))
        base = np.concatenate([[0.0], total])[bounds[:-1]]
        # Each missing word costs a copy at least one shingle, so the cheapest terms are the least it keeps.
        shingles = np.maximum(1, length - SHINGLE_WORDS + 1)
        kept = np.maximum(1, np.diff(bounds) - np.floor((1 - min_overlap) * shingles + 1e-9).astype(np.int64))
        least = np.concatenate([[0.0], total])[bounds[:-1] + kept] - base
        share = (total - base[piece[order]]) / least[piece[order]]
        pivot = np.zeros(len(keys), bool)
        pivot[order] = share > 1 - 1e-9
        self.scores = score / least[piece]
        self.keys, self.n_pieces = keys, n_pieces
        self.pivot_piece = piece[pivot]
        self.pivot_first = np.searchsorted(term[pivot], np.arange(len(self.terms) + 1))
        self.n_blocks = n_pieces // BLOCK_PIECES + 1
        block = term * self.n_blocks + piece // BLOCK_PIECES
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        self.block_keys = block[starts]
        self.block_best = np.maximum.reduceat(self.scores, starts) if len(starts) else self.scores

    def search(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, float]]:
        """Text, item and score of every piece that some passage of the text scores at least 1."""
        if not len(words) or not self.n_pieces:
            return []
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        term = term[known]
        text = np.searchsorted(first, known, side="right") - 1
        # A passage is two steps of PIECE_WORDS long, so a word lies in that of its own step and the one before.
        step = (known - first[text]) // PIECE_WORDS
        passages = -(-np.diff(first) // PIECE_WORDS)
        own = (np.cumsum(passages) - passages)[text] + step
        earlier = np.flatnonzero(step > 0)
        held = np.unique(np.concatenate([own, own[earlier] - 1]) * len(self.terms) + np.concatenate([term, term[earlier]]))
        passage, term = np.divmod(held, len(self.terms))
        term_first = np.searchsorted(passage, np.arange(passages.sum() + 1))

        hits = self.pivot_first[term + 1] - self.pivot_first[term]
        pairs = np.unique(np.repeat(passage, hits) * self.n_pieces + self.pivot_piece[ragged(self.pivot_first[term], hits)])
        owner = np.repeat(np.arange(len(passages)), passages)
        out: dict[tuple[int, int], float] = {}

        def scores(keys: np.ndarray, values: np.ndarray, width: int, passage: np.ndarray, of: np.ndarray) -> np.ndarray:
            """The sum over a passage's terms of the values stored for (term, of)."""
            sizes = term_first[passage + 1] - term_first[passage]
            wanted = term[ragged(term_first[passage], sizes)] * width + np.repeat(of, sizes)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.add.reduceat(np.where(keys[at] == wanted, values[at], 0.0), np.cumsum(sizes) - sizes)

        for start in range(0, len(pairs), 20_000):
            passage, piece = np.divmod(pairs[start:start + 20_000], self.n_pieces)
            blocks, where = np.unique(passage * self.n_blocks + piece // BLOCK_PIECES, return_inverse=True)
            bound = scores(self.block_keys, self.block_best, self.n_blocks, *np.divmod(blocks, self.n_blocks))
            live = np.flatnonzero(bound[where] > 1 - 1e-9)
            if not len(live):
                continue
            value = scores(self.keys, self.scores, self.n_pieces, passage[live], piece[live])
            for i in np.flatnonzero(value > 1 - 1e-9).tolist():
                key = (int(owner[passage[live[i]]]), int(self.piece_item[piece[live[i]]]))
                out[key] = max(out.get(key, 0.0), float(value[i]))
        return [(*key, value) for key, value in sorted(out.items())]

    def verify(self, item: int, shingles: np.ndarray) -> tuple[float, float, float]:
        """The shares of an item's shingles, of its first half's and of its second half's, that a text holds."""
        own = self.shingles[self.item_first[item]:self.item_first[item + 1]]
        held = np.isin(own, shingles)
        half = (len(held) + 1) // 2
        return float(held.mean()), float(held[:half].mean()), float(held[half:].mean() if len(held) > half else held.mean())


def _matches(index: BenchmarkIndex, texts: pa.Array) -> Iterator[tuple[int, int | None, float, float, float]]:
    """Position, item, score and both parts' overlap of every verified match."""
    words, first = word_hashes(texts, fold_case=True, skip_marks=True)
    last, shingles = -1, None
    for text, item, score in index.search(words, first):
        if text != last:
            own = words[first[text]:first[text + 1]]
            # An item of fewer words than a shingle is one run; look for runs of every such length.
            shingles = np.concatenate([_runs(own, size) for size in range(1, SHINGLE_WORDS + 1)])
            last = text
        whole, question, answer = index.verify(item, shingles)
        if whole >= index.min_overlap and min(question, answer) >= MIN_PART_OVERLAP:
            yield text, index.item_ids[item], score, question, answer


def _matcher(shared):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids = batch.column("doc_id")
            rows = [(ids[text].as_py(), *rest) for text, *rest in _matches(shared.value, batch.column("text"))]
            columns = [*zip(*rows)] or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return match


def _remover(shared):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, *_ in _matches(shared.value, batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))
    return remove


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return shingle_hashes(words, np.array([0, len(words)]), size)[0] if len(words) >= size else np.empty(0, np.uint64)


def _indexes(benchmark: DataFrame, min_overlap: float) -> Iterator[tuple[Broadcast, bool]]:
    """Indexes of all items, each over a share of them that is small enough to send to every executor.

    They are built one at a time; the second value says whether another one follows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna(subset=["text"]).distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], min_overlap)
        yield benchmark.sparkSession.sparkContext.broadcast(index), block + 1 < blocks


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, score and both parts' overlap.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Case and ASCII punctuation do not
    count. An item's first half counts as its question, the rest as its answer.
    Null, empty and wordless texts match nothing, on either side. Repeated
    documents are reported once per row, repeated items once. A document
    without a doc_id is reported with a null one, and so is an item without an
    item_id. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts, work = [], Workspace(docs.sparkSession, "benchmark")
    for shared, more in _indexes(benchmark, min_overlap):
        parts.append(texts.mapInArrow(_matcher(shared), MATCH))
        if more:
            parts[-1] = work.save(parts[-1], f"matches-{len(parts)}")
            shared.unpersist()
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see ``benchmark_matches``."""
    work = Workspace(docs.sparkSession, "benchmark")
    for number, (shared, more) in enumerate(_indexes(benchmark, min_overlap)):
        docs = docs.mapInArrow(_remover(shared), docs.schema)
        if more:
            docs = work.save(docs, f"clean-{number}")
            shared.unpersist()
    return docs
