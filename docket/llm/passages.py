"""Repeated passages of words, found exactly by compressed full-text indexes over shards.

A passage is a window of consecutive words whose sequence also starts anywhere
else. Equal windows hold the same anchor: of the short runs of words inside a
window, the one with the smallest hash. So windows are sharded by their anchor,
and each shard builds an FM-index of the stretches around its anchors and finds
the windows that occur twice by backward search.

Only anchors that occur twice matter. They are counted first and kept in a bit
filter of fixed size, so most of the text never leaves its task; a full filter
lets more through, which costs time and no correctness. Windows around very
frequent anchors are counted with partial sums instead, so no shard has to hold
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.bpe import ragged
from docket.llm.fm_index import FMIndex, repeated_runs
from docket.llm.storage import Workspace
from docket.llm.words import mix, text_slices, word_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 16
#: Anchors that occur this often are kept out of the shards.
FREQUENT = 1000
FILTER_BITS = 1 << 27
SHARD_WORDS = 1 << 20
_K = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class _Stretches:
    """The windows of some texts, in stretches that share an anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, first = word_hashes(texts)
        n, size = len(self.words), 1
        runs = self.words
        while size < ANCHOR_WORDS:  # the hash of twice as many words from that of their halves
            runs = mix(runs[:-size] * _K[0] + runs[size:]) if len(runs) > size else runs[:0]
            size *= 2
        self.runs = runs
        sizes = np.maximum(0, np.diff(first) - window + 1)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        starts = ragged(first[:-1], sizes)
        span = window - ANCHOR_WORDS + 1
        # The smallest hash wins, and of equal ones the leftmost.
        low = (runs & ~np.uint64(0xFFFFFFF)) | (np.arange(len(runs)).astype(np.uint64) & np.uint64(0xFFFFFFF))
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
            width *= 2
        low = np.minimum(low[starts], low[starts + span - width]) if len(starts) else low[:0]
        place = (low & np.uint64(0xFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(self.text, prepend=-1) != 0)) if len(place) else place
        self.text, self.anchor = self.text[new], runs[place[new]]
        self.begin, self.count = starts[new], np.diff(np.append(new, len(place)))
        self.first = first


def _filter_bits(anchors: DataFrame) -> np.ndarray:
    """A bit filter of the anchors in one table: 16 MB, however many there are."""
    place = F.pmod(F.col("anchor"), F.lit(FILTER_BITS))
    rows = (anchors.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}) % 64 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bits.view(np.uint64)


def _in_filter(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    place = anchor.view(np.int64) % FILTER_BITS
    return (bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _count_anchors(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            anchors, n = np.unique(_Stretches(batch.column("text"), window).anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])
    return count


def _stretch_writer(window: int, filters):
    """Stretches around repeated anchors, as word hashes of 32 bits."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = filters.value
        for batch in text_slices(batches, "text"):
            s = _Stretches(batch.column("text"), window)
            take = np.flatnonzero(_in_filter(repeated, s.anchor) & ~_in_filter(frequent, s.anchor))
            sizes = s.count[take] + window - 1
            words = (s.words[ragged(s.begin[take], sizes)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            keys = batch.select(["key_a", "key_b"]).take(pa.array(s.text[take]))
            yield pa.RecordBatch.from_arrays([
                pa.array(s.anchor[take].view(np.int64)), keys.column("key_a"), keys.column("key_b"),
                pa.array((s.begin[take] - s.first[s.text[take]]).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(words))],
                ["anchor", "key_a", "key_b", "begin", "words"])
    return write


def _frequent_stretches(window: int, filters):
    """Stretches around very frequent anchors, as 128-bit hashes of the whole and of each window."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, frequent = filters.value
        for batch in text_slices(batches, "text"):
            s = _Stretches(batch.column("text"), window)
            take = np.flatnonzero(_in_filter(frequent, s.anchor))
            sizes = s.count[take]
            start, first = ragged(s.begin[take], sizes), np.cumsum(sizes) - sizes
            place = (np.arange(len(start)) - np.repeat(first, sizes)).astype(np.uint64)
            whole, each = [], []
            for base in _K[1:3]:
                total = np.zeros(len(start), np.uint64)
                for k in range(0, window, ANCHOR_WORDS):
                    total = mix(total * base + s.runs[start + min(k, window - ANCHOR_WORDS)])
                each.append(pa.array(total.view(np.int64)))
                placed = mix(total + mix(place + base))
                whole.append(pa.array((np.add.reduceat(placed, first) if len(first) else placed).view(np.int64)))
            windows = pa.ListArray.from_arrays(pa.array(np.append(first, len(start)), pa.int32()), pa.StructArray.from_arrays(each, ["a", "b"]))
            keys = batch.select(["key_a", "key_b"]).take(pa.array(s.text[take]))
            yield pa.RecordBatch.from_arrays([*whole, keys.column("key_a"), keys.column("key_b"),
                                              pa.array((s.begin[take] - s.first[s.text[take]]).astype(np.int32)), windows],
                                             ["hash_a", "hash_b", "key_a", "key_b", "begin", "windows"])
    return write


def _frequent_ranges(stretches: DataFrame, window: int, work: Workspace) -> DataFrame:
    """The word ranges of repeated windows around very frequent anchors.

    Equal stretches are counted first, with partial sums. One that occurs twice
    repeats as a whole; only one that occurs once is looked at window by window.
    """
    stretches = work.save(stretches, "frequent")
    kinds = work.save(stretches.groupBy("hash_a", "hash_b").agg(
        F.count("*").alias("n"), F.any_value(F.struct("key_a", "key_b", "begin", "windows")).alias("one")), "frequent-kinds")
    often = (kinds.select("n", F.explode("one.windows").alias("window")).groupBy("window").agg(F.sum("n").alias("n"))
             .where("n > 1").select("window"))
    alone = (kinds.where("n = 1").select("one.key_a", "one.key_b", "one.begin", F.posexplode("one.windows").alias("place", "window"))
             .join(often, "window").select("key_a", "key_b", (F.col("begin") + F.col("place")).alias("low"),
                                           (F.col("begin") + F.col("place") + window).alias("high")))
    copied = stretches.join(kinds.where("n > 1").select("hash_a", "hash_b"), ["hash_a", "hash_b"]).select(
        "key_a", "key_b", F.col("begin").alias("low"), (F.col("begin") + F.size("windows") - 1 + window).alias("high"))
    return alone.unionByName(copied)


def _repeated_in_shard(rows: pa.Table, window: int) -> pa.RecordBatch:
    """The word ranges of repeated windows among stretches that hold all windows of their anchors."""
    words = rows.column("words").combine_chunks()
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    flat = words.flatten().to_numpy().view(np.uint32)
    anchor = rows.column("anchor").to_numpy().view(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(flat), dtype=np.int64) - np.repeat(first, sizes)
    hashed = np.add.reduceat(mix(flat.astype(np.uint64) * _K[3] + mix(place.astype(np.uint64) + _K[1])), first)
    _, one, same, copies = np.unique(mix(hashed) ^ anchor, return_index=True, return_inverse=True, return_counts=True)
    row = np.flatnonzero(copies[same] > 1)
    low = np.zeros(len(row), np.int64)
    high = sizes[row] - window
    # A stretch that occurs once may still share some windows with others of its anchor.
    kinds = np.unique(anchor[one], return_counts=True)
    shared = one[np.isin(anchor[one], kinds[0][kinds[1] > 1])]
    if len(shared):
        lengths = sizes[shared]
        _, numbers = np.unique(flat[ragged(first[shared], lengths)], return_inverse=True)
        text = np.zeros(lengths.sum() + len(shared), np.int64)
        begin = np.cumsum(lengths + 1) - lengths - 1
        text[ragged(begin, lengths)] = numbers.ravel() + 1
        alone = np.flatnonzero(copies[same[shared]] == 1)
        which, a, b = repeated_runs(FMIndex(text, int(lengths.max()) + 1), text, begin[alone], (begin + lengths)[alone], window)
        row = np.concatenate([row, shared[alone[which]]])
        low, high = np.concatenate([low, a - begin[alone[which]]]), np.concatenate([high, b - begin[alone[which]]])
    at = rows.column("begin").to_numpy()[row]
    keys = rows.select(["key_a", "key_b"]).take(pa.array(row)).combine_chunks()
    return pa.RecordBatch.from_arrays([
        *(c.combine_chunks() for c in keys.columns), pa.array((at + low).astype(np.int32)), pa.array((at + high + window).astype(np.int32))],
        ["key_a", "key_b", "low", "high"])


def _shard_reader(window: int):
    """Index runs of whole anchors of about SHARD_WORDS words; rows come sorted by anchor."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(len(b.column("words").flatten()) for b in held) >= SHARD_WORDS:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))
                if cut:
                    yield _repeated_in_shard(table.slice(0, cut), window)
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield _repeated_in_shard(pa.Table.from_batches(held), window)
    return read


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        out: list[tuple[str, int, int]] = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges")):
            words = (text or "").encode().split()
            if ranges.is_valid:
                low, high = (ranges.values.field(k).to_numpy() for k in ("low", "high"))
                cover = np.cumsum(np.bincount(low, minlength=len(words) + 1) - np.bincount(high, minlength=len(words) + 1))
                kept = [words[i] for i in np.flatnonzero(cover[:len(words)] == 0)]
            else:
                kept = words
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        texts, n_words, n_removed = zip(*out)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                                          pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, frequent: int = FREQUENT) -> DataFrame:
    """Remove every word covered by a window of words that also starts anywhere else.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``. ``window`` is at least 16. Anchors
    that occur ``frequent`` times or more are counted with partial sums.
    All occurrences go, the first included, and windows are judged on the input.
    A null text has no words. Repeated rows are copies of each other, so their
    windows repeat.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumns({"key_a": F.xxhash64("doc_id", "text"), "key_b": F.xxhash64(F.lit(1), "text", "doc_id")})
    keyed = texts.drop("doc_id")
    anchors = work.save(texts.select("text").mapInArrow(_count_anchors(window), "anchor long, n long")
                        .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "anchors")
    filters = spark.sparkContext.broadcast((_filter_bits(anchors), _filter_bits(anchors.where(F.col("n") >= frequent))))

    keys = "key_a long, key_b long"
    stretches = keyed.mapInArrow(_stretch_writer(window, filters), f"anchor long, {keys}, begin int, words array<int>")
    ranges = (stretches.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_shard_reader(window), f"{keys}, low int, high int"))
    frequent_rows = keyed.mapInArrow(_frequent_stretches(window, filters),
                                     f"hash_a long, hash_b long, {keys}, begin int, windows array<struct<a:bigint,b:bigint>>")
    ranges = ranges.unionByName(_frequent_ranges(frequent_rows, window, work))
    by_text = work.save(ranges.distinct().groupBy("key_a", "key_b").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "ranges")
    return (texts.join(by_text.hint("merge"), ["key_a", "key_b"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(_keep_words, "doc_id long, text string, n_words long, n_removed long"))
