"""Phrases whose words occur together more often than chance, mined with stripes.

A stripe is the counter of what follows one prefix: next word to occurrences.
Tasks build stripes of their texts, and stripes of one prefix are merged by adding
them element by element. Merged stripes give all that is needed: the
prefixes extended by each frequent next word, the totals of these as prefixes of longer
phrases, and the greatest counts among extensions, which tell whether a phrase is
only a part of a longer one.

Texts are first written as runs of word keys that leave out rare words, and every round reads
these. Prefixes grow by one word per round. A phrase is only frequent if the phrases
without its first and without its last word are, so a round skips whatever
the round before found rare. Most pairs of a frequent prefix and a frequent word are still rare.
So a round first counts all pairs in hashed places, where a pair shares its place with few others, and
builds stripes only of pairs whose place is frequent. Such a count is never too small, so no phrase is lost.
Known prefixes and frequent places are kept in bit filters of fixed size.
Nearly every task meets nearly every frequent phrase, so each sends about as many stripes as there are such prefixes.
Stripes are therefore built by one task per core, however many pieces the texts are stored in.
The stripe of a very frequent prefix is cut into parts by next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docket.llm.bit_filter import FILTER_BITS, filter_of, in_filter
from docket.llm.storage import Workspace
from docket.llm.words import mix, text_slices, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
#: A phrase goes if a longer one holds it in this share of its occurrences, in percent.
SUBSUMED_PCT = 100
PHRASES_PER_LANGUAGE = 2000
UNDETERMINED = "und"
#: Prefixes that occur this often have their stripes cut into parts.
FREQUENT = 1 << 16
PARTS = 64
BLOCK_BYTES = 1 << 22
#: A task adds up this many pairs of prefix and next word before it sends their places or stripes.
HELD_ENTRIES = 1 << 20
#: A row of word keys ends with the first stretch that reaches this many.
RUN_WORDS = 256
#: Hashed places are counted in shards of this many.
SHARD_PLACES = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_K = np.uint64(0x9E3779B97F4A7C15)
_STRIPE = "prefix long, part int, next array<long>, n array<long>"


def _pieces(docs: DataFrame) -> DataFrame:
    """The stretches of text between marks and line ends, with their language."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    return docs.select(lang.alias("lang"), F.explode(F.split(F.col("text").cast("string"), r"[.,;:!?\x0A-\x0D]")).alias("text"))


def _keyed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the key of each word in its language."""
    for batch in batches:
        key = mix(word_hashes(batch.column("phrase"), fold_case=True)[0] ^ batch.column("lang_key").to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), batch.column("n"), pa.array(key.view(np.int64))],
                                         ["lang", "phrase", "n", "key"])


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _share(spark: SparkSession, *filters: np.ndarray) -> Broadcast:
    """Send filters to the tasks compressed, as most of their bits are zero."""
    return spark.sparkContext.broadcast([pa.compress(bits.tobytes(), "zstd", asbytes=True) for bits in filters])


def _received(shared: Broadcast) -> list[np.ndarray]:
    """The filters as sent."""
    return [np.frombuffer(pa.decompress(bits, FILTER_BITS // 8, "zstd"), np.uint64) for bits in shared.value]


def _run_writer(shared: Broadcast):
    """Write stretches of text as word keys, with a zero for rare words and after each stretch."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, = _received(shared)
        for texts in text_slices(batches, "text"):
            words, first = word_hashes(texts.column("text"), fold_case=True)
            keys = mix(words ^ np.repeat(texts.column("lang_key").to_numpy().view(np.uint64), np.diff(first)))
            keys[~in_filter(frequent, keys)] = 0
            run = np.insert(keys, first[1:], 0)
            said = run != 0
            run = run[said | np.append(False, said[:-1])]
            if len(run):
                ends = np.flatnonzero(run == 0) + 1
                last = np.searchsorted(ends, np.arange(RUN_WORDS, len(run) + RUN_WORDS, RUN_WORDS))
                bounds = np.append(0, ends[np.unique(np.minimum(last, len(ends) - 1))])
                yield pa.RecordBatch.from_arrays([_binaries(run, bounds)], ["run"])
    return write


def _extensions(runs: pa.Array, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place where two frequent phrases of ``length`` words overlap in all but one: the first, the next word, and both as one phrase."""
    words = np.frombuffer(b"".join(runs.to_pylist()), np.uint64)
    following = np.append(words, np.zeros(length, np.uint64))
    keys, known = words, words != 0
    for step in range(1, length):
        word = following[step:step + len(words)]
        keys, known = mix(keys * _K + word), known & (word != 0)
    known &= in_filter(frequent, keys)
    at = np.flatnonzero(known[:-1] & known[1:])
    prefix, word = keys[at], following[at + length]
    return prefix, word, mix(prefix * _K + word)


def _place_builder(length: int, min_count: int, shared: Broadcast):
    """Hash the extensions of frequent prefixes to places, each named as often as it was met, up to ``min_count``."""
    def placed(held: list[np.ndarray]) -> pa.RecordBatch:
        places, n = np.unique(np.concatenate(held), return_counts=True)
        places = np.repeat(places, np.minimum(n, min_count))
        shards, first = np.unique(places // SHARD_PLACES, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), _binaries((places % SHARD_PLACES).astype(np.uint16), np.append(first, len(places)))],
                                          ["shard", "places"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, = _received(shared)
        held: list[np.ndarray] = []
        for runs in text_slices(batches, "run"):
            held.append((_extensions(runs.column("run"), length, frequent)[2] % np.uint64(FILTER_BITS)).astype(np.int32))
            if sum(map(len, held)) >= HELD_ENTRIES:
                yield placed(held)
                held = []
        if held:
            yield placed(held)
    return build


def _place_counter(min_count: int):
    """Count the places of each shard, which come sorted, and return the frequent ones."""
    def frequent(shard: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n >= min_count) + shard * SHARD_PLACES, pa.int64())], ["place"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n = None, np.zeros(SHARD_PLACES, np.int64)
        for batch in batches:
            for shard, places in zip(batch.column("shard").to_pylist(), batch.column("places").to_pylist()):
                if shard != current:
                    if current is not None:
                        yield frequent(current, n)
                    current, n = shard, np.zeros(SHARD_PLACES, np.int64)
                np.add.at(n, np.frombuffer(places, np.uint16), 1)
        if current is not None:
            yield frequent(current, n)
    return count


def _summed(prefix: np.ndarray, part: np.ndarray, following: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Stripes with one entry per next word, sorted by prefix and part."""
    order = np.lexsort((following, part, prefix.view(np.int64)))
    prefix, part, following, n = prefix[order], part[order], following[order], n[order]
    stripe = np.flatnonzero((np.diff(prefix) != 0) | (np.diff(part) != 0)) + 1
    entry = np.union1d(stripe, np.flatnonzero(np.diff(following)) + 1)
    stripe, entry = (np.append(0, x)[:len(prefix)].astype(np.int64) for x in (stripe, entry))
    bounds = pa.array(np.append(np.searchsorted(entry, stripe), len(entry)), pa.int32())
    sums = np.add.reduceat(n, entry) if len(n) else n
    return pa.RecordBatch.from_arrays([
        pa.array(prefix[stripe].view(np.int64)), pa.array(part[stripe], pa.int32()),
        pa.ListArray.from_arrays(bounds, pa.array(following[entry].view(np.int64))), pa.ListArray.from_arrays(bounds, pa.array(sums))],
        ["prefix", "part", "next", "n"])


def _entries(stripes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The prefix, part, next word and count of each entry."""
    following, n = (stripes.column(c).combine_chunks() for c in ("next", "n"))
    sizes = following.value_lengths().to_numpy()
    return (np.repeat(stripes.column("prefix").to_numpy().view(np.uint64), sizes), np.repeat(stripes.column("part").to_numpy(), sizes),
            following.flatten().to_numpy().view(np.uint64), n.flatten().to_numpy())


def _stripe_builder(length: int, shared: Broadcast):
    """Count the words that follow each frequent prefix of ``length`` words, where both may be a frequent phrase."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, very_frequent, likely = _received(shared)
        held: list[tuple[np.ndarray, ...]] = []
        for runs in text_slices(batches, "run"):
            prefix, following, both = _extensions(runs.column("run"), length, frequent)
            kept = in_filter(likely, both)
            prefix, following = prefix[kept], following[kept]
            part = np.where(in_filter(very_frequent, prefix), following % np.uint64(PARTS), np.uint64(0)).astype(np.int32)
            held.append((prefix, part, following, np.ones(len(prefix), np.int64)))
            if sum(len(entries[0]) for entries in held) >= HELD_ENTRIES:
                stripes = _summed(*map(np.concatenate, zip(*held)))
                held = [_entries(pa.Table.from_batches([stripes]))]
                if len(held[0][0]) >= HELD_ENTRIES // 2:
                    yield stripes
                    held = []
        if held:
            yield _summed(*map(np.concatenate, zip(*held)))
    return build


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold some megabytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _stripe_merger(min_count: int):
    """Add up the stripes of each prefix, which come sorted, and return their frequent extensions."""
    def finished(stripes: pa.RecordBatch) -> pa.RecordBatch:
        prefix, _, following, n = _entries(pa.Table.from_batches([stripes]))
        sizes = stripes.column("next").value_lengths().to_numpy()
        first = np.cumsum(sizes) - sizes
        frequent = n >= min_count
        bounds = np.append(0, np.cumsum(np.add.reduceat(frequent, first, dtype=np.int64) if len(first) else sizes))
        key = mix(prefix * _K + following)[frequent]
        found = pa.StructArray.from_arrays([pa.array(following[frequent].view(np.int64)), pa.array(key.view(np.int64)), pa.array(n[frequent])],
                                           ["word", "key", "n"])
        return pa.RecordBatch.from_arrays([stripes.column("prefix"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)],
                                          ["prefix", "extensions"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in _blocks(b for b in batches if b.num_rows):
            held = _summed(*_entries(pa.concat_tables([pa.Table.from_batches([held]), block]) if held else block))
            # The last stripe may go on in the next block.
            yield finished(held.slice(0, held.num_rows - 1))
            held = held.slice(held.num_rows - 1)
        if held:
            yield finished(held)
    return merge


def _likely(runs: DataFrame, length: int, min_count: int, frequent: np.ndarray) -> np.ndarray:
    """A filter of the frequent extensions of frequent phrases of ``length`` words, which few others pass."""
    shared = _share(runs.sparkSession, frequent)
    places = (runs.mapInArrow(_place_builder(length, min_count, shared), "shard int, places binary")
              .repartition("shard").sortWithinPartitions("shard").mapInArrow(_place_counter(min_count), "place long"))
    likely = filter_of(places, "place")
    shared.destroy()
    return likely


def _stripes(runs: DataFrame, known: DataFrame, length: int, min_count: int) -> tuple[DataFrame, Broadcast]:
    """The stripes that tasks send for the known phrases of ``length`` words, and the filters that they need until then."""
    frequent = filter_of(known, "key")
    shared = _share(runs.sparkSession, frequent, filter_of(known.where(F.col("n") >= FREQUENT), "key"), _likely(runs, length, min_count, frequent))
    cores = runs.sparkSession.sparkContext.defaultParallelism
    return runs.coalesce(cores).mapInArrow(_stripe_builder(length, shared), _STRIPE), shared


def _runs(pieces: DataFrame, words: DataFrame, work: Workspace) -> DataFrame:
    """The texts as keys of their frequent words."""
    shared = _share(work.spark, filter_of(words, "key"))
    runs = work.save(pieces.select(F.xxhash64("lang").alias("lang_key"), "text").mapInArrow(_run_writer(shared), "run binary"), "runs")
    shared.destroy()
    return runs


def _extended(stripes: DataFrame, known: DataFrame, words: DataFrame) -> DataFrame:
    """The frequent extensions of known phrases, with the counts of all phrases that they begin and end with."""
    begun = (stripes.select("prefix", F.explode("extensions").alias("next"))
             .join(known.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("start"), "firsts"), "prefix")
             .select("lang", "start", "firsts", F.col("next.word").alias("word"), F.col("next.key").alias("key"), F.col("next.n").alias("n")))
    named = begun.join(words.select(F.col("key").alias("word"), F.col("phrase").alias("last")), "word").withColumn(
        "phrase", F.concat_ws(" ", "start", "last"))
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    ends = known.select("lang", F.col("phrase").alias("rest"), "lasts")
    return named.withColumn("rest", rest).join(ends, ["lang", "rest"]).select(
        "lang", "phrase", "start", "rest", "key", "n", F.concat("firsts", F.array("n")).alias("firsts"),
        F.concat("lasts", F.array("n")).alias("lasts"))


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The cut of each phrase that explains it best as a chance meeting of its two sides."""
    size = F.size("firsts")
    cuts = phrases.join(F.broadcast(totals), "lang").select(
        "lang", "phrase", "start", "rest", F.col("n").alias("a"), F.col("total").alias("n"),
        F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
            k.alias("k"), F.element_at("firsts", k).alias("l"), F.element_at("lasts", size - k).alias("r")))).alias("cut"))
    # Products of counts pass 64 bits.
    score = F.expr("(1000BD * a * cast(n as decimal(18, 0))) div (cast(cut.l as decimal(18, 0)) * cast(cut.r as decimal(18, 0)))")
    best = F.min(F.struct(score.alias("score"), F.col("cut.k").alias("k"), F.col("cut.l").alias("l"), F.col("cut.r").alias("r")))
    return (cuts.groupBy("lang", "phrase", "start", "rest", "a", "n").agg(best.alias("best"))
            .select("lang", "phrase", "start", "rest", "a", "best.l", "best.r", "n", "best.score"))


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, subsumed_pct: int = SUBSUMED_PCT,
                 per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Takes ``lang`` and ``text``; other columns are ignored. A null text has no words, and a null
    language counts as ``und``. Words are separated by spaces and tabs, phrases
    do not reach over marks or line ends, and A-Z count as a-z. A candidate has two to ``max_words`` words and
    occurs at least ``min_count`` times. With ``a`` its occurrences, ``n`` all words of the
    language, and ``l`` and ``r`` the occurrences of its two sides when cut in two, its score is a n / (l r)
    in thousandths, rounded down, at the cut where that is least. Candidates that occur
    within one longer candidate in ``subsumed_pct`` of cases are dropped.

    Returns the first ``per_language`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``. Repeated rows count as often as they occur.
    """
    work = Workspace(docs.sparkSession, "phrases")
    pieces = _pieces(docs)
    lowered = F.translate("text", _UPPER, _LOWER)
    counts = work.save(pieces.select("lang", F.explode(F.split(lowered, r"[ \t]+")).alias("phrase")).where("phrase != ''")
                       .groupBy("lang", "phrase").agg(F.count("*").alias("n")), "counts")
    totals = work.save(counts.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    words = work.save(counts.where(F.col("n") >= min_count).withColumn("lang_key", F.xxhash64("lang"))
                      .mapInArrow(_keyed_words, "lang string, phrase string, n long, key long"), "words")
    runs = _runs(pieces, words, work)

    known = words.select("lang", "phrase", "key", "n", F.array("n").alias("firsts"), F.array("n").alias("lasts"))
    found = None
    for length in range(1, max_words):
        sent, shared = _stripes(runs, known, length, min_count)
        stripes = work.save(sent.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
                            .mapInArrow(_stripe_merger(min_count), "prefix long, extensions array<struct<word: long, key: long, n: long>>")
                            .where("size(extensions) > 0"), f"stripes-{length}")
        shared.destroy()
        known = work.save(_extended(stripes, known, words), f"phrases-{length + 1}")
        found = known if found is None else found.unionByName(known)

    longest = (found.select("lang", F.explode(F.array("start", "rest")).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("longest")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (_scored(found, totals).join(longest, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longest") < subsumed_pct * F.col("a"), F.lit(True)))
            .withColumn("rank", place).where(F.col("rank") <= per_language)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
