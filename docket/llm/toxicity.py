"""Toxicity of whole texts: a weighted lexicon, matched by Aho-Corasick on folded text.

Folding lower-cases, turns look-alike letters of other alphabets and digits
used as letters into plain ones, and separates words by single spaces. The
lexicon holds words and word stems with the log odds of meeting them in toxic
texts. Exception phrases, a lexicon word with the word after it, cancel a
match. The summed weight, also in relation to the text's length, gives the
probability through a fitted logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docket.llm.storage import Workspace
from docket.llm.words import mix, shingle_hashes, text_slices, word_hashes

#: Labelled texts of each label that the lexicon and its curve are fitted on, at most.
SAMPLE_TEXTS = 4000
LEXICON_SIZE = 5000
STEM_LETTERS = range(4, 9)
#: An entry must occur in this many toxic texts of the sample and in this share of them, so that words which only
#: copies of one text have in common stay out, and it must have at least this log odds ratio.
MIN_TEXTS = 4
MIN_SHARE = 0.01
MIN_WEIGHT = 2.5

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOK_ALIKES = ("авекмнорстухіјѕԁԛԝһαεικνορτυχ",
                "abekmhopctyxijsdqwhaeikvoptux")
#: Digits and signs written for letters.
_DIGITS = ("013457@$", "oieastas")


class _Folding(dict):
    """A table for ``str.translate``: look-alikes and digits to letters, other signs to spaces."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 32
        return self[code]


def _folding() -> _Folding:
    return _Folding({ord(a): ord(b) for signs, letters in (_LOOK_ALIKES, _DIGITS) for a, b in zip(signs, letters)})


def fold(text: str, table: _Folding) -> str:
    """Words of plain lower-case letters, with a space before and after each."""
    return f" {text.lower().translate(table)} "


class Lexicon:
    """Weights of stems (" stem") and words (" word "), exception phrases and the logistic curve."""

    def __init__(self, weights: dict[str, float], exceptions: frozenset[str] = frozenset(),
                 curve: tuple[float, ...] = (-3.0, 1.0, 0.0)):
        self.weights, self.exceptions, self.curve = weights, exceptions, curve

    def scorer(self):
        """A function from folded text to (summed weight, words, phrases that matched)."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        if self.weights:
            found.make_automaton()

        def score(text: str) -> tuple[float, int, list[str]]:
            best: dict[int, float] = {}
            for end, (size, weight) in found.iter(text) if self.weights else ():
                start = end - size + 1
                best[start] = max(weight, best.get(start, 0.0))
            total, phrases = 0.0, []
            for start, weight in best.items():
                phrase = " ".join(text[start + 1:start + 200].split(None, 2)[:2])
                phrases.append(phrase)
                if phrase not in self.exceptions:
                    total += weight
            return total, text.count(" ") - 1, phrases
        return score

    def probability(self, total: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(total, words) @ np.array(self.curve), -30, 30)))


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / np.maximum(words, 1))], axis=1)


def _entries(text: str) -> set[str]:
    """The stems and whole words of a folded text, as they stand in the lexicon."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 1} | {f" {w[:k]}" for w in words for k in STEM_LETTERS if len(w) >= k}


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _folding()
    for batch in text_slices(batches, "text"):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update(_entries(fold(text, table)))
        entries = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
            pa.array([c[e] for e in entries], pa.int64()) for c in counts)], ["entry", "clean", "toxic"])


def _choose(rows: list, n_clean: int, n_toxic: int) -> dict[str, float]:
    """Weights of the entries worth keeping: a longer one only if it says more than its stem."""
    odds = {r.entry: math.log((r.toxic + 0.5) / (n_toxic + 1)) - math.log((r.clean + 0.5) / (n_clean + 1)) for r in rows}
    kept: dict[str, float] = {}
    for entry in sorted(odds, key=lambda e: (len(e), e)):
        stems = [kept[entry[:k + 1]] for k in STEM_LETTERS if k + 1 < len(entry) and entry[:k + 1] in kept]
        if odds[entry] >= MIN_WEIGHT and odds[entry] > max(stems, default=0.0) + 1:
            kept[entry] = odds[entry]
    return kept


def _fit_curve(total: np.ndarray, words: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small penalty."""
    x, curve = _features(total, words), np.zeros(3)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 0.01 * curve
        curve += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return tuple(curve.tolist())


def _learn_weights(sample: DataFrame) -> dict[str, float]:
    """Count in how many toxic and clean texts each stem and word occurs, and weigh the telling ones."""
    seen = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = seen.get(0, 0), seen.get(1, 0)
    odds = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (sample.select("text", "label").mapInArrow(_count_entries, "entry string, clean long, toxic long")
             .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * toxic)).where(odds > math.exp(MIN_WEIGHT))
             .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "entry").limit(LEXICON_SIZE).collect())
    return _choose(found, clean, toxic)


def _add_origin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of three words in a row, which most copies of a text share."""
    for batch in text_slices(batches, "text"):
        runs, owner = shingle_hashes(*word_hashes(batch.column("text"), fold_case=True), 3)
        lowest = np.zeros(batch.num_rows, np.uint64)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(first):
            lowest[owner[first]] = np.minimum.reduceat(runs, first)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mix(lowest).view(np.int64))], ["text", "label", "origin"])


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Lexicon:
    """Learn a lexicon from at most about ``sample_texts`` documents per label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0). One half of the sample is scored with weights from the
    other, which gives exception phrases and the curve; the final weights are
    from all of it. Of texts that are copies of each other about one counts. Rows with a null id, text or label are left
    out. Without toxic or clean rows the lexicon is empty and every text scores
    low.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    rows = (labels.where("doc_id is not null and toxic in (0, 1)")
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")).distinct())
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return Lexicon({})
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("label") == 1, min(1.0, sample_texts / counts[1])).otherwise(min(1.0, sample_texts / counts[0]))
    drawn = rows.where(draw < share).limit(3 * sample_texts)  # a bound on what is broadcast
    sample = work.save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
                       .join(F.broadcast(drawn), "doc_id").select("text", "label")
                       .mapInArrow(_add_origin, "text string, label int, origin long").dropDuplicates(["origin", "label"])
                       .withColumn("half", F.pmod("origin", F.lit(2))), "sample")
    first, second = sample.where("half = 0"), sample.where("half = 1")
    weights = _learn_weights(first)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, table = Lexicon(weights).scorer(), _folding()
        for batch in text_slices(batches, "text"):
            totals, words, phrases = zip(*(score(fold(text, table)) for text in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(totals), pa.array(words, pa.int64()),
                                              pa.array(phrases, pa.list_(pa.string()))], ["label", "total", "words", "phrases"])

    measured = work.save(second.select("text", "label").mapInArrow(
        measure, "label int, total double, words long, phrases array<string>"), "measured")
    phrases = (measured.select("label", F.explode(F.array_distinct("phrases")).alias("phrase")).groupBy("phrase")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic = 0 and n >= 3")
               .orderBy(F.desc("n"), "phrase").limit(LEXICON_SIZE))
    exceptions = frozenset(r.phrase for r in phrases.collect())
    table = measured.select("label", "total", "words").toArrow()
    label, total, words = (table.column(c).to_numpy().astype(float) for c in ("label", "total", "words"))
    weights = _learn_weights(sample)
    if not len(label):
        return Lexicon(weights, exceptions)
    sizes = {k: max(1, (label == k).sum()) for k in (0, 1)}
    weight = np.where(label == 1, counts[1] / sizes[1], counts[0] / sizes[0]) / sum(counts.values()) * len(label)
    return Lexicon(weights, exceptions, _fit_curve(total, words, label, weight))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic as the column ``score``, which replaces one of that name.

    A null text scores like an empty one. All other columns and repeated rows
    pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    rows = docs.drop(score).withColumn(score, F.coalesce(F.col(text).cast("string"), F.lit("")))
    schema = StructType([*rows.schema.fields[:-1], StructField(score, DoubleType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, table = shared.value, _folding()
        measure = lexicon.scorer()
        for batch in text_slices(batches, score):
            found = [measure(fold(value, table))[:2] for value in batch.column(score).to_pylist()]
            total, words = np.array(found, float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lexicon.probability(total, words))],
                                             batch.schema.names)
    return rows.mapInArrow(run, schema)
