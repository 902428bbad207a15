"""Spelling variants: words that one letter more, less or changed turns into a more frequent word.

Two words are one edit apart exactly when their common start and common end
together reach the longer word's length less one. That is tested densely: the
words of a block are laid out as matrices of code points, padded on the right
to compare their starts and on the left to compare their ends, and the block is compared
with itself shifted by one row, by two rows and so on.

An edit changes one quarter of a word at most. So a word goes to one block for each
quarter, together with all words that agree in the other three, and two words
that are one edit apart always meet in a block. A block holds as many words as
there are fillings of one quarter, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.storage import Workspace

#: Shorter words have too many neighbours for one edit to mean a misspelling.
MIN_LETTERS = 5
#: Rarer words are mostly noise.
MIN_COUNT = 3
#: A variant's standard form is at least this many times as frequent.
FORM_RATIO = 2
QUARTERS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MATRIX_CELLS = 1 << 21


def words_of(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every occurrence of a word of some length, as ``doc_id`` and ``word``.

    Words are unbroken runs of letters A to Z and U+00C0 to U+00FF; only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _UPPER, _LOWER),
                                F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _near_in_blocks(rows: pa.Table) -> pa.RecordBatch:
    """The pairs of words one edit apart within each block; rows come sorted by block."""
    points = np.array(rows.column("word").to_pylist())
    sizes = np.char.str_len(points)
    starts = points.view(np.uint32).reshape(len(points), -1)
    column = np.arange(starts.shape[1])[None, :]
    ends = np.where(column < sizes[:, None], np.take_along_axis(starts, np.maximum(sizes[:, None] - 1 - column, 0), 1), 0)
    size, low, high, block, n = (rows.column(c).to_numpy() for c in ("size", "low", "high", "block", "n"))
    last = np.append(np.flatnonzero((np.diff(block) != 0) | (np.diff(size) != 0)) + 1, len(block))
    stop = last[np.searchsorted(last, np.arange(len(block)), side="right")]
    at, step, found = np.arange(len(block)), 0, []
    while len(at):
        step += 1
        at = at[at + step < stop[at]]
        to = at + step
        start = np.argmin(starts[at] == starts[to], axis=1)
        end = np.argmin(ends[at] == ends[to], axis=1)
        near = (start + end >= np.maximum(sizes[at], sizes[to]) - 1) & (np.minimum(sizes[at], sizes[to]) == size[at])
        # A doubled letter fits several quarters; the pair counts in one.
        near &= (low[at] <= start) & ((start < high[at]) | (high[at] == size[at]))
        found.append(np.stack([at[near], to[near]]))
    one, other = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    word, near_word = np.concatenate([one, other]), np.concatenate([other, one])
    return pa.RecordBatch.from_arrays([pa.array(points[word].tolist(), pa.string()), pa.array(points[near_word].tolist(), pa.string()),
                                       pa.array(n[near_word])], ["word", "near", "near_n"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole blocks, about as many at a time as fill a matrix of fixed size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) * (batch.column("size")[-1].as_py() + 1) >= _MATRIX_CELLS:
            table = pa.Table.from_batches(held)
            size, block = table.column("size").to_numpy(), table.column("block").to_numpy()
            cut = int(np.flatnonzero((size != size[-1]) | (block != block[-1])).max(initial=-1)) + 1
            if cut:
                yield _near_in_blocks(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield _near_in_blocks(pa.Table.from_batches(held))


def _near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """Each word with each word one edit apart, and how often that one occurs."""
    # A word meets words of its own length and longer ones under its own length, shorter ones under theirs.
    sized = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
             .where(F.col("size") >= min_letters)
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1))).alias("quarter")))
    placed = sized.withColumns({"low": F.floor(F.col("size") * F.col("quarter") / QUARTERS).cast("int"),
                                "high": F.floor(F.col("size") * (F.col("quarter") + 1) / QUARTERS).cast("int")})
    before = F.substring("word", F.lit(1), F.col("low"))
    after = F.substring("word", F.length("word") - F.col("size") + F.col("high") + 1, F.col("size"))
    return (placed.withColumn("block", F.xxhash64("size", "quarter", before, after)).drop("quarter")
            .repartition("block").sortWithinPartitions("size", "block")
            .mapInArrow(_compare_blocks, "word string, near string, near_n long"))


def _last_forms(forms: DataFrame, work: Workspace) -> DataFrame:
    """The word at the end of each chain of forms.

    Every round doubles the steps taken. A form is more frequent than its
    variant by a fixed ratio, so chains are short and have no circles.
    """
    roots, number = work.save(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        number += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.save(roots.join(onward, "root", "left"), f"roots-{number}")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The standard spelling of every word that is frequent enough.

    Takes one row per occurrence with the column ``word``; other columns are
    ignored, and so are null words, words of fewer than ``min_letters`` letters and words that
    occur fewer than ``min_count`` times. Returns one row per distinct word:
    ``word``; ``n``, its occurrences; ``n_near``, how many other words are one
    edit apart; ``form``, the most frequent of these (the first in code-point order if
    several are) if it occurs at least twice as often, else null; ``form_n``, how often the form
    occurs; ``root``, where the chain of forms ends, which is the word itself without a form.
    """
    work = Workspace(occurrences.sparkSession, "spellings")
    words = work.save(occurrences.select(F.col("word").cast("string").alias("word")).where(F.length("word") >= min_letters)
                      .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = _near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    variants = work.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")), "variants")
    roots = _last_forms(variants.where("form is not null"), work)
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
