"""Token ids of whole texts, and texts from token ids, for a byte-level BPE vocabulary.

Most of a corpus is made of frequent words. Their ids are worked out once and
compiled into a minimal transducer, which every task maps into memory. A task
looks up its distinct words there and applies the merge rules to the rest, so
the ids are exact whatever the lexicon holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from docket.llm.bpe import Merges, ragged
from docket.llm.lexicon import Lexicon, compile_lexicon
from docket.llm.storage import Workspace
from docket.llm.words import text_slices

LEXICON_WORDS = 200_000
#: A word must be this frequent in some two megabytes of text to enter the lexicon.
LEXICON_MIN_COUNT = 3
TOKENIZE_BYTES = 2 << 20

#: How the vocabulary's makers split text before merging.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WIDE_GAP = re.compile(r"\s\s")


def split_words(text: str) -> list[str | tuple[str]]:
    """Cut a text where merging never reaches across: before single spaces, or by the full pattern.

    A string stands for a space and that string, which saves a copy of nearly
    every word; a tuple holds a piece just as it is.
    """
    if _WIDE_GAP.search(text):
        return [*zip(_PIECES.findall(text))]
    words: list = text.split(" ")
    words[0] = (words[0],)
    return words


def written(word: str | tuple[str]) -> str:
    """The characters that an entry of ``split_words`` stands for."""
    return " " + word if isinstance(word, str) else word[0]


def _special_splitter(special: dict[str, int]):
    """Cut texts into words, keeping the vocabulary's special strings whole."""
    found = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def cut(text: str) -> list[str | tuple[str]]:
        parts = found.split(text) if special else [text]
        if len(parts) == 1:
            return split_words(text)
        return [word for i, part in enumerate(parts) if part for word in ([(part,)] if i % 2 else split_words(part))]
    return cut


def _pieces(word: str) -> list[str]:
    return [word] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) else _PIECES.findall(word)


class Encoder:
    """Encodes texts with a lexicon of frequent words and the merge rules."""

    def __init__(self, merges: Merges, lexicon: Lexicon | None = None):
        self.merges, self.lexicon = merges, lexicon
        self.cut = _special_splitter(merges.special)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words end to end, and how many each has."""
        raw = [w.encode() for w in words]
        numbers = self.lexicon.find(raw) if self.lexicon else np.full(len(raw), -1)
        counts = np.zeros(len(raw), np.int64)
        special = np.array([i for i, w in enumerate(words) if w in self.merges.special], np.int64)
        numbers[special] = -2
        seen, rest = np.flatnonzero(numbers >= 0), np.flatnonzero(numbers == -1)
        counts[special] = 1
        seen_ids = np.empty(0, np.int64)
        if len(seen):
            seen_ids, counts[seen] = self.lexicon.ids_of(numbers[seen])
        pieces = [_pieces(words[i]) for i in rest.tolist()]
        ids, sizes = self.merges.encode([p.encode() for found in pieces for p in found])
        np.add.at(counts, np.repeat(rest, [len(found) for found in pieces]), sizes)
        starts = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int32)
        out[starts[special]] = [self.merges.special[words[i]] for i in special.tolist()]
        out[ragged(starts[seen], counts[seen])] = seen_ids
        out[ragged(starts[rest], counts[rest])] = ids
        return out, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has."""
        words = [self.cut(text) for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(words))
        ids, counts = self.encode_words([written(word) for word in distinct])
        distinct = dict(zip(distinct, range(len(distinct))))
        starts = np.cumsum(counts) - counts
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        order = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), np.int64, per_text.sum())
        sizes = counts[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(per_text)]
        return ids[ragged(starts[order], sizes)], np.diff(ends, prepend=0)


def frequent_words(docs: DataFrame, text: str, special: dict[str, int], limit: int) -> list[str]:
    """The most frequent words of all texts, ``limit`` at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _special_splitter(special)
        for batch in text_slices(batches, text, TOKENIZE_BYTES):
            words: Counter = Counter()
            for value in batch.column(text).to_pylist():
                words.update(cut(value or ""))
            often = {written(w): n for w, n in words.items() if n >= LEXICON_MIN_COUNT}
            yield pa.RecordBatch.from_arrays([pa.array(list(often), pa.string()), pa.array(often.values(), pa.int64())],
                                             ["word", "n"])
    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counts.where("word != ''").orderBy(F.desc("n"), "word").limit(limit).collect()
            if row.word not in special]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
           lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add the token ids of each whole text as the column ``ids`` (array of int), which replaces one of that name.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON). No begin or
    end tokens are added; a special string inside a text becomes its own token.
    A null text has no ids, like an empty one. All other columns, repeated rows
    and rows without an id pass through.
    """
    spark = docs.sparkSession
    merges = Merges(tokenizer)
    words = frequent_words(docs.withColumn(text, F.col(text).cast("string")), text, merges.special, lexicon_words)
    found, counts = Encoder(merges).encode_words(words)
    entries = {w.encode(): part.tolist() for w, part in zip(words, np.split(found, np.cumsum(counts)[:-1]))} if words else {}
    folder = Workspace(spark, "lexicon").folder
    name = f"lexicon-{folder.rpartition('/')[2]}.npy"
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{name}") as out:
        out.write(compile_lexicon(entries))
    spark.sparkContext.addFile(f"{folder}/{name}")
    shared = spark.sparkContext.broadcast(merges)
    column = F.col(text).cast("string")
    rows = docs.drop(ids).withColumn(ids, column)
    schema = StructType([*rows.schema.fields[:-1], StructField(ids, ArrayType(IntegerType()), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Lexicon(SparkFiles.get(name)))
        for batch in text_slices(batches, ids, TOKENIZE_BYTES):
            values, sizes = encoder.encode([value or "" for value in batch.column(ids).to_pylist()])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            column = pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], batch.schema.names)
    return rows.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for, special tokens included, as the column ``text``.

    Bytes that are no valid UTF-8 become replacement characters. Null or empty
    ids give an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(tokenizer).strings)
    rows = docs.drop(text)
    schema = StructType([*rows.schema.fields, StructField(text, StringType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = shared.value.__getitem__
        for batch in batches:
            texts = []
            for value in batch.column(ids):
                numbers = value.values.to_numpy().tolist() if value.is_valid else []
                texts.append(b"".join(map(string, numbers)).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])
    return rows.mapInArrow(run, schema)
