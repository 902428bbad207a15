"""Token counts of whole texts for a lower-casing BPE vocabulary with word ends.

Many words are tokens of their own. Whether a vocabulary string encodes alone
as one token is proved once by merging it; words among these count one each
without any merging, and only the rest are merged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docket.llm.bpe import Merges
from docket.llm.words import text_slices

COUNT_BYTES = 8 << 20

#: How the vocabulary's makers split normalised text; white space is dropped.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Separators that Python's split() takes for white space and the vocabulary's makers do not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


def whole_tokens(merges: Merges) -> frozenset[str]:
    """The words that encode as a single token, each proved by merging it."""
    words = [merges.strings[number] for number in sorted(merges.ends_word) if merges.strings[number]]
    _, counts = merges.encode(words)
    found = set()
    for word, n in zip(words, counts.tolist()):
        text = word.decode("utf-8", "ignore")
        if n == 1 and text.encode() == word and _PIECES.findall(text) == [text]:
            found.add(text)
    return frozenset(found)


def normalise(text: str) -> str:
    """Compose characters and lower-case each by itself, so a final sigma stays a plain one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class TokenCounter:
    def __init__(self, merges: Merges, whole: frozenset[str]):
        self.merges, self.whole = merges, whole
        self.special = re.compile("|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))))

    def _count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each distinct word: one for a whole token, merged otherwise."""
        counts = np.fromiter(map(self.whole.__contains__, words), np.int64, len(words))
        rest = np.flatnonzero(counts == 0)
        pieces = [[words[i]] if words[i].isalpha() else _PIECES.findall(words[i]) for i in rest.tolist()]
        owner = np.repeat(rest, [len(found) for found in pieces])
        flat = [p for found in pieces for p in found]
        known = np.fromiter(map(self.whole.__contains__, flat), bool, len(flat))
        np.add.at(counts, owner[known], 1)
        _, sizes = self.merges.encode([p.encode() for p, k in zip(flat, known) if not k])
        np.add.at(counts, owner[~known], sizes)
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        out = np.zeros(len(texts), np.int64)
        words: list[list[str]] = []
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.merges.special else [text]
            out[i] = len(parts) - 1
            found = [normalise(part) for part in parts]
            words.append([w for part in found for w in (_PIECES.findall(part) if _NOT_SPACE.search(part) else part.split())])
        distinct = dict.fromkeys(chain.from_iterable(words))
        counts = self._count_words(list(distinct))
        distinct = dict(zip(distinct, range(len(distinct))))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        ends = np.concatenate([[0], np.cumsum(counts[order])])[np.cumsum(sizes)]
        return out + np.diff(ends, prepend=0)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as the column ``count``, which replaces one of that name.

    ``tokenizer`` is the path of the vocabulary (JSON). Begin and end tokens
    are not counted; a special string inside a text counts one. A null text has
    no tokens, like an empty one. All other columns and repeated rows pass
    through.
    """
    merges = Merges(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((merges, whole_tokens(merges)))
    rows = docs.drop(count).withColumn(count, F.col(text).cast("string"))
    schema = StructType([*rows.schema.fields[:-1], StructField(count, LongType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in text_slices(batches, count, COUNT_BYTES):
            found = counter.count([value or "" for value in batch.column(count).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], batch.schema.names)
    return rows.mapInArrow(run, schema)
