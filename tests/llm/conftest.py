"""Small corpora for the operators' tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, row int, score string, bucket int, doc string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a table of documents whose other columns have names that operators use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "xx", "a", 1, "b", 2, "c") for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, tied and very long texts, and rows without an id."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(4000)]
    long = " ".join(rng.choice(words) for _ in range(60_000))
    said = " ".join(words[:60])
    return [(1, None), (2, ""), (3, " \n\t "), (4, said), (4, said), (5, said), (6, "one"), (None, "no id here"),
            (None, None), (7, long), (8, "x" * 300_000), (9, "Ünï çødé 日本語 \x1c\n\n  two  gaps"), (10, said + " more")]
