"""Token ids, decoding, token counts and the word transducer against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from docket.llm.lexicon import Lexicon, compile_lexicon
from docket.llm.token_counts import count_tokens
from docket.llm.tokenize import decode, encode

SIGNS = list("ab '\n\t .,1é<|>sΣİ½\x1f\x85　語🙂") + ["<|endoftext|>", "don't ", "the ", " of"]


@pytest.fixture(scope="module")
def texts(odd_rows):
    rng = random.Random(6)
    made = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(80))) for _ in range(500)]
    return odd_rows + [(100 + i, t) for i, t in enumerate(made)]


def test_ids_and_decoded_text(corpus, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = encode(corpus(texts), path)
    assert encoded.columns == [*corpus(texts).columns, "ids"]
    for row in decode(encoded, path).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert encode(corpus([]), path).count() == 0


def test_token_counts(corpus, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(corpus(texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert count_tokens(corpus([]), path).count() == 0


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    rng = random.Random(8)
    words = sorted({bytes(rng.choice(b"abc\xff") for _ in range(rng.randrange(1, 9))) for _ in range(3000)})
    entries = {w: [rng.randrange(50_000) for _ in range(rng.randrange(1, 5))] for w in words[::2]}
    path = tmp_path / "lexicon.npy"
    path.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(path))
    found = lexicon.find([*words, b""])
    for word, number in zip([*words, b""], found):
        assert (number >= 0) == (word in entries)
        if number >= 0:
            assert lexicon.ids_of(found[[words.index(word)]])[0].tolist() == entries[word]
