"""Spelling variants and phrases against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from docket.llm import phrases as mining
from docket.llm.phrases import mine_phrases
from docket.llm.spellings import group_spellings, words_of


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def spellings(occurrences, min_letters, min_count):
    n = {w: c for w, c in Counter(w for w in occurrences if w and len(w) >= min_letters).items() if c >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


@pytest.mark.parametrize("min_letters, min_count", [(5, 3), (2, 1)])
def test_spellings_equal_brute_force(spark, min_letters, min_count):
    rng = random.Random(min_letters)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    words += ["colour", "color", "colours", "collour", "colouré", "x" * 30_000, "x" * 30_001, "日本語日本語", "日本語日本"]
    said = [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 300 + 1)] + ["x" * 30_000] * 9 + [None, "", "abab"]
    table = spark.createDataFrame([(w, 1, "a", 2) for w in said], "word string, size int, block string, n int")
    found = [tuple(r) for r in group_spellings(table, min_letters, min_count).collect()]
    assert len(found) == len(set(found))
    assert set(found) == spellings(said, min_letters, min_count)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaabbbbb"[k:k + 5] + "c" * k: 2 ** k for k in range(1, 2)} | {"stone" + "s" * k: 3 * 2 ** k for k in range(9)}
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    roots = {r.word: r.root for r in group_spellings(table).collect()}
    assert roots == {w: "stone" + "s" * 8 for w in counts if w.startswith("stone")}


def test_words_are_runs_of_letters(corpus, odd_rows):
    rows = [*odd_rows, (20, "Straße ÉCOLE naïve-test don't abc×def 12345 ŒUVRE")]
    expected = [(i, w.translate({c: c + 32 for c in range(65, 91)})) for i, t in rows
                for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5]
    assert Counter(tuple(r) for r in words_of(corpus(rows)).collect()) == Counter(expected)
    assert group_spellings(words_of(corpus([]))).count() == 0


def phrases(rows, min_count, per_language, subsumed_pct=100):
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k:k + size]] = max(inside[p[k:k + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] < subsumed_pct * a:
                score, _, left, right = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:per_language], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, subsumed_pct, per_language", [(3, 100, 2000), (5, 60, 2000), (3, 100, 7)])
def test_phrases_equal_brute_force(spark, odd_rows, min_count, subsumed_pct, per_language, monkeypatch):
    rng = random.Random(min_count)
    words = [f"w{k}" for k in range(12)] + ["New", "YORK", "x-ray", "Ünï", "日本", "\x1c"]
    known = [["new", "york", "city", "hall", "park", "bench"], ["same"] * 9, ["x-ray", "Machine"]]
    rows = []
    for number in range(150):
        text = ""
        for _ in range(rng.randrange(12)):
            said = rng.choice(known) if rng.random() < 0.4 else [rng.choice(words) for _ in range(rng.randrange(7))]
            text += rng.choice([" ", "\t", "  "]).join(said) + rng.choice([" ", " ", ". ", "\n", ",", "!?", "\x0b"])
        rows.append((rng.choice(["en", "en", "en", "de", "und", None]), text))
    rows += [("en", t) for _, t in odd_rows]
    table = spark.createDataFrame([(*r, "a", 1, "b", 2) for r in rows], "lang string, text string, phrase string, n int, word string, key int")
    found = mine_phrases(table, min_count=min_count, subsumed_pct=subsumed_pct, per_language=per_language)
    assert sorted(tuple(r) for r in found.collect()) == phrases(rows, min_count, per_language, subsumed_pct)


def test_very_frequent_prefixes_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr("docket.llm.phrases.FREQUENT", 20)
    rng = random.Random(1)
    rows = [("en", " ".join(f"the w{rng.randrange(30)}" for _ in range(40))) for _ in range(40)]
    found = mine_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=10)
    assert sorted(tuple(r) for r in found.collect()) == phrases(rows, 10, 2000)


def test_only_pairs_that_may_be_frequent_are_sent(spark, monkeypatch):
    rng = random.Random(2)
    # Made up: every word is frequent, but only one pair is.
    texts = [" ".join(rng.choice(["new york"] + [f"w{k}" for k in range(200)]) for _ in range(400)) for _ in range(60)]
    sent = []

    def counted(*args):
        stripes, shared = built(*args)
        sent.append(sum(len(r.next) for r in stripes.collect()))
        return stripes, shared

    built = mining._stripes
    monkeypatch.setattr(mining, "_stripes", counted)
    rows = [("en", t) for t in texts]
    found = mine_phrases(spark.createDataFrame(rows, "lang string, text string").coalesce(1), min_count=50)
    assert sorted(tuple(r) for r in found.collect()) == phrases(rows, 50, 2000)
    assert sent == [1, 0, 0, 0]


def test_stripes_do_not_grow_with_the_number_of_stored_pieces(spark, monkeypatch):
    cores, sent = spark.sparkContext.defaultParallelism, []

    def counted(*args):
        stripes, shared = built(*args)
        sent.append(stripes.count())
        return stripes, shared

    built = mining._stripes
    monkeypatch.setattr(mining, "_stripes", counted)
    rows = [("en", "we saw the old town hall")] * 40 * cores
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Every stored file is read as a piece of its own.
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 22))
    try:
        found = mine_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(5 * cores))
        assert sorted(tuple(r) for r in found.collect()) == phrases(rows, 100, 2000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sent == [5 * cores, 4 * cores, 3 * cores, 2 * cores]


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
