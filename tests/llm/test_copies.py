"""Near-duplicates, repeated passages, repeated lines and benchmark overlap against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docket.llm import near_duplicates as copies
from docket.llm.benchmark_overlap import benchmark_matches, drop_contaminated
from docket.llm.line_windows import remove_repeated_lines
from docket.llm.near_duplicates import band_layout, keep_one_of_each, near_duplicates
from docket.llm.passages import remove_repeated_passages


def sentence(rng, n, words=3000):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def drifting_copies(rng, groups, size):
    """Groups in which each text is the one before with two words changed, so the ends differ much."""
    rows, number = [], 0
    for _ in range(groups):
        words = sentence(rng, 120)
        for _ in range(size):
            words = list(words)
            for _ in range(2):
                words[rng.randrange(len(words))] = f"n{rng.random()}"
            rows.append((number, " ".join(words).upper() if number % 3 == 0 else " ".join(words)))
            number += 1
    return rows


def components(rows, pct):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= pct * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(corpus):
    rng = random.Random(1)
    rows = drifting_copies(rng, 4, 25) + [(1000 + i, " ".join(sentence(rng, 30))) for i in range(40)] + [
        (2000, "a b c"), (2001, "A b c"), (2002, "a b"), (2003, None), (2004, "")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(corpus(rows), 85).collect()}
    assert got == components(rows, 85)


def test_copies_that_are_only_similar_to_their_original(corpus):
    rng = random.Random(3)
    original = sentence(rng, 200, 10**6)
    rows = [(100, " ".join(original))]
    for number in range(40):
        words = list(original)
        for place in range(3):
            words[10 + 60 * place + rng.randrange(50)] = f"n{rng.random()}"
        rows.append((number, " ".join(words)))
    found = near_duplicates(corpus(rows), 85, bins=5, band_bins=1).collect()
    assert {r.component_id for r in found} == {0}


def edited(rng, words, edits):
    """The words with some changed, removed, doubled or added at random places."""
    words = list(words)
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place:place + 1] = rng.choice([[f"n{rng.random()}"], [], [words[place]] * 2, [words[place], f"n{rng.random()}"]])
    return words


@pytest.mark.parametrize("pct", [60, 85])
def test_copies_that_resemble_each_other_but_not_the_original(corpus, pct):
    rng = random.Random(pct)
    original, rows = sentence(rng, 150, 10**6), []
    for _ in range(25):
        changed = edited(rng, original, rng.randrange(1, 14))
        rows += [(len(rows) + k, " ".join(edited(rng, changed, k))) for k in range(5)]
    rng.shuffle(rows)
    found = near_duplicates(corpus(rows), pct, bins=40, band_bins=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, pct)


@pytest.mark.parametrize("pct", [1, 30, 50, 80, 85, 95, 100])
def test_pairs_at_the_threshold_share_a_bucket(pct):
    bands, width = band_layout(pct)
    assert (1 - (pct / 100) ** width) ** bands <= 1.01e-4


def test_pairs_just_above_the_default_threshold_are_found(corpus):
    rng, rows = random.Random(5), []
    for number in range(0, 1200, 2):
        words = sentence(rng, 50, 10**6)
        rows.append((number, " ".join(words)))
        words[25] = "changed"
        rows.append((number + 1, " ".join(words)))
    assert {r.doc_id for r in near_duplicates(corpus(rows)).collect() if r.kept} == set(range(0, 1200, 2))


def test_shingle_sets_are_sorted_and_distinct():
    texts = ["a b a b a b", None, " ", "a b", "b a", "", "A B c"]
    sets = [s.tolist() for s in copies._shingle_sets(pa.array(texts), 2)]
    assert [len(s) for s in sets] == [2, 0, 0, 1, 1, 0, 2]
    assert sets[0] == sorted(sets[3] + sets[4]) and sets[3][0] in sets[6] and sets[6] == sorted(sets[6])
    assert [s.tolist() for s in copies._shingle_sets(pa.array([None, ""], pa.string()), 2)] == [[], []]


def walked_signature(shingles, bins):
    """The signature of one set by walking from each empty bin until a filled one comes."""
    lowest = {}
    for value in sorted(map(int, shingles)):
        lowest.setdefault((value >> 32) * bins >> 32, value)
    walk, found = np.random.default_rng(7), dict(lowest)
    while len(found) < bins:
        for column, source in enumerate(walk.integers(0, bins, bins).tolist()):
            if column not in found and source in lowest:
                found[column] = lowest[source]
    return [found[column] for column in range(bins)]


@pytest.mark.parametrize("max_table_bins", [copies.MAX_TABLE_BINS, 0])
def test_empty_bins_take_the_first_filled_bin_of_their_walk(monkeypatch, max_table_bins):
    monkeypatch.setattr(copies, "MAX_TABLE_BINS", max_table_bins)
    rng = np.random.default_rng(3)
    for bins in (1, 12, 144):
        sets = [np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64)) for n in (1, 1, 2, 7, 60, 900)]
        assert copies._signatures(sets, bins).tolist() == [walked_signature(s, bins) for s in sets]


def test_short_texts_do_not_walk_until_every_bin_is_filled(monkeypatch):
    sets, steps, new_walk = [np.array([5], np.uint64)], [], np.random.default_rng
    copies._signatures(sets, 732)

    class CountedWalk:
        def __init__(self, seed):
            self.walk = new_walk(seed)

        def integers(self, *args):
            steps.append(args)
            return self.walk.integers(*args)

    monkeypatch.setattr(np.random, "default_rng", CountedWalk)
    copies._signatures(sets, 732)
    assert len(steps) <= 16


def test_near_duplicates_of_odd_rows(corpus, odd_rows):
    found = near_duplicates(corpus(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert {i for i, r in by_id.items() if not r.kept} == {5, 10}
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    kept = keep_one_of_each(corpus(odd_rows))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, 6, 7, 8, 9, None, None])
    assert kept.columns == corpus(odd_rows).columns
    assert near_duplicates(corpus([])).count() == 0


def test_different_texts_that_share_an_id_all_stay(corpus):
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 60)) for _ in range(3)]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (6, texts[2]), (7, texts[2]), (9, texts[0])]
    kept = Counter((r.doc_id, r.text) for r in keep_one_of_each(corpus(rows)).collect())
    assert kept[5, texts[0]] == kept[5, texts[1]] == kept[6, texts[2]] == 1 and (7, texts[2]) not in kept


def without_passages(rows, window=35):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k:k + window]) for _, w in words for k in range(len(w) - window + 1))
    out = []
    for i, w in words:
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] > 1:
                keep[k:k + window] = [False] * window
        out.append((i, b" ".join(x for x, y in zip(w, keep) if y).decode(), len(w), len(w) - sum(keep)))
    return Counter(out)


@pytest.mark.parametrize("frequent", [2, 12, 1000])
def test_passages_equal_brute_force(corpus, odd_rows, frequent):
    rng = random.Random(2)
    shared = [sentence(rng, n) for n in (34, 35, 36, 60, 90)]
    rows = [(100 + i, " ".join(sentence(rng, rng.randrange(50)) + rng.choice(shared) + sentence(rng, rng.randrange(50))
                               + (rng.choice(shared)[rng.randrange(30):] if i % 2 else []))) for i in range(60)]
    rows += [(300, " ".join(["same"] * 80)), (301, " ".join(shared[3] + shared[3])), *odd_rows]
    got = remove_repeated_passages(corpus(rows), frequent=frequent).collect()
    assert Counter(tuple(r) for r in got) == without_passages(rows)


def test_passages_of_an_empty_table(corpus):
    assert remove_repeated_passages(corpus([])).count() == 0


def test_repeated_lines(corpus, odd_rows):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\nb \n\nc\ny"), (3, "b\nc\nd\nb\nc\nd"), (4, "a\nb"), (5, "q\nq\nq\nq"), (None, "b\nc\nd\nz")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(corpus(rows)).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "", 4: "a\nb", 5: "q", None: "z"}
    odd = remove_repeated_lines(corpus(odd_rows))
    assert odd.columns == corpus(odd_rows).columns
    assert Counter((r.doc_id, r.text) for r in odd.collect()) == Counter(odd_rows)
    assert remove_repeated_lines(corpus([])).count() == 0


def test_benchmark_overlap(spark, corpus, odd_rows):
    rng = random.Random(3)
    items = [(i, " ".join(sentence(rng, n))) for i, n in enumerate([3, 8, 40, 64, 65, 150, 400])]
    fresh = [(100 + i, " ".join(sentence(rng, 300))) for i in range(30)]
    held = [(400 + i, " ".join(sentence(rng, 77)) + " (" + text.upper().replace(" ", ", ") + ")! " + " ".join(sentence(rng, 99))) for i, text in items]
    half = [(200, " ".join(items[5][1].split()[:70]))]
    table = spark.createDataFrame([*items, (50, None), (51, ""), (52, "?!"), items[2]], "item_id long, text string")
    docs = corpus(fresh + held + half + odd_rows + [(300, held[2][1])])
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, table).collect()} == {(400 + i, i) for i, _ in items} | {(300, 2)}
    rest = drop_contaminated(docs, table)
    assert rest.columns == docs.columns
    assert Counter(r.doc_id for r in rest.collect()) == Counter(i for i, _ in fresh + half + odd_rows)
    assert benchmark_matches(docs, table.limit(0)).count() == 0 == benchmark_matches(docs.limit(0), table).count()


def test_a_benchmark_in_several_indexes_gives_the_same_matches(spark, corpus, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(sentence(rng, 30))) for i in range(12)]
    docs = corpus([(i, " ".join(sentence(rng, 40)) + " " + items[i % 12][1] if i % 2 else " ".join(sentence(rng, 70))) for i in range(40)])
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr("docket.llm.benchmark_overlap.INDEX_BYTES", 500)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, table).collect()} == {(i, i % 12) for i in range(1, 40, 2)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, table).collect()) == list(range(0, 40, 2))


def test_benchmark_items_without_an_id_are_found(spark, corpus):
    rng = random.Random(8)
    item = " ".join(sentence(rng, 40))
    docs = corpus([(1, " ".join(sentence(rng, 50)) + " " + item), (2, " ".join(sentence(rng, 90)))])
    table = spark.createDataFrame([(None, item), (7, " ".join(sentence(rng, 40))), (8, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(docs, table).collect()] == [(1, None)]
    assert [r.doc_id for r in drop_contaminated(docs, table).collect()] == [2]
