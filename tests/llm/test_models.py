"""Trained operators on held-out texts, nearest vectors against brute force, and chats read back."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from docket.llm import neighbours
from docket.llm.chat import format_chats, read_turns, text_parts, text_under_loss
from docket.llm.language import UNDETERMINED, fit_languages, label_languages
from docket.llm.neighbours import nearest_vectors
from docket.llm.toxicity import fit_lexicon, score_toxicity

SYLLABLES = {"north": ["sk", "jor", "ø", "ven", "dal"], "south": ["ri", "vo", "cha", "é", "lun"]}


def prose(rng, language, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_languages(spark, corpus, odd_rows):
    rng = random.Random(1)
    rows = [(i, language, prose(rng, language)) for i in range(400) for language in SYLLABLES]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    net = fit_languages(table.where("doc_id % 4 != 0"))
    found = label_languages(table.where("doc_id % 4 = 0"), net).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    odd = label_languages(corpus(odd_rows), net)
    assert [r.lang_pred == UNDETERMINED for r in odd.collect()] == [not any(c.isalpha() for c in t or "") for _, t in odd_rows]
    assert all(0 <= r.score <= 1 for r in odd.collect())
    assert label_languages(corpus([]), fit_languages(table.limit(0))).count() == 0


def test_toxicity(spark, corpus, odd_rows):
    rng = random.Random(2)
    bad = ["grumblef", "snarkwit", "blotterix"]  # made up for the test
    rows = []
    for i in range(600):
        words = prose(rng, "south").split()
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad) + rng.choice(["", "en", "ish"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = fit_lexicon(docs, docs.where("doc_id % 5 != 0"))
    scored = score_toxicity(docs.where("doc_id % 5 = 0"), lexicon).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.97
    disguised = score_toxicity(corpus([(1, prose(rng, "south") + " 5N@RKW1T!"), (2, prose(rng, "south") + " snаrkwіt")]), lexicon)
    assert all(r.score >= 0.5 for r in disguised.collect())
    assert all(0 <= r.score <= 1 for r in score_toxicity(corpus(odd_rows), lexicon).collect())
    assert score_toxicity(corpus([]), fit_lexicon(docs, docs.limit(0))).count() == 0


def test_neighbours_in_every_leaf_of_a_tree_with_more_leaves_than_asked_for(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 10)
    points = np.random.default_rng(1).normal(size=(3000, 4))
    assert len(neighbours.Tree(points, 300).leaf_of) > 300 + neighbours.BRANCHES
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    found = nearest_vectors(table, table.where("id = 0"), k=2999, target_recall=1.0).collect()
    assert {r.vec_id for r in found} == set(range(1, 3000))


def test_nearest_vectors_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 500)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 20)
    points = np.random.default_rng(5).normal(size=(3000, 8))
    points[700:1900] = points[0] * [[1 + (i % 3) / 1e9] for i in range(1200)]  # a leaf larger than a shard, nearly tied
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    found = nearest_vectors(table, table.where("id % 50 = 0"), k=10, target_recall=1.0).collect()
    exact = np.zeros((3000, 3000))
    for d in range(8):
        exact += np.outer(points[:, d], points[:, d])
    np.fill_diagonal(exact, -np.inf)
    want = {(q, rank, int(v)) for q in range(0, 3000, 50) for rank, v in enumerate(np.lexsort((np.arange(3000), -exact[q]))[:10], 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == want


def test_promise_orders_leaves_as_a_priority_queue_does():
    import heapq
    rng = np.random.default_rng(7)
    tree = neighbours.Tree(rng.normal(size=(2000, 6)), 60)
    query = rng.normal(size=6)
    queue, order = [(0.0, 0)], []
    while queue:
        _, node = heapq.heappop(queue)
        if not tree.children[node]:
            order.append(tree.leaf_of[node])
        for child in tree.children[node]:
            heapq.heappush(queue, (-float(tree.centroids[child] @ query), child))
    promise = tree.promise(query[None, :])[0]
    assert len(order) > neighbours.BRANCHES and (np.diff(promise[order]) <= 1e-12).all()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 4000)] + 0.5 * rng.normal(size=(4000, 16))).astype(np.float32)
    points[1000:1600] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16), rows[7]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 4000, 20))
    exact, hits = points.astype(float), 0
    for query, got in found.items():
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(4000), -score.round(9)))[:10]
        assert len(got) == 10 and np.allclose([s for _, s in got], [score[v] for v, _ in got])
        hits += len({v for v, _ in got} & set(best.tolist()))
    assert hits / (10 * len(found)) >= 0.9
    assert [v for v, _ in found[1000]] == [0, *range(1001, 1010)]
    assert nearest_vectors(table.limit(0), table).count() == 0 == nearest_vectors(table, table.limit(0)).count()


def test_chats_read_back(spark):
    # Made-up turns: control strings, line breaks, ties, nulls and a repeated row.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> [\\\\image] a\n\nb"), (1, 2, "us%0Aer\n%", "ü🙂"),
             (1, 2, None, None), (2, None, "assistant", ""), (None, 0, "assistant", "x"), (3, 0, "user", "y"), (3, 0, "user", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = format_chats(table.withColumn("parts", text_parts(F.col("text"))))
    got = {r.conv_id: (r.turns, r.loss) for r in chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        assert [(t.role, t.text) for t in got[conv][0]] == [(r, x) for *_, r, x in own]
        assert got[conv][1] == "".join(x for *_, r, x in own if r == "assistant")


def test_chat_attachments(spark):
    # Made-up turns with every kind of part.
    parts = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
    table = spark.createDataFrame(
        [(1, 0, "user", [("text", "see [image] ", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", None)]),
         (1, 1, "assistant", [("document", None, "c.pdf", 2), ("video", None, "d", 1), ("text", None, None, None)]), (1, 2, "user", None)],
        f"conv_id long, turn long, role string, parts {parts}")
    row = format_chats(table).first()
    assert row.formatted == "<s>user\nsee [\\image] [image][audio]</s><s>assistant\n[document]</s><s>user\n</s>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1, 1024), ("audio", "b.wav", 1, 25), ("document", "c.pdf", 2, 1024)]
    assert row.attachment_tokens == 2073
    assert format_chats(table.limit(0)).count() == 0
