"""Nearest vectors by inner product: a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample, then every vector is filed under one
leaf. A query walks the tree with a priority queue and visits leaves in the
order of promise. How many it visits is calibrated: some queries are answered
by comparing them with every vector, and visits widen until the wanted share
of those answers would have been found.

Leaves that lie together in the tree form shards of bounded size, and a leaf that
holds a third of all vectors is spread over many. A query is first compared with the shard of
its best leaf. What it finds there is the score to beat in the other shards, where a
rough product in single precision rules out nearly all vectors; the rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from docket.llm.storage import Workspace

#: Vectors that the tree is fitted on, at most.
SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 1000
BRANCHES = 16
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96
#: Vectors of a shard and queries of a group, at most; a task compares one of each.
SHARD_VECTORS = 1 << 18
GROUP_QUERIES = 1 << 18
#: Groups of queries are made smaller until there is work for this many tasks, if there are blocks enough.
MIN_TASKS = 32
BLOCK_QUERIES = 512
BLOCK_ROWS = 8192


class Tree:
    """Centroids of a k-means tree. ``children`` lists the nodes below each node; a leaf has none."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 17):
        self.centroids, self.children, self.leaf_of = [np.zeros(sample.shape[1])], [[]], {}
        self._grow(0, sample, leaves, np.random.default_rng(seed))
        self.centroids = np.array(self.centroids)
        self.levels, level = [], [0]
        while level := [(child, node) for node in level for child in self.children[node]]:
            self.levels.append(np.array(level).T)
            level = [child for child, _ in level]
        self.leaf_of = {node: i for i, node in enumerate(n for n, below in enumerate(self.children) if not below)}

    def _grow(self, node: int, rows: np.ndarray, leaves: int, rng: np.random.Generator) -> None:
        distinct = np.unique(rows, axis=0) if leaves > 1 else rows
        k = min(BRANCHES, leaves, len(distinct))
        if k < 2:
            return
        centres = distinct[rng.choice(len(distinct), k, replace=False)]
        for _ in range(12):
            near = _nearest(rows, centres)
            centres = np.array([rows[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
        near = _nearest(rows, centres)
        for i, centre in enumerate(centres):
            child = len(self.children)
            self.children.append([])
            self.centroids.append(centre)
            self.children[node].append(child)
            part = rows[near == i]
            self._grow(child, part, round(leaves * len(part) / len(rows)), rng)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.zeros(len(rows), np.int64)
        while True:
            moved = False
            for node in np.unique(at).tolist():
                if self.children[node]:
                    here = np.flatnonzero(at == node)
                    below = np.array(self.children[node])
                    at[here] = below[_nearest(rows[here], self.centroids[below])]
                    moved = True
            if not moved:
                return np.array([self.leaf_of[n] for n in at.tolist()], np.int64)

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """How early each query reaches each leaf, best bin first: the leaf of greatest promise comes first.

        A priority queue of nodes gives out a leaf only after all nodes above it, so the least promising
        node on the way to a leaf decides.
        """
        found = queries @ self.centroids.T
        found[:, 0] = np.inf
        for nodes, above in self.levels:
            found[:, nodes] = np.minimum(found[:, nodes], found[:, above])
        return found[:, list(self.leaf_of)]


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _scores(queries: np.ndarray, query: np.ndarray, rows: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of pairs, from arrays with one line per dimension."""
    # Summed one dimension at a time, so equal vectors score exactly alike wherever they stand.
    score = np.zeros(len(query))
    for of_queries, of_rows in zip(queries, rows):
        score += of_queries[query] * of_rows[row]
    return score


def _lengths(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1)
    return largest * np.sqrt(((rows / largest[:, None]) ** 2).sum(axis=1))


class Shard:
    """Vectors by leaf, ready to be compared with blocks of queries."""

    def __init__(self, ids: np.ndarray, leaf: np.ndarray, rows: np.ndarray):
        order = np.argsort(leaf, kind="stable")
        bounds = np.flatnonzero(np.diff(leaf[order], prepend=-1, append=-1))
        self.parts = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            for i in range(start, end, BLOCK_ROWS):
                at = order[i:min(i + BLOCK_ROWS, end)]
                longest = _lengths(rows[at]).max()
                self.parts.append((leaf[at[0]], ids[at], rows[at].T.copy(), (rows[at] / longest).astype(np.float32).T.copy(), longest))

    def best(self, queries: np.ndarray, limits: np.ndarray, visited: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query its ``k`` best vectors in the leaves it visits: query number, id and score.

        Vectors below the query's limit are left out; equal scores go to the smaller id.
        """
        size = _lengths(queries)
        unit, columns = (queries / size[:, None]).astype(np.float32), queries.T.copy()
        error = (queries.shape[1] + 8) * 2.0 ** -23  # more than single precision can be off for vectors of length 1
        bound = limits / size
        held, pending = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        for leaf, ids, rows, unit_rows, longest in self.parts:
            asked = np.flatnonzero(visited[:, leaf])
            if not len(asked):
                continue
            rough = unit[asked] @ unit_rows
            unlimited = np.flatnonzero(np.isneginf(bound[asked]))
            if len(unlimited) and len(ids) > k:
                reached = np.partition(rough[unlimited], len(ids) - k, axis=1)[:, len(ids) - k].astype(np.float64)
                bound[asked[unlimited]] = (reached - error) * longest
            least = (bound[asked] / longest - error).astype(np.float32)
            query, row = np.divmod(np.flatnonzero(rough >= least[:, None]), len(ids))
            query = asked[query]
            held.append((query, ids[row], _scores(columns, query, rows, row)))
            pending += len(query)
            if pending > 2 * k * len(queries):
                held, pending = [_top(held, k)], 0
                query, _, score = held[0]
                last = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                bound[last] = np.maximum(bound[last], score[np.searchsorted(query, last, side="right") - 1] / size[last])
        query, found, score = _top(held, k)
        kept = score >= limits[query]
        return query[kept], found[kept], score[kept]


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _values(column).astype(np.float64)


def _fewest_copies(ids: np.ndarray, rows: np.ndarray, keep: int) -> np.ndarray:
    """Positions without the copies of a vector that ``keep`` copies of smaller id always beat."""
    bits = rows.view(np.uint64 if rows.dtype == np.float64 else np.uint32)
    group = np.zeros(len(rows), np.uint64)
    for column in bits.T:
        group = (group ^ column) * np.uint64(0x9E3779B97F4A7C15)
        group ^= group >> np.uint64(32)
    order = np.lexsort((ids, group))
    sorted_group = group[order]
    return np.sort(order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < keep])


def _top(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (query, vector, score) rows of each query."""
    query, found, score = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], found[kept], score[kept]


def _searcher(tree, visits: int, k: int):
    """Compare a group of queries with a shard of vectors; each query visits its ``visits`` most promising leaves."""
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and queries.num_rows:
            ids, leaf, rows = vectors.column("id").to_numpy(), vectors.column("leaf").to_numpy(), _values(vectors.column("vector"))
            kept = _fewest_copies(ids, rows, k)
            shard = Shard(ids[kept], leaf[kept], rows[kept])
            names, limits = queries.column("id").to_numpy(), queries.column("limit").to_numpy()
            for start in range(0, len(names), BLOCK_QUERIES):
                block = slice(start, start + BLOCK_QUERIES)
                asked = _matrix(queries.column("vector").slice(start, BLOCK_QUERIES))
                promise = tree.value.promise(asked)
                at = max(0, promise.shape[1] - visits)
                visited = promise >= np.partition(promise, at, axis=1)[:, [at]]
                query, vector, score = shard.best(asked, limits[block], visited, k)
                found.append((names[block][query], vector, score))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])
    return search


_FOUND = "query_id long, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without the query itself.

    Both tables have ``id`` and ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner
    product in double precision; equal scores go to the smaller id. Rows whose
    id or vector is null, whose vector is zero or holds a null or non-finite
    component, or whose length is not the most common one, take no part.
    Repeated rows count once. An empty table gives an empty result.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "neighbours")

    single = all(t.schema["vector"].dataType == ArrayType(FloatType()) for t in (vectors, queries))
    kind = "array<float>" if single else "array<double>"

    def usable(table: DataFrame) -> DataFrame:
        value = F.col("vector").cast(kind)
        fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select(F.col("id").cast("long"), value.alias("vector")).where("id is not null").where(
            fine & F.exists(value, lambda x: x != 0))

    sizes = usable(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = usable(vectors).where(F.size("vector") == sizes["size"])
    asked = usable(queries).where(F.size("vector") == sizes["size"]).dropDuplicates(["id"])
    share = min(1.0, SAMPLE_VECTORS / sizes["count"])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    sample = _matrix(clean.where(draw < share).select("vector").limit(SAMPLE_VECTORS).toArrow().column(0).combine_chunks())
    leaves = max(1, min(sizes["count"] // LEAF_VECTORS, len(sample) // 10))
    tree = spark.sparkContext.broadcast(Tree(sample, leaves) if len(sample) else Tree(np.zeros((1, sizes["size"])), 1))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                kept = _fewest_copies(batch.column("id").to_numpy(), rows, k + 1)
                batch = batch.take(pa.array(kept))
                yield pa.RecordBatch.from_arrays([pa.array(tree.value.file(rows[kept])), *batch.columns], ["leaf", "id", "vector"])

    filed = work.save(clean.dropDuplicates(["id"]).mapInArrow(file, f"leaf long, id long, vector {kind}"), "filed")

    # Equal query vectors are searched once, under their smallest id.
    distinct = work.save(asked.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    few = distinct.orderBy(F.xxhash64("id")).limit(CALIBRATION_QUERIES).toArrow()
    if not few.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known_ids = few.column("id").to_numpy()
    known = spark.sparkContext.broadcast(_matrix(few.column("vector").combine_chunks()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, leaf = batch.column("id").to_numpy(), batch.column("leaf").to_numpy()
                whole = Shard(np.arange(len(ids)), np.zeros(len(ids), np.int64), _matrix(batch.column("vector")))
                everywhere = np.ones((len(known.value), 1), bool)
                query, row, score = whole.best(known.value, np.full(len(known.value), -np.inf), everywhere, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[row]), pa.array(score), pa.array(leaf[row])],
                                                 ["query_id", "vec_id", "score", "leaf"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (filed.mapInArrow(compare, _FOUND + ", leaf long").withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") <= k + 1).select("query_id", "vec_id", "leaf").toArrow().to_pylist())
    promise = tree.value.promise(known.value)
    depth = sorted(int((promise[r["query_id"]] > promise[r["query_id"], r["leaf"]]).sum()) + 1
                   for r in truth if r["vec_id"] != known_ids[r["query_id"]])
    visits = depth[min(len(depth) - 1, int(target_recall * len(depth)))] if depth else 1

    # Leaves are laid end to end and cut into shards of equal size.
    sizes_of = filed.groupBy("leaf").agg(F.count("*").alias("n"))
    places = sizes_of.withColumn("start", F.sum("n").over(Window.orderBy("leaf")) - F.col("n"))
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("n"))
    placed = work.save(filed.join(F.broadcast(places), "leaf").select(
        (place / SHARD_VECTORS).cast("int").alias("shard"), "leaf", "id", "vector"), "placed")
    shards = placed.agg(F.max("shard")).first()[0] + 1

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best_leaf = tree.value.promise(_matrix(batch.column("vector"))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(best_leaf), *batch.columns], ["leaf", *batch.schema.names])

    homes = placed.groupBy("leaf").agg(F.min("shard").alias("home"))
    asking = work.save(distinct.select("id", "vector").mapInArrow(at_home, f"leaf long, id long, vector {kind}")
                       .join(F.broadcast(homes), "leaf", "left").select("id", "vector", F.coalesce("home", F.lit(0)).alias("home")), "asking")

    def search(queries: DataFrame, groups: int, name: str) -> DataFrame:
        """Search for queries with ``shard`` and ``limit``, in so many groups for each shard."""
        grouped = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy("shard", "part")
        copies = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("shard", "part")
        return work.save(copies.cogroup(grouped).applyInArrow(_searcher(tree, visits, k + 1), _FOUND), name)

    n_asking = asking.count()
    few_groups = math.ceil(min(MIN_TASKS, math.ceil(n_asking / BLOCK_QUERIES)) / shards)
    found = search(asking.withColumn("shard", F.col("home")).withColumn("limit", F.lit(float("-inf"))), few_groups, "near")
    if shards > 1:
        reached = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k + 1)
        limited = asking.join(reached.select(F.col("query_id").alias("id"), F.col("score").alias("limit")), "id", "left")
        others = (limited.withColumn("limit", F.coalesce("limit", F.lit(float("-inf"))))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home"))
        found = found.unionByName(search(others, max(few_groups, math.ceil(n_asking / GROUP_QUERIES)), "far"))

    same = asked.join(distinct.withColumnRenamed("id", "first"), "vector").select("id", "first")
    return (same.join(found.withColumnRenamed("query_id", "first"), "first").where("vec_id != id")
            .select(F.col("id").alias("query_id"), "vec_id", "score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
