"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidate links.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. One pass hashes every shingle once, keeps the
smallest hash per bin and fills empty bins from others by a fixed random walk
(optimal densification). Documents that agree on all bins of a band share a
bucket. A bucket gives a star: its members are compared with one centre, so
the number of candidates grows with the members, not with their pairs. Every
candidate is confirmed on the full sets.

A bucket whose members are then in different components gets a second star,
around the document with the most links, as the original of many copies has.
What is left are documents that resemble each other but not that centre, such
as copies of a changed copy. Two of them can only be similar enough if they
share one of the rarest shingles in which they differ from the centre. So they
are joined on those shingles, and no two documents that share a bucket stay
apart without a reason, though most pairs are never formed.

Documents with equal sets are merged before bucketing, so exact copies cost
one row each, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.llm.components import connected_components
from docket.llm.storage import Workspace
from docket.llm.words import mix, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PCT = 80
#: The share of pairs exactly at the threshold that may meet in no bucket.
MISS_RATE = 1e-4
BAND_BINS = 12
#: Lower thresholds take narrower bands instead of more than this many.
MAX_BANDS = 150
#: Steps that all texts of a slice walk together to fill their empty bins.
WALK_STEPS = 16
#: The table of visits takes two bytes for each pair of bins; with more bins than this, texts walk on instead.
MAX_TABLE_BINS = 2048
_WALK_SEED = 7
_NEVER = np.iinfo(np.uint16).max


def band_layout(threshold_pct: int, band_bins: int | None = None) -> tuple[int, int]:
    """How many bands of how many bins let a pair at the threshold meet, but for MISS_RATE of such pairs."""
    for width in [band_bins] if band_bins else range(BAND_BINS, 0, -1):
        agree = min(max(threshold_pct, 1) / 100, 0.9999) ** width
        bands = math.ceil(math.log(MISS_RATE) / math.log1p(-agree))
        if bands <= MAX_BANDS:
            break
    return bands, width


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, owner = shingle_hashes(*word_hashes(texts, fold_case=True), size)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    first = np.ones(len(shingles), bool)  # sorting and comparing neighbours takes less than np.unique, which hashes
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    ends = np.searchsorted(owner[first], np.arange(1, len(texts)))
    return np.split(shingles[first], ends)


@cache
def _first_visits(bins: int) -> np.ndarray:
    """The step at which the walk of an empty bin (column) first comes to each other bin (row)."""
    visits = np.full((bins, bins), _NEVER, np.uint16)
    walk, start = np.random.default_rng(_WALK_SEED), 0
    while (visits == _NEVER).any():
        steps = walk.integers(0, bins, (256, bins))
        step, column = np.nonzero(visits[steps, np.arange(bins)] == _NEVER)
        step, column = step[::-1], column[::-1]  # of several visits in these steps, the earliest is written last
        visits[steps[step, column], column] = start + step
        start += len(steps)
    return visits


def _signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation signatures of non-empty sets, one row each, with every bin filled.

    An empty bin takes the value of the first filled bin on its walk. Most walks are short. Those of
    texts with few shingles are not, so what is empty after some steps is looked up in a table of visits.
    """
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = row * bins + ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))  # sets are sorted, so a bin's smallest comes first
    signature = np.zeros(len(sets) * bins, np.uint64)
    filled = np.zeros(len(sets) * bins, bool)
    signature[place[first]] = values[first]
    filled[place[first]] = True
    empty = np.flatnonzero(~filled)
    column = empty % bins
    walk = np.random.default_rng(_WALK_SEED)  # the same steps for every text, else equal sets would differ
    step = 0
    while len(empty) and (step < WALK_STEPS or bins > MAX_TABLE_BINS):
        source = empty - column + walk.integers(0, bins, bins)[column]
        found = filled[source]
        signature[empty[found]] = signature[source[found]]
        empty, column = empty[~found], column[~found]
        step += 1
    signature, filled = signature.reshape(-1, bins), filled.reshape(-1, bins)
    rows, starts = np.unique(empty // bins, return_index=True)
    for row, columns in zip(rows, np.split(column, starts[1:])):
        sources = np.flatnonzero(filled[row])
        nearest = _first_visits(bins)[sources[:, None], columns].argmin(axis=0)
        signature[row, columns] = signature[row, sources[nearest]]
    return signature


def _bands(signature: np.ndarray, band_bins: int) -> np.ndarray:
    """One hash per band of bins; the band's number is part of it."""
    parts = signature.reshape(len(signature), -1, band_bins)
    out = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(band_bins):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sketcher(size: int, bins: int, band_bins: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = _shingle_sets(batch.column("text"), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                for i, row in zip(full, _bands(_signatures([sets[i] for i in full], bins), band_bins)):
                    bands[i] = row.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                pa.array([mix(s).sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _set_writer(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])
    return sets_of


def _confirmed(edges: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """The candidate links whose full shingle sets are similar enough."""
    both = (edges.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * threshold_pct).select("a", "b"))


def _in_open_buckets(buckets: DataFrame, labels: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, each with a centre for its bucket.

    The centre is the best linked document of the component that the bucket's
    best linked member is in. It need not be in the bucket itself, so the many
    buckets of one group of copies share it.
    """
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    known = labels.join(linked, "id")
    hubs = known.groupBy("component").agg(F.max_by("id", F.struct("n_links", -F.col("id"))).alias("hub"))
    placed = (buckets.select("bucket", "id").join(known.join(hubs, "component"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component"), F.coalesce("hub", "id").alias("hub"),
                      F.coalesce("n_links", F.lit(0)).alias("n_links")))
    centres = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.max_by("hub", F.struct("n_links", -F.col("id"))).alias("centre"))
               .where("low < high").select("bucket", "centre"))
    return placed.select("bucket", "id").join(centres, "bucket").where("id != centre").select("centre", "id").distinct()


def _differences(stars: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """For each member of a star, the shingles that either it or the centre has, but not both."""
    both = (stars.join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
            .join(sets.select("id", "shingles"), "id"))
    differing = F.concat(F.array_except("shingles", "of_centre"), F.array_except("of_centre", "shingles"))
    size, of_centre = F.size("shingles"), F.size("of_centre")
    return both.select("centre", "id", size.alias("n"), of_centre.alias("n_centre"), differing.alias("differing")).withColumn(
        "linked", F.size("differing") * (100 + threshold_pct) <= (F.col("n") + F.col("n_centre")) * (100 - threshold_pct))


def _sharing_rare_differences(compared: DataFrame, labels: DataFrame, threshold_pct: int, work: Workspace) -> DataFrame:
    """Pairs of documents around one centre that may be linked although their components differ.

    Let x and y differ from the centre in the shingles A and B. They differ from
    each other in those that only one of A and B has. If x and y are linked, these are at
    most k (|x| + |y|) shingles, where k = (100 - threshold) / (100 + threshold), so A and B
    share at least (|A| + |B| - k (|x| + |y|)) / 2. One of the two, say y, is not linked with the
    centre, so |B| > k (|y| + |centre|), and A and B share more than
    (|A| + k (|centre| - |x|)) / 2. With both sorted alike, the first shingle they share is
    then early in each. Rare shingles come first, so few others have it.
    """
    more, less = 100 + threshold_pct, 100 - threshold_pct
    of_centre = labels.select(F.col("id").alias("centre"), F.col("component").alias("centre_component"))
    placed = (compared.join(labels, "id", "left").join(of_centre, "centre", "left")
              .withColumns({"component": F.coalesce("component", "id"), "size": F.size("differing"),
                            "centre_component": F.coalesce("centre_component", "centre")}))
    several = placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    shingles = work.save(placed.join(several.select("centre"), "centre")
                         .select("centre", "id", "component", (F.col("component") != F.col("centre_component")).alias("apart"),
                                 "n", "n_centre", "size", F.explode("differing").alias("shingle")), "differing")
    counts = shingles.groupBy("centre", "shingle").agg(F.count("*").alias("n_with"))
    place = F.row_number().over(Window.partitionBy("centre", "id").orderBy("n_with", "shingle"))
    shared = F.floor((F.col("size") * more + less * (F.col("n_centre") - F.col("n"))) / (2 * more)) + 1
    early = work.save(shingles.join(counts, ["centre", "shingle"]).withColumn("place", place)
                      .withColumns({"near": F.col("place") <= F.col("size") - shared + 1,
                                    "far": F.col("apart") & (F.col("place") <= F.floor(F.col("n") * less / threshold_pct) + 1)})
                      .where("near or far").drop("apart", "n_with", "n_centre"), "rarest")
    x, y = early.where("near").alias("x"), early.where("far").alias("y")
    left = 1 + F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = 2 * left * more >= (F.col("x.size") + F.col("y.size")) * more - (F.col("x.n") + F.col("y.n")) * less
    same = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle"))
    return (x.join(y, same & (F.col("x.component") != F.col("y.component")) & enough)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT, shingle_words: int = SHINGLE_WORDS,
                    bins: int | None = None, band_bins: int | None = None) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (whether it is that document).

    A-Z count as a-z. A text of fewer than ``shingle_words`` words has its whole
    sequence as one shingle. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows without a doc_id are linked with nothing,
    have no component and are kept. Repeated rows get the same result.

    Without ``bins`` there are as many bands as the threshold needs.
    """
    bands, band_bins = band_layout(threshold_pct, band_bins)
    bins = bins or bands * band_bins
    spark = docs.sparkSession
    work = Workspace(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = work.save(docs.mapInArrow(_sketcher(shingle_words, bins, band_bins), _SKETCH), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    texts = work.save(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), "distinct")

    members = (linkable.join(texts.withColumnRenamed("id", "doc_id"), ["set_a", "set_b", "doc_id"])
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    centres = work.save(members.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
                        .where("centre < last").select("bucket", "centre"), "centres")
    buckets = work.save(members.join(centres, "bucket").distinct(), "buckets")
    candidates = buckets.select("id").distinct()
    sets = work.save(docs.withColumnRenamed("doc_id", "id").join(candidates.hint("merge"), "id", "left_semi")
                     .dropDuplicates(["id"]).mapInArrow(_set_writer(shingle_words), "id long, shingles array<long>"),
                     "sets")

    edges = work.save(buckets.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(),
                      "pairs-0")
    links = work.save(_confirmed(edges, sets, threshold_pct), "links-0")
    labels = connected_components(links, work, "components-0")
    apart = work.save(_in_open_buckets(buckets, labels, links), "apart")
    if not apart.isEmpty():
        compared = work.save(_differences(apart, sets, threshold_pct), "differences")
        links = links.unionByName(compared.where("linked").select(F.col("centre").alias("a"), F.col("id").alias("b")))
        labels = connected_components(links, work, "components-1")
        edges = work.save(_sharing_rare_differences(compared, labels, threshold_pct, work), "pairs-1")
        found = work.save(_confirmed(edges, sets, threshold_pct), "links-1")
        if not found.isEmpty():
            labels = connected_components(links.unionByName(found), work, "components-2")

    of_text = texts.join(labels, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    grouped = work.save(of_text, "result")
    out = sketches.withColumn("linkable", F.expr("n_shingles > 0 and doc_id is not null"))
    joined = out.where("linkable").join(grouped, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = out.where("not linkable").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT) -> DataFrame:
    """The documents without near-duplicates of one with a smaller doc_id; all columns stay.

    Of rows with the same doc_id and text one stays. Different texts that share a
    doc_id can't be told apart in the groups, so all of them stay, as do rows without a doc_id.
    """
    groups = near_duplicates(docs, threshold_pct).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id"))
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("kept_id"),
                                                    F.xxhash64(F.col("text").cast("string")).alias("text_key"), row)
    shared = (named.groupBy("kept_id").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .where("low < high").select("kept_id"))
    kept = groups.unionByName(shared).distinct()
    place = F.row_number().over(Window.partitionBy("kept_id", "text_key").orderBy("text_key"))
    return (named.join(kept.hint("merge"), "kept_id").withColumn("place", place).where("place = 1").select("row.*")
            .unionByName(docs.where("doc_id is null")))
