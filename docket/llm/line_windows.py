"""Repeated passages of lines: overlapping windows of three consecutive lines, found globally.

A window is one hash of its consecutive lines. Window hashes are counted over
all documents with partial sums in every task, so a window that a third of all
documents share costs each task one row. The first occurrence of a repeated
window stays; the lines that later occurrences cover are merged and removed.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.storage import Workspace

WINDOW_LINES = 3


def _hash(*columns) -> F.Column:
    """A 128-bit hash as two longs, so that different windows do not meet by chance."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove lines covered by a window of consecutive lines that occurred before.

    Takes ``doc_id`` and ``text`` and returns the same rows and columns with
    the remaining lines in ``text``; columns of other names pass through.
    Windows skip blank lines, and surrounding blanks of a line do not count.
    One line repeated many times over keeps its first place only.
    The first occurrence is that of the smallest doc_id, in it the topmost;
    rows without a doc_id come last. Texts of fewer than ``window`` lines that
    are not blank stay as they are, and so do null and empty texts. Rows that
    repeat a doc_id with the same text count as one document and get the same
    result.
    """
    work = Workspace(docs.sparkSession, "line_windows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
                     lambda x: x["line"] != "")
    listed = docs.select(key.alias("doc"), lines.alias("lines")).where(F.size("lines") >= window)
    windows = F.transform(F.sequence(F.lit(0), F.size("lines") - window), lambda i: F.struct(
        _hash(*[F.get("lines", i + k)["line"] for k in range(window)]).alias("hash"),
        F.get("lines", i)["at"].alias("first"), F.get("lines", i + (window - 1))["at"].alias("last")))
    found = listed.select("doc", F.explode(windows).alias("w")).select("doc", "w.*")
    repeated = (found.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("origin"))
                .where("n > 1").select("hash", "origin"))
    repeated = work.save(repeated, "repeated")
    covered = work.save(
        found.join(repeated.hint("merge"), "hash").where(F.struct("doc", "first") != F.col("origin"))
        .groupBy("doc").agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("covered")), "covered")
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "covered")
    rest = F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    whole = docs.select(F.struct(*docs.columns).alias("row"), key.alias("doc"), "text")
    joined = whole.join(covered.hint("merge"), "doc", "left").select(
        "row", F.when(F.col("covered").isNull(), F.col("text")).otherwise(rest).alias("text"))
    return joined.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
