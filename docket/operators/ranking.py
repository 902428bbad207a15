"""Exact consecutive ranks without funnelling a table into one task.

A global ``row_number`` sorts the whole table in a single partition. Instead,
rows are split into buckets by an order-preserving expression of the order
key (a key prefix, or an integer key shifted right). Each bucket is ranked on
its own, and each bucket's offset is the running total of the bucket counts,
computed over the small count table. When the key is unique, a bucket holds
at most as many rows as the key values it spans, so no task is overloaded
however large or skewed the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def string_prefix_bucket(col: str, length: int) -> Column:
    """First ``length`` characters: preserves binary string order."""
    return F.substring(F.col(col), 1, length)


def integer_bucket(col: str, bits: int) -> Column:
    """The integer key without its low ``bits`` bits: preserves numeric order."""
    return F.shiftright(F.col(col), bits)


def ordered_rank(df: DataFrame, order_cols: list[str], bucket: Column, group_cols: list[str] | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """Add a 0-based rank by ``order_cols`` within ``group_cols``.

    ``bucket`` must be non-decreasing in the order, so every row of a bucket
    sorts after every row of an earlier bucket of the same group.
    """
    group_cols = list(group_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*[F.col(c) for c in order_cols])
    ranked = b.withColumn("_local", F.row_number().over(local))
    return (ranked.join(offsets, [*group_cols, "_bucket"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_local") - 1).cast("long"))
            .drop("_bucket", "_offset", "_local"))


def range_rank(df: DataFrame, order_cols: list[str], group_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Add a 0-based rank by ``order_cols`` within ``group_cols``, whatever the order key looks like.

    Rows are dealt out by ranges of group and order, so a large group is sorted by several tasks. They
    are saved in that order, as row numbers must not change when a task runs again.
    """
    keys = [*group_cols, *order_cols]
    rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
            .withColumn("_part", F.shiftright("_row", 33)))  # the upper bits number the partition
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group_cols, "_part").agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_shift"))
    return (rows.join(starts, [*group_cols, "_part"]).withColumn(rank_col, F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def count_before(df: DataFrame, condition: Column, order_cols: list[str], bucket: Column, group_cols: list[str],
                 count_col: str = "before") -> DataFrame:
    """Add how many rows of the same group that meet ``condition`` come earlier in the order.

    Counted like ``ordered_rank``: within buckets, plus the running total of the buckets before.
    """
    rows = df.withColumns({"_bucket": bucket, "_met": F.when(condition, 1).otherwise(0)})
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*group_cols, "_bucket").agg(F.sum("_met").alias("_n")).select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_local", F.coalesce(F.sum("_met").over(local), F.lit(0))).join(offsets, [*group_cols, "_bucket"])
            .withColumn(count_col, F.col("_offset") + F.col("_local")).drop("_bucket", "_met", "_offset", "_local"))
