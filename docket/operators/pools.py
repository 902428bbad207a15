"""Pools of summoned jurors: who is bound to which, and which court holds them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_END = dt.date(9999, 12, 31)


def clashing_summonses(pool_members: DataFrame) -> DataFrame:
    """Jurors bound to several pools on one day: the first such day and the most pools at once.

    A summons binds from its day to the end of service, both included, or for good. Per juror and
    pool, days that an earlier summons covers are cut off, so a pool counts once a day. What
    changes on each day is summed per juror, so a juror has at most one row a day however
    many summonses there are.
    """
    bound = (pool_members.select("juror_no", "pool_no", F.to_date("summoned_at").alias("start"),
                                 F.coalesce("service_end", F.lit(NO_END)).alias("stop"))
             .groupBy("juror_no", "pool_no", "start").agg(F.max("stop").alias("stop")).where("start <= stop"))
    earlier = Window.partitionBy("juror_no", "pool_no").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("stop").over(earlier)
    apart = (bound.withColumn("covered", covered).where("covered is null or covered < stop")
             .withColumn("start", F.greatest("start", F.date_add("covered", 1))))
    changes = apart.select("juror_no", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("pools")),
        F.struct(F.when(F.col("stop") < F.lit(NO_END), F.date_add("stop", 1)).alias("day"), F.lit(-1).alias("pools")))).alias("c"))
    days = changes.where("c.day is not null").groupBy("juror_no", F.col("c.day").alias("day")).agg(F.sum("c.pools").alias("change"))
    at_once = F.sum("change").over(Window.partitionBy("juror_no").orderBy("day"))
    return (days.withColumn("at_once", at_once).where("at_once > 1").groupBy("juror_no")
            .agg(F.min("day").alias("first_clash"), F.max("at_once").alias("most_pools")))


def due_pools(pools: DataFrame, as_of: dt.date) -> DataFrame:
    """Pools whose transfer day has come and that the court where they serve doesn't hold yet."""
    return pools.where((F.col("transfer_on") <= F.lit(as_of)) & ~F.col("owner").eqNullSafe(F.col("loc_code"))).select(
        "pool_no", F.col("owner").alias("old_court"), F.col("loc_code").alias("new_court"), "transfer_on").dropDuplicates(["pool_no"])


def with_new_owner(rows: DataFrame, due: DataFrame) -> DataFrame:
    """The rows (``pool_no`` and ``owner`` among their columns) with the owner of due pools replaced."""
    changes = due.select("pool_no", F.col("new_court").alias("_new"))
    return rows.join(changes, "pool_no", "left").select(
        *[F.coalesce("_new", "owner").alias("owner") if c == "owner" else F.col(c) for c in rows.columns])


# Expected-result SQL (DuckDB) of the clashes: the pools are most numerous on a day on which a summons begins.
CLASHING_SUMMONSES_SQL = """
WITH m AS (
    SELECT juror_no, pool_no, CAST(summoned_at AS DATE) AS first_day, coalesce(service_end, DATE '9999-12-31') AS last_day
    FROM pool_members WHERE service_end IS NULL OR service_end >= CAST(summoned_at AS DATE)),
d AS (
    SELECT a.juror_no, a.first_day AS day, count(DISTINCT b.pool_no) AS pools
    FROM m a JOIN m b ON a.juror_no = b.juror_no AND a.first_day BETWEEN b.first_day AND b.last_day
    GROUP BY a.juror_no, a.first_day)
SELECT juror_no, min(day) AS first_clash, max(pools) AS most_pools FROM d WHERE pools > 1 GROUP BY juror_no
"""
