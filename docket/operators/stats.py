"""Statistics refreshes and table maintenance over the juror history.

Monthly statistics recount a trailing window of months and replace exactly
those months in the statistics table; daily snapshots replace one date.
Counts are grouped aggregates, so the history table (the largest, with one
placeholder juror holding a tenth of its rows) is only ever shuffled as
map-side partial counts. Purges and transfers decide per juror or per pool
with a grouped aggregate, then join the decision back; adaptive execution
splits the join partition of a hot juror.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.functions.dates import as_date, day_start, month_start, ntz

RESPONSE = "RRES"
DEFERRAL = "ADEF"
EXCUSAL = "AEDF"
AUTO_USER = "SYSTEM"


def court_of(pool_no: Column) -> Column:
    """The owning court of a pool: the first three characters of its number."""
    return F.substring(pool_no, 1, 3)


def window_start(as_of: dt.date, months: int) -> dt.datetime:
    m = month_start(as_of, months)
    return dt.datetime(m.year, m.month, m.day)


def monthly_counts(events: DataFrame, as_of: dt.date, months: int, dims: list, condition: Column | None = None,
                   time_col: str = "date_created") -> DataFrame:
    """Rows per month and dimensions from the window start on (no upper bound).

    The window starts on the first day of ``as_of``'s month, ``months``
    months back. Dimensions are grouped as stored; null is its own group.
    """
    rows = events.where(F.col(time_col) >= ntz(window_start(as_of, months)))
    if condition is not None:
        rows = rows.where(condition)
    month = F.trunc(F.to_date(time_col), "month").alias("month")
    return rows.groupBy(month, *dims).agg(F.count(F.lit(1)).alias("count"))


def replace_months(table: DataFrame | None, counts: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """The statistics table with every month of the window replaced.

    Months of the window with no rows now are removed, older months stay.
    """
    if table is None:
        return counts
    start = month_start(as_of, months)
    older = table.where(F.col("month") < F.lit(start))
    return older.unionByName(counts.select(*table.columns))


def snapshot_counts(rows: DataFrame, as_of: dt.date, condition: Column, dims: list) -> DataFrame:
    """Rows meeting ``condition`` per dimensions, stamped with ``as_of``."""
    return (rows.where(F.coalesce(condition, F.lit(False)))
            .groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(as_of).cast("date").alias("snapshot_date"), *dims, "count"))


def replace_snapshot(table: DataFrame | None, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot table with the rows of ``as_of`` replaced, other dates kept."""
    if table is None:
        return snapshot
    return table.where(F.col("snapshot_date") != F.lit(as_of)).unionByName(snapshot.select(*table.columns))


def event_counts(history: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """History events per month, code, owning court and whether staff entered them.

    Small enough to derive several statistics from, so the history is scanned once for all.
    """
    by_staff = F.coalesce(F.col("user_id") != AUTO_USER, F.lit(False)).alias("by_staff")
    return monthly_counts(history, as_of, months, ["history_code", court_of(F.col("pool_no")).alias("court"), by_staff])


def recount(events: DataFrame, as_of: dt.date, months: int, dims: tuple, condition: Column | None = None) -> DataFrame:
    """``event_counts`` summed over a window and fewer dimensions."""
    rows = events.where(F.col("month") >= F.lit(month_start(as_of, months)))
    if condition is not None:
        rows = rows.where(condition)
    return rows.groupBy("month", *dims).agg(F.sum("count").alias("count"))


def response_times(pool_members: DataFrame, summons_replies: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Per month of summons: jurors summoned, responded, not responded, and the
    mean and longest days to respond.

    Each juror counts once per pool, from the first summons to it. The reply
    to a summons is the first one of that juror and pool at or after it;
    earlier replies do not count.
    """
    key = ["juror_no", "pool_no"]
    summons = (pool_members.groupBy(*key).agg(F.min("summoned_at").alias("summoned_at"))
               .where(F.col("summoned_at") >= ntz(window_start(as_of, months))))
    replies = summons_replies.groupBy(*key, F.col("received_at").alias("replied_at")).agg(F.count(F.lit(1)).alias("n")).drop("n")
    in_time = F.when(F.col("replied_at") >= F.col("summoned_at"), F.col("replied_at"))
    answered = summons.join(replies, key, "left").groupBy(*key, "summoned_at").agg(F.min(in_time).alias("replied_at"))
    responded = F.col("replied_at").isNotNull()
    days = (F.unix_micros(F.col("replied_at").cast("timestamp"))
            - F.unix_micros(F.col("summoned_at").cast("timestamp"))) / 86_400_000_000
    return answered.groupBy(F.trunc(F.to_date("summoned_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("summoned"),
        F.count_if(responded).alias("responded"),
        F.count_if(~responded).alias("not_responded"),
        F.round(F.avg(days), 2).alias("mean_days_to_respond"),
        F.round(F.max(days), 2).alias("max_days_to_respond"))


def latest_events(history: DataFrame) -> DataFrame:
    """Each juror's latest event (greatest date, then history id)."""
    latest = F.max_by(F.struct("history_code", "user_id", "pool_no", "date_created"),
                      F.struct("date_created", "history_id"))
    return history.groupBy("juror_no").agg(latest.alias("e")).select("juror_no", "e.*")


def expired_jurors(history: DataFrame, cutoff: dt.datetime, courts: list[str] | None = None) -> DataFrame:
    """Jurors whose latest activity is before ``cutoff``, optionally only in
    the given owning courts (by the pool of their latest event)."""
    last = latest_events(history).where(F.col("date_created") < ntz(cutoff))
    if courts:
        last = last.where(court_of(F.col("pool_no")).isin(*courts))
    return last.select("juror_no")


def day_range(as_of: dt.date, days_back: int = 1) -> Column:
    """date_created within the calendar day ``days_back`` days before ``as_of``."""
    d = as_date(as_of)
    return ((F.col("date_created") >= ntz(day_start(d, days_back)))
            & (F.col("date_created") < ntz(day_start(d, days_back - 1))))


# Expected-result SQL (DuckDB) of the monthly recount by history code.
MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', date_created) AS DATE) AS month, history_code, CAST(count(*) AS BIGINT) AS count
FROM juror_history
WHERE date_created >= CAST(date_trunc('month', DATE '$as_of') - INTERVAL $months MONTH AS TIMESTAMP)
GROUP BY 1, 2
"""

# Expected-result SQL (DuckDB) of the unextracted-letters snapshot.
SNAPSHOT_COUNTS_SQL = """
SELECT DATE '$as_of' AS snapshot_date, form_type, CAST(count(*) AS BIGINT) AS count
FROM bulk_print_data WHERE extracted_flag = 'N' GROUP BY form_type
"""
