"""Scheduler task lookups and the background-check section of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.functions import codes
from docket.functions.text import parse_long
from docket.operators.ranking import count_before

TASK_COLUMNS = ("job_key", "task_id", "created_at", "last_updated_at", "status", "message", "meta_data")
CHECK_JOB = "PNC_BATCH"
CHECK_FAILED_MESSAGE = "Failed to get PNC check results"
FAILED = ("FAILED", "FAILED_UNEXPECTED_EXCEPTION", "VALIDATION_FAILED")
WORKED = ("SUCCESS", "PARTIAL_SUCCESS")


def latest_task(tasks: DataFrame) -> DataFrame:
    """The task with the greatest (created_at, task_id) per job key.

    A grouped ``max_by`` rather than a ranking window: it aggregates map-side,
    so a job key holding most of the tasks is not funnelled into one task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in TASK_COLUMNS]),
                      F.struct("created_at", "task_id")).alias("t")
    return tasks.groupBy("job_key").agg(latest).select(*[F.col(f"t.{c}").alias(c) for c in TASK_COLUMNS])


def latest_task_of(tasks: DataFrame, job_key: str) -> DataFrame:
    """At most one row: the latest task of one job key."""
    return latest_task(tasks.where(F.col("job_key") == job_key))


def check_summary(tasks: DataFrame) -> DataFrame:
    """The Bureau row of the check section, from the latest check task.

    Submitted is the raw requested count ('0' when absent); completed is
    eligible plus ineligible, failed is ineligible and unchecked is the
    max-retries count, each 0 when absent. No task, a null map or an
    unparsable count gives ERROR in every cell and a FAILED status.
    Columns: type, submitted, completed, failed, unchecked, status, message.
    """
    task = latest_task_of(tasks, CHECK_JOB)
    # One row whether or not a task exists: aggregate the at-most-one row.
    one = task.agg(F.count(F.lit(1)).alias("n"), F.first("meta_data", ignorenulls=False).alias("m"))
    m = F.col("m")

    def count_of(key: str):
        return F.when(F.map_contains_key(m, key), parse_long(F.element_at(m, key))).otherwise(F.lit(0))

    def readable(key: str):
        return ~F.map_contains_key(m, key) | parse_long(F.element_at(m, key)).isNotNull()

    ok = ((F.col("n") > 0) & m.isNotNull()
          & readable(codes.ELIGIBLE) & readable(codes.INELIGIBLE) & readable(codes.MAX_RETRIES))
    submitted = F.when(F.map_contains_key(m, codes.CHECKS_REQUESTED),
                       F.element_at(m, codes.CHECKS_REQUESTED)).otherwise(F.lit("0"))
    completed = (count_of(codes.ELIGIBLE) + count_of(codes.INELIGIBLE)).cast("string")

    def cell(value):
        return F.when(ok, value).otherwise(F.lit("ERROR"))

    return one.select(
        F.lit("Bureau").alias("type"),
        cell(submitted).alias("submitted"),
        cell(completed).alias("completed"),
        cell(count_of(codes.INELIGIBLE).cast("string")).alias("failed"),
        cell(count_of(codes.MAX_RETRIES).cast("string")).alias("unchecked"),
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(CHECK_FAILED_MESSAGE)).alias("message"))


def job_outages(tasks: DataFrame) -> DataFrame:
    """Each unbroken series of failed tasks of a job, and when the job next worked.

    Tasks with the same number of worked ones before them belong together: the failed ones
    are an outage, and the one that worked ends it. Tasks with any other status are passed over.
    """
    worked, failed = F.col("status").isin(*WORKED), F.col("status").isin(*FAILED)
    judged = tasks.where(worked | failed).select("job_key", "task_id", "created_at", "status")
    numbered = count_before(judged, worked, ["created_at", "task_id"], F.date_trunc("hour", "created_at"), ["job_key"])
    first = F.min_by(F.struct("task_id", "created_at"), F.when(failed, F.struct("created_at", "task_id")))
    return (numbered.groupBy("job_key", "before").agg(first.alias("first"), F.count_if(failed).alias("failed_tasks"),
                                                      F.max(F.when(worked, F.col("created_at"))).alias("recovered_at"))
            .where("failed_tasks > 0").select("job_key", F.col("first.task_id").alias("first_task_id"),
                                              F.col("first.created_at").alias("began_at"), "failed_tasks", "recovered_at"))


def unanswered_tasks(tasks: DataFrame, valid_replies: DataFrame, job_key: str = CHECK_JOB) -> DataFrame:
    """Tasks of one job that wait for replies: batches requested, replies received and batches outstanding.

    ``valid_replies`` has ``job_key``, ``task_id`` and ``received_at``. Tasks whose requested batches aren't a
    plain number of at most 18 digits are left out.
    """
    asked = F.try_element_at("meta_data", F.lit(codes.BATCHES_REQUESTED))
    waiting = tasks.where((F.col("job_key") == job_key) & asked.rlike(r"\A[0-9]{1,18}\z")).select("task_id", asked.cast("long").alias("requested"))
    answers = (valid_replies.where(F.col("job_key") == job_key).groupBy("task_id")
               .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_reply_at")))
    replies = F.coalesce("n", F.lit(0))
    return waiting.join(answers, "task_id", "left").where(replies < F.col("requested")).select(
        "task_id", "requested", replies.alias("replies"), (F.col("requested") - replies).alias("outstanding"), "last_reply_at")


# Expected-result SQL (DuckDB) of the latest task per job key.
LATEST_TASK_SQL = """
SELECT job_key, task_id, created_at, last_updated_at, status, message, meta_data
FROM scheduler_tasks
QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY created_at DESC, task_id DESC) = 1
"""

# Expected-result SQL (DuckDB) of the check section row.
CHECK_SUMMARY_SQL = """
WITH t AS (
    SELECT meta_data AS m FROM scheduler_tasks WHERE job_key = 'PNC_BATCH'
    ORDER BY created_at DESC, task_id DESC LIMIT 1),
one AS (SELECT (SELECT count(*) FROM t) AS n, (SELECT m FROM t) AS m),
v AS (
    SELECT n, m,
        list_contains(map_keys(m), 'TOTAL_CHECKS_REQUESTED') AS has_r,
        list_contains(map_keys(m), 'TOTAL_WITH_STATUS_ELIGIBLE') AS has_e,
        list_contains(map_keys(m), 'TOTAL_WITH_STATUS_INELIGIBLE') AS has_i,
        list_contains(map_keys(m), 'TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED') AS has_u,
        m['TOTAL_CHECKS_REQUESTED'] AS r,
        CASE WHEN regexp_full_match(m['TOTAL_WITH_STATUS_ELIGIBLE'], '[+-]?[0-9]+')
             THEN TRY_CAST(m['TOTAL_WITH_STATUS_ELIGIBLE'] AS BIGINT) END AS e,
        CASE WHEN regexp_full_match(m['TOTAL_WITH_STATUS_INELIGIBLE'], '[+-]?[0-9]+')
             THEN TRY_CAST(m['TOTAL_WITH_STATUS_INELIGIBLE'] AS BIGINT) END AS i,
        CASE WHEN regexp_full_match(m['TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED'], '[+-]?[0-9]+')
             THEN TRY_CAST(m['TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED'] AS BIGINT) END AS u
    FROM one),
w AS (
    SELECT *, coalesce(n > 0 AND m IS NOT NULL
                       AND (NOT has_e OR e IS NOT NULL) AND (NOT has_i OR i IS NOT NULL)
                       AND (NOT has_u OR u IS NOT NULL), false) AS ok,
           CASE WHEN has_e THEN e ELSE 0 END AS e0, CASE WHEN has_i THEN i ELSE 0 END AS i0,
           CASE WHEN has_u THEN u ELSE 0 END AS u0
    FROM v)
SELECT 'Bureau' AS type,
       CASE WHEN ok THEN (CASE WHEN has_r THEN r ELSE '0' END) ELSE 'ERROR' END AS submitted,
       CASE WHEN ok THEN CAST(e0 + i0 AS VARCHAR) ELSE 'ERROR' END AS completed,
       CASE WHEN ok THEN CAST(i0 AS VARCHAR) ELSE 'ERROR' END AS failed,
       CASE WHEN ok THEN CAST(u0 AS VARCHAR) ELSE 'ERROR' END AS unchecked
FROM w
"""

# Expected-result SQL (DuckDB) of the outages.
JOB_OUTAGES_SQL = """
WITH t AS (
    SELECT *, status IN ('SUCCESS', 'PARTIAL_SUCCESS') AS worked FROM scheduler_tasks
    WHERE status IN ('SUCCESS', 'PARTIAL_SUCCESS', 'FAILED', 'FAILED_UNEXPECTED_EXCEPTION', 'VALIDATION_FAILED')),
n AS (
    SELECT *, coalesce(count(*) FILTER (WHERE worked) OVER (
        PARTITION BY job_key ORDER BY created_at, task_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS series FROM t)
SELECT job_key, arg_min(task_id, (created_at, task_id)) FILTER (WHERE NOT worked) AS first_task_id,
       min(created_at) FILTER (WHERE NOT worked) AS began_at, count(*) FILTER (WHERE NOT worked) AS failed_tasks,
       max(created_at) FILTER (WHERE worked) AS recovered_at
FROM n GROUP BY job_key, series HAVING count(*) FILTER (WHERE NOT worked) > 0
"""
