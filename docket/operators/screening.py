"""Screening of candidates for a background check.

Incomplete records are gated out and flagged, first-time complete ones are
marked in progress, and every complete record becomes a check request. The
requests are cut into consecutive fixed-size batches in juror-number order
and packed into one request envelope per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.functions import codes
from docket.functions.dates import REQUEST_DATE
from docket.functions.text import is_blank, whole_match
from docket.operators.ranking import ordered_rank, string_prefix_bucket

CANDIDATE_SCHEMA = (
    ("juror_number", "string"),
    ("police_check", "string"),
    ("first_name", "string"),
    ("middle_name", "string"),
    ("last_name", "string"),
    ("date_of_birth", "date"),
    ("post_code", "string"),
)
BATCH_SIZE = 500
INSUFFICIENT = "INSUFFICIENT_INFORMATION"
IN_PROGRESS = "IN_PROGRESS"
NOT_CHECKED = "NOT_CHECKED"
# Juror numbers sharing their first six characters form one ranking bucket:
# with unique nine-digit numbers a bucket holds at most 1,000 candidates.
RANK_PREFIX = 6

# Rules of the check service's declared request constraints, in report order.
REQUEST_RULES = (
    "juror_number_missing",
    "juror_number_format",
    "date_of_birth_missing",
    "date_of_birth_format",
    "post_code_blank",
    "post_code_format",
    "first_name_blank",
    "last_name_blank",
)
JUROR_NUMBER_FORMAT = r"\d{9}"
DATE_FORMAT = r"[0-3][0-9]-((0[0-9])|(1[0-2]))-[0-9]{4}"
POST_CODE_FORMAT = r"[A-Z0-9 ]{5,8}"

NONE_SENT_MESSAGE = "0 jurors need PNC checks. As such none were sent to the PNC service"


def candidate_typed_read(candidates: DataFrame) -> DataFrame:
    """Candidates typed by the declared schema, with the status domain checked.

    A missing column fails at analysis; a status outside the twelve values
    fails the read when the row is evaluated.
    """
    cols = [F.col(name).cast(kind).alias(name) for name, kind in CANDIDATE_SCHEMA]
    typed = candidates.select(*cols)
    status = F.col("police_check")
    allowed = status.isNull() | status.isin(*codes.CHECK_STATUSES)
    checked = F.when(allowed, status).otherwise(
        F.raise_error(F.concat(F.lit("unknown police_check value: "), status))).cast("string")
    return typed.withColumn("police_check", checked)


def missing_items(df: DataFrame) -> F.Column:
    """The items a record lacks for a check, in a fixed order."""
    return F.array_compact(F.array(
        F.when(is_blank("post_code"), F.lit("post_code")),
        F.when(is_blank("first_name"), F.lit("first_name")),
        F.when(F.col("date_of_birth").isNull(), F.lit("date_of_birth"))))


def completeness_split(candidates: DataFrame) -> DataFrame:
    """Every candidate with the list of missing items; complete when empty."""
    return candidates.select(
        "juror_number",
        (F.size(missing_items(candidates)) == 0).alias("complete"),
        missing_items(candidates).alias("missing"))


def complete_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.size(missing_items(candidates)) == 0)


def status_transitions(candidates: DataFrame) -> DataFrame:
    """The status change set: incomplete to INSUFFICIENT_INFORMATION, complete
    and never checked to IN_PROGRESS. Other complete records do not change."""
    complete = F.size(missing_items(candidates)) == 0
    old = F.col("police_check")
    new = (F.when(~complete, F.lit(INSUFFICIENT))
           .when(old.isNull() | (old == NOT_CHECKED), F.lit(IN_PROGRESS)))
    return (candidates.select("juror_number", old.alias("old_status"), new.alias("new_status"))
            .where(F.col("new_status").isNotNull()))


def check_request() -> F.Column:
    """The request record of a candidate, values as stored."""
    return F.struct(
        F.col("juror_number").alias("juror_number"),
        F.date_format("date_of_birth", REQUEST_DATE).alias("date_of_birth"),
        F.col("post_code").alias("post_code"),
        F.struct(F.col("first_name").alias("first_name"), F.col("middle_name").alias("middle_name"),
                 F.col("last_name").alias("last_name")).alias("name"))


def check_requests(candidates: DataFrame) -> DataFrame:
    """One request per complete candidate."""
    return complete_candidates(candidates).select(check_request().alias("r")).select("r.*")


def request_violations(requests: DataFrame) -> F.Column:
    jn, dob, pc = F.col("juror_number"), F.col("date_of_birth"), F.col("post_code")
    rules = [
        F.when(jn.isNull(), F.lit(REQUEST_RULES[0])),
        F.when(jn.isNotNull() & ~whole_match(jn, JUROR_NUMBER_FORMAT), F.lit(REQUEST_RULES[1])),
        F.when(dob.isNull(), F.lit(REQUEST_RULES[2])),
        F.when(dob.isNotNull() & ~whole_match(dob, DATE_FORMAT), F.lit(REQUEST_RULES[3])),
        F.when(is_blank(pc), F.lit(REQUEST_RULES[4])),
        F.when(pc.isNotNull() & ~whole_match(pc, POST_CODE_FORMAT), F.lit(REQUEST_RULES[5])),
        F.when(is_blank(F.col("name.first_name")), F.lit(REQUEST_RULES[6])),
        F.when(is_blank(F.col("name.last_name")), F.lit(REQUEST_RULES[7])),
    ]
    return F.array_compact(F.array(*rules))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with the declared constraints it breaks."""
    v = request_violations(requests)
    return requests.select("juror_number", (F.size(v) == 0).alias("valid"), v.alias("violations"))


def request_violation_counts(validated: DataFrame) -> DataFrame:
    """Requests breaking each rule, one row per rule in rule order."""
    totals = validated.agg(*[F.count_if(F.array_contains("violations", r)).alias(f"n{i}")
                             for i, r in enumerate(REQUEST_RULES)])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"n{i}").alias("requests"))
                     for i, r in enumerate(REQUEST_RULES)])
    return totals.select(F.inline(rows))


def assign_batches(candidates: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Complete candidates ranked by juror number and cut into batches.

    batch_no = rank div size and position = rank mod size, so only the last
    batch may be short.
    """
    return _in_batches(complete_candidates(candidates).select("juror_number"), size)


def _in_batches(rows: DataFrame, size: int) -> DataFrame:
    """The rows with their batch_no and position by juror number; other columns come along."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    ranked = ordered_rank(rows, ["juror_number"], string_prefix_bucket("juror_number", RANK_PREFIX))
    return ranked.withColumns({"batch_no": F.floor(F.col("rank") / size).cast("long"),
                               "position": F.pmod(F.col("rank"), F.lit(size)).cast("int")}).drop("rank")


def bulk_payloads(candidates: DataFrame, job_key: str, task_id: int, size: int = BATCH_SIZE) -> DataFrame:
    """One request envelope per batch, requests in batch order.

    A batch holds at most ``size`` requests, so each collected group is bounded.
    """
    placed = _in_batches(complete_candidates(candidates).select("juror_number", check_request().alias("request")), size)
    grouped = placed.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "request"))).alias("items"))
    meta = F.struct(F.lit(job_key).alias("job_key"), F.lit(task_id).cast("long").alias("task_id"))
    checks = F.transform(F.col("items"), lambda x: x["request"])
    out = grouped.select("batch_no", meta.alias("meta_data"), checks.alias("checks"))
    return out.withColumn("payload_json", F.to_json(F.struct("meta_data", "checks"),
                                                    {"ignoreNullFields": "false"}))


def dispatch_summary(candidates: DataFrame, job_key: str, task_id: int, size: int = BATCH_SIZE) -> DataFrame:
    """The seed of the screening task: requests and batches expected back."""
    totals = complete_candidates(candidates).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    b = F.when(n == 0, F.lit(0)).otherwise(F.floor((n - 1) / size) + 1).cast("long")
    sent = n > 0
    return totals.select(
        F.lit(job_key).alias("job_key"), F.lit(task_id).cast("long").alias("task_id"),
        F.when(sent, F.lit("PROCESSING")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(sent, F.format_string("%d jurors sent to the PNC service to be checked. In %d batches", n, b))
        .otherwise(F.lit(NONE_SENT_MESSAGE)).alias("message"),
        F.create_map(F.lit(codes.CHECKS_REQUESTED), n.cast("string"),
                     F.lit(codes.BATCHES_REQUESTED), b.cast("string")).alias("meta_data"),
        n.cast("long").alias("total_checks_requested"), b.alias("total_batches_requested"))


# Expected-result SQL (DuckDB) of the completeness split.
_BLANK = r"regexp_full_match(coalesce({c}, ''), '[\s\x{{0B}}\x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]*')"
COMPLETENESS_SPLIT_SQL = f"""
WITH m AS (
    SELECT juror_number, list_filter([
        CASE WHEN {_BLANK.format(c='post_code')} THEN 'post_code' END,
        CASE WHEN {_BLANK.format(c='first_name')} THEN 'first_name' END,
        CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END], lambda x: x IS NOT NULL) AS missing
    FROM pnc_candidates)
SELECT juror_number, len(missing) = 0 AS complete, missing FROM m
"""

# Expected-result SQL (DuckDB) of the status change set.
STATUS_TRANSITIONS_SQL = f"""
WITH s AS (
    SELECT juror_number, police_check AS old_status,
        CASE WHEN {_BLANK.format(c='post_code')} OR {_BLANK.format(c='first_name')}
                  OR date_of_birth IS NULL THEN 'INSUFFICIENT_INFORMATION'
             WHEN police_check IS NULL OR police_check = 'NOT_CHECKED' THEN 'IN_PROGRESS' END AS new_status
    FROM pnc_candidates)
SELECT * FROM s WHERE new_status IS NOT NULL
"""

_COMPLETE = f"""NOT ({_BLANK.format(c='post_code')} OR {_BLANK.format(c='first_name')}
                  OR date_of_birth IS NULL)"""

# Expected-result SQL (DuckDB) of the batch assignment.
ASSIGN_BATCHES_SQL = f"""
WITH r AS (
    SELECT juror_number, row_number() OVER (ORDER BY juror_number) - 1 AS rk
    FROM pnc_candidates WHERE {_COMPLETE})
SELECT juror_number, CAST(rk // $size AS BIGINT) AS batch_no, CAST(rk % $size AS INTEGER) AS position FROM r
"""

# Expected-result SQL (DuckDB) of the rule counts.
REQUEST_VIOLATION_COUNTS_SQL = f"""
WITH q AS (
    SELECT juror_number, strftime(date_of_birth, '%d-%m-%Y') AS dob, post_code, first_name, last_name
    FROM pnc_candidates WHERE {_COMPLETE}),
v AS (
    SELECT
        count(*) FILTER (WHERE juror_number IS NULL) AS n0,
        count(*) FILTER (WHERE juror_number IS NOT NULL AND NOT regexp_full_match(juror_number, '[0-9]{{9}}')) AS n1,
        count(*) FILTER (WHERE dob IS NULL) AS n2,
        count(*) FILTER (WHERE dob IS NOT NULL
                         AND NOT regexp_full_match(dob, '[0-3][0-9]-((0[0-9])|(1[0-2]))-[0-9]{{4}}')) AS n3,
        count(*) FILTER (WHERE {_BLANK.format(c='post_code')}) AS n4,
        count(*) FILTER (WHERE post_code IS NOT NULL AND NOT regexp_full_match(post_code, '[A-Z0-9 ]{{5,8}}')) AS n5,
        count(*) FILTER (WHERE {_BLANK.format(c='first_name')}) AS n6,
        count(*) FILTER (WHERE {_BLANK.format(c='last_name')}) AS n7
    FROM q)
SELECT r.rule, CAST(CASE r.i WHEN 0 THEN n0 WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3
                           WHEN 4 THEN n4 WHEN 5 THEN n5 WHEN 6 THEN n6 ELSE n7 END AS BIGINT) AS requests
FROM v CROSS JOIN
    (VALUES (0, 'juror_number_missing'), (1, 'juror_number_format'), (2, 'date_of_birth_missing'),
            (3, 'date_of_birth_format'), (4, 'post_code_blank'), (5, 'post_code_format'),
            (6, 'first_name_blank'), (7, 'last_name_blank')) AS r(i, rule)
ORDER BY r.i
"""

# Expected-result SQL (DuckDB) of the task seed counters.
DISPATCH_TOTALS_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM pnc_candidates WHERE {_COMPLETE})
SELECT CASE WHEN n = 0 THEN 'SUCCESS' ELSE 'PROCESSING' END AS status,
       CASE WHEN n = 0 THEN '0 jurors need PNC checks. As such none were sent to the PNC service'
            ELSE CAST(n AS VARCHAR) || ' jurors sent to the PNC service to be checked. In '
                 || CAST((n + $size - 1) // $size AS VARCHAR) || ' batches' END AS message,
       CAST(n AS BIGINT) AS total_checks_requested, CAST((n + $size - 1) // $size AS BIGINT) AS total_batches_requested
FROM c
"""
