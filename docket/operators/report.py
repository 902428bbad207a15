"""Sections of the daily operations report and their rendering.

Each section is a small typed DataFrame (its rows are aggregates or rows of
fixed-size dimension tables). Rendering turns a section into numbered lines:
the title in brackets, a header and one comma-joined line per row. Only these
aggregated rows ever reach the final single-partition sort of the report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions.dates import CERTIFICATE_EXPIRY, FRESHNESS, RUN_LINE, ntz
from docket.functions.text import join_cells

LETTERS_AUTO = "Bureau Letters Automatically Generated"
LETTERS_TO_PRINT = "Bureau Letters To Be Printed"
PNC_CHECKS = "PNC Checks"
EXPENSES = "Expenses"
CERTIFICATES = "Certificates"
TIMESTAMPS = "Timestamps"

# Sections that report a freshness time, in order.
FRESHNESS_SECTIONS = (LETTERS_AUTO, LETTERS_TO_PRINT, PNC_CHECKS, EXPENSES, CERTIFICATES)


NO_ROWS = "No response from database"
UNREADABLE = "Unexpected exception"


@dataclass
class Section:
    """A titled block of report rows; ``order`` sorts the rows.

    ``fallback`` holds the rows to print when there are none, and ``outage`` those
    to print when the source can't be read, by default the same. ``rows`` is None then.
    With ``reports_status`` the rows carry the section's ``status`` and ``message``.
    """

    title: str
    header: tuple[str, ...]
    rows: DataFrame | None
    cells: tuple[str, ...]
    order: tuple[str, ...]
    fallback: tuple[tuple[str, ...], ...] = ()
    reports_status: bool = False
    outage: tuple[tuple[str, ...], ...] | None = None


def expiry_section(certificates: DataFrame) -> DataFrame:
    """One row per certificate: name, printed expiry or Not Found, status OK.

    Expiry is printed, never judged: past dates are still OK.
    """
    return certificates.select(
        "name",
        F.coalesce(F.date_format("not_after", CERTIFICATE_EXPIRY), F.lit("Not Found")).alias("expiry_date"),
        F.lit("OK").alias("status")).orderBy("name")


def section_freshness(check_task_updated: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """When each section's data was last updated, ERROR when unknown.

    ``check_task_updated`` holds at most one ``last_updated_at`` row: that of
    the latest check task. Every other section reports the run time.
    """
    check_time = check_task_updated.agg(F.max("last_updated_at").alias("checked"))
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("section_no"), F.lit(name).alias("section"),
                 (F.col("checked") if name == PNC_CHECKS else ntz(run_ts)).alias("t"))
        for i, name in enumerate(FRESHNESS_SECTIONS)])
    return check_time.select(F.inline(rows)).select(
        "section_no", "section",
        F.coalesce(F.date_format("t", FRESHNESS), F.lit("ERROR")).alias("last_update"))


def freshness_without_task(run_ts: dt.datetime) -> tuple[tuple[str, str], ...]:
    """The same rows when the check task can't be looked up."""
    return tuple((name, "ERROR" if name == PNC_CHECKS else f"{run_ts:%Y-%m-%d %H:%M:%S}") for name in FRESHNESS_SECTIONS)


def section_lines(spark: SparkSession, section: Section) -> DataFrame:
    """Lines of one section with its status: (line_no, line, status, message).

    Sections are small aggregates, so each is gathered into one row, put in
    order there and laid out after its title and header.
    """
    if len(section.cells) != len(section.header):
        raise ValueError(
            f"section {section.title!r} has {len(section.cells)} cells per row "
            f"but {len(section.header)} header cells")
    head = F.array(F.lit(f"[{section.title}]"), F.lit(",".join(section.header)))
    spare, lost = (F.array(*[F.lit(",".join(row)) for row in rows]).cast("array<string>") for rows in (
        section.fallback, section.fallback if section.outage is None else section.outage))
    if section.rows is None:
        found = spark.range(1).select(F.concat(head, lost).alias("lines"), F.lit("FAILED").alias("status"),
                                      F.lit(UNREADABLE).alias("message"))
    else:
        own = [(F.first(c) if section.reports_status else F.lit(None).cast("string")).alias(c) for c in ("status", "message")]
        rows = section.rows.select("*", join_cells(*[F.col(c) for c in section.cells]).alias("_line"))
        body = F.sort_array(F.collect_list(F.struct(*section.order, "_line")))
        none = (F.size("body") == 0) & F.lit(bool(section.fallback))
        found = rows.agg(body.alias("body"), *own).select(
            F.concat(head, F.when(none, spare).otherwise(F.transform("body", lambda r: r["_line"]))).alias("lines"),
            F.when(none, "FAILED").otherwise(F.coalesce("status", F.lit("SUCCESS"))).alias("status"),
            F.when(none, NO_ROWS).otherwise(F.col("message")).alias("message"))
    return found.select(F.posexplode("lines").alias("line_no", "line"), "status", "message").withColumn(
        "line_no", F.col("line_no") + 1)


def render(section: Section) -> DataFrame:
    """Lines of one section: (line_no, line), title first, numbered from 1."""
    return section_lines(section.rows.sparkSession, section).select("line_no", "line")


def run_line(spark, run_ts: dt.datetime) -> DataFrame:
    """The first report line: the run time on a 12-hour clock without AM/PM."""
    return spark.range(1).select(
        F.lit(0).alias("section_no"), F.lit(1).alias("line_no"),
        F.date_format(ntz(run_ts), RUN_LINE).alias("line"))


def report_text(lines: DataFrame) -> Column:
    """Aggregate expression joining report lines in order, no final newline."""
    ordered = F.array_sort(F.collect_list(F.struct("section_no", "line_no", "line")))
    return F.array_join(F.transform(ordered, lambda x: x["line"]), "\n")


# Expected-result SQL (DuckDB) of the certificate rows.
EXPIRY_SECTION_SQL = """
SELECT name, coalesce(strftime(not_after, '%a %b %d %H:%M:%S UTC %Y'), 'Not Found') AS expiry_date,
       'OK' AS status
FROM certificates ORDER BY name
"""

# Expected-result SQL (DuckDB) of the freshness rows.
SECTION_FRESHNESS_SQL = """
WITH t AS (SELECT last_updated_at FROM scheduler_tasks WHERE job_key = 'PNC_BATCH'
           ORDER BY created_at DESC, task_id DESC LIMIT 1)
SELECT s.section_no, s.section,
       coalesce(strftime(CASE WHEN s.section = 'PNC Checks' THEN (SELECT last_updated_at FROM t)
                              ELSE TIMESTAMP '$run_ts' END, '%Y-%m-%d %H:%M:%S'), 'ERROR') AS last_update
FROM (VALUES (1, 'Bureau Letters Automatically Generated'), (2, 'Bureau Letters To Be Printed'),
             (3, 'PNC Checks'), (4, 'Expenses'), (5, 'Certificates')) AS s(section_no, section)
"""
