"""The daily operations report and its parts, over a folder of tables.

Each function takes (spark, folder) plus keyword parameters and returns a
lazy DataFrame; only ``ams_dashboard_report`` writes output, the report file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions.dates import day_start, ntz
from docket.operators import checks, letters, payments, report, rollup, sinks
from docket.operators.report import Section
from docket.plans.calendar import AS_OF, RUN_TS
from docket.session import run_folder
from docket.sources.tables import Tables

DASHBOARD_LOG_SETTING = "ams_dashboard_log"
#: What reading a missing or damaged table throws.
UNREADABLE = (PySparkException, Py4JJavaError)


def auto_letter_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return letters.auto_letter_counts(Tables(spark, folder).juror_history, as_of)


def daily_form_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return letters.daily_form_counts(Tables(spark, folder).bulk_print_data, as_of)


def forms_with_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return letters.forms_with_counts(t.t_form_attr, letters.daily_form_counts(t.bulk_print_data, as_of))


def letters_to_print(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return letters.letters_to_print(t.t_form_attr, t.bulk_print_data, as_of)


def sent_payments(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return payments.sent_payments(t.payment_data, t.content_store, as_of)


def payment_totals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return payments.payment_totals(sent_payments(spark, folder, as_of))


def payment_grand_total(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return (payments.payment_grand_total(payment_totals(spark, folder, as_of))
            .select("type", "date", "amount"))


def section_fallback(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The Expenses row, or its ERROR placeholder with a FAILED status."""
    return (payments.payment_grand_total(payment_totals(spark, folder, as_of))
            .select("type", "date", "amount", "status"))


def expiry_section(spark: SparkSession, folder: str) -> DataFrame:
    return report.expiry_section(Tables(spark, folder).certificates)


def latest_task(spark: SparkSession, folder: str) -> DataFrame:
    return checks.latest_task(Tables(spark, folder).scheduler_tasks)


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    return (checks.check_summary(Tables(spark, folder).scheduler_tasks)
            .select("type", "submitted", "completed", "failed", "unchecked"))


def section_freshness(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    task = checks.latest_task_of(Tables(spark, folder).scheduler_tasks, checks.CHECK_JOB)
    return report.section_freshness(task.select("last_updated_at"), run_ts)


def report_section(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The letters-to-print section rendered as numbered report lines."""
    return report.render(_print_section(letters_to_print(spark, folder, as_of)))


def _print_section(rows: DataFrame | None) -> Section:
    return Section(report.LETTERS_TO_PRINT, ("Type", "Description", "Count"), rows,
                   ("type", "description", "count"), ("type", "count"), (("ERROR",) * 3,))


def dashboard_log_location(spark: SparkSession, folder: str, setting: str = DASHBOARD_LOG_SETTING) -> DataFrame:
    """The value of one setting; the least value when it appears twice.

    A missing setting fails the job with an error.
    """
    rows = Tables(spark, folder).app_setting.where(F.col("setting") == setting)
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
    return found.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit(f"setting {setting} not found")))
        .otherwise(F.col("value")).cast("string").alias("value"))


def _sections(t: Tables, as_of: dt.date, run_ts: dt.datetime) -> list[tuple[Section, Callable[[], DataFrame]]]:
    """The report's sections in order, each with what builds its rows."""
    def auto() -> DataFrame:
        return letters.auto_letter_counts(t.juror_history, as_of).withColumn("ord", F.when(F.col("type") == "Withdrawal", 1).otherwise(2))

    def expenses() -> DataFrame:
        return payments.payment_grand_total(payments.payment_totals(payments.sent_payments(t.payment_data, t.content_store, as_of)))

    def freshness() -> DataFrame:
        return report.section_freshness(checks.latest_task_of(t.scheduler_tasks, checks.CHECK_JOB).select("last_updated_at"), run_ts)

    return [
        (Section(report.LETTERS_AUTO, ("Type", "Count"), None, ("type", "count"), ("ord",),
                 (("Withdrawal", "ERROR"), ("Confirmation", "ERROR"))), auto),
        (_print_section(None), lambda: letters.letters_to_print(t.t_form_attr, t.bulk_print_data, as_of)),
        (Section(report.PNC_CHECKS, ("Type", "Submitted", "Completed", "Failed", "Unchecked"), None,
                 ("type", "submitted", "completed", "failed", "unchecked"), ("type",), (("Bureau", *["ERROR"] * 4),), True),
         lambda: checks.check_summary(t.scheduler_tasks)),
        (Section(report.EXPENSES, ("Type", "Date", "Amount"), None, ("type", "date", "amount"), ("type",),
                 (("Payment file total", "ERROR", "ERROR"),), True), expenses),
        (Section(report.CERTIFICATES, ("Name", "Expiry Date", "Status"), None, ("name", "expiry_date", "status"), ("name",),
                 (("ERROR",) * 3,), outage=()), lambda: report.expiry_section(t.certificates)),
        (Section(report.TIMESTAMPS, ("Section", "Last Update Date"), None, ("section", "last_update"), ("section_no",),
                 outage=report.freshness_without_task(run_ts)), freshness),
    ]


def _store_section(spark: SparkSession, section: Section, build: Callable[[], DataFrame], path: str) -> None:
    """Compute and store the lines of one section, whatever its source throws.

    A damaged file only shows when its rows are read, so the section's own write is
    what decides. If it fails, the section's outage lines are stored instead.
    """
    try:
        report.section_lines(spark, replace(section, rows=build())).coalesce(1).write.mode("append").parquet(path)
    except UNREADABLE:
        report.section_lines(spark, section).coalesce(1).write.mode("append").parquet(path)


def _run_result(steps: DataFrame) -> DataFrame:
    """Roll the sections' results (``seq``, ``status``, ``message``) up into the run's status and message."""
    steps = steps.select(F.lit(0).alias("run"), "seq", "status", "message", F.lit(None).cast("string").alias("error"),
                         F.lit(None).cast("map<string,string>").alias("meta_data"))
    return rollup.rollup(steps, ["run"], ["seq"]).select("status", "message")


def dashboard_run_result(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                         run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Overall status and message of a report run whose sources can all be read.

    Only the checks and the payments can fail then: no usable task, or no payments.
    """
    t = Tables(spark, folder)
    found = [builder().select(F.lit(number).alias("seq"), "status", "message")
             for number, (section, builder) in enumerate(_sections(t, as_of, run_ts), start=1) if section.reports_status]
    return _run_result(reduce(DataFrame.unionByName, found))


def ams_dashboard_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                         target: str | None = None, tables: Tables | None = None) -> DataFrame:
    """Build the daily report, write it as one text file and return its lines.

    The file goes to ``target`` or to a fresh run folder below the shared
    checkpoint folder; its lines are in order with no final newline. The sections
    are computed at the same time and stored one by one, so one that
    can't read its source prints ERROR and leaves the others intact. The run's
    status and message (FAILED when a section failed) are stored beside the file in ``<folder>.result``.
    ``tables`` stands in for the tables of ``folder``.
    """
    run = run_folder(spark, "ams_dashboard_report")
    folder_out = target or f"{run}/report"
    sections = _sections(tables or Tables(spark, folder), as_of, run_ts)
    with ThreadPoolExecutor(len(sections)) as pool:
        for done in [pool.submit(_store_section, spark, section, build, f"{run}/lines/section_no={number}")
                     for number, (section, build) in enumerate(sections, start=1)]:
            done.result()
    stored = spark.read.schema("line_no int, line string, status string, message string, section_no int").parquet(f"{run}/lines")
    lines = report.run_line(spark, run_ts).unionByName(stored.select("section_no", "line_no", "line"))
    doc = lines.agg(report.report_text(lines).alias("data")).select(
        F.lit(0).cast("long").alias("request_id"),
        F.lit(f"ams_dashboard_{run_ts:%Y%m%d%H%M%S}.txt").alias("document_id"), "data")
    receipts = sinks.write_documents(doc, folder_out)
    if receipts.where(~F.col("ok")).count():
        raise RuntimeError(f"report file could not be written to {folder_out}")
    # The last section reports on the others and has no result of its own.
    results = stored.where((F.col("line_no") == 1) & (F.col("section_no") < len(sections)))
    _run_result(results.withColumnRenamed("section_no", "seq")).write.mode("overwrite").parquet(f"{folder_out}.result")
    return lines


def post_run_count(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Attach the automatic letter count of yesterday to each job run.

    The value is FAILED when the count source cannot be read.
    """
    t = Tables(spark, folder)
    start, end = day_start(as_of, 1), day_start(as_of, 0)
    try:
        value = str(t.juror_history.where((F.col("user_id") == letters.AUTO_USER) & (F.col("date_created") >= ntz(start))
                                          & (F.col("date_created") < ntz(end))).count())
    except UNREADABLE:
        value = "FAILED"
    return t.step_results.select("run_id").distinct().select(
        "run_id", F.lit("LETTERS_AUTOMATICALLY_GENERATED").alias("counter"), F.lit(value).alias("value"))
