"""Daily report parts against expected-result SQL and the documented examples."""

from __future__ import annotations

import datetime as dt

import pytest

from docket.operators import checks, letters, payments, report
from docket.plans import daily_report as job
from docket.plans.calendar import AS_OF, RUN_TS
from tests.oracle import assert_same, render_sql

THURSDAY = dt.date(2024, 3, 21)


@pytest.mark.parametrize("as_of", [AS_OF, THURSDAY])
def test_letter_counts_match_sql(spark, medium, as_of):
    assert_same(job.auto_letter_counts(spark, medium, as_of), medium,
                render_sql(letters.AUTO_LETTER_COUNTS_SQL, as_of=as_of))
    assert_same(job.daily_form_counts(spark, medium, as_of), medium,
                render_sql(letters.DAILY_FORM_COUNTS_SQL, as_of=as_of))
    assert_same(job.forms_with_counts(spark, medium, as_of), medium,
                render_sql(letters.FORMS_WITH_COUNTS_SQL, as_of=as_of))
    assert_same(job.letters_to_print(spark, medium, as_of), medium,
                render_sql(letters.LETTERS_TO_PRINT_SQL, as_of=as_of))


def test_letters_to_print_keeps_repeated_dimension_rows(spark, medium):
    rows = job.letters_to_print(spark, medium).collect()
    types = [r.type for r in rows]
    assert types == sorted(types)
    assert len(rows) == 22  # 23 dimension rows, one repeated exactly
    assert {r.description for r in rows if r.type == "5221C"} == {"SUMMONS BI-LINGUAL"}


@pytest.mark.parametrize("as_of", [AS_OF, THURSDAY])
def test_payments_match_sql(spark, medium, as_of):
    assert_same(job.sent_payments(spark, medium, as_of), medium,
                render_sql(payments.SENT_PAYMENTS_SQL, as_of=as_of))
    assert_same(job.payment_totals(spark, medium, as_of), medium,
                render_sql(payments.PAYMENT_TOTALS_SQL, as_of=as_of))
    assert_same(job.payment_grand_total(spark, medium, as_of), medium,
                render_sql(payments.PAYMENT_GRAND_TOTAL_SQL, as_of=as_of))


def test_no_payments_gives_error_row(spark, medium):
    row = job.section_fallback(spark, medium, dt.date(2030, 1, 1)).collect()
    assert [tuple(r) for r in row] == [("Payment file total", "ERROR", "ERROR", "FAILED")]


def test_check_and_task_sections_match_sql(spark, medium):
    assert_same(job.latest_task(spark, medium), medium, checks.LATEST_TASK_SQL)
    assert_same(job.check_summary(spark, medium), medium, checks.CHECK_SUMMARY_SQL)
    assert_same(job.expiry_section(spark, medium), medium, report.EXPIRY_SECTION_SQL)
    assert_same(job.section_freshness(spark, medium), medium,
                render_sql(report.SECTION_FRESHNESS_SQL, run_ts=RUN_TS))


def test_check_summary_examples(spark):
    schema = ("job_key string, task_id long, created_at timestamp_ntz, last_updated_at timestamp_ntz, "
              "status string, message string, meta_data map<string,string>")
    t0 = dt.datetime(2024, 1, 1)

    def summary(meta):
        tasks = spark.createDataFrame([("PNC_BATCH", 1, t0, t0, "SUCCESS", None, meta)], schema)
        return tuple(checks.check_summary(tasks).collect()[0])[:5]

    full = {"TOTAL_CHECKS_REQUESTED": "10", "TOTAL_WITH_STATUS_ELIGIBLE": "5",
            "TOTAL_WITH_STATUS_INELIGIBLE": "5", "TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED": "0"}
    assert summary(full) == ("Bureau", "10", "10", "5", "0")
    assert summary({"TOTAL_CHECKS_REQUESTED": "12", "TOTAL_WITH_STATUS_ELIGIBLE": "4",
                    "TOTAL_WITH_STATUS_INELIGIBLE": "4",
                    "TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED": "2"}) == ("Bureau", "12", "8", "4", "2")
    assert summary({}) == ("Bureau", "0", "0", "0", "0")
    assert summary({"TOTAL_WITH_STATUS_ELIGIBLE": " 12"}) == ("Bureau",) + ("ERROR",) * 4
    assert summary(None) == ("Bureau",) + ("ERROR",) * 4
    empty = spark.createDataFrame([], schema)
    assert tuple(checks.check_summary(empty).collect()[0])[:5] == ("Bureau",) + ("ERROR",) * 4


def test_run_line_uses_twelve_hour_clock(spark):
    ts = dt.datetime(2023, 11, 13, 15, 35, 30)
    assert report.run_line(spark, ts).collect()[0].line == "13/11/2023 03:35:30"


def test_freshness_prints_error_without_task(spark):
    empty = spark.createDataFrame([], "last_updated_at timestamp_ntz")
    rows = report.section_freshness(empty, dt.datetime(2023, 11, 13, 11, 8, 34)).collect()
    assert [r.last_update for r in rows] == ["2023-11-13 11:08:34"] * 2 + ["ERROR"] + ["2023-11-13 11:08:34"] * 2


def test_report_section_lines(spark, medium):
    lines = job.report_section(spark, medium).orderBy("line_no").collect()
    assert lines[0].line == "[Bureau Letters To Be Printed]"
    assert lines[1].line == "Type,Description,Count"
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert all(len(r.line.split(",")) == 3 for r in lines[2:])


def test_dashboard_report_layout(spark, medium):
    lines = job.ams_dashboard_report(spark, medium).orderBy("section_no", "line_no").collect()
    titles = [r.line for r in lines if r.line_no == 1 and r.section_no > 0]
    assert titles == ["[Bureau Letters Automatically Generated]", "[Bureau Letters To Be Printed]",
                      "[PNC Checks]", "[Expenses]", "[Certificates]", "[Timestamps]"]
    assert lines[0].line == "26/03/2024 03:35:30"


def test_dashboard_run_result(spark, medium):
    row = job.dashboard_run_result(spark, medium).collect()
    assert len(row) == 1
    bad = job.dashboard_run_result(spark, medium, dt.date(2030, 1, 1)).collect()[0]
    assert bad.status == "FAILED" and "No response from database" in bad.message


def test_setting_lookup(spark, small):
    assert [r.value for r in job.dashboard_log_location(spark, small).collect()] == ["/var/log/ams/alt"]
    with pytest.raises(Exception):
        job.dashboard_log_location(spark, small, "no_such_setting").collect()


def test_dashboard_report_file_and_failed_status(spark, medium, scratch_dir):
    import glob
    import os
    target = os.path.join(scratch_dir, "report")
    late = dt.date(2030, 1, 1)
    lines = job.ams_dashboard_report(spark, medium, late, target=target).orderBy("section_no", "line_no").collect()
    (path,) = glob.glob(os.path.join(target, "*.txt"))
    with open(path, encoding="utf-8") as f:
        text = f.read()
    assert text == "\n".join(r.line for r in lines)
    result = spark.read.parquet(f"{target}.result").collect()
    assert [(r.status, r.message) for r in result] == \
        [(r.status, r.message) for r in job.dashboard_run_result(spark, medium, late).collect()]
    assert result[0].status == "FAILED"
    assert "[Certificates]" in text and "Payment file total,ERROR,ERROR" in text


@pytest.mark.parametrize("missing", [False, True])
def test_a_section_without_a_source_leaves_the_others(spark, medium, tmp_path, missing):
    import os
    for name in os.listdir(medium):
        if name != "t_form_attr.parquet":
            (tmp_path / name).symlink_to(os.path.join(medium, name))
    if not missing:
        spark.read.parquet(f"{medium}/t_form_attr.parquet").limit(0).write.parquet(str(tmp_path / "t_form_attr.parquet"))
    want = {r[:2]: r[2] for r in map(tuple, job.ams_dashboard_report(spark, medium).collect())}
    got = {r[:2]: r[2] for r in map(tuple, job.ams_dashboard_report(spark, str(tmp_path), target=str(tmp_path / "out")).collect())}
    assert [line for (section, _), line in sorted(got.items()) if section == 2][2:] == ["ERROR,ERROR,ERROR"]
    assert {k: v for k, v in got.items() if k[0] != 2} == {k: v for k, v in want.items() if k[0] != 2}
    assert spark.read.parquet(str(tmp_path / "out.result")).first().status == "FAILED"


GARBAGE = {"juror_history": (1, ["Withdrawal,ERROR", "Confirmation,ERROR"]), "t_form_attr": (2, ["ERROR,ERROR,ERROR"]),
           "bulk_print_data": (2, ["ERROR,ERROR,ERROR"]), "scheduler_tasks": (3, ["Bureau,ERROR,ERROR,ERROR,ERROR"]),
           "payment_data": (4, ["Payment file total,ERROR,ERROR"]), "content_store": (4, ["Payment file total,ERROR,ERROR"]),
           "certificates": (5, [])}


@pytest.mark.parametrize("table", GARBAGE)
def test_a_garbage_file_spoils_its_own_section_only(spark, small, tmp_path, table):
    import os
    for name in os.listdir(small):
        if name == f"{table}.parquet":
            # Made up for the test: a file cut short keeps its schema and fails when its rows are read.
            data = bytearray(open(os.path.join(small, name), "rb").read())
            data[4:len(data) // 2] = b"x" * (len(data) // 2 - 4)
            (tmp_path / name).write_bytes(data)
        else:
            (tmp_path / name).symlink_to(os.path.join(small, name))
    spoilt, cells = GARBAGE[table]

    def lines(folder, target):
        found = {}
        for section_no, line_no, line in sorted(map(tuple, job.ams_dashboard_report(spark, folder, target=target).collect())):
            found.setdefault(section_no, []).append(line)
        return found

    want, got = lines(small, str(tmp_path / "whole")), lines(str(tmp_path), str(tmp_path / "out"))
    want[spoilt] = want[spoilt][:2] + cells
    if spoilt == 3:
        want[6][4] = "PNC Checks,ERROR"
    assert got == want
    assert spark.read.parquet(str(tmp_path / "out.result")).first().status == "FAILED"


def test_forms_with_equal_types_stand_by_count(spark):
    rows = spark.createDataFrame([("5221", "SUMMONS ENGLISH", 10), ("5221", "SUMMONS ENGLISH", 9)], "type string, description string, count long")
    assert [r.line for r in report.render(job._print_section(rows)).orderBy("line_no").collect()][2:] == [
        "5221,SUMMONS ENGLISH,9", "5221,SUMMONS ENGLISH,10"]


def test_run_result_ignores_letters_and_certificates(spark, medium, tmp_path):
    import os
    for name in ("payment_data", "content_store", "scheduler_tasks"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(medium, f"{name}.parquet"))
    assert job.dashboard_run_result(spark, str(tmp_path)).collect() == job.dashboard_run_result(spark, medium).collect()


def test_each_run_gets_the_letter_count(spark, tmp_path):
    day = dt.datetime(2024, 3, 25)
    events = [("SYSTEM", day), ("SYSTEM", day + dt.timedelta(hours=23, minutes=59)), ("system", day), (None, day),
              ("SYSTEM", day - dt.timedelta(seconds=1)), ("SYSTEM", day + dt.timedelta(days=1))]
    spark.createDataFrame(events, "user_id string, date_created timestamp_ntz").write.parquet(str(tmp_path / "juror_history.parquet"))
    spark.createDataFrame([(1,), (1,), (2,)], "run_id long").write.parquet(str(tmp_path / "step_results.parquet"))
    name = "LETTERS_AUTOMATICALLY_GENERATED"
    assert sorted(map(tuple, job.post_run_count(spark, str(tmp_path), dt.date(2024, 3, 26)).collect())) == [(1, name, "2"), (2, name, "2")]
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "step_results.parquet").symlink_to(tmp_path / "step_results.parquet")
    assert {r.value for r in job.post_run_count(spark, str(tmp_path / "other")).collect()} == {"FAILED"}
