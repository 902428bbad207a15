"""File manifest, line scan and run-result rollup."""

from __future__ import annotations

import datetime as dt

from docket.functions import codes
from docket.operators import rollup

INVENTORY = "path string, owner string, modified_ms long, size_bytes long"
STEPS = ("result_id long, run_id long, job_name string, step_no int, status string, message string, "
         "error string, meta_data map<string,string>, finished_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def brute_rollup(rows):
    priority = {s: i for i, s in enumerate(codes.RUN_STATUSES)}
    out = {}
    for run in sorted({r[1] for r in rows}):
        steps = sorted([r for r in rows if r[1] == run], key=lambda r: (r[3], r[0]))
        if len(steps) == 1:
            s = steps[0]
            out[run] = (s[4], s[5], s[6], s[7] or {})
            continue
        statuses = [s[4] for s in steps if s[4] is not None]
        status = max(statuses, key=priority.get) if statuses else None
        msgs = [s[5] for s in steps if s[5] is not None and s[5].strip() != ""]
        errors = [s[6] for s in steps if s[6] is not None]
        meta = {}
        for s in steps:
            meta.update(s[7] or {})
        out[run] = (status, "\\n".join(msgs) if msgs else None, errors[-1] if errors else None, meta)
    return out


def test_rollup_examples(spark):
    rows = [(1, 1, "J", 1, "FAILED", "Message 1", None, None, T0),
            (2, 1, "J", 2, "SUCCESS", "Message 2", "e1", {"A": "1"}, T0),
            (3, 1, "J", 3, "PARTIAL_SUCCESS", "Message 3", None, {"A": "2", "B": "x"}, T0),
            (4, 2, "J", 1, None, None, None, None, T0), (5, 2, "J", 2, None, " ", None, None, T0),
            (6, 3, "J", 1, "SUCCESS", " ", None, None, T0),
            (7, 4, "J", 1, "SUCCESS", None, None, None, T0), (8, 4, "J", 2, None, None, None, None, T0)]
    got = {r.run_id: (r.status, r.message, r.error, r.meta_data)
           for r in rollup.job_result_rollup(spark.createDataFrame(rows, STEPS)).collect()}
    assert got[1] == ("FAILED", "Message 1\\nMessage 2\\nMessage 3", "e1", {"A": "2", "B": "x"})
    assert got[2][:2] == (None, None)
    assert got[3] == ("SUCCESS", " ", None, {})
    assert got[4][0] == "SUCCESS"


def test_rollup_lets_a_later_null_value_win(spark):
    rows = [(1, 1, "J", 1, "SUCCESS", None, None, {"A": "1", "B": None}, T0), (2, 1, "J", 2, "SUCCESS", None, None, {"A": None}, T0)]
    assert rollup.job_result_rollup(spark.createDataFrame(rows, STEPS)).first().meta_data == {"A": None, "B": None}


def test_run_result_reported_to_its_task(spark):
    tasks = spark.createDataFrame(
        [(1, "J", T0, T0, "PROCESSING", "m", {"A": "1", "B": "2"}),
         (2, "J", T0, T0, "PROCESSING", "m", None),
         (3, "K", T0, T0, "PENDING", "m", None)],
        "task_id long, job_key string, created_at timestamp_ntz, last_updated_at timestamp_ntz, status string, "
        "message string, meta_data map<string,string>")
    later = dt.datetime(2024, 1, 2)
    results = spark.createDataFrame(
        [(10, "J", "FAILED", "first try", None, {"C": "1"}, T0), (11, "J", "SUCCESS", "done", None, {"B": "3"}, later),
         (12, "J", None, None, None, None, later), (13, "J", "FAILED", "by hand", None, None, later),
         (14, "J", "FAILED", "unknown task", None, None, later), (15, "J", "FAILED", "not listed", None, None, later),
         (3, "K", "FAILED", "has a task's number as run id", None, None, later)],
        "run_id long, job_name string, status string, message string, error string, "
        "meta_data map<string,string>, finished_at timestamp_ntz")
    runs = spark.createDataFrame([(10, "J", 1), (11, "J", 1), (12, "J", 2), (13, None, None), (14, "J", 99), (3, "K", None), (77, "K", 3)],
                                 "run_id long, job_key string, task_id long")
    got = {r.task_id: r for r in rollup.report_to_tasks(tasks, results, runs).collect()}
    assert (got[1].status, got[1].message, got[1].meta_data, got[1].last_updated_at) == \
        ("SUCCESS", "done", {"A": "1", "B": "3"}, later)
    assert (got[2].status, got[2].message, got[2]._changed) == ("PROCESSING", None, True)
    assert (got[3].status, got[3]._changed) == ("PENDING", False) and len(got) == 3


def test_split_write_keeps_every_row(spark, tmp_path):
    from docket.operators import sinks
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, ok boolean")
    back = sinks.split_write(df, "ok", str(tmp_path / "a"))
    assert sorted((r.id, r.ok) for r in back.collect()) == [(1, True), (2, False), (3, None)]
    assert spark.read.parquet(str(tmp_path / "a")).where("outcome = 'quarantine'").count() == 2
    assert sinks.split_write(df.where("id > 9"), "ok", str(tmp_path / "b")).count() == 0
