"""Screening: gate, status changes, requests, batches and envelopes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from docket.operators import screening, sinks
from docket.plans import screening_job as job
from tests.oracle import assert_same, render_sql

SCHEMA = ("juror_number string, police_check string, first_name string, middle_name string, "
          "last_name string, date_of_birth date, post_code string")
DOB = dt.date(1980, 5, 17)


def candidates(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_split_and_transitions_match_sql(spark, medium):
    assert_same(job.completeness_split(spark, medium), medium, screening.COMPLETENESS_SPLIT_SQL)
    assert_same(job.status_transitions(spark, medium), medium, screening.STATUS_TRANSITIONS_SQL)
    assert_same(job.assign_batches(spark, medium), medium, render_sql(screening.ASSIGN_BATCHES_SQL, size=500))
    assert_same(job.assign_batches(spark, medium, 7), medium, render_sql(screening.ASSIGN_BATCHES_SQL, size=7))
    assert_same(job.request_violation_counts(spark, medium), medium, screening.REQUEST_VIOLATION_COUNTS_SQL)
    assert_same(job.pnc_batch_dispatch(spark, medium), medium, render_sql(screening.DISPATCH_TOTALS_SQL, size=500))


def test_gate_lists_every_missing_item(spark):
    rows = [("000000001", None, "\t", None, "Last", None, " "),
            ("000000002", "NOT_CHECKED", "Ann", None, None, DOB, "ab1 2cd"),
            ("000000003", "ELIGIBLE", "Bo", "M", "L", DOB, "AB1 2CD")]
    got = {r.juror_number: (r.complete, r.missing)
           for r in screening.completeness_split(candidates(spark, rows)).collect()}
    assert got["000000001"] == (False, ["post_code", "first_name", "date_of_birth"])
    assert got["000000002"] == (True, [])
    changes = {r.juror_number: r.new_status
               for r in screening.status_transitions(candidates(spark, rows)).collect()}
    assert changes == {"000000001": "INSUFFICIENT_INFORMATION", "000000002": "IN_PROGRESS"}


@pytest.mark.parametrize("status", ["NOT_CHECKED", None, "ELIGIBLE", "INSUFFICIENT_INFORMATION",
                                    "ERROR_RETRY_CONNECTION_ERROR"])
def test_complete_rows_are_always_submitted(spark, status):
    df = candidates(spark, [("000000009", status, "A", None, "B", DOB, "AB1 2CD")])
    assert screening.check_requests(df).count() == 1
    change = screening.status_transitions(df).collect()
    expected = "IN_PROGRESS" if status in (None, "NOT_CHECKED") else None
    assert [r.new_status for r in change] == ([expected] if expected else [])


def test_batches_of_two(spark):
    rows = [(f"00000000{i}", None, "A", None, "B", DOB, "AB1 2CD") for i in range(5)]
    got = screening.assign_batches(candidates(spark, rows), 2).orderBy("juror_number").collect()
    assert [(r.batch_no, r.position) for r in got] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    two = screening.assign_batches(candidates(spark, rows[:2]), 2).collect()
    assert {r.batch_no for r in two} == {0}


def test_batches_do_not_depend_on_partitioning(spark, medium):
    base = job.assign_batches(spark, medium, 13)
    shuffled = screening.assign_batches(job._candidates(spark, medium).repartition(17), 13)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))


def test_no_candidates_gives_success(spark):
    df = candidates(spark, [])
    row = screening.dispatch_summary(df, "ABC", 1).collect()[0]
    assert row.status == "SUCCESS" and row.meta_data == {"TOTAL_CHECKS_REQUESTED": "0",
                                                         "TOTAL_BATCHES_REQUESTED": "0"}
    assert screening.assign_batches(df).count() == 0


def test_envelopes_keep_order_and_null_fields(spark):
    rows = [(f"00000000{i}", None, "A", None, "B", DOB, "AB1 2CD") for i in range(5)]
    env = screening.bulk_payloads(candidates(spark, rows), "ABC", 1, 2).orderBy("batch_no").collect()
    assert [len(e.checks) for e in env] == [2, 2, 1]
    payload = json.loads(env[0].payload_json)
    assert payload["meta_data"] == {"job_key": "ABC", "task_id": 1}
    assert payload["checks"][0] == {"juror_number": "000000000", "date_of_birth": "17-05-1980",
                                    "post_code": "AB1 2CD",
                                    "name": {"first_name": "A", "middle_name": None, "last_name": "B"}}
    assert [c["juror_number"] for e in env for c in json.loads(e.payload_json)["checks"]] == \
        [r[0] for r in rows]


def test_request_rules(spark):
    rows = [("12345678", None, "A", None, " ", DOB, "ab1 2cd"),
            ("123456789", None, "A", None, "B", DOB, "AB1 2CD")]
    got = {v.juror_number: v.violations for v in
           screening.validate_requests(screening.check_requests(candidates(spark, rows))).collect()}
    assert got == {"12345678": ["juror_number_format", "post_code_format", "last_name_blank"],
                   "123456789": []}


def test_typed_read_rejects_unknown_status(spark):
    bad = candidates(spark, [("000000001", "SOMETHING", "A", None, "B", DOB, "AB1 2CD")])
    with pytest.raises(Exception):
        screening.candidate_typed_read(bad).collect()
    with pytest.raises(Exception):
        screening.candidate_typed_read(bad.drop("post_code"))


@pytest.mark.parametrize("partitions, per_step", [(1, 100), (8, 100), (8, 3)])
def test_calls_are_made_in_order_up_to_the_first_failure(spark, tmp_path, partitions, per_step):
    class Journal:
        """Made-up service for the test: writes down each call and refuses the eleventh."""

        def send(self, kind, key, payload):
            with open(tmp_path / "journal", "a") as out:
                out.write(f"{key}:{payload} ")
            return key != "k11"

    calls = spark.range(1, 31).selectExpr("id as call_no", "'test' as kind", "concat('k', id) as key", "id * 2 as payload")
    receipts = sinks.dispatch(calls.repartition(partitions), Journal(), str(tmp_path / "run"), per_step).orderBy("call_no").collect()
    assert (tmp_path / "journal").read_text().split() == [f"k{i}:{2 * i}" for i in range(1, 12)]
    assert [tuple(r) for r in receipts] == [(i, "test", f"k{i}", i < 11, None if i < 11 else "rejected") for i in range(1, 12)]


class Accepting:
    """Made-up service for the test that accepts every call but the one it is told to refuse."""

    def __init__(self, refused=None):
        self.refused = refused

    def send(self, kind, key, payload):
        return key != self.refused


def test_a_step_reads_only_its_own_calls(spark, tmp_path):
    calls = spark.range(1, 26).selectExpr("id as call_no", "'test' as kind", "concat('k', id) as key", "'' as payload").repartition(8)
    assert sinks.dispatch(calls, Accepting(), str(tmp_path), 10).count() == 25
    stored = [{r.call_no for r in spark.read.parquet(f"{tmp_path}/calls/step={i}").collect()} for i in range(3)]
    assert stored == [set(range(1, 11)), set(range(11, 21)), set(range(21, 26))]


def test_receipts_come_in_one_batch_for_each_batch_of_calls():
    import pyarrow as pa
    batches = [pa.RecordBatch.from_pylist([{"call_no": i, "kind": "test", "key": f"k{i}", "payload": ""} for i in range(a, a + 10)])
               for a in (0, 10, 20)]
    found = list(sinks._dispatcher(Accepting("k14"))(iter(batches)))
    assert [b.num_rows for b in found] == [10, 5]
    assert [r["sent"] for r in found[1].to_pylist()] == [True] * 4 + [False]


def test_spool_folder_is_opened_once(monkeypatch, tmp_path):
    opened, real = [], sinks._filesystem
    monkeypatch.setattr(sinks, "_filesystem", lambda uri: opened.append(uri) or real(uri))
    sender = job.SpoolSender(str(tmp_path / "spool"))
    assert all(sender.send("test", key, "{}") for key in "abc") and len(opened) == 1
    assert sorted(f.name for f in (tmp_path / "spool").iterdir()) == ["test-a.json", "test-b.json", "test-c.json"]


def test_no_calls(spark, tmp_path):
    calls = spark.createDataFrame([], "call_no long, kind string, key string, payload string")
    assert sinks.dispatch(calls, None, str(tmp_path / "run")).count() == 0


def test_status_transitions_send_one_update_per_changed_juror(spark, small, scratch_dir):
    import glob
    changes = job.status_transitions(spark, small, out=scratch_dir).collect()
    spooled = glob.glob(f"{scratch_dir}/spool/status_update-*.json")
    assert len(spooled) == len(changes)
    receipts = job.calls_made(spark, scratch_dir)
    assert receipts.where("sent").count() == len(changes)


class RecordingSender:
    """Made-up service for the test: writes each call to a folder and refuses one kind."""

    def __init__(self, folder, refused):
        self.folder, self.refused = str(folder), refused

    def send(self, kind, key, payload):
        with open(f"{self.folder}/{kind}-{key}", "w") as out:
            out.write(payload)
        return not (kind == self.refused or key == self.refused)


@pytest.mark.parametrize("refused", ["status_update", "check_batch"])
def test_a_failed_call_ends_the_screening_job(spark, small, tmp_path, refused):
    import os
    (tmp_path / "calls").mkdir()
    with pytest.raises(RuntimeError, match=refused):
        job.pnc_batch_dispatch(spark, small, sender=RecordingSender(tmp_path / "calls", refused), out=str(tmp_path / "out"))
    result = spark.read.parquet(str(tmp_path / "out" / "run_result")).first()
    assert (result.status, result.meta_data) == ("FAILED_UNEXPECTED_EXCEPTION", {}) and refused in result.error
    batches = [name for name in os.listdir(tmp_path / "calls") if name.startswith("check_batch")]
    assert bool(batches) == (refused == "check_batch")
    made = job.calls_made(spark, str(tmp_path / "out")).orderBy("call_no").collect()
    assert [r.sent for r in made] == [True] * (len(made) - 1) + [False] and made[-1].kind == refused


def test_dispatch_sends_no_batch_after_a_failed_status_change(spark, small, tmp_path):
    (tmp_path / "calls").mkdir()
    made = job.dispatch_sink(spark, small, sender=RecordingSender(tmp_path / "calls", "status_update"), out=str(tmp_path / "out"))
    assert [(r.call_no, r.kind, r.sent) for r in made.collect()] == [(1, "status_update", False)]
    assert not (tmp_path / "out" / "dispatch" / "check_batch").exists()


def test_envelopes_are_sent_in_smaller_steps(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "ENVELOPES_PER_STEP", 2)
    made = job.dispatch_sink(spark, small, size=50, sender=Accepting(), out=str(tmp_path)).orderBy("call_no").collect()
    assert [r.call_no for r in made] == list(range(1, len(made) + 1))
    envelopes = [int(r.key) for r in made if r.kind == "check_batch"]
    assert envelopes == list(range(len(envelopes))) and len(envelopes) > 2
    sizes = spark.read.parquet(f"{tmp_path}/dispatch/check_batch/calls").groupBy("step").count().collect()
    assert max(r["count"] for r in sizes) == 2
