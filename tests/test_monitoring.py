"""Reconciliation, backlog, outages and clashes against expected-result SQL and small examples."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from docket.operators import checks, outbox, payments, pools
from docket.plans import monitoring_job as job
from tests.oracle import assert_same


@pytest.mark.parametrize("query, sql", [
    (job.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL), (job.job_outages, checks.JOB_OUTAGES_SQL),
    (job.outbox_backlog_history, outbox.BACKLOG_HISTORY_SQL), (job.clashing_summonses, pools.CLASHING_SUMMONSES_SQL)])
def test_queries_match_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)


def test_a_payment_counts_once_however_many_documents_share_its_name(spark):
    sent = dt.datetime(2024, 1, 2)
    documents = spark.createDataFrame(
        [("a", "PAYMENT", None, True), ("a", "PAYMENT", sent, False), ("b", "PAYMENT", None, None), ("b", "PAYMENT", None, True),
         ("c", "PAYMENT", None, None), ("d", "PRINT", sent, False), ("e", "payment", sent, False)],
        "document_id string, file_type string, date_sent timestamp_ntz, failed_file_transfer boolean")
    paid = spark.createDataFrame([("1", "a", Decimal("1.10")), ("1", "a", None), ("1", "b", Decimal("-2.00")), ("1", "c", None), ("1", "d", Decimal(3)),
                                  ("1", "e", Decimal(4)), ("1", None, Decimal(5)), ("2", "a", Decimal(6))],
                                 "loc_code string, expense_file_name string, expense_total decimal(18,2)")
    found = {(r.loc_code, r.state): (r.payments, str(r.amount)) for r in payments.payment_reconciliation(paid, documents).collect()}
    assert found == {("1", "SENT"): (2, "1.10"), ("1", "FAILED"): (1, "-2.00"), ("1", "WAITING"): (1, "0.00"), ("1", "NO_DOCUMENT"): (2, "7.00"),
                     ("1", "UNPACKED"): (1, "5.00"), ("2", "SENT"): (1, "6.00")}


def test_unanswered_tasks(spark, tmp_path):
    asked = {1: {"TOTAL_BATCHES_REQUESTED": "3"}, 2: {"TOTAL_BATCHES_REQUESTED": "2"}, 3: {"TOTAL_BATCHES_REQUESTED": "007"}, 4: None, 5: {},
             6: {"TOTAL_BATCHES_REQUESTED": "-1"}, 7: {"TOTAL_BATCHES_REQUESTED": "0"}, 8: {"TOTAL_BATCHES_REQUESTED": "1" * 19}, 9: {"TOTAL_BATCHES_REQUESTED": None}}
    tasks = [("PNC_BATCH", i, m) for i, m in asked.items()] + [("OTHER", 1, {"TOTAL_BATCHES_REQUESTED": "9"})]
    spark.createDataFrame(tasks, "job_key string, task_id long, meta_data map<string,string>").write.parquet(str(tmp_path / "scheduler_tasks.parquet"))
    good, early, late = json.dumps({"status": "SUCCESS"}), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    replies = [(1, "PNC_BATCH", 1, late, good), (2, "PNC_BATCH", 1, early, good), (3, "PNC_BATCH", 1, late, "{"), (4, "OTHER", 1, late, good),
               (5, "PNC_BATCH", 2, early, good), (6, "PNC_BATCH", 2, early, good), (7, "PNC_BATCH", None, late, good)]
    spark.createDataFrame(replies, "reply_id long, job_key string, task_id long, received_at timestamp_ntz, payload string").write.parquet(
        str(tmp_path / "status_replies.parquet"))
    assert {tuple(r) for r in job.unanswered_screening_tasks(spark, str(tmp_path)).collect()} == {(1, 3, 2, 1, late), (3, 7, 0, 7, None)}


def test_a_service_ending_on_the_day_of_the_next_summons_clashes(spark):
    def day(n):
        return dt.date(2024, 1, n)

    rows = [("a", "p", 1, day(5)), ("a", "q", 5, day(9)), ("b", "p", 1, day(4)), ("b", "q", 5, None), ("c", "p", 1, None), ("c", "p", 3, None),
            ("d", "p", 9, day(3)), ("d", "q", 1, None), ("e", "p", 1, day(20)), ("e", "p", 2, day(4)), ("e", "q", 10, day(12)), ("e", "r", 12, day(15))]
    table = spark.createDataFrame([(j, p, dt.datetime(2024, 1, n, 23), end) for j, p, n, end in rows],
                                  "juror_no string, pool_no string, summoned_at timestamp_ntz, service_end date")
    assert {tuple(r) for r in pools.clashing_summonses(table).collect()} == {("a", day(5), 2), ("e", day(10), 3)}
