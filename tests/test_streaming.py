"""Streaming jobs equal their batch counterparts, across restarts and late rows."""

from __future__ import annotations

import os
from docket.plans import streaming_job
from docket.sources.tables import Tables
from docket.streaming import task_progress as progress


def as_dict(df):
    return {(r.job_key, r.task_id): (r.status, r.message, dict(r.meta_data or {})) for r in df.collect()}


class RefuseOnce:
    """Made-up transport for the test: refuses listed ids until told to stop."""

    def __init__(self, refuse):
        self.refuse = set(refuse)

    def send(self, file_type, document_id, request_id, source):
        return request_id not in self.refuse


def test_outbox_stream_retries_parked_documents(spark, tmp_path):
    import datetime as dt
    from docket.streaming.outbox_stream import CONTENT_SCHEMA, run_outbox_stream
    t0 = dt.datetime(2024, 1, 1)
    inbox = tmp_path / "inbox"
    rows = [(1, "JURY1.1", "PRINT", "a", t0, None, None), (7, "JURY7.1", "PRINT", "b", t0, None, None),
            (8, "JURY8.1", "PRINT", "c", t0, t0, None), (9, "x.dat", "PAYMENT", "d", t0, None, None)]
    spark.createDataFrame(rows, CONTENT_SCHEMA).write.parquet(str(inbox / "part1"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    ledger = run_outbox_stream(spark, str(inbox) + "/*", "PRINT", out, ck, RefuseOnce({7}), 0, 0)
    first = {(r.document_id, r.delivered) for r in ledger.collect()}
    assert first == {("JURY1.1", True), ("JURY7.1", False)}
    # Nothing new arrives; the parked document is retried before the stream.
    ledger = run_outbox_stream(spark, str(inbox) + "/*", "PRINT", out, ck, RefuseOnce(set()), 0, 0)
    assert ("JURY7.1", True) in {(r.document_id, r.delivered) for r in ledger.collect()}
    assert ledger.where("document_id = 'JURY1.1'").count() == 1


def test_outbox_stream_keeps_every_replay_in_the_ledger(spark, tmp_path):
    import datetime as dt
    from docket.streaming.outbox_stream import CONTENT_SCHEMA, run_outbox_stream
    t0 = dt.datetime(2024, 3, 1)
    inbox = tmp_path / "inbox"
    rows = [(1, "JURY1.1", "PRINT", "a", t0, None, None), (7, "JURY7.1", "PRINT", "b", t0, None, None)]
    spark.createDataFrame(rows, CONTENT_SCHEMA).write.parquet(str(inbox / "part1"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for refuse in ({7}, {7}, set()):
        ledger = run_outbox_stream(spark, str(inbox) + "/*", "PRINT", out, ck, RefuseOnce(refuse), 0, 0)
    tries = sorted((r.batch_id, r.delivered) for r in ledger.where("document_id = 'JURY7.1'").collect())
    assert tries == [(-2, True), (-1, False), (0, False)]
    assert ledger.where("document_id = 'JURY1.1'").count() == 1


def test_progress_of_an_empty_stream_is_empty(spark, medium, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    t = Tables(spark, medium)
    got = progress.run_task_progress(spark, str(inbox), t.scheduler_tasks, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert got.count() == 0

def test_outbox_stream_sends_a_delivered_document_no_more(spark, tmp_path):
    from docket.streaming.outbox_stream import CONTENT_SCHEMA, run_outbox_stream
    inbox = tmp_path / "inbox"
    rows = [(7, "JURY7.1", "PRINT", "b", None, None, None)]
    spark.createDataFrame(rows, CONTENT_SCHEMA).write.parquet(str(inbox / "part1"))
    for refuse in ({7}, set(), set(), set()):
        ledger = run_outbox_stream(spark, str(inbox) + "/*", "PRINT", str(tmp_path / "out"), str(tmp_path / "ck"),
                                   RefuseOnce(refuse), 0, 0)
    assert sorted(r.delivered for r in ledger.collect()) == [False, True]


def test_streams_run_below_the_contexts_checkpoint_folder(spark, small):
    # The context hands this folder out as file:/..., with a single slash.
    assert streaming_job.task_progress_stream(spark, small).count() > 0
    assert streaming_job.outbox_stream(spark, small, retry_limit=0, retry_delay_ms=0).count() > 0
