"""Outbox: selection, files, delivery with retry, marks, summaries, packing, purge."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from docket.functions import codes
from docket.operators import outbox, sinks
from docket.plans import outbox_job as job
from docket.plans.calendar import PURGE_CUTOFF
from tests.oracle import assert_same, render_sql

CONTENT = ("request_id long, document_id string, file_type string, data string, "
           "date_on_q_for_send timestamp_ntz, date_sent timestamp_ntz, failed_file_transfer boolean")
T0 = dt.datetime(2024, 1, 1)
RUN = dt.datetime(2024, 3, 26, 15, 35, 30)


class FailIds:
    """Made-up transport for the test: refuses the given request ids."""

    def __init__(self, bad=()):
        self.bad = set(bad)

    def send(self, file_type, document_id, request_id, source):
        return request_id not in self.bad and os.path.exists(source)


def content(spark, rows):
    return spark.createDataFrame(rows, CONTENT)


@pytest.mark.parametrize("file_type", ["PRINT", "PAYMENT"])
def test_selection_matches_sql(spark, medium, file_type):
    assert_same(job.pending_documents(spark, medium, file_type), medium,
                render_sql(outbox.PENDING_DOCUMENTS_SQL, file_type=file_type))
    assert_same(job.failed_documents(spark, medium, file_type), medium,
                render_sql(outbox.FAILED_DOCUMENTS_SQL, file_type=file_type))
    assert_same(job.misnamed_documents(spark, medium, file_type), medium,
                render_sql(outbox.MISNAMED_DOCUMENTS_SQL, file_type=file_type,
                           pattern=codes.CHANNEL_PATTERNS[file_type]))


def test_purge_matches_sql(spark, medium, scratch_dir):
    assert_same(job.retention_purge(spark, medium, out=scratch_dir), medium,
                render_sql(outbox.RETENTION_PURGE_SQL, cutoff=PURGE_CUTOFF))


def test_files_hold_exact_data_and_highest_request_wins(spark, scratch_dir):
    rows = [(1, "JURY1.1", "PRINT", "old", T0, None, None),
            (2, "JURY1.1", "PRINT", "new\nline", T0, None, None),
            (3, "../escape", "PRINT", "x", T0, None, None),
            (4, "JURY4.1", "PRINT", None, T0, None, None),
            (5, "JURY5.1", "PRINT", "", T0, None, None)]
    pending = outbox.pending_documents(content(spark, rows), "PRINT")
    receipts = sinks.write_documents(outbox.documents_to_write(pending), f"{scratch_dir}/files",
                                     f"{scratch_dir}/receipts")
    got = {r.document_id: (r.request_id, r.ok, r.error, r.n_bytes) for r in receipts.collect()}
    assert got == {"JURY1.1": (2, True, None, 8), "../escape": (3, False, "bad_name", None),
                   "JURY4.1": (4, False, "no_data", None), "JURY5.1": (5, True, None, 0)}
    with open(f"{scratch_dir}/files/JURY1.1", encoding="utf-8") as f:
        assert f.read() == "new\nline"
    assert sorted(os.listdir(f"{scratch_dir}/files")) == ["JURY1.1", "JURY5.1"]
    summary = outbox.generation_summary(receipts, "PRINT").collect()[0]
    assert summary.status == "PARTIAL_SUCCESS"
    assert summary.message == "2 files failed to generate out of 4."
    assert summary.meta_data["FAILED_TO_GENERATE_FILE_1"] == "../escape"
    assert summary.meta_data["FAILED_TO_GENERATE_FILE_2"] == "JURY4.1"


def test_generation_summary_vectors(spark):
    schema = "request_id long, document_id string, ok boolean, error string, n_bytes long"
    every = spark.createDataFrame([(i, f"DocId {i}", False, "no_data", None) for i in (1, 2, 3)], schema)
    row = outbox.generation_summary(every, "PRINT").collect()[0]
    assert (row.status, row.message) == ("PARTIAL_SUCCESS", "3 files failed to generate out of 3.")
    assert [row.meta_data[k] for k in ("TOTAL_FILES_TO_GENERATED", "TOTAL_FILES_GENERATED_SUCCESS",
                                       "TOTAL_FILES_GENERATED_UNSUCCESSFULLY")] == ["3", "0", "3"]
    empty = outbox.generation_summary(spark.createDataFrame([], schema), "PRINT").collect()[0]
    assert (empty.status, empty.message) == ("SUCCESS", None)


def delivery_vector(spark, n, failing):
    schema = "request_id long, document_id string, file_type string, delivered boolean, attempts int"
    rows = [(i, f"DocId {i}", "PRINT", i not in failing, 1) for i in range(1, n + 1)]
    row = outbox.delivery_summary(spark.createDataFrame(rows, schema), "PRINT").collect()[0]
    keys = ("TOTAL_FILES_TO_UPLOAD", "TOTAL_FILES_UPLOADED_SUCCESS", "TOTAL_FILES_UPLOADED_UNSUCCESSFULLY",
            "TOTAL_FILES_UPDATED_SUCCESS", "TOTAL_FILES_UPDATED_UNSUCCESSFULLY")
    return [int(row.meta_data[k]) for k in keys], row.status, row.message


def test_delivery_summary_vectors(spark):
    assert delivery_vector(spark, 3, set()) == ([3, 3, 0, 3, 0], "SUCCESS", "Successfully uploaded 3 files")
    assert delivery_vector(spark, 0, set()) == ([0, 0, 0, 0, 0], "SUCCESS", "No files found")
    assert delivery_vector(spark, 4, {2}) == ([4, 3, 1, 3, 1], "PARTIAL_SUCCESS", "1 files failed to upload out of 4")
    assert delivery_vector(spark, 3, {1, 2, 3}) == ([3, 0, 3, 0, 3], "FAILED", "3 files failed to upload out of 3")


@pytest.mark.parametrize("limit,attempts", [(3, 4), (0, 1), (-2, 1)])
def test_retry_attempts(spark, scratch_dir, limit, attempts):
    rows = [(7, "JURY7.1", "PRINT", "a", T0, None, None), (8, "JURY8.1", "PRINT", "b", T0, None, None)]
    run = job.write_and_deliver(spark, outbox.pending_documents(content(spark, rows), "PRINT"), "PRINT",
                                scratch_dir, FailIds({7}), limit, 0)
    got = {r.document_id: (r.delivered, r.attempts) for r in run.deliveries.collect()}
    assert got == {"JURY7.1": (False, attempts), "JURY8.1": (True, 1)}


def test_marks_follow_their_guards(spark):
    rows = [(1, "JURY1.1", "PRINT", "a", T0, None, True),
            (2, "JURY1.1", "PRINT", "a", T0, T0, False),
            (3, "JURY3.1", "PRINT", "b", T0, None, None),
            (4, "JURY3.1", "PRINT", "b", T0, T0, False),
            (5, "JURY3.1", "print", "b", T0, None, None)]
    df = content(spark, rows)
    deliveries = spark.createDataFrame([("JURY1.1", True), ("JURY3.1", False)],
                                       "document_id string, delivered boolean")
    sent = {r.request_id: (r.date_sent, r.failed_file_transfer)
            for r in outbox.mark_sent(df, deliveries, "PRINT", RUN).where("_changed").collect()}
    assert sent == {1: (RUN, False)}
    failed = {r.request_id: (r.date_sent, r.failed_file_transfer)
              for r in outbox.mark_failed(df, deliveries, "PRINT").where("_changed").collect()}
    assert failed == {3: (None, True), 4: (T0, True)}
    both = {r.request_id: (r.date_sent, r.failed_file_transfer, r._changed)
            for r in outbox.apply_deliveries(df, deliveries, "PRINT", RUN).collect()}
    assert both[1] == (RUN, False, True) and both[2] == (T0, False, False)
    assert both[4] == (T0, True, True) and both[5] == (None, None, False)


def test_export_skips_delivery_after_a_failed_write(spark, tmp_path):
    folder = tmp_path / "tables"
    rows = [(1, "JURY1.1", "PRINT", "a", T0, None, None), (2, "JURY2.1", "PRINT", None, T0, None, None)]
    content(spark, rows).write.parquet(str(folder / "content_store.parquet"))
    got = job.print_file_replay(spark, str(folder), transport=FailIds(), retry_delay_ms=0,
                                out=str(tmp_path / "run"))
    assert sorted(map(tuple, got.collect())) == [(1, "JURY1.1", None, None), (2, "JURY2.1", None, None)]


def test_export_delivers_and_a_second_run_resends_nothing(spark, tmp_path):
    folder = tmp_path / "tables"
    rows = [(1, "JURY1.1", "PRINT", "a", T0, None, True), (7, "JURY7.1", "PRINT", "b", T0, None, True),
            (9, "misnamed", "PRINT", "c", T0, None, True)]
    content(spark, rows).write.parquet(str(folder / "content_store.parquet"))
    got = {r.request_id: (r.date_sent, r.failed_file_transfer) for r in
           job.print_file_replay(spark, str(folder), transport=FailIds({7}), retry_delay_ms=0,
                                 out=str(tmp_path / "run1")).collect()}
    assert got == {1: (RUN, False), 7: (None, True), 9: (None, True)}
    next_folder = tmp_path / "next"
    os.makedirs(next_folder)
    os.rename(tmp_path / "run1" / "content_store", next_folder / "content_store.parquet")
    again = job.write_and_deliver(
        spark, outbox.failed_documents(outbox.pending_documents(
            spark.read.parquet(str(next_folder / "content_store.parquet")), "PRINT")),
        "PRINT", str(tmp_path / "run2"), FailIds({7}), 0, 0)
    assert sorted(r.document_id for r in again.deliveries.collect()) == ["JURY7.1"]


def test_print_packing_chunks_letters_in_id_order(spark, medium):
    from docket.sources.tables import Tables
    t = Tables(spark, medium)
    docs = outbox.pack_print_documents(t.bulk_print_data, t.t_form_attr, RUN, 100).collect()
    dims = {r.form_type for r in t.t_form_attr.collect()}
    letters = {}
    for r in t.bulk_print_data.orderBy("id").collect():
        if r.form_type in dims:
            letters.setdefault(r.form_type, []).append(r.detail_rec)
    want = {(f, i // 100): "\n".join(recs[i:i + 100]) for f, recs in letters.items() for i in range(0, len(recs), 100)}
    assert {(d.form_type, d.chunk_no): d.data for d in docs} == want
    assert all(d.n_lines <= 100 for d in docs)
    assert len({d.document_id for d in docs}) == len(docs)
    import re
    assert all(re.fullmatch(codes.CHANNEL_PATTERNS["PRINT"], d.document_id) for d in docs)


def test_payment_packing_stamps_every_unpacked_payment(spark, medium):
    from docket.sources.tables import Tables
    t = Tables(spark, medium)
    docs = outbox.pack_payment_documents(t.payment_data, RUN, 50)
    stamped = outbox.stamp_payments(t.payment_data, docs)
    assert stamped.where("expense_file_name is null").count() == 0
    assert stamped.count() == t.payment_data.count()
    names = [d.document_id for d in docs.collect()]
    import re
    assert len(set(names)) == len(names)
    assert all(re.fullmatch(codes.CHANNEL_PATTERNS["PAYMENT"], n) for n in names)


def test_payment_documents_are_numbered_consecutively_by_location_and_chunk(spark, medium):
    from docket.sources.tables import Tables
    docs = outbox.pack_payment_documents(Tables(spark, medium).payment_data, RUN, 50).collect()
    numbers = {(d.loc_code, d.chunk_no): int(d.document_id.split("_")[0]) for d in docs}
    in_order = sorted(numbers, key=lambda k: ("" if k[0] is None else "\x01" + k[0], k[1]))
    assert [numbers[k] for k in in_order] == list(range(1, len(docs) + 1))


PAYMENTS = ("payment_id long, loc_code string, juror_no string, creation_date timestamp_ntz, expense_total decimal(18,2), "
            "expense_file_name string, extracted boolean")


def payment_tables(spark, folder):
    """Two unpacked payments, and an outbox with one document per state."""
    from decimal import Decimal
    rows = [(1, "1_0000000000001.dat", "PAYMENT", "a", T0, None, None), (2, "2_0000000000001.dat", "PAYMENT", "b", T0, None, True),
            (3, "3_0000000000001.dat", "PAYMENT", "c", T0, None, True), (4, "4_0000000000001.dat", "PAYMENT", "d", T0, T0, False),
            (5, "JURY5.1", "PRINT", "e", T0, None, True)]
    content(spark, rows).write.parquet(str(folder / "content_store.parquet"))
    payments = [(1, "415", "100000001", T0, Decimal("10.00"), None, False), (2, "416", "100000002", T0, Decimal("2.50"), None, False),
                (3, "415", "100000003", T0, Decimal("1.00"), "4_0000000000001.dat", True)]
    spark.createDataFrame(payments, PAYMENTS).write.parquet(str(folder / "payment_data.parquet"))
    return str(folder)


def test_payment_export_packs_sends_and_marks(spark, tmp_path):
    folder, out = payment_tables(spark, tmp_path / "tables"), str(tmp_path / "run")
    got = job.payment_file_export(spark, folder, transport=FailIds({3}), retry_limit=0, retry_delay_ms=0, out=out).collect()
    assert {r.request_id: (r.date_sent, r.failed_file_transfer) for r in got} == {
        1: (RUN, False), 2: (RUN, False), 3: (None, True), 4: (T0, False)}
    # The two courts' payments were packed into a document each and sent in the same run.
    stored = spark.read.parquet(f"{out}/content_store")
    new = {r.document_id: r.date_sent for r in stored.where("request_id > 5").collect()}
    assert len(new) == 2 and set(new.values()) == {RUN}
    names = {r.payment_id: r.expense_file_name for r in spark.read.parquet(f"{out}/payment_data").collect()}
    assert {names[1], names[2]} == set(new) and names[3] == "4_0000000000001.dat"
    result = spark.read.parquet(f"{out}/run_result").first()
    assert (result.status, result.message) == ("PARTIAL_SUCCESS", "1 files failed to upload out of 5")
    assert result.meta_data["FAILED_TO_UPLOAD_FILE_1"] == "3_0000000000001.dat"


def test_payment_replay_sends_only_failed_documents(spark, tmp_path):
    folder, out = payment_tables(spark, tmp_path / "tables"), str(tmp_path / "run")
    got = job.payment_file_replay(spark, folder, transport=FailIds(), retry_delay_ms=0, out=out).collect()
    assert {r.request_id: (r.date_sent, r.failed_file_transfer) for r in got} == {
        1: (None, None), 2: (RUN, False), 3: (RUN, False), 4: (T0, False)}
    assert spark.read.parquet(f"{out}/content_store").count() == 5


def test_run_result_joins_writing_and_delivery(spark, tmp_path):
    folder = payment_tables(spark, tmp_path / "tables")
    sent = job.outbox_run_result(spark, folder, "PAYMENT", transport=FailIds(), retry_delay_ms=0, out=str(tmp_path / "a")).first()
    assert (sent.file_type, sent.status, sent.message) == ("PAYMENT", "SUCCESS", "Successfully uploaded 3 files")
    assert (sent.meta_data["TOTAL_FILES_TO_GENERATED"], sent.meta_data["TOTAL_FILES_TO_UPLOAD"]) == ("3", "3")
    damaged = tmp_path / "damaged"
    content(spark, [(1, "JURY1.1", "PRINT", "a", T0, None, None), (2, "JURY2.1", "PRINT", None, T0, None, None)]).write.parquet(
        str(damaged / "content_store.parquet"))
    # After a failed write nothing is delivered, so there are no delivery counts.
    stopped = job.outbox_run_result(spark, str(damaged), transport=FailIds(), out=str(tmp_path / "b")).first()
    assert (stopped.status, stopped.message) == ("PARTIAL_SUCCESS", "1 files failed to generate out of 2.")
    assert "TOTAL_FILES_TO_UPLOAD" not in stopped.meta_data
