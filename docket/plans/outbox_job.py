"""The outbox jobs and their parts, over a folder of tables.

A run writes everything it produces below one fresh run folder: the files,
the write and delivery receipts, the next outbox snapshot (and payment
snapshot after packing) and the run result. Inputs are never modified.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions import codes
from docket.operators import outbox, rollup, sinks
from docket.plans.calendar import PURGE_CUTOFF, RUN_TS
from docket.session import run_folder
from docket.sources.tables import Tables

# Fixed wait between delivery attempts per channel, in milliseconds.
CHANNEL_RETRY_DELAY_MS = {"PRINT": 95_000, "PAYMENT": 10_000}
# Concurrent transfer sessions per channel.
TRANSFER_SESSIONS = 10


def pending_documents(spark: SparkSession, folder: str, file_type: str = "PRINT") -> DataFrame:
    return outbox.pending_documents(Tables(spark, folder).content_store, file_type)


def failed_documents(spark: SparkSession, folder: str, file_type: str = "PRINT") -> DataFrame:
    return outbox.failed_documents(pending_documents(spark, folder, file_type))


def misnamed_documents(spark: SparkSession, folder: str, file_type: str = "PRINT") -> DataFrame:
    return outbox.misnamed_documents(pending_documents(spark, folder, file_type), file_type)


def _write(spark: SparkSession, pending: DataFrame, out: str) -> DataFrame:
    return sinks.write_documents(outbox.documents_to_write(pending), f"{out}/files", f"{out}/write_receipts")


def generate_document_files(spark: SparkSession, folder: str, file_type: str = "PRINT",
                            out: str | None = None) -> DataFrame:
    """Write the pending documents of a channel as files; one receipt per name."""
    out = out or run_folder(spark, "generate_document_files")
    return _write(spark, pending_documents(spark, folder, file_type), out)


def generation_summary(spark: SparkSession, folder: str, file_type: str = "PRINT",
                       out: str | None = None) -> DataFrame:
    return outbox.generation_summary(generate_document_files(spark, folder, file_type, out), file_type)


def deliverable_documents(spark: SparkSession, folder: str, file_type: str = "PRINT",
                          out: str | None = None) -> DataFrame:
    return outbox.deliverable_documents(generate_document_files(spark, folder, file_type, out), file_type)


def default_transport(out: str) -> sinks.FolderTransport:
    """Delivery into per-channel drop folders of the run."""
    return sinks.FolderTransport({ft: f"{out}/delivered/{ft}" for ft in codes.CHANNEL_PATTERNS})


@dataclass
class Delivery:
    """What one write-and-deliver pass produced."""

    receipts: DataFrame
    deliveries: DataFrame | None
    generation: DataFrame
    summary: DataFrame | None


def write_and_deliver(spark: SparkSession, pending: DataFrame, file_type: str, out: str, transport=None,
                      retry_limit: int | None = None, retry_delay_ms: int | None = None,
                      gate: bool = True) -> Delivery:
    """Write the pending documents, then deliver the written ones.

    With ``gate`` set, any failed write skips delivery for the whole run.
    """
    receipts = _write(spark, pending, out)
    generation = outbox.generation_summary(receipts, file_type)
    failed = receipts.where(~F.col("ok")).count()
    if gate and failed:
        return Delivery(receipts, None, generation, None)
    limit = codes.CHANNEL_RETRY_LIMITS[file_type] if retry_limit is None else retry_limit
    delay = CHANNEL_RETRY_DELAY_MS[file_type] if retry_delay_ms is None else retry_delay_ms
    deliveries = sinks.deliver_files(outbox.deliverable_documents(receipts, file_type), f"{out}/files",
                                     transport or default_transport(out), limit, delay,
                                     f"{out}/delivery_receipts", TRANSFER_SESSIONS)
    return Delivery(receipts, deliveries, generation, outbox.delivery_summary(deliveries, file_type))


def deliver_with_retry(spark: SparkSession, folder: str, file_type: str = "PRINT", transport=None,
                       retry_limit: int | None = None, retry_delay_ms: int | None = None,
                       out: str | None = None) -> DataFrame:
    """Deliver every written, well-named pending document; one row per document."""
    out = out or run_folder(spark, "deliver_with_retry")
    run = write_and_deliver(spark, pending_documents(spark, folder, file_type), file_type, out, transport,
                            retry_limit, retry_delay_ms, gate=False)
    return run.deliveries.select("document_id", "file_type", "delivered", "attempts")


def delivery_summary(spark: SparkSession, folder: str, file_type: str = "PRINT", transport=None,
                     retry_limit: int | None = None, retry_delay_ms: int | None = None,
                     out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "delivery_summary")
    run = write_and_deliver(spark, pending_documents(spark, folder, file_type), file_type, out, transport,
                            retry_limit, retry_delay_ms, gate=False)
    return run.summary


def _marked(spark: SparkSession, folder: str, file_type: str, run_ts: dt.datetime, transport,
            retry_limit, retry_delay_ms, out: str, which: str) -> DataFrame:
    content = Tables(spark, folder).content_store
    run = write_and_deliver(spark, outbox.pending_documents(content, file_type), file_type, out, transport,
                            retry_limit, retry_delay_ms, gate=False)
    if which == "sent":
        snapshot = outbox.mark_sent(content, run.deliveries, file_type, run_ts)
    else:
        snapshot = outbox.mark_failed(content, run.deliveries, file_type)
    snapshot.drop("_changed").write.mode("overwrite").parquet(f"{out}/content_store")
    changed = snapshot.where("_changed").select("request_id")
    return (spark.read.parquet(f"{out}/content_store").join(changed, "request_id", "left_semi")
            .select(*outbox.MARK_COLUMNS))


def mark_sent(spark: SparkSession, folder: str, file_type: str = "PRINT", run_ts: dt.datetime = RUN_TS,
              transport=None, retry_limit: int | None = None, retry_delay_ms: int | None = None,
              out: str | None = None) -> DataFrame:
    """Rows stamped sent by a delivery run, with their new values."""
    out = out or run_folder(spark, "mark_sent")
    return _marked(spark, folder, file_type, run_ts, transport, retry_limit, retry_delay_ms, out, "sent")


def mark_failed(spark: SparkSession, folder: str, file_type: str = "PRINT", run_ts: dt.datetime = RUN_TS,
                transport=None, retry_limit: int | None = None, retry_delay_ms: int | None = None,
                out: str | None = None) -> DataFrame:
    """Rows flagged failed by a delivery run, with their new values."""
    out = out or run_folder(spark, "mark_failed")
    return _marked(spark, folder, file_type, run_ts, transport, retry_limit, retry_delay_ms, out, "failed")


def _run_result(run: Delivery, file_type: str) -> DataFrame:
    steps = run.generation.select(F.lit(1).alias("seq"), "*")
    if run.summary is not None:
        steps = steps.unionByName(run.summary.select(F.lit(2).alias("seq"), "*"))
    steps = steps.withColumn("error", F.lit(None).cast("string"))
    return rollup.rollup(steps, ["file_type"], ["seq"]).select("file_type", "status", "message", "meta_data")


def outbox_run_result(spark: SparkSession, folder: str, file_type: str = "PRINT", run_ts: dt.datetime = RUN_TS,
                      transport=None, retry_limit: int | None = None, retry_delay_ms: int | None = None,
                      out: str | None = None) -> DataFrame:
    """The rolled-up result of one outbox run: writing, then delivery if no
    write failed."""
    out = out or run_folder(spark, "outbox_run_result")
    run = write_and_deliver(spark, pending_documents(spark, folder, file_type), file_type, out, transport,
                            retry_limit, retry_delay_ms, gate=True)
    return _run_result(run, file_type)


def export(spark: SparkSession, folder: str, file_type: str, replay: bool, run_ts: dt.datetime = RUN_TS,
           transport=None, retry_limit: int | None = None, retry_delay_ms: int | None = None,
           row_limit: int = outbox.ROW_LIMIT, out: str | None = None) -> DataFrame:
    """One outbox run for a channel: assemble (unless replaying), write,
    deliver, mark. Returns the channel's pre-existing rows after the run."""
    out = out or run_folder(spark, f"{file_type.lower()}_file_{'replay' if replay else 'export'}")
    t = Tables(spark, folder)
    content = t.content_store
    before = content.where(F.col("file_type") == file_type).select("request_id")
    if not replay:
        if file_type == "PRINT":
            docs = outbox.pack_print_documents(t.bulk_print_data, t.t_form_attr, run_ts, row_limit)
        else:
            docs = outbox.pack_payment_documents(t.payment_data, run_ts, row_limit)
        docs.write.mode("overwrite").parquet(f"{out}/packed_documents")
        docs = spark.read.parquet(f"{out}/packed_documents")
        if file_type == "PAYMENT":
            outbox.stamp_payments(t.payment_data, docs).write.mode("overwrite").parquet(f"{out}/payment_data")
        # Only the new documents are stored here; the whole outbox is written once, after delivery.
        content = outbox.append_documents(content, docs, run_ts)
    pending = outbox.pending_documents(content, file_type)
    if replay:
        pending = outbox.failed_documents(pending)
    run = write_and_deliver(spark, pending, file_type, out, transport, retry_limit, retry_delay_ms, gate=True)
    if run.deliveries is not None:
        content = outbox.apply_deliveries(content, run.deliveries, file_type, run_ts).drop("_changed")
    content.write.mode("overwrite").parquet(f"{out}/content_store")
    _run_result(run, file_type).write.mode("overwrite").parquet(f"{out}/run_result")
    after = spark.read.parquet(f"{out}/content_store")
    return after.join(before, "request_id", "left_semi").select(*outbox.MARK_COLUMNS)


def print_file_export(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return export(spark, folder, "PRINT", False, **kw)


def print_file_replay(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return export(spark, folder, "PRINT", True, **kw)


def payment_file_export(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return export(spark, folder, "PAYMENT", False, **kw)


def payment_file_replay(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return export(spark, folder, "PAYMENT", True, **kw)


def pack_print_documents(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS,
                         row_limit: int = outbox.ROW_LIMIT, out: str | None = None) -> DataFrame:
    """Pack waiting letters into PRINT documents and append them to the outbox."""
    out = out or run_folder(spark, "pack_print_documents")
    t = Tables(spark, folder)
    docs = outbox.pack_print_documents(t.bulk_print_data, t.t_form_attr, run_ts, row_limit)
    docs.write.mode("overwrite").parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    outbox.append_documents(t.content_store, docs, run_ts).write.mode("overwrite").parquet(f"{out}/content_store")
    return docs


def pack_payment_documents(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS,
                           row_limit: int = outbox.ROW_LIMIT, out: str | None = None) -> DataFrame:
    """Pack unpacked payments into PAYMENT documents; stamp the payments."""
    out = out or run_folder(spark, "pack_payment_documents")
    t = Tables(spark, folder)
    docs = outbox.pack_payment_documents(t.payment_data, run_ts, row_limit)
    docs.write.mode("overwrite").parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    outbox.append_documents(t.content_store, docs, run_ts).write.mode("overwrite").parquet(f"{out}/content_store")
    outbox.stamp_payments(t.payment_data, docs).write.mode("overwrite").parquet(f"{out}/payment_data")
    return docs.select("document_id", "loc_code", "chunk_no", "n_lines", "data", "file_type")


def retention_purge(spark: SparkSession, folder: str, cutoff: dt.datetime = PURGE_CUTOFF,
                    out: str | None = None) -> DataFrame:
    """Purge documents sent before ``cutoff`` and their payments; audit counts."""
    out = out or run_folder(spark, "retention_purge")
    t = Tables(spark, folder)
    kept_docs, kept_payments, gone_docs, gone_payments = outbox.retention_purge(
        t.content_store, t.payment_data, cutoff)
    kept_docs.write.mode("overwrite").parquet(f"{out}/content_store")
    kept_payments.write.mode("overwrite").parquet(f"{out}/payment_data")
    counts = [gone_docs.agg(F.count(F.lit(1)).alias("documents_purged")),
              gone_payments.agg(F.count(F.lit(1)).alias("payments_purged")),
              spark.read.parquet(f"{out}/content_store").agg(F.count(F.lit(1)).alias("documents_kept")),
              spark.read.parquet(f"{out}/payment_data").agg(F.count(F.lit(1)).alias("payments_kept"))]
    row = counts[0].withColumn("_k", F.lit(1))
    for c in counts[1:]:
        row = row.join(c.withColumn("_k", F.lit(1)), "_k")
    return row.select("documents_purged", "payments_purged", "documents_kept", "payments_kept")
