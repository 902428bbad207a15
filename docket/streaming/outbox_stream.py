"""Streaming outbox: each trigger drains new and previously failed documents.

New outbox rows arrive as files. Every micro-batch takes the channel's unsent
rows of the batch plus the documents parked after a failed delivery, writes
and delivers them, appends the delivery receipts to a ledger and parks the
documents that failed again. A micro-batch that runs twice (after a failure)
rewrites its own outputs, so delivery is at least once and the ledger holds
one entry per document and batch. A replay step before the stream retries
the parked documents, since a trigger without new input runs no batch.
"""

from __future__ import annotations

import time

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import outbox
from docket.sources.tables import path_exists

CONTENT_SCHEMA = ("request_id long, document_id string, file_type string, data string, "
                  "date_on_q_for_send timestamp_ntz, date_sent timestamp_ntz, failed_file_transfer boolean")

PARKED_SCHEMA = "request_id long, document_id string, data string, failed_file_transfer boolean"


def parked(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame | None:
    """Documents whose latest delivery failed, with their data.

    Each drain writes the parked set anew, also when nothing is left in it, in
    a folder named by time and batch; the latest finished one is current. A
    batch that runs again starts from the set that it found the first time.
    """
    if not path_exists(f"{out}/parked"):
        return None
    fs, local = pafs.FileSystem.from_uri(f"{out}/parked")
    versions = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(local))
                      if i.type == pafs.FileType.Directory and not i.base_name.endswith(f"_{before_batch}")
                      and fs.get_file_info(f"{i.path}/_SUCCESS").type != pafs.FileType.NotFound)
    return spark.read.schema(PARKED_SCHEMA).parquet(f"{out}/parked/{versions[-1]}") if versions else None


def _next_replay_id(out: str) -> int:
    """Replays run outside the stream and take ids -1, -2, ... in turn, so
    each keeps its own ledger entries."""
    fs, local = pafs.FileSystem.from_uri(f"{out}/ledger")
    if fs.get_file_info(local).type == pafs.FileType.NotFound:
        return -1
    listing = fs.get_file_info(pafs.FileSelector(local))
    replays = [i for i in listing if i.base_name.startswith("batch=-")]
    return -(len(replays) + 1)


def drain(spark: SparkSession, batch: DataFrame, batch_id: int, file_type: str, out: str, deliver) -> None:
    """One trigger's work: write, deliver, record and park."""
    from docket.plans.outbox_job import write_and_deliver

    pending = outbox.pending_documents(batch, file_type)
    held = parked(spark, out, batch_id)
    if held is not None:
        pending = pending.unionByName(held)
    run_dir = f"{out}/batches/{batch_id}"
    run = deliver(write_and_deliver, pending, run_dir)
    receipts = run.receipts.select("request_id", "document_id", "ok", "error")
    outcome = receipts.join(run.deliveries.select("document_id", "delivered", "attempts"), "document_id", "left")
    outcome.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/ledger/batch={batch_id}")
    failed = run.deliveries.where(~F.col("delivered")).select("document_id")
    docs = outbox.documents_to_write(pending)
    (docs.join(failed, "document_id", "left_semi")
     .select("request_id", "document_id", "data", F.lit(True).alias("failed_file_transfer"))
     .write.parquet(f"{out}/parked/v{time.time_ns():020d}_{batch_id}"))


def run_outbox_stream(spark: SparkSession, content_path: str, file_type: str, out: str, checkpoint: str,
                      transport, retry_limit: int, retry_delay_ms: int) -> DataFrame:
    """Drain what is available now; returns the delivery ledger."""
    def deliver(step, pending, run_dir):
        return step(spark, pending, file_type, run_dir, transport, retry_limit, retry_delay_ms, gate=False)

    held = parked(spark, out)
    if held is not None and held.limit(1).count():
        replay = spark.createDataFrame([], CONTENT_SCHEMA)
        drain(spark, replay, _next_replay_id(out), file_type, out, deliver)
    stream = spark.readStream.schema(CONTENT_SCHEMA).parquet(content_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: drain(spark, df, batch_id, file_type, out, deliver))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(f"{out}/ledger"):
        return spark.createDataFrame([], "request_id long, document_id string, ok boolean, error string, "
                                         "delivered boolean, attempts int, batch_id int")
    return spark.read.parquet(f"{out}/ledger")
