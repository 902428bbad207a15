"""Streaming jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docket.session import run_folder
from docket.sources.tables import Tables, table_path
from docket.streaming import outbox_stream as outbox_streaming
from docket.streaming import task_progress as progress


def stream_path(folder: str, name: str) -> str:
    """A path pattern a file stream can watch for one table's files.

    A table stored as a folder is watched as such; a table stored as a single
    file is matched by a one-file pattern.
    """
    import pyarrow.fs as pafs

    path = table_path(folder, name)
    fs, local = pafs.FileSystem.from_uri(path)
    if fs.get_file_info(local).type == pafs.FileType.Directory:
        return path
    return path[:-1] + f"[{path[-1]}]"


def task_progress_stream(spark: SparkSession, folder: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Drain the reply stream into the reply log and task updates; each task's latest state."""
    out = out or run_folder(spark, "task_progress_stream")
    return progress.run_task_progress(spark, stream_path(folder, "status_replies"),
                                      Tables(spark, folder).scheduler_tasks, out, checkpoint or f"{out}/_checkpoint")


def outbox_stream(spark: SparkSession, folder: str, file_type: str = "PRINT", transport=None,
                  retry_limit: int | None = None, retry_delay_ms: int | None = None, out: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Drain the outbox stream of a channel; returns the delivery ledger."""
    from docket.functions import codes
    from docket.plans import outbox_job

    out = out or run_folder(spark, "outbox_stream")
    limit = codes.CHANNEL_RETRY_LIMITS[file_type] if retry_limit is None else retry_limit
    delay = outbox_job.CHANNEL_RETRY_DELAY_MS[file_type] if retry_delay_ms is None else retry_delay_ms
    return outbox_streaming.run_outbox_stream(
        spark, stream_path(folder, "content_store"), file_type, out, checkpoint or f"{out}/_checkpoint",
        transport or outbox_job.default_transport(out), limit, delay)
