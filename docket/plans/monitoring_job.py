"""What needs attention in the back office, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docket.operators import checks, outbox, payments, pools, replies
from docket.sources.tables import Tables


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and money per court and state of their document."""
    t = Tables(spark, folder)
    return payments.payment_reconciliation(t.payment_data, t.content_store)


def unanswered_screening_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Screening tasks that still wait for the check service."""
    t = Tables(spark, folder)
    screening = t.status_replies.where(f"job_key = '{checks.CHECK_JOB}'")
    return checks.unanswered_tasks(t.scheduler_tasks, replies.parsed_replies(screening).where("valid"))


def job_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Series of failed tasks per job, and when the job worked again."""
    return checks.job_outages(Tables(spark, folder).scheduler_tasks)


def outbox_backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Documents queued, sent and waiting on each day."""
    return outbox.backlog_history(Tables(spark, folder).content_store)


def clashing_summonses(spark: SparkSession, folder: str) -> DataFrame:
    """Jurors that several pools bind on the same day."""
    return pools.clashing_summonses(Tables(spark, folder).pool_members)
