"""The screening job and its parts, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import screening, sinks
from docket.operators.ranking import ordered_rank, string_prefix_bucket
from docket.session import run_folder
from docket.sources.tables import Tables

JOB_KEY = "PNC_BATCH"
TASK_ID = 1
STATUS_UPDATE = "status_update"
CHECK_BATCH = "check_batch"
#: Envelopes sent in order by one task; each holds a whole batch of requests.
ENVELOPES_PER_STEP = 1000
#: The result of a run that an error has ended.
CRASHED = "FAILED_UNEXPECTED_EXCEPTION"


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return screening.candidate_typed_read(Tables(spark, folder).pnc_candidates)


def candidate_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    return _candidates(spark, folder)


def completeness_split(spark: SparkSession, folder: str) -> DataFrame:
    return screening.completeness_split(_candidates(spark, folder))


def status_transitions(spark: SparkSession, folder: str, sender=None, out: str | None = None) -> DataFrame:
    """The status change set, written below ``out`` and sent as one status
    update per changed juror (in juror-number order, stopping at the first
    failure). Returns the change set."""
    out = out or run_folder(spark, "status_transitions")
    screening.status_transitions(_candidates(spark, folder)).write.mode("overwrite").parquet(f"{out}/status_changes")
    changes = spark.read.parquet(f"{out}/status_changes")
    sinks.dispatch(_status_updates(changes), sender or SpoolSender(f"{out}/spool"), f"{out}/dispatch/{STATUS_UPDATE}")
    return changes


def check_requests(spark: SparkSession, folder: str) -> DataFrame:
    return screening.check_requests(_candidates(spark, folder))


def validate_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit every check request. The requests are written in one pass below
    ``out``: valid ones to ``requests/outcome=accepted``, the others with
    their violations to ``requests/outcome=quarantine``."""
    out = out or run_folder(spark, "validate_requests")
    requests = check_requests(spark, folder)
    v = screening.request_violations(requests)
    audited = requests.select("*", (F.size(v) == 0).alias("valid"), v.alias("violations"))
    return sinks.split_write(audited, "valid", f"{out}/requests").select("juror_number", "valid", "violations")


def request_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return screening.request_violation_counts(screening.validate_requests(check_requests(spark, folder)))


def assign_batches(spark: SparkSession, folder: str, size: int = screening.BATCH_SIZE) -> DataFrame:
    return screening.assign_batches(_candidates(spark, folder), size)


def bulk_payloads(spark: SparkSession, folder: str, job_key: str = JOB_KEY, task_id: int = TASK_ID,
                  size: int = screening.BATCH_SIZE) -> DataFrame:
    return screening.bulk_payloads(_candidates(spark, folder), job_key, task_id, size)


def dispatch_summary(spark: SparkSession, folder: str, job_key: str = JOB_KEY, task_id: int = TASK_ID,
                     size: int = screening.BATCH_SIZE) -> DataFrame:
    return (screening.dispatch_summary(_candidates(spark, folder), job_key, task_id, size)
            .select("job_key", "task_id", "status", "message", "meta_data"))


class SpoolSender:
    """Records each outside call as one JSON file in a spool folder.

    A relay that owns the service credentials picks the files up; the file
    name is the call's idempotency key, so a repeated call replaces its file.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._opened = None

    def send(self, kind: str, key: str, payload: str) -> bool:
        if self._opened is None:  # once per task, not per call
            fs, root = sinks._filesystem(self.folder)
            fs.create_dir(root, recursive=True)
            self._opened = fs, root
        fs, root = self._opened
        name = f"{kind}-{key}.json"
        if sinks.bad_name(name):
            return False
        with fs.open_output_stream(f"{root}/{name}") as out:
            out.write(payload.encode("utf-8"))
        return True


def _status_updates(changes: DataFrame) -> DataFrame:
    """One call per changed juror, numbered from 1 by juror number."""
    ranked = ordered_rank(changes, ["juror_number"], string_prefix_bucket("juror_number", screening.RANK_PREFIX))
    return ranked.select((F.col("rank") + 1).alias("call_no"), F.lit(STATUS_UPDATE).alias("kind"), F.col("juror_number").alias("key"),
                         F.to_json(F.struct(F.col("new_status").alias("police_check"))).alias("payload"))


def _dispatch_run(candidates: DataFrame, job_key: str, task_id: int, size: int, sender, out: str) -> DataFrame:
    """Store the status changes and the envelopes of a run, and send them in this order.

    Returns the receipts of the calls made; the first failed call is the last.
    """
    spark = candidates.sparkSession
    screening.status_transitions(candidates).write.parquet(f"{out}/status_changes")
    screening.bulk_payloads(candidates, job_key, task_id, size).write.parquet(f"{out}/envelopes")
    changes = spark.read.parquet(f"{out}/status_changes")
    batches = spark.read.parquet(f"{out}/envelopes").select(
        (F.col("batch_no") + 1 + changes.count()).alias("call_no"), F.lit(CHECK_BATCH).alias("kind"),
        F.col("batch_no").cast("string").alias("key"), F.col("payload_json").alias("payload"))
    sender = sender or SpoolSender(f"{out}/spool")
    if sinks.dispatch(_status_updates(changes), sender, f"{out}/dispatch/{STATUS_UPDATE}").where("not sent").isEmpty():
        sinks.dispatch(batches, sender, f"{out}/dispatch/{CHECK_BATCH}", ENVELOPES_PER_STEP)
    return calls_made(spark, out)


def dispatch_sink(spark: SparkSession, folder: str, job_key: str = JOB_KEY, task_id: int = TASK_ID,
                  size: int = screening.BATCH_SIZE, sender=None, out: str | None = None) -> DataFrame:
    """Send the status changes by juror number, then the check envelopes by batch, one call each.

    The first failed call is the last one made, of either kind. Returns the call receipts.
    """
    return _dispatch_run(_candidates(spark, folder), job_key, task_id, size, sender, out or run_folder(spark, "dispatch_sink"))


def pnc_batch_dispatch(spark: SparkSession, folder: str, job_key: str = JOB_KEY, task_id: int = TASK_ID,
                       size: int = screening.BATCH_SIZE, sender=None, out: str | None = None) -> DataFrame:
    """The screening job: gate, flag, batch, send and record expected totals.

    Writes the status change set, the envelopes, the call receipts (see ``calls_made``) and
    the run's result with the task's seed counters below ``out``, then returns the
    run's summary row. The first call that fails ends the run with an error; its
    result is then FAILED_UNEXPECTED_EXCEPTION, without counters.
    """
    out = out or run_folder(spark, "pnc_batch_dispatch")
    candidates = _candidates(spark, folder)
    failed = _dispatch_run(candidates, job_key, task_id, size, sender, out).where("not sent").first()
    if failed:
        error = f"{failed.kind} call {failed.key} failed: {failed.error}"
        spark.createDataFrame([(job_key, task_id, CRASHED, None, error, {})],
                              "job_key string, task_id long, status string, message string, error string, "
                              "meta_data map<string,string>").write.parquet(f"{out}/run_result")
        raise RuntimeError(error)
    screening.dispatch_summary(candidates, job_key, task_id, size).write.parquet(f"{out}/run_result")
    return spark.read.parquet(f"{out}/run_result").select(
        "status", "message", "total_checks_requested", "total_batches_requested")


def calls_made(spark: SparkSession, out: str) -> DataFrame:
    """The receipts of a run that wrote to ``out``, also of one that a failed call has ended."""
    return sinks.read_receipts(spark, f"{out}/dispatch/*")
