"""Statistics refreshes, housekeeping and pool transfer over a folder of tables.

Each refresh recounts its window, replaces it in its statistics table below
the run folder and returns the recounted rows. In the history, RRES is a reply,
ADEF a deferral and AEDF an excusal, and replies by the SYSTEM user are those
processed online. Summonses and replies with their channel and language
have tables of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import pools, stats
from docket.plans.budget import SUCCESS, Budget
from docket.plans.calendar import AS_OF
from docket.session import run_folder
from docket.sources.tables import Tables, path_exists, read_table

# Month windows of the configured refreshes.
WINDOWS = {"response_times": 6, "welsh_online": 6, "thirdparty_online": 6, "deferrals": 11,
           "excusals": 11, "service": 84}
# Retention and transfer defaults of the folder-level jobs.
HOUSEKEEPING_CUTOFF = dt.datetime(2024, 1, 15)
DIGITAL_CUTOFF = dt.datetime(2024, 2, 1)
# Shares of the jurors that a time-limited purge handles one after the other.
PURGE_SLICES = 16


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).juror_history


def _store(spark: SparkSession, df: DataFrame, out: str | None, name: str, previous: str | None,
           replace) -> DataFrame:
    """Write the refreshed statistics table and return the recounted rows.

    The recount is written once and read back, so the history is scanned
    once per refresh: the new table and the returned rows both come from the
    small written recount.
    """
    out = out or run_folder(spark, name)
    df.write.mode("overwrite").parquet(f"{out}/{name}.recount")
    fresh = spark.read.schema(df.schema).parquet(f"{out}/{name}.recount")
    table = spark.read.parquet(previous) if previous else None
    replace(table, fresh).write.mode("overwrite").parquet(f"{out}/{name}")
    return fresh


def monthly_stats_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = 6,
                          dims: tuple = ("history_code",), previous: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Events per month and dimensions for the trailing window."""
    counts = stats.monthly_counts(_history(spark, folder), as_of, months, list(dims))
    return _store(spark, counts, out, "monthly_stats", previous,
                  lambda t, c: stats.replace_months(t, c, as_of, months))


def snapshot_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, previous: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Letters not yet extracted for print, per form, stamped with the run date."""
    snap = stats.snapshot_counts(Tables(spark, folder).bulk_print_data, as_of,
                                 F.col("extracted_flag") == "N", ["form_type"])
    return _store(spark, snap, out, "snapshot_stats", previous,
                  lambda t, c: stats.replace_snapshot(t, c, as_of))


def response_times_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                         months: int = WINDOWS["response_times"], out: str | None = None) -> DataFrame:
    """How many summoned jurors replied, and how soon, per month of the summons."""
    t = Tables(spark, folder)
    result = stats.response_times(t.pool_members, t.summons_replies, as_of, months)
    return _store(spark, result, out, "response_times", None,
                  lambda t, c: stats.replace_months(t, c, as_of, months))


def welsh_online_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       months: int = WINDOWS["welsh_online"], out: str | None = None) -> DataFrame:
    """Replies in Welsh that came online, per month and the court that holds the pool.

    Channel and language are read in any case. Replies for unknown pools have no court.
    """
    t = Tables(spark, folder)
    welsh = (F.upper("channel") == "ONLINE") & (F.upper("language") == "CY")
    by_pool = stats.monthly_counts(t.summons_replies, as_of, months, ["pool_no"], welsh, "received_at")
    owners = t.pools.groupBy("pool_no").agg(F.min("owner").alias("court"))
    counts = by_pool.join(owners, "pool_no", "left").groupBy("month", "court").agg(F.sum("count").alias("count"))
    return _store(spark, counts, out, "welsh_online", None, lambda t, c: stats.replace_months(t, c, as_of, months))


def _event_stats(spark: SparkSession, folder: str, as_of: dt.date, months: int, name: str, out: str | None, events: DataFrame | None,
                 condition=None, dims: tuple = ("court",)) -> DataFrame:
    """Events of one kind per month and court, from ``events`` if they are counted already."""
    if events is None:
        events = stats.event_counts(_history(spark, folder), as_of, months)
    counts = stats.recount(events, as_of, months, dims, condition)
    return _store(spark, counts, out, name, None, lambda t, c: stats.replace_months(t, c, as_of, months))


def thirdparty_online_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = WINDOWS["thirdparty_online"],
                            out: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Replies keyed in by staff on a juror's behalf (a reply not by the
    SYSTEM user), per month and owning court."""
    return _event_stats(spark, folder, as_of, months, "thirdparty_online", out, events,
                        (F.col("history_code") == stats.RESPONSE) & F.col("by_staff"))


def deferral_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = WINDOWS["deferrals"],
                   out: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Deferrals per month and owning court."""
    return _event_stats(spark, folder, as_of, months, "deferrals", out, events, F.col("history_code") == stats.DEFERRAL)


def excusal_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = WINDOWS["excusals"],
                  out: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Excusals per month and owning court."""
    return _event_stats(spark, folder, as_of, months, "excusals", out, events, F.col("history_code") == stats.EXCUSAL)


def service_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = WINDOWS["service"],
                  out: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Every history event per month, code and owning court."""
    return _event_stats(spark, folder, as_of, months, "service", out, events, dims=("history_code", "court"))


def auto_processed_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                         out: str | None = None) -> DataFrame:
    """Replies processed automatically yesterday, per owning court."""
    h = _history(spark, folder).withColumn("court", stats.court_of(F.col("pool_no")))
    condition = (F.col("history_code") == stats.RESPONSE) & (F.col("user_id") == stats.AUTO_USER) \
        & stats.day_range(as_of, 1)
    snap = stats.snapshot_counts(h, as_of, condition, ["court"])
    return _store(spark, snap, out, "auto_processed", None, lambda t, c: stats.replace_snapshot(t, c, as_of))


def unprocessed_responses_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                                out: str | None = None) -> DataFrame:
    """Jurors whose latest event is a reply processed online with no later
    action, per owning court, as of the run date."""
    latest = stats.latest_events(_history(spark, folder).where(F.col("date_created") < F.lit(as_of).cast("timestamp_ntz")))
    latest = latest.withColumn("court", stats.court_of(F.col("pool_no")))
    condition = (F.col("history_code") == stats.RESPONSE) & (F.col("user_id") == stats.AUTO_USER)
    snap = stats.snapshot_counts(latest, as_of, condition, ["court"])
    return _store(spark, snap, out, "unprocessed_responses", None, lambda t, c: stats.replace_snapshot(t, c, as_of))


def performance_stats_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                              out: str | None = None) -> DataFrame:
    """Run the eight dashboard refreshes in turn; one row per refresh.

    The four that count history events share one count over the longest of their windows.
    """
    out = out or run_folder(spark, "performance_stats_refresh")
    stats.event_counts(_history(spark, folder), as_of, WINDOWS["service"]).write.mode("overwrite").parquet(f"{out}/events")
    shared = {"events": spark.read.parquet(f"{out}/events")}
    jobs = [("auto_processed", None, auto_processed_stats), ("response_times", 6, response_times_stats),
            ("unprocessed_responses", None, unprocessed_responses_stats), ("welsh_online", 6, welsh_online_stats),
            ("thirdparty_online", 6, thirdparty_online_stats), ("deferrals", 11, deferral_stats),
            ("excusals", 11, excusal_stats), ("service", 84, service_stats)]
    results, counted = [], ("thirdparty_online", "deferrals", "excusals", "service")
    for seq, (name, months, fn) in enumerate(jobs, start=1):
        try:
            fn(spark, folder, as_of, out=f"{out}/{name}", **(shared if name in counted else {}))
            n = spark.read.parquet(f"{out}/{name}/{name}").count()
            results.append((seq, name, months, n, "SUCCESS", None))
        except Exception as exc:
            results.append((seq, name, months, None, "FAILED", str(exc)))
    return spark.createDataFrame(results, "seq int, refresh string, months int, table_rows long, "
                                          "status string, message string")


def _audit_row(status: str, **counts: DataFrame) -> DataFrame:
    """One audit row from single-row count frames, each holding one column
    named by its keyword, followed by the status. The frames are stacked and
    folded by one global aggregate, so no join is needed."""
    stacked = None
    for name, frame in counts.items():
        part = frame.select(F.lit(name).alias("_m"), F.col(frame.columns[0]).cast("long").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("_m") == name, F.col("_v"))).alias(name) for name in counts]) \
        .withColumn("status", F.lit(status))


def housekeeping_standard(spark: SparkSession, folder: str, cutoff: dt.datetime = HOUSEKEEPING_CUTOFF,
                          courts: tuple | None = None, max_seconds: float | None = None,
                          out: str | None = None) -> DataFrame:
    """Purge the history of jurors inactive since before ``cutoff``.

    With ``courts``, only jurors whose latest pool belongs to one of them.
    Writes the surviving history and returns one audit row. There is no time
    limit by default; for ``max_seconds`` see ``_purge``.
    """
    out = out or run_folder(spark, "housekeeping_standard")
    history = _history(spark, folder)
    stats.expired_jurors(history, cutoff, list(courts) if courts else None).write.parquet(f"{out}/expired_jurors")
    gone = spark.read.parquet(f"{out}/expired_jurors")
    status, done = _purge(history, lambda rows: rows.join(gone, "juror_no", "left_anti"), max_seconds, out)
    jurors = gone.where(_slice().isin(done)).agg(F.count(F.lit(1)).alias("jurors_purged"))
    return _purge_audit(spark, history, out, status, jurors_purged=jurors)


def housekeeping_digital(spark: SparkSession, folder: str, cutoff: dt.datetime = DIGITAL_CUTOFF,
                         max_seconds: float | None = None, out: str | None = None) -> DataFrame:
    """Purge online reply records (replies by the SYSTEM user) older than
    ``cutoff``. Writes the surviving history and returns one audit row. There
    is no time limit by default; for ``max_seconds`` see ``_purge``."""
    out = out or run_folder(spark, "housekeeping_digital")
    history = _history(spark, folder)
    expired = F.coalesce((F.col("history_code") == stats.RESPONSE) & (F.col("user_id") == stats.AUTO_USER)
                         & (F.col("date_created") < F.lit(cutoff).cast("timestamp_ntz")), F.lit(False))
    status, _ = _purge(history, lambda rows: rows.where(~expired), max_seconds, out)
    return _purge_audit(spark, history, out, status)


def _slice() -> F.Column:
    """The slice of a juror's rows; all rows of one juror share it."""
    return F.pmod(F.xxhash64("juror_no"), F.lit(PURGE_SLICES))


def _purge(history: DataFrame, survivors, max_seconds: float | None, out: str) -> tuple[str, list[int]]:
    """Write what ``survivors`` leaves of the history to ``out``/juror_history.

    Without a limit that is one pass. With one, the history is first split by
    juror, and then purged slice by slice until the time is spent. Finished slices count; the rest of the
    history is then copied as it is, and the status is TIMED_OUT. Returns the
    status and the purged slices.
    """
    target, slices = f"{out}/juror_history", [*range(PURGE_SLICES)]
    if max_seconds is None:
        survivors(history).write.parquet(target)
        return SUCCESS, slices
    done: list[int] = []
    split = f"{out}/juror_history.slices"
    with Budget(history.sparkSession, max_seconds, "purge") as budget:
        ready = budget.run(lambda: history.withColumn("slice", _slice()).write.partitionBy("slice").parquet(split))
        for number in slices if ready else []:
            rows = history.sparkSession.read.schema(history.schema).parquet(f"{split}/slice={number}") if path_exists(
                f"{split}/slice={number}") else history.limit(0)
            if not budget.run(lambda: survivors(rows).write.mode("append").parquet(target)):
                break
            done.append(number)
    if len(done) < len(slices):
        history.where(~_slice().isin(done)).write.mode("append").parquet(target)
    return budget.status, done


def _purge_audit(spark: SparkSession, history: DataFrame, out: str, status: str, **counts: DataFrame) -> DataFrame:
    """The audit row of a purge: rows gone and kept, after the given counts."""
    total = history.agg(F.count(F.lit(1)).alias("rows"))
    kept = spark.read.schema(history.schema).parquet(f"{out}/juror_history").agg(F.count(F.lit(1)).alias("rows_kept"))
    row = _audit_row(status, **counts, rows=total, rows_kept=kept)
    return row.select(*counts, (F.col("rows") - F.col("rows_kept")).alias("rows_purged"), "rows_kept", "status")


def ownership_transfer(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Hand the pools that are due, and their members, to the court where they serve.

    A pool is due once its transfer day has come and another court, or none, still holds it.
    Pool numbers stay. Writes the next snapshots of ``pools`` and ``pool_members`` and
    returns one row per pool handed over.
    """
    out = out or run_folder(spark, "ownership_transfer")
    t = Tables(spark, folder)
    pools.due_pools(t.pools, as_of).write.mode("overwrite").parquet(f"{out}/transfers")
    due = spark.read.parquet(f"{out}/transfers")
    for name in ("pools", "pool_members"):
        pools.with_new_owner(read_table(spark, folder, name), due).write.mode("overwrite").parquet(f"{out}/{name}")
    members = t.pool_members.groupBy("pool_no").agg(F.count(F.lit(1)).alias("members"))
    return due.join(members, "pool_no", "left").select(
        "pool_no", "old_court", "new_court", "transfer_on", F.coalesce("members", F.lit(0)).alias("members"))
