"""Rolling step results up into one run result.

The highest-priority status wins, non-blank messages are joined in step order
with the two characters backslash and n, the last error wins, and counter
maps are merged with later steps winning. A run of one step keeps its message
as it is, even blank; a run without counters has an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.functions import codes
from docket.functions.text import is_blank

MESSAGE_SEPARATOR = "\\n"


def status_priority(col: Column) -> Column:
    """1 for the lowest run status up to 9 for the highest, null for null."""
    return F.array_position(F.array(*[F.lit(s) for s in codes.RUN_STATUSES]), col)


def _ordered_join(col: str, order_cols: list[str], separator: str) -> Column:
    """``col`` values of a group joined in step order, nulls skipped."""
    order = ", ".join(f"`{c}`" for c in order_cols)
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"listagg(`{col}`, '{sep}') WITHIN GROUP (ORDER BY {order})")


def merged_counters(steps: DataFrame, group_cols: list[str], order: Column) -> DataFrame:
    """Per group, the union of the steps' counter maps, the last step's value
    winning a key, null included. Entries are merged per (group, key), so a group with very
    many steps is never gathered into one row before the merge."""
    entries = steps.select(*group_cols, order.alias("_o"),
                           F.explode("meta_data").alias("_key", "_value"))
    last = (entries.groupBy(*group_cols, "_key")
            .agg(F.max_by("_value", "_o").alias("_value")))
    return last.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("_key", "_value"))).alias("_merged"))


def rollup(steps: DataFrame, group_cols: list[str], order_cols: list[str],
           keep: list[str] | None = None, extra: list[Column] | None = None) -> DataFrame:
    """One result per group of step results.

    ``steps`` has status, message, error and meta_data columns. Status,
    error and the single-step case come from grouped aggregates that combine
    map-side; messages are joined in order by one ordered string aggregate;
    counter maps are merged per key. No group's steps are gathered whole.
    ``keep`` columns take the first step's value; ``extra`` aggregates are
    computed in the same pass and returned after the result columns.
    """
    keep = keep or []
    extra = extra or []
    order = F.struct(*[F.col(c) for c in order_cols])
    first = F.struct(F.col("status").alias("status"), F.col("message").alias("message"),
                     F.col("error").alias("error"))
    grouped = steps.withColumn("_m", F.when(~is_blank(F.col("message")), F.col("message"))).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(first, order).alias("_first"),
        F.max_by(F.col("status"), status_priority(F.col("status"))).alias("status"),
        F.max_by(F.col("error"), F.when(F.col("error").isNotNull(), order)).alias("error"),
        _ordered_join("_m", order_cols, MESSAGE_SEPARATOR).alias("_joined"),
        *[F.min_by(F.col(c), order).alias(c) for c in keep], *extra)
    extra_names = grouped.columns[len(grouped.columns) - len(extra):]
    merged = merged_counters(steps, group_cols, order)
    out = grouped.join(merged, group_cols, "left")
    single = F.col("_n") == 1
    return out.select(
        *group_cols, *keep,
        F.when(single, F.col("_first.status")).otherwise(F.col("status")).alias("status"),
        F.when(single, F.col("_first.message")).otherwise(F.col("_joined")).alias("message"),
        F.when(single, F.col("_first.error")).otherwise(F.col("error")).alias("error"),
        F.coalesce(F.col("_merged"), F.create_map().cast("map<string,string>")).alias("meta_data"),
        *extra_names)


def job_result_rollup(step_results: DataFrame) -> DataFrame:
    """One result per job run, steps ordered by step number then result id,
    with the time its last step finished."""
    return (rollup(step_results, ["run_id"], ["step_no", "result_id"], keep=["job_name"],
                   extra=[F.max("finished_at").alias("finished_at")])
            .select("run_id", "job_name", "status", "message", "error", "meta_data", "finished_at"))


def report_to_tasks(tasks: DataFrame, results: DataFrame, job_runs: DataFrame) -> DataFrame:
    """The next snapshot of the scheduler tasks with each run's result reported.

    ``job_runs`` names the task (``job_key`` and ``task_id``) that started each
    ``run_id``; runs started by hand have none and report to nobody. Of several runs of one
    task, the one that finished last counts. The task takes the run's status (its own when the run
    has none) and message, its counters overlaid by the run's, and the time
    the run finished when later. Tasks without a run are unchanged; ``_changed``
    marks the reported ones.
    """
    started = job_runs.where("job_key is not null and task_id is not null").select("run_id", "job_key", "task_id")
    last = F.max_by(F.struct("status", "message", "meta_data", "finished_at"), F.struct("finished_at", "run_id"))
    res = (results.join(started, "run_id").groupBy("job_key", "task_id").agg(last.alias("r"))
           .select("job_key", "task_id", F.lit(True).alias("_hit"), F.col("r.status").alias("_status"),
                   F.col("r.message").alias("_message"), F.col("r.meta_data").alias("_meta"), F.col("r.finished_at").alias("_finished")))
    joined = tasks.join(res, ["job_key", "task_id"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    empty = F.create_map().cast("map<string,string>")
    run_meta = F.coalesce(F.col("_meta"), empty)
    overlaid = F.map_concat(
        F.map_filter(F.coalesce(F.col("meta_data"), empty), lambda k, v: ~F.array_contains(F.map_keys(run_meta), k)),
        run_meta)
    new = {
        "status": F.coalesce(F.col("_status"), F.col("status")),
        "message": F.col("_message"),
        "meta_data": overlaid,
        "last_updated_at": F.greatest(F.col("last_updated_at"), F.col("_finished")),
    }
    cols = [F.when(hit, new[c]).otherwise(F.col(c)).cast(tasks.schema[c].dataType).alias(c) if c in new
            else F.col(c) for c in tasks.columns]
    return joined.select(*cols, hit.alias("_changed"))
