"""Streaming reply job: each task's counters and status as replies arrive.

Replies stream in. Each micro-batch is parsed and matched to the static task
table; invalid and unmatched replies go to the quarantine, matched ones are
appended to a reply log below the output folder. What the batch does to each
task is saved as one summary row. A task's summaries merge in any order, so
its state follows from one row per micro-batch that touched it, late replies
included, and equals the batch result over the same rows. The log is read
again only for the few tasks where a reply may have been rejected.

Every write of a micro-batch goes to a folder named by its batch id and
overwrites it. After a stop, the checkpoint replays an unfinished batch with
the same id and the same rows, so no reply is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import replies as ops
from docket.sources.tables import path_exists

REPLY_SCHEMA = "reply_id long, job_key string, task_id long, received_at timestamp_ntz, payload string"


def _batch_writer(tasks: DataFrame, out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = ops.parsed_replies(batch)
        matches = ops.match_replies(parsed, tasks)
        quarantine = (parsed.where(~F.col("valid")).select("reply_id", "reason")
                      .unionByName(matches.where(~F.col("matched"))
                                   .select("reply_id", F.col("error").alias("reason"))))
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        logged, summaries = f"{out}/log/batch={batch_id}", f"{out}/summaries/batch={batch_id}"
        ops.with_values(matches.where("matched")).write.mode("overwrite").parquet(logged)
        ops.summarised(spark.read.parquet(logged), ops.TASK_KEY).write.mode("overwrite").parquet(summaries)
        touched = spark.read.parquet(summaries).select(*ops.TASK_KEY)

        def so_far(table: str, keys: DataFrame) -> DataFrame:
            return (spark.read.parquet(f"{out}/{table}").where(F.col("batch") <= batch_id).drop("batch")
                    .join(keys, ops.TASK_KEY, "left_semi"))

        updated = ops.completion_of_summaries(ops.merged(so_far("summaries", touched)), tasks, lambda keys: so_far("log", keys))
        (updated.select(*ops.TASK_KEY, "status", "message", F.to_json("meta_data").alias("meta_json"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}"))
    return process


def run_task_progress(spark: SparkSession, replies_path: str, tasks: DataFrame, out: str,
                      checkpoint: str) -> DataFrame:
    """Drain the replies available now into the log, quarantine and update tables.

    Each run resumes from ``checkpoint``. Returns each task's latest state.
    """
    stream = spark.readStream.schema(REPLY_SCHEMA).parquet(replies_path)
    query = (stream.writeStream.foreachBatch(_batch_writer(tasks, out))
             .option("checkpointLocation", f"{checkpoint}/replies").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_states(spark, out)


UPDATE_SCHEMA = "job_key string, task_id long, status string, message string, meta_json string, batch_id int"


def latest_states(spark: SparkSession, out: str) -> DataFrame:
    """Each task's state as last emitted: the re-fold of its latest batch.
    Empty when no batch has run yet."""
    if path_exists(f"{out}/updates"):
        updates = spark.read.parquet(f"{out}/updates")
    else:
        updates = spark.createDataFrame([], UPDATE_SCHEMA)
    last = updates.groupBy(*ops.TASK_KEY).agg(
        F.max_by(F.struct("status", "message", "meta_json"), "batch_id").alias("s"))
    return last.select(*ops.TASK_KEY, F.col("s.status").alias("status"), F.col("s.message").alias("message"),
                       F.from_json("s.meta_json", "map<string,string>").alias("meta_data"))
