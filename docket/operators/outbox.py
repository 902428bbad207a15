"""The document outbox: select, write, deliver, mark, summarise, pack, purge.

The outbox table is a queue whose ``date_sent`` column marks delivery. A run
selects the unsent documents of one channel, writes one file per document
name (the highest request id wins a repeated name), delivers the files whose
names fit the channel's pattern and marks the rows sent or failed. Updates
never touch the input: each step returns the next snapshot of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.functions import codes
from docket.functions.dates import ntz
from docket.functions.text import whole_match
from docket.operators.ranking import integer_bucket, ordered_rank
from docket.operators.sinks import keyed_update

DOCUMENT_COLUMNS = ("request_id", "document_id", "data", "failed_file_transfer")
MARK_COLUMNS = ("request_id", "document_id", "date_sent", "failed_file_transfer")
ROW_LIMIT = 2000
# Letter ids sharing all but their low 11 bits form one ranking bucket, so a
# bucket holds at most 2,048 letters however many one form has.
ID_BUCKET_BITS = 11


def channel_pattern(file_type: str) -> str:
    return codes.CHANNEL_PATTERNS[file_type]


def pending_documents(content: DataFrame, file_type: str) -> DataFrame:
    """Unsent documents of one channel; the type must match exactly."""
    return (content.where((F.col("file_type") == file_type) & F.col("date_sent").isNull())
            .select(*DOCUMENT_COLUMNS))


def failed_documents(pending: DataFrame) -> DataFrame:
    """Pending documents whose last transfer failed; a null flag is false."""
    return pending.where(F.coalesce(F.col("failed_file_transfer"), F.lit(False)))


def documents_to_write(pending: DataFrame) -> DataFrame:
    """One row per document name: the one with the highest request id.

    ``max_by`` aggregates map-side, so each name's winner crosses the
    shuffle once, with its data.
    """
    best = F.max_by(F.struct("request_id", "data"), "request_id")
    return (pending.groupBy("document_id").agg(best.alias("w"))
            .select(F.col("w.request_id").alias("request_id"), "document_id", F.col("w.data").alias("data")))


def numbered_entries(names: Column, prefix: str) -> Column:
    """Map entries PREFIX<i> -> i-th name (from 1) of a sorted name array."""
    return F.transform(names, lambda name, i: F.struct(
        F.concat(F.lit(prefix), (i + 1).cast("string")).alias("key"), name.alias("value")))


def generation_summary(receipts: DataFrame, file_type: str) -> DataFrame:
    """Result of the file-writing step: counts and the failed names in order."""
    agg = receipts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("done"),
        F.array_sort(F.collect_list(F.when(~F.col("ok"), F.col("document_id")))).alias("failed_names"))
    failed = F.col("total") - F.col("done")
    counts = F.array(
        F.struct(F.lit("TOTAL_FILES_TO_GENERATED").alias("key"), F.col("total").cast("string").alias("value")),
        F.struct(F.lit("TOTAL_FILES_GENERATED_SUCCESS").alias("key"), F.col("done").cast("string").alias("value")),
        F.struct(F.lit("TOTAL_FILES_GENERATED_UNSUCCESSFULLY").alias("key"), failed.cast("string").alias("value")))
    meta = F.map_from_entries(F.concat(counts, numbered_entries(F.col("failed_names"), "FAILED_TO_GENERATE_FILE_")))
    return agg.select(
        F.lit(file_type).alias("file_type"),
        F.when(failed == 0, F.lit("SUCCESS")).otherwise(F.lit("PARTIAL_SUCCESS")).alias("status"),
        F.when(failed > 0, F.format_string("%d files failed to generate out of %d.", failed, F.col("total")))
        .alias("message"),
        meta.alias("meta_data"))


def deliverable_documents(receipts: DataFrame, file_type: str) -> DataFrame:
    """Written documents whose whole name fits the channel's pattern."""
    return (receipts.where(F.col("ok") & whole_match("document_id", channel_pattern(file_type)))
            .select("request_id", "document_id", F.lit(file_type).alias("file_type")))


def misnamed_documents(pending: DataFrame, file_type: str) -> DataFrame:
    """Pending documents whose names can never be delivered on the channel."""
    fits = F.coalesce(whole_match("document_id", channel_pattern(file_type)), F.lit(False))
    return pending.where(~fits).select("request_id", "document_id")


def delivery_summary(deliveries: DataFrame, file_type: str) -> DataFrame:
    """Result of the delivery step: five counters, failed names, status, message.

    A failed upload also counts as a failed update.
    """
    agg = deliveries.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("delivered")).alias("f"),
        F.array_sort(F.collect_list(F.when(~F.col("delivered"), F.col("document_id")))).alias("failed_names"))
    n, f = F.col("n"), F.col("f")

    def entry(key, value):
        return F.struct(F.lit(key).alias("key"), value.cast("string").alias("value"))

    counts = F.array(entry("TOTAL_FILES_TO_UPLOAD", n), entry("TOTAL_FILES_UPLOADED_SUCCESS", n - f),
                     entry("TOTAL_FILES_UPLOADED_UNSUCCESSFULLY", f), entry("TOTAL_FILES_UPDATED_SUCCESS", n - f),
                     entry("TOTAL_FILES_UPDATED_UNSUCCESSFULLY", f))
    meta = F.map_from_entries(F.concat(counts, numbered_entries(F.col("failed_names"), "FAILED_TO_UPLOAD_FILE_")))
    failed_message = F.format_string("%d files failed to upload out of %d", f, n)
    status = (F.when(n == 0, F.lit("SUCCESS")).when(f == 0, F.lit("SUCCESS"))
              .when(f == n, F.lit("FAILED")).otherwise(F.lit("PARTIAL_SUCCESS")))
    message = (F.when(n == 0, F.lit("No files found"))
               .when(f == 0, F.format_string("Successfully uploaded %d files", n))
               .otherwise(failed_message))
    return agg.select(F.lit(file_type).alias("file_type"), status.alias("status"), message.alias("message"),
                      meta.alias("meta_data"))


def mark_sent(content: DataFrame, deliveries: DataFrame, file_type: str, run_ts: dt.datetime) -> DataFrame:
    """Next outbox snapshot: delivered names still unsent are stamped sent.

    Returns all rows with a ``_changed`` flag.
    """
    done = deliveries.where("delivered").select("document_id", F.lit(file_type).alias("file_type"))
    return keyed_update(content, done, ["document_id", "file_type"],
                        {"date_sent": ntz(run_ts), "failed_file_transfer": F.lit(False)},
                        guard=F.col("date_sent").isNull())


def mark_failed(content: DataFrame, deliveries: DataFrame, file_type: str) -> DataFrame:
    """Next outbox snapshot: every row of an undelivered name is flagged,
    sent or not. Returns all rows with a ``_changed`` flag."""
    failed = deliveries.where(~F.col("delivered")).select("document_id", F.lit(file_type).alias("file_type"))
    return keyed_update(content, failed, ["document_id", "file_type"], {"failed_file_transfer": F.lit(True)})


def apply_deliveries(content: DataFrame, deliveries: DataFrame, file_type: str,
                     run_ts: dt.datetime) -> DataFrame:
    """Both marks in one pass: the next outbox snapshot with a ``_changed`` flag."""
    outcome = deliveries.select("document_id", F.lit(file_type).alias("file_type"),
                                F.col("delivered").alias("_delivered")).distinct()
    joined = content.join(outcome, ["document_id", "file_type"], "left")
    sent_now = F.coalesce(F.col("_delivered") & F.col("date_sent").isNull(), F.lit(False))
    failed_now = F.coalesce(~F.col("_delivered"), F.lit(False))
    cols = []
    for c in content.columns:
        if c == "date_sent":
            cols.append(F.when(sent_now, ntz(run_ts)).otherwise(F.col(c)).alias(c))
        elif c == "failed_file_transfer":
            cols.append(F.when(sent_now, F.lit(False)).when(failed_now, F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, (sent_now | failed_now).alias("_changed"))


def pack_print_documents(bulk_print: DataFrame, forms: DataFrame, run_ts: dt.datetime,
                         row_limit: int = ROW_LIMIT) -> DataFrame:
    """Letters packed into PRINT documents of at most ``row_limit`` lines per form.

    Letters of a form are ranked by id with the bucketed rank, so a form
    holding most letters is still ranked in parallel; each document then
    gathers at most ``row_limit`` lines.
    """
    codes_df = forms.select("form_type").distinct()
    letters = bulk_print.join(codes_df, "form_type", "left_semi").select("form_type", "id", "detail_rec")
    ranked = ordered_rank(letters, ["id"], integer_bucket("id", ID_BUCKET_BITS), ["form_type"])
    chunked = ranked.withColumn("chunk_no", F.floor(F.col("rank") / row_limit).cast("int"))
    docs = chunked.groupBy("form_type", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("id", "detail_rec"))).alias("lines"))
    stamp = f"{run_ts:%Y%m%d%H%M%S}"
    return docs.select(
        F.format_string(f"JURY{stamp}.%05d_%s", F.col("chunk_no"), F.col("form_type")).alias("document_id"),
        "form_type", "chunk_no",
        F.size("lines").cast("int").alias("n_lines"),
        F.array_join(F.transform("lines", lambda x: x["detail_rec"]), "\n").alias("data"),
        F.lit("PRINT").alias("file_type"))


def pack_payment_documents(payments: DataFrame, run_ts: dt.datetime, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Unpacked payments packed into PAYMENT documents per court location.

    A payment is unpacked while it names no payment file. Lines are ordered by
    payment id, at most ``row_limit`` per document; each line holds the
    payment id, juror number, creation time and amount. Returns one row per
    document, with the ids of the payments it packs for ``stamp_payments``.
    """
    unpacked = payments.where(F.col("expense_file_name").isNull())
    ranked = ordered_rank(unpacked.select("loc_code", "payment_id", "juror_no", "creation_date", "expense_total"),
                          ["payment_id"], integer_bucket("payment_id", ID_BUCKET_BITS), ["loc_code"])
    chunked = ranked.withColumn("chunk_no", F.floor(F.col("rank") / row_limit).cast("int"))
    line = F.concat_ws(",", F.col("payment_id").cast("string"), F.coalesce("juror_no", F.lit("")),
                       F.date_format("creation_date", "yyyy-MM-dd HH:mm:ss"),
                       F.coalesce(F.col("expense_total").cast("string"), F.lit("")))
    docs = chunked.groupBy("loc_code", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col("payment_id"), line.alias("line")))).alias("lines"))
    # Documents are numbered in (location, chunk) order. A location's first
    # number follows the documents of the locations before it; that offset
    # comes from one count per location, so the documents and their lines
    # are never sorted together.
    per_loc = chunked.groupBy("loc_code").agg(F.max("chunk_no").alias("_last"))
    earlier = Window.orderBy(F.col("loc_code").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_loc.select(F.col("loc_code").alias("_loc"),
                             F.coalesce(F.sum(F.col("_last") + 1).over(earlier), F.lit(0)).alias("_offset"))
    numbered = (docs.join(offsets, docs["loc_code"].eqNullSafe(offsets["_loc"]))
                .withColumn("doc_no", (F.col("_offset") + F.col("chunk_no")).cast("long")))
    millis = int(run_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return numbered.select(
        F.format_string("%d_%013d.dat", F.col("doc_no") + 1, F.lit(millis)).alias("document_id"),
        "loc_code", "chunk_no", F.size("lines").cast("int").alias("n_lines"),
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("data"),
        F.lit("PAYMENT").alias("file_type"),
        F.transform("lines", lambda x: x["payment_id"]).alias("payment_ids"))


def append_documents(content: DataFrame, docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The outbox with new unsent documents appended under new request ids."""
    top = content.agg(F.coalesce(F.max("request_id"), F.lit(0)).alias("_top"))
    # Names of one run share a long stamp; the first 24 characters reach the
    # chunk number, so ranking buckets stay small.
    ranked = ordered_rank(docs.select("document_id", "file_type", "data"), ["document_id"],
                          F.substring("document_id", 1, 24), None, "_seq")
    # The top id is a single row: attach it by a constant key.
    new = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k").select(
        (F.col("_top") + F.col("_seq") + 1).cast("long").alias("request_id"),
        "document_id", "file_type", "data",
        ntz(run_ts).alias("date_on_q_for_send"),
        F.lit(None).cast("timestamp_ntz").alias("date_sent"),
        F.lit(None).cast("boolean").alias("failed_file_transfer"))
    return content.unionByName(new.select(*content.columns))


def stamp_payments(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Payments with the file name of the document that packs them."""
    links = docs.select(F.explode("payment_ids").alias("payment_id"), F.col("document_id").alias("_file"))
    joined = payments.join(links, "payment_id", "left")
    return joined.select(*[F.coalesce(F.col("_file"), F.col(c)).alias(c) if c == "expense_file_name"
                           else F.col(c) for c in payments.columns])


def retention_purge(content: DataFrame, payments: DataFrame, cutoff: dt.datetime):
    """Documents sent before ``cutoff`` and the payments pointing at them.

    A payment goes with its file only when the name is an expired PAYMENT
    document and no unexpired document has that name. Returns the surviving
    outbox, the surviving payments and a one-row audit of counts.
    """
    expired = F.coalesce(F.col("date_sent") < ntz(cutoff), F.lit(False))
    gone_docs = content.where(expired)
    kept_docs = content.where(~expired)
    kept_names = kept_docs.select("document_id").distinct()
    gone_names = (gone_docs.where(F.col("file_type") == "PAYMENT").select("document_id").distinct()
                  .join(kept_names, "document_id", "left_anti"))
    gone_payments = payments.join(gone_names, F.col("expense_file_name") == F.col("document_id"), "left_semi")
    kept_payments = payments.join(gone_names, F.col("expense_file_name") == F.col("document_id"), "left_anti")
    return kept_docs, kept_payments, gone_docs, gone_payments



def backlog_history(content_store: DataFrame) -> DataFrame:
    """Documents queued, sent and still waiting at the end of each day, per channel, and the oldest that waits.

    Documents are first counted by channel, day of queueing and day of sending, so all further
    work depends on the number of days only. A day's oldest document comes from the earliest day that still
    has one waiting; later days only count from when that is done.
    """
    queue_day, sent_day = F.to_date("date_on_q_for_send").alias("queue_day"), F.to_date("date_sent").alias("sent_day")
    groups = (content_store.where(F.col("file_type").isin(*codes.CHANNEL_PATTERNS)).groupBy("file_type", queue_day, sent_day)
              .agg(F.count(F.lit(1)).alias("n"), F.min("date_on_q_for_send").alias("oldest")))
    waits = F.col("sent_day").isNull() | (F.col("sent_day") > F.col("queue_day"))
    changes = groups.select("file_type", F.explode(F.array(
        F.struct(F.col("queue_day").alias("day"), F.col("n").alias("queued"), F.lit(0).cast("long").alias("sent"),
                 F.when(waits, F.col("n")).otherwise(0).alias("change")),
        F.struct(F.col("sent_day").alias("day"), F.lit(0).cast("long").alias("queued"), F.col("n").alias("sent"),
                 F.when(waits, -F.col("n")).otherwise(0).alias("change")))).alias("c")).where("c.day is not null")
    known = changes.groupBy("file_type", "c.day").agg(*[F.sum(f"c.{c}").alias(c) for c in ("queued", "sent", "change")])
    span = known.groupBy("file_type").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("file_type", F.explode(F.sequence("first", "last")).alias("day")).join(known, ["file_type", "day"], "left")

    kept = groups.where(waits).join(span, "file_type").select(
        "file_type", "queue_day", "oldest", F.coalesce("sent_day", F.date_add("last", 1)).alias("until"))
    earlier = Window.partitionBy("file_type").orderBy("queue_day").rowsBetween(Window.unboundedPreceding, -1)
    busy = (kept.groupBy("file_type", "queue_day").agg(F.max("until").alias("gone"))
            .select("file_type", "queue_day", F.greatest("queue_day", F.max("gone").over(earlier)).alias("from")))
    oldest = (kept.join(busy, ["file_type", "queue_day"]).where("from < until")
              .select("file_type", F.explode(F.sequence("from", F.date_sub("until", 1))).alias("day"), "oldest")
              .groupBy("file_type", "day").agg(F.min("oldest").alias("oldest")))
    waiting = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("file_type").orderBy("day"))
    return days.join(oldest, ["file_type", "day"], "left").select(
        "file_type", "day", F.coalesce("queued", F.lit(0)).alias("queued"), F.coalesce("sent", F.lit(0)).alias("sent"),
        waiting.alias("waiting"), "oldest")


# Expected-result SQL (DuckDB) of the unsent documents of a channel.
PENDING_DOCUMENTS_SQL = """
SELECT request_id, document_id, data, failed_file_transfer FROM content_store
WHERE file_type = '$file_type' AND date_sent IS NULL
"""

# Expected-result SQL (DuckDB) of the unsent documents whose last transfer failed.
FAILED_DOCUMENTS_SQL = PENDING_DOCUMENTS_SQL + " AND coalesce(failed_file_transfer, false)"

# Expected-result SQL (DuckDB) of the pending documents with undeliverable names.
MISNAMED_DOCUMENTS_SQL = """
SELECT request_id, document_id FROM content_store
WHERE file_type = '$file_type' AND date_sent IS NULL AND NOT regexp_full_match(document_id, '$pattern')
"""

# Expected-result SQL (DuckDB) of the purge audit counts.
RETENTION_PURGE_SQL = """
WITH gone AS (SELECT * FROM content_store WHERE date_sent < TIMESTAMP '$cutoff'),
kept AS (SELECT * FROM content_store WHERE NOT coalesce(date_sent < TIMESTAMP '$cutoff', false)),
names AS (SELECT DISTINCT document_id FROM gone WHERE file_type = 'PAYMENT'
          EXCEPT SELECT document_id FROM kept),
pay_gone AS (SELECT * FROM payment_data WHERE expense_file_name IN (SELECT document_id FROM names))
SELECT (SELECT count(*) FROM gone) AS documents_purged, (SELECT count(*) FROM pay_gone) AS payments_purged,
       (SELECT count(*) FROM kept) AS documents_kept,
       (SELECT count(*) FROM payment_data) - (SELECT count(*) FROM pay_gone) AS payments_kept
"""

# Expected-result SQL (DuckDB) of the backlog by day.
BACKLOG_HISTORY_SQL = """
WITH c AS (SELECT file_type, date_on_q_for_send AS q, CAST(date_on_q_for_send AS DATE) AS qd, CAST(date_sent AS DATE) AS sd
           FROM content_store WHERE file_type IN ('PRINT', 'PAYMENT')),
s AS (SELECT file_type, min(least(qd, coalesce(sd, qd))) AS a, max(greatest(qd, coalesce(sd, qd))) AS b FROM c GROUP BY file_type),
d AS (SELECT file_type, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.file_type, d.day, count(*) FILTER (WHERE c.qd = d.day) AS queued, count(*) FILTER (WHERE c.sd = d.day) AS sent,
       count(*) FILTER (WHERE c.qd <= d.day AND (c.sd IS NULL OR c.sd > d.day)) AS waiting,
       min(c.q) FILTER (WHERE c.qd <= d.day AND (c.sd IS NULL OR c.sd > d.day)) AS oldest
FROM d JOIN c ON c.file_type = d.file_type GROUP BY d.file_type, d.day
"""
