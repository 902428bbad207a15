"""Side-effecting sinks: document files, delivery with retry, dispatch, updates.

Side effects run on the executors inside ``mapInArrow`` and yield one receipt
per row. Receipts are written once to a table and read back, so summaries and
later steps never re-run the side effect, and a retried task repeats only
idempotent work (a file is written under a temporary name and renamed; a
delivery passes ``(file_type, document_id)`` as its idempotency key). Delivery
is at least once.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WRITE_RECEIPT = "request_id long, document_id string, ok boolean, error string, n_bytes long"
DELIVERY_RECEIPT = "request_id long, document_id string, file_type string, delivered boolean, attempts int"
DISPATCH_RECEIPT = "call_no long, kind string, key string, sent boolean, error string"
#: Outside calls made in order by one task.
CALLS_PER_STEP = 100_000

_WRITE_ARROW = pa.schema([("request_id", pa.int64()), ("document_id", pa.string()), ("ok", pa.bool_()),
                          ("error", pa.string()), ("n_bytes", pa.int64())])
_DELIVERY_ARROW = pa.schema([("request_id", pa.int64()), ("document_id", pa.string()),
                             ("file_type", pa.string()), ("delivered", pa.bool_()), ("attempts", pa.int32())])
_DISPATCH_ARROW = pa.schema([("call_no", pa.int64()), ("kind", pa.string()), ("key", pa.string()), ("sent", pa.bool_()),
                             ("error", pa.string())])


def bad_name(name) -> bool:
    """Names that are empty, a directory alias or leave the target folder."""
    return (name is None or name in ("", ".", "..") or "/" in name or "\\" in name)


def _filesystem(uri: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(uri)


def _write_one(fs, root: str, name: str, data: str) -> int:
    payload = data.encode("utf-8")
    tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(payload)
    fs.move(tmp, f"{root}/{name}")
    return len(payload)


def _document_writer(folder: str):
    def write(batches):
        fs, root = _filesystem(folder)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            cols = batch.to_pydict()
            out = {"request_id": [], "document_id": [], "ok": [], "error": [], "n_bytes": []}
            for rid, name, data in zip(cols["request_id"], cols["document_id"], cols["data"]):
                error, size = None, None
                if data is None:
                    error = "no_data"
                elif bad_name(name):
                    error = "bad_name"
                else:
                    try:
                        size = _write_one(fs, root, name, data)
                    except OSError as exc:
                        error = f"write_failed: {exc}"
                out["request_id"].append(rid)
                out["document_id"].append(name)
                out["ok"].append(error is None)
                out["error"].append(error)
                out["n_bytes"].append(size)
            yield pa.RecordBatch.from_pydict(out, schema=_WRITE_ARROW)
    return write


def write_documents(docs: DataFrame, folder: str, receipts_path: str | None = None) -> DataFrame:
    """Write each row's ``data`` as a file named ``document_id`` in ``folder``.

    ``docs`` has request_id, document_id and data. A row with null data or an
    unsafe name writes nothing and gets a failed receipt; the others go on.
    Receipts are stored at ``receipts_path`` (default: a sibling of
    ``folder``) and returned from there.
    """
    spark = docs.sparkSession
    path = receipts_path or f"{folder.rstrip('/')}.receipts"
    (docs.select("request_id", "document_id", "data")
     .mapInArrow(_document_writer(folder), WRITE_RECEIPT)
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


class FolderTransport:
    """Delivers files by copying them into one drop folder per channel.

    ``drops`` maps a file type to a folder URI (local, HDFS or object store,
    as pyarrow's file systems understand them). The copy goes under a
    temporary name and is renamed, so a repeated delivery replaces the file.
    """

    def __init__(self, drops: dict[str, str]):
        self.drops = dict(drops)

    def send(self, file_type: str, document_id: str, request_id: int, source: str) -> bool:
        drop = self.drops.get(file_type)
        if drop is None:
            return False
        src_fs, src_path = _filesystem(source)
        dst_fs, dst_root = _filesystem(drop)
        dst_fs.create_dir(dst_root, recursive=True)
        tmp = f"{dst_root}/.{document_id}.{uuid.uuid4().hex}.tmp"
        with src_fs.open_input_stream(src_path) as src, dst_fs.open_output_stream(tmp) as dst:
            while True:
                chunk = src.read(1 << 20)
                if not chunk:
                    break
                dst.write(chunk)
        dst_fs.move(tmp, f"{dst_root}/{document_id}")
        return True


def attempts_allowed(retry_limit: int) -> int:
    """One attempt plus the retries; a negative limit means no retry."""
    return 1 + max(int(retry_limit), 0)


def _deliverer(folder: str, transport, attempt: int):
    def deliver(batches):
        for batch in batches:
            cols = batch.to_pydict()
            delivered = []
            for rid, name, ftype in zip(cols["request_id"], cols["document_id"], cols["file_type"]):
                try:
                    delivered.append(bool(transport.send(ftype, name, rid, f"{folder.rstrip('/')}/{name}")))
                except Exception:
                    delivered.append(False)
            out = {k: cols[k] for k in ("request_id", "document_id", "file_type")}
            yield pa.RecordBatch.from_pydict(out | {"delivered": delivered, "attempts": [attempt] * len(delivered)},
                                             schema=_DELIVERY_ARROW)
    return deliver


def deliver_files(files: DataFrame, folder: str, transport, retry_limit: int, retry_delay_ms: int,
                  receipts_path: str, sessions: int | None = None) -> DataFrame:
    """Send each written file to its channel with a fixed number of retries.

    ``files`` has request_id, document_id and file_type. Retries go in rounds:
    all files are tried, then after one wait those that failed are tried again,
    so no task sleeps while it holds a transfer session. ``sessions`` caps the
    number of concurrent sessions (one per partition).
    """
    spark = files.sparkSession
    rows, tries, found = files, attempts_allowed(retry_limit), None
    for attempt in range(1, tries + 1):
        rows = rows.select("request_id", "document_id", "file_type")
        if sessions:
            rows = rows.repartition(sessions, "document_id")
        path = f"{receipts_path}/round_{attempt}"
        rows.mapInArrow(_deliverer(folder, transport, attempt), DELIVERY_RECEIPT).write.mode("overwrite").parquet(path)
        receipts = spark.read.schema(DELIVERY_RECEIPT).parquet(path)
        rows = receipts.where("not delivered")
        last = attempt == tries or rows.isEmpty()
        part = receipts if last else receipts.where("delivered")
        found = part if found is None else found.unionByName(part)
        if last:
            return found
        time.sleep(retry_delay_ms / 1000.0)


def _dispatcher(sender):
    def dispatch(batches):
        for batch in batches:
            sent, errors = [], []
            for kind, key, payload in zip(*(batch.column(c).to_pylist() for c in ("kind", "key", "payload"))):
                try:
                    done, error = bool(sender.send(kind, key, payload)), None
                except Exception as exc:
                    done, error = False, f"error: {exc}"
                sent.append(done)
                errors.append(error or (None if done else "rejected"))
                if not done:
                    break
            made = [batch.column(c).slice(0, len(sent)) for c in ("call_no", "kind", "key")]
            yield pa.RecordBatch.from_arrays([*made, pa.array(sent, pa.bool_()), pa.array(errors, pa.string())], schema=_DISPATCH_ARROW)
            if not all(sent):
                for _ in batches:
                    pass  # the task's input has to be read to its end
                return
    return dispatch


def dispatch(calls: DataFrame, sender, path: str, calls_per_step: int = CALLS_PER_STEP) -> DataFrame:
    """Make one outside call per row, one after another, and end with the first that fails.

    ``calls`` has ``call_no`` (consecutive numbers), ``kind``, ``key`` and
    ``payload``. The calls are stored by step and made in steps: one task makes a bounded
    run of calls, its receipts are stored and read, and only then does the next
    step start. So no call is made before the one ahead of it has succeeded, however the table is
    partitioned. If an executor is lost, the calls of its step are made again; ``kind`` and
    ``key`` tell a service which ones it has had. A step reads its own calls alone and is held by
    one task, so calls with large payloads need smaller steps.

    Returns the receipts, one per call made. Calls and receipts are stored below ``path``.
    """
    spark = calls.sparkSession
    numbered = calls.select(F.col("call_no").cast("long"), *[F.col(c).cast("string") for c in ("kind", "key", "payload")]).withColumn(
        "step", F.expr(f"(call_no - 1) div {int(calls_per_step)}"))
    numbered.repartition("step").sortWithinPartitions("step", "call_no").write.partitionBy("step").parquet(f"{path}/calls")
    # The schema is given, so a run without calls reads back as empty.
    stored = spark.read.schema(numbered.schema).parquet(f"{path}/calls")
    spark.createDataFrame([], DISPATCH_RECEIPT).write.parquet(f"{path}/receipts/none")
    for (step,) in stored.select("step").distinct().orderBy("step").collect():
        receipts = f"{path}/receipts/{step}"
        (stored.where(F.col("step") == step).drop("step").coalesce(1).sortWithinPartitions("call_no")
         .mapInArrow(_dispatcher(sender), DISPATCH_RECEIPT).write.parquet(receipts))
        if not spark.read.schema(DISPATCH_RECEIPT).parquet(receipts).where("not sent").isEmpty():
            break
    return read_receipts(spark, path)


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """The receipts of the calls that ``dispatch`` has made so far below ``path``, which may be a pattern."""
    return spark.read.schema(DISPATCH_RECEIPT).option("recursiveFileLookup", True).parquet(f"{path}/receipts")


def keyed_update(target: DataFrame, changes: DataFrame, keys: list[str], updates: dict,
                 guard=None) -> DataFrame:
    """The next snapshot of ``target`` after a set-based update.

    ``changes`` lists the keys to update (deduplicated here, so the join
    never multiplies rows); ``updates`` maps a column to its new value as a
    Column; ``guard`` further restricts which matched rows change. Returns all
    target rows plus a boolean ``_changed`` column.
    """
    marks = changes.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(marks, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if guard is not None:
        hit = hit & F.coalesce(guard, F.lit(False))
    cols = []
    for c in target.columns:
        if c in updates:
            cols.append(F.when(hit, updates[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, hit.alias("_changed"))


def split_write(df: DataFrame, ok, path: str) -> DataFrame:
    """Write ``df`` in one pass as two folders below ``path``:
    ``outcome=accepted`` for rows where ``ok`` holds and ``outcome=quarantine``
    for the rest. Returns the written rows, read back, without the outcome."""
    ok = F.col(ok) if isinstance(ok, str) else ok
    outcome = F.when(F.coalesce(ok, F.lit(False)), F.lit("accepted")).otherwise(F.lit("quarantine"))
    df.withColumn("outcome", outcome).write.partitionBy("outcome").mode("overwrite").parquet(path)
    # The schema is given, so a run with no rows reads back as empty.
    schema = StructType([*df.schema.fields, StructField("outcome", StringType())])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)
