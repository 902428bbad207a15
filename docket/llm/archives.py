"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary of their own.

Records of one archive share much of their text, but to be readable on their own
they must be compressed on their own. So the writer learns a dictionary from the
first records of an archive, puts it into a skippable frame at the start of the file,
and compresses every record into one frame with it. Any frame can then be
decompressed after reading the first, and programs that know no dictionaries skip it.

A payload is stored once: other pages with the same payload become revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import itertools
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads cost less than a reference to them.
MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 1 << 16
#: How much of an archive its dictionary is learned from.
SAMPLE_BYTES = 1 << 22
#: A new archive begins when one holds this much.
ARCHIVE_BYTES = 1 << 30
#: The frame type that holds the dictionary, as the format for WARC files in Zstandard defines it.
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOW = (1 << 62) - 1
_CHUNK_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22

ARCHIVES = "path string, n_records long, n_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary")


def _record_id(page_id: int | None) -> str:
    """A version-8 UUID whose lower bits are the page's id; a flag marks pages without one."""
    number = (1 << 64 if page_id is None else page_id % (1 << 64))
    return f"<urn:uuid:{uuid.UUID(int=(8 << 76) | (number >> 62 << 64) | (2 << 62) | (number & _LOW))}>"


def _page_id(record_id: str) -> int | None:
    bits = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    number = (bits >> 64 & 0xFFF) << 62 | bits & _LOW
    return None if number >> 64 else number - (number >> 63 << 64)


def _record(page: dict, written: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisits = page["revisits"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    fields = [("WARC-Type", "revisit" if revisits else "response"), ("WARC-Record-ID", _record_id(page["page_id"])),
              ("WARC-Date", written)]
    if page["url"] is not None:
        # Characters that a URI cannot hold, line breaks above all, are escaped; what is escaped already stays.
        fields.append(("WARC-Target-URI", urllib.parse.quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")))
    fields.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()))
    if revisits:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", _record_id(page["original"]))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _learned_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share, or none if they are too few or too small for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _until(records: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """The next records, up to the first that fills ``max_bytes``."""
    total = 0
    while total < max_bytes and (record := next(records, None)) is not None:
        total += len(record)
        yield record


def _archive_writer(folder: str, written: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        records = (_record(page, written) for batch in batches for i in range(batch.num_rows) for page in batch.slice(i, 1).to_pylist())
        while first := list(_until(records, SAMPLE_BYTES)):
            # A task that runs again writes other files, and only those of the task that counted are listed.
            name, n_records, n_bytes = f"{uuid.uuid4().hex}.warc.zst", 0, 0
            learned = _learned_dictionary(first)
            compressor = zstandard.ZstdCompressor(dict_data=learned)
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                if learned:
                    content = learned.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                    n_bytes = 8 + len(content)
                for record in itertools.chain(first, _until(records, ARCHIVE_BYTES)):
                    n_bytes += out.write(compressor.compress(record))
                    n_records += 1
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": n_records, "n_bytes": n_bytes}])
    return write


def write_archives(pages: DataFrame, folder: str, written: dt.datetime | None = None) -> DataFrame:
    """Write one record per page into archives below ``folder``, and return a list of the files.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. The
    payload of a record is the page's html in UTF-8, empty for null. Of pages
    with equal payloads of MIN_REVISIT_BYTES or more, the one with the largest
    id is stored and the others refer to it. Pages without an id are stored if all their
    equals have none either. Rows that share an id get records that share one.
    A page without a url has a record without a target. ``written`` is the time that the
    records carry, by default now.

    The list has ``path``, ``n_records`` and ``n_bytes``. Save it before use: every
    evaluation writes the archives anew.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    originals = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    records = rows.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", "original", (F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))).alias("revisits"))
    time = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return records.mapInArrow(_archive_writer(folder, time), ARCHIVES)


def _fields(stream: io.BytesIO) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _frames(source) -> Iterator[bytes]:
    """The decompressed frames of one archive; each holds a record."""
    kind, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
    learned = zstandard.ZstdCompressionDict(source.read(size)) if kind == DICTIONARY_FRAME else None
    if learned is None:
        source.seek(0)
    decompressor, data = zstandard.ZstdDecompressor(dict_data=learned), source.read(_CHUNK_BYTES)
    while data:
        frame = decompressor.decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            data = source.read(_CHUNK_BYTES)
            if not data:
                raise EOFError("The archive ends within a record")
            parts.append(frame.decompress(data))
        data = frame.unused_data or source.read(_CHUNK_BYTES)
        yield b"".join(parts)


def _read_record(frame: bytes) -> dict:
    stream = io.BytesIO(frame)
    stream.readline()
    warc = _fields(stream)
    end = stream.tell() + int(warc["content-length"])
    stream.readline()
    http = _fields(stream)
    refers_to = warc.get("warc-refers-to")
    return {"page_id": _page_id(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
            "refers_to": _page_id(refers_to) if refers_to else None,
            "payload_digest": base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "payload_bytes": int(http["content-length"]), "payload": None if refers_to else frame[stream.tell():end]}


def _archive_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        fs, file = pafs.FileSystem.from_uri(path)
        with fs.open_input_file(file) as source:
            held, size = [], 0
            for record in map(_read_record, _frames(source)):
                held.append(record)
                size += 500 + len(record["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives.

    Takes ``path`` and returns ``page_id``, ``url``, ``record_type`` (response
    or revisit), ``refers_to`` (the id of the page that a revisit refers to),
    ``payload_digest`` (SHA-1 in hexadecimal) and ``payload_bytes``, both of the whole
    payload, and ``payload``, null for revisits.
    """
    return archives.select("path").repartition("path").mapInArrow(_archive_reader, RECORDS)
