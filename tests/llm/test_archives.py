"""Archives are read back as written, and other programs can read them too."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard

from docket.llm import archives
from docket.llm.archives import read_archives, write_archives

LONG = "<html>" + "long text, " * 200


def written(spark, rows, folder):
    """Write pages with columns of clashing names, and return the list of archives."""
    table = spark.createDataFrame([(*r, "a", 1, None) for r in rows],
                                  "page_id long, url string, html string, digest string, original int, path string")
    write_archives(table.repartition(2), f"{folder}/files").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def test_pages_come_back(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, f"https://a.example/{i}", "<p>" + " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(300)))) for i in range(200)]
    rows += [(900, "https://b.example/a b\r\nWARC-Type: x", LONG), (901, None, LONG), (-5, "", LONG), (902, "https://ü.example/%20", "short"),
             (903, "u", "short"), (904, "u", None), (905, "u", ""), (None, "u", LONG), (906, "u", "é日本\r\n\r\nWARC/1.1\r\n" * 50),
             (907, "u", "x" * 5_000_000), (2**63 - 1, "u", "last"), (-2**63, "u", "first"), (902, "again", "short")]
    found = read_archives(written(spark, rows, scratch_dir)).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original = 901 if html == LONG and page_id != 901 else None
        expected.append((page_id, "revisit" if original else "response", original, hashlib.sha1(payload).hexdigest(), len(payload),
                         None if original else payload))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload))
           for r in found]
    assert Counter(got) == Counter(expected)
    assert {r.url for r in found if r.page_id in (900, 901)} == {"https://b.example/a%20b%0D%0AWARC-Type:%20x", None}


def test_each_record_is_a_frame_after_the_dictionary(spark, scratch_dir):
    rows = [(i, "https://a.example/", f"<html><head><title>Page {i * i}</title></head><body>Menu, contact, page {i}") for i in range(600)]
    for row in written(spark, rows, scratch_dir).collect():
        fs, path = pafs.FileSystem.from_uri(row.path)
        data = fs.open_input_file(path).read()
        assert row.n_bytes == len(data)
        assert int.from_bytes(data[:4], "little") == archives.DICTIONARY_FRAME
        start = 8 + int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:start]))
        records = []
        while start < len(data):
            frame = reader.decompressobj()
            records.append(frame.decompress(data[start:]))
            start = len(data) - len(frame.unused_data)
        assert len(records) == row.n_records
        assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_a_full_archive_is_followed_by_another(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 1000)
    monkeypatch.setattr(archives, "SAMPLE_BYTES", 1000)
    rows = [(i, "u", "text " * 50) for i in range(50)]
    batch = [{"page_id": i, "url": u, "html": h, "digest": hashlib.sha1(h.encode()).hexdigest(), "original": None, "revisits": False}
             for i, u, h in rows]
    files = list(archives._archive_writer(scratch_dir, "2024-01-01T00:00:00Z")(iter([pa.RecordBatch.from_pylist(batch)])))
    assert len(files) > 3
    found = read_archives(spark.createDataFrame([f.to_pylist()[0] for f in files], archives.ARCHIVES))
    assert sorted(r.page_id for r in found.collect()) == list(range(50))


def test_no_pages(spark, scratch_dir):
    assert read_archives(written(spark, [], scratch_dir)).count() == 0
