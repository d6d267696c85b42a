"""Web archives: what is written comes back."""

import gzip
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskframe.llm import jobs, warc


def records(pages):
    """(page_id, bytes, digest, type, refers_to) of each page."""
    payloads, first = [(r["page_id"], (r["html"] or "").encode()) for r in pages], {}
    for i, p in payloads:
        if len(p) >= 100 and i is not None:
            first[p] = min(i, first.get(p, i))
    return [(i, len(p), hashlib.sha256(p).hexdigest(), *(("revisit", first[p]) if first.get(p, i) != i else ("response", None))) for i, p in payloads]


def test_all_pages_come_back(spark, tables):
    got = jobs.page_archives(spark, tables).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, records(pq.read_table(f"{tables}/pages.parquet").to_pylist())))


def test_odd_pages_and_selected_reads(spark, tmp_path):
    long = "long enough to be stored only once " * 4
    rows = [(5, "http://a/ü\r\nX: y", long), (3, None, long), (None, "http://c", long), (3, None, long), (7, "d", None), (8, "e", ""), (9, "f", "short"), (10, "g", "short"), (11, "h", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "i", "é\x00")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, first int").repartition(3)
    index = warc.write_archives(pages, f"file://{tmp_path}/a b")
    got = warc.read_records(index).collect()
    want = records([{"page_id": i, "html": h} for i, _, h in rows])
    assert sorted(repr((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got) == sorted(map(repr, want))
    assert sorted((r.url or "", bytes(r.payload or b"").decode()) for r in got if r.record_type == "response") == sorted((u or "", h or "") for (_, u, h), w in zip(rows, want) if w[3] == "response")
    one = warc.read_records(index.where(F.col("page_id") == 11)).collect()
    assert [bytes(r.payload) for r in one] == [b"\r\n\r\nWARC/1.1\r\n\r\n"]
    assert warc.read_records(warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).collect() == []


def test_archives_are_plain_warc(spark, tables, tmp_path):
    index = jobs.warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), f"file://{tmp_path}/w").collect()
    files = defaultdict(list)
    for r in index:
        files[r.file].append((r.offset, r.length))
    for name, places in files.items():
        data = gzip.open(name.removeprefix("file://")).read()
        for _ in places:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length"))[16:])
            assert rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
        assert not data
