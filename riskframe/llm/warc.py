"""Web archives (WARC 1.1): written with an index, read back by byte ranges.

Every record is a gzip member of its own. The index has each record's file,
offset, length, address and payload digest, so a reader opens only the files
it needs and fetches neighbouring records with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

INDEX = "file string, offset long, length long, page_id long, url string, record_type string, payload_digest string, refers_to long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
#: One read spans gaps up to this, and ends once it holds so many bytes.
READ_GAP, READ_BYTES = 64 << 10, 8 << 20
DIGEST = "sha256:"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(quote(path, safe=":/?&=@+,;~"))


def _record(page_id: int | None, url: str | None, kind: str, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {digest}").urn
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: {DIGEST}{digest}", f"Content-Length: {len(http) + len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~|"))
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name.startswith("<urn:page:") else None


def _parsed(record: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``, but for the address, which the index has."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))[16:])
    kind = fields["WARC-Type"]
    return (_page(fields["WARC-Record-ID"]), kind, fields["WARC-Payload-Digest"].removeprefix(DIGEST), size,
            _page(fields.get("WARC-Refers-To")), payload if kind == "response" else None)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [c.split(" ") for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[k]) for values, (_, k) in zip(zip(*rows), columns)], [n for n, _ in columns])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as archives into ``folder`` and returns their index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    smallest page_id is stored and the others are revisit records that refer to
    it. Null html is an empty payload, a null url stays null. A page without an
    id can be a revisit but is never referred to. ``folder`` can be any store
    that pyarrow and Spark both open. Each task attempt writes a file of its
    own, and the index names only those of attempts that succeeded.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    firsts = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    pages = pages.join(firsts.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    pages = pages.select(
        "page_id", "url", F.when(revisit, "revisit").otherwise("response").alias("kind"), "digest",
        F.octet_length("payload").cast("long").alias("size"), F.when(revisit, F.col("first")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        out, name, at = None, f"{folder}/{task.partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None:
                        store, path = _store(name)
                        store.create_dir(path.rpartition("/")[0], recursive=True)
                        out = store.open_output_stream(path, compression=None)
                    record = gzip.compress(_record(page["page_id"], page["url"], page["kind"], page["digest"], page["size"], page["refers_to"], page["payload"] or b""), 6, mtime=0)
                    out.write(record)
                    rows.append((name, at, len(record), page["page_id"], page["url"], page["kind"], page["digest"], page["refers_to"]))
                    at += len(record)
                if rows:
                    yield _batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    return pages.mapInArrow(write, INDEX).checkpoint()


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` selects, as ``page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload``.

    Pass the whole index or any rows of it. ``payload`` is null for revisits.
    Reads follow the order of the files, and records close together share one.
    """

    def ranges(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for row in rows:
            if held:
                name, offset, length, _ = held[-1]
                if row[0] != name or row[1] - offset - length > READ_GAP or offset + length - held[0][1] > READ_BYTES:
                    yield held
                    held = []
            held.append(row)
        if held:
            yield held

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        try:
            for held in ranges(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
                if held[0][0] != opened:
                    if source is not None:
                        source.close()
                    opened = held[0][0]
                    store, path = _store(opened)
                    source = store.open_input_file(path)
                start = held[0][1]
                data = source.read_at(held[-1][1] + held[-1][2] - start, start)
                rows = []
                for _, offset, length, url in held:
                    page_id, *rest = _parsed(gzip.decompress(data[offset - start : offset - start + length]))
                    rows.append((page_id, url, *rest))
                yield _batch(rows, RECORD)
        finally:
            if source is not None:
                source.close()

    places = index.select("file", "offset", "length", "url")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
