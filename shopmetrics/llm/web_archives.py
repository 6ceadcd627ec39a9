"""Web pages in WARC archives: written by many tasks at once, and read back in ranges of bytes.

Every record is a gzip member of its own. A task that reads a range looks for the first bytes of a member, takes
a place for a record only if it unpacks to a complete one with a WARC header, and owns the records that start in
its range, the last of which may end beyond it. Archives can thus be of any size, and come from any crawler that
packs records one by one.

Archives lie in any folder that pyarrow opens by its address: a shared path, HDFS or an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import counted, read_table, saved
from shopmetrics.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 14
BATCH_BYTES = 16 << 20

RECORDS = "record_id string, record_type string, url string, refers_to string, payload_digest string, " \
          "payload_bytes long, payload binary"
PAGE_ID = "urn:page:"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows with refers_to: the largest record_id with an equal payload, null for that record itself.

    Payloads of fewer than ``least_bytes`` are not compared. Null payloads equal empty ones. Rows need record_id (any
    type that can be ordered), url and payload (binary); other columns are left out. Rows that repeat the largest id all
    stay without a reference, and a null id is never referred to.
    """
    pages = pages.select("record_id", "url", "payload")
    key = F.when(F.octet_length(F.coalesce("payload", F.lit(b""))) >= least_bytes,
                 F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    repeated = saved(pages.select(key.alias("_key"), "record_id").where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.max("record_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    other = ~F.col("record_id").eqNullSafe(F.col("_first"))
    return pages.withColumn("_key", key).join(counted(repeated), "_key", "left").withColumn(
        "refers_to", F.when(other, F.col("_first"))).drop("_key", "_first")


def _record(kind: str, fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One packed record. Control characters in header values are written as in URLs, so that no value can end its line."""
    lines = [f"{name}: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)
             for name, value in fields if value is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode(errors="replace") + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(record_id: str, url: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
              ("WARC-Refers-To", None if refers_to is None else f"<{refers_to}>"),
              ("WARC-Profile", None if refers_to is None else
               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              ("Content-Type", "application/http;msgtype=response")]
    return _record("response" if refers_to is None else "revisit", fields, http if refers_to else http + payload)


def write_archives(pages: DataFrame, folder: str, written: dt.datetime | None = None) -> DataFrame:
    """Writes a record per row to archives below ``folder``, one archive per task, and returns their list: path, bytes.

    Rows need record_id and refers_to (addresses such as ``urn:page:7``), url and payload (binary). Rows with refers_to
    become revisit records without the payload. Null payloads are empty, a null id is written as an empty one.
    The list is saved in ``folder``/list and names only archives of tasks that finished; what a lost task left is not in it.
    """
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystems.FileSystem.from_uri(folder)
        path, out = None, None
        for batch in batches:
            for record_id, url, refers_to, payload in zip(*(batch.column(k) for k in range(4))):
                if out is None:
                    store.create_dir(f"{base}/archives", recursive=True)
                    name = f"/archives/{uuid.uuid4().hex}.warc.gz"
                    path, out = folder + name, store.open_output_stream(base + name, compression=None)
                    out.write(_record("warcinfo", [("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Date", date),
                                                   ("Content-Type", "application/warc-fields")],
                                      b"format: WARC File Format 1.1\r\n"))
                out.write(_page_record(record_id.as_py() or "", url.as_py(), refers_to.as_py(), payload.as_py() or b"", date))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    pages.select("record_id", "url", "refers_to", "payload").mapInArrow(write, "path string, bytes long").write.parquet(
        f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _member(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """Content and packed size of the WARC record that starts at ``at``; None if there is no complete one."""
    file.seek(at)
    unpacked, packed, content = zlib.decompressobj(31), 0, []
    try:
        while not unpacked.eof:
            data = file.read(STEP_BYTES)
            if not data:
                return None
            packed += len(data)
            if not content:  # a chance match ends here, before it unpacks much
                content.append(unpacked.decompress(data, 64))
                if not content[0].startswith(VERSION):
                    return None
                data = unpacked.unconsumed_tail
            content.append(unpacked.decompress(data))
    except zlib.error:
        return None
    return b"".join(content), packed - len(unpacked.unused_data)


def _next_magic(file: io.BufferedReader, at: int, end: int) -> int:
    """The first place from ``at`` where a gzip member may start; ``end`` if none does before it."""
    while at < end:
        file.seek(at)
        data = file.read(min(STEP_BYTES, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found >= 0:
            return at + found
        at += STEP_BYTES
    return end


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(content: bytes) -> dict | None:
    """The record's columns; None if its header lacks what every record has, or its block is cut short."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if "warc-type" not in fields or "warc-record-id" not in fields or not length.isdecimal() or len(rest) < int(length):
        return None
    payload, size = rest[:int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    revisit = fields["warc-type"] == "revisit"
    noted = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    refers_to = fields.get("warc-refers-to")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": refers_to and refers_to.strip("<>"),
            "payload_digest": noted if revisit else digest_of(payload),
            "payload_bytes": (int(size) if size and size.isdecimal() else None) if revisit else len(payload),
            "payload": None if revisit else payload}


def records_in(file: io.BufferedReader, start: int, end: int) -> Iterator[dict]:
    """The records that start from ``start`` on and before ``end``."""
    at = start
    while (at := _next_magic(file, at, end)) < end:
        member = _member(file, at)
        record = member and _parsed(member[0])
        if record:
            yield record
        at += member[1] if record else 1


def read_archives(archives: DataFrame, range_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """All records of the given archives (path, bytes), read in ranges of ``range_bytes``, each in a task of its own.

    Returns record_id, record_type, url, refers_to, payload_digest (base32 SHA-1: of the payload as read; for a revisit
    as noted), payload_bytes (for a revisit that of the page it stands for) and payload (null for revisits, and for all
    without ``payloads``). Bytes that belong to no complete record are skipped, and reading goes on behind them. Only an
    archive whose pages hold packed WARC records themselves can mislead a range that starts within such a page.
    """
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for place in batch.to_pylist():
                store, path = filesystems.FileSystem.from_uri(place["path"])
                with io.BufferedReader(store.open_input_file(path), READ_BYTES) as file:
                    for row in records_in(file, place["start"], place["start"] + range_bytes):
                        held += len(row["payload"] or b"") if payloads else 0
                        rows.append(row if payloads else row | {"payload": None})
                        if held > BATCH_BYTES or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive gives it back: page_id, payload_bytes, payload_digest, record_type and refers_to.

    The pages are written to new archives in the shared work folder first; equal pages are stored once. Null and empty
    pages count as equal. A null page_id comes back as null. Without pages there are no rows.
    """
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    named = mark_revisits(pages).select(
        F.concat(F.lit(PAGE_ID), F.col("record_id").cast("string")).alias("record_id"), "url", "payload",
        F.concat(F.lit(PAGE_ID), F.col("refers_to").cast("string")).alias("refers_to"))
    archives = write_archives(named, new_run_dir(spark, "web_archives"))
    def number(name: str):
        return F.expr(f"try_cast(substring({name}, {len(PAGE_ID) + 1}) AS bigint)")

    return read_archives(archives, payloads=False).where(F.col("record_type") != "warcinfo").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
