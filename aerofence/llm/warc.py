"""Web archives: writing pages as WARC records and reading archives in parallel splits.

Every record is a gzip member of its own. A task of the reader gets a byte range, scans it
for gzip's magic number, accepts a candidate once it decodes to a WARC header, and owns the
records that start inside its range, also where they end beyond it. So one large archive is
read by many tasks, without an index.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofence.llm.common import materialize, with_small

# Payloads from this size on are stored once; equal ones refer to the first.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_BATCH_BYTES = 4 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, as Hadoop writes it, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _record(row: dict, date: str) -> bytes:
    """One gzip member with the response of a page, or a revisit without its payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    block = http if row["revisit"] else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if row['revisit'] else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response"]
    if row["url"]:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if row["revisit"]:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row['first']}>"]
    head.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a record per page into archives below ``folder``; returns ``path, bytes, records``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the least id
    is a response and the others are revisits of it; rows that repeat the least id are all
    responses. Null html is an empty payload. Each attempt of a task writes a file of its
    own, and only files of successful attempts are listed, so lost executors do no harm.
    """
    folder = qualified(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    first = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest")) \
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(with_small(materialize(first)), F.col("digest") == F.col("_digest"), "left").drop("_digest") \
        .withColumn("revisit", F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))) \
        .withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        system, inner = _open(path)
        size = records = 0
        with system.open_output_stream(inner, compression=None) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    for row in batch.slice(at, 64).to_pylist():
                        member = _record(row, date)
                        out.write(member)
                        size, records = size + len(member), records + 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), pa.array([records])], ["path", "bytes", "records"])

    return materialize(rows.mapInArrow(write, "path string, bytes long, records long")).where("records > 0")


def _starts_record(file, at: int) -> bool:
    """Whether the gzip member at ``at`` begins like a WARC record."""
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(1024), 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _next_start(file, at: int, end: int) -> int | None:
    """The first record that starts in ``[at, end)``."""
    while at < end:
        file.seek(at)
        chunk = file.read(min(_CHUNK, end - at) + len(MAGIC) - 1)
        found = chunk.find(MAGIC)
        while found >= 0:
            if _starts_record(file, at + found):
                return at + found
            found = chunk.find(MAGIC, found + 1)
        at += _CHUNK
    return None


def _unpack(file, at: int) -> tuple[bytes, int] | None:
    """The content of the member at ``at`` and where it ends; None if it is damaged."""
    file.seek(at)
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        chunk = file.read(_CHUNK if parts else 1 << 14)
        if not chunk:
            return None
        at += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            return None
    return b"".join(parts), at - len(unpack.unused_data)


def records_in(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record that starts in ``[start, end)``."""
    at = _next_start(file, start, end)
    while at is not None:
        member = _unpack(file, at)
        if member:
            head, _, rest = member[0].partition(b"\r\n\r\n")
            fields = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            header = {name.lower(): value for name, _, value in fields}
            yield header, rest[:int(header.get("content-length", 0))]
        at = _next_start(file, member[1] if member else at + 1, end)


def _described(header: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = header.get("warc-type")
    if kind == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length: (\d+)", http)
        size, digest = int(stated[1]) if stated else None, header.get("warc-payload-digest", "").removeprefix("sha256:")
        payload = None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (header.get("warc-record-id"), kind, header.get("warc-target-uri"), header.get("warc-refers-to"), size, digest, payload)


def read_archives(archives: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives listed in ``archives`` (``path, bytes``).

    ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-256, of a response computed from what was read) and ``payload``
    (null for revisits, or if not asked for). Damaged members are skipped.
    """
    splits = archives.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1,
                                                                             F.lit(split_bytes).cast("long"))).alias("start"))
    splits = splits.repartition(max(1, splits.count()))
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                system, inner = _open(split["path"])
                held, size = [], 0
                with system.open_input_file(inner) as file:
                    for header, block in records_in(file, split["start"], min(split["start"] + split_bytes, file.size())):
                        row = _described(header, block)
                        held.append(row if with_payload else (*row[:-1], None))
                        size += len(block)
                        if size >= _BATCH_BYTES:
                            yield batch_of(held)
                            held, size = [], 0
                if held:
                    yield batch_of(held)

    return splits.mapInArrow(read, "record_id string, record_type string, url string, refers_to string, "
                                   "payload_bytes long, payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder`` and return, per record read back, what it says of its page."""
    def page(name: str):
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    records = read_archives(write_archives(pages, folder), with_payload=False)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "url")
