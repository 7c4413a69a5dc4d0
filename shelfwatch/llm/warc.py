"""Write web pages as WARC archives and read such archives back in parallel.

The writer makes one gzip member per record, as WARC readers expect, and stores
each distinct payload once: of the pages with equal payloads, the one with the
largest id becomes a ``response`` record and the others ``revisit`` records
that refer to it and keep only their HTTP headers.

Archives are written by Spark's own text writer, so they reach any store Spark
writes to and a lost executor leaves no partial file behind. It puts a separator
after every row; as a gzip member of a record below 16 MiB ends in a zero byte,
that byte is left to the separator, and the file is exactly the members in a
row. After a larger record the separator is a zero of padding, which gzip
readers skip.

The reader splits files into byte ranges. A task looks for gzip magic from the
start of its range, accepts a candidate only if it decodes to a WARC header,
and owns the records that start inside its range, however far they reach.

Null payloads count as empty. Repeated rows of the chosen page are each a
response. A null page id is never chosen unless all pages with that payload
lack one. A missing URL leaves out its header.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
_CHUNK = 1 << 18
_RECORD_ID = "<urn:page:{}>"

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        head += [f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member without its last byte if that is zero, since the writer adds a zero byte."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    return packed[:-1] if packed[-1] == 0 else packed


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write (page_id, url, html) rows as WARC files in ``path``; payloads below ``min_revisit_bytes`` are never revisits."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    chosen = rows.groupBy("digest").agg(F.max("page_id").alias("chosen"))
    revisit = F.coalesce(F.col("chosen") != F.col("page_id"), F.col("chosen").isNotNull()) & (F.length("payload") >= min_revisit_bytes)
    records = rows.join(chosen, "digest").select("page_id", "url", "payload", "chosen", revisit.alias("revisit"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                record = _record(row["page_id"], row["url"], row["payload"], row["chosen"], row["revisit"], date)
                yield pa.RecordBatch.from_arrays([pa.array([_member(record)], pa.binary())], names=["member"])

    packed = records.mapInArrow(pack, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class _Source:
    """A file from some position on, read as far as needed."""

    def __init__(self, file, position: int):
        self.file, self.start, self.data = file, position, b""
        file.seek(position)

    def more(self) -> bool:
        chunk = self.file.read(_CHUNK)
        self.data += chunk
        return bool(chunk)

    def skip_to(self, position: int) -> None:
        self.data = self.data[position - self.start :]
        self.start = position


def _members(file, start: int, end: int) -> Iterator[bytes]:
    """Contents of the gzip members that start in [start, end) and hold WARC records."""
    source = _Source(file, start)
    while source.start < end:
        at = source.data.find(MAGIC)
        if at < 0:
            # Keep the last bytes: the magic may continue in the next chunk.
            source.skip_to(source.start + max(0, len(source.data) - len(MAGIC) + 1))
            if not source.more():
                return
            continue
        source.skip_to(source.start + at)
        if source.start >= end:
            return
        length, content = _decode(source)
        if content is not None:
            yield content
        source.skip_to(source.start + length)


def _decode(source: _Source) -> tuple[int, bytes | None]:
    """Length and content of the member at the source's start; (1, None) if there is no WARC record."""
    unpacker, parts, given, size = zlib.decompressobj(31), [], 0, 0
    try:
        while not unpacker.eof:
            if given == len(source.data) and not source.more():
                return 1, None
            parts.append(unpacker.decompress(source.data[given : given + _CHUNK]))
            given = min(given + _CHUNK, len(source.data))
            size += len(parts[-1])
            if size >= 5 and not b"".join(parts[:8])[:5] == b"WARC/":
                return 1, None
    except zlib.error:
        return 1, None
    content = b"".join(parts)
    return given - len(unpacker.unused_data), content if content[:5] == b"WARC/" else None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _read_records(content: bytes) -> Iterator[dict]:
    """The records in a member's content, with digest and size of their whole payload."""
    while content[:5] == b"WARC/":
        head, _, rest = content.partition(b"\r\n\r\n")
        warc = _headers(head)
        length = int(warc["content-length"])
        http_head, _, payload = rest[:length].partition(b"\r\n\r\n")
        revisit = warc["warc-type"] == "revisit"
        yield {
            "page_id": _page_of(warc.get("warc-record-id")),
            "url": warc.get("warc-target-uri"),
            "record_type": warc["warc-type"],
            "refers_to": _page_of(warc.get("warc-refers-to")),
            "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:") if revisit else _digest(payload),
            "payload_bytes": int(_headers(http_head)["content-length"]) if revisit else len(payload),
            "payload": None if revisit else payload,
        }
        content = rest[length:].lstrip(b"\r\n")


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in ``path``, read in ranges of ``range_bytes``."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"))
    n_ranges = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(_arrow_uri(row["path"]))
                with store.open_input_file(name) as file:
                    for content in _members(file, row["start"], row["start"] + range_bytes):
                        yield pa.RecordBatch.from_pylist(list(_read_records(content)), schema=_ARROW_SCHEMA)

    return ranges.repartition(max(1, math.ceil(n_ranges or 0))).mapInArrow(read, RECORD_SCHEMA)


def _arrow_uri(path: str) -> str:
    """Spark's name of a file as Arrow's file systems expect it."""
    if path.startswith("file:"):
        return "file://" + "/" + path.removeprefix("file:").lstrip("/")
    return unquote(path).replace("s3a://", "s3://", 1)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` in the shared scratch folder and list the records read back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
