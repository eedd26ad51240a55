"""Web pages written to and read back from WARC archives.

Payloads may hold anything, another archive's record headers included, so the
version line alone doesn't prove that a record starts.  While reading, every
place that looks like a record is a candidate that names its successor by the
length in its header; only candidates that the chain of successors reaches
from the start of the file are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize

BREAK = "\r\n"
MAGIC = b"WARC/1."

_RECORD = (
    "archive string, offset long, record_id string, record_type string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(value: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(value.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0, archive_bytes: int = 1 << 25
) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC files in ``path``.

    Each page is one record.  Of pages with the same payload of at least
    ``revisit_bytes`` bytes, the one with the smallest id is stored and the
    others become revisit records that refer to it.  A null page is empty, a
    null url is left out, and other columns are ignored.  Records without an id
    are stored in full.  A file takes as many records as fill about
    ``archive_bytes`` on average.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"bytes": F.octet_length("html"), "digest": sha1_base32(F.col("html"))})
    groups = rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copied = materialize(groups.where("n > 1").select("digest", "first"))
    rows = rows.join(copied, "digest", "left")
    revisit = (F.col("first") != F.col("page_id")) & (F.col("bytes") >= revisit_bytes)

    http = F.concat_ws(BREAK, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "bytes"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record_id = lambda col: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(col).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("first"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.lit(BREAK),
    )
    mean = pages.agg(F.avg(F.octet_length(F.concat_ws("", "url", "html")))).first()[0] or 0
    writer = rows.select(F.concat(header, block).alias("value")).write.option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 500))))
    writer.option("lineSep", 2 * BREAK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, compressed or not.

    Length and digest are those of the full payload: computed from it for
    stored pages, taken from the headers for revisits.  ``payload`` is null for
    revisits, and for all records if ``payloads`` is false.  A record cut off
    by the end of its file, and all that follows a damaged one, is left out.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64())] + [(k, pa.string()) for k in ("record_id", "record_type", "uri", "refers_to")] + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name, content in zip(*batch.columns):
                data = _plain(content.as_buffer())
                rows = [{"archive": name.as_py(), "offset": at, **_record(data, at, end, payloads)} for at, end in records(data)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, _RECORD)


def _plain(content: pa.Buffer) -> bytes:
    """A file's bytes, with each of its gzip members unpacked."""
    data = memoryview(content)
    if bytes(data[:2]) != b"\x1f\x8b":
        return bytes(data)
    parts = []
    while len(data):
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(data))
        data = memoryview(member.unused_data)
    return b"".join(parts)


def candidates(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Offsets where a record may start, and where its successor would.

    Header ends and length lines are each found once and looked up for every
    start, so headers may have any length.
    """
    starts = np.array([m.start() for m in re.finditer(re.escape(MAGIC), data)], np.int64)
    closes = np.fromiter((m.start() for m in re.finditer(rb"\r\n(?=\r\n)", data)), np.int64)
    lines = re.finditer(rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", data, re.I)
    lengths = np.array([(m.start(), int(m[1])) for m in lines], np.int64).reshape(-1, 2)
    close = np.append(closes, -1)[np.searchsorted(closes, starts)]
    line, length = np.vstack([lengths, [len(data), 0]])[np.searchsorted(lengths[:, 0], starts)].T
    whole = line < close
    return starts[whole], (close + 4 + length + 4)[whole]


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 passes, by pointer jumping:
    each round doubles the distance that a pointer spans."""
    count = len(starts)
    jump = np.searchsorted(starts, successors)
    jump[starts[np.minimum(jump, count - 1)] != successors] = count
    jump = np.append(jump, count)
    reached = np.zeros(count + 1, bool)
    reached[0] = count > 0 and starts[0] == 0
    for _ in range(count.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:count]


def records(data: bytes) -> list[tuple[int, int]]:
    """Start and end of every whole record in a file."""
    starts, successors = candidates(data)
    if not len(starts):
        return []
    kept = reachable(starts, successors) & (successors <= len(data))
    return list(zip(starts[kept].tolist(), successors[kept].tolist()))


def _record(data: bytes, start: int, end: int, payloads: bool) -> dict:
    head = data.index(b"\r\n\r\n", start)
    fields = _fields(data[start:head])
    block = data[head + 4 : end - 4]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    found = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if found["record_type"] == "revisit":
        size = _fields(http).get("content-length")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return found | {"payload_bytes": int(size) if size else None, "payload_digest": digest or None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload if payloads else None}


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode(errors="replace").split(BREAK)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}
