"""Web archives packaged as ZIP files: WARC records with an index, read by range.

Each package holds WARC files as stored (uncompressed) members of `archive/`, and indexes in
`indexes/` that have the file and place of each record. Readers parse the ZIP directory, find
where the members lie in the file and read single records from there; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
# Spark's text writer ends each file with a line feed, which is the ZIP file's comment.
_COMMENT = b"\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_GZIP = b"\x1f\x8b"
_INDEX = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_HEX = re.compile(rb"[0-9A-Fa-f]+")
_BATCH_BYTES = 16_000_000
_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to_id", pa.string()),
        ("digest", pa.string()),
    ]
)

ReadRange = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Member:
    """A member: its name, where its bytes begin in the file, how many, and the method."""

    name: str
    start: int
    size: int
    method: int = 0


def stored_members(read: ReadRange, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file; compressed ones can't be read by range."""
    return {name: m for name, m in all_members(read, size).items() if m.method == 0}


def all_members(read: ReadRange, size: int) -> dict[str, Member]:
    """The members of a ZIP file of `size` bytes, from its central directory.

    Follows the ZIP64 records where counts, sizes or offsets exceed the old fields.
    """
    tail_start = max(0, size - 65_557)
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", found, 8)
        count, length, start = struct.unpack_from("<QQQ", read(end64, 56), 32)
    directory, at = read(start, length), 0
    members = {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, full = struct.unpack_from("<II", directory, at + 20)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # ZIP64 values stand for the fields that are full, in this order.
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        n_name, n_extra = struct.unpack_from("<HH", read(header, 30), 26)
        members[name] = Member(name, header + 30 + n_name + n_extra, packed, method)
    return members


def _index_lines(read: ReadRange, member: Member) -> list[str]:
    content = read(member.start, member.size)
    if member.method == zipfile.ZIP_DEFLATED:
        content = zlib.decompress(content, -zlib.MAX_WBITS)
    elif member.method:
        raise ValueError(f"{member.name}: unknown compression {member.method}")
    if content[:2] == _GZIP:
        content = gzip.decompress(content)
    return content.decode().split("\n")


def _places(read: ReadRange, members: dict[str, Member]) -> Iterator[tuple[int, int]]:
    """Start and length, within the package, of every record in its indexes."""
    indexes = [m for name, m in members.items() if _INDEX.fullmatch(name)]
    if not indexes:
        raise ValueError("the package has no index")
    seen = set()
    for index in indexes:
        for line in _index_lines(read, index):
            if "{" not in line or line.startswith("!"):
                continue
            place = json.loads(line[line.index(" {") :])
            name = place["filename"]
            member = members.get(f"archive/{name}") or members.get(name)
            if member is None or member.method:
                raise ValueError(f"{name}: not a stored member of the package")
            start = member.start + int(place["offset"])
            if start not in seen:
                seen.add(start)
                yield start, int(place["length"])


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is none."""
    fields = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}


def _joined_chunks(body: bytes) -> bytes:
    """The body of a message sent in chunks, or `body` itself if it holds none."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not _HEX.fullmatch(size):
            return body
        if not (n := int(size, 16)):
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + n])
        at = end + 2 + n + 2
    return body


def read_records(
    read: ReadRange, size: int
) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and body of every record that the package's indexes list."""
    for start, length in _places(read, all_members(read, size)):
        record = read(start, length)
        if record[:2] == _GZIP:
            record = gzip.decompress(record)
        head, _, block = record.partition(b"\r\n\r\n")
        headers = _headers(head)
        block = block[: int(headers["content-length"])]
        http = {}
        if headers.get("content-type", "").lower().startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            http = _headers(head)
        yield headers, http, block


def _record(page_id, url: str | None, html: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzipped WARC record; a revisit holds no payload, but its HTTP headers."""
    revisit = refers_to is not None
    block = _HTTP % len(html) + (b"" if revisit else html)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    head = "\r\n".join(lines).encode()
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _package(data: bytes, index: list[str]) -> bytes:
    """The ZIP file, without its last byte, the comment."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, content in ((DATA_MEMBER, data), (INDEX_MEMBER, "".join(index).encode())):
            package.writestr(zipfile.ZipInfo(name), content)
        package.comment = _COMMENT
    return out.getvalue()[: -len(_COMMENT)]


def _packages(archive_bytes: int, date: str):
    stamp = "".join(c for c in date if c.isdigit())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, index = bytearray(), []
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for values in zip(*columns, strict=True):
                page_id, url, html, digest, refers_to = (x.as_py() for x in values)
                record = _record(page_id, url, html, digest, refers_to, date)
                place = {"offset": len(data), "length": len(record), "filename": "data.warc.gz"}
                key = "".join((url or "-").split()) or "-"
                index.append(f"{key} {stamp} {json.dumps(place)}\n")
                data += record
                if len(data) >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([_package(data, index)])], ["package"])
                    data, index = bytearray(), []
        if index:
            yield pa.RecordBatch.from_arrays([pa.array([_package(data, index)])], ["package"])

    return pack


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 1000,
    archive_bytes: int = 4_000_000,
    date: str | None = None,
) -> None:
    """Write each page as a WARC record into ZIP packages of about `archive_bytes`.

    Of pages with equal payloads of `least_revisit_bytes` or more, the one with the largest
    id is a response and the others revisit it; rows that share that id are all responses.
    Payloads are UTF-8; null pages have an empty one. `folder` must not exist.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    large = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
    copies = large.agg(F.count("*").alias("n"), F.max("page_id").alias("first")).where("n > 1")
    rows = rows.join(copies.drop("n"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    packages = rows.withColumn("refers_to", refers_to).mapInArrow(
        _packages(archive_bytes, date), "package binary"
    )
    # One row is one file: the bytes go out unchanged.
    text = packages.select(F.col("package").cast("string").alias("value"))
    text.write.option("maxRecordsPerFile", 1).option("lineSep", _COMMENT.decode()).text(folder)


def _digest(text: str) -> str | None:
    """A digest such as `sha1:<base 32>` in the form `sha1:<lower-case hex>`."""
    name, _, value = text.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    if len(value) != 2 * hashlib.new(name).digest_size:
        value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    return f"{name}:{value.lower()}"


def _row(headers: dict[str, str], http: dict[str, str], body: bytes) -> tuple:
    kind = headers["warc-type"]
    own, other = (headers.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
    digest = _digest(headers.get("warc-payload-digest", ""))
    url = headers.get("warc-target-uri", "").strip("<>")
    if kind == "revisit":
        # The headers of an unchanged payload tell its length; others' need the first record.
        same = headers.get("warc-profile", "").endswith("/identical-payload-digest")
        length = http.get("content-length", "") if same else ""
        size = int(length) if length.isdecimal() else None
        sha1 = digest[5:] if digest and digest.startswith("sha1:") else None
        return own, url, None, size, sha1, kind, other, digest
    chunked = "chunked" in http.get("transfer-encoding", "").lower()
    payload = _joined_chunks(body) if chunked else body
    sha1 = hashlib.sha1(payload).hexdigest()
    if digest and digest != f"sha1:{sha1}" and "warc-truncated" not in headers:
        name, _, value = digest.partition(":")
        # Some writers take the digest of the chunks as they were sent.
        if value not in (hashlib.new(name, x).hexdigest() for x in (payload, body)):
            raise ValueError(f"damaged record {own}")
    return own, url, payload, len(payload), sha1, kind, other, digest


def _opened(path: str) -> pa.NativeFile:
    if path.startswith("file:") or path.startswith("/"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    files, place = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
    return files.open_input_file(place)


def _range(file: pa.NativeFile, start: int, length: int) -> bytes:
    return file.read_at(length, start)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), _RECORD, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=_RECORD)

    for batch in batches:
        columns = [batch.column(c) for c in ("path", "length", "content")]
        for path, size, content in zip(*columns, strict=True):
            with ExitStack() as stack:
                if content.is_valid:
                    file = pa.BufferReader(content.as_buffer())
                else:
                    file = stack.enter_context(_opened(path.as_py()))
                rows, held = [], 0
                for record in read_records(partial(_range, file), size.as_py()):
                    rows.append(_row(*record))
                    held += len(rows[-1][2] or b"")
                    if held >= _BATCH_BYTES or len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str, open_above: int = 256_000_000) -> DataFrame:
    """One row per record of the packages in `folder`.

    `page_id` and `refers_to` (numbers, null for records that `write_archives` didn't
    write), `url`, `payload` (binary, null for revisits), `payload_bytes` and
    `payload_digest` (of the full payload, lower-case hex SHA-1), `record_type`, `record_id`
    and `refers_to_id` (text). A payload that doesn't match its record's digest is an error.
    What a revisit doesn't tell about its payload comes from a record in `folder` with the
    same digest or, without a digest, from the one it refers to; else it is null.

    Spark hands over packages of up to `open_above` bytes whole. Tasks open larger ones
    themselves and read only ranges, which needs a store that PyArrow reaches.
    """
    files = spark.read.format("binaryFile").load(folder)
    small = files.where(F.col("length") <= open_above).select("path", "length", "content")
    large = files.where(F.col("length") > open_above).select(
        "path", "length", F.lit(None).cast("binary").alias("content")
    )
    records = small.unionByName(large).mapInArrow(
        _read,
        "record_id string, url string, payload binary, payload_bytes long, payload_digest string,"
        " record_type string, refers_to_id string, digest string",
    )
    whole = records.where("record_type != 'revisit'")
    known = whole.select(
        F.explode(F.array("record_id", "digest", F.concat(F.lit("sha1:"), "payload_digest"))).alias("key"),
        F.struct("payload_bytes", "payload_digest").alias("known"),
    )
    known = known.where("key is not null").groupBy("key").agg(F.max("known").alias("known"))
    # Records that need nothing keep a key of their own, which spreads them evenly.
    incomplete = F.col("payload_bytes").isNull() | F.col("payload_digest").isNull()
    key = F.when(incomplete, F.coalesce("digest", "refers_to_id")).otherwise(F.col("record_id"))
    rows = records.withColumn("key", key).join(known, "key", "left")

    def page(column: str):
        number = F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1)
        return F.when(number != "", number).cast("long")

    return rows.select(
        page("record_id").alias("page_id"),
        "url",
        "payload",
        F.coalesce("payload_bytes", "known.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "known.payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to_id").alias("refers_to"),
        "record_id",
        "refers_to_id",
    )
