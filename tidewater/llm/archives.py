"""Web archives in ZIP packages: WARC records of pages, written and read in place.

A package is a ZIP file whose members are stored, not compressed: ``archive/pages.warc.gz`` with one gzip
member per record, and ``indexes/index.cdxj`` with the place of every record. A reader finds both through the
central directory at the end of the file, ZIP64 included, and then reads only the ranges it needs; nothing is
extracted. Packages lie wherever Arrow's file systems reach: local or shared folders, HDFS or object stores.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import small_batches
from tidewater.llm.tables import join_counted, saved
from tidewater.operators.sizing import broadcast_if_small
from tidewater.workspace import new_run_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:record:"
BATCH_BYTES = 4 << 20


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing ------------------------------------------------------------------

def _record(kind: str, one: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{one}>", "WARC-Date": date, **fields, "Content-Length": str(len(block))}
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _page_record(one: object, url: str | None, payload: bytes, first: object, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        # Control characters would break out of the header line.
        "WARC-Target-URI": None if url is None else "".join(quote(c) if ord(c) < 32 or ord(c) == 127 else c for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    name = URN + (quote(str(one), safe="") if one is not None else "")
    if first is None:
        return _record("response", name, date, fields, http + payload)
    fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{URN}{quote(str(first), safe='')}>"}
    return _record("revisit", name, date, fields, http)


def _package_writer(folder: str, date: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path, recursive=True)
        rows = (row for whole in batches for batch in small_batches(whole, "payload") for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # A repeated task writes under a name of its own; only packages that were reported count.
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with storage.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                index, at = [], 0
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    about = _record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, {"Content-Type": "application/warc-fields"},
                                    b"format: WARC File Format 1.1\r\n")
                    at += member.write(gzip.compress(about, 6, mtime=0))
                    while row is not None and at < most:
                        data = gzip.compress(_page_record(row["id"], row["url"], (row["payload"] or "").encode(), row["first"], date), 6, mtime=0)
                        index.append(json.dumps({"url": row["url"], "filename": RECORDS, "offset": at, "length": len(data)}))
                        at += member.write(data)
                        row = next(rows, None)
                stamp = "".join(c for c in date if c.isdigit())
                package.writestr(INDEX, "".join(f"record {stamp} {line}\n" for line in index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["path", "records"])

    return run


def write_packages(pages: DataFrame, folder: str | None = None, one: str = "page_id", url: str = "url", payload: str = "html",
                   least: int = 0, package_bytes: int = 1 << 30) -> DataFrame:
    """Write a WARC record for each page into ZIP packages under ``folder``; return their ``path`` and ``records``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest id is a response with
    its payload, and the others are revisits that refer to it. A null payload is empty. Rows that repeat an id and its payload
    are equal records, and rows without an id are responses. A package ends after ``package_bytes``.
    """
    folder = folder or f"{new_run_dir(pages.sparkSession, 'packages')}/packages"
    rows = pages.select(F.col(one).alias("id"), F.col(url).cast("string").alias("url"), F.col(payload).cast("string").alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.coalesce("payload", F.lit("")), 256))
    known = saved(rows.where(F.octet_length(F.coalesce("payload", F.lit(""))) >= least).where("id is not null").select("id", "digest"), "page-digests")
    firsts = saved(known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1"), "first-pages")
    revisits = broadcast_if_small(join_counted(known, firsts, ["digest"], "times").where("id <> first").distinct())
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "first")
                 .mapInArrow(_package_writer(folder, date, package_bytes), "path string, records long"), "packages")


# --- reading ------------------------------------------------------------------

def zip_members(file: pa.NativeFile) -> Iterator[tuple[str, int, int, int]]:
    """Name, compression method, first byte and length of every member's data, from the central directory."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 42)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, at = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(at)
    directory, place = file.read(length), 0
    while place < length:
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + n_name].decode()
        extra, place = directory[place + 46 + n_name:place + 46 + n_name + n_extra], place + 46 + n_name + n_extra + n_note
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only values that do not fit in 32 bits are here, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n:]
        file.seek(header + 26)
        yield name, method, header + 30 + sum(struct.unpack("<HH", file.read(4))), packed


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of each package's WARC members that hold whole records, as its indexes give them."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            storage, name = _storage(path)
            with storage.open_input_file(name) as file:
                members = {n: (method, at, length) for n, method, at, length in zip_members(file)}
                places: dict[str, list[tuple[int, int]]] = {n: [] for n in members if n.endswith((".warc", ".warc.gz"))}
                for member, (method, at, length) in members.items():
                    if (member in places or member.endswith(".cdxj")) and method != zipfile.ZIP_STORED:
                        raise ValueError(f"{path}: {member} is compressed by the package and cannot be read in place")
                    if member.endswith(".cdxj"):
                        file.seek(at)
                        for line in file.read(length).decode().splitlines():
                            entry = json.loads(line[line.index("{"):])
                            places[entry["filename"]].append((int(entry["offset"]), int(entry["length"])))
            out = []
            for member, found in places.items():
                start = members[member][1]
                last = None
                for at, length in sorted(found) or [(0, members[member][2])]:
                    if last is not None and last[0] + last[1] == start + at and last[1] + length <= BATCH_BYTES:
                        last[1] += length
                    else:
                        last = [start + at, length]
                        out.append(last)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(out)), pa.array([x[0] for x in out], pa.int64()),
                                              pa.array([x[1] for x in out], pa.int64())], ["path", "at", "length"])


class _Part(io.RawIOBase):
    """A range of an open file as a file of its own."""

    def __init__(self, file: pa.NativeFile, at: int, length: int):
        super().__init__()
        self.file, self.left = file, length
        file.seek(at)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[:len(data)] = data
        self.left -= len(data)
        return len(data)


def warc_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a WARC stream, compressed or not."""
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{fields.get('warc-record-id')}: the record ends after {len(block)} of {length} bytes")
        yield fields, block


def _ident(field: str | None) -> str | None:
    name = (field or "").strip("<>")
    return unquote(name.removeprefix(URN)) or None if name.startswith(URN) else name or None


def _parsed(fields: dict[str, str], block: bytes) -> dict[str, object]:
    """A record's row. A revisit has no payload; its HTTP header and digest describe the full one."""
    payload, n = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = block.partition(b"\r\n\r\n")
        lengths = [line.split(b":")[1] for line in header.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        n = int(lengths[0]) if lengths and fields["warc-type"] == "revisit" else len(payload)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields["warc-type"] == "revisit"
    digest = stated if revisit else payload_digest(payload)
    return {"record_id": _ident(fields.get("warc-record-id")), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": _ident(fields.get("warc-refers-to")), "payload_bytes": n,
            "payload_digest": digest, "intact": stated is None or stated == digest, "payload": None if revisit else payload}


ROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                 ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])


def _record_reader(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                storage, name = _storage(part["path"])
                rows, held = [], 0
                with storage.open_input_file(name) as file:
                    for fields, block in warc_records(io.BufferedReader(_Part(file, part["at"], part["length"]), 1 << 16)):
                        rows.append(_parsed(fields, block) | ({} if payloads else {"payload": None}))
                        held += len(block)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, ROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ROW)

    return run


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The WARC records in ZIP packages, each read from its place in the file.

    ``packages`` has a ``path`` column. Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes``, ``payload_digest``, ``intact`` (the payload fits its stated digest) and ``payload`` (null
    for revisits, and for all without ``payloads``). Members without an index are read as a whole. A
    damaged package, or one that compresses its archives itself, is an error.
    """
    ranges = packages.select("path").mapInArrow(_ranges, "path string, at long, length long").repartition("path", "at")
    return ranges.mapInArrow(_record_reader(payloads), "record_id string, record_type string, url string, refers_to string, "
                             "payload_bytes long, payload_digest string, intact boolean, payload binary")
