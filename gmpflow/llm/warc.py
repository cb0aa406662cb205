"""Web archives (WARC 1.1): writing pages with revisits, and a reader that salvages damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow.llm.shared_files import list_files, make_folder, new_file, open_file
from gmpflow.llm.words import utf8

_MEMBER, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
_SCHEMA = (
    "archive string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long"
)


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def build_record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record with the HTTP headers only if the payload stands elsewhere."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=";/?:@&=+$,#%[]!'()*~"))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + block + _END


def _matches(digest: str, data: bytes) -> bool:
    """Whether a digest, written in hex or base 32, is that of the data; digests of unknown kinds count as right."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(kind, data).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def _needed(data: bytes | bytearray) -> int | None:
    """The length of the record at the start of ``data``; None if its headers aren't all there, ValueError if it is none."""
    if not data.startswith(_VERSION[: len(data)]):
        raise ValueError("no version line and headers")
    head = data.find(_END)
    if head < 0:
        return None
    length = _fields(bytes(data[:head])).get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    return head + 2 * len(_END) + int(length)


def parse_record(data: bytes) -> Record | str:
    """The record that ``data`` holds, or what is wrong with its digests; ValueError if its length is wrong."""
    if not data.endswith(_END):
        raise ValueError("the block doesn't end where it should")
    head, _, block = data[: -len(_END)].partition(_END)
    headers, http, payload = _fields(head), {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_END)
        http = _fields(http_head)
    if not _matches(headers.get("warc-block-digest", ""), block):
        return "the block doesn't match its digest"
    # writers differ in whether the digest of a payload sent in chunks covers the marks between them
    whole = headers.get("warc-type") != "revisit" and "transfer-encoding" not in http and "warc-truncated" not in headers
    if whole and not _matches(headers.get("warc-payload-digest", ""), payload):
        return "the payload doesn't match its digest"
    return Record(headers, http, payload)


def _read_member(file: NativeFile, at: int) -> Iterator[tuple[int, Record | str]]:
    """The records of a gzip member, mostly one, each with the compressed bytes read for it.

    A record is given on once the next one is complete or the member has ended well.
    """
    inflate, data, done, step = zlib.decompressobj(31), bytearray(), at, 1 << 13
    held: tuple[int, Record | str] | None = None
    while not inflate.eof:
        part = file.read_at(step, done)
        if not part:
            raise ValueError("the member is cut off")
        try:
            data += inflate.decompress(part)
        except zlib.error as error:
            raise ValueError(f"the member is damaged: {error}") from None
        done, step = done + len(part), min(step * 2, 1 << 20)
        while data and (needed := _needed(data)) is not None and needed <= len(data):
            if held:
                yield held[0] - at, held[1]
                at = held[0]
            held = done - len(inflate.unused_data), parse_record(bytes(data[:needed]))
            del data[:needed]
    if not held:
        raise ValueError("the member holds no whole record")
    yield done - len(inflate.unused_data) - at, held[1]
    if data:
        yield 0, "the member ends inside a record"


def _read_plain(file: NativeFile, at: int, size: int) -> Iterator[tuple[int, Record | str]]:
    """The uncompressed record at an offset."""
    data = file.read_at(1 << 13, at)
    while (needed := _needed(data)) is None and at + len(data) < size and len(data) < 1 << 20:
        data += file.read_at(len(data), at + len(data))
    if needed is None or needed > size - at:
        raise ValueError("the record is cut off")
    yield needed, parse_record(data[:needed] if needed <= len(data) else file.read_at(needed, at))


def _next_start(file: NativeFile, at: int, size: int) -> int:
    """The next offset at which a member or a version line may begin."""
    while at < size:
        part = file.read_at(1 << 20, at)
        found = [i for i in (part.find(_MEMBER), part.find(_VERSION)) if i >= 0]
        if found:
            return at + min(found)
        if at + len(part) >= size:
            break
        at += len(part) - len(_VERSION)
    return size


def salvage(file: NativeFile, size: int) -> Iterator[tuple[int, int, Record | str]]:
    """Offset, length and record for all that can be read; for each gap, what is wrong instead of a record.

    When what stands at an offset is no record, the search goes on behind its first byte for the next
    member or version line that begins a valid one. A record of sound length whose digest is wrong is
    passed over as a whole, so that records quoted in its payload aren't taken for real ones. All bytes up to the next
    valid record are one gap, and the lengths always add up to the size of the archive. Several records
    in one gzip member, as in archives compressed as a whole, share its bytes in the order they are read.
    """
    at, gap, problem = 0, None, ""
    while at < size:
        found = _read_member(file, at) if file.read_at(len(_MEMBER), at) == _MEMBER else _read_plain(file, at, size)
        try:
            for length, record in found:
                if isinstance(record, str):
                    gap, problem = (at, record) if gap is None else (gap, problem)
                else:
                    if gap is not None:
                        yield gap, at - gap, problem
                        gap = None
                    yield at, length, record
                at += length
        except ValueError as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            at = _next_start(file, at + 1, size)
    if gap is not None:
        yield gap, size - gap, problem


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", shared_bytes: int = 100) -> int:
    """Write a record for each row of ``page_id, url, html`` and return the number of archives.

    Of rows with equal payloads of at least ``shared_bytes`` bytes, that with the least page id
    is a response and the others are revisits of it; all smaller payloads are responses. Each
    record is a gzip member of its own. Null html is an empty payload and a null url leaves out the
    target. Rows that repeat the least id are responses too. A row without an id is a response, or a
    revisit if an equal payload has one. ``date`` is the time of capture, which pages don't have.
    """
    make_folder(folder)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    large = rows.where(F.octet_length("html") >= shared_bytes)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, written = next(batches, None), 0
        if first is None:
            return
        with new_file(folder, f"pages-{TaskContext.get().partitionId():08d}.warc.gz") as file:
            while first is not None:
                columns = [first.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page, url, digest, other, payload in zip(*columns, utf8(first.column("html"))):
                    record = build_record("" if page is None else str(page), url, payload, digest, None if other is None else str(other), date)
                    file.write(gzip.compress(record, compresslevel=1, mtime=0))
                    written += 1
                first = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], names=["records"])

    joined = rows.join(shared.drop("n"), "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return len(joined.mapInArrow(run, "records long").collect())


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row for each record and each damaged gap of the ``.warc`` and ``.warc.gz`` files in a shared folder.

    ``problem`` is null for records; for a gap it says which check failed, and only ``archive``,
    ``offset`` and ``length`` are set besides. ``payload_bytes`` is the size of the full payload, for revisits
    as their HTTP headers give it. Empty archives have no rows.
    """
    archives = [*list_files(folder, ".warc"), *list_files(folder, ".warc.gz")]

    def row(name: str, at: int, length: int, found: Record | str) -> tuple:
        if isinstance(found, str):
            return (name, at, length, found) + (None,) * (6 + with_payload)
        headers, http, payload = found
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "")
        size = http.get("content-length", "")
        full = int(size) if kind == "revisit" and size.isdecimal() else len(payload)
        digest = digest.removeprefix("sha256:") if kind == "revisit" else hashlib.sha256(payload).hexdigest()
        ids = [headers.get(h, "").strip("<>") or None for h in ("warc-record-id", "warc-refers-to")]
        return (name, at, length, None, kind, *ids, headers.get("warc-target-uri"), digest, full) + ((payload,) if with_payload else ())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size in zip(batch.column("archive").to_pylist(), batch.column("size").to_pylist()):
                rows, held = [], 0
                with open_file(folder, name) as file:
                    for at, length, found in salvage(file, size):
                        rows.append(row(name, at, length, found))
                        held += 200 + (len(found.payload) if with_payload and isinstance(found, Record) else 0)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    schema = _SCHEMA + (", payload binary" if with_payload else "")
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[column.split()[1]] for column in schema.split(", ")]
    return spark.createDataFrame(archives, "archive string, size long").repartition(max(1, len(archives))).mapInArrow(run, schema)
