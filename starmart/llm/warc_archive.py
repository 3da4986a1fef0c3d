"""WARC archives with an index of their records, written and read in parallel.

Every task writes its records to archive files of its own and returns one
index row per record: file, offset, length, URL and digest.  The index is
stored as Parquet, so it lists only what committed tasks have written; a file
that a lost task left behind is in no index row and never read.

Reading starts from the index.  The selected records are sorted by file and
offset, ranges close to each other become one read, and each record is cut
from it, parsed and, if it holds a payload, checked against its digest.

A payload that occurs several times is stored once, in the record of the
smallest page id; the others are revisits that name that record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

INDEX_SCHEMA = (
    "page_id long, file string, offset long, length long, url string, payload_digest string, record_type string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A new archive file starts once the current one has this many bytes.
MAX_FILE_BYTES = 1 << 30
# Ranges closer than the gap are read together, up to the size of one read.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20
# Bytes of records that one task reads.
MAX_TASK_BYTES = 32 << 20

_ID = "<urn:page:{}>"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str
) -> tuple[bytes, str]:
    """One WARC record and the digest of its payload; revisits leave the payload out."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    # A line break in a URL would end its header.
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {captured_at}",
        *([f"WARC-Target-URI: {target}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_ID.format(refers_to)}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The fields of :data:`RECORD_SCHEMA`; raises ValueError if the payload doesn't match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    holds_payload = warc["warc-type"] == "response"
    if holds_payload and base32_sha1(payload) != digest:
        raise ValueError(f"record {warc['warc-record-id']} doesn't match its digest")
    return {
        "page_id": _page(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": _page(warc.get("warc-refers-to")),
        "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": digest,
        "payload": payload if holds_payload else None,
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it; Spark's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of ``pages`` to archives under ``folder``; return their stored index.

    ``folder`` must be reachable from all executors.  A NULL payload is empty,
    a NULL URL is left out.  Repeated rows are written as often as they come;
    copies that carry the smallest page id of their payload all hold it.
    """
    _file_system(folder)  # a folder that can't be opened fails here, before any work
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    shared = stored(
        rows.groupBy(F.sha1("payload").alias("_sha1"))
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n"),
        "shared-payloads",
    )
    planned = rows.join(shared, F.sha1("payload") == F.col("_sha1"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    )
    schema = _arrow_schema(INDEX_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page, target, body, first in zip(*batch.columns):
                if out is None or at >= MAX_FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc", 0
                    out = system.open_output_stream(f"{root}/{name}")
                page, target = page.as_py(), target.as_py()
                record, digest = format_record(page, target, body.as_py(), first.as_py(), captured_at)
                out.write(record)
                kind = "revisit" if first.is_valid else "response"
                index.append((page, name, at, len(record), target, digest, kind))
                at += len(record)
            if index:
                columns = [pa.array(x, t) for x, t in zip(zip(*index), schema.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if out is not None:
            out.close()

    return stored(planned.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point at, with the columns of :data:`RECORD_SCHEMA`.

    Filter the index first to read a selection.  Revisits have no payload of
    their own; ``refers_to`` names the page that has it.
    """
    schema = _arrow_schema(RECORD_SCHEMA)

    def fetch(system: fs.FileSystem, root: str, name: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
        start = ranges[0][0]
        with system.open_input_file(f"{root}/{name}") as archive:
            archive.seek(start)
            block = archive.read(ranges[-1][0] + ranges[-1][1] - start)
        records = [parse_record(block[at - start : at - start + length]) for at, length in ranges]
        return pa.RecordBatch.from_pylist(records, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        current, ranges = None, []
        for batch in batches:
            for name, at, length in zip(*(column.to_pylist() for column in batch.columns)):
                if ranges:
                    end = ranges[-1][0] + ranges[-1][1]
                    near = name == current and at - end <= MAX_GAP_BYTES and at + length - ranges[0][0] <= MAX_READ_BYTES
                    if not near:
                        yield fetch(system, root, current, ranges)
                        ranges = []
                current = name
                ranges.append((at, length))
        if ranges:
            yield fetch(system, root, current, ranges)

    wanted = index.select("file", "offset", "length")
    # The index is small; the tasks are counted by the records behind it.
    n_tasks = -(-(wanted.agg(F.sum("length")).first()[0] or 1) // MAX_TASK_BYTES)
    return (
        wanted.repartitionByRange(n_tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, RECORD_SCHEMA)
    )
