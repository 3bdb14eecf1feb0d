"""WARC archives of web pages: writing, and reading one record at a time.

Every record is a gzip member of its own. Pages whose payload another page has
too become revisit records that name it and carry no payload. The reader takes
an archive in order and in small pieces: it inflates one member, frames its
block by Content-Length, checks the digest and goes on with the next member, so
it holds one record at most.

Tasks name their archives at random and report them when they are complete.
Only reported archives are read, so what a lost or repeated task leaves behind
counts for nothing.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import as_bytes, row_key, stored, text_slices
from cabmeter.sources.files import scratch_dir

CHUNK = 1 << 16
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long"
RECORDS = (
    "record_id string, record_type string, uri string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to string, verified boolean"
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(name: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri or name),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order; raises ValueError where a record is cut short."""
    rest = b""
    while rest or (rest := stream.read(CHUNK)):
        inflate, data = zlib.decompressobj(31), bytearray()
        while True:
            data += inflate.decompress(rest)
            if inflate.eof:
                break
            if not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
        rest = inflate.unused_data
        head, _, body = bytes(data).partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        if len(body) != size + 4 or not body.endswith(b"\r\n\r\n"):
            raise ValueError(f"record {fields.get('warc-record-id')} does not have {size} bytes")
        block = body[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        told = fields["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "uri": fields["warc-target-uri"],
            "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": told,
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "verified": fields["warc-block-digest"] == f"sha1:{digest(block)}" and (revisit or told == digest(payload)),
        }


def file_system(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the path in it. Spark's names for S3 (s3a, s3n) are understood."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = file_system(folder)
    out, path, count = None, "", 0
    for part in text_slices(batches, "payload"):
        for name, uri, payload, first in zip(part.column("name").to_pylist(), part.column("uri").to_pylist(), as_bytes(part.column("payload")), part.column("first").to_pylist()):
            if out is None:
                path, count = f"{uuid.uuid4().hex}.warc.gz", 0
                out = files.open_output_stream(f"{root}/{path}")
            out.write(record(name, uri, payload, first, date))
            count += 1
            if out.tell() >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes each page as a record ``urn:page:<id>`` and returns (path, records) of the archives.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response (so are rows that repeat that id), the
    others are revisits of it. A NULL payload is empty; a NULL id is never
    revisited while another page has the payload. ``folder`` must exist in a
    place that all executors reach.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        row_key(id_col).alias("key"),
        F.col(uri_col).alias("uri"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sum"),
    )
    sums = stored(rows.where(F.octet_length("payload") >= revisit_bytes).select("id", "key", "sum"), "payload_digests")
    shared = sums.groupBy("sum").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("pages")).where("pages > 1 and least is not null")
    repeats = sums.join(shared, "sum").where("not id <=> least").select("key", "sum", F.concat(F.lit("urn:page:"), "least").alias("first")).distinct()
    named = rows.join(stored(repeats, "revisits"), ["key", "sum"], "left").select(F.concat(F.lit("urn:page:"), "key").alias("name"), "uri", "payload", "first")
    return stored(named.mapInArrow(partial(_write, folder=folder, date=date), ARCHIVES), "archives")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = file_system(folder)
    schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in (x.split() for x in RECORDS.split(", "))])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{path}") as stream:
                for found in read_records(stream):
                    rows.append(found)
                    size += found["payload_bytes"]
                    if size > CHUNK * 64:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives in ``folder`` that ``archives`` names, one task for each archive."""
    count = max(1, archives.count())
    return archives.select("path").repartitionByRange(count, "path").mapInArrow(partial(_read, folder=folder), RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared checkpoint folder."""
    folder = scratch_dir(pages.sparkSession, "warc")
    if "://" not in folder:
        folder = re.sub("^file:/*|^/*", "file:///", folder, count=1)
    files, root = file_system(folder)
    files.create_dir(root)
    return folder
