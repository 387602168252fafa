"""Web archives: pages written as WARC records, and archives read back record by record."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored
from nodepulse.llm.joins import join_by_key

LEAST = 1000  # bytes from which an equal payload is stored only once
ARCHIVE = 256 << 20  # bytes after which a new archive is begun
CHUNK = 1 << 16
END = b"\r\n\r\n"
URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"  # left as they are in a header


def digest_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: the whole response, or its header only if it revisits that of another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{quote(page_id or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=URL_CHARACTERS),
        "WARC-Payload-Digest": digest_label(payload),
        "WARC-Block-Digest": digest_label(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{quote(refers_to, safe='')}>"
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())])
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + END + block + END) + packer.flush()


def split_head(pieces: Iterator[bytes]) -> tuple[list[str], Iterator[bytes]]:
    """The lines before the first empty one, and the bytes after it."""
    held = b""
    for piece in pieces:
        held += piece
        if (end := held.find(END)) >= 0:
            return held[:end].decode().split("\r\n"), itertools.chain([held[end + len(END) :]], pieces)
    raise ValueError("a record ends within its header")


def fields_of(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def framed(pieces: Iterator[bytes], length: int, digest: str) -> Iterator[bytes]:
    """The first ``length`` bytes; checked are their digest and the end of the record after them."""
    check, rest = hashlib.sha1(), b""
    for piece in pieces:
        part, length = piece[:length], length - min(len(piece), length)
        rest += piece[len(part) :]
        check.update(part)
        yield part
    if length or rest != END or digest != "sha1:" + base64.b32encode(check.digest()).decode():
        raise ValueError("a record differs from its length or digest")


def members(stream: io.IOBase) -> Iterator[Iterator[bytes]]:
    """The content of each gzip member in turn, decompressed piece by piece; each must be read to its end."""
    held = stream.read(CHUNK)

    def pieces() -> Iterator[bytes]:
        nonlocal held
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not held:
                raise ValueError("an archive ends within a record")
            yield member.decompress(held)
            held = member.unused_data if member.eof else stream.read(CHUNK)
        held = held or stream.read(CHUNK)

    while held:
        yield pieces()


def records(stream: io.IOBase) -> Iterator[dict]:
    """The records of an archive in order, each checked against its lengths and digests."""
    for member in members(stream):
        lines, rest = split_head(member)
        fields = fields_of(lines)
        lines, body = split_head(framed(rest, int(fields["content-length"]), fields["warc-block-digest"]))
        payload, revisit = b"".join(body), fields["warc-type"] == "revisit"
        if not revisit and digest_label(payload) != fields["warc-payload-digest"]:
            raise ValueError("a payload differs from its digest")
        yield {
            "page_id": unquote(fields["warc-record-id"][len("<urn:page:") : -1]) or None,
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": unquote(fields["warc-refers-to"][len("<urn:page:") : -1]) if revisit else None,
            "payload_bytes": int(fields_of(lines)["content-length"]),
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(),
            "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` to archives in ``folder``, which all executors must share.

    The payload is ``html`` in UTF-8, empty for a null.  Of pages with equal payloads of at
    least LEAST bytes, that with the greatest ``page_id`` is stored, and the others refer
    to it; rows that repeat its id are stored too.  The result lists the archives (``path``,
    ``records``).  A task that is run again writes new archives, and only those of
    its last run are listed.  A page without an id or url has empty ones; other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = rows.where(F.octet_length("payload") >= LEAST).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
    rows = join_by_key(rows, stored(copies.where("copies > 1"), "copies"), "digest", "copies")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).cast("string").alias("refers_to")
    rows = rows.select(F.col("page_id").cast("string"), "url", "payload", refers_to)
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        found = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for first in found:
            name, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
            with files.open_output_stream(name, compression=None) as out:
                for row in itertools.chain([first], found):
                    out.write(record(**row, date=date))
                    n += 1
                    if out.tell() > ARCHIVE:
                        break
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [n]})

    return stored(rows.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed ``archives`` in ``folder``, one row each.

    Columns: ``page_id`` and ``refers_to`` (text), ``url`` as in the header, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (SHA-1 in hex) and ``payload``, null for records that
    refer to another and if ``payloads`` is false.  A damaged archive raises an error.
    """
    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with files.open_input_stream(path, compression=None) as stream:
                held, size = [], 0
                for row in records(stream):
                    if not payloads:
                        row["payload"] = None
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, pa.schema(list(zip(names, types, strict=True))))
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, pa.schema(list(zip(names, types, strict=True))))

    spread = archives.select("path").repartition(max(archives.count(), 1))  # an archive for each task
    return spread.mapInArrow(run, schema)
