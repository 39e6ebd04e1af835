"""Writing and reading web archives (WARC) with tasks that share large files.

Records are gzip members of their own.  A reading task gets a byte range, looks
for the gzip magic, accepts the first place where a whole member decodes to a
WARC header, and reads on from member to member.  It owns the records that
start inside its range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.tables import saved

MAGIC = b"\x1f\x8b\x08"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
SPLIT = 64 << 20
_READ = 1 << 20

RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
    "record_id string, refers_to_record string"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else re.sub(r"^file:/*", "file:///", path))


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit carries its digest and no payload."""
    body = b"" if refers_to is not None else payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Length": len(body),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None), "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def _page(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d{1,19})>", record_id or "")
    return int(found[1]) if found else None


def _hex_digest(label: str | None) -> str | None:
    """The SHA-1 in a digest field, which may be in hexadecimal or base 32; None for others."""
    kind, _, value = (label or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[A-Za-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    return value.lower()


def decode_record(data: bytes) -> tuple | None:
    """The columns of ``RECORD``, or None where ``data`` is no complete WARC record.

    The payload of an HTTP response is what follows its headers.
    """
    head, end, rest = data.partition(b"\r\n\r\n")
    if not end or not head.startswith(b"WARC/1."):
        return None
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4 or "warc-type" not in fields:
        return None
    kind, record, refers = fields["warc-type"].lower(), fields.get("warc-record-id"), fields.get("warc-refers-to")
    body = rest[:-4]
    if kind == "response" and fields.get("content-type", "").lower().startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    revisit = kind == "revisit"
    full_length = fields.get("x-payload-length", "")
    return (
        _page(record), fields.get("warc-target-uri"), kind, _page(refers),
        (int(full_length) if full_length.isdecimal() else None) if revisit else len(body),
        _hex_digest(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(body).hexdigest(),
        None if revisit else body, record, refers,
    )


def _member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``start`` and where it ends; None if there is none."""
    file.seek(start)
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof:
            block = file.read(_READ)
            if not block:
                return None
            at += len(block)
            parts.append(unpack.decompress(block))
            if not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def _magic(file: BinaryIO, start: int, end: int) -> int | None:
    """The first gzip magic that starts in the range."""
    at, tail = start, b""
    while at < end:
        file.seek(at)
        block = file.read(min(_READ, end - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        if found >= 0:
            return at + found
        at += _READ
    return None


def records_between(file: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    """Records whose gzip member starts in ``start <= offset < end``."""
    at: int | None = start
    while at is not None and at < end:
        found = _member(file, at)
        record = decode_record(found[0]) if found else None
        if record:
            yield record
            at = found[1]
        else:
            at = _magic(file, at + 1, end)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` and return the archives (``path``, ``bytes``).

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null ``html`` is an
    empty payload.  Of equal payloads of at least 1000 bytes, the one with the
    largest ``page_id`` is stored as a response and the others revisit it; of
    rows that repeat that ``page_id``, each is a response.  Rows without a
    ``page_id`` get a random record id.  Every attempt of a task
    writes a file of its own, and only those of successful attempts are listed.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Small payloads have keys of their own, so that the many equal ones do not meet in one task.
    large = F.length("payload") >= LEAST_REVISIT
    pages = pages.withColumn("key", F.when(large, F.col("digest")).otherwise(F.col("page_id").cast("string")))
    last = pages.where(large).groupBy("key").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large & ~F.col("last").eqNullSafe(F.col("page_id"))
    pages = pages.join(last, "key", "left").withColumn("refers_to", F.when(revisits, F.col("last")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        first = next(batches, None)
        if first is None:
            return
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            while first is not None:
                for p in first.itertuples(index=False):
                    page, refers = (None if pd.isna(x) else int(x) for x in (p.page_id, p.refers_to))
                    size += out.write(encode_record(page, p.url, p.payload, p.digest, refers))
                first = next(batches, None)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    as_text = (F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to"))  # pandas would make floats of numbers with gaps
    columns = pages.select(*as_text, "url", "payload", "digest")
    return saved(columns.mapInPandas(write, "path string, bytes long"), "archives")


def read_archives(archives: DataFrame, split: int = SPLIT) -> DataFrame:
    """All records of ``archives`` (``path``, ``bytes``), one task per ``split`` bytes.

    ``payload`` is null for revisits, whose length and digest are those of the
    payload that they refer to, as far as the archive states them.  Archives from
    elsewhere may hold records of other types; ``page_id`` and ``refers_to`` are
    null unless this module wrote the record, and ``record_id`` and
    ``refers_to_record`` name records in any archive.  Damaged records are passed over.
    """
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            columns = dict(zip(names, zip(*rows)))
            whole = {c: pd.array(columns[c], "Int64") for c in ("page_id", "refers_to", "payload_bytes")}
            return pd.DataFrame(columns | whole)

        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    rows, size = [], 0
                    for record in records_between(file, start, start + split):
                        rows.append(record)
                        size += len(record[6] or b"")
                        if size > _READ * 8:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    # A number keeps these few short rows, each of which stands for much reading, from being merged into one task.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORD)
