"""WARC archives: writing pages with one compressed member per record, and a splittable reader.

An archive has no index, and its members start anywhere. A task scans its byte range for the
magic number of a gzip member, and takes a place for a member only if it decodes to a WARC
header there, as the same three bytes also occur within compressed data. From then on each
member starts where the last one ended. A task owns the records that start within its range
and reads on past its end to finish the last one.

The writer stores a payload that several pages share once: the page with the smallest id is
a ``response``, the others are ``revisit`` records that refer to it. Payloads under
``REVISIT_BYTES`` bytes are all stored. A null payload counts as empty, a null URL is left out
of the header, and rows that repeat the smallest id are all responses. Rows need an id.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.byte_files import byte_ranges, new_file, open_store
from surfrank.session import Workspace

REVISIT_BYTES = 100
READ_BYTES = 1 << 18
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "path string, position long, record_id string, record_type string, url string, refers_to string, "
    "declared_digest string, payload_length long, payload binary"
)


def record_bytes(record_id: str, url: str | None, digest: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join(url.split()) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": PROFILE if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Archive every page under ``folder``; returns ``path, length`` of the files when it is run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with new_file(folder, ".warc.gz") as (path, out):
            for batch in chain([first], batches):
                _write(batch, out)
            length = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    payload = F.coalesce(F.col(f"`{payload_column}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{url_column}`").cast("string").alias("url"), payload.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("id", F.sha2("payload", 256).alias("digest"))
    several = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(several, "digest").where("id > refers_to").select("id", "refers_to").distinct()
    return rows.join(revisits.hint("shuffle_hash"), "id", "left").mapInArrow(run, "path string, length long")


def _write(batch: pa.RecordBatch, out: pa.NativeFile) -> None:
    for i, url, payload, refers_to in zip(*(batch[c] for c in ("id", "url", "payload", "refers_to"))):
        data = payload.as_py().encode()
        source = f"urn:page:{refers_to.as_py()}" if refers_to.is_valid else None
        out.write(record_bytes(f"urn:page:{i.as_py()}", url.as_py(), hashlib.sha256(data).hexdigest(), data, source))


class _Window:
    """A file read forward in pieces, with the bytes from ``start`` on at hand."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.file, self.start, self.size, self.data = file, start, size, b""

    def more(self) -> bool:
        at = self.start + len(self.data)
        new = self.file.read_at(min(READ_BYTES, self.size - at), at) if at < self.size else b""
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.start, self.data = self.start + n, self.data[n:]


def _member(window: _Window) -> bytes | None:
    """Decode the member at the window's start and move past it; None if no record starts there."""
    unpack, parts, length, at = zlib.decompressobj(31), [], 0, 0
    while not unpack.eof:
        if at == len(window.data) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.data[at:]))
        except zlib.error:
            return None
        at, length = len(window.data), length + len(parts[-1])
        if length >= 5 and not b"".join(parts[:6])[:5] == b"WARC/":
            return None
    window.skip(at - len(unpack.unused_data))
    return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def read_range(path: str, start: int, stop: int) -> Iterator[tuple]:
    """The records of an archive that start from ``start`` on and before ``stop``."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        window = _Window(file, start, file.size())
        while window.start < stop:
            at = window.data.find(MAGIC)
            if at < 0:
                window.skip(max(0, len(window.data) - len(MAGIC) + 1))
                if not window.more():
                    return
                continue
            window.skip(at)
            position = window.start
            if position >= stop:
                return
            record = _member(window)
            if record is None:
                window.skip(1)
                continue
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = _fields(head)
            block = rest[: int(fields.get("content-length", len(rest)))]
            http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
            declared = _fields(http).get("content-length")
            bare = lambda k: fields[k].strip("<>") if k in fields else None
            kind = fields.get("warc-type")
            yield (
                path, position, bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"), fields.get("warc-payload-digest"),
                int(declared) if declared and declared.isdigit() else len(payload), None if kind == "revisit" else payload,
            )


def read_archives(files: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """The records of gzip-compressed WARC files, given as ``path, length`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, number = pa.string(), pa.int64()
        types = [text, number, text, text, text, text, text, number, pa.binary()]
        names = [f.split()[0] for f in _RECORDS.split(", ")]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for path, start, stop in zip(*(batch[c].to_pylist() for c in ("path", "start", "stop"))):
                held, size = [], 0
                for record in read_range(path, start, stop):
                    held.append(record)
                    size += len(record[-1] or b"")
                    if size > 1 << 22 or len(held) >= 1000:
                        yield make(held)
                        held, size = [], 0
                if held:
                    yield make(held)

    return byte_ranges(files, range_bytes).mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages and report what the archives hold, read back from their bytes."""
    space = Workspace(spark, "archives")
    files = space.save(write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), f"{space.path}/warc"), "files")
    number = lambda c: F.element_at(F.split(c, ":"), -1).cast("long")
    digest = F.when(F.col("record_type") == "revisit", F.element_at(F.split("declared_digest", ":"), -1)).otherwise(F.sha2("payload", 256))
    size = F.when(F.col("record_type") == "revisit", F.col("payload_length")).otherwise(F.octet_length("payload").cast("long"))
    return read_archives(files).select(
        number("record_id").alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )
