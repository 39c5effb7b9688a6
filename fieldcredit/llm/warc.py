"""Zstandard WARC archives: one frame per record, with a dictionary in a leading skippable frame.

Archives are written with deduplicated payloads: a page whose payload an earlier page has
becomes a ``revisit`` record, which holds the HTTP headers alone and names that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_files import create, kept, new_folder, one_file_each, opened, record_batches

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_DICTIONARY = b"\x37\xa4\x30\xec"
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 16 << 10
MIN_REVISIT_BYTES = 0

WRITTEN = "path string, records long, bytes long"
_written = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")
_record = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary()), ("problem", pa.string())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escaped(text: str | None) -> str:
    """A header value on one line, with spaces and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def to_record(record_id: str, target_uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """The bytes of one WARC record: a response, or a revisit where ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_escaped(record_id)}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {_escaped(target_uri) or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <{_escaped(refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def from_record(record: bytes) -> dict:
    """The fields of one record; ``problem`` names the first rule that it breaks."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _headers(lines)
    kind = fields.get("warc-type")
    row = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    size = fields.get("content-length", "")
    if not version.startswith(b"WARC/1.") or not mark:
        return row | {"problem": "no WARC header"}
    if missing := [x for x in ("warc-type", "warc-record-id", "warc-date") if not fields.get(x)]:
        return row | {"problem": f"no {missing[0]}"}
    if not size.isdecimal() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "wrong content-length"}
    block = rest[:-4]
    if kind not in ("response", "revisit"):
        return row | {"payload_bytes": len(block), "payload": block}
    http, mark, payload = block.partition(b"\r\n\r\n")
    length = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
    row["payload_bytes"] = int(length) if length.isdecimal() else len(payload)
    if not mark or not http.startswith(b"HTTP/"):
        return row | {"problem": "no HTTP header"}
    if kind == "revisit":
        return row if row["refers_to"] else row | {"problem": "no warc-refers-to"}
    row["payload"] = payload
    if len(payload) != row["payload_bytes"]:
        return row | {"problem": "wrong payload length"}
    if row["payload_digest"] not in (None, digest(payload)):
        return row | {"problem": "wrong payload digest"}
    return row


class _Archive:
    """One archive in writing. Its dictionary is trained on its first records."""

    def __init__(self, folder: str, samples: list[bytes]):
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:  # too few or too short records for a dictionary
            trained = None
        self.path, self.out = create(folder, ".warc.zst")
        self.packer = zstandard.ZstdCompressor(dict_data=trained) if trained else zstandard.ZstdCompressor()
        self.records = self.bytes = 0
        if trained:
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes())

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._put(self.packer.compress(record))
        self.records += 1

    def close(self) -> dict:
        self.out.close()
        return {"path": self.path, "records": self.records, "bytes": self.bytes}


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows (record_id, target_uri, refers_to, payload) as archives in ``folder``; list them.

    A null payload is an empty one, a null address ``about:blank``. Each task starts a new
    archive at 64 MB and holds no more than the 2 MB that its dictionary is trained on.
    """

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        archive, held, size = None, [], 0
        for batch in batches:
            columns = (batch.column(x) for x in ("record_id", "target_uri", "refers_to", "payload"))
            for key, uri, refers_to, payload in zip(*columns):
                record = to_record(key.as_py() or "", uri.as_py(), refers_to.as_py(), payload.as_py() or b"", date)
                if archive:
                    archive.add(record)
                    if archive.bytes >= ARCHIVE_BYTES:
                        yield archive.close()
                        archive = None
                    continue
                held.append(record)
                size += len(record)
                if size >= DICTIONARY_SAMPLE_BYTES:
                    archive = _Archive(folder, held)
                    for record in held:
                        archive.add(record)
                    held, size = [], 0
        if held:
            archive = _Archive(folder, held)
            for record in held:
                archive.add(record)
        if archive:
            yield archive.close()

    columns = records.select("record_id", "target_uri", "refers_to", "payload")
    return columns.mapInArrow(lambda batches: record_batches(archives(batches), _written), WRITTEN)


def frames(source: pa.NativeFile) -> Iterator[bytes]:
    """Each frame's content, with the dictionary that the archive begins with, if any."""
    start = source.read(8)
    unpacker = zstandard.ZstdDecompressor()
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        stored = source.read(struct.unpack("<II", start)[1])
        if not stored.startswith(ZSTD_DICTIONARY):  # the dictionary may itself be a frame
            stored = unpacker.decompressobj().decompress(stored)
        unpacker, start = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored)), b""
    rest = start
    while rest or (rest := source.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := source.read(READ_BYTES)):
                raise zstandard.ZstdError("the archive ends within a frame")
        rest = frame.unused_data
        yield b"".join(parts)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that column ``path`` names, one row each.

    Headers, lengths and digests are checked; a record that breaks a rule keeps what could
    be read and has a ``problem``. A damaged frame ends its archive with a row that says so.
    An archive is read in small pieces, so memory holds one record, however long the file.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with opened(path) as source:
                    try:
                        for frame in frames(source):
                            row = from_record(frame)
                            yield row if payloads else row | {"payload": None}
                    except zstandard.ZstdError as error:
                        yield {"problem": f"damaged frame: {error}"}

    return one_file_each(files.select("path")).mapInArrow(
        lambda batches: record_batches(records(batches), _record), RECORD)


def with_revisits(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, payload) with ``first_page``: the smallest page_id of an equal payload, else null.

    Null for that page itself, for rows that repeat its id, and for payloads under ``min_bytes``.
    Only digests that occur twice are joined back; Spark broadcasts them if they are few.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    repeated = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"))
    first = F.when(~F.col("first_page").eqNullSafe(F.col("page_id")), F.col("first_page")).alias("first_page")
    return keyed.join(kept(repeated, f"{folder}/repeated"), "digest", "left").select(*pages.columns, first)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: what each record is and what it holds."""
    work = new_folder(spark, "archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    records = with_revisits(pages, work).select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("target_uri"),
        name("first_page").alias("refers_to"), "payload")
    files = kept(write_archives(records, work), f"{work}/files")
    page = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    return read_archives(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
