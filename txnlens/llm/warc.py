"""Web archives in Zstandard-compressed WARC files: write pages, and read them back.

An archive starts with a skippable frame that holds a dictionary, followed by one frame for each
record, so that a record can be read alone. Pages with the payload of another page are stored as
``revisit`` records, which refer to it and have no payload of their own.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import open_folder
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
DICTIONARY_BYTES = 65_536
# Payloads under this size are stored again rather than referred to.
SMALLEST_REVISIT = 1000
READ_BYTES = 1 << 20
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


class InvalidArchive(ValueError):
    """An archive or record that breaks the format, or whose length or digest is wrong."""


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page_id, url, payload: bytes, size: int, digest: str, refers_to) -> bytes:
    """One WARC record of a page: its headers, the HTTP headers, and the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_headers(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    """Split a block into its header fields, by lower-case name, and what follows them."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or not lines[0].startswith(first) or any(":" not in line for line in lines[1:]):
        raise InvalidArchive(f"no valid {first} header")
    return {name.strip().lower(): value.strip() for name, value in (line.split(":", 1) for line in lines[1:])}, rest


def parse_record(data: bytes) -> dict:
    """Read and validate one record: lengths, type, and the digest of a payload that is there."""
    headers, rest = parse_headers(data, "WARC/1.")
    try:
        length, kind = int(headers["content-length"]), headers["warc-type"]
        digest, page_id = headers["warc-payload-digest"].removeprefix("sha1:"), page_of(headers["warc-record-id"])
        refers_to = page_of(headers["warc-refers-to"]) if kind == "revisit" else None
        if rest[length:] != b"\r\n\r\n":
            raise InvalidArchive("the record's length is wrong")
        http, payload = parse_headers(rest[:length], "HTTP/1.")
        size = int(http["content-length"])
    except (KeyError, ValueError) as error:
        raise InvalidArchive(f"invalid record: {error}") from error
    if kind not in ("response", "revisit"):
        raise InvalidArchive(f"unexpected record type {kind}")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise InvalidArchive("the payload's length or digest is wrong")
    return {
        "page_id": page_id, "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": refers_to, "payload": payload if kind == "response" else None,
    }


def read_dictionary(file) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in the file's leading skippable frame; the file stays at its first record."""
    head = file.read(8)
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", head[4:])[0]
        content = file.read(size)
        if len(content) != size:
            raise InvalidArchive("the dictionary is cut off")
        if content[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        return zstandard.ZstdCompressionDict(content)
    file.seek(0)
    return None


def read_archive(file) -> Iterator[dict]:
    """Read a compressed archive record by record, decoding one frame at a time."""
    dictionary = read_dictionary(file)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    rest = b""
    while rest or (rest := file.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(READ_BYTES)):
                raise InvalidArchive("the last record is cut off")
            try:
                parts.append(frame.decompress(rest))
            except zstandard.ZstdError as error:
                raise InvalidArchive(str(error)) from error
            rest = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(parts))


def describe_payloads(pages: DataFrame) -> DataFrame:
    """Add payload, size, digest and the page that each revisit refers to.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes, the one with the largest id is kept.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")}
    )
    kept = named.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("pages"))
    repeated = kept.where("pages > 1 AND kept IS NOT NULL").select("digest", "kept")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return named.join(repeated, "digest", "left").withColumn("refers_to", refers_to).drop("kept")


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives below ``folder``, one for each task.

    Returns the ``path`` and number of ``records`` of each archive, stored, so that a repeated task's
    first file is not read again. The dictionary is made of the task's first payloads.
    """

    def run(batches):
        system, root = open_folder(folder)
        system.create_dir(root)
        path, records, compressor = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, None
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "size", "digest", "refers_to")]
                if compressor is None and batch.num_rows:
                    sample = b"".join(p.as_py()[:4096] for p in columns[2][:64])[:DICTIONARY_BYTES] or b"<!DOCTYPE html>"
                    content = sample.ljust(8, b" ")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                    compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content))
                for row in zip(*columns):
                    out.write(compressor.compress(make_record(*(x.as_py() for x in row))))
                    records += 1
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])

    return cut_lineage(describe_payloads(pages).mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the archives named in ``path``; fails if one is damaged or incomplete."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads
    schema = pa.schema(fields)

    def run(batches):
        system, _ = open_folder(folder)
        for batch in batches:
            for path, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen, rows, held = 0, [], 0
                with system.open_input_file(path) as file:
                    for record in read_archive(file):
                        seen += 1
                        rows.append(record)
                        held += record["payload_bytes"] if payloads else 1000
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if seen != records:
                    raise InvalidArchive(f"{path} has {seen} records instead of {records}")
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    spread = archives.repartition(max(1, archives.count()), "path")
    return spread.select("path", "records").mapInArrow(run, columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and describe the records."""
    target = scratch_path(spark, "warc")
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives, target, payloads=False).drop("url")
