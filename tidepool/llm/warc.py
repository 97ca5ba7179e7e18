"""Web archives: one WARC record per page, each compressed on its own with Zstandard.

Each archive file opens with a skippable frame that holds a dictionary built from the file's
own records; every record follows as a frame of its own, so a reader can start at any
record once it has the dictionary. Spark's text writer puts the frames down and commits
them like any other output, on whatever file system the path names. Its line separator is an empty
skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame (magic number, length 0); all its bytes are ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: A dictionary is built from a file's first records up to this many bytes.
TRAINING_BYTES = 8 << 20
DICTIONARY_BYTES = 112 << 10
#: An archive file is closed once it has so many bytes, so that a reader can hold it.
ARCHIVE_BYTES = 256 << 20
DATE = "2026-01-01T00:00:00Z"
NAMESPACE = UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace of URLs


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE, f'page:{page_id}')}>"


def format_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE
) -> bytes:
    """A WARC 1.1 record. With `refers_to` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": _record_id(refers_to),
            "WARC-Refers-To-Page-ID": refers_to,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from `records`; from few or tiny ones, which cannot be trained on, their text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(
            b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )


def archive_frames(records: Iterator[bytes], most: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The frames of one archive file: its dictionary, then each record until it has `most` bytes.

    Records that are left stay in `records`.
    """
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= min(TRAINING_BYTES, most // 2):  # room for the dictionary and these
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    written = len(content)
    for record in first:
        frame = compressor.compress(record)
        written += len(frame)
        yield frame
    while written < most and (record := next(records, None)) is not None:
        frame = compressor.compress(record)
        written += len(frame)
        yield frame


def archive_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive file."""
    data, at, step = memoryview(content), 0, 1 << 14
    options: dict = {}
    while at < len(data):
        magic, length = struct.unpack_from("<II", data, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC:
                own = bytes(data[at + 8:at + 8 + length])
                options = {"dict_data": zstandard.ZstdCompressionDict(own)}
            at += 8 + length
            continue
        frame, parts = zstandard.ZstdDecompressor(**options).decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            piece = data[at:at + step]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record that `format_record` made, its payload among them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and sha1_base32(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("WARC-Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "refers_to": number("WARC-Refers-To-Page-ID"),
        "payload": payload if response else None,
    }


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of `pages` into archive files below the new folder `path`.

    Each task starts another archive when one has `archive_bytes`, in the folder archive=<n>.

    Of rows with equal payloads of at least `least_bytes` bytes, that with the largest id is
    stored in full and the others revisit it; if none has an id, all are stored in full, and
    so are rows that repeat the largest id. A null payload counts as empty; a null url or id
    leaves its header out. Text payloads are stored in UTF-8. Other columns are ignored.
    """
    rows = pages.select(
        pages[id_column].cast("long").alias("page_id"),
        pages[url_column].alias("url"),
        F.coalesce(pages[payload_column].cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    stored = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "stored")
    )

    schema = pa.schema([("archive", pa.int32()), ("place", pa.int64()), ("frame", pa.binary())])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(row["page_id"], row["url"], row["payload"], row["refers_to"])
            for batch in batches
            for part in range(0, len(batch), 256)
            for row in batch.slice(part, 256).to_pylist()
        )
        for archive in count():
            place = -1
            for place, frame in enumerate(archive_frames(records, archive_bytes)):
                yield pa.RecordBatch.from_pylist([{"archive": archive, "place": place, "frame": frame}], schema)
            if place < 0:
                return

    other = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("stored")), F.col("stored"))
    linked = rows.join(stored, "digest", "left").select("page_id", "url", "payload", other.alias("refers_to"))
    written = linked.mapInArrow(frames, "archive int, place long, frame binary").sortWithinPartitions("archive", "place")
    written.select("archive", F.col("frame").cast("string")).write.partitionBy("archive").option(
        "lineSep", SEPARATOR
    ).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records below `path`: page_id, url, record_type, payload_bytes, payload_digest,
    refers_to and, if `payloads`, payload (null for a revisit).

    Length and digest are those of the full payload, for revisits too; a stored payload that
    does not match its digest raises an error.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ] + [("payload", pa.binary())] * payloads)
    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in archive_records(content.as_buffer()):
                    rows.append(parse_record(record))
                    size += len(record) if payloads else 200
                    if size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, ", ".join(f"{f.name} {types[f.type]}" for f in schema))
