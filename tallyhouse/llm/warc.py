"""Write web pages as WARC files (ISO 28500) and read WARC files, tolerating corruption."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.frames import schema_of, union_all
from tallyhouse.functions.calendar import as_utc
from tallyhouse.llm.arrays import Batches, split_batches_by_text_size
from tallyhouse.llm.byte_streams import ByteStream, read_file_chunks, iter_file_streams
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.sources.files import Folder

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_MEMBER_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n(?:[^\r\n]+\r\n)+\r\n")
_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 14
_FIELD_PATTERN = re.compile(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_RECORDS_SCHEMA = (
    "file string, offset long, length long, digest binary, intact boolean, record_id string, "
    "record_type string, target_uri string, block binary"
)


class Extent(NamedTuple):
    """A byte range of a file: a valid record, or a corrupt region if ``fields`` is None."""

    offset: int
    length: int
    digest: bytes
    fields: dict[str, str] | None = None
    block: bytes | None = None


class _Record(NamedTuple):
    length: int
    fields: dict[str, str]
    block: bytes


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    *,
    level: int = 6,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Encode each page as a resource record in its own gzip member, as ``page_id`` and ``record``.

    The record id is derived from the page's id, URL and content, so reruns produce identical bytes.
    Null content is treated as empty, and a null or empty URL becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Each row yields one record. Other columns are
    ignored.
    """
    warc_date = as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_records(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, 4 << 20):
            blocks = batch["text"].cast(pa.large_binary()).to_numpy(False)
            rows = zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), blocks)
            records = [
                zlib.compress(
                    _build_resource_record(*row, warc_date), level, _GZIP_WBITS
                )
                for row in rows
            ]
            yield pa.record_batch({"page_id": batch["page_id"], "record": records})

    return pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        sanitize_text(url_column).alias("url"),
        sanitize_text(html_column).alias("text"),
    ).mapInArrow(encode_records, "page_id long, record binary")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the gzip members in ``record`` to a new folder, as one ``.warc.gz`` file per partition.

    Uses Spark's text writer, so tasks commit atomically on any file system. The writer appends a
    line separator to each row, set here to the zero byte that already ends every member under
    16 MiB. Larger members are padded with an empty member, which gzip readers skip.
    """
    record = F.col("record")
    ends_in_zero = F.substring(record, -1, 1) == F.lit(b"\0")
    trimmed = F.substring(record, 1, F.length(record) - 1)
    padded = F.concat(record, F.lit(zlib.compress(b"", wbits=_GZIP_WBITS)[:-1]))
    rows = records.select(
        F.when(ends_in_zero, trimmed).otherwise(padded).cast("string")
    )
    rows.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(records.sparkSession, folder)
    for name in output_folder.names():
        if match := re.fullmatch(r"(part-\d+)-.*[-.](c\d+)\.txt", name):
            output_folder.rename(name, f"{match[1]}-{match[2]}.warc.gz")


def read_warc(
    spark: SparkSession, folder: str, *, with_blocks: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, as one row per extent.

    The extents cover every byte. Each row has the relative ``file`` path, ``offset``, ``length`` and
    the SHA-256 ``digest`` of the stored bytes. An ``intact`` row is a valid record, with
    ``record_id``, ``record_type``, ``target_uri`` and ``block``. Any other row is a corrupt region
    that fails checksum, length or block digest validation and extends to the next valid record.
    Files of any size are streamed, each through a single task. A file compressed as one gzip member
    has no record offsets and raises an error.
    """
    schema = to_arrow_schema(schema_of(_RECORDS_SCHEMA))
    root_uri = Folder(spark, folder).uri("")

    def iter_extent_rows(batches: Batches) -> Iterator[tuple]:
        for name, stream in iter_file_streams(batches, root_uri):
            for offset, length, digest, fields, block in scan_extents(
                stream, name.endswith(".gz")
            ):
                header_values = map(
                    (fields or {}).get,
                    ("warc-record-id", "warc-type", "warc-target-uri"),
                )
                output_block = block if with_blocks else None
                yield name, offset, length, digest, bool(
                    fields
                ), *header_values, output_block

    def parse_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_extent_rows(batches), 1000):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    chunks = union_all(
        read_file_chunks(spark, folder, suffix) for suffix in (".warc", ".warc.gz")
    )
    return chunks.mapInArrow(parse_chunks, _RECORDS_SCHEMA)


def scan_extents(stream: ByteStream, compressed: bool) -> Iterator[Extent]:
    """Split a file into contiguous extents, resuming at the next valid record after corruption."""
    peek_record, magic = (
        (_next_member, _MEMBER_START) if compressed else (_next_record, _RECORD_START)
    )
    while stream.remaining:
        start = stream.offset
        corrupt_hash = hashlib.sha256()
        record = None
        while stream.remaining and not (record := peek_record(stream)):
            lookahead = stream.peek(0, _STEP_BYTES)
            magic_pos = lookahead.find(magic, 1)
            corrupt_hash.update(
                stream.take(
                    magic_pos if magic_pos > 0 else max(len(lookahead) - len(magic), 1)
                )
            )
        if stream.offset > start:
            yield Extent(start, stream.offset - start, corrupt_hash.digest())
        if record:
            start = stream.offset
            digest = hashlib.sha256(stream.take(record.length)).digest()
            yield Extent(start, record.length, digest, record.fields, record.block)


def _build_resource_record(
    page_id: int | None, url: str, block: bytes, warc_date: str
) -> bytes:
    uri = (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or "about:blank"
    )
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _next_member(stream: ByteStream) -> _Record | None:
    data, end = _inflate(stream)
    record = _next_record(ByteStream([data], len(data))) if data else None
    if record is None:
        return None
    if data[record.length :].strip():
        raise ValueError(
            "a .warc.gz file must hold each record in a gzip member of its own"
        )
    padding = zlib.compress(b"", wbits=_GZIP_WBITS) if len(data) >> 24 else b""
    if padding and stream.peek(end, end + len(padding)) == padding:
        end += len(padding)
    return record._replace(length=end)


def _inflate(stream: ByteStream) -> tuple[bytes | None, int]:
    """Return the next gzip member's data (None if corrupt) and its compressed length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    bytes_read = 0
    try:
        while not decompressor.eof and (
            compressed_chunk := stream.peek(bytes_read, bytes_read + _STEP_BYTES)
        ):
            chunks.append(decompressor.decompress(compressed_chunk))
            bytes_read += len(compressed_chunk)
    except zlib.error:
        return None, bytes_read
    return b"".join(chunks) if decompressor.eof else None, bytes_read - len(
        decompressor.unused_data
    )


def _next_record(stream: ByteStream) -> _Record | None:
    header = stream.match(_HEADER_PATTERN, _MAX_HEADER_BYTES)
    if not header:
        return None
    header_text = header.decode(errors="replace")
    fields = {
        name.lower(): value for name, value in _FIELD_PATTERN.findall(header_text)
    }
    content_length = fields.get("content-length", "")
    if (
        not re.fullmatch(r"[0-9]{1,18}", content_length)
        or "warc-record-id" not in fields
    ):
        return None
    end = len(header) + int(content_length)
    if (
        end > stream.remaining
        or stream.peek(end, end + len(_BLANK_LINE)) != _BLANK_LINE
    ):
        return None
    block = stream.peek(len(header), end)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        return None
    return _Record(end + len(_BLANK_LINE), fields, block)


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check a block against its declared Base32 or hex digest. Unknown algorithms are accepted."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
