"""Build, read and write WARC records (ISO 28500) as DataFrame rows.

Each record is a row with binary ``header`` and ``payload`` columns. The header contains every
byte before the payload: the WARC fields and, for an HTTP message, the start line and HTTP
headers. A serialized record is the header, the payload and ``RECORD_END``, concatenated.
"""

import datetime
import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    when,
)

from playtide.operators.joins import join_lookup
from playtide.sources import storage

RECORD_END = b"\r\n\r\n"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20


def _build_record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    md5_hex = md5(concat_ws(" ", page_id, digest))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(fields: dict[str, Column]) -> Column:
    """Format a WARC header: the version line, the non-null fields and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def get_header_field(name: str) -> Column:
    """Extract a WARC field's value from ``header``, or null if it is absent."""
    fields = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    value = regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_capture_records(
    pages: DataFrame, captured_at: datetime.datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a WARC record for each ``(page_id, url, html)`` row, dated ``captured_at`` (UTC).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
    largest ``page_id`` becomes a response, and the others become revisits that refer to it
    and have no payload. The ``Page-ID`` field stores the id.

    A null ``html`` becomes an empty payload, and a null ``url`` is written as ``about:blank``.
    Null ids rank lowest, rows that tie for the largest id are all responses, and duplicate
    rows produce duplicate records. Other columns are dropped.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    payload_size = length("payload")
    duplicate_digests = (
        captures.filter(payload_size >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("n"))
        .filter((col("n") > 1) & col("response_id").isNotNull())
    )
    page_id = col("page_id")
    response_id = col("response_id")
    digest = col("digest")
    is_revisit = response_id.isNotNull() & ~page_id.eqNullSafe(response_id)
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), payload_size.cast("string"), lit("\r\n\r\n")
    )
    url = coalesce("url", lit("about:blank"))
    for control_char in "\r\n":
        url = replace(url, lit(control_char), lit(f"%{ord(control_char):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id(response_id, digest)),
        "Page-ID": page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(stored_payload),
    }
    return captures.join(
        storage.materialize(duplicate_digests), "digest", "left"
    ).select(
        concat(_format_header(fields), http_header).cast("binary").alias("header"),
        stored_payload.alias("payload"),
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Parse records into ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    The size and SHA-1 digest describe the full payload, so a revisit takes them from its
    response. If that response is not in ``records``, both are null, as is ``refers_to``.
    """
    parsed = storage.materialize(
        records.select(
            get_header_field("Page-ID").try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("size"),
            sha1("payload").alias("sha1"),
            get_header_field("WARC-Type").alias("record_type"),
            get_header_field("WARC-Record-ID").alias("record_id"),
            get_header_field("WARC-Refers-To").alias("target"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    full_records = parsed.filter(~is_revisit)
    revisits = parsed.filter(is_revisit)
    targets = full_records.groupBy(col("record_id").alias("target")).agg(
        F.max(struct("page_id", "size", "sha1")).alias("to")
    )
    resolved = join_lookup(revisits, targets, ["target"], "left")
    return (
        resolved.select("page_id", "to.size", "to.sha1", "record_type", "to.page_id")
        .union(full_records.select("page_id", "size", "sha1", "record_type", lit(None)))
        .toDF("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition to a new folder, preserving record bytes and order."""
    content = concat("header", "payload").cast("string")
    records.select(content).write.text(folder, compression, lineSep=RECORD_END.decode())


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        warc_header = line
        while line not in (b"\r\n", b""):
            warc_header += (line := stream.readline())
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else None
        if (
            not warc_header.startswith(b"WARC/")
            or block is None
            or stream.read(4) != RECORD_END
        ):
            raise ValueError(
                f"malformed WARC record that starts with {warc_header[:80]!r}"
            )
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", warc_header)
        http_header, separator, payload = (
            block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        )
        yield warc_header + http_header + separator, payload


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.open(stream)
            for position, (header, payload) in enumerate(_parse_records(stream)):
                rows.append(
                    dict(file=path, position=position, header=header, payload=payload)
                )
                n_bytes += len(header) + len(payload)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``(file, position, header, payload)`` rows.

    Each file is loaded into memory whole, so its size on disk must be under 2 GB. A malformed
    record fails the job rather than being skipped.
    """
    files = spark.read.format("binaryFile").load(storage.escape_glob(folder))
    return files.select("path", "content").mapInArrow(
        _parse_files, "file string, position long, header binary, payload binary"
    )
