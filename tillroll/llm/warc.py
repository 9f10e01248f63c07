"""Parse web archive (WARC, ISO 28500) records into DataFrame columns."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import extract_first_group

_BATCH_BYTES = 8 << 20


def split_records(files: DataFrame) -> DataFrame:
    """Split archives read with Spark's ``binaryFile`` source into rows of ``path`` and binary ``record``.

    Files may be gzipped as a whole or per record. A corrupt file yields the records up to the point of corruption,
    followed by one null record. A null or empty file yields no rows.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for records in _batch_records(_iter_records(content.as_py() or b"")):
                    paths = pa.repeat(path, len(records))
                    yield pa.record_batch(
                        {"path": paths, "record": pa.array(records, pa.binary())}
                    )

    return files.select("path", "content").mapInArrow(
        split_partition, "path string, record binary"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into one row of fields. Missing or malformed fields are null.

    The WARC columns are ``record_type``, ``record_id``, ``url``, ``fetched_at``, ``profile``, ``refers_to``,
    ``refers_to_url`` and ``truncated`` (flagged as truncated, or shorter than its declared length). The embedded HTTP
    response provides ``status``, ``headers`` (unfolded and joined by CRLF) and ``payload``. Bare LF line endings are
    accepted because some servers send them.
    """
    record = F.col("record")
    warc_header = F.col("head")
    block = F.col("block")
    http_header = F.col("http")
    content_length = get_header(warc_header, "Content-Length").try_cast("int")
    is_http = F.substring(block, 1, 5) == F.lit(b"HTTP/")
    return (
        records.select(record.cast("binary").alias("record"))
        .withColumn(
            "head",
            F.when(
                F.substring(record, 1, 5) == F.lit(b"WARC/"),
                _extract_header_block(record),
            ),
        )
        .select(
            _unfold_headers(warc_header).alias("head"),
            content_length.alias("length"),
            _extract_body(record, warc_header, content_length).alias("block"),
        )
        .withColumn("http", F.when(is_http, _extract_header_block(block)))
        .select(
            F.lower(get_header(warc_header, "WARC-Type")).alias("record_type"),
            get_header(warc_header, "WARC-Record-ID").alias("record_id"),
            get_header(warc_header, "WARC-Target-URI").alias("url"),
            get_header(warc_header, "WARC-Date")
            .try_cast("timestamp")
            .alias("fetched_at"),
            get_header(warc_header, "WARC-Profile").alias("profile"),
            get_header(warc_header, "WARC-Refers-To").alias("refers_to"),
            get_header(warc_header, "WARC-Refers-To-Target-URI").alias("refers_to_url"),
            (
                get_header(warc_header, "WARC-Truncated").isNotNull()
                | (F.length(block) < F.col("length"))
            ).alias("truncated"),
            extract_first_group(http_header, r"^HTTP/\S+ +([0-9]{3})\b")
            .cast("int")
            .alias("status"),
            F.regexp_replace(_unfold_headers(http_header), r"^[^\n]*\n?", "").alias(
                "headers"
            ),
            _extract_body(block, http_header, F.col("length")).alias("payload"),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if it is missing or empty."""
    return extract_first_group(headers, rf"(?i)(?:^|\n){name}:[ \t]*+([^\r\n]*[^\s])?")


def _extract_header_block(message: Column) -> Column:
    """Return everything before the first LF followed by a blank line. A regex would corrupt non-UTF-8 bytes."""
    return F.least(
        *(
            F.substring_index(message.cast("string"), delimiter, 1)
            for delimiter in ("\n\r\n", "\n\n")
        )
    )


def _extract_body(message: Column, headers: Column, length: Column) -> Column:
    blank_line_start = F.octet_length(headers) + 2
    newline_length = F.when(
        F.substring(message, blank_line_start, 1) == F.lit(b"\r"), 2
    ).otherwise(1)
    return F.substring(message, blank_line_start + newline_length, length)


def _unfold_headers(headers: Column) -> Column:
    unfolded = F.regexp_replace(
        F.replace(F.make_valid_utf8(headers), F.lit("\r")), r"\n[ \t]+", " "
    )
    return F.replace(unfolded, F.lit("\n"), F.lit("\r\n"))


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        while headers := _read_header_block(stream):
            length_match = re.search(
                rb"\nContent-Length:[ \t]*([0-9]{1,9})\s", headers, re.IGNORECASE
            )
            if not (length_match and headers.startswith(b"WARC/")):
                yield None
                return
            yield headers + stream.read(int(length_match[1]))
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip the previous record's trailing blank lines, then read up to and including the next blank line."""
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if not line.strip():
                break
    return b"".join(lines)


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
