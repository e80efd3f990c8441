"""Read and write WARC 1.1 archives as a table of chunks, so that no record has to fit in memory.

A chunk row has ``record_id``, ``chunk_no``, ``is_last``, the record's ``headers``, the ``http_head`` that precedes
the payload (on chunk 0) and a size-bounded slice of ``payload``. The writer streams these rows into one gzip
member per record. The reader streams them back and adds ``bytes_so_far`` and ``digest_so_far``, which on a
record's last chunk are the length and the base32 SHA-1 of its payload.

Tasks open the files through ``pyarrow.fs``, so a path may be local, ``hdfs:``, ``s3:``, ``gs:`` or ``abfs:``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlake.llm.arrays import batch_by_size, split_batches
from basketlake.llm.staging import KeyedRows, store, checkpoint_for_join

CHUNK_BYTES = 2**16
FILE_BYTES = 2**30
BATCH_BYTES = 4 * 2**20
MAX_HEAD_BYTES = 2**20
PAGE_ID_FIELD = "Page-ID"

# Defined by the WARC 1.1 standard.
VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


class WarcError(ValueError):
    """Raised when a record is truncated, malformed or does not match its declared length or digest."""


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert each page to a chunked WARC record, with UTF-8 HTML as the payload and the id in the ``Page-ID`` header.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the
    response and the others become revisit records with no payload. Null HTML yields an empty payload, and long HTML
    spans multiple chunks. A null or empty URL is written as ``about:blank``, and line breaks in URLs are escaped.
    Rows with null or duplicate ids each get a record; null ids rank lowest. Other columns are ignored.
    """
    keyed = KeyedRows(pages, id_column, url_column, html_column)
    captured_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = F.lit(captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    uri = F.coalesce(
        F.nullif(keyed[url_column].cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    records = keyed.rows.select(
        "key",
        F.url_encode(keyed[id_column].cast("string")).alias("id"),
        uri.alias("uri"),
        _make_record_id(F.concat_ws(" ", "key", date, uri)).alias("record_id"),
        F.coalesce(keyed[html_column], F.lit("")).cast("binary").alias("html"),
    )
    is_revisit = F.col("original").isNotNull()
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_head = F.format_string(http_head_template, F.octet_length("html")).cast(
        "binary"
    )
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _sha1_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("id"),
        "Content-Type": F.lit(HTTP_RESPONSE),
        "Content-Length": (
            F.octet_length(http_head).cast("long") + F.octet_length(payload)
        ).cast("string"),
    }
    headers = F.create_map(
        *chain.from_iterable((F.lit(name), value) for name, value in fields.items())
    )
    warc_records = (
        records.join(_find_revisits(records, min_revisit_bytes), "key", "left")
        .withColumn("sha1", F.sha1("html"))
        .select(
            "record_id",
            headers.alias("headers"),
            http_head.alias("http_head"),
            payload.alias("payload"),
        )
        .withColumn(
            "last_no",
            F.expr(f"int(greatest(octet_length(payload) - 1, 0) DIV {chunk_bytes})"),
        )
    )
    return warc_records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last_no"))
    ).selectExpr(
        "record_id",
        "chunk_no",
        "chunk_no = last_no AS is_last",
        "headers",
        "if(chunk_no = 0, http_head, NULL) AS http_head",
        f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS payload",
    )


def write_warc(
    chunks: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Eagerly write ``.warc.gz`` files of about ``file_bytes`` and return their ``path``, ``records`` and ``bytes``.

    A record's chunks must be consecutive within one partition, as produced by ``pages_to_chunks`` and ``read_warc``.
    Null header fields are omitted. Files are renamed to their final path only when complete, and task retries
    write the same names, so a lost executor leaves no partial output visible to readers.
    """
    run_id = uuid4().hex

    def write_partition(batches):
        task = TaskContext.get()
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches(batches, "payload", BATCH_BYTES)
        )
        for file_index, first_row in enumerate(rows):
            name = f"{run_id}-{task.partitionId():06d}-{file_index:04d}.warc.gz"
            fs, dir_path = _resolve_filesystem(output_dir)
            fs.create_dir(dir_path)
            temp_path = f"{dir_path}/_{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as out:
                record_count, size = _write_records(
                    chain([first_row], rows), out, file_bytes, gzip_level
                )
            fs.move(temp_path, f"{dir_path}/{name}")
            yield pa.record_batch(
                {
                    "path": [f"{output_dir}/{name}"],
                    "records": [record_count],
                    "bytes": [size],
                }
            )

    lines = F.transform(
        F.map_entries("headers"),
        lambda f: F.concat(f.key, F.lit(": "), f.value, F.lit("\r\n")),
    )
    warc_head = F.when(
        F.col("chunk_no") == 0, F.array_join(lines, "").cast("binary")
    ).alias("head")
    rows = chunks.select(
        "record_id", "chunk_no", "is_last", warc_head, "http_head", "payload"
    )
    return store(
        rows.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def read_warc(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` as chunks, with lowercase header names.

    Every record has at least one chunk. Values of a repeated header are joined with a comma. A truncated record
    or a SHA-1 payload digest mismatch raises ``WarcError``. The result is empty if no files match.
    """

    def iter_chunks(batches):
        for batch in batches:
            for fs, file_path in map(_resolve_filesystem, batch["path"].to_pylist()):
                with fs.open_input_stream(file_path) as stream:
                    yield from read_chunks(
                        io.BufferedReader(stream, 2**20), chunk_bytes
                    )

    def read_partition(batches):
        for rows in batch_by_size(
            iter_chunks(batches), lambda row: len(row["payload"]) + 1000, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the ``payload_bytes`` and ``payload_digest`` of its full payload.

    For a revisit, these columns and the ``refers_to`` page id come from the referenced record. They are null if
    that record is missing.
    """
    page_id = F.url_decode(F.col("headers")[PAGE_ID_FIELD.lower()])
    records = store(
        chunks.where("is_last").select(
            "record_id",
            page_id.alias("page_id"),
            F.col("headers")["warc-target-uri"].alias("url"),
            F.col("headers")["warc-type"].alias("record_type"),
            F.col("headers")["warc-refers-to"].alias("original"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        records.where(is_revisit)
        .drop("payload_bytes", "payload_digest")
        .join(originals, "original", "left")
    )
    return (
        records.where(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .drop("original")
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed stream of WARC records."""
    while line := stream.readline(MAX_HEAD_BYTES):
        if line.isspace():
            continue
        headers = (
            _parse_headers(_read_head(stream, MAX_HEAD_BYTES))
            if line.startswith(b"WARC/")
            else {}
        )
        if not headers.get("content-length", "").isdecimal():
            raise WarcError(f"expected a record with a length, found {line[:40]!r}")
        record_id = headers.get("warc-record-id")
        remaining = int(headers["content-length"])
        http_head = None
        if headers.get("content-type", "").startswith("application/http"):
            http_head = _read_head(stream, min(remaining, MAX_HEAD_BYTES))
            remaining -= len(http_head)
        sha1, size = hashlib.sha1(), 0
        for chunk_no in count():
            payload = stream.read(min(remaining, chunk_bytes))
            if remaining and not payload:
                raise WarcError(f"record {record_id} is cut off")
            sha1.update(payload)
            remaining = remaining - len(payload)
            size = size + len(payload)
            digest = base64.b32encode(sha1.digest()).decode()
            if not remaining and headers.get("warc-type") in ("response", "resource"):
                _check_digest(headers, http_head, digest, sha1.hexdigest())
            values = (
                record_id,
                chunk_no,
                not remaining,
                headers,
                None if chunk_no else http_head,
                payload,
                size,
                digest,
            )
            yield dict(zip(_CHUNK_SCHEMA.names, values, strict=True))
            if not remaining:
                break


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, stopping after at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _check_digest(
    headers: dict[str, str], http_head: bytes | None, *computed_digests: str
) -> None:
    """Validate the declared SHA-1 digest, skipping records where it may not describe the exact bytes stored."""
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if (
        algorithm == "sha1"
        and not is_partial
        and b"transfer-encoding" not in (http_head or b"").lower()
    ):
        if declared_digest not in map(str.lower, computed_digests):
            raise WarcError(
                f"record {headers.get('warc-record-id')} does not match its payload digest"
            )


def _write_records(
    rows: Iterator[dict], out: BinaryIO, file_bytes: int, gzip_level: int
) -> tuple[int, int]:
    """Write complete records until the file reaches ``file_bytes``. Return the record count and compressed size."""
    record_count = size = 0
    expected_chunk = None
    for row in rows:
        if (row["record_id"], row["chunk_no"]) != (
            expected_chunk or (row["record_id"], 0)
        ):
            raise WarcError(
                f"chunk {row['chunk_no']} of record {row['record_id']} is out of order"
            )
        if expected_chunk is None:
            compressor = zlib.compressobj(gzip_level, wbits=16 + zlib.MAX_WBITS)
            size += out.write(
                compressor.compress(
                    VERSION_LINE + row["head"] + b"\r\n" + (row["http_head"] or b"")
                )
            )
        size += out.write(compressor.compress(row["payload"]))
        expected_chunk = row["record_id"], row["chunk_no"] + 1
        if row["is_last"]:
            size += out.write(compressor.compress(RECORD_END) + compressor.flush())
            record_count = record_count + 1
            expected_chunk = None
            if size >= file_bytes:
                break
    if expected_chunk:
        raise WarcError(f"record {expected_chunk[0]} lacks its last chunk")
    return record_count, size


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if "://" not in path or path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``key`` and ``original``. Match on SHA-256, because SHA-1 collisions can be crafted."""
    candidate = F.struct(
        F.col("id").isNotNull().alias("has_id"), "key", "record_id", "uri"
    )
    digests = store(
        records.where(F.octet_length("html") >= min_bytes).select(
            F.unhex(F.sha2("html", 256)).alias("digest"), candidate.alias("candidate")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.max("candidate").alias("original"), F.count("*").alias("copies")
    )
    row_bytes = "200 + octet_length(original.uri)"
    duplicates = digests.join(
        checkpoint_for_join(originals.where("copies > 1"), row_bytes), "digest"
    )
    return checkpoint_for_join(
        duplicates.where("candidate.key <> original.key").select(
            "candidate.key", "original"
        ),
        row_bytes,
    )


def _make_record_id(name: Column) -> Column:
    """Build a name-based (version 3) UUID URN."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
