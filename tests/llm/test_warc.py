import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime

import pytest

from basketlake.llm import queries
from basketlake.llm.warc import (
    WarcError,
    pages_to_chunks,
    read_chunks,
    read_warc,
    build_record_index,
    write_warc,
)
from tests.llm.corpora import (
    collect_row_counts,
    prose,
    read_sample_rows,
    make_multi_file_table,
)

SCHEMA = "page_id long, url string, html string, payload int"
TIMESTAMP = datetime(2025, 3, 1, 12, 30)
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_index_entry(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        digest(payload),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_rows_round_trip(spark, tmp_path, without_broadcasts):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "http://a/\r\nWARC-Type: x", warc_like_html, None),
    ]
    rows += [
        (4, "http://a/", "twice", 0),
        (4, "http://a/", "twice", 0),
        (None, "http://b/", "twice", 0),
    ]
    write_warc(
        pages_to_chunks(
            make_multi_file_table(spark, rows, SCHEMA), TIMESTAMP, chunk_bytes=1
        ),
        str(tmp_path),
    )
    expected = [
        make_index_entry("1", None, "2"),
        make_index_entry("2", ""),
        make_index_entry("3", warc_like_html),
    ]
    expected += [
        make_index_entry("4", "twice"),
        make_index_entry("4", "twice", "4"),
        make_index_entry(None, "twice", "4"),
    ]
    assert collect_row_counts(
        build_record_index(read_warc(spark, str(tmp_path))), *INDEX_COLUMNS
    ) == Counter(expected)


def test_large_payload_is_chunked_with_cumulative_digests(spark, tmp_path):
    payload = prose(1, 100_000, "east").encode()
    write_warc(
        pages_to_chunks(
            make_multi_file_table(
                spark, [(1, "http://a/", payload.decode(), 0)], SCHEMA
            ),
            TIMESTAMP,
        ),
        str(tmp_path),
    )
    chunks = (
        read_warc(spark, str(tmp_path), chunk_bytes=99_999)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.payload for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * (len(payload) // 99_999) + [
        True
    ]
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )


def test_files_roll_over_and_small_payloads_are_not_revisits(spark, tmp_path):
    rows = [
        (i, f"http://a/{i}", html, 0)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    chunks = pages_to_chunks(
        make_multi_file_table(spark, rows, SCHEMA, files=1),
        TIMESTAMP,
        min_revisit_bytes=3,
    )
    files = write_warc(chunks, tmp_path.as_uri(), file_bytes=1).collect()
    assert sorted(file.bytes for file in files) == sorted(
        path.stat().st_size for path in tmp_path.iterdir()
    )
    records = {}
    for path in tmp_path.iterdir():
        raw_header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2025-03-01T12:30:00Z")
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        records[headers["Page-ID"]] = headers
    assert [records[page_id]["WARC-Type"] for page_id in "0123"] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert records["2"]["WARC-Refers-To"] == records["3"]["WARC-Record-ID"]
    assert records["2"]["WARC-Payload-Digest"] == f"sha1:{digest(b'abc')}"


def test_reads_records_from_other_writers():
    stream = record(
        b"software: x", "warc-type: warcinfo", "Note: one", "\ttwo", "Note: three"
    ) + record(
        b"GET / HTTP/1.1\r\n\r\n",
        "WARC-Type: request",
        "Content-Type: application/http; msgtype=request",
    )
    info, request = read_chunks(io.BytesIO(stream), 100)
    assert (info["payload"], info["headers"]["note"]) == (
        b"software: x",
        "one two, three",
    )
    assert (request["http_head"], request["payload"]) == (
        b"GET / HTTP/1.1\r\n\r\n",
        b"",
    )


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "stream",
    [
        record(b"payload")[:-8],
        b"not an archive",
        record(
            b"payload",
            "WARC-Type: resource",
            f"WARC-Payload-Digest: sha1:{digest(b'other')}",
        ),
    ],
)
def test_corrupt_archive_raises_warc_error(stream):
    with pytest.raises(WarcError):
        list(read_chunks(io.BytesIO(stream), 3))


def test_missing_chunk_fails_write_and_leaves_no_archive(spark, tmp_path):
    chunks = pages_to_chunks(
        make_multi_file_table(spark, [(1, "http://a/", "abc", 0)], SCHEMA),
        TIMESTAMP,
        chunk_bytes=1,
    )
    with pytest.raises(Exception, match="out of order"):
        write_warc(chunks.filter("chunk_no <> 1"), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_sample_round_trip(spark, sample_folder):
    pages = sorted(
        (row["page_id"], row["html"] or "")
        for row in read_sample_rows(sample_folder, "pages")
    )
    last_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        make_index_entry(
            page_id,
            html,
            None if last_id_by_html[html] == page_id else last_id_by_html[html],
        )
        for page_id, html in pages
    ]
    assert collect_row_counts(queries.archived_pages(spark, sample_folder)) == Counter(
        expected
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(
            pages_to_chunks(make_multi_file_table(spark, [], SCHEMA), TIMESTAMP),
            str(tmp_path),
        ).count()
        == 0
    )
    assert build_record_index(read_warc(spark, str(tmp_path))).count() == 0
