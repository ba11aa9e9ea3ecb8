"""Round-trip tests for WARC writing and chunked reading. All pages and records are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter, defaultdict

import pytest

from haulcast.llm.warc import archive_pages, read_archives, read_chunks, write_archives
from haulcast.session import create_lookup_table
from tests.llm.corpus import generate_text

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(spark, tmp_path):
    duplicate_html = "é" * 50
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        duplicate_html,
        duplicate_html,
        duplicate_html,
        fake_warc_header,
        generate_text(1, 100_000),
    ]
    rows = [
        (i, f"https://example.org/{i}", html, "clash") for i, html in enumerate(htmls)
    ]
    rows += [
        (20, None, "no address", None),
        (21, "a\r\nWARC-Type: revisit", "odd", None),
        (None, "u", duplicate_html, None),
    ]
    create_lookup_table(spark, [*rows[::-1], rows[5]], SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    archive_dir = f"{tmp_path}/web archives"

    records = archive_pages(spark, str(tmp_path), archive_dir).collect()
    expected = Counter()
    for page_id, _, html, _ in [*rows, rows[5]]:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 4) if page_id in (5, 6) else ("response", None)
        expected[
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        ] += 1
    assert Counter(row[:5] for row in records) == expected

    assert write_archives(
        read_archives(spark, archive_dir, chunk_bytes=1000), f"{tmp_path}/copy"
    ) == len(records)
    payloads = defaultdict(bytes)
    for row in (
        read_archives(spark, f"{tmp_path}/copy", chunk_bytes=50_000)
        .orderBy("chunk_no")
        .collect()
    ):
        payloads[row.record_id] += row.chunk
        assert (
            len(row.chunk) <= 50_000
            and row.sha256_so_far == hashlib.sha256(payloads[row.record_id]).hexdigest()
        )
    restored = {
        row.page_id: payloads[row.record_id].decode()
        for row in records
        if row.record_type == "response"
    }
    assert restored == {
        page_id: html or "" for page_id, _, html, _ in rows if page_id not in (5, 6)
    }

    with pytest.raises(FileExistsError):
        write_archives(read_archives(spark, archive_dir), archive_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    create_lookup_table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []


def make_resource_record(payload):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"
    return (
        f"{header}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_streams_oversized_record_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(make_resource_record(bytes(50_000_000)), 1))
    tracemalloc.start()
    n_bytes = sum(
        len(row[5]) for row in read_chunks(gzip.GzipFile(fileobj=archive), 2**16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == 50_000_000 and peak_bytes < 2_000_000


# Deliberately corrupted records.
@pytest.mark.parametrize(
    "archive, problem",
    [
        (make_resource_record(b"payload")[:-8], "cut off"),
        (
            make_resource_record(b"payload").replace(b"\npayload", b"\nchanged"),
            "does not match",
        ),
        (b"<html>\r\n\r\n", "no valid header"),
    ],
)
def test_raises_on_corrupt_record(archive, problem):
    with pytest.raises(ValueError, match=problem):
        list(read_chunks(io.BytesIO(archive), 4))
