"""Write web pages to WARC 1.1 archives and read them back, using an intermediate table of record chunks.

Each row of the table is one chunk of a record's payload, keyed by `record_id` and `chunk_no`. The writer and reader
stream one chunk at a time through compression and hashing, so neither has to hold a whole record in memory.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.llm.shared import (
    checkpoint_and_clean_shuffle,
    slice_batches,
    join_with_salt,
    bind_once,
)
from haulcast.session import ensure_checkpoint_dir

CHUNK_BYTES = 2**16
BATCH_BYTES = 2**22
MAX_HEADER_BYTES = 2**20
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Headers are verbatim, including the trailing blank line. The last two columns are cumulative through this chunk.
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_header": pa.binary(),
        "http_header": pa.binary(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
    }
)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC or HTTP header field, or null if it is missing or empty."""
    value = F.regexp_extract(
        header.cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def chunk_pages(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of `pages` (`page_id`, `url`, `html`) into the chunks of one WARC record.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record, and the rest become revisit records that refer to it and store no payload. Null html is treated
    as empty, a null URL becomes `about:blank`, and control characters and spaces in a URL become `%20`. A page with
    a null id is always a response. Duplicate rows produce identical records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    uri = F.regexp_replace(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")),
        r"[\x00-\x20\x7f]",
        "%20",
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "digest"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = pages.select(
        F.col("page_id").cast("long"),
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", record_id)

    # Detect revisits from digests only. Payloads are shuffled once, by record id, so duplicate content causes no skew.
    digests = checkpoint_and_clean_shuffle(
        records.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        ).drop("payload")
    )
    originals = checkpoint_and_clean_shuffle(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "record_id", "uri")).alias("original"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    revisits = (
        join_with_salt(digests.select("digest", "record_id"), originals, "digest")
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "original")
        .dropDuplicates(["record_id"])
    )

    is_revisit = F.col("original").isNotNull()
    warc_date = F.lit(
        captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.length("payload"))
    last_chunk_no = F.greatest(F.ceil(stored_bytes / chunk_bytes) - 1, F.lit(0)).cast(
        "int"
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.col("original.record_id"),
            "WARC-Refers-To-Target-URI": F.col("original.uri"),
            "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
            "Page-ID": F.col("page_id"),
            "Refers-To-Page-ID": F.col("original.page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + stored_bytes,
        },
    )
    chunk_starts = F.sequence(
        F.lit(1), last_chunk_no * chunk_bytes + 1, F.lit(chunk_bytes)
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    chunks = bind_once(
        stored_payload,
        lambda data: F.transform(
            chunk_starts, lambda start: F.substring(data, start, chunk_bytes)
        ),
    )
    return (
        records.join(revisits.hint("merge"), "record_id", "left")
        .withColumns(
            {
                "warc_header": warc_header,
                "http_header": http_header,
                "last_chunk": last_chunk_no,
            }
        )
        .select("*", F.posexplode(chunks).alias("chunk_no", "chunk"))
        .withColumn("is_last", F.col("chunk_no") == F.col("last_chunk"))
        .select(
            "record_id", "chunk_no", "is_last", "warc_header", "http_header", "chunk"
        )
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 1
) -> int:
    """Write one archive per partition of `chunks` to a new directory on shared storage; return the record count.

    A record's chunks must be contiguous and in order, as produced by `chunk_pages` and `read_archives`. Each record
    is a separate gzip member. Archives are written to a temporary file and renamed on completion, so a retried task
    overwrites its earlier attempt and a failed task leaves only a hidden file that readers skip.
    """
    filesystem, path = _resolve_filesystem(output_dir)
    filesystem.create_dir(path)
    if filesystem.get_file_info(fs.FileSelector(path)):
        raise FileExistsError(
            f"{output_dir} is not empty; write archives to a new folder"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            for batch in slice_batches(batches, "chunk", BATCH_BYTES)
        )
        if (first_row := next(rows, None)) is None:
            return
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        expected_chunk_no, n_records = 0, 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for record_id, chunk_no, is_last, headers, chunk in chain(
                [first_row], rows
            ):
                if expected_chunk_no == 0:
                    current_record_id, compressor = record_id, zlib.compressobj(
                        compression_level, wbits=31
                    )
                    archive.write(compressor.compress(headers))
                if (record_id, chunk_no) != (current_record_id, expected_chunk_no):
                    raise ValueError(
                        f"chunk {expected_chunk_no} of {current_record_id} is missing or out of order"
                    )
                archive.write(compressor.compress(chunk))
                expected_chunk_no += 1
                if is_last:
                    archive.write(compressor.compress(RECORD_END) + compressor.flush())
                    expected_chunk_no, n_records = 0, n_records + 1
        if expected_chunk_no:
            raise ValueError(f"the last chunk of {current_record_id} is missing")
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    writer_input = chunks.select(
        "record_id",
        "chunk_no",
        "is_last",
        F.concat("warc_header", "http_header"),
        "chunk",
    )
    return (
        writer_input.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, but no more than `max_bytes` bytes."""
    header = b""
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return header


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows from an uncompressed archive. A record with no payload yields one empty chunk."""
    while warc_header := _read_header(stream, MAX_HEADER_BYTES):
        if warc_header.isspace():
            continue
        fields = {
            name.lower(): value
            for name, value in re.findall(rb"\n([\w-]+):[ \t]*([^\r\n]*)", warc_header)
        }
        if (
            not warc_header.startswith(b"WARC/")
            or not fields.get(b"content-length", b"").strip().isdigit()
        ):
            raise ValueError("a record has no valid header")
        record_id = fields.get(b"warc-record-id", b"").decode(errors="replace")
        block_bytes = int(fields[b"content-length"])
        http_header = b""
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http_header = _read_header(stream, min(block_bytes, MAX_HEADER_BYTES))
        declared_digest = re.fullmatch(
            rb"sha256:([0-9a-f]{64})", fields.get(b"warc-payload-digest", b"")
        )
        has_full_payload = (
            fields.get(b"warc-type") != b"revisit"
            and b"warc-segment-number" not in fields
        )

        digest = hashlib.sha256()
        bytes_read = 0
        payload_bytes = block_bytes - len(http_header)
        for chunk_no in count():
            chunk = stream.read(size := min(chunk_bytes, payload_bytes - bytes_read))
            if len(chunk) < size:
                raise ValueError(f"record {record_id} is cut off")
            digest.update(chunk)
            bytes_read += size
            if (
                bytes_read == payload_bytes
                and declared_digest
                and has_full_payload
                and declared_digest[1].decode() != digest.hexdigest()
            ):
                raise ValueError(
                    f"the payload of record {record_id} does not match its digest"
                )
            yield record_id, chunk_no, bytes_read == payload_bytes, warc_header, http_header, chunk, bytes_read, digest.hexdigest()
            if bytes_read == payload_bytes:
                break


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into a chunk table. Each archive is read by a single task.

    A corrupt archive or a SHA-256 payload digest mismatch fails the job with an error that names the archive.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=CHUNK_SCHEMA
        )

    def read_archive(location: str) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(location)
        rows, n_bytes = [], 0
        with filesystem.open_input_stream(path, compression=None) as file:
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file,
                CHUNK_BYTES,
            )
            for row in read_chunks(stream, chunk_bytes):
                rows.append(row)
                n_bytes += sum(map(len, row[3:6]))
                if n_bytes >= BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, n_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            try:
                yield from read_archive(location)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{location} is damaged: {error}") from error

    archive_files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def archive_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default under the checkpoint directory, then read them back as one row per record.

    Size and digest are computed from the payload for response records, and taken from the headers for revisits.
    """
    archive_dir = (
        output_dir or f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    )
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    write_archives(chunk_pages(pages, datetime.now(timezone.utc)), archive_dir)

    header = F.col("warc_header")
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = get_header_field(F.col("http_header"), "Content-Length").cast(
        "long"
    )
    declared_digest = F.substring_index(
        get_header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    return (
        read_archives(spark, archive_dir)
        .where(F.col("is_last"))
        .withColumn("record_type", get_header_field(header, "WARC-Type"))
        .select(
            get_header_field(header, "Page-ID").cast("long").alias("page_id"),
            F.when(is_revisit, declared_bytes)
            .otherwise(F.col("bytes_so_far"))
            .alias("payload_bytes"),
            F.when(is_revisit, declared_digest)
            .otherwise(F.col("sha256_so_far"))
            .alias("payload_digest"),
            "record_type",
            F.when(
                is_revisit, get_header_field(header, "Refers-To-Page-ID").cast("long")
            ).alias("refers_to"),
            "record_id",
            (F.col("chunk_no") + 1).alias("n_chunks"),
        )
    )
