"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Each task attempt streams to its own files and lists them in a manifest that Spark commits.
Readers use the manifest, so orphaned files from a lost executor are never read.
"""

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
)

from care_trends.llm.frames import stored
from care_trends.llm.warc_reader import CHUNK_BYTES, resolve_uri
from care_trends.operators.joins import lookup_join
from care_trends.storage import Folder

PAGE_ID_FIELD = "Page-ID"

# Below this size, a payload takes less space than the extra headers of a revisit record.
MIN_REVISIT_BYTES = 1000

# File rollover size recommended by the WARC standard.
FILE_BYTES = 1_000_000_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return each file's ``path`` and size.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` (nulls sort
    lowest) is the response record and the rest are revisit records that refer to it. Duplicate
    rows produce duplicate records. A null ``url`` is written as ``about:blank``, and whitespace
    and other unsafe characters in URLs are percent-encoded.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} already holds archives")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    records = records.withColumn("record_id", _record_id())
    responses = stored(
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("n"),
            F.max(struct("page_id", "record_id", "url")).alias("last"),
        )
        .filter("n > 1")
        .selectExpr(
            "content", "last.record_id AS response_id", "last.url AS response_url"
        )
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, (folder / "records").create().uri(), date, file_bytes
    )
    (
        lookup_join(records, responses, ["content"], "left")
        .withColumn("digest", unhex(sha1("payload")))
        .mapInArrow(write_partition, "path string, n_records long, n_bytes long")
        .write.parquet((folder / "manifest").path)
    )
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Read the manifest of archive files that :func:`write_archives` committed to ``folder``."""
    return folder.spark.read.parquet((folder / "manifest").path)


def _record_id() -> Column:
    """Return a deterministic 16-byte ID for the row, so that task retries write the same ID."""
    return unhex(md5(to_json(struct("page_id", "url", "content"))))


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for first_record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        fs, path = resolve_uri(uri)
        with fs.open_output_stream(
            path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            for record in chain([first_record], records):
                _write_record(file, record, date)
                n_records, n_bytes = n_records + 1, file.tell()
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [uri], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _write_record(file: BinaryIO, record: dict, date: str) -> None:
    is_revisit = record["response_id"] not in (None, record["record_id"])
    http_header = _HTTP_HEADER_TEMPLATE.format(len(record["payload"]))
    payload = memoryview(b"" if is_revisit else record["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['digest']).decode()}",
        PAGE_ID_FIELD: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(record["response_id"])
        fields["WARC-Refers-To-Target-URI"] = quote(
            record["response_url"], string.punctuation
        )
        fields["WARC-Refers-To-Date"] = date
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    with gzip.GzipFile("", "wb", _GZIP_LEVEL, file, mtime=0) as member:
        member.write(f"WARC/1.1\r\n{lines}\r\n{http_header}".encode())
        for start in range(0, len(payload), CHUNK_BYTES):
            member.write(payload[start : start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"
