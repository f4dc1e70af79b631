"""Stream WARC archives into a DataFrame of chunks, without loading whole records into memory.

Each payload is split into rows identified by record id and chunk number. Every row carries the
cumulative size and SHA-1, so the last chunk describes the full payload without reassembling it.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, struct
from pyspark.sql.pandas.types import from_arrow_schema

from care_trends.llm.frames import stored
from care_trends.operators.joins import lookup_join
from care_trends.storage import Folder

CHUNK_BYTES = 64 * 1024

_MAX_HEADER_BYTES = 16 * 1024 * 1024
_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_ROWS = 2_000

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "digest_matches": pa.bool_(),
        "error": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI reported by Spark to a PyArrow filesystem and path for use in a task."""
    return FileSystem.from_uri(quote(uri, ":/@").replace("s3a://", "s3://", 1))


def list_archives(folder: Folder) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` or ``.warc.gz`` file in a folder."""
    reader = folder.spark.read.format("binaryFile")
    files = reader.load(
        folder.path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path")


def read_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, strict: bool = True
) -> DataFrame:
    """Stream each ``path``, plain or gzipped, into chunks of at most ``chunk_bytes`` of ``data``.

    The payload is the record's content block without any HTTP headers; an empty payload yields one
    empty chunk. ``fields`` holds the WARC headers, with lowercased names. On the last chunk,
    ``digest_matches`` indicates whether the payload matches the record's declared SHA-1, if any.

    A corrupt file fails the read in ``strict`` mode. Otherwise, records before the corruption are
    kept and an extra row reports the ``error``. The corrupt record then has no ``is_last`` chunk.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    paths = files.select("path")
    read_partition = partial(_read_batches, chunk_bytes, strict)
    return paths.repartitionByRange(paths.count() or 1, "path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its computed ``payload_bytes`` and ``payload_digest``.

    Revisit records inherit both from the record they refer to, whose headers are returned in
    ``original_fields``. All three are null if the referenced record is not in ``chunks``.
    """
    records = stored(
        chunks.where("is_last").selectExpr(
            "record_id",
            "record_type",
            "to_json(fields) AS fields",
            "fields['warc-refers-to'] AS original_id",
            "record_type <=> 'revisit' AS is_revisit",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    payload_cols = ("payload_bytes", "payload_digest")
    non_revisits = records.where("NOT is_revisit")
    revisits = records.where("is_revisit").drop(*payload_cols)
    referenced_ids = revisits.selectExpr("original_id AS record_id").distinct()
    originals = stored(
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("original_id"))
        .agg(
            F.min(struct(*payload_cols, col("fields").alias("original_fields"))).alias(
                "original"
            )
        )
        .select("original_id", "original.*")
    )
    resolved_revisits = lookup_join(revisits, originals, ["original_id"], "left")
    header_cols = ("fields", "original_fields")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "record_id",
        "record_type",
        *payload_cols,
        *(from_json(name, "map<string, string>").alias(name) for name in header_cols),
    )


def _read_batches(
    chunk_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for row in _read_file_chunks(uri, chunk_bytes, strict):
            rows.append(row)
            n_bytes += len(row["data"])
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _read_file_chunks(
    uri: str, chunk_bytes: int, strict: bool = True
) -> Iterator[dict]:
    fs, path = resolve_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), CHUNK_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        record_number = 0
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    for chunk in _read_record_chunks(stream, chunk_bytes):
                        yield {"path": uri, "record_number": record_number} | chunk
                    record_number += 1
                elif line.strip():
                    raise CorruptArchiveError("it doesn't start with a WARC version")
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if strict:
                raise CorruptArchiveError(
                    f"{uri}, record {record_number}: {error}"
                ) from error
            error_row = {"is_last": False, "data": b"", "error": str(error)}
            yield {"path": uri, "record_number": record_number} | error_row


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_fields(_read_header_lines(stream, _MAX_HEADER_BYTES))
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("it has no valid Content-Length")
    remaining = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        remaining -= sum(
            map(len, _read_header_lines(stream, min(remaining, _MAX_HEADER_BYTES)))
        )

    digest, bytes_read = hashlib.sha1(), 0
    for chunk_number in count():
        read_size = min(remaining, chunk_bytes)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise CorruptArchiveError("its payload is cut short")
        digest.update(data)
        bytes_read = bytes_read + read_size
        remaining = remaining - read_size
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "fields": fields,
            "chunk_number": chunk_number,
            "is_last": not remaining,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "digest_matches": (
                None if remaining else _matches_declared_digest(fields, digest.digest())
            ),
        }
        if not remaining:
            return


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit:
        lines.append(line := stream.readline(limit))
        if not line:
            raise CorruptArchiveError("its header is cut short")
        limit = limit - len(line) if line.strip(b"\r\n") else 0
    return lines


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines[:-1]):
        if name is not None and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _matches_declared_digest(fields: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or fields.get("warc-type") == "revisit":
        return None
    return declared_digest in (base64.b32encode(digest).decode(), digest.hex().upper())
