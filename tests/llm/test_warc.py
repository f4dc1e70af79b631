"""Test WARC I/O by round trip and on hand-written files. All pages and corruption are synthetic."""

import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest

from care_trends.llm import queries, queries_sql, warc_reader
from care_trends.llm.warc_reader import (
    CorruptArchiveError,
    list_archives,
    read_chunks,
    build_record_index,
)
from care_trends.llm.warc_writer import write_archives
from tests.llm.corpus import (
    PAGES_SCHEMA,
    documents,
    sort_rows,
    generate_text,
    write_table,
)
from tests.support import assert_matches_sql, collect_sorted_rows

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def record(block, *fields):
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, "http://a.example/", large_html, 9),
        (9, None, large_html, None),
        (None, "http://a.example/no-id", large_html, 9),
        *[(4, "http://a.example/é \r\nWARC-Type: x", large_html, 9)] * 2,
        *[(n, "", small_html, None) for n in (2, 3)],
        *[(5, "http://a.example/", large_html + "!", None)] * 2,
        (6, "http://a.example/", None, None),
        (7, "http://a.example/", "", None),
        (8, "http://a.example/", FAKE_RECORD_HEADER + generate_text(0, 40_000), None),
    ]
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    data_dir = write_table(tmp_path, pages, "pages")
    assert collect_sorted_rows(queries.archived_pages(spark, data_dir)) == sort_rows(
        expected
    )


def test_sample_pages_match_reference_sql(spark, sample_dir):
    records_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(records_df, queries_sql.ARCHIVED_PAGES, sample_dir)


def test_chunks_reassemble_payload_and_include_running_digest(spark, folder):
    payloads = {n: generate_text(n, 30 * n, "ru").encode() for n in range(8)} | {
        8: b"x" * 200
    }
    pages_df = documents(
        spark,
        [(n, "http://a/", html.decode()) for n, html in payloads.items()],
        PAGES_SCHEMA,
    )
    files_df = write_archives(
        pages_df, folder / "é +%41 (1)", CAPTURED_AT, file_bytes=1
    )
    assert files_df.count() == len(payloads)
    columns = [
        "chunk_number",
        "data",
        "bytes_so_far",
        "digest_so_far",
        "is_last",
        "digest_matches",
    ]
    reassembled = dict.fromkeys(payloads, b"")
    for page_id, chunk_number, data, *state in collect_sorted_rows(
        read_chunks(files_df, 100), "fields.page-id", *columns
    ):
        prefix = reassembled[int(page_id)] = reassembled[int(page_id)] + data
        is_last = prefix == payloads[int(page_id)]
        assert len(data) <= 100 and len(prefix) == 100 * chunk_number + len(data)
        assert state == [len(prefix), sha1(prefix), is_last, is_last or None]
    assert reassembled == payloads


def test_written_record_conforms_to_warc_spec(spark, folder, tmp_path):
    pages_df = documents(spark, [(7, "http://a.example/ b", "hi")], PAGES_SCHEMA)
    write_archives(pages_df, folder, CAPTURED_AT)
    (path,) = tmp_path.glob("records/*.warc.gz")
    header, block = gzip.decompress(path.read_bytes()).decode().split("\r\n\r\n", 1)
    assert header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert {
        "WARC-Date: 2026-01-02T03:04:05Z",
        "WARC-Target-URI: http://a.example/%20b",
        f"Content-Length: {len(block) - 4}",
    } < set(header.split("\r\n"))
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nhi\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder, CAPTURED_AT)


def test_reads_third_party_archives_plain_or_gzipped(folder, tmp_path):
    warcinfo = record(
        b"tool: x\r\n\r\nmore", "WARC-Type: warcinfo", "Note: folded", "\tvalue"
    )
    digest_mismatch = record(
        b"abc", "WARC-Type: resource", f"WARC-Payload-Digest: sha1:{sha1(b'abd')}"
    )
    dangling_revisit = record(
        b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:elsewhere>"
    )
    (tmp_path / "a b.warc").write_bytes(warcinfo + dangling_revisit)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(digest_mismatch))
    (tmp_path / "notes.txt").write_text("not an archive")
    chunks_df = read_chunks(list_archives(folder))
    assert collect_sorted_rows(
        chunks_df, "record_type", "data", "fields.note", "digest_matches"
    ) == [
        ("resource", b"abc", None, False),
        ("revisit", b"", None, None),
        ("warcinfo", b"tool: x\r\n\r\nmore", "folded value", None),
    ]
    sizes = collect_sorted_rows(
        build_record_index(chunks_df), "record_type", "payload_bytes"
    )
    assert sizes == [("resource", 3), ("revisit", None), ("warcinfo", 15)]


@pytest.mark.parametrize(
    "content",
    [
        record(b"abcdef")[:-7],
        record(b"abc")[:15],
        b"<html>",
        gzip.compress(record(b"abc"))[:-9],
    ],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="bad.warc"):
        list(warc_reader._read_file_chunks(f"file:{tmp_path}/bad.warc", 100))


def test_non_strict_read_keeps_valid_records_and_reports_errors(folder, tmp_path):
    valid_record = record(b"abc", "WARC-Type: resource")
    (tmp_path / "cut.warc").write_bytes(valid_record + record(b"0123456789")[:-7])
    (tmp_path / "other.warc").write_bytes(b"<html>")
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(valid_record))
    chunks_df = read_chunks(list_archives(folder), chunk_bytes=4, strict=False)
    assert (
        collect_sorted_rows(build_record_index(chunks_df), "payload_digest")
        == [(sha1(b"abc"),)] * 2
    )
    errors_df = chunks_df.selectExpr(
        "substring_index(path, '/', -1)", "record_number", "error"
    ).dropna()
    assert collect_sorted_rows(errors_df) == [
        ("cut.warc", 1, "its payload is cut short"),
        ("other.warc", 0, "it doesn't start with a WARC version"),
    ]


def test_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(gzip.compress(record(bytes(64 * 2**20)), 1))
    tracemalloc.start()
    try:
        chunks = warc_reader._read_file_chunks(
            f"file:{tmp_path}/huge.warc.gz", warc_reader.CHUNK_BYTES
        )
        assert max(chunk["bytes_so_far"] for chunk in chunks) == 64 * 2**20
        assert tracemalloc.get_traced_memory()[1] < 2 * 2**20
    finally:
        tracemalloc.stop()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        collect_sorted_rows(
            queries.archived_pages(spark, write_table(tmp_path, [], "pages"))
        )
        == []
    )
