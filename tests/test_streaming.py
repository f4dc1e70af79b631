"""Test streaming jobs across micro-batches, restarts and replays. Malformed lines are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from care_trends.operators.joins import hot_keys
from care_trends.session import settings
from care_trends.sources.code_list import read_code_list
from care_trends.sources.outputs import read_published
from care_trends.streaming.alerts import alert_on_record_waits
from care_trends.streaming.boards import maintain_leaderboards
from care_trends.streaming.ingest import ingest_landed_files
from care_trends.streaming.requests import serve_requests
from care_trends.streaming.runner import FileStreamSource, StagingTable
from care_trends.streaming.totals import maintain_period_totals
from tests.support import (
    HEADER,
    LARGE_TABLE_CONF,
    frame,
    make_release_line,
    path_of,
    report,
    collect_sorted_rows,
    series,
    write_csv,
    write_rows,
)


@pytest.fixture
def feed(folder):
    return FileStreamSource((folder / "feed").create(), max_files=1)


@pytest.fixture
def work(folder):
    return folder / "work"


@pytest.fixture
def deliver(tmp_path):
    def write_batch(table, rows):
        file_index = len(list((tmp_path / "feed").iterdir()))
        write_rows(tmp_path / "next.parquet", table, rows)
        os.utime(tmp_path / "next.parquet", (1000 + file_index, 1000 + file_index))
        os.rename(
            tmp_path / "next.parquet", tmp_path / "feed" / f"{file_index}.parquet"
        )

    return write_batch


@pytest.fixture
def registered():
    """Return the file IDs of usable release versions. Tests may mutate the set mid-stream."""
    return {1, 2}


@pytest.fixture
def usable(spark, registered):
    return lambda: frame(spark, "release_files", [(n,) for n in registered.copy()])


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partitions requested by each StagingTable.read call."""
    calls, original_read = [], StagingTable.read
    monkeypatch.setattr(
        StagingTable,
        "read",
        lambda *args: calls.append(args[1]) or original_read(*args),
    )
    return calls


def delete_last_commit(tmp_path):
    """Delete the checkpoint's latest commit to simulate a crash and force a replay of that batch."""
    (commits_dir,) = tmp_path.glob("work/progress*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingest_orders_by_file_id_and_deduplicates_keys(
    spark, store, feed, work, tmp_path
):
    site_lines = [
        make_release_line("2024-01", "A", f"SITE {n}", twelve_plus=n)
        for n in range(1, 40)
    ]
    write_csv(
        tmp_path / "feed/10.csv",
        [HEADER, make_release_line("2024-01", "A", twelve_plus=99), "cut off,"],
    )
    write_csv(
        tmp_path / "feed/9.csv", [make_release_line("2024-01", "HEADER"), *site_lines]
    )
    write_csv(
        tmp_path / "feed/notes.txt", [HEADER, make_release_line("2024-01", "STRAY")]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        ingest_landed_files(feed, store, work)

    delete_last_commit(tmp_path)
    write_csv(
        tmp_path / "feed/11.csv",
        [HEADER, *site_lines[::-1], make_release_line("2020-08", "OLD")],
    )
    os.utime(tmp_path / "feed/11.csv", (1000, 1000))
    write_csv(
        tmp_path / "feed/9.csv", [HEADER, make_release_line("2024-01", "REWRITTEN")]
    )
    assert sorted(ingest_landed_files(feed, store, work)) == ["9.csv", "notes.txt"]

    assert collect_sorted_rows(store.monthly, "org_code", "twelve_plus") == [
        ("A", 1),
        ("OLD", 0),
    ]
    assert collect_sorted_rows(read_code_list(store.code_list), "org_name") == [
        ("NAME",),
        ("SITE 1",),
    ]
    quarantined_rows = collect_sorted_rows(
        store.quarantine.read(), "file_id", "line_no", "line_text"
    )
    assert quarantined_rows == [(10, 3, "cut off,")]


def test_ingest_loads_release_files_and_reports_skipped_files(
    store, feed, work, tmp_path, caplog, partitions_read
):
    def write_source_file(path, *lines):
        write_csv(tmp_path / "feed" / path, [HEADER, *lines])

    ingest_landed_files(feed, store, work)
    write_source_file(
        path_of("2021-02"), make_release_line("2021-02", "A", twelve_plus=1)
    )
    write_source_file(
        "1999/é +%41/Monthly-AE-April-2021 (2).CSV",
        *(make_release_line("2021-02", code) for code in "AB"),
    )
    write_source_file("2021/03/figures.xls", make_release_line("2021-02", "STRAY"))
    assert ingest_landed_files(feed, store, work) == {
        "2021/03/figures.xls": "not a CSV file"
    }
    assert "skipped 2021/03/figures.xls" in caplog.text

    write_source_file(
        path_of("2021-02"),
        make_release_line("2021-01", "A", twelve_plus=2),
        make_release_line("2021-02", "A"),
    )
    write_source_file(
        path_of("2021-03"), make_release_line("2021-03", "B", twelve_plus=3)
    )
    ingest_landed_files(feed, store, work)
    assert collect_sorted_rows(store.monthly, "org_code", "twelve_plus") == list(
        zip("AABB", (1, 2, 0, 3))
    )
    assert [len(partitions) for partitions in partitions_read] == [2, 1]
    assert len(store.code_list.names()) == 2


def test_ingest_handles_no_files_and_empty_file(store, feed, work, tmp_path):
    ingest_landed_files(feed, store, work)
    write_csv(tmp_path / "feed/1.csv", [])
    ingest_landed_files(feed, store, work)
    assert store.monthly.isEmpty() and read_code_list(store.code_list).isEmpty()


def test_totals_are_unchanged_by_rerun_without_new_data(usable, feed, work, deliver):
    assert maintain_period_totals(feed, usable, work).isEmpty()
    deliver("release_lines", [(1, 2, make_release_line("2024-01", "A"))])
    for _ in range(2):
        assert collect_sorted_rows(maintain_period_totals(feed, usable, work)) == [
            ("2024-01", 1, 1, 0, 0)
        ]


def test_out_of_order_line_corrects_totals(usable, feed, work, deliver, tmp_path):
    deliver(
        "release_lines",
        [(2, 2, make_release_line("2024-01", "A", twelve_plus=50, emergency_other=1))],
    )
    assert collect_sorted_rows(maintain_period_totals(feed, usable, work)) == [
        ("2024-01", 1, 1, 1, 50)
    ]

    delete_last_commit(tmp_path)
    deliver(
        "release_lines",
        [(1, 9, make_release_line("2024-01", "A", twelve_plus="", emergency_type1=7))],
    )
    deliver(
        "release_lines",
        [(n, 3, make_release_line("2024-01", f"B{n}", twelve_plus=4)) for n in (2, 3)],
    )
    assert collect_sorted_rows(maintain_period_totals(feed, usable, work)) == [
        ("2024-01", 3, 2, 7, 4)
    ]


def test_totals_are_recomputed_only_for_periods_with_changed_lines_or_versions(
    usable, registered, feed, work, deliver, partitions_read
):
    def refresh_line_counts():
        return dict(
            collect_sorted_rows(
                maintain_period_totals(feed, usable, work), "period", "n_lines"
            )
        )

    assert refresh_line_counts() == {}
    deliver(
        "release_lines",
        [(n, 2, make_release_line(f"2024-0{n}", "A")) for n in (1, 2, 3)],
    )
    assert refresh_line_counts() == {"2024-01": 1, "2024-02": 1}
    partitions_read.clear()
    deliver("release_lines", [(2, 3, make_release_line("2024-02", "B"))])
    assert refresh_line_counts() == {"2024-01": 1, "2024-02": 2}
    registered ^= {1, 3}
    assert refresh_line_counts() == {"2024-02": 2, "2024-03": 1}
    assert partitions_read == [["2024-02"], ["2024-01", "2024-03"]]


def test_leaderboard_excludes_code_missing_new_period_until_late_row_arrives(
    spark, feed, work, deliver
):
    organisation_df = frame(spark, "organisation", [("A", None, "ALPHA")])

    def process_batch(*rows):
        deliver("monthly_data", rows)
        return collect_sorted_rows(
            maintain_leaderboards(feed, organisation_df, work), "board", "score"
        )

    first_row = report("2024-01", "A", emergency_type1=10, twelve_plus=3)
    assert process_batch(first_row) == [("top_emergency", 10), ("top_long_wait", 3)]
    assert process_batch(report("2024-02", "UNLISTED")) == [("top_long_wait", 3)]
    late_row = report("2024-02", "A", emergency_type1=5, twelve_plus=0)
    assert process_batch(late_row) == [("top_emergency", 15), ("top_long_wait", 3)]


def test_running_stream_publishes_on_new_batches_and_versions(
    spark, usable, registered, feed, work, deliver
):
    def wait_for_line_count(n_lines):
        deadline = time.monotonic() + 90
        while time.monotonic() < deadline and not stream_future.done():
            with suppress(FileNotFoundError):
                if collect_sorted_rows(read_published(work / "totals"), "n_lines") == [
                    (n_lines,)
                ]:
                    return
            time.sleep(0.3)
        pytest.fail(f"the totals never counted {n_lines} lines")

    polling_source = FileStreamSource(feed.folder, interval_seconds=1)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            maintain_period_totals, polling_source, usable, work
        )
        try:
            for n_lines in (1, 2):
                deliver(
                    "release_lines",
                    [(1, n_lines + 1, make_release_line("2024-01", "A"))],
                )
                wait_for_line_count(n_lines)
            registered.add(7)
            deliver(
                "release_lines",
                [(n, 2, make_release_line("2024-01", "A")) for n in (7, 8)],
            )
            wait_for_line_count(3)
            registered.add(8)
            wait_for_line_count(4)
        finally:
            for query in spark.streams.active:
                query.stop()
            stream_future.result()


def test_peak_state_survives_restart_and_alerts_are_emitted_exactly_once(
    feed, work, deliver, tmp_path
):
    deliver("monthly_data", series("A", "twelve_plus", [5, 5, None, 2]))
    deliver("monthly_data", series("B", "twelve_plus", [-2, 0, 1]))
    alerts_df = alert_on_record_waits(feed, work)
    assert collect_sorted_rows(alerts_df) == [("B", "2021-03", 1, 0, "2021-02")]

    delete_last_commit(tmp_path)
    deliver(
        "monthly_data",
        series("A", "twelve_plus", [5, 2**62, 2**62 + 1], first="2030-01"),
    )
    deliver("monthly_data", series("B", "twelve_plus", [-2, 0, 1]))
    assert collect_sorted_rows(alert_on_record_waits(feed, work)) == [
        ("A", "2030-02", 2**62, 5, "2021-01"),
        ("A", "2030-03", 2**62 + 1, 2**62, "2030-02"),
        ("B", "2021-03", 1, 0, "2021-02"),
    ]


def test_alert_state_stores_one_peak_per_code_after_empty_first_run(
    spark, feed, work, deliver
):
    assert alert_on_record_waits(feed, work).isEmpty()
    deliver(
        "monthly_data",
        [r for n in range(500) for r in series(f"C{n}", "twelve_plus", [1, n])],
    )
    assert alert_on_record_waits(feed, work).count() == 498
    state_df = spark.read.format("statestore").load((work / "progress").path)
    state_sizes = [
        size for (size,) in state_df.selectExpr("length(to_json(value))").collect()
    ]
    assert len(state_sizes) == 500 and max(state_sizes) < 100


def test_hot_key_in_later_batch_is_spread_across_tasks(
    spark, feed, work, deliver, monkeypatch
):
    monkeypatch.setattr(hot_keys, "__defaults__", (100,))
    tables = frame(spark, "monthly_data", []), frame(
        spark, "organisation", [("A", None, None)]
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert serve_requests(feed, *tables, work).isEmpty()
        deliver("trend_requests", [(n, None, "3", "A") for n in range(10_000)])
        responses_df = serve_requests(feed, *tables, work)
    rows_per_task = [
        n
        for _, n in collect_sorted_rows(
            responses_df.groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) < 2000


def test_requests_are_served_exactly_once_across_restart(
    spark, feed, work, deliver, tmp_path
):
    organisation_df = frame(
        spark, "organisation", [("A", None, None), ("SILENT", None, None)]
    )
    monthly_df = frame(spark, "monthly_data", series("A", "twelve_plus", [4, None]))
    deliver("trend_requests", [(1, None, "3", "A"), (2, None, "4", "SILENT")])
    serve_requests(feed, monthly_df, organisation_df, work)

    delete_last_commit(tmp_path)
    deliver(
        "trend_requests",
        [(1, None, "3", "A"), (3, None, "4", "A"), (4, None, "3", None)],
    )
    assert collect_sorted_rows(
        serve_requests(feed, monthly_df, organisation_df, work)
    ) == [
        (1, "A", "served", 2, "2021-02", None),
        (2, "SILENT", "no_data", 0, None, None),
        (3, "A", "served", 2, "2021-02", 0),
        (4, None, "invalid_code", 0, None, None),
    ]
