"""Tests for load and repair jobs using CSV files on disk. The malformed lines are synthetic."""

import os
from datetime import date, datetime

import pytest

from care_trends.jobs import load, repair, report
from care_trends.sources.archive import ReleaseArchive
from care_trends.sources.code_list import read_code_list
from care_trends.sources.outputs import AppendOnlyTable, read_published
from care_trends.sources.release_folder import ReleaseFolder
from care_trends.sources.store import Store
from tests.support import (
    HEADER,
    frame,
    make_release_line,
    path_of,
    collect_sorted_rows,
    series,
    write_csv,
    write_rows,
)

RUN_DATE = date(2024, 6, 15)

RELEASES = {
    "2024-03": [
        make_release_line("2024-03", "A", "FIRST NAME", twelve_plus=""),
        make_release_line("2024-03", "A", "SECOND SITE", twelve_plus=2),
        make_release_line("2024-03", "B", twelve_plus=3),
        "TOTAL,,,,5",
    ],
    "2024-04": [
        make_release_line("2024-03", "B", "RENAMED", twelve_plus=30),
        "<html>",
        "<html>",
        make_release_line("2024-03", "LATE", twelve_plus=4),
        make_release_line("2024-04", "A", twelve_plus="n/a"),
        make_release_line("2024-04", "A", twelve_plus="5.0"),
    ],
    "2024-05": [make_release_line("2024-05", "a", twelve_plus=6)],
}
EXPECTED_LOADED_ROWS = [
    ("2024-03", "A", None),
    ("2024-03", "B", 3),
    ("2024-03", "LATE", 4),
    ("2024-04", "A", 5),
    ("2024-05", "a", 6),
]
EXPECTED_NAMES = [("A", "FIRST NAME"), ("B", "NAME"), ("LATE", "NAME"), ("a", "NAME")]
EXPECTED_QUARANTINED_ROWS = [
    (path_of("2024-04"), *error)
    for error in [(3, "width"), (4, "width"), (6, "measure")]
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def releases(folder, tmp_path):
    for period, lines in RELEASES.items():
        write_csv(tmp_path / "releases" / path_of(period), [HEADER, *lines])
    return ReleaseFolder(folder / "releases")


def figures(store):
    return collect_sorted_rows(store.monthly, "period", "org_code", "twelve_plus")


def assert_fully_loaded(store):
    assert figures(store) == EXPECTED_LOADED_ROWS
    assert (
        collect_sorted_rows(store.organisation, "org_code", "org_name")
        == EXPECTED_NAMES
    )
    assert (
        collect_sorted_rows(read_code_list(store.code_list), "org_code", "org_name")
        == EXPECTED_NAMES
    )
    assert (
        collect_sorted_rows(store.quarantine.read(), "file_path", "line_no", "reason")
        == EXPECTED_QUARANTINED_ROWS
    )


def inject_crash_after(patch, target, method_name):
    original = getattr(target, method_name)

    def call_then_crash(*args):
        original(*args)
        raise SimulatedCrash

    patch.setattr(target, method_name, call_then_crash)


def test_load_is_idempotent_and_skips_loaded_files(store, releases, monkeypatch):
    load.load_due_releases(store, releases, RUN_DATE)
    assert_fully_loaded(store)
    monkeypatch.delattr(ReleaseFolder, "parsed_lines")
    load.load_due_releases(store, releases, RUN_DATE)
    assert_fully_loaded(store)


def test_incremental_loads_match_single_backfill(store, releases):
    for run_date in load.monthly_run_dates(date(2024, 3, 15), RUN_DATE):
        load.load_due_releases(store, releases, run_date)
    assert_fully_loaded(store)


def test_overwritten_file_inserts_only_new_keys(store, releases, tmp_path):
    load.load_due_releases(store, releases, RUN_DATE)
    lines = [make_release_line("2024-03", code, twelve_plus=9) for code in ("B", "NEW")]
    write_csv(tmp_path / "releases" / path_of("2024-03"), [HEADER, *lines])
    load.load_due_releases(store, releases, RUN_DATE)
    assert set(figures(store)) == {*EXPECTED_LOADED_ROWS, ("2024-03", "NEW", 9)}


def test_refetched_file_does_not_duplicate_quarantine_rows_or_code_list(
    store, releases, tmp_path
):
    first_result = load.load_due_releases(store, releases, RUN_DATE)
    os.utime(tmp_path / "releases" / path_of("2024-04"), (1000, 1000))
    assert len(load.get_pending_releases(store, releases.due(RUN_DATE))) == 1
    assert load.load_due_releases(store, releases, RUN_DATE) == (
        first_result.location,
        False,
    )
    assert first_result.was_written and len(store.code_list.names()) == 1
    assert_fully_loaded(store)


def test_load_aborts_if_file_changes_after_listing(store, releases, tmp_path):
    due_releases = releases.due(RUN_DATE)
    write_csv(
        tmp_path / "releases" / path_of("2024-05"),
        [HEADER, make_release_line("2024-05", "OTHER")],
    )
    with pytest.raises(OSError, match="May-2024"):
        load.load_releases(store, releases, due_releases)
    assert store.organisation.isEmpty() and store.loaded_releases.read().isEmpty()


@pytest.mark.parametrize(
    "write",
    [
        (AppendOnlyTable, "add"),
        (Store, "append_organisations"),
        (Store, "append_monthly"),
    ],
)
def test_rerun_recovers_from_crash_after_any_write(open_store, releases, write):
    crashed_store = open_store()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_after(patch, *write)
        load.load_due_releases(crashed_store, releases, RUN_DATE)
    assert crashed_store.monthly.join(
        crashed_store.organisation, "org_code", "left_anti"
    ).isEmpty()
    store = open_store()
    load.load_due_releases(store, releases, RUN_DATE)
    assert_fully_loaded(store)


def test_load_does_not_commit_temp_files_from_killed_write(
    open_store, releases, tmp_path
):
    task_output_dir = "_temporary/0/task_202406150000_0001_m_000000"
    for table, part in [
        ("organisation", f"{task_output_dir}/part-0"),
        ("monthly_data", f"edition-000000/{task_output_dir}/period=2024-03/part-0"),
    ]:
        write_rows(
            tmp_path / "the store" / table / f"{part}.parquet",
            table,
            [{"org_code": "A"}],
        )
    store = open_store()
    load.load_due_releases(store, releases, RUN_DATE)
    assert_fully_loaded(store)


def test_strict_load_stops_at_malformed_release_and_resumes_after_fix(
    store, releases, tmp_path
):
    outcomes_df = load.load_until_malformed(store, releases, RUN_DATE).drop("file_id")
    assert collect_sorted_rows(outcomes_df) == [
        ("2024-03", "loaded", None, 2, 2),
        ("2024-04", "failed", 3, 0, 0),
        ("2024-05", "not_reached", None, 0, 0),
    ]
    assert figures(store) == EXPECTED_LOADED_ROWS[:2]
    assert store.organisation.count() == 2

    valid_lines = [
        line for line in RELEASES["2024-04"] if "<" not in line and "n/a" not in line
    ]
    write_csv(tmp_path / "releases" / path_of("2024-04"), [HEADER, *valid_lines])
    outcomes_df = load.load_until_malformed(store, releases, RUN_DATE)
    assert collect_sorted_rows(
        outcomes_df, "release_month", "outcome", "rows_added"
    ) == [
        ("2024-04", "loaded", 2),
        ("2024-05", "loaded", 1),
    ]
    assert load.load_until_malformed(store, releases, RUN_DATE).isEmpty()
    assert figures(store) == EXPECTED_LOADED_ROWS


def test_interrupted_replay_preserves_row_lineage(spark, store):
    file_versions = [
        (1, path_of("2024-01"), 200, datetime(2024, 2, 9)),
        (2, path_of("2024-01"), 410, datetime(2024, 3, 1)),
        (3, path_of("2023-12"), 200, datetime(2024, 4, 15)),
    ]
    jan_line = make_release_line("2024-01", "A")
    dec_line = make_release_line("2023-12", "B")
    lines_df = frame(
        spark, "release_lines", [(1, 2, jan_line), (3, 2, jan_line), (3, 5, dec_line)]
    )
    archive = ReleaseArchive(frame(spark, "release_files", file_versions), lines_df)
    run_dates = load.monthly_run_dates(date(2024, 1, 15), RUN_DATE)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_after(patch, Store, "append_monthly")
        load.replay_runs(store, archive, run_dates)
    load.replay_runs(store, archive, run_dates)
    assert collect_sorted_rows(
        store.load_history.read(), "org_code", "run_date", "file_id", "line_no"
    ) == [
        ("A", date(2024, 2, 15), 1, 2),
        ("B", date(2024, 5, 15), 3, 5),
    ]
    assert (store.monthly.count(), store.organisation.count()) == (2, 2)


def test_revisions_are_idempotent_and_rewrite_only_affected_partitions(
    store, open_store, releases
):
    load.load_due_releases(store, releases, RUN_DATE)
    due_releases = releases.due(RUN_DATE)
    unaffected_files = {
        path for path in store.monthly.inputFiles() if "period=2024-03" not in path
    }
    changes_df = repair.apply_revisions(store, releases, due_releases)
    assert collect_sorted_rows(changes_df) == [
        ("2024-03", "A", "updated"),
        ("2024-03", "B", "updated"),
    ]
    assert unaffected_files < set(store.monthly.inputFiles())
    assert repair.apply_revisions(store, releases, due_releases).isEmpty()
    revised_rows = [
        ("2024-03", "A", 2),
        ("2024-03", "B", 30),
        *EXPECTED_LOADED_ROWS[2:],
    ]
    assert figures(store) == figures(open_store()) == revised_rows
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        store.spark.read.parquet((store.folder / "monthly_data").path)


def test_reload_overwrites_partitions_and_later_loads_succeed(
    spark, store, open_store, releases
):
    stale_rows = series("STALE", "twelve_plus", [7, 7, 7], first="2024-02")
    store.append_monthly(frame(spark, "monthly_data", stale_rows))
    retained_rows = [("2024-02", "STALE", 7), ("2024-04", "STALE", 7)]
    for _ in range(2):
        repair.reload_periods(
            store, releases, releases.due(RUN_DATE)[:1], "2024-02", "2024-03"
        )
        assert figures(store) == sorted([*EXPECTED_LOADED_ROWS[:2], *retained_rows])
    load.load_due_releases(store, releases, RUN_DATE)
    assert (
        figures(store)
        == figures(open_store())
        == sorted([*EXPECTED_LOADED_ROWS, *retained_rows])
    )


def test_end_to_end_run_saves_four_reports(spark, store, releases):
    report.load_folder_and_report(
        spark, releases.root.path, store.name, date(2024, 5, 1), "A"
    )
    reports = {
        name: read_published(store.reports / name) for name in store.reports.names()
    }
    assert sorted(reports) == [
        "org_emergency",
        "org_long_wait",
        "top_emergency",
        "top_long_wait",
    ]
    waits = collect_sorted_rows(reports["org_long_wait"], "period", "figure")
    assert waits == [("2024-03", None), ("2024-04", 5)]
    assert (
        collect_sorted_rows(reports["top_emergency"], "rank", "org_name")
        == [(1, "FIRST NAME")] * 2
    )


def test_rejected_requests_are_reported(spark, folder):
    requests = [
        (1, None, "3", "A"),
        (2, None, "4", "a"),
        (3, None, "3", None),
        (4, None, "1", "a"),
    ]
    results_df = report.save_request_results(
        frame(spark, "trend_requests", requests * 2),
        frame(spark, "monthly_data", series("A", "twelve_plus", [8])),
        frame(spark, "organisation", [("A", None, None)]),
        folder,
    )
    assert collect_sorted_rows(results_df) == [(1, "A", "2021-01", "twelve_plus", 8)]
    assert collect_sorted_rows(read_published(folder / "refused"), "request_id") == [
        (2,),
        (3,),
    ]
