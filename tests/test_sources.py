"""Tests for the release calendar, release folders, code list, outputs and store."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from care_trends import schema
from care_trends.session import settings
from care_trends.sources.code_list import (
    publish_code_list,
    read_code_list,
    write_code_list,
)
from care_trends.sources.outputs import AppendOnlyTable, publish, read_published
from care_trends.sources.release_folder import ReleaseFolder, write_release_files
from care_trends.sources.releases import Release, build_release_calendar
from care_trends.sources.store import Store
from care_trends.storage import shared_root
from tests.support import (
    HEADER,
    frame,
    make_release_line,
    path_of,
    report,
    collect_sorted_rows,
    write_csv,
)

RUN_DATE = date(2024, 6, 15)


def test_december_is_published_in_january(spark):
    months = collect_sorted_rows(build_release_calendar(spark, date(2024, 1, 15)))
    assert len(months) == 41
    assert months[0] == ("2020-08", "2020/09/Monthly-AE-August-2020.csv")
    assert months[-1] == ("2023-12", "2024/01/Monthly-AE-December-2023.csv")


@pytest.mark.parametrize("run_date", [date(2020, 8, 31), date(1999, 1, 1)])
def test_calendar_is_empty_before_first_release(spark, run_date):
    assert build_release_calendar(spark, run_date).isEmpty()


def test_only_files_matching_calendar_paths_are_due(folder, tmp_path):
    misplaced_paths = [
        f"copy/{path_of('2024-01')}",
        "2024/02/Monthly-AE-February-2024.csv",
    ]
    for path in [
        *map(path_of, ["2020-07", "2024-04", "2024-03", "2024-06"]),
        *misplaced_paths,
    ]:
        write_csv(tmp_path / path, [HEADER])
    assert [r.release_month for r in ReleaseFolder(folder).due(RUN_DATE)] == [
        "2024-03",
        "2024-04",
    ]


@pytest.mark.parametrize("split_bytes", [700, 10_000_000])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_numbers_are_exact_across_splits(
    spark, folder, tmp_path, split_bytes, ending
):
    for period in ("2024-03", "2024-04"):
        lines = [
            "" if n % 7 == 0 else make_release_line(period, f"C{n}", "É" * n)
            for n in range(2, 60)
        ]
        write_csv(
            tmp_path / "é +%41 (1)" / path_of(period), ["﻿" + HEADER, *lines], ending
        )
    source = ReleaseFolder(folder / "é +%41 (1)")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        valid_df = source.parsed_lines(source.due(RUN_DATE)).filter("kind = 'valid'")
        actual = collect_sorted_rows(valid_df, "release_month", "line_no", "org_code")
    assert actual == [
        (p, n, f"C{n}") for p in ("2024-03", "2024-04") for n in range(2, 60) if n % 7
    ]


def test_read_fails_if_input_splits_change_after_line_count(spark, folder, tmp_path):
    write_csv(
        tmp_path / path_of("2024-03"),
        [make_release_line("2024-03", f"C{n}") for n in range(60)],
    )
    lines_df = ReleaseFolder(folder).parsed_lines(ReleaseFolder(folder).due(RUN_DATE))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        with pytest.raises(Exception, match="changed while it was being read"):
            collect_sorted_rows(lines_df, "line_no")


def test_written_release_preserves_line_order_across_part_files(
    spark, folder, tmp_path
):
    lines = [make_release_line("2024-03", f"C{n}") for n in range(200)]
    lines_df = frame(
        spark,
        "release_lines",
        [(7, 3 * n + 2, line) for n, line in enumerate(lines)][::-1],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_release_files(lines_df, [Release(7, path_of("2024-03"))], folder)
    assert len(list((tmp_path / path_of("2024-03")).glob("part-*"))) == 8
    source = ReleaseFolder(folder)
    actual = collect_sorted_rows(
        source.parsed_lines(source.due(RUN_DATE)), "line_no", "line_text"
    )
    assert actual == list(enumerate(["", *lines], start=1))


def test_code_list_is_written_as_standard_csv(spark, folder, tmp_path):
    rows = [
        ("B", "", 'A "B", C\\'),
        ("007", "NORTH ", None),
        ("#1", None, "TWO\nLINES"),
    ]
    write_code_list(frame(spark, "organisation", rows), folder)
    (part_file,) = tmp_path.glob("*/part-*")
    assert part_file.read_bytes() == (
        b'OrgCode,ParentOrg,OrgName\r\n#1,,"TWO\nLINES"\r\n007,NORTH ,\r\nB,,"A ""B"", C\\"\r\n'
    )


def test_large_code_list_replaces_previous_version_with_header_per_part_file(
    spark, folder, tmp_path
):
    rows = [(f"{n:03d}", "REGION", "TWO\r\nLINES") for n in range(100)]
    write_code_list(frame(spark, "organisation", [("GONE", None, None)]), folder)
    write_code_list(frame(spark, "organisation", rows), folder, part_bytes=1000)
    assert (
        collect_sorted_rows(read_code_list(folder), *schema.ORGANISATION.names) == rows
    )
    part_files = list(tmp_path.glob("edition-000002/part-*"))
    assert len(part_files) > 3
    assert all(
        part_file.read_bytes().startswith(b"OrgCode,") for part_file in part_files
    )


def test_code_list_is_republished_only_when_rows_change(spark, folder):
    snapshots = [[], [], [("A", "X", "N")], [("A", "X", "N")], [("A", "X", "M")]]
    results = [
        publish_code_list(frame(spark, "organisation", rows), folder)
        for rows in snapshots
    ]
    assert [result.was_written for result in results] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert len({result.location.path for result in results}) == len(folder.names()) == 3


def test_code_list_columns_are_resolved_by_header_name(folder, tmp_path):
    write_csv(
        tmp_path / "edition-000001/list.csv", ["OrgName,OrgCode,ParentOrg", "N,01,P"]
    )
    (tmp_path / "edition-000001/_SUCCESS").touch()
    assert collect_sorted_rows(read_code_list(folder)) == [("01", "P", "N", "N,01,P")]


def test_failed_publish_keeps_previous_version_current(spark, folder):
    publish(spark.range(2), folder)
    with pytest.raises(Exception, match="cut off"):
        publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('cut off'), id) AS id"),
            folder,
        )
    assert read_published(folder).count() == 2
    publish(spark.range(3), folder)
    assert read_published(folder).count() == 3


def test_append_only_table_skips_existing_keys(spark, folder):
    table = AppendOnlyTable(folder / "log", schema.ORGANISATION, ["org_code"])
    assert table.read().isEmpty()
    table.add(frame(spark, "organisation", [("A", None, "first")]))
    table.add(frame(spark, "organisation", [("A", None, "again"), ("B", None, "new")]))
    assert collect_sorted_rows(table.read(), "org_name") == [("first",), ("new",)]


def test_store_is_recovered_from_existing_files(spark, store, open_store):
    assert store.monthly.schema.simpleString() == schema.MONTHLY_DATA.simpleString()
    store.append_monthly(
        frame(spark, "monthly_data", [report(p, "A") for p in ("", "007")])
    )
    assert collect_sorted_rows(open_store().monthly, "period") == [("",), ("007",)]


def test_store_creates_missing_table_and_preserves_existing_table(spark, store):
    store.append_organisations(frame(spark, "organisation", [("A", None, None)]))
    spark.sql(f"DROP TABLE {store.name}.monthly_data")
    reopened_store = Store.open(spark, store.name)
    assert (reopened_store.organisation.count(), reopened_store.monthly.count()) == (
        1,
        0,
    )


def test_store_location_defaults_to_warehouse_dir(spark):
    assert Path(Store.open(spark, "in_warehouse").folder.path).name == "in_warehouse.db"


def test_store_rejects_conflicting_location_and_unsafe_name(spark, store, tmp_path):
    with pytest.raises(ValueError, match="already lies"):
        Store.open(spark, store.name, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="database name"):
        Store.open(spark, "a`b")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
