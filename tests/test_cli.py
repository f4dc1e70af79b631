"""End-to-end CLI tests, from CSV ingestion to saved reports."""

from care_trends.cli import main
from tests.support import (
    HEADER,
    make_release_line,
    path_of,
    collect_sorted_rows,
    write_csv,
)


def test_load_then_report(store, tmp_path, capsys):
    write_csv(
        tmp_path / "in" / path_of("2024-03"),
        [HEADER, make_release_line("2024-03", "A", "ALPHA")],
    )
    assert (
        main(["load", "--database", store.name, "--releases", str(tmp_path / "in")])
        == 0
    )
    assert main(["report", "--database", store.name, "--org-code", "A"]) == 0
    code_list_path = (store.code_list / "edition-000001").path
    stdout = capsys.readouterr().out
    assert "ALPHA" in stdout and code_list_path in stdout
    assert main(["report", "--database", store.name, "--org-code", "a"]) == 1
    assert (
        f"unknown code 'a'; see the list in {code_list_path}" in capsys.readouterr().err
    )


def test_strict_load_fails_with_malformed_line_number(store, tmp_path, capsys):
    write_csv(tmp_path / "in" / path_of("2024-03"), [HEADER, "", "too,short"])
    args = ["--database", store.name, "--releases", str(tmp_path / "in")]
    assert main(["load", "--strict", *args]) == 1
    assert "release 2024-03 is malformed at line 3" in capsys.readouterr().err


def test_repairs_add_new_codes_to_organisation_table(store, tmp_path):
    lines = [make_release_line("2024-03", "A", twelve_plus=n) for n in (1, 2)]
    write_csv(tmp_path / "in" / path_of("2024-03"), [HEADER, *lines])
    args = ["--database", store.name, "--releases", str(tmp_path / "in")]
    assert main(["revise", *args]) == 0
    assert collect_sorted_rows(
        store.monthly.join(store.organisation, "org_code"), "twelve_plus"
    ) == [(2,)]
    assert main(["reload", *args, "--first", "2024-04", "--last", "2024-03"]) == 1
    assert main(["reload", *args, "--first", "2024-03", "--last", "2024-04"]) == 0
    assert collect_sorted_rows(store.monthly, "twelve_plus") == [(1,)]


def test_mirror_writes_due_releases(spark, sample_dir, tmp_path):
    args = [
        "--data",
        sample_dir,
        "--releases",
        str(tmp_path),
        "--run-date",
        "2023-08-15",
    ]
    assert main(["mirror", *args]) == 0
    assert list(tmp_path.glob("*/*/*.csv")) == [tmp_path / path_of("2023-07")]


def test_stream_processes_available_data(spark, awkward_dir, tmp_path, capsys):
    args = ["--data", awkward_dir, "--work", str(tmp_path)]
    feed_path = f"{awkward_dir}/monthly_data.parquet"
    assert main(["stream", "boards", "--feed", feed_path, *args]) == 0
    assert "top_long_wait" in capsys.readouterr().out


def test_named_query_accepts_parameters(spark, sample_dir, tmp_path):
    command = [
        "query",
        "release_availability",
        "--data",
        sample_dir,
        "--save",
        f"{tmp_path}/out",
    ]
    assert main([*command, "--set", "colour=red"]) == 1
    assert main([*command, "--set", "run_date=2020-10-01"]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(saved_df, "release_month") == [
        ("2020-08",),
        ("2020-09",),
    ]


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
