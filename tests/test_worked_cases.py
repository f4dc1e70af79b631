"""Test queries against hand-calculated results. Malformed lines are synthetic."""

from datetime import datetime

import pytest

from care_trends.plans.catalog import named_queries
from tests.support import (
    HEADER,
    make_release_line,
    month,
    path_of,
    report,
    collect_sorted_rows,
    series,
    write_tables,
)

LANDED_AT = datetime(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: named_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_release_version(path, *lines, status=200, landed=LANDED_AT):
    return path, status, landed, [HEADER, *lines]


def archive(*versions):
    """Build the release_files and release_lines rows, assigning file IDs from 1."""
    numbered_versions = list(enumerate(versions, start=1))
    return {
        "release_files": [
            (file_id, *metadata) for file_id, (*metadata, _) in numbered_versions
        ],
        "release_lines": [
            (file_id, line_no, text)
            for file_id, (*_, lines) in numbered_versions
            for line_no, text in enumerate(lines, start=1)
        ],
    }


# No organisation reports in the third month, so it neither counts as a gap nor splits one.
PRESENCE_ROWS = [
    *series("ALL", "att_other", [1, None, ..., 1, 1]),
    *series("ENDS", "att_other", [1, ..., ..., ..., 1]),
    *series("ONCE", "att_other", [..., 1]),
]


def test_reporting_gaps(run):
    assert collect_sorted_rows(run("reporting_gaps", monthly_data=PRESENCE_ROWS)) == [
        ("ENDS", "2021-02", "2021-04", 2, "between"),
        ("ONCE", "2021-01", "2021-01", 1, "before_first"),
        ("ONCE", "2021-04", "2021-05", 2, "after_last"),
    ]


def test_period_coverage(run):
    assert collect_sorted_rows(run("period_coverage", monthly_data=PRESENCE_ROWS)) == [
        ("2021-01", 2, 2, 0, 0, 2),
        ("2021-02", 2, 1, 1, 1, 1),
        ("2021-04", 1, 0, 0, 1, 1),
        ("2021-05", 2, 0, 2, 0, 1),
    ]


def test_organisation_history(run):
    def make_release(period, *names):
        return make_release_version(
            path_of(period),
            *(make_release_line("2020-01", "A", name, "R") for name in names)
        )

    names_by_release = [("OLD", "OTHER SITE"), (), ("OLD",), ("",), ("OLD",)]
    tables = archive(
        *(make_release(month(n), *names) for n, names in enumerate(names_by_release))
    )
    assert collect_sorted_rows(run("organisation_history", **tables)) == [
        ("A", 1, "R", "OLD", "2021-01", "2021-04"),
        ("A", 2, "R", None, "2021-04", "2021-05"),
        ("A", 3, "R", "OLD", "2021-05", None),
    ]


def test_late_arrivals(run):
    def make_february_lines(**admissions):
        return (
            make_release_line("2021-02", code, emergency_other=n)
            for code, n in admissions.items()
        )

    tables = archive(
        make_release_version(path_of("2022-01"), *make_february_lines(A=900, D=8)),
        make_release_version(path_of("2021-02"), *make_february_lines(B=2, C=4)),
        make_release_version(path_of("2021-01"), *make_february_lines(A=1)),
    )
    assert collect_sorted_rows(run("late_arrivals", **tables)) == [
        ("2021-02", -1, 1, 1, 0.25),
        ("2021-02", 0, 2, 6, 0.75),
        ("2021-02", 11, 1, 8, 1.0),
    ]


def test_reconcile_total_lines(run):
    valid_line = make_release_line(
        "2021-01", "A", att_type1=5, att_type2=1, att_other=2
    )
    malformed_line = make_release_line("2021-01", "B", att_type1=100, att_other="n/a")
    total_lines = [
        make_release_line(
            "2021-01", "", period_raw="TOTAL", att_type1=n, att_type2=3, att_other="n/a"
        )
        for n in (4, "6.0")
    ]
    tables = archive(
        make_release_version(
            "any", valid_line, valid_line, malformed_line, *total_lines, "TOTAL,9"
        ),
        make_release_version("empty"),
    )
    result_df = run("reconcile_total_lines", **tables)
    assert result_df.count() == 18
    assert collect_sorted_rows(result_df.filter("line_sum > 0")) == [
        (1, "att_other", 4, None, None, "no_total"),
        (1, "att_type1", 10, 10, 0, "match"),
        (1, "att_type2", 2, 6, 4, "mismatch"),
    ]


def test_republished_release_diff(run):
    old_lines = [
        make_release_line("2021-01", code, att_other=12)
        for code in ("SAME", "EDITED", "GONE")
    ]
    new_lines = [
        make_release_line("2021-01", "SAME", "RENAMED", att_other="12.0"),
        make_release_line("2021-01", "SAME", att_other=99),
        make_release_line("2021-01", "EDITED", att_other=13, twelve_plus=""),
        make_release_line("2021-01", "NEW"),
    ]
    tables = archive(
        make_release_version("p", *old_lines),
        make_release_version("p", status=404),
        make_release_version("p", *new_lines),
    )
    assert collect_sorted_rows(run("republished_release_diff", **tables)) == [
        (3, 1, "2021-01", "EDITED", "changed", 2),
        (3, 1, "2021-01", "GONE", "removed", None),
        (3, 1, "2021-01", "NEW", "added", None),
    ]


def test_skipped_release_files(run):
    def make_lines(*codes):
        return (
            make_release_line("2021-01", code, emergency_type1=n)
            for n, code in enumerate(codes, start=1)
        )

    tables = archive(
        make_release_version(
            path_of("2021-01"), *make_lines("DUE", "STORED", "LOST", "LOST")
        ),
        make_release_version(path_of("2021-01"), *make_lines("DUE")),
        make_release_version(
            path_of("2021-01"), *make_lines("LOST"), landed=datetime(2026, 9, 15)
        ),
        make_release_version(path_of("2026-09"), *make_lines("DUE")),
        make_release_version(path_of("2021-02"), *make_lines("LOST"), status=None),
    )
    result_df = run(
        "skipped_release_files", monthly_data=[report("2021-01", "STORED")], **tables
    )
    assert collect_sorted_rows(result_df.drop("file_path")) == [
        (1, "superseded", 3, 1, 3),
        (3, "not_landed", 1, 1, 1),
        (4, "off_calendar", 1, 0, 0),
        (5, "unusable", 0, 0, 0),
    ]


def test_four_hour_performance(run):
    rows = [
        report("2021-01", "A", att_type1=60, att_over4_type1=15, att_other=1000),
        report("2021-12", "A", att_type2=40, att_over4_type2=10, att_over4_other=7),
        report("2021-06", "B", att_other=300, att_over4_other=25),
        report("2022-01", "B", att_other=0, att_over4_other=2),
        report("2021-01", "UNLISTED", att_other=9, att_over4_other=9),
    ]
    result_df = run(
        "four_hour_performance", monthly_data=rows, organisation=[("A",), ("B",)]
    )
    assert collect_sorted_rows(result_df) == [
        ("A", "2021", None, 100, 25, 0.75, 0.875),
        ("B", "2021", None, 300, 25, 275 / 300, 0.875),
        ("B", "2022", None, 0, 2, None, None),
    ]


def test_seasonal_profile(run):
    rows = series("A", "emergency_type1", [10, None, 10, *[...] * 9, 20])
    rows += [report("2021-13", "A", emergency_type1=999), report("2021-01", "IDLE")]
    profiles_df = run("seasonal_profile", monthly_data=rows)
    assert collect_sorted_rows(profiles_df) == [("A", 10, 1.5, 0, 1, *[None] * 9)]


def test_unusual_months(run):
    # The median is 100 and the median absolute deviation is 2, so 110 is exactly on the threshold.
    totals = [98, 98, 99, 99, 100, 100, 101, 102, 102, 110, 111, None]
    rows = series("A", "emergency_type1", totals) + series(
        "SHORT", "emergency_type1", totals[1:]
    )
    rows += series("FLAT", "emergency_type1", [5] * 11 + [500])
    assert collect_sorted_rows(run("unusual_months", monthly_data=rows)) == [
        ("A", "2021-11", 111, 100, 2, "high"),
        ("A", "2021-12", 0, 100, 2, "low"),
    ]


def test_like_for_like_trends(run):
    rows = series("A", "twelve_plus", [10, 15, 30]) + series(
        "B", "twelve_plus", [4, None, 6]
    )
    rows += series("UNLISTED", "twelve_plus", [1] * 4)
    result_df = run(
        "like_for_like_trends", monthly_data=rows, organisation=[("A",), ("B",)]
    )
    assert collect_sorted_rows(
        result_df.filter("indicator = 'twelve_plus'").drop("indicator", "parent_org")
    ) == [
        ("2021-02", 1, 10, 15, 0, 4, 150),
        ("2021-03", 1, 15, 30, 6, 0, 300),
        ("2021-04", 0, 0, 0, 0, 36, 300),
    ]


def test_suggest_org_codes(run):
    organisation_rows = [
        ("AAB", None, "St Ann"),
        ("AC", None, "ST ANN"),
        ("B", None, "a ab"),
        ("É1",),
    ]
    cases = {
        " aab ": ("code", 1, "AAB"),
        "stann": ("name", 2, "AAB"),
        "ab": ("near_code", 3, "AAB"),
        "AABB": ("near_code", 1, "AAB"),
        "é1": ("near_code", 1, "É1"),
        "CA": ("none", 0, None),
        " ": ("none", 0, None),
        None: ("none", 0, None),
    }
    request_rows = [
        (n, None, "3", input_code) for n, input_code in enumerate([*cases, "AAB"])
    ] * 2
    result_df = run(
        "suggest_org_codes", trend_requests=request_rows, organisation=organisation_rows
    )
    assert collect_sorted_rows(result_df) == [
        (n, input_code, *cases[input_code]) for n, input_code in enumerate(cases)
    ]


def test_cohort_waits_are_sorted_by_org_code_and_period(run):
    codes = ["10", "9", "B", "a", "É"]
    rows = [row for code in codes for row in series(code, "twelve_plus", [3, 1, 2])]
    result_df = run(
        "sort_by_org_period", monthly_data=rows[::-1], organisation=list(zip(codes))
    )
    expected = [(row["org_code"], row["period"]) for row in rows]
    assert [(row.org_code, row.period) for row in result_df.collect()] == expected
