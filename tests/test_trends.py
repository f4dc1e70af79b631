"""Test the four trend reports on a dataset small enough to verify by hand."""

import pytest

from care_trends.operators import cohorts, ranking, series
from care_trends.operators.cohorts import EMERGENCY_LEADERBOARD, LONG_WAIT_LEADERBOARD
from tests.support import frame, month, report, collect_sorted_rows

# org_code -> (name, emergency totals, 12-hour waits) over three months. None means no report.
ORGANISATIONS = {
    "A01": ("ALPHA", [10, 10, 10], [0, 5, 5]),
    "B02": ("TWIN", [1, 1, 1], [0, 1, 8]),
    "C03": ("TWIN", [50, 50, 50], [0, 0, 99]),
    "D04": ("DELTA", [None, 900, 900], [None, 7, 2]),
    "E05": ("ECHO", [20, 20, 20], [0, 3, 3]),
    "F06": ("FOXTROT", [5, 5, 5], [0, 2, 1]),
    "G07": ("GOLF", [4, 5, 6], [0, 2, 2]),
    "H08": ("HOTEL", [30, 30, 30], [0, 0, 0]),
}


@pytest.fixture(scope="module")
def organisation(spark):
    rows = [(code, "REGION", name) for code, (name, _, _) in ORGANISATIONS.items()]
    return frame(spark, "organisation", rows)


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [
        report(
            month(index, "2020-11"),
            code,
            emergency_type1=total - 2 * (total // 3),
            emergency_type2=total // 3,
            emergency_other=total // 3 or None,
            other_admissions=1000,
            twelve_plus=waits[index],
        )
        for code, (_, totals, waits) in ORGANISATIONS.items()
        for index, total in enumerate(totals)
        if total is not None
    ]
    return frame(spark, "monthly_data", rows)


def collect_leaderboard(monthly_df, organisation_df, leaderboard, n=5):
    ranked_df = ranking.top_ranked(
        cohorts.get_cohort(monthly_df, organisation_df, leaderboard), n
    )
    return [
        row[1:] for row in collect_sorted_rows(ranked_df, "rank", "org_code", "score")
    ]


def test_emergency_leaderboard_ranks_complete_histories_by_total(monthly, organisation):
    expected = [("C03", 150), ("H08", 90), ("E05", 60), ("A01", 30), ("F06", 15)]
    assert collect_leaderboard(monthly, organisation, EMERGENCY_LEADERBOARD) == expected


def test_long_wait_leaderboard_ranks_by_peak_and_ignores_all_zero_month(
    monthly, organisation
):
    expected = [("B02", 8), ("D04", 7), ("A01", 5), ("E05", 3), ("F06", 2)]
    assert collect_leaderboard(monthly, organisation, LONG_WAIT_LEADERBOARD) == expected


def test_leaderboard_length_is_capped_at_cohort_size(monthly, organisation):
    assert (
        len(collect_leaderboard(monthly, organisation, EMERGENCY_LEADERBOARD, n=50))
        == 7
    )


@pytest.mark.parametrize("n", [0, -1])
def test_top_trend_rejects_non_positive_n(monthly, organisation, n):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_trend(monthly, organisation, EMERGENCY_LEADERBOARD, n)


def test_code_missing_from_organisation_table_is_excluded_before_ranking(
    monthly, organisation
):
    filtered_df = organisation.filter("org_code <> 'C03'")
    assert [
        code
        for code, _ in collect_leaderboard(monthly, filtered_df, EMERGENCY_LEADERBOARD)
    ][::4] == ["H08", "G07"]


def test_top_trend_keeps_zeros_and_sorts_by_rank_and_period(monthly, organisation):
    rows = ranking.top_trend(monthly, organisation, LONG_WAIT_LEADERBOARD).collect()
    assert [row.twelve_plus for row in rows] == [
        0,
        1,
        8,
        7,
        2,
        0,
        5,
        5,
        0,
        3,
        3,
        0,
        2,
        1,
    ]


def test_lookup_by_name_resolves_duplicate_name_to_lowest_code(monthly, organisation):
    top_ranked_df = ranking.top_trend_by_name(
        monthly, organisation, EMERGENCY_LEADERBOARD
    ).filter("rank = 1")
    assert (
        collect_sorted_rows(top_ranked_df, "ranked_code", "org_code", "emergency_sum")
        == [("C03", "B02", 1)] * 3
    )


def test_organisation_trend_allows_incomplete_history(monthly):
    trend_df = series.organisation_trend(monthly, "D04", "twelve_plus")
    assert trend_df.collect() == [(1, "2020-12", 7), (2, "2021-01", 2)]


def test_emergency_sum_excludes_other_admissions(monthly):
    trend_df = series.organisation_trend(monthly, "G07", "emergency_sum")
    assert [row.emergency_sum for row in trend_df.collect()] == [4, 5, 6]


@pytest.mark.parametrize("code", ["a01", "A01 ", "ALPHA", "' OR 1 = 1 --"])
def test_organisation_trend_requires_exact_code_match(monthly, code):
    assert series.organisation_trend(monthly, code, "twelve_plus").isEmpty()
