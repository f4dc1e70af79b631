"""Test closed-form statistics against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest

from care_trends.operators.distribution import wait_concentration, rank_monthly_waits
from care_trends.operators.statistics import (
    indicator_correlation,
    detect_level_shifts,
    fit_linear_trends,
)
from tests.support import frame, month, report, collect_sorted_rows, series


def squared_error(values):
    mean = Fraction(sum(values), len(values))
    return sum((value - mean) ** 2 for value in values)


@pytest.mark.parametrize("scale", [1, 1_000_003, 10**12 + 39])
def test_level_shifts_minimise_squared_error_and_break_ties_by_earliest_period(
    spark, scale
):
    rng = random.Random(0)
    totals_by_code = {
        f"C{n:03d}": [scale * rng.choice([0, 0, 1]) for _ in range(rng.randint(11, 30))]
        for n in range(400)
    }
    expected = [
        (
            code,
            month(
                min(
                    split_points,
                    key=lambda k: squared_error(v[:k]) + squared_error(v[k:]),
                )
            ),
        )
        for code, v in totals_by_code.items()
        if (split_points := range(6, len(v) - 5))
    ]
    rows = [
        row
        for code in totals_by_code
        for row in series(code, "emergency_other", totals_by_code[code])
    ]
    shifts_df = detect_level_shifts(frame(spark, "monthly_data", rows))
    assert collect_sorted_rows(shifts_df, "org_code", "shift_period") == expected


def test_constant_series_has_zero_variance_regardless_of_partitioning(spark):
    rows = [
        report(
            month(index),
            str(level),
            emergency_type1=level * 1_000_000_007,
            twelve_plus=index,
        )
        for level in range(200)
        for index in range(40)
    ]
    monthly_df = frame(spark, "monthly_data", rows).repartition(3, "period")
    assert set(
        collect_sorted_rows(indicator_correlation(monthly_df), "correlation")
    ) == {(None,)}
    trends_df = fit_linear_trends(monthly_df).filter("indicator = 'emergency_sum'")
    assert set(collect_sorted_rows(trends_df, "slope", "r_squared")) == {(0, None)}


@pytest.fixture(scope="module")
def waits():
    rng = random.Random(0)
    return {
        "2021-01": [7],
        "2021-02": [5] * 10,
        "2021-03": [0, 0, 9, 1],
        "2021-04": [rng.randrange(10 ** rng.randrange(1, 16)) for _ in range(300)],
        "2021-05": [10**15 + rng.randrange(50) for _ in range(300)],
    }


def make_waits_df(spark, waits):
    rows = [
        report(p, str(n), twelve_plus=x)
        for p, xs in waits.items()
        for n, x in enumerate(xs)
    ]
    return frame(spark, "monthly_data", rows)


def test_wait_concentration_matches_reference_implementation(spark, waits):
    def min_count_for_share(values, percent):
        running_totals = accumulate(sorted(values, reverse=True))
        return next(
            n
            for n, total in enumerate(running_totals, 1)
            if 100 * total >= percent * sum(values)
        )

    def gini(values):
        return sum(abs(a - b) for a in values for b in values) / (
            2 * len(values) * sum(values)
        )

    assert collect_sorted_rows(wait_concentration(make_waits_df(spark, waits))) == [
        (
            p,
            len(v),
            sum(v),
            min_count_for_share(v, 50),
            min_count_for_share(v, 90),
            pytest.approx(gini(v), rel=1e-12, abs=0),
        )
        for p, v in waits.items()
    ]


def test_rank_is_one_plus_count_of_greater_values(spark, waits):
    expected = [
        (period, value, 1 + sum(other > value for other in values))
        for period, values in waits.items()
        for value in sorted(values)
        if value > 0
    ]
    assert (
        collect_sorted_rows(
            rank_monthly_waits(make_waits_df(spark, waits)),
            "period",
            "twelve_plus",
            "rank",
        )
        == expected
    )
