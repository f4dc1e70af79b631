"""Eligibility and scoring rules for the top-five reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from care_trends.functions.measures import HAS_LONG_WAIT
from care_trends.operators.series import (
    select_indicators,
    join_directory,
    filter_long_waits,
)


@dataclass(frozen=True)
class Leaderboard:
    """The eligibility and scoring rules for a ranking.

    A row qualifies if it matches ``counts_if``. An organisation is eligible if it has a qualifying
    row in every period that contains one, and is scored by aggregating ``indicator`` over those rows.
    """

    name: str
    indicator: str
    counts_if: str
    aggregate: Callable[[str], Column]

    def counted_rows(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.counts_if)

    def score(self) -> Column:
        return self.aggregate(self.indicator).alias("score")


# Ranks by all-time total. Every row qualifies, even if all its measures are null.
EMERGENCY_LEADERBOARD = Leaderboard("top_emergency", "emergency_sum", "true", F.sum)

# Ranks by peak monthly value. Months with no long waits anywhere do not affect eligibility.
LONG_WAIT_LEADERBOARD = Leaderboard(
    "top_long_wait", "twelve_plus", HAS_LONG_WAIT, F.max
)

LEADERBOARDS = (EMERGENCY_LEADERBOARD, LONG_WAIT_LEADERBOARD)


def count_periods(rows: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct periods."""
    return rows.agg(count_distinct("period").alias("n_periods"))


def rows_per_organisation(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_rows`` and any additional ``aggregates`` for each code."""
    return rows.groupBy("org_code").agg(count("*").alias("n_rows"), *aggregates)


def filter_by_period_count(counts: DataFrame, n_periods: DataFrame) -> DataFrame:
    """Keep the codes whose ``n_rows`` equals the result of :func:`count_periods`."""
    return counts.filter(col("n_rows") == n_periods.scalar())


def aggregate_complete_reporters(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` for the codes that appear in every period of ``rows``."""
    return filter_by_period_count(
        rows_per_organisation(rows, *aggregates), count_periods(rows)
    )


def score_eligible_codes(monthly: DataFrame, leaderboard: Leaderboard) -> DataFrame:
    """Return ``org_code`` and ``score`` for every eligible code, even if not in the directory."""
    qualifying_rows = leaderboard.counted_rows(select_indicators(monthly))
    return aggregate_complete_reporters(qualifying_rows, leaderboard.score()).drop(
        "n_rows"
    )


def get_cohort(
    monthly: DataFrame, organisation: DataFrame, leaderboard: Leaderboard
) -> DataFrame:
    """Return the eligible organisations in the directory, with their score, parent and name."""
    return join_directory(
        score_eligible_codes(monthly, leaderboard),
        organisation,
        "parent_org",
        "org_name",
    )


def get_cohort_series(
    monthly: DataFrame, organisation: DataFrame, leaderboard: Leaderboard
) -> DataFrame:
    """Return all rows of each cohort member, qualifying or not, with its name."""
    return join_directory(
        select_indicators(monthly),
        get_cohort(monthly, organisation, leaderboard),
        "org_name",
    )


def collect_cohort_points(
    monthly: DataFrame, organisation: DataFrame, leaderboard: Leaderboard
) -> DataFrame:
    """Return one row per cohort member, with its full series as (period, figure) structs in ``points``."""
    rows = select_indicators(monthly)
    org_series = rows.groupBy("org_code").agg(
        expr(f"count_if({leaderboard.counts_if}) AS n_rows"),
        expr(
            f"sort_array(collect_list(struct(period, {leaderboard.indicator} AS figure))) AS points"
        ),
    )
    n_periods = count_periods(leaderboard.counted_rows(rows))
    eligible = filter_by_period_count(org_series.filter("n_rows > 0"), n_periods)
    return join_directory(eligible, organisation, "org_name")


def count_codes_per_name(cohort: DataFrame) -> DataFrame:
    """Return the number of codes and the lowest code for each name, including null."""
    return cohort.groupBy("org_name").agg(
        count("*").alias("n_codes"), F.min("org_code").alias("first_code")
    )


def get_cohort_membership(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Return the eligibility flags and scores of every reporting code for both leaderboards."""
    org_stats = rows_per_organisation(
        select_indicators(monthly),
        expr(f"count_if({HAS_LONG_WAIT}) AS n_wait_periods"),
        F.sum("emergency_sum").alias("emergency_sum"),
        F.max("twelve_plus").alias("peak_wait"),
    )
    directory = organisation.selectExpr("org_code", "true AS is_listed")
    org_wait_periods = col("n_wait_periods")
    total_wait_periods = count_periods(filter_long_waits(monthly)).scalar()
    return org_stats.join(directory, "org_code", "left").select(
        "org_code",
        col("n_rows").alias("n_periods"),
        org_wait_periods,
        (col("n_rows") == count_periods(monthly).scalar()).alias("is_complete"),
        ((org_wait_periods > 0) & (org_wait_periods == total_wait_periods)).alias(
            "is_persistent"
        ),
        expr("coalesce(is_listed, false) AS is_listed"),
        "emergency_sum",
        "peak_wait",
    )
