"""Top-n reports by descending score. Ties are broken by lowest code and never add extra ranks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, posexplode, row_number

from care_trends.functions.measures import measure_name
from care_trends.operators.cohorts import (
    LEADERBOARDS,
    Leaderboard,
    get_cohort,
    aggregate_complete_reporters,
)
from care_trends.operators.joins import join_with_key_pushdown, lookup_join
from care_trends.operators.series import select_indicators, join_directory
from care_trends.schema import MEASURES
from care_trends.storage import checkpoint

TOP_N = 5

_RANKS_PER_PARTITION = 1000


def top_ranked(scores_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. The limit is applied before the window."""
    top_df = scores_df.orderBy(*_score_ordering()).limit(_validate_top_n(n))
    return top_df.select(
        row_number().over(Window.orderBy(*_score_ordering())).alias("rank"), "*"
    )


def top_ranked_within(
    scores_df: DataFrame, group_cols: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` rows per group. Each task shuffles only its local top ``n`` of each."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_score_ordering())
    )
    return scores_df.withColumn("rank", rank).filter(col("rank") <= _validate_top_n(n))


def top_trend(
    monthly_df: DataFrame,
    organisation_df: DataFrame,
    leaderboard: Leaderboard,
    n: int = TOP_N,
) -> DataFrame:
    """Return the full monthly series of a leaderboard's top ``n``, ordered by rank and period."""
    leaders_df = top_ranked(get_cohort(monthly_df, organisation_df, leaderboard), n)
    return _get_leader_series(
        leaders_df.select("rank", "org_code", "org_name"), monthly_df, leaderboard, n
    )


def top_trend_by_name(
    monthly_df: DataFrame,
    organisation_df: DataFrame,
    leaderboard: Leaderboard,
    n: int = TOP_N,
) -> DataFrame:
    """Like :func:`top_trend`, but each rank shows the cohort's lowest code with the same name.

    This reproduces charts that were keyed by name. ``ranked_code`` differs from ``org_code``
    wherever such a chart showed the values of another organisation with the same name.
    """
    cohort_df = get_cohort(monthly_df, organisation_df, leaderboard)
    leaders_df = top_ranked(cohort_df, n).selectExpr(
        "rank", "org_code AS ranked_code", "org_name AS ranked_name"
    )
    min_codes_df = cohort_df.groupBy("org_name").agg(
        F.min("org_code").alias("org_code")
    )
    resolved_df = leaders_df.join(
        min_codes_df, expr("org_name <=> ranked_name")
    ).select("rank", "ranked_code", "org_code", "org_name")
    return _get_leader_series(resolved_df, monthly_df, leaderboard, n)


def top_trends_per_parent(
    monthly_df: DataFrame, organisation_df: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return both leaderboards' series per region. Eligibility is based on the national periods."""
    cohorts_df = reduce(
        DataFrame.unionByName,
        (
            get_cohort(monthly_df, organisation_df, board).withColumn(
                "report", lit(board.name)
            )
            for board in LEADERBOARDS
        ),
    )
    leaders_df = top_ranked_within(cohorts_df, ["report", "parent_org"], n).drop(
        "score"
    )
    when_clauses = " ".join(
        f"WHEN '{board.name}' THEN {board.indicator}" for board in LEADERBOARDS
    )
    return lookup_join(
        select_indicators(monthly_df), checkpoint(leaders_df), ["org_code"]
    ).selectExpr(
        "report",
        "parent_org",
        "rank",
        "org_code",
        "org_name",
        "period",
        f"CASE report {when_clauses} END AS figure",
    )


def top_per_measure(
    monthly_df: DataFrame, organisation_df: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` complete reporters per measure, by all-time total and by peak month."""
    # Encode each (measure, basis) pair as an integer to keep the many exploded rows narrow.
    aggregates_sql = ", ".join(
        f"sum({measure}), max({measure})" for measure in MEASURES
    )
    scores_df = (
        join_directory(
            aggregate_complete_reporters(
                monthly_df, expr(f"array({aggregates_sql}) AS scores")
            ),
            organisation_df,
        )
        .select("org_code", posexplode("scores").alias("contest", "score"))
        .filter("score IS NOT NULL")
    )
    leaders_df = top_ranked_within(scores_df, ["contest"], n)
    return join_directory(leaders_df, organisation_df, "org_name").select(
        measure_name(expr("contest DIV 2")).alias("measure"),
        expr("if(contest % 2 = 0, 'total', 'peak') AS basis"),
        "rank",
        "org_code",
        "org_name",
        "score",
    )


def _score_ordering() -> list[Column]:
    return [desc("score"), asc("org_code")]


def _get_leader_series(
    leaders_df: DataFrame, monthly_df: DataFrame, leaderboard: Leaderboard, n: int
) -> DataFrame:
    """Return the leaders' monthly rows, ordered by rank and period.

    The rank range is known, so partitioning by rank avoids the sampling pass of a global sort.
    """
    partition_id = expr(f"int(rank DIV {_RANKS_PER_PARTITION})")
    return (
        join_with_key_pushdown(select_indicators(monthly_df), leaders_df, "org_code")
        .select(*leaders_df.columns, "period", leaderboard.indicator)
        .repartitionById(n // _RANKS_PER_PARTITION + 1, partition_id)
        .sortWithinPartitions("rank", "period")
    )


def _validate_top_n(n: int) -> int:
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    return n
