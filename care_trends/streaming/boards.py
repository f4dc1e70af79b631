"""Top-five leaderboards, updated incrementally from rows that may arrive out of order."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from care_trends.functions.measures import HAS_LONG_WAIT
from care_trends.operators.cohorts import (
    EMERGENCY_LEADERBOARD,
    LONG_WAIT_LEADERBOARD,
    count_periods,
    filter_by_period_count,
)
from care_trends.operators.ranking import top_ranked
from care_trends.operators.series import select_indicators, join_directory
from care_trends.schema import MONTHLY_DATA
from care_trends.storage import Folder, checkpoint
from care_trends.streaming.runner import FileStreamSource, maintain_summary


def maintain_leaderboards(
    feed: FileStreamSource, organisation: DataFrame, work: Folder
) -> DataFrame:
    """Publish both top-five leaderboards to ``work/boards`` from a stream of monthly rows.

    The stream keeps running aggregates per org code and per period. Eligibility is recomputed from
    them on each publish, so a new period can disqualify a code and a late row can restore it.
    """
    # Both grouping keys share one aggregation, so a snapshot reflects the same micro-batch for both.
    stacked_df = select_indicators(feed.stream(MONTHLY_DATA)).selectExpr(
        "stack(2, org_code, NULL, NULL, period) AS (org_code, period)",
        "emergency_sum",
        "twelve_plus",
    )
    return maintain_summary(
        stacked_df.groupBy("org_code", "period"),
        {
            "n_reports": count("*"),
            "n_with_waits": count_if(expr(HAS_LONG_WAIT)),
            "emergency_sum": F.sum("emergency_sum"),
            "twelve_plus": F.max("twelve_plus"),
        },
        partial(_build_leaderboards, organisation),
        feed,
        work / "progress",
        work / "boards",
    )


def _build_leaderboards(organisation: DataFrame, tallies: DataFrame) -> DataFrame:
    tallies = checkpoint(tallies)
    leaderboards = []
    for leaderboard, count_col in (
        (EMERGENCY_LEADERBOARD, "n_reports"),
        (LONG_WAIT_LEADERBOARD, "n_with_waits"),
    ):
        counts_df = tallies.filter(f"{count_col} > 0").selectExpr(
            "org_code",
            "period",
            f"{count_col} AS n_rows",
            f"{leaderboard.indicator} AS score",
        )
        eligible_df = filter_by_period_count(counts_df, count_periods(counts_df))
        ranked_df = top_ranked(join_directory(eligible_df, organisation, "org_name"))
        leaderboards.append(
            ranked_df.selectExpr(
                f"'{leaderboard.name}' AS board",
                "rank",
                "org_code",
                "org_name",
                "score",
            )
        )
    return reduce(DataFrame.unionByName, leaderboards)
