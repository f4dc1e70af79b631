"""Separate like-for-like regional change from organisations joining, leaving or not reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    map_from_entries,
    product,
    struct,
    when,
)

from care_trends.operators.joins import lookup_join
from care_trends.operators.series import (
    select_indicators,
    join_directory,
    number_periods,
)
from care_trends.storage import checkpoint

_SUMS = ("total", "n_matched", "matched_before", "matched_now")


def compute_like_for_like(
    monthly_df: DataFrame, organisation_df: DataFrame
) -> DataFrame:
    """Decompose the change since the previous loaded period, per indicator, region and period.

    Codes with a value in both periods are matched; the others count as joined or left.
    ``chain_index`` is a chain-linked index with base 100. It is multiplied by the ratio of the
    matched sums when both are positive, and is unchanged otherwise.
    """
    periods_df = checkpoint(number_periods(monthly_df))
    indicators_df = join_directory(
        lookup_join(select_indicators(monthly_df), periods_df, ["period"]),
        organisation_df,
        "parent_org",
    )
    org_window = Window.partitionBy("org_code").orderBy("period_no")
    is_consecutive = lag("period_no").over(org_window) == col("period_no") - 1
    prev_values = when(
        is_consecutive, lag(struct("emergency_sum", "twelve_plus")).over(org_window)
    )
    sums_df = (
        indicators_df.withColumn("before", prev_values)
        .selectExpr(
            "parent_org",
            "period_no",
            """stack(2, 'emergency_sum', before.emergency_sum, emergency_sum,
                'twelve_plus', before.twelve_plus, twelve_plus) AS (indicator, earlier, now)""",
        )
        .groupBy("indicator", "parent_org", "period_no")
        .agg(
            expr("sum(now) AS total"),
            expr("count(now) FILTER (WHERE earlier IS NOT NULL) AS n_matched"),
            expr("sum(earlier) FILTER (WHERE now IS NOT NULL) AS matched_before"),
            expr("sum(now) FILTER (WHERE earlier IS NOT NULL) AS matched_now"),
        )
    )
    region_window = Window.partitionBy("indicator", "parent_org").orderBy("period_no")
    growth_factor = expr(
        "if(matched_before > 0 AND matched_now > 0, matched_now / matched_before, 1D)"
    )
    changes_df = _fill_missing_periods(sums_df, periods_df.count()).withColumns(
        {
            "joined_sum": col("total") - col("matched_now"),
            "left_sum": lag("total").over(region_window) - col("matched_before"),
            "chain_index": 100 * product(growth_factor).over(region_window),
        }
    )
    return lookup_join(
        changes_df.filter("period_no > 1"), periods_df, ["period_no"]
    ).select(
        "indicator",
        "parent_org",
        "period",
        *_SUMS[1:],
        "joined_sum",
        "left_sum",
        "chain_index",
    )


def _fill_missing_periods(sums_df: DataFrame, n_periods: int) -> DataFrame:
    """Return a row for every indicator, region and period, filling missing sums with zero."""
    sums_by_period = map_from_entries(collect_list(struct("period_no", struct(*_SUMS))))
    return (
        sums_df.groupBy("indicator", "parent_org")
        .agg(sums_by_period.alias("sums"))
        .selectExpr("*", f"explode(sequence(1, {n_periods:d})) AS period_no")
        .withColumns(
            {name: expr(f"coalesce(sums[period_no].{name}, 0)") for name in _SUMS}
        )
        .drop("sums")
    )
