"""Monthly distribution statistics for 12-hour waits across organisations.

A single month can hold a third of all rows, so ranks and shares are computed from a histogram
to avoid sorting a whole month in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lag,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from care_trends.operators.joins import lookup_join
from care_trends.operators.series import filter_long_waits
from care_trends.storage import checkpoint

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

_BANDS_PER_DOUBLING = 256


def build_wait_histogram(df: DataFrame) -> DataFrame:
    """Count the rows (``n``) for each period and non-negative ``twelve_plus`` value.

    ``n_above`` and ``sum_above`` are the count and sum of the period's higher values. The result
    also includes the period's ``period_no``, ``n_all`` and ``sum_all``. Running totals are computed
    within narrow logarithmic bands and then across bands. There are at most 16,129 bands per period
    for 64-bit values, so this scales even if every value is distinct.
    """
    value_counts_df = (
        df.groupBy("period", "twelve_plus")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            "n * twelve_plus AS waits",
            f"floor(log2(twelve_plus + 1D) * {_BANDS_PER_DOUBLING}) AS band",
        )
    )
    band_window_sql = "OVER (PARTITION BY period ORDER BY band DESC)"
    band_totals_df = (
        value_counts_df.groupBy("period", "band")
        .agg(F.sum("n").alias("n"), F.sum("waits").alias("waits"))
        .selectExpr(
            "period",
            "band",
            "dense_rank() OVER (ORDER BY period) AS period_no",
            f"sum(n) {band_window_sql} - n AS n_above_band",
            f"sum(waits) {band_window_sql} - waits AS sum_above_band",
            "sum(n) OVER (PARTITION BY period) AS n_all",
            "sum(waits) OVER (PARTITION BY period) AS sum_all",
        )
    )
    value_window_sql = "OVER (PARTITION BY period, band ORDER BY twelve_plus DESC)"
    return value_counts_df.join(band_totals_df, ["period", "band"]).selectExpr(
        "period",
        "twelve_plus",
        "n",
        f"n_above_band + sum(n) {value_window_sql} - n AS n_above",
        f"sum_above_band + sum(waits) {value_window_sql} - waits AS sum_above",
        "period_no",
        "n_all",
        "sum_all",
    )


def rank_monthly_waits(monthly_df: DataFrame) -> DataFrame:
    """Rank organisations by 12-hour waits per month, with the change from the previous period."""
    # Include unranked rows as zeros so that a month without waits still gets a period number.
    clamped_df = monthly_df.selectExpr(
        "period", "greatest(twelve_plus, 0) AS twelve_plus"
    )
    ranks_df = build_wait_histogram(clamped_df).selectExpr(
        "period", "twelve_plus", "period_no", "n_above + 1 AS rank"
    )
    waits_df = filter_long_waits(monthly_df).select("period", "org_code", "twelve_plus")
    org_window = Window.partitionBy("org_code").orderBy("period_no")
    is_consecutive = lag("period_no").over(org_window) == col("period_no") - 1
    return (
        lookup_join(waits_df, checkpoint(ranks_df), ["period", "twelve_plus"])
        .withColumn("previous_rank", when(is_consecutive, lag("rank").over(org_window)))
        .withColumn("places_risen", expr("previous_rank - rank"))
        .drop("period_no")
    )


def wait_concentration(monthly_df: DataFrame) -> DataFrame:
    """Compute each month's Gini coefficient and fewest organisations for 50% and 90% of waits."""
    histogram_df = build_wait_histogram(monthly_df.filter("twelve_plus >= 0")).filter(
        "sum_all > 0"
    )
    # Sum of pairwise differences: add each value once per lower row, subtract once per higher row.
    gini_numerator_sql = (
        "sum(CAST(n * twelve_plus AS DECIMAL(19, 0)) * (n_all - n - 2 * n_above))"
    )
    return (
        histogram_df.groupBy("period", "n_all", "sum_all")
        .agg(
            _min_rows_for_share(50).alias("n_for_half"),
            _min_rows_for_share(90).alias("n_for_ninety"),
            expr(f"double({gini_numerator_sql}) / (double(n_all) * sum_all) AS gini"),
        )
        .withColumnsRenamed({"n_all": "n_organisations", "sum_all": "twelve_plus_sum"})
    )


def wait_percentiles(
    monthly_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of positive waits per month and overall (null period)."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        filter_long_waits(monthly_df)
        .rollup("period")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("twelve_plus", fractions, _PERCENTILE_ACCURACY).alias(
                "bands"
            ),
        )
    )
    return quantiles_df.select(
        "*", posexplode("bands").alias("index", "twelve_plus")
    ).select(
        "period",
        get(lit(list(percentiles)), "index").alias("percentile"),
        "n_values",
        "twelve_plus",
    )


def _min_rows_for_share(percent: int) -> Column:
    """Count the top rows needed to reach ``percent`` of the sum, using exact arithmetic."""
    target_sql = f"bigint(ceil(CAST(sum_all AS DECIMAL(19, 0)) * {percent} * 0.01))"
    rows_needed_sql = f"least(n, ({target_sql} - sum_above - 1) DIV twelve_plus + 1)"
    return expr(f"sum(if(sum_above < {target_sql}, {rows_needed_sql}, 0))")
