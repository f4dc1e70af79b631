"""Per-organisation time series statistics: correlation, slope, outliers and level shifts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    median,
    row_number,
    try_divide,
    var_pop,
    when,
)

from care_trends.functions.measures import snap_to_zero
from care_trends.operators.series import select_dated_indicators, select_indicators


def indicator_correlation(monthly: DataFrame) -> DataFrame:
    """Pearson correlation of admissions and 12-hour waits; null if either series is constant."""
    return (
        select_indicators(monthly)
        .filter("twelve_plus IS NOT NULL")
        .groupBy("org_code")
        .agg(
            count("*").alias("n_months"),
            snap_to_zero(_safe_corr("emergency_sum", "twelve_plus")).alias(
                "correlation"
            ),
        )
    )


def fit_linear_trends(monthly: DataFrame) -> DataFrame:
    """Return the least-squares monthly slope and R-squared per organisation and indicator."""
    points = (
        select_dated_indicators(monthly)
        .unpivot(
            ["org_code", "month"],
            ["emergency_sum", "twelve_plus"],
            "indicator",
            "figure",
        )
        .filter("figure IS NOT NULL")
    )
    ols_slope = try_divide(covar_pop("month", "figure"), var_pop("month"))
    slope = when(_is_non_constant("figure"), ols_slope).otherwise(0.0)
    return (
        points.groupBy("org_code", "indicator")
        .agg(
            count("*").alias("n_points"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(_safe_corr("month", "figure") ** 2).alias("r_squared"),
        )
        .filter("n_points >= 2")
    )


def find_outlier_months(
    monthly: DataFrame, min_months: int = 12, tolerance: float = 5
) -> DataFrame:
    """Find outliers in each organisation's admissions using the median absolute deviation (MAD).

    A month is an outlier if it is more than ``tolerance`` MADs from the organisation's median.
    """
    org_window = Window.partitionBy("org_code")
    abs_deviation = expr("abs(emergency_sum - median_emergency)")
    mad = col("median_deviation")
    return (
        select_indicators(monthly)
        .select(
            "org_code",
            "period",
            "emergency_sum",
            count("*").over(org_window).alias("n_months"),
            median("emergency_sum").over(org_window).alias("median_emergency"),
        )
        .filter(col("n_months") >= min_months)
        .withColumn("median_deviation", median(abs_deviation).over(org_window))
        .filter((mad > 0) & (abs_deviation > tolerance * mad))
        .withColumn(
            "direction", expr("if(emergency_sum > median_emergency, 'high', 'low')")
        )
        .drop("n_months")
    )


def detect_level_shifts(monthly: DataFrame, min_segment_length: int = 6) -> DataFrame:
    """Find the change point in each series that minimises the within-segment squared error.

    Splitting ``n`` values with sum ``S`` after the first ``k``, with sum ``s``, reduces the squared
    error by ``(n*s - k*S)**2 / (n*k*(n - k))``, so cumulative sums score every split in one pass.
    Ties resolve to the earliest split.
    """
    org_window = Window.partitionBy("org_code").orderBy("period")
    preceding_window = org_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = org_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = (
        select_indicators(monthly)
        .select(
            "org_code",
            "period",
            count("*").over(preceding_window).alias("k"),
            F.sum("emergency_sum").over(preceding_window).alias("head"),
            count("*").over(full_window).alias("n"),
            F.sum("emergency_sum").over(full_window).alias("total"),
        )
        .filter(f"k >= {min_segment_length:d} AND n - k >= {min_segment_length:d}")
    )
    # The integer quotient and remainder are exact, so rounding cannot break ties between splits.
    # Fall back to floating point on integer overflow.
    contrast = "try_subtract(try_multiply(n, head), try_multiply(k, total))"
    scored_splits = candidate_splits.selectExpr(
        "*", f"try_multiply({contrast}, {contrast}) AS square", "k * (n - k) AS weight"
    ).selectExpr(
        "*",
        """coalesce(square DIV weight + square % weight / weight,
                    pow(double(n) * head - double(k) * total, 2) / weight) AS gain""",
    )
    rank_window = Window.partitionBy("org_code").orderBy(desc("gain"), "k")
    return (
        scored_splits.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr(
            "org_code",
            "period AS shift_period",
            "head / k AS mean_before",
            "(total - head) / (n - k) AS mean_after",
        )
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but null for a constant series, on which ``corr`` fails in ANSI mode."""
    correlation = expr(
        f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    )
    return when(_is_non_constant(x) & _is_non_constant(y), correlation)


def _is_non_constant(column: str) -> Column:
    """Check whether a column has more than one distinct value.

    Comparing min and max is exact, whereas the variance of a constant column can exceed 0 through
    rounding when partial aggregates are merged.
    """
    return F.min(column) < F.max(column)
