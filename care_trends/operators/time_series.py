"""Per-organisation time series operations. Each function shuffles the rows once, by org code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    row_number,
    sequence,
)

from care_trends.functions.measures import share
from care_trends.functions.periods import period_from_month_number
from care_trends.operators.joins import lookup_join
from care_trends.operators.series import (
    select_dated_indicators,
    filter_long_waits,
    number_periods,
)
from care_trends.storage import checkpoint


def forward_fill(monthly: DataFrame) -> DataFrame:
    """Forward-fill missing calendar months between each organisation's first and last report."""
    month = col("month")
    next_report_month = lead(month).over(Window.partitionBy("org_code").orderBy(month))
    return (
        select_dated_indicators(monthly)
        .withColumn("holds_until", coalesce(next_report_month - 1, month))
        .withColumn("covered", explode(sequence(month, "holds_until")))
        .select(
            "org_code",
            period_from_month_number(col("covered")).alias("period"),
            (col("covered") == month).alias("is_reported"),
            col("period").alias("source_period"),
            "twelve_plus",
            "emergency_sum",
        )
    )


def year_on_year(monthly: DataFrame) -> DataFrame:
    """Compare both indicators with the same month of the previous year, where it was reported."""
    over_clause = "OVER (PARTITION BY org_code, month % 12 ORDER BY month)"
    lagged = select_dated_indicators(monthly).selectExpr(
        "*",
        f"lag(month) {over_clause} AS earlier_month",
        f"lag(emergency_sum) {over_clause} AS earlier_sum",
        f"lag(twelve_plus) {over_clause} AS earlier_waits",
    )
    change = expr("emergency_sum - earlier_sum")
    return lagged.filter("month - earlier_month = 12").select(
        "org_code",
        "period",
        "emergency_sum",
        change.alias("emergency_change"),
        share(change, col("earlier_sum")).alias("emergency_growth"),
        "twelve_plus",
        expr("twelve_plus - earlier_waits AS twelve_plus_change"),
    )


def rolling_totals(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Compute rolling totals over ``months`` calendar months. Gaps do not extend the window."""
    rolling_window = (
        Window.partitionBy("org_code").orderBy("month").rangeBetween(1 - months, 0)
    )
    totals = select_dated_indicators(monthly).select(
        "org_code",
        "period",
        count("*").over(rolling_window).cast("int").alias("n_months"),
        F.sum("emergency_sum").over(rolling_window).alias("emergency_sum"),
        F.sum("twelve_plus").over(rolling_window).alias("twelve_plus_sum"),
        F.max("twelve_plus").over(rolling_window).alias("peak_wait"),
    )
    return totals.selectExpr(
        "org_code",
        "period",
        "n_months",
        "emergency_sum",
        "emergency_sum / n_months AS emergency_mean",
        "twelve_plus_sum",
        "peak_wait",
    )


def find_wait_streaks(monthly: DataFrame) -> DataFrame:
    """Find each organisation's streaks of consecutive months with 12-hour waits.

    Months in which no organisation had such waits are skipped and do not break a streak.
    """
    waits = filter_long_waits(monthly).select("org_code", "period", "twelve_plus")
    periods = number_periods(waits).selectExpr(
        "*", "lead(period) OVER (ORDER BY period) IS NULL AS is_latest"
    )
    # Gaps and islands: the period number minus the row number is constant within a streak.
    org_row_number = row_number().over(
        Window.partitionBy("org_code").orderBy("period_no")
    )
    return (
        lookup_join(waits, checkpoint(periods), ["period"])
        .withColumn("run", col("period_no") - org_row_number)
        .groupBy("org_code", "run")
        .agg(
            F.min("period").alias("from_period"),
            F.max("period").alias("to_period"),
            count("*").cast("int").alias("n_periods"),
            F.sum("twelve_plus").alias("twelve_plus_sum"),
            F.max("twelve_plus").alias("peak_wait"),
            bool_or("is_latest").alias("is_ongoing"),
        )
        .drop("run")
    )


def seasonal_indexes(monthly: DataFrame) -> DataFrame:
    """Divide each calendar month's mean emergency admissions by the organisation's overall mean."""
    months = [f"{number:02d}" for number in range(1, 13)]
    means = (
        select_dated_indicators(monthly)
        .withColumn("month_of_year", col("month") % 12 + 1)
        .groupBy("org_code")
        .agg(
            avg("emergency_sum").alias("mean_emergency"),
            *(
                expr(
                    f"avg(emergency_sum) FILTER (WHERE month_of_year = {month}) AS mean_{month}"
                )
                for month in months
            ),
        )
    )
    return means.filter("mean_emergency > 0").selectExpr(
        "org_code",
        "mean_emergency",
        *(f"mean_{month} / mean_emergency AS index_{month}" for month in months),
    )
