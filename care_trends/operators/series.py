"""Select the two monthly indicators and reshape their time series for output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_entries, row_number

from care_trends.functions.measures import HAS_LONG_WAIT, emergency_total
from care_trends.functions.periods import is_valid_period, month_number


def select_indicators(monthly_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key columns, ``emergency_sum``, ``twelve_plus`` and any ``extra_cols``."""
    return monthly_df.select(
        "period",
        "org_code",
        emergency_total().alias("emergency_sum"),
        "twelve_plus",
        *extra_cols
    )


def select_dated_indicators(monthly_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Like :func:`select_indicators`, but drop invalid periods and add a numeric ``month``."""
    indicators_df = select_indicators(
        monthly_df.filter(is_valid_period("period")), *extra_cols
    )
    return indicators_df.withColumn("month", month_number("period"))


def filter_long_waits(monthly_df: DataFrame) -> DataFrame:
    """Return the rows with at least one 12-hour wait."""
    return monthly_df.filter(HAS_LONG_WAIT)


def filter_by_org_code(monthly_df: DataFrame, org_code: str) -> DataFrame:
    """Return the rows that exactly match ``org_code``."""
    return monthly_df.filter(col("org_code") == lit(org_code))


def join_directory(
    df: DataFrame, organisation_df: DataFrame, *label_cols: str
) -> DataFrame:
    """Inner join to the organisation directory on ``org_code``, adding ``label_cols``."""
    return df.join(organisation_df.select("org_code", *label_cols), "org_code")


def number_periods(df: DataFrame) -> DataFrame:
    """Return the distinct periods with a 1-based ``period_no`` in lexicographic order."""
    periods_df = df.select("period").distinct()
    return periods_df.withColumn(
        "period_no", row_number().over(Window.orderBy("period"))
    )


def organisation_trend(
    monthly_df: DataFrame, org_code: str, indicator: str
) -> DataFrame:
    """Return one organisation's ``indicator`` series in period order.

    Missing periods are not filled, and an unknown code returns no rows.
    """
    position = row_number().over(Window.partitionBy("org_code").orderBy("period"))
    indicators_df = select_indicators(filter_by_org_code(monthly_df, org_code))
    return indicators_df.select(
        position.alias("position"), "period", indicator
    ).orderBy("position")


def points_to_maps(series_df: DataFrame) -> DataFrame:
    """Convert each organisation's ``points`` to ``figures``, a map from period to value."""
    return series_df.select(
        "org_code", "org_name", map_from_entries("points").alias("figures")
    )


def points_to_arrays(series_df: DataFrame) -> DataFrame:
    """Convert each organisation's ``points`` to parallel ``periods`` and ``figures`` arrays."""
    return series_df.selectExpr(
        "org_code", "org_name", "points.period AS periods", "points.figure AS figures"
    )
