"""Analytical queries on the stored tables: data quality, time series and distributions."""

from pyspark.sql import DataFrame, SparkSession

from care_trends.operators import (
    breakdowns,
    distribution,
    statistics,
    store_checks,
    time_series,
)
from care_trends.operators.like_for_like import compute_like_for_like
from care_trends.sources.outputs import publish
from care_trends.sources.tables import TableReader
from care_trends.storage import resolve_output_folder


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate unenforced constraints or contain invalid values."""
    tables = TableReader(spark, data_dir)
    return store_checks.check_integrity(tables.monthly, tables.organisation)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national monthly totals and completeness for each measure."""
    return store_checks.profile_measures(TableReader(spark, data_dir).monthly)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months that exclude organisations from the top-five admissions report."""
    return store_checks.find_reporting_gaps(TableReader(spark, data_dir).monthly)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations per month that report, start, stop, skip it or have no gaps to date."""
    return store_checks.coverage_by_period(TableReader(spark, data_dir).monthly)


def split_by_department(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the monthly table to one row per department type and write the result."""
    long_table = breakdowns.unpivot_by_department(TableReader(spark, data_dir).monthly)
    return publish(long_table, resolve_output_folder(spark, output))


def parent_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and 12-hour waits by region and month, with subtotals."""
    tables = TableReader(spark, data_dir)
    return breakdowns.regional_totals(tables.monthly, tables.organisation)


def four_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organisation's yearly four-hour performance with its region's."""
    tables = TableReader(spark, data_dir)
    return breakdowns.four_hour_shares(tables.monthly, tables.organisation)


def approx_long_wait_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organisations with 12-hour waits per region over a rolling 12 months."""
    tables = TableReader(spark, data_dir)
    return breakdowns.approx_long_wait_org_counts(tables.monthly, tables.organisation)


def monthly_wait_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by 12-hour waits each month, with their change in rank."""
    return distribution.rank_monthly_waits(TableReader(spark, data_dir).monthly)


def long_wait_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's 12-hour waits are across organisations."""
    return distribution.wait_concentration(TableReader(spark, data_dir).monthly)


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of 12-hour waits, for benchmarking an organisation's trend."""
    return distribution.wait_percentiles(TableReader(spark, data_dir).monthly)


def dense_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled monthly series for every organisation."""
    return time_series.forward_fill(TableReader(spark, data_dir).monthly)


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report with the same month a year earlier."""
    return time_series.year_on_year(TableReader(spark, data_dir).monthly)


def rolling_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's rolling totals over the last 12 calendar months."""
    return time_series.rolling_totals(TableReader(spark, data_dir).monthly)


def long_wait_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each organisation's streaks of consecutive months with 12-hour waits."""
    return time_series.find_wait_streaks(TableReader(spark, data_dir).monthly)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's seasonal admissions indexes, one column per calendar month."""
    return time_series.seasonal_indexes(TableReader(spark, data_dir).monthly)


def wait_admission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between 12-hour waits and admissions for each organisation."""
    return statistics.indicator_correlation(TableReader(spark, data_dir).monthly)


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends to both indicators to show where they are growing fastest."""
    return statistics.fit_linear_trends(TableReader(spark, data_dir).monthly)


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which admissions are outliers relative to the organisation's median."""
    return statistics.find_outlier_months(TableReader(spark, data_dir).monthly)


def emergency_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest level shift in each organisation's admissions."""
    return statistics.detect_level_shifts(TableReader(spark, data_dir).monthly)


def like_for_like_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked index per region from organisations reporting in adjacent months."""
    tables = TableReader(spark, data_dir)
    return compute_like_for_like(tables.monthly, tables.organisation)
