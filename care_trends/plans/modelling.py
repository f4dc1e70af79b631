"""Forecasting, imputation, clustering and merger detection on the stored monthly data."""

from pyspark.sql import DataFrame, SparkSession

from care_trends.models import forecast, mergers, wait_risk
from care_trends.models.backtest import save_backtest
from care_trends.models.imputation import impute_missing_months
from care_trends.models.peer_groups import assign_peer_groups
from care_trends.models.similar_trends import find_similar_trends
from care_trends.sources.tables import TableReader
from care_trends.storage import resolve_output_folder


def emergency_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the forecast on the last six periods and save its error against a baseline."""
    backtest_df = forecast.backtest_forecast(TableReader(spark, data_dir).monthly)
    return save_backtest(
        backtest_df, forecast.forecast_errors(), resolve_output_folder(spark, output)
    )


def emergency_outlook(
    spark: SparkSession, data_dir: str, n_months: int = 6
) -> DataFrame:
    """Forecast each active organisation's admissions for the next ``n_months`` months."""
    return forecast.forecast_ahead(TableReader(spark, data_dir).monthly, n_months)


def long_wait_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the probability of 12-hour waits on the last six periods and save its error."""
    backtest_df = wait_risk.backtest_wait_risk(TableReader(spark, data_dir).monthly)
    return save_backtest(
        backtest_df,
        wait_risk.risk_squared_errors(),
        resolve_output_folder(spark, output),
    )


def estimate_missing_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute admissions for missing months from each organisation's size and each month's level."""
    return impute_missing_months(TableReader(spark, data_dir).monthly)


def peer_groups(spark: SparkSession, data_dir: str, n_groups: int = 6) -> DataFrame:
    """Cluster organisations by size and case mix for like-for-like comparisons."""
    return assign_peer_groups(TableReader(spark, data_dir).monthly, n_groups)


def similar_trend_peers(
    spark: SparkSession, data_dir: str, n_peers: int = 5
) -> DataFrame:
    """For each complete reporter, find the peers with the most similar admissions trends."""
    return find_similar_trends(TableReader(spark, data_dir).monthly, n_peers)


def merger_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation that stopped reporting and its successor, if any."""
    tables = TableReader(spark, data_dir)
    return mergers.find_successors(tables.monthly, tables.organisation)


def trends_across_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate both indicators on current organisation boundaries.

    This prevents a merger from appearing as growth.
    """
    successors_df = merger_detection(spark, data_dir)
    return mergers.series_across_mergers(
        TableReader(spark, data_dir).monthly, successors_df
    )
