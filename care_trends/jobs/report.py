"""Reporting jobs, and the end-to-end monthly pipeline from release folder to saved reports."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from care_trends.jobs.load import load_due_releases
from care_trends.operators.cohorts import LEADERBOARDS, Leaderboard
from care_trends.operators.ranking import top_trend
from care_trends.operators.requests import (
    join_requests_to_series,
    validate_request_codes,
)
from care_trends.operators.series import select_indicators, filter_by_org_code
from care_trends.session import run_concurrently
from care_trends.sources.outputs import publish
from care_trends.sources.release_folder import ReleaseFolder
from care_trends.sources.store import Store
from care_trends.storage import Folder, checkpoint

logger = logging.getLogger(__name__)

ORGANISATION_REPORTS = {
    "org_emergency": "emergency_sum",
    "org_long_wait": "twelve_plus",
}


def load_folder(
    spark: SparkSession,
    release_folder: str,
    database: str,
    run_date: date,
    location: str | None = None,
) -> Store:
    """Load the CSV releases due on ``run_date`` into ``database``, creating it if needed."""
    store = Store.open(spark, database, location)
    load_due_releases(store, ReleaseFolder(Folder(spark, release_folder)), run_date)
    return store


def load_folder_and_report(
    spark: SparkSession,
    release_folder: str,
    database: str,
    run_date: date,
    org_code: str,
    location: str | None = None,
) -> DataFrame:
    """Run :func:`load_folder`, then :func:`save_trend_reports` on the loaded tables."""
    store = load_folder(spark, release_folder, database, run_date, location)
    return save_trend_reports(store, org_code)


def save_trend_reports(store: Store, org_code: str | None = None) -> DataFrame:
    """Save both top-five trends and both trends of ``org_code``, and return the saved rows."""
    monthly = store.monthly
    organisation = store.organisation

    def save_report(name: str, series: DataFrame, indicator: str) -> DataFrame:
        report_df = series.selectExpr(
            f"'{name}' AS report",
            "rank",
            "org_code",
            "org_name",
            "period",
            f"{indicator} AS figure",
        )
        return publish(report_df, store.reports / name)

    def save_leaderboard(board: Leaderboard) -> DataFrame:
        return save_report(
            board.name, top_trend(monthly, organisation, board), board.indicator
        )

    jobs = [partial(save_leaderboard, board) for board in LEADERBOARDS]
    if org_code is not None:
        org_series = (
            select_indicators(filter_by_org_code(monthly, org_code))
            .join(filter_by_org_code(organisation, org_code), "org_code", "left")
            .withColumn("rank", lit(None).cast("int"))
        )
        jobs += [
            partial(save_report, name, org_series, col)
            for name, col in ORGANISATION_REPORTS.items()
        ]
    return reduce(DataFrame.unionByName, run_concurrently(*jobs))


def save_request_results(
    request_log: DataFrame, monthly: DataFrame, organisation: DataFrame, folder: Folder
) -> DataFrame:
    """Write results for valid requests to ``answers`` and unknown-code requests to ``refused``."""
    validated = checkpoint(validate_request_codes(request_log, organisation))
    rejected = publish(
        validated.filter("NOT is_valid").drop("is_valid"), folder / "refused"
    )
    logger.info("refused %d requests for an unknown code", rejected.count())
    accepted = validated.filter("is_valid").drop("is_valid")
    return publish(join_requests_to_series(accepted, monthly), folder / "answers")
