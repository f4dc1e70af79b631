"""Plans for trend reports, their underlying cohorts and user report requests."""

from pyspark.sql import DataFrame, SparkSession

from care_trends.jobs.report import save_request_results
from care_trends.operators import cohorts, ranking, series
from care_trends.operators.cohorts import EMERGENCY_LEADERBOARD, LONG_WAIT_LEADERBOARD
from care_trends.operators.ranking import TOP_N
from care_trends.operators.requests import validate_request_codes
from care_trends.operators.suggestions import suggest_codes
from care_trends.plans.defaults import ORG_CODE
from care_trends.sources.code_list import read_code_list, write_code_list
from care_trends.sources.outputs import publish
from care_trends.sources.tables import TableReader
from care_trends.storage import resolve_output_folder


def top_emergency_trend(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return monthly admissions for the top ``n`` complete reporters by total admissions."""
    tables = TableReader(spark, data_dir)
    return ranking.top_trend(
        tables.monthly, tables.organisation, EMERGENCY_LEADERBOARD, n
    )


def top_long_wait_trend(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return monthly 12-hour waits for the top ``n`` of the long-wait cohort by peak month."""
    tables = TableReader(spark, data_dir)
    return ranking.top_trend(
        tables.monthly, tables.organisation, LONG_WAIT_LEADERBOARD, n
    )


def top_emergency_trend_by_name(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the admissions report with series looked up by name, to compare with older charts."""
    tables = TableReader(spark, data_dir)
    return ranking.top_trend_by_name(
        tables.monthly, tables.organisation, EMERGENCY_LEADERBOARD, n
    )


def top_trends_per_parent(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return both top-``n`` reports for each region (parent organisation)."""
    tables = TableReader(spark, data_dir)
    return ranking.top_trends_per_parent(tables.monthly, tables.organisation, n)


def top_organisations_per_measure(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` organisations on each of the 18 measures, by total and by peak month."""
    tables = TableReader(spark, data_dir)
    return ranking.top_per_measure(tables.monthly, tables.organisation, n)


def org_long_wait_trend(
    spark: SparkSession, data_dir: str, org_code: str = ORG_CODE
) -> DataFrame:
    """Return one organisation's 12-hour waits by month."""
    return series.organisation_trend(
        TableReader(spark, data_dir).monthly, org_code, "twelve_plus"
    )


def org_emergency_trend(
    spark: SparkSession, data_dir: str, org_code: str = ORG_CODE
) -> DataFrame:
    """Return one organisation's emergency admissions by month."""
    return series.organisation_trend(
        TableReader(spark, data_dir).monthly, org_code, "emergency_sum"
    )


def cohort_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each organisation is included in or excluded from each top-five report."""
    tables = TableReader(spark, data_dir)
    return cohorts.get_cohort_membership(tables.monthly, tables.organisation)


def complete_reporter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes per name among complete reporters to identify ambiguous chart labels."""
    tables = TableReader(spark, data_dir)
    cohort_df = cohorts.get_cohort(
        tables.monthly, tables.organisation, EMERGENCY_LEADERBOARD
    )
    return cohorts.count_codes_per_name(cohort_df)


def emergency_series_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each complete reporter's admissions as a map and return the exploded entries."""
    tables = TableReader(spark, data_dir)
    points_df = cohorts.collect_cohort_points(
        tables.monthly, tables.organisation, EMERGENCY_LEADERBOARD
    )
    published_df = publish(
        series.points_to_maps(points_df), resolve_output_folder(spark, output)
    )
    return published_df.selectExpr(
        "*",
        "aggregate(map_values(figures), 0L, (total, figure) -> total + figure) AS all_time_sum",
    ).selectExpr(
        "org_code",
        "org_name",
        "explode(figures) AS (period, emergency_sum)",
        "all_time_sum",
    )


def long_wait_series_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish persistent 12-hour waits as chart-ready arrays and return the exploded points."""
    tables = TableReader(spark, data_dir)
    points_df = cohorts.collect_cohort_points(
        tables.monthly, tables.organisation, LONG_WAIT_LEADERBOARD
    )
    published_df = publish(
        series.points_to_arrays(points_df), resolve_output_folder(spark, output)
    )
    return (
        published_df.selectExpr("*", "array_max(figures) AS peak_wait")
        .selectExpr("*", "posexplode(periods) AS (index, period)")
        .selectExpr(
            "org_code",
            "org_name",
            "index + 1 AS position",
            "period",
            "figures[index] AS twelve_plus",
            "peak_wait",
        )
    )


def validate_org_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the code list and validate each request's code against the exported file."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    write_code_list(tables.organisation, folder)
    return validate_request_codes(tables.requests, read_code_list(folder)).drop(
        "menu_option"
    )


def answer_trend_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process every logged request for one organisation's trend, rejecting unknown codes."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return save_request_results(
        tables.requests, tables.monthly, tables.organisation, folder
    )


def suggest_org_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an organisation for each rejected request by fuzzy matching on code or name."""
    tables = TableReader(spark, data_dir)
    rejected_df = validate_request_codes(tables.requests, tables.organisation).filter(
        "NOT is_valid"
    )
    return suggest_codes(
        rejected_df.select("request_id", "org_code"), tables.organisation
    )
