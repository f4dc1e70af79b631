"""Intermediate results of the load job and the top-five reports, for tracing a reported value.

Each plan runs the same operators as the full job up to a given step and writes no output.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from care_trends.functions import periods
from care_trends.jobs import load
from care_trends.operators import cohorts, lines, series
from care_trends.operators.cohorts import (
    LEADERBOARDS,
    EMERGENCY_LEADERBOARD,
    LONG_WAIT_LEADERBOARD,
    Leaderboard,
)
from care_trends.operators.dedup import first_per_key, unseen
from care_trends.operators.ranking import TOP_N, top_ranked
from care_trends.plans.defaults import ORG_CODE, RUN_DATE
from care_trends.schema import MONTHLY_DATA, MONTHLY_KEY, ORGANISATION, RELEASE_LINES
from care_trends.sources.releases import LOAD_ORDER
from care_trends.sources.tables import TableReader


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the usable files, excluding TOTAL, header and blank lines."""
    usable_lines_df = TableReader(spark, data_dir).archive.usable_lines()
    return lines.filter_data_lines(usable_lines_df).select(*RELEASE_LINES.names)


def normalise_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw period value in the usable files, its line count and its normalised month."""
    raw_df = lines.extract_raw_fields(
        TableReader(spark, data_dir).archive.usable_lines()
    )
    period_counts_df = raw_df.groupBy("period_raw").agg(F.count("*").alias("n_lines"))
    return period_counts_df.withColumn("period", periods.normalise_period("period_raw"))


def project_organisations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the untrimmed code, parent and name from each valid line in the due releases."""
    valid_df = TableReader(spark, data_dir).archive.due_lines(run_date)
    return valid_df.select("file_id", "line_no", *ORGANISATION.names)


def project_monthly_data(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the key and typed measures from each valid line in the due releases."""
    valid_df = TableReader(spark, data_dir).archive.due_lines(run_date)
    return valid_df.selectExpr("file_id", "line_no", *MONTHLY_DATA.names)


def dedup_organisations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the due releases by code, keeping the first-seen parent and name."""
    valid_df = TableReader(spark, data_dir).archive.due_lines(run_date)
    return load.first_seen_organisations(valid_df).drop(*LOAD_ORDER)


def dedup_monthly_data(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the due releases by period and code, keeping the first-seen measures."""
    valid_df = TableReader(spark, data_dir).archive.due_lines(run_date)
    monthly_df = valid_df.selectExpr(*MONTHLY_DATA.names, *LOAD_ORDER)
    return first_per_key(monthly_df, MONTHLY_KEY, LOAD_ORDER).drop(*LOAD_ORDER)


def new_organisations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the organisations that a load would insert (dry run)."""
    tables = TableReader(spark, data_dir)
    new_orgs_df = load.new_organisations(
        tables.archive.due_lines(run_date), tables.organisation
    )
    return new_orgs_df.drop(*LOAD_ORDER)


def new_monthly_data(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the monthly rows that a load would insert (dry run)."""
    incoming_df = dedup_monthly_data(spark, data_dir, run_date)
    return unseen(incoming_df, TableReader(spark, data_dir).monthly, MONTHLY_KEY)


def filter_by_organisation(
    spark: SparkSession, data_dir: str, org_code: str = ORG_CODE
) -> DataFrame:
    """Return all monthly rows for one organisation."""
    return series.filter_by_org_code(TableReader(spark, data_dir).monthly, org_code)


def filter_positive_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rows with at least one 12-hour wait."""
    return series.filter_long_waits(TableReader(spark, data_dir).monthly)


def emergency_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total emergency admissions for each monthly row."""
    return series.select_indicators(TableReader(spark, data_dir).monthly).drop(
        "twelve_plus"
    )


def join_organisation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the monthly rows to the organisation table to add names."""
    tables = TableReader(spark, data_dir)
    return series.join_directory(tables.monthly, tables.organisation, "org_name")


def count_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods an organisation must appear in to qualify for each leaderboard."""
    return _count_per_leaderboard(spark, data_dir, cohorts.count_periods)


def count_rows_per_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each organisation's qualifying monthly rows for each leaderboard."""
    return _count_per_leaderboard(spark, data_dir, cohorts.rows_per_organisation)


def complete_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes with a row in every loaded period.

    Includes codes that are missing from the organisation table.
    """
    return cohorts.score_eligible_codes(
        TableReader(spark, data_dir).monthly, EMERGENCY_LEADERBOARD
    ).drop("score")


def persistent_long_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes with 12-hour waits in every period in which any were reported.

    Includes codes that are missing from the organisation table.
    """
    return cohorts.score_eligible_codes(
        TableReader(spark, data_dir).monthly, LONG_WAIT_LEADERBOARD
    ).drop("score")


def emergency_by_period_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admissions for each organisation in the admissions cohort."""
    return _load_cohort_series(spark, data_dir, EMERGENCY_LEADERBOARD)


def sort_by_org_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly 12-hour waits for the long-wait cohort, sorted by code and period."""
    return _load_cohort_series(spark, data_dir, LONG_WAIT_LEADERBOARD).orderBy(
        "org_code", "period"
    )


def emergency_total_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each organisation in the admissions cohort by its all-time total."""
    return _load_cohort_scores(spark, data_dir, EMERGENCY_LEADERBOARD)


def peak_wait_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each organisation in the long-wait cohort by its peak monthly count."""
    return _load_cohort_scores(spark, data_dir, LONG_WAIT_LEADERBOARD)


def top_by_emergency_total(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` organisations in the admissions cohort with their scores."""
    return top_ranked(_load_cohort_scores(spark, data_dir, EMERGENCY_LEADERBOARD), n)


def top_by_peak_wait(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` organisations in the long-wait cohort with their scores."""
    return top_ranked(_load_cohort_scores(spark, data_dir, LONG_WAIT_LEADERBOARD), n)


def _count_per_leaderboard(spark: SparkSession, data_dir: str, count) -> DataFrame:
    monthly_df = TableReader(spark, data_dir).monthly
    count_dfs = (
        count(board.counted_rows(monthly_df)).select(
            lit(board.name).alias("board"), "*"
        )
        for board in LEADERBOARDS
    )
    return reduce(DataFrame.unionByName, count_dfs)


def _load_cohort_series(
    spark: SparkSession, data_dir: str, board: Leaderboard
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    series_df = cohorts.get_cohort_series(tables.monthly, tables.organisation, board)
    return series_df.select("org_code", "org_name", "period", board.indicator)


def _load_cohort_scores(
    spark: SparkSession, data_dir: str, board: Leaderboard
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    cohort_df = cohorts.get_cohort(tables.monthly, tables.organisation, board)
    return cohort_df.select("org_code", "score")
