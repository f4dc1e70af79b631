"""Validate and serve user requests for a single organisation's trend.

Requests are skewed towards a few codes, so every join of requests on ``org_code`` is salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from care_trends.operators.joins import salted_join
from care_trends.operators.series import select_indicators

# Maps each single-organisation menu option to the indicator it shows.
INDICATOR_BY_OPTION = {"3": "twelve_plus", "4": "emergency_sum"}


def filter_organisation_requests(log_df: DataFrame) -> DataFrame:
    """Return the log rows that request a single organisation's trend, including duplicates."""
    is_org_request = col("menu_option").isin(*INDICATOR_BY_OPTION)
    return log_df.filter(is_org_request).select("request_id", "menu_option", "org_code")


def validate_request_codes(log_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Deduplicate requests and set ``is_valid`` if the code exactly matches a directory entry."""
    codes_df = directory_df.filter("org_code IS NOT NULL").selectExpr(
        "org_code", "true AS is_valid"
    )
    requests_df = filter_organisation_requests(log_df).distinct()
    return salted_join(requests_df, codes_df, ["org_code"], "left").fillna(
        False, "is_valid"
    )


def join_requests_to_series(requests_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return one row per request and reported month, with the requested indicator's value."""
    return salted_join(
        requests_df, select_indicators(monthly_df), ["org_code"]
    ).selectExpr(
        "request_id",
        "org_code",
        "period",
        f"{_menu_option_case_sql(repr)} AS measure",
        f"{_menu_option_case_sql(str)} AS figure",
    )


def get_latest_indicators(
    monthly_df: DataFrame, organisation_df: DataFrame
) -> DataFrame:
    """Return the report count and latest indicators for every code in the directory."""
    latest_record = F.max(struct("period", "twelve_plus", "emergency_sum")).alias(
        "latest"
    )
    summary_df = (
        select_indicators(monthly_df)
        .groupBy("org_code")
        .agg(count("*").alias("n_points"), latest_record)
    )
    return organisation_df.join(summary_df, "org_code", "left").selectExpr(
        "org_code", "coalesce(n_points, 0) AS n_points", "latest.*"
    )


def join_requests_to_latest(requests_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return one response per request, using the output of :func:`get_latest_indicators`."""
    return salted_join(requests_df, latest_df, ["org_code"], "left").selectExpr(
        "request_id",
        "org_code",
        """CASE WHEN n_points IS NULL THEN 'invalid_code'
                WHEN n_points = 0 THEN 'no_data'
                ELSE 'served' END AS outcome""",
        "coalesce(n_points, 0) AS n_points",
        "period AS latest_period",
        f"{_menu_option_case_sql(str)} AS latest_figure",
    )


def _menu_option_case_sql(formatter) -> str:
    when_clauses = (
        f"WHEN '{option}' THEN {formatter(name)}"
        for option, name in INDICATOR_BY_OPTION.items()
    )
    return f"CASE menu_option {' '.join(when_clauses)} END"
