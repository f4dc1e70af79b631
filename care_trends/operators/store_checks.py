"""Data quality checks on the stored tables: integrity, completeness and reporting coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    count_if,
    dense_rank,
    expr,
    inline,
    lead,
    lit,
    row_number,
)

from care_trends.operators.joins import lookup_join, salted_join
from care_trends.operators.series import select_indicators, number_periods
from care_trends.schema import DEPARTMENTS, MEASURES
from care_trends.storage import checkpoint

_ROW_CHECKS = {
    "all_null": f"coalesce({', '.join(MEASURES)}) IS NULL",
    "negative": f"least({', '.join(MEASURES)}) < 0",
    "over4_exceeds_attendances": " OR ".join(
        f"att_over4_{d} > att_{d}" for d in DEPARTMENTS
    ),
}


def check_integrity(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Return one row per integrity violation. Organisation-level findings have a null period."""
    check_exprs = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in _ROW_CHECKS.items()
    )
    row_findings = monthly.filter(" OR ".join(_ROW_CHECKS.values())).selectExpr(
        f"explode(array({check_exprs})) AS finding", "org_code", "period"
    )

    reporting_codes = (
        monthly.select("org_code").distinct().withColumn("reports", lit(True))
    )
    listed_codes = organisation.selectExpr("org_code", "true AS is_listed")
    code_findings = reporting_codes.join(listed_codes, "org_code", "full").selectExpr(
        """CASE WHEN is_listed IS NULL THEN 'unlisted_code'
                WHEN reports IS NULL THEN 'no_figures' END AS finding""",
        "org_code",
    )

    named_orgs = organisation.filter("org_name IS NOT NULL").select(
        "org_code", "org_name"
    )
    duplicate_names = (
        named_orgs.groupBy("org_name").count().filter("count > 1").select("org_name")
    )
    name_findings = salted_join(named_orgs, duplicate_names, ["org_name"]).selectExpr(
        "'shared_name' AS finding", "org_code"
    )

    findings = row_findings.unionByName(
        code_findings.unionByName(name_findings), allowMissingColumns=True
    )
    return findings.filter("finding IS NOT NULL")


def profile_column_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Return the data type, total row count and non-null count for each column."""
    profile_exprs = ", ".join(
        f"""named_struct('table_name', '{table_name}', 'column_name', '{name}',
            'data_type', '{dtype}', 'n_rows', count(*), 'n_filled', count({name}))"""
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS columns").select(inline("columns"))


def totals_by_period(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Return per-period control totals for reconciling stores: row counts and indicator sums."""
    listed_codes = organisation.selectExpr("org_code", "true AS is_listed")
    return (
        select_indicators(monthly)
        .join(listed_codes, "org_code", "left")
        .groupBy("period")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(is_listed) AS n_listed"),
            expr("coalesce(sum(twelve_plus), 0) AS twelve_plus_sum"),
            expr("sum(emergency_sum) AS emergency_sum"),
        )
    )


def profile_measures(monthly: DataFrame) -> DataFrame:
    """Profile sum, min, max and completeness per period and measure; unpivot after aggregating."""
    profile_exprs = ", ".join(
        f"""named_struct(
            'measure', '{name}', 'n_filled', count({name}), 'n_null', count(*) - count({name}),
            'n_zero', count_if({name} = 0),
            'total', sum({name}), 'lowest', min({name}), 'highest', max({name}))"""
        for name in MEASURES
    )
    per_period = monthly.groupBy("period").agg(
        expr(f"array({profile_exprs}) AS profiles")
    )
    return per_period.select("period", inline("profiles"))


def find_reporting_gaps(monthly: DataFrame) -> DataFrame:
    """Find ranges of consecutive loaded periods for which an organisation has no row.

    Gaps are derived from adjacent rows with lag/lead, so the missing rows are never materialised.
    """
    periods = number_periods(monthly).selectExpr(
        "*",
        "lag(period) OVER (ORDER BY period) AS period_before",
        "lead(period) OVER (ORDER BY period) AS period_after",
        "min(period) OVER () AS first_period",
        "max(period) OVER () AS last_period",
        "max(period_no) OVER () AS last_no",
    )
    over_clause = "OVER (PARTITION BY org_code ORDER BY period_no)"
    numbered = lookup_join(
        monthly.select("org_code", "period"), checkpoint(periods), ["period"]
    )
    reports = numbered.selectExpr(
        "*",
        f"lag(period_no, 1, 0) {over_clause} AS previous_no",
        f"lag(period_after) {over_clause} AS missed_from",
        f"lead(period_no) {over_clause} IS NULL AS is_last",
    )
    return reports.selectExpr(
        "org_code",
        """stack(2,
            coalesce(missed_from, first_period), period_before, period_no - previous_no - 1,
                if(previous_no = 0, 'before_first', 'between'),
            period_after, last_period, if(is_last, last_no - period_no, 0), 'after_last'
        ) AS (from_period, to_period, n_missing, gap_kind)""",
    ).filter("n_missing > 0")


def coverage_by_period(monthly: DataFrame) -> DataFrame:
    """Count organisations per period that report, start, stop, skip it or have no gaps to date."""
    org_window = Window.partitionBy("org_code").orderBy("period")
    reports = monthly.select(
        "period",
        row_number().over(org_window).alias("report_no"),
        lead("period").over(org_window).isNull().alias("is_last"),
    )
    # An organisation has no gaps to date if its n-th report is for the n-th period.
    counts = (
        reports.groupBy("period", "report_no")
        .agg(count("*").alias("n"), count_if("is_last").alias("n_last"))
        .withColumn("period_no", dense_rank().over(Window.orderBy("period")))
        .groupBy("period")
        .agg(
            expr("sum(n) AS n_reporting"),
            expr("sum(if(report_no = 1, n, 0)) AS n_first"),
            expr("sum(n_last) AS n_last"),
            expr("sum(if(report_no = period_no, n, 0)) AS n_complete"),
        )
    )
    return counts.selectExpr(
        "period",
        "n_reporting",
        "n_first",
        "n_last",
        "sum(n_first - n_last) OVER (ORDER BY period) + n_last - n_reporting AS n_skipping",
        "n_complete",
    )
