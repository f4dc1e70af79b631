"""Monthly breakdowns by region and department type. A null parent is treated as its own region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    substring,
    xxhash64,
)

from care_trends.functions.measures import share
from care_trends.operators.joins import lookup_join
from care_trends.operators.series import (
    select_dated_indicators,
    select_indicators,
    join_directory,
    filter_long_waits,
)
from care_trends.schema import DEPARTMENTS
from care_trends.storage import checkpoint

# Maps each source column prefix to its column name in the unpivoted table.
_DEPARTMENT_MEASURES = {
    "att": "attendances",
    "att_booked": "booked",
    "att_over4": "over4",
    "att_over4_booked": "over4_booked",
    "emergency": "emergency",
}

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def unpivot_by_department(monthly: DataFrame) -> DataFrame:
    """Unpivot to one row per period, code and department type with any non-zero measure."""
    measure_cols = _DEPARTMENT_MEASURES.values()
    stack_args = ", ".join(
        f"'{department}', "
        + ", ".join(f"{prefix}_{department}" for prefix in _DEPARTMENT_MEASURES)
        for department in DEPARTMENTS
    )
    stack_sql = f"stack({len(DEPARTMENTS)}, {stack_args}) AS (department, {', '.join(measure_cols)})"
    is_active = " OR ".join(f"{name} <> 0" for name in measure_cols)
    return monthly.selectExpr("period", "org_code", stack_sql).filter(is_active)


def regional_totals(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Aggregate both indicators by region and month, with subtotals for each and a grand total.

    Counting each organisation at its first report makes the distinct counts additive, so the cube
    runs on the small region-month aggregate instead of expanding the full table four times.
    """
    is_first = row_number().over(Window.partitionBy("org_code").orderBy("period")) == 1
    region_months = (
        join_directory(
            select_indicators(monthly).withColumn("is_first", is_first),
            organisation,
            "parent_org",
        )
        .groupBy("parent_org", "period")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_first").alias("n_first"),
            F.sum("emergency_sum").alias("emergency_sum"),
            F.sum("twelve_plus").alias("twelve_plus_sum"),
        )
    )
    totals = region_months.cube("parent_org", "period").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'parent_period', 'parent', 'period', 'all') AS grain"
        ),
        expr("if(grouping(period) = 0, sum(n_rows), sum(n_first)) AS n_organisations"),
        expr("sum(emergency_sum) AS emergency_sum"),
        expr("coalesce(sum(twelve_plus_sum), 0) AS twelve_plus_sum"),
    )
    return totals.select(
        "grain",
        "parent_org",
        "period",
        "n_organisations",
        "emergency_sum",
        "twelve_plus_sum",
    )


def four_hour_shares(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Compute the yearly share of attendances within four hours for each organisation and its region."""
    yearly = monthly.groupBy(
        "org_code", substring("period", 1, 4).alias("report_year")
    ).agg(
        _sum_complete_departments("att").alias("attendances"),
        _sum_complete_departments("att_over4").alias("over4"),
    )
    yearly = checkpoint(join_directory(yearly, organisation, "parent_org"))
    regional_shares = yearly.groupBy("parent_org", "report_year").agg(
        _share_within_four_hours(F.sum("attendances"), F.sum("over4")).alias(
            "parent_share"
        )
    )
    return lookup_join(
        yearly, checkpoint(regional_shares), ["parent_org", "report_year"]
    ).select(
        "org_code",
        "report_year",
        "parent_org",
        "attendances",
        "over4",
        _share_within_four_hours(col("attendances"), col("over4")).alias(
            "within4_share"
        ),
        "parent_share",
    )


def approx_long_wait_org_counts(
    monthly: DataFrame, organisation: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate distinct organisations with 12-hour waits in the last ``months``, per region and month.

    Each region-month is reduced to one HyperLogLog sketch, and only the sketches are windowed.
    """
    # Hash the codes first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("org_code"), _HLL_LG_CONFIG_K)
    region_months = (
        join_directory(
            select_dated_indicators(filter_long_waits(monthly)),
            organisation,
            "parent_org",
        )
        .groupBy("parent_org", "period", "month")
        .agg(count("*").alias("n_this_month"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("parent_org").orderBy("month").rangeBetween(1 - months, 0)
    )
    approx_count = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return region_months.select(
        "parent_org",
        "period",
        "n_this_month",
        approx_count.alias("approx_organisations"),
    )


def _sum_complete_departments(prefix: str) -> Column:
    """Sum a measure over the departments that reported both attendances and four-hour breaches."""
    terms = (
        f"if(att_{d} IS NULL OR att_over4_{d} IS NULL, 0, {prefix}_{d})"
        for d in DEPARTMENTS
    )
    return expr(f"sum({' + '.join(terms)})")


def _share_within_four_hours(attendances: Column, over4: Column) -> Column:
    return share(attendances - over4, attendances)
