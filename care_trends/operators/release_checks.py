"""Data quality checks to run on release files before loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnull

from care_trends.operators.dedup import first_per_key
from care_trends.operators.joins import lookup_join
from care_trends.operators.series import select_indicators
from care_trends.schema import MEASURES, MONTHLY_KEY


def assess_releases(parsed_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Count each file version's lines by kind and set ``verdict`` to accept, empty or reject."""
    key_counts_df = parsed_df.groupBy(
        "file_id",
        "kind",
        expr("if(kind = 'valid', period, NULL) AS period"),
        expr("if(kind = 'valid', org_code, NULL) AS org_code"),
    ).agg(count("*").alias("n"))
    period_counts_df = key_counts_df.groupBy("file_id", "kind", "period").agg(
        F.sum("n").alias("n"), count("*").alias("n_keys")
    )
    file_counts_df = period_counts_df.groupBy("file_id").agg(
        expr("sum(n) AS n_lines"),
        *(
            expr(f"sum(n) FILTER (WHERE kind = '{kind}') AS n_{kind}")
            for kind in ("blank", "total", "malformed", "valid")
        ),
        expr("sum(n - n_keys) FILTER (WHERE kind = 'valid') AS n_repeated"),
        expr("count(period) AS n_periods"),
    )
    version_stats_df = versions_df.join(file_counts_df, "file_id", "left").fillna(0)
    return version_stats_df.selectExpr(
        "*",
        """CASE WHEN n_malformed > 0 THEN 'reject'
                WHEN n_valid = 0 THEN 'empty'
                ELSE 'accept' END AS verdict""",
    )


def reconcile_totals(parsed_df: DataFrame) -> DataFrame:
    """Compare the TOTAL lines with the sum of the valid lines for each file and measure.

    Sums use decimals so that an extreme value is reported as a mismatch instead of overflowing.
    """
    sums_df = (
        parsed_df.filter("kind IN ('valid', 'total')")
        .groupBy("file_id", "kind")
        .agg(
            *(
                expr(f"sum(CAST({name} AS DECIMAL(19, 0))) AS {name}")
                for name in MEASURES
            )
        )
        .unpivot(["file_id", "kind"], None, "measure", "amount")
        .groupBy("file_id", "measure")
        .agg(
            expr("coalesce(sum(amount) FILTER (WHERE kind = 'valid'), 0) AS added_up"),
            expr("sum(amount) FILTER (WHERE kind = 'total') AS stated"),
        )
    )
    return sums_df.selectExpr(
        "file_id",
        "measure",
        "try_cast(added_up AS BIGINT) AS line_sum",
        "try_cast(stated AS BIGINT) AS stated_sum",
        "try_cast(stated - added_up AS BIGINT) AS difference",
        """CASE WHEN stated IS NULL THEN 'no_total'
                WHEN stated = added_up THEN 'match'
                ELSE 'mismatch' END AS outcome""",
    )


def count_missed_rows(
    valid_df: DataFrame, skipped_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Count each skipped version's keys, and how many are neither stored nor pending load.

    ``valid_df`` holds the lines of all usable versions; any version not in ``skipped_df`` is
    pending. Each file is deduplicated first, so the window has at most one row per file for a key.
    """
    lines_df = select_indicators(valid_df, "file_id", "line_no").drop("twelve_plus")
    deduplicated_df = first_per_key(lines_df, ["file_id", *MONTHLY_KEY], ["line_no"])
    stored_keys_df = monthly_df.selectExpr(*MONTHLY_KEY, "true AS is_stored")
    is_pending = bool_or(isnull("reason")).over(Window.partitionBy(*MONTHLY_KEY))
    missed_counts_df = (
        lookup_join(
            deduplicated_df, skipped_df.select("file_id", "reason"), ["file_id"], "left"
        )
        .join(stored_keys_df, list(MONTHLY_KEY), "left")
        .withColumn("is_missed", isnull("is_stored") & ~is_pending)
        .groupBy("file_id")
        .agg(
            expr("count(*) AS n_keys"),
            expr("count_if(is_missed) AS n_missed"),
            expr("sum(if(is_missed, emergency_sum, 0)) AS emergency_missed"),
        )
    )
    return skipped_df.join(missed_counts_df, "file_id", "left").fillna(0)
