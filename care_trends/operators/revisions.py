"""Detect publisher revisions and late-arriving data that first-write-wins loading hides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
)

from care_trends.functions.measures import measures_array, measure_name
from care_trends.functions.periods import month_number
from care_trends.operators.dedup import first_per_key
from care_trends.operators.series import select_indicators
from care_trends.schema import MONTHLY_KEY
from care_trends.sources.releases import LOAD_ORDER


def find_discarded_revisions(valid_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return each measure whose latest published value differs from the one kept by the load."""
    load_order = struct(*LOAD_ORDER)
    published_df = (
        valid_df.withColumn("figures", measures_array())
        .groupBy(*MONTHLY_KEY)
        .agg(
            min_by("figures", load_order).alias("first"),
            max_by(struct("figures", "file_id", "line_no"), load_order).alias("last"),
        )
    )
    return (
        published_df.join(
            _select_stored_measures(monthly_df), list(MONTHLY_KEY), "left"
        )
        .selectExpr(*MONTHLY_KEY, "coalesce(stored, first) AS kept", "last.*")
        .filter("kept <> figures")
        .select("*", posexplode("kept").alias("index", "kept_value"))
        .select(
            *MONTHLY_KEY,
            measure_name(col("index")).alias("measure"),
            "kept_value",
            get("figures", "index").alias("latest_value"),
            "file_id",
            "line_no",
        )
        .filter("NOT kept_value <=> latest_value")
    )


def find_changed_rows(incoming_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return the new or changed incoming rows, with ``outcome`` set to inserted or updated."""
    return (
        incoming_df.join(_select_stored_measures(monthly_df), list(MONTHLY_KEY), "left")
        .filter(~measures_array().eqNullSafe(col("stored")))
        .selectExpr(
            *incoming_df.columns, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def find_republished_versions(versions_df: DataFrame) -> DataFrame:
    """Return the versions that share a file path, each with its previous and next version ID."""
    path_window = Window.partitionBy("file_path").orderBy("file_id")
    return versions_df.select(
        "file_id",
        lag("file_id").over(path_window).alias("previous_id"),
        lead("file_id").over(path_window).alias("next_id"),
    ).filter("previous_id IS NOT NULL OR next_id IS NOT NULL")


def diff_versions(valid_df: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between consecutive versions of a file.

    ``valid_df`` holds valid lines joined to the output of :func:`find_republished_versions`.
    """
    keys = ["file_id", "previous_id", "next_id", *MONTHLY_KEY]
    lines_df = valid_df.select(*keys, "line_no", measures_array().alias("figures"))
    # Emit each row twice: once to compare with the previous version and once with the next.
    stacked_df = first_per_key(lines_df, keys, ["line_no"]).selectExpr(
        *MONTHLY_KEY,
        """stack(2, file_id, previous_id, NULL, figures, next_id, file_id, figures, NULL)
           AS (file_id, previous_file_id, earlier, later)""",
    )
    paired_df = (
        stacked_df.filter("file_id IS NOT NULL AND previous_file_id IS NOT NULL")
        .groupBy("file_id", "previous_file_id", *MONTHLY_KEY)
        .agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    )
    return paired_df.filter("NOT earlier <=> later").selectExpr(
        "file_id",
        "previous_file_id",
        *MONTHLY_KEY,
        """CASE WHEN earlier IS NULL THEN 'added'
                WHEN later IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind""",
        """array_size(filter(zip_with(earlier, later, (a, b) -> a <=> b), same -> NOT same))
           AS n_changed""",
    )


def build_label_history(valid_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code's parent and name from its first line per release."""
    labels_df = valid_df.select(
        "org_code", "release_month", "line_no", "parent_org", "org_name"
    )
    release_labels_df = first_per_key(
        labels_df, ["org_code", "release_month"], ["line_no"]
    )
    org_window = Window.partitionBy("org_code").orderBy("release_month")
    label = struct("parent_org", "org_name")
    flagged_df = release_labels_df.withColumn(
        "is_same", label.eqNullSafe(lag(label).over(org_window))
    )
    return flagged_df.filter("NOT is_same").select(
        "org_code",
        row_number().over(org_window).alias("version_no"),
        "parent_org",
        "org_name",
        col("release_month").alias("from_month"),
        lead("release_month").over(org_window).alias("until_month"),
    )


def arrival_delays(valid_df: DataFrame) -> DataFrame:
    """Count each period's rows by months until first publication, with the cumulative share."""
    lines_df = select_indicators(valid_df, "release_month", *LOAD_ORDER).drop(
        "twelve_plus"
    )
    delay_months = month_number("release_month") - month_number("period")
    delays_df = (
        first_per_key(lines_df, MONTHLY_KEY, LOAD_ORDER)
        .groupBy("period", delay_months.alias("delay_months"))
        .agg(count("*").alias("n_rows"), F.sum("emergency_sum").alias("emergency_sum"))
    )
    period_window = Window.partitionBy("period")
    running_count = F.sum("n_rows").over(period_window.orderBy("delay_months"))
    return delays_df.withColumn(
        "share_arrived", running_count / F.sum("n_rows").over(period_window)
    )


def _select_stored_measures(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.select(*MONTHLY_KEY, measures_array().alias("stored"))
