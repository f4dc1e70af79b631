"""National monthly totals, updated incrementally from release lines that may arrive out of order.

The stream stages every valid line by period, whether or not its file is known to be usable yet.
Each refresh recomputes only the periods that have new lines or whose usable files have changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr, lit

from care_trends.operators.joins import lookup_join
from care_trends.operators.lines import parse_lines, filter_valid_lines
from care_trends.operators.series import select_indicators
from care_trends.schema import RELEASE_LINES
from care_trends.sources.outputs import publish, read_published
from care_trends.storage import Folder
from care_trends.streaming.runner import FileStreamSource, StagingTable

_TOTALS_COLUMNS = (
    "period",
    "n_lines",
    "n_organisations",
    "emergency_sum",
    "twelve_plus_sum",
)


def maintain_period_totals(
    feed: FileStreamSource, read_usable_versions: Callable[[], DataFrame], work: Folder
) -> DataFrame:
    """Publish ``work/totals`` from a stream of release lines, using the first line for each key.

    A late-arriving line replaces the current one if it sorts earlier. Usable versions are reloaded
    on every refresh, so a file may be registered before or after its lines arrive.
    """
    lines = select_indicators(
        filter_valid_lines(parse_lines(feed.stream(RELEASE_LINES))),
        "file_id",
        "line_no",
    )
    staging = StagingTable(lines, "period", work)
    staging.fill(
        feed.interval_seconds,
        lambda: _refresh_totals(staging, read_usable_versions(), work),
    )
    return read_published(work / "totals")


def _refresh_totals(
    staging: StagingTable, usable_versions: DataFrame, work: Folder
) -> None:
    """Recompute stale totals and update the ledger that tracks each period's inputs.

    The collected data is small: one ledger row per month and one usable ID per published file.
    """
    usable_df = usable_versions.selectExpr("file_id", "true AS is_usable")
    file_counts = staging.files_per_partition()
    ledger = _read_ledger(work)
    usable_ids = {row.file_id for row in usable_df.collect()}
    unchanged_entries = {
        entry.period: entry
        for entry in ledger or ()
        if entry.n_files == file_counts[entry.period]
        and set(entry.counted_ids) == usable_ids.intersection(entry.seen_ids)
    }
    stale_periods = sorted(file_counts.keys() - unchanged_entries.keys())
    if ledger is not None and not stale_periods:
        return
    recomputed_df = _aggregate_totals(
        lookup_join(staging.read(stale_periods), usable_df, ["file_id"], "left")
    )
    entries = [
        *unchanged_entries.values(),
        *((*row, file_counts[row.period]) for row in recomputed_df.collect()),
    ]
    ledger_schema = recomputed_df.withColumn("n_files", lit(0)).schema
    ledger_df = work.spark.createDataFrame(entries, ledger_schema).coalesce(1)
    # Write the ledger last, so a crash between the writes only makes the next run redo this refresh.
    publish(ledger_df.filter("n_lines > 0").select(*_TOTALS_COLUMNS), work / "totals")
    publish(ledger_df, work / "ledger")


def _read_ledger(work: Folder) -> list[Row] | None:
    try:
        return read_published(work / "ledger").collect()
    except FileNotFoundError:
        return None


def _aggregate_totals(lines: DataFrame) -> DataFrame:
    first_line_expr = "min(struct(file_id, line_no, emergency_sum, twelve_plus)) FILTER (WHERE is_usable)"
    totals_df = (
        lines.groupBy("period", "org_code")
        .agg(count("is_usable").alias("n_lines"), expr(first_line_expr).alias("first"))
        .groupBy("period")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("count(first) AS n_organisations"),
            expr("sum(first.emergency_sum) AS emergency_sum"),
            expr("coalesce(sum(first.twelve_plus), 0) AS twelve_plus_sum"),
        )
    )
    file_ids_df = lines.groupBy("period").agg(
        expr("collect_set(file_id) AS seen_ids"),
        expr("collect_set(file_id) FILTER (WHERE is_usable) AS counted_ids"),
    )
    return totals_df.join(file_ids_df, "period")
