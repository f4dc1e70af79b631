"""Availability checks, data quality checks and change tracking for release files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from care_trends.operators import release_checks, revisions
from care_trends.operators.lineage import build_code_lineages
from care_trends.operators.lines import (
    filter_malformed_lines,
    parse_lines,
    extract_raw_fields,
    filter_valid_lines,
)
from care_trends.plans.defaults import RUN_DATE
from care_trends.schema import ORGANISATION
from care_trends.sources.outputs import publish
from care_trends.sources.releases import FIRST_RELEASE
from care_trends.sources.store import get_quarantine_table
from care_trends.sources.tables import TableReader
from care_trends.storage import checkpoint, resolve_output_folder


def release_availability(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    start: date = FIRST_RELEASE,
) -> DataFrame:
    """Return the months that a run should load, with their file paths and availability."""
    return TableReader(spark, data_dir).archive.availability(run_date, start)


def skipped_release_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each file version that a run skips, the reason, and the count of missed rows."""
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    valid_df = filter_valid_lines(parse_lines(archive.usable_lines()))
    return release_checks.count_missed_rows(
        valid_df, checkpoint(archive.skipped(run_date)), tables.monthly
    )


def stage_raw_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every usable file's data lines to a staging table as 22 unvalidated string fields."""
    lines_df = TableReader(spark, data_dir).archive.usable_lines()
    return publish(extract_raw_fields(lines_df), resolve_output_folder(spark, output))


def validate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each usable file before loading, returning line counts by kind and a verdict."""
    archive = TableReader(spark, data_dir).archive
    parsed_df = parse_lines(archive.usable_lines())
    return release_checks.assess_releases(parsed_df, archive.usable_versions())


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add every usable file's malformed lines to the quarantine table, and return the table."""
    quarantine_table = get_quarantine_table(resolve_output_folder(spark, output))
    quarantine_table.add(
        filter_malformed_lines(
            parse_lines(TableReader(spark, data_dir).archive.usable_lines())
        )
    )
    return quarantine_table.read()


def reconcile_total_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each usable file's stated totals against the sums of its valid lines."""
    parsed_df = parse_lines(TableReader(spark, data_dir).archive.usable_lines())
    return release_checks.reconcile_totals(parsed_df)


def ignored_revisions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the revised figures that a load discards because their key already exists."""
    tables = TableReader(spark, data_dir)
    return revisions.find_discarded_revisions(
        tables.archive.due_lines(run_date), tables.monthly
    )


def republished_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each republished file. Single-version files aren't parsed."""
    archive = TableReader(spark, data_dir).archive
    lines_df = archive.lines_of(
        revisions.find_republished_versions(archive.usable_versions())
    )
    return revisions.diff_versions(filter_valid_lines(parse_lines(lines_df)))


def organisation_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 history of each organisation's name and parent."""
    history_df = revisions.build_label_history(
        TableReader(spark, data_dir).archive.due_lines(run_date)
    )
    return publish(history_df, resolve_output_folder(spark, output))


def late_arrivals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how many releases it takes for each period's data to become complete."""
    return revisions.arrival_delays(
        TableReader(spark, data_dir).archive.due_lines(run_date)
    )


def organisation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes used by each provider across the organisation table and all usable files."""
    tables = TableReader(spark, data_dir)
    published_orgs_df = filter_valid_lines(
        parse_lines(tables.archive.usable_lines())
    ).select(*ORGANISATION.names)
    return build_code_lineages(tables.organisation.unionByName(published_orgs_df))
