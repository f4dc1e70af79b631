"""Plans that run the load and repair jobs on a scratch store and return the written results."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from care_trends.jobs import load, repair, report
from care_trends.operators.store_checks import (
    profile_column_completeness,
    totals_by_period,
)
from care_trends.plans.defaults import ORG_CODE, RUN_DATE
from care_trends.plans.scratch import allocate_scratch_database, create_scratch_store
from care_trends.schema import MONTHLY_KEY
from care_trends.sources.code_list import read_code_list, read_edition, write_code_list
from care_trends.sources.release_folder import write_release_files
from care_trends.sources.store import MONTHLY_DATA, ORGANISATION, Store
from care_trends.sources.tables import TableReader
from care_trends.storage import resolve_output_folder, create_temp_folder


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new store, reopen it as the next run would, and profile column completeness."""
    tables = TableReader(spark, data_dir)
    populated_store = create_scratch_store(spark, tables.organisation, tables.monthly)
    store = Store.open(spark, populated_store.name)
    return profile_column_completeness(store.organisation, ORGANISATION).unionByName(
        profile_column_completeness(store.monthly, MONTHLY_DATA)
    )


def backfill_releases(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill an empty store from CSV files of the due releases and return the monthly table."""
    releases_path = _mirror_due_releases(spark, data_dir, run_date)
    database, location = allocate_scratch_database(spark)
    return report.load_folder(
        spark, releases_path, database, run_date, location
    ).monthly


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    org_code: str = ORG_CODE,
) -> DataFrame:
    """Run the pipeline end to end: load the CSV releases and save the four trend reports."""
    releases_path = _mirror_due_releases(spark, data_dir, run_date)
    database, location = allocate_scratch_database(spark)
    return report.load_folder_and_report(
        spark, releases_path, database, run_date, org_code, location
    )


def refresh_monthly_data(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run an incremental load and return the monthly table with new rows flagged."""
    tables = TableReader(spark, data_dir)
    store = create_scratch_store(spark, tables.organisation, tables.monthly)
    existing_files = store.files_of(MONTHLY_DATA)
    load.load_due_releases(store, tables.archive, run_date)
    return store.flag_new(MONTHLY_DATA, existing_files)


def refresh_organisations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add new codes to the organisation table, export it, and return it with new rows flagged."""
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    store = create_scratch_store(spark, tables.organisation)
    existing_files = store.files_of(ORGANISATION)
    load.load_organisations(store, archive, archive.due(run_date))
    load.export_code_list(store)
    return store.flag_new(ORGANISATION, existing_files)


def load_until_bad_release(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load an empty store until a release has a malformed line; return each release's outcome."""
    return load.load_until_malformed(
        create_scratch_store(spark), TableReader(spark, data_dir).archive, run_date
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    stopped_in: str = "2025-03",
) -> DataFrame:
    """Simulate a failure between the two writes of release ``stopped_in``, then rerun the load.

    Returns the final tables' totals by period, which must equal those of an uninterrupted run.
    """
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    due_releases = archive.due(run_date)
    interrupted_store = create_scratch_store(spark, tables.organisation, tables.monthly)
    load.load_releases(
        interrupted_store,
        archive,
        [r for r in due_releases if r.release_month < stopped_in],
    )
    load.load_organisations(
        interrupted_store,
        archive,
        [r for r in due_releases if r.release_month == stopped_in],
    )

    # Use a new database name so that the rerun has to recover its state from the files alone.
    store = Store.open(
        spark, f"{interrupted_store.name}_resumed", interrupted_store.folder.path
    )
    load.load_due_releases(store, archive, run_date)
    return totals_by_period(store.monthly, store.organisation)


def rebuild_load_history(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 1, 15),
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Replay missed monthly runs and return the run, source file and line of each added row."""
    tables = TableReader(spark, data_dir)
    store = create_scratch_store(spark, tables.organisation, tables.monthly)
    load.replay_runs(store, tables.archive, load.monthly_run_dates(first_run, last_run))
    return store.load_history.read()


def export_code_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the CSV code list in ``output`` and read its records back."""
    folder = resolve_output_folder(spark, output)
    write_code_list(TableReader(spark, data_dir).organisation, folder)
    return read_code_list(folder)


def publish_current_code_list(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 1, 15),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the current code list after each of three runs: initial, later and a rerun of it."""
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    database = create_scratch_store(spark, tables.organisation).name

    def load_and_export(run_no: int, load_date: date) -> DataFrame:
        store = Store.open(spark, database)
        load.load_organisations(store, archive, archive.due(load_date))
        location, was_written = load.export_code_list(store)
        code_list_df = read_edition(location).drop("csv_line")
        return code_list_df.selectExpr(
            f"{run_no} AS run_no", "*", f"{was_written} AS was_written"
        )

    return reduce(
        DataFrame.union,
        map(load_and_export, (1, 2, 3), (first_run, run_date, run_date)),
    )


def upsert_revised_figures(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the latest published figures and return the monthly table with each row's outcome."""
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    store = create_scratch_store(spark, monthly=tables.monthly)
    changes_df = repair.apply_revisions(store, archive, archive.due(run_date))
    revised_df = store.monthly.join(changes_df, list(MONTHLY_KEY), "left")
    return revised_df.withColumn("outcome", coalesce("outcome", lit("unchanged")))


def reload_period_range(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first: str = "2023-09",
    last: str = "2024-02",
) -> DataFrame:
    """Reload periods ``first`` to ``last`` from the due releases.

    Returns a before-and-after comparison of every period.
    """
    tables = TableReader(spark, data_dir)
    archive = tables.archive
    store = create_scratch_store(spark, monthly=tables.monthly)
    repair.reload_periods(store, archive, archive.due(run_date), first, last)
    return repair.compare_periods(tables.monthly, store.monthly)


def _mirror_due_releases(spark: SparkSession, data_dir: str, run_date: date) -> str:
    archive = TableReader(spark, data_dir).archive
    folder = create_temp_folder(spark)
    write_release_files(archive.lines, archive.due(run_date), folder)
    return folder.path
