"""Insert-only release loads. The first line per key is kept, and stored rows are never updated.

There are no cross-table transactions, so consistency relies on write order: organisations first,
then their monthly rows, then the record that marks a release as loaded. Every write inserts only
missing rows, so the next run completes an interrupted one.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when

from care_trends.jobs.batch import Batch, staged_batch
from care_trends.operators.dedup import first_per_key, unseen
from care_trends.operators.lines import filter_valid_lines
from care_trends.operators.series import select_indicators
from care_trends.schema import MONTHLY_KEY, ORGANISATION
from care_trends.session import run_concurrently
from care_trends.sources.archive import ReleaseArchive
from care_trends.sources.code_list import CodeList, publish_code_list
from care_trends.sources.releases import (
    FIRST_RELEASE,
    LOAD_ORDER,
    LineSource,
    Release,
    ReleaseSource,
    filter_by_releases,
    create_releases_df,
)
from care_trends.sources.store import Store
from care_trends.storage import checkpoint

logger = logging.getLogger(__name__)


def load_due_releases(
    store: Store, source: ReleaseSource, run_date: date, start: date = FIRST_RELEASE
) -> CodeList:
    """Load due releases and export the code list, for a monthly run or the initial backfill."""
    return load_releases(store, source, source.due(run_date, start))


def load_releases(
    store: Store, source: LineSource, releases: Sequence[Release]
) -> CodeList:
    """Load ``releases`` in order, skipping versions already loaded, and export the code list."""
    pending = get_pending_releases(store, releases)
    if not pending:
        return export_code_list(store)
    with staged_batch(source, pending) as batch:
        run_concurrently(
            lambda: batch.set_aside_malformed(store.quarantine),
            lambda: store.append_organisations(
                new_organisations(batch.valid, store.organisation)
            ),
        )
        code_list, _ = run_concurrently(
            lambda: export_code_list(store),
            lambda: store.append_monthly(_new_monthly_rows(batch, store)),
        )
    _mark_loaded(store, pending)
    return code_list


def load_organisations(
    store: Store, source: LineSource, releases: Sequence[Release]
) -> None:
    """Insert the new organisations in ``releases`` without modifying the monthly table."""
    if pending := get_pending_releases(store, releases):
        valid_lines = filter_valid_lines(source.parsed_lines(pending))
        new_orgs = checkpoint(new_organisations(valid_lines, store.organisation))
        source.confirm_unchanged(pending)
        store.append_organisations(new_orgs)


def load_until_malformed(
    store: Store, source: ReleaseSource, run_date: date, start: date = FIRST_RELEASE
) -> DataFrame:
    """Load due releases, stopping before the first one that contains a malformed line.

    Returns the ``outcome`` and inserted row counts for each release not previously loaded.
    """
    pending = get_pending_releases(store, source.due(run_date, start))
    n_loadable = len(pending)
    bad_line = None
    release_no = col("release_no")
    with staged_batch(source, pending) as batch:
        if batch.n_malformed:
            bad_row = batch.malformed.orderBy(*LOAD_ORDER).first()
            n_loadable, bad_line = bad_row.release_no, bad_row.line_no
            logger.error(
                "stopping at %s, line %d: bad %s",
                bad_row.file_path,
                bad_line,
                bad_row.reason,
            )
        loadable_batch = replace(
            batch, valid=batch.valid.filter(release_no < n_loadable)
        )
        new_orgs = checkpoint(
            new_organisations(loadable_batch.valid, store.organisation)
        )
        new_rows = checkpoint(_new_monthly_rows(loadable_batch, store))
    store.append_organisations(new_orgs)
    store.append_monthly(new_rows)
    _mark_loaded(store, pending[:n_loadable])
    export_code_list(store)

    outcome = when(release_no < n_loadable, "loaded").when(
        release_no == n_loadable, "failed"
    )
    return (
        create_releases_df(store.spark, pending)
        .join(_count_per_release(new_rows, "rows_added"), "release_no", "left")
        .join(_count_per_release(new_orgs, "organisations_added"), "release_no", "left")
        .fillna(0)
        .select(
            "release_month",
            "file_id",
            outcome.otherwise("not_reached").alias("outcome"),
            when(release_no == n_loadable, lit(bad_line))
            .cast("long")
            .alias("first_bad_line"),
            "rows_added",
            "organisations_added",
        )
    )


def replay_runs(
    store: Store,
    archive: ReleaseArchive,
    run_dates: Sequence[date],
    start: date = FIRST_RELEASE,
) -> None:
    """Replay the loads for ``run_dates`` and record the lineage of each inserted row.

    A release version can only insert rows in the first run in which it is due. Ordering versions
    by that run therefore reproduces all the runs in a single pass over the lines.
    """
    first_run_dates = archive.first_due(run_dates, start)
    pending = get_pending_releases(store, list(first_run_dates))
    runs = pa.table(
        {
            "file_id": pa.array([release.file_id for release in pending], pa.int64()),
            "run_date": pa.array(
                [first_run_dates[release] for release in pending], pa.date32()
            ),
        }
    )
    with staged_batch(archive, pending) as batch:
        batch.set_aside_malformed(store.quarantine)
        store.append_organisations(new_organisations(batch.valid, store.organisation))
        new_rows = checkpoint(_new_monthly_rows(batch, store))
    # Write the lineage first, because it can't be derived once the rows are stored.
    lineage = select_indicators(new_rows, "file_id", "line_no")
    store.load_history.add(
        lineage.join(broadcast(store.spark.createDataFrame(runs)), "file_id")
    )
    store.append_monthly(new_rows)
    _mark_loaded(store, pending)
    export_code_list(store)


def monthly_run_dates(first: date, last: date) -> list[date]:
    """Return ``first`` and the same day of each later month, up to and including ``last``."""
    if first.day > 28:
        raise ValueError("a monthly run needs a day that every month has")
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    dates = (date(month // 12, month % 12 + 1, first.day) for month in months)
    return [run_date for run_date in dates if run_date <= last]


def export_code_list(store: Store) -> CodeList:
    """Refresh the store's CSV code list from the organisation table and log its location."""
    code_list = publish_code_list(store.organisation, store.code_list)
    logger.info("the current code list is in %s", code_list.location.path)
    return code_list


def get_pending_releases(store: Store, releases: Sequence[Release]) -> list[Release]:
    """Return the ``releases`` that have not been fully loaded into the store."""
    loaded_df = filter_by_releases(store.loaded_releases.read(), releases).select(
        "file_id", "file_path"
    )
    loaded_keys = {tuple(row) for row in loaded_df.collect()}
    pending = [
        item for item in releases if (item.file_id, item.file_path) not in loaded_keys
    ]
    logger.info(
        "%d of %d releases are new to %s", len(pending), len(releases), store.name
    )
    return pending


def first_seen_organisations(valid_lines: DataFrame) -> DataFrame:
    """Return one row per organisation code, with the parent and name from its first line."""
    return first_per_key(
        valid_lines.select(*ORGANISATION.names, *LOAD_ORDER), ["org_code"], LOAD_ORDER
    )


def new_organisations(valid_lines: DataFrame, existing_orgs: DataFrame) -> DataFrame:
    """Return the organisations in ``valid_lines`` that are not in ``existing_orgs``."""
    return unseen(first_seen_organisations(valid_lines), existing_orgs, ["org_code"])


def _new_monthly_rows(batch: Batch, store: Store) -> DataFrame:
    return unseen(batch.valid, store.monthly_in(batch.periods), MONTHLY_KEY)


def _count_per_release(lines: DataFrame, count_col: str) -> DataFrame:
    return lines.groupBy("release_no").agg(count("*").alias(count_col))


def _mark_loaded(store: Store, releases: Sequence[Release]) -> None:
    store.loaded_releases.add(create_releases_df(store.spark, releases))
