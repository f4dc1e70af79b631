"""Ingest release files as they land, ignoring the calendar: late CSV files are loaded too.

The stream parses each file exactly once into a staging table partitioned by file. The batch load
then picks up the files missing from the store and reads only their partitions. Files that are
pending at the same time are loaded in the order of :meth:`FolderListing.releases`.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from care_trends.jobs.load import export_code_list, load_releases
from care_trends.operators.line_numbers import add_line_numbers, with_split_origin
from care_trends.operators.lines import mark_headers, parse_text, keep_text_if_malformed
from care_trends.sources.release_folder import FolderListing, ReleaseFolder
from care_trends.sources.releases import Release, create_releases_df
from care_trends.sources.store import Store
from care_trends.storage import Folder
from care_trends.streaming.runner import FileStreamSource, StagingTable

logger = logging.getLogger(__name__)


def release_from_file_id(file_id: int) -> Release:
    """Return the release for the file named ``<file_id>.csv``."""
    return Release(file_id, f"{file_id}.csv")


def ingest_landed_files(
    feed: FileStreamSource, store: Store, work: Folder
) -> dict[str, str]:
    """Insert new keys from the landed files into ``store`` and keep its code list up to date.

    A file stream never reads a path twice, so a file overwritten in place is read directly from the
    folder instead. Logs the skipped files and returns them as a mapping of path to reason.
    """
    text_df = feed.stream("value string", "text").filter(
        r"_metadata.file_path RLIKE '(?i)\\.csv(/|$)'"
    )
    parsed_df = keep_text_if_malformed(parse_text(with_split_origin(text_df)))
    staging = StagingTable(parsed_df, "part_id", work)
    folder = ReleaseFolder(feed.folder)

    last_listing, skipped = None, {}
    while True:
        # List first, so that every listed file is fully staged once the stream has caught up.
        listing = folder.listing()
        if listing != last_listing:
            staging.fill()
            staged_source = _StagingLineSource(
                staging, listing, set(staging.files_per_partition())
            )
            for is_staged, releases in groupby(listing.releases(), staged_source.holds):
                load_releases(
                    store, staged_source if is_staged else folder, list(releases)
                )
            if not listing.parts:
                export_code_list(store)
            last_listing = listing
            already_logged = skipped
            skipped = staged_source.skipped_files()
            for path in sorted(skipped.keys() - already_logged.keys()):
                logger.warning(
                    "skipped %s in %s: %s", path, feed.folder.path, skipped[path]
                )
        if not feed.interval_seconds:
            return skipped
        time.sleep(feed.interval_seconds)


@dataclass(frozen=True)
class _StagingLineSource:
    """Adapter that exposes the staging table as a source for batch loads."""

    staging: StagingTable
    listing: FolderListing
    part_ids: set[str]

    def holds(self, release: Release) -> bool:
        return all(
            str(part.part_id) in self.part_ids
            for part in self.listing.parts_of([release])
        )

    def skipped_files(self) -> dict[str, str]:
        """Map skipped paths to reasons. A file ID identifies one version, so rewrites can't be loaded."""
        rewritten = {
            release.file_path: "rewritten under the same number"
            for release in self.listing.releases()
            if release == release_from_file_id(release.file_id)
            and not self.holds(release)
        }
        return dict.fromkeys(self.listing.other_files, "not a CSV file") | rewritten

    def parsed_lines(self, releases: Sequence[Release]) -> DataFrame:
        staged_df = self.staging.read(
            [part.part_id for part in self.listing.parts_of(releases)]
        )
        spark = staged_df.sparkSession
        # A stream can't assign row numbers, but it writes each input split to one file in read order.
        indexed_df = staged_df.withColumn("row_id", col("_metadata.row_index"))
        numbered_df = mark_headers(
            add_line_numbers(indexed_df, self.listing.part_table(spark, releases))
        )
        return numbered_df.join(
            broadcast(create_releases_df(spark, releases)), "file_path"
        )

    def confirm_unchanged(self, releases: Sequence[Release]) -> None:
        """Do nothing, because staged lines are immutable."""
