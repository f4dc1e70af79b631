"""CSV-backed release source that follows the publisher's directory layout.

A release is a single UTF-8 file. A release too large for a single writer may instead be a
folder of the same name, whose part files form the release when concatenated in name order.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import xor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from care_trends.functions.periods import MONTH_NAMES
from care_trends.operators.line_numbers import (
    PART_ID,
    add_line_numbers,
    with_split_origin,
)
from care_trends.operators.lines import parse_lines
from care_trends.sources.releases import (
    FIRST_RELEASE,
    Release,
    filter_by_releases,
    build_release_calendar,
    create_releases_df,
)
from care_trends.storage import Folder

_CSV_PATH_PATTERN = re.compile(r"(.*?\.csv)(?:/[^/]+)?", re.I | re.DOTALL)
_NUMBERED_CSV_PATTERN = re.compile(r"(-?[0-9]{1,19})\.csv")
_MONTH_YEAR_PATTERN = re.compile(
    rf"({'|'.join(MONTH_NAMES)})-([0-9]{{4}})[^/]*\Z", re.I | re.ASCII
)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class FileVersion(NamedTuple):
    """One version of a physical file."""

    part_id: int
    part_path: str


@dataclass(frozen=True)
class FolderListing:
    """A snapshot of a folder's contents: the ``parts`` of each CSV file, plus ``other_files``.

    As in Spark, empty files and names starting with a dot or an underscore are excluded.
    """

    parts: dict[str, list[FileVersion]]
    other_files: list[str]

    def releases(self) -> list[Release]:
        """List releases: ``<file_id>.csv`` files by ID, then dated files by month, then the rest.

        Unless it comes from the file name, ``file_id`` is a fingerprint of path, size and
        modification time, so a file overwritten in place counts as a new version.
        """
        numbered_releases, named_releases = [], []
        for path, parts in sorted(self.parts.items()):
            if (match := _NUMBERED_CSV_PATTERN.fullmatch(path)) and abs(
                int(match[1])
            ) < 2**63:
                numbered_releases.append(Release(int(match[1]), path))
            else:
                fingerprint = reduce(xor, (part.part_id for part in parts)) % 2**63
                named_releases.append(
                    Release(fingerprint, path, _parse_release_month(path))
                )
        numbered_releases.sort(key=lambda release: release.file_id)
        named_releases.sort(
            key=lambda release: (not release.release_month, release.release_month)
        )
        return numbered_releases + named_releases

    def parts_of(self, releases: Sequence[Release]) -> list[FileVersion]:
        return [
            part
            for release in releases
            for part in self.parts.get(release.file_path, ())
        ]

    def part_table(self, spark: SparkSession, releases: Sequence[Release]) -> DataFrame:
        """Return one row per part file of ``releases``, with its release's ``file_path``."""
        rows = [
            {**part._asdict(), "file_path": release.file_path}
            for release in releases
            for part in self.parts_of([release])
        ]
        column_types = {
            "part_id": pa.int64(),
            "part_path": pa.string(),
            "file_path": pa.string(),
        }
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(column_types))
        )


@dataclass(frozen=True)
class ReleaseFolder:
    """A release source that reads the CSV files under ``root``."""

    root: Folder

    def listing(self) -> FolderListing:
        files_df = self.root.spark.read.load(
            self.root.path, "binaryFile", recursiveFileLookup=True
        )
        listing = FolderListing({}, [])
        prefix = f"{self.root.uri()}/"
        for uri, part_id in sorted(files_df.selectExpr("path", PART_ID).collect()):
            path = uri.removeprefix(prefix)
            if match := _CSV_PATH_PATTERN.fullmatch(path):
                listing.parts.setdefault(match[1], []).append(
                    FileVersion(part_id, path)
                )
            else:
                listing.other_files.append(path)
        return listing

    def due(self, run_date: date, start: date = FIRST_RELEASE) -> list[Release]:
        """Return the releases on the calendar, oldest first, skipping months with no file."""
        calendar_df = build_release_calendar(self.root.spark, run_date, start)
        due_paths = {row.file_path for row in calendar_df.collect()}
        return [
            release
            for release in self.listing().releases()
            if release.file_path in due_paths
        ]

    def parsed_lines(self, releases: Sequence[Release]) -> DataFrame:
        """Return the parsed lines of ``releases`` with their 1-based line numbers.

        Spark sizes input splits by the number of cores currently available. That number is pinned
        for the session so every scan uses the same splits, even as executors are added or removed.
        """
        spark = self.root.spark
        if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
            spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        raw_df = spark.read.text(
            [(self.root / release.file_path).path for release in releases]
        )
        indexed_df = with_split_origin(raw_df).withColumn(
            "row_id", monotonically_increasing_id()
        )
        lines_df = add_line_numbers(
            indexed_df, self.listing().part_table(spark, releases)
        )
        releases_df = broadcast(create_releases_df(spark, releases))
        return parse_lines(lines_df).join(releases_df, "file_path", "left")

    def confirm_unchanged(self, releases: Sequence[Release]) -> None:
        """Raise ``OSError`` if a release changed since listing, as its lines may mix versions."""
        if changed_releases := set(releases).difference(self.listing().releases()):
            paths = ", ".join(sorted(release.file_path for release in changed_releases))
            raise OSError(f"changed while being read, so nothing was loaded: {paths}")


def write_release_files(
    lines_df: DataFrame, releases: Sequence[Release], root: Folder
) -> None:
    """Export archived ``releases`` to their paths under ``root``. The paths must not exist yet.

    Each release is staged in parallel as ordered part files, then published with a single rename.
    """
    lines_df = filter_by_releases(lines_df, releases)
    header_keys_df = create_releases_df(root.spark, releases).selectExpr(
        "file_id", "1L AS line_no"
    )
    # The first line is always read as the header, so add a placeholder if it is missing.
    headers_df = header_keys_df.join(
        lines_df.filter("line_no = 1"), ["file_id", "line_no"], "left"
    )
    sort_keys = [col("file_id"), col("line_no") != 1, col("line_no")]
    staging_dir = root.temporary_child("_incoming") / "releases"
    (
        headers_df.unionByName(lines_df.filter("line_no <> 1"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("file_id", "coalesce(line_text, '') AS line_text")
        .write.partitionBy("file_id")
        .text(staging_dir.path)
    )
    for release in releases:
        (staging_dir / f"file_id={release.file_id}").move_to(root / release.file_path)


def _parse_release_month(path: str) -> str | None:
    match = _MONTH_YEAR_PATTERN.search(path)
    return match and f"{match[2]}-{MONTH_NAMES.index(match[1].title()) + 1:02d}"
