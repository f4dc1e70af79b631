"""Versioned outputs and append-only tables. Neither deletes files.

A versioned output writes each result to a new numbered folder (an *edition*). Readers use the
latest committed version, so failed or in-progress writes are never visible. An append-only table
only inserts rows with new keys. Both assume a single writer at a time.
"""

import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from care_trends.operators.dedup import unseen
from care_trends.storage import Folder

_EDITION_NAME = re.compile(r"edition-([0-9]+)")


@dataclass(frozen=True)
class VersionedOutput:
    """An output whose versions are stored as ``<folder>/edition-<number>``."""

    folder: Folder

    def add(self, writer: DataFrameWriter) -> Folder:
        """Save the next version using ``writer`` and return its folder."""
        version = self.edition(max(self._numbers(), default=0) + 1)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version.path
        )
        return version

    def complete(self) -> list[Folder]:
        """Return the folders of all committed versions, oldest first."""
        return [
            version
            for version in map(self.edition, self._numbers())
            if _is_committed(version)
        ]

    def latest(self) -> Folder:
        """Return the folder of the latest committed version."""
        for version in map(self.edition, reversed(self._numbers())):
            if _is_committed(version):
                return version
        raise FileNotFoundError(f"nothing has been published in {self.folder.path}")

    def edition(self, version_number: int) -> Folder:
        return self.folder / f"edition-{version_number:06d}"

    def _numbers(self) -> list[int]:
        matches = map(_EDITION_NAME.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)


def publish(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as a new Parquet version in ``folder`` and read it back."""
    version = VersionedOutput(folder).add(df.write.format("parquet"))
    return folder.spark.read.schema(df.schema).parquet(version.path)


def read_published(folder: Folder) -> DataFrame:
    """Read the latest committed Parquet version in ``folder``."""
    return folder.spark.read.parquet(VersionedOutput(folder).latest().path)


def isolated_staging_options() -> dict[str, int]:
    """Return options that give an append its own staging directory.

    By default, all appends to a path stage their files in ``_temporary/0``. Files left there by a
    killed job would be committed by the next append, duplicating those rows.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)}


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with idempotent appends: rerunning a job never duplicates a key."""

    folder: Folder
    columns: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table doesn't exist yet."""
        paths = [self.folder.path] if self.folder.exists() else []
        return self.folder.spark.read.schema(self.columns).parquet(*paths)

    def add(self, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table."""
        if self.folder.exists():
            df = unseen(df, self.read(), self.keys)
        output_df = df.selectExpr(*self.columns.names).hint("rebalance")
        output_df.write.options(**isolated_staging_options()).parquet(
            self.folder.path, mode="append"
        )


def _is_committed(version: Folder) -> bool:
    return (version / "_SUCCESS").exists()
