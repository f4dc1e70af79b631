"""The release calendar and the protocols that release sources implement."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_format, lit

from care_trends.functions.periods import release_path

# The first month published with the 22-field schema.
FIRST_RELEASE = date(2020, 8, 1)

# Lines are loaded in release order, then by line number within each file.
LOAD_ORDER = ("release_no", "line_no")

_RELEASE_COLUMNS = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "release_month": pa.string(),
        "release_no": pa.int32(),
    }
)


@dataclass(frozen=True)
class Release:
    """One version of a release file. A republished file has a new ``file_id``."""

    file_id: int
    file_path: str
    release_month: str | None = None


class LineSource(Protocol):
    """Protocol for sources that provide parsed release lines."""

    def parsed_lines(self, releases: Sequence[Release]) -> DataFrame:
        """Return numbered, parsed lines, including the columns from :func:`create_releases_df`."""

    def confirm_unchanged(self, releases: Sequence[Release]) -> None:
        """Raise an error if any of ``releases`` has changed since it was listed."""


class ReleaseSource(LineSource, Protocol):
    """A line source that also determines which releases a monthly run should load."""

    def due(self, run_date: date, start: date = FIRST_RELEASE) -> list[Release]:
        """Return the usable release for each calendar month that has one, oldest first."""


def build_release_calendar(
    spark: SparkSession, run_date: date, start: date = FIRST_RELEASE
) -> DataFrame:
    """Return each month and its file path, from ``start`` through the month before ``run_date``."""
    n_months = (run_date.year - start.year) * 12 + run_date.month - start.month
    month = add_months(lit(start.replace(day=1)), col("id").cast("int"))
    return spark.range(0, max(n_months, 0), numPartitions=1).select(
        date_format(month, "yyyy-MM").alias("release_month"),
        release_path(month).alias("file_path"),
    )


def collect_releases(due_df: DataFrame) -> list[Release]:
    """Collect releases to the driver, oldest first. ``due_df`` has at most one row per month."""
    rows = due_df.select("file_id", "file_path", "release_month").collect()
    return sorted(
        (Release(*row) for row in rows), key=lambda release: release.release_month
    )


def create_releases_df(spark: SparkSession, releases: Sequence[Release]) -> DataFrame:
    """Create a DataFrame from ``releases``, with each one's list index as ``release_no``."""
    rows = [
        {**asdict(release), "release_no": index}
        for index, release in enumerate(releases)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RELEASE_COLUMNS))


def filter_by_releases(df: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Filter ``df`` by ``file_id``, using literals so predicate pushdown can skip other files."""
    file_ids_sql = ", ".join(str(release.file_id) for release in releases)
    return df.filter(f"file_id IN ({file_ids_sql})" if file_ids_sql else "false")
