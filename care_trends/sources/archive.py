"""Table-backed release source that holds every file version and its raw text lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    to_date,
    when,
)

from care_trends.operators.joins import lookup_join
from care_trends.operators.lines import parse_lines, filter_valid_lines
from care_trends.sources.releases import (
    FIRST_RELEASE,
    Release,
    collect_releases,
    filter_by_releases,
    build_release_calendar,
    create_releases_df,
)

# Any other status means an error page, a partial download or no response.
_IS_USABLE = "http_status <=> 200"


@dataclass(frozen=True)
class ReleaseArchive:
    """Version history of published files. For a given path, a higher ``file_id`` is newer."""

    files: DataFrame
    lines: DataFrame

    def usable_versions(self) -> DataFrame:
        """Return ``file_id`` and ``file_path`` for each successfully downloaded version."""
        return self.files.filter(_IS_USABLE).select("file_id", "file_path")

    def usable_lines(self) -> DataFrame:
        """Return the raw lines of all usable versions, regardless of path or landing time."""
        return self.lines_of(self.usable_versions())

    def lines_of(self, versions_df: DataFrame) -> DataFrame:
        """Return the raw lines joined to ``versions_df`` on ``file_id``."""
        return lookup_join(self.lines, versions_df, ["file_id"])

    def availability(self, run_date: date, start: date = FIRST_RELEASE) -> DataFrame:
        """Return each calendar month's latest file version that landed before ``run_date``.

        If that version is unusable (e.g. withdrawn), there is no fallback to an earlier one.
        """
        latest_df = (
            self.files.filter(to_date("landed_at") < lit(run_date))
            .groupBy("file_path")
            .agg(
                count("*").alias("n_versions"),
                F.max("file_id").alias("file_id"),
                max_by("http_status", "file_id").alias("http_status"),
            )
        )
        calendar_df = build_release_calendar(self.files.sparkSession, run_date, start)
        return calendar_df.join(latest_df, "file_path", "left").selectExpr(
            "release_month",
            "file_path",
            "coalesce(n_versions, 0) AS n_versions",
            "file_id",
            "http_status",
            f"{_IS_USABLE} AS is_available",
        )

    def due(self, run_date: date, start: date = FIRST_RELEASE) -> list[Release]:
        """Return the releases to load on ``run_date``, oldest first."""
        return collect_releases(
            self.availability(run_date, start).filter("is_available")
        )

    def skipped(self, run_date: date, start: date = FIRST_RELEASE) -> DataFrame:
        """Return the versions skipped on ``run_date``, each with the first matching ``reason``."""
        latest_df = self.availability(run_date, start).selectExpr(
            "file_path", "release_month", "file_id AS latest_id"
        )
        reason = (
            when(to_date("landed_at") >= lit(run_date), "not_landed")
            .when(isnull("release_month"), "off_calendar")
            .when(expr("file_id < latest_id"), "superseded")
            .when(~expr(_IS_USABLE), "unusable")
        )
        flagged_df = self.files.join(latest_df, "file_path", "left").withColumn(
            "reason", reason
        )
        return flagged_df.filter("reason IS NOT NULL").select(
            "file_id", "file_path", "reason"
        )

    def first_due(
        self, run_dates: Sequence[date], start: date = FIRST_RELEASE
    ) -> dict[Release, date]:
        """Map each version due on any of ``run_dates`` to its first such date, in load order.

        A version is due on the first run it is visible to, unless a later version of the same path
        is visible by then. The result contains at most one version per run and calendar month.
        """
        if not run_dates:
            return {}
        dates_sql = ", ".join(
            f"DATE '{run_date.isoformat()}'" for run_date in run_dates
        )
        is_visible = (
            "to_date(landed_at) < run AND release_month < date_format(run, 'yyyy-MM')"
        )
        later_versions_window = (
            Window.partitionBy("file_path")
            .orderBy(desc("file_id"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        calendar_df = build_release_calendar(
            self.files.sparkSession, max(run_dates), start
        )
        schedule_df = (
            self.files.join(broadcast(calendar_df), "file_path")
            .withColumn(
                "run_date",
                expr(f"array_min(filter(array({dates_sql}), run -> {is_visible}))"),
            )
            .withColumn("replaced_on", F.min("run_date").over(later_versions_window))
            .filter(f"{_IS_USABLE} AND run_date IS NOT NULL")
            .filter("replaced_on IS NULL OR run_date < replaced_on")
            .select("run_date", "release_month", "file_id", "file_path")
        )
        return {
            Release(file_id, file_path, release_month): run_date
            for run_date, release_month, file_id, file_path in sorted(
                schedule_df.collect()
            )
        }

    def parsed_lines(self, releases: Sequence[Release]) -> DataFrame:
        """Return the parsed lines of ``releases``."""
        releases_df = broadcast(create_releases_df(self.lines.sparkSession, releases))
        return parse_lines(filter_by_releases(self.lines, releases)).join(
            releases_df, "file_id"
        )

    def confirm_unchanged(self, releases: Sequence[Release]) -> None:
        """Do nothing, since archived versions are immutable."""

    def due_lines(self, run_date: date) -> DataFrame:
        """Return valid lines of releases due on ``run_date``, keeping duplicates and revisions."""
        return filter_valid_lines(self.parsed_lines(self.due(run_date)))
