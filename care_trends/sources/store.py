"""The Spark database that load jobs write to and reports read from."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from care_trends import schema
from care_trends.operators.joins import lookup_join
from care_trends.session import settings
from care_trends.sources.outputs import (
    VersionedOutput,
    AppendOnlyTable,
    isolated_staging_options,
)
from care_trends.storage import Folder, checkpoint

ORGANISATION = "organisation"
MONTHLY_DATA = "monthly_data"

# Spark reads an empty partition value back as null. Periods are never null, so restore it to ''.
_COLUMNS = {
    ORGANISATION: schema.ORGANISATION.names,
    MONTHLY_DATA: ["coalesce(period, '') AS period", "org_code", *schema.MEASURES],
}

_PERIOD_PARTITION_PATTERN = re.compile(r"period=([0-9]{4}-[0-9]{2})")


@dataclass(frozen=True)
class Store:
    """A Spark database with an ``organisation`` table and a ``monthly_data`` table.

    Both are external Parquet tables under ``folder``, alongside the code list and the load logs.
    The files are the source of truth: :meth:`open` rebuilds the catalog entries from them.

    ``monthly_data/`` is versioned: loads append to version 0, and each repair adds a version with
    the partitions it replaces. This avoids leaving superseded rows in a folder that could be
    mistaken for the table itself.
    """

    name: str
    folder: Folder

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Store":
        """Open the database ``name``, creating missing objects without modifying existing data.

        A new database is created at ``location``, or in the session's warehouse by default.
        """
        if not re.fullmatch(r"[A-Za-z0-9_]+", name):
            raise ValueError(
                f"a database name takes letters, digits and underscores: {name!r}"
            )
        requested_uri = Folder(spark, location).uri() if location else None
        location_clause = (
            f" LOCATION {_to_sql_literal(requested_uri)}" if requested_uri else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location_clause}")
        folder = Folder(spark, unquote(spark.catalog.getDatabase(name).locationUri))
        if requested_uri and folder.uri() != requested_uri:
            raise ValueError(
                f"database {name} already lies at {folder.path}, not at {location}"
            )
        store = cls(name, folder)
        if any(entry.startswith("period=") for entry in store._editions.folder.names()):
            raise ValueError(
                f"move the period folders of {name} into {store._loaded.path}"
            )
        store._create_table(ORGANISATION, schema.ORGANISATION, folder / ORGANISATION)
        store._create_table(MONTHLY_DATA, schema.MONTHLY_DATA, store._loaded, "period")
        store._attach_periods()
        return store

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def organisation(self) -> DataFrame:
        return self._read(ORGANISATION)

    @property
    def monthly(self) -> DataFrame:
        return self._read(MONTHLY_DATA)

    @property
    def code_list(self) -> Folder:
        return self.folder / "code_list"

    @property
    def reports(self) -> Folder:
        return self.folder / "reports"

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Malformed lines rejected by loads, deduplicated across repeated downloads."""
        return get_quarantine_table(self.folder, ("file_path", "line_no", "line_text"))

    @property
    def loaded_releases(self) -> AppendOnlyTable:
        """Release versions that are fully loaded and don't need to be read again."""
        return AppendOnlyTable(
            self.folder / "loaded_releases",
            schema.LOADED_RELEASES,
            ("file_id", "file_path"),
        )

    @property
    def load_history(self) -> AppendOnlyTable:
        """Lineage (run date, file and line number) of each row added by a backfill."""
        return AppendOnlyTable(
            self.folder / "load_history", schema.LOAD_HISTORY, schema.MONTHLY_KEY
        )

    def monthly_in(self, periods: Sequence[str]) -> DataFrame:
        """Return the rows for the given ``YYYY-MM`` periods, pruning all other partitions."""
        periods_sql = ", ".join(map(_to_sql_literal, periods))
        monthly_df = self.spark.table(self._table(MONTHLY_DATA))
        return monthly_df.filter(
            f"period IN ({periods_sql})" if periods_sql else "false"
        )

    def files_of(self, table: str) -> DataFrame:
        """Snapshot the current file names of ``table`` for later use with :meth:`flag_new`."""
        files_df = (
            self._read(table, "_metadata.file_name").select("file_name").distinct()
        )
        return checkpoint(files_df)

    def flag_new(self, table: str, snapshot_df: DataFrame) -> DataFrame:
        """Return all rows of ``table``, with ``is_new`` true if appended since ``snapshot_df``.

        Appends never modify existing files, so file names identify new rows without a shuffle.
        """
        old_files_df = snapshot_df.withColumn("is_new", lit(False))
        df = lookup_join(
            self._read(table, "_metadata.file_name"),
            old_files_df,
            ["file_name"],
            "left",
        )
        return df.fillna(True, "is_new").drop("file_name")

    def append_organisations(self, df: DataFrame) -> None:
        """Append organisations. The caller must ensure that their codes are new."""
        self._append(
            ORGANISATION, df.selectExpr(*schema.ORGANISATION.names).hint("rebalance")
        )

    def append_monthly(self, df: DataFrame) -> None:
        """Append monthly rows. The caller must ensure that their keys are new."""
        self._append(MONTHLY_DATA, _cluster_by_period(df))

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite the ``YYYY-MM`` period partitions that appear in ``df``.

        The data is written to a new version before the partition locations are updated, so ``df``
        may be derived from the table itself and a failure at any point loses no data.
        """
        writer = _cluster_by_period(df).write.format("parquet").partitionBy("period")
        self._point_at([self._editions.add(writer)])

    @property
    def _editions(self) -> VersionedOutput:
        return VersionedOutput(self.folder / MONTHLY_DATA)

    @property
    def _loaded(self) -> Folder:
        return self._editions.edition(0)

    def _table(self, table: str) -> str:
        return f"`{self.name}`.{table}"

    def _read(self, table: str, *extra_cols: str) -> DataFrame:
        return self.spark.table(self._table(table)).selectExpr(
            *_COLUMNS[table], *extra_cols
        )

    def _create_table(
        self, table: str, table_schema: StructType, folder: Folder, *partition_cols: str
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(table)} ({table_schema.toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {_to_sql_literal(folder.create().path)}"
        )

    def _append(self, table: str, df: DataFrame) -> None:
        table_cols = self.spark.table(self._table(table)).columns
        with settings(self.spark, isolated_staging_options()):
            df.selectExpr(*table_cols).write.insertInto(self._table(table))

    def _attach_periods(self) -> None:
        """Register partitions missing from the catalog because it is new or a job was killed."""
        if self._loaded.has_entries():
            self.spark.catalog.recoverPartitions(self._table(MONTHLY_DATA))
        self._point_at(
            [
                version
                for version in self._editions.complete()
                if version != self._loaded
            ]
        )

    def _point_at(self, versions: Sequence[Folder]) -> None:
        """Set each period partition's location to the last of ``versions`` that contains it."""
        locations = {
            f"PARTITION (period = '{match[1]}')": _to_sql_literal(
                (version / match[0]).path
            )
            for version in versions
            for match in filter(
                None, map(_PERIOD_PARTITION_PATTERN.fullmatch, version.names())
            )
        }
        if not locations:
            return
        table = self._table(MONTHLY_DATA)
        partition_clauses = " ".join(
            f"{spec} LOCATION {path}" for spec, path in locations.items()
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")
        for spec, path in locations.items():
            self.spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {path}")
        self.spark.catalog.refreshTable(table)


def get_quarantine_table(
    folder: Folder, keys: Sequence[str] = ("file_id", "line_no")
) -> AppendOnlyTable:
    """Return the quarantine table for malformed lines under ``folder``."""
    return AppendOnlyTable(folder / "quarantine", schema.QUARANTINE, keys)


def _cluster_by_period(monthly_df: DataFrame) -> DataFrame:
    """Cluster rows into few files per period, sorted so ``org_code`` filters skip Parquet pages.

    Unlike a repartition, a rebalance splits a skewed period across as many tasks as needed.
    """
    df = monthly_df.selectExpr(*schema.MONTHLY_DATA.names)
    return df.hint("rebalance", col("period")).sortWithinPartitions(*schema.MONTHLY_KEY)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
