"""Reader for the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from care_trends import schema
from care_trends.sources.archive import ReleaseArchive


@dataclass(frozen=True)
class TableReader:
    """Reads ``<data_dir>/<table>.parquet`` with an explicit schema to avoid schema inference."""

    spark: SparkSession
    data_dir: str

    @property
    def organisation(self) -> DataFrame:
        return self._read("organisation", schema.ORGANISATION)

    @property
    def monthly(self) -> DataFrame:
        return self._read("monthly_data", schema.MONTHLY_DATA)

    @property
    def requests(self) -> DataFrame:
        return self._read("trend_requests", schema.TREND_REQUESTS)

    @property
    def archive(self) -> ReleaseArchive:
        return ReleaseArchive(
            self._read("release_files", schema.RELEASE_FILES),
            self._read("release_lines", schema.RELEASE_LINES),
        )

    def _read(self, table: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
