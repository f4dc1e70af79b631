"""Spark helpers shared by the operators: materialising results and joining them by row key."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    translate,
    xxhash64,
)

from care_trends.operators.joins import broadcast_if_small
from care_trends.session import settings
from care_trends.storage import ChunkedFolder, create_temp_folder

ROW_KEY = ("doc_id", "text_hash")

# A column with more distinct values than there are languages can't be a language label.
MAX_LANGUAGES = 10_000

# Parquet options for large, already compressed values: keep row groups small enough to read whole.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

_ARROW_BATCH_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes to reduce Python worker memory use."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def sanitise_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(column: Column | str) -> Column:
    return translate(column, ascii_uppercase, ascii_lowercase)


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so the optimiser can't inline it."""
    return explode(array(column))


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage, clean up shuffle files and read it back."""
    spark = df.sparkSession
    path = (create_temp_folder(spark) / "table").path
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PartitionedTable(ChunkedFolder):
    """A Parquet table partitioned by ``portion``. All appends must have the same schema."""

    def append(self, df: DataFrame, **options: str) -> None:
        """Append ``df`` to the table and clean up its shuffle files."""
        self._schema = df.schema
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**options).parquet(self._folder.path, "append", "portion")

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)


def validate_language_count(docs: DataFrame) -> None:
    """Check the cardinality of ``lang``, so that bounded per-language data is safe to broadcast."""
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values: they aren't languages"
        )


def row_key() -> list[Column]:
    """Return a compact key that distinguishes documents even when ids are null or duplicated."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to ``results`` by row key, broadcasting small results to avoid a shuffle."""
    left_hash, right_id, right_hash = (
        unique_column_name(docs, name)
        for name in ("own_hash", "found_id", "found_hash")
    )
    right = results.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    condition = expr(f"doc_id <=> {right_id} AND {left_hash} = {right_hash}")
    joined = docs.withColumn(left_hash, row_key()[1]).join(
        broadcast_if_small(right), condition, how
    )
    return joined.drop(left_hash, right_id, right_hash)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
