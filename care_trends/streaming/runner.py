"""Helpers to run streaming queries, monitor their progress and read their aggregation state."""

import math
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from care_trends.session import settings
from care_trends.sources.outputs import publish, read_published
from care_trends.storage import Folder

_POLL_SECONDS = 1

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FileStreamSource:
    """A landing folder for fully written files, with the options for streaming from it.

    If ``interval_seconds`` is set, the job keeps running and polls for files at that interval.
    ``max_files`` limits the number of files per micro-batch.
    """

    folder: Folder
    interval_seconds: int | None = None
    max_files: int | None = None

    def stream(
        self, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Stream all files. By default Spark would skip those over a week older than the newest."""
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.max_files:
            options["maxFilesPerTrigger"] = self.max_files
        return self.folder.spark.readStream.load(
            self.folder.path, file_format, schema, **options
        )


def run_stream(
    writer: DataStreamWriter,
    checkpoint_dir: Folder,
    interval_seconds: int | None = None,
    after_batches: Callable[[], object] = lambda: None,
    also_when_idle: bool = False,
) -> None:
    """Run a stream from its checkpoint, calling ``after_batches`` as micro-batches complete.

    The callback runs at least once, so output left stale by a crash is refreshed.
    With ``also_when_idle`` it also runs after every interval with no new data.
    """
    if interval_seconds:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # State grows with the data, so keep it off-heap in RocksDB unless the session sets a provider.
    provider = checkpoint_dir.spark.conf.get(
        _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    )
    with settings(checkpoint_dir.spark, {_STATE_STORE_PROVIDER_KEY: provider}):
        query = writer.option("checkpointLocation", checkpoint_dir.path).start()
    try:
        idle_timeout = (
            interval_seconds if interval_seconds and also_when_idle else math.inf
        )
        last_offset, last_callback_at, finished = None, time.monotonic(), False
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            progress = query.lastProgress
            end_offset = progress.sources[0].endOffset if progress else None
            is_overdue = time.monotonic() - last_callback_at >= idle_timeout
            if (
                end_offset != last_offset
                or is_overdue
                or (finished and last_offset is None)
            ):
                after_batches()
                last_offset, last_callback_at = end_offset, time.monotonic()
    finally:
        query.stop()


@dataclass(frozen=True)
class StagingTable:
    """Streaming ``rows`` written exactly once to ``work/staging``, partitioned by ``partition``.

    Downstream batch jobs read only the partitions they need.
    """

    rows: DataFrame
    partition: str
    work: Folder

    def fill(
        self,
        interval_seconds: int | None = None,
        callback: Callable[[], object] = lambda: None,
    ) -> None:
        """Run the stream, calling ``callback`` after micro-batches and after each idle interval."""
        writer = self.rows.writeStream.format("parquet").partitionBy(self.partition)
        writer = writer.options(path=(self.work / "staging").path, maxRecordsPerFile=0)
        run_stream(
            writer,
            self.work / "progress",
            interval_seconds,
            callback,
            also_when_idle=True,
        )

    def files_per_partition(self) -> Counter[str]:
        """Count the files per partition from the sink's metadata log. Counts never decrease."""
        partition_dirs = (path.split("/")[-2] for path in self._table().inputFiles())
        return Counter(
            dir_name.removeprefix(f"{self.partition}=") for dir_name in partition_dirs
        )

    def read(self, partitions: Sequence[str | int]) -> DataFrame:
        return self._table().filter(col(self.partition).isin(*partitions))

    def _table(self) -> DataFrame:
        folder = (self.work / "staging").create()
        return folder.spark.read.schema(self.rows.schema).parquet(folder.path)


def append_to_table(
    df: DataFrame, feed: FileStreamSource, checkpoint_dir: Folder, table_dir: Folder
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the full table."""
    writer = df.writeStream.format("parquet").option("path", table_dir.path)
    run_stream(writer, checkpoint_dir, feed.interval_seconds)
    return table_dir.spark.read.schema(df.schema).parquet(table_dir.path)


def maintain_summary(
    grouped: GroupedData,
    aggregates: dict[str, Column],
    summarise: Callable[[DataFrame], DataFrame],
    feed: FileStreamSource,
    checkpoint_dir: Folder,
    output_dir: Folder,
) -> DataFrame:
    """Maintain ``aggregates`` over a grouped stream and publish a summary as they change.

    Structured Streaming can't aggregate or rank an aggregate that is still updating. The first
    aggregation is therefore kept in the state store, where each micro-batch updates only its own
    keys after partial aggregation, and ``summarise`` runs on a snapshot from the state data source.
    The aggregates must be count, sum, min or max, whose stored state equals their final value.
    """
    aggregated_df = grouped.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    value_schema = StructType(
        [aggregated_df.schema[name] for name in aggregates]
    ).toNullable()

    def read_state_snapshot() -> DataFrame:
        if not (checkpoint_dir / "commits").has_entries():
            return checkpoint_dir.spark.read.schema(aggregated_df.schema).parquet()
        state_df = checkpoint_dir.spark.read.format("statestore").load(
            checkpoint_dir.path
        )
        return state_df.withColumn("value", col("value").cast(value_schema)).select(
            "key.*", "value.*"
        )

    run_stream(
        aggregated_df.writeStream.outputMode("update").format("noop"),
        checkpoint_dir,
        feed.interval_seconds,
        after_batches=lambda: publish(summarise(read_state_snapshot()), output_dir),
    )
    return read_published(output_dir)
