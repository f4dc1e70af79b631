"""Serve user requests for an organisation's latest indicators as the requests are logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import now, unix_millis

from care_trends.operators.joins import join_with_key_pushdown
from care_trends.operators.requests import (
    join_requests_to_latest,
    get_latest_indicators,
    filter_organisation_requests,
)
from care_trends.schema import TREND_REQUESTS
from care_trends.storage import Folder
from care_trends.streaming.runner import FileStreamSource, StagingTable


def serve_requests(
    feed: FileStreamSource, monthly: DataFrame, organisation: DataFrame, work: Folder
) -> DataFrame:
    """Append one response per request to ``work/answers``, even if it is duplicated or late.

    The stream deduplicates requests and stages them by micro-batch. Each batch is then processed
    separately: only its org codes are looked up, and its hot keys are salted. Its responses are
    committed with a single rename, so a restart neither loses nor duplicates any.
    """
    deduplicated_df = filter_organisation_requests(
        feed.stream(TREND_REQUESTS)
    ).dropDuplicates(["request_id"])
    # In a stream, now() is the micro-batch timestamp, which stays the same if the batch is replayed.
    staging = StagingTable(
        deduplicated_df.withColumn("batch", unix_millis(now())), "batch", work
    )
    output_dir = (work / "answers").create()
    temp_dir = work.temporary_child("_incoming")

    def build_responses(requests: DataFrame) -> DataFrame:
        org_codes = requests.select("org_code").dropna().distinct()
        filtered_tables = (
            join_with_key_pushdown(table, org_codes, "org_code")
            for table in (monthly, organisation)
        )
        return join_requests_to_latest(
            requests, get_latest_indicators(*filtered_tables)
        )

    def process_new_batches() -> None:
        committed_partitions = set(output_dir.names())
        for batch in sorted(staging.files_per_partition()):
            if (partition := f"batch={batch}") not in committed_partitions:
                build_responses(staging.read([int(batch)])).write.parquet(
                    (temp_dir / partition).path
                )
                (temp_dir / partition).move_to(output_dir / partition)

    staging.fill(feed.interval_seconds, process_new_batches)
    schema = join_requests_to_latest(
        staging.read([]), get_latest_indicators(monthly, organisation)
    ).schema
    return work.spark.read.schema(schema).parquet(output_dir.path).drop("batch")
