"""Staging of a job's input lines, so that all its writes share one parse and one shuffle."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from care_trends.operators.dedup import first_per_key, last_per_key
from care_trends.operators.lines import (
    filter_malformed_lines,
    filter_valid_lines,
    keep_text_if_malformed,
)
from care_trends.sources.outputs import AppendOnlyTable
from care_trends.sources.releases import LOAD_ORDER, LineSource, Release
from care_trends.storage import passing_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The deduplicated ``valid`` lines, their ``periods``, and all ``malformed`` lines."""

    valid: DataFrame
    periods: list[str]
    malformed: DataFrame
    n_malformed: int

    def set_aside_malformed(self, quarantine: AppendOnlyTable) -> None:
        """Append any malformed lines to ``quarantine`` and log a warning."""
        if self.n_malformed:
            quarantine.add(self.malformed)
            logger.warning(
                "%d malformed lines are in %s", self.n_malformed, quarantine.folder.path
            )


@contextmanager
def staged_batch(
    source: LineSource, releases: Sequence[Release], keep_last: bool = False
) -> Iterator[Batch]:
    """Deduplicate lines and stage them as temporary Parquet files for the ``with`` block.

    Keeps the first line per key in load order, or the last if ``keep_last`` is set. The files are
    partitioned by ``kind``, so each downstream write reads only the rows and columns it needs.
    """
    parsed = source.parsed_lines(releases)
    # Give each malformed line a unique key so that deduplication never drops it.
    lines = keep_text_if_malformed(
        parsed.filter("kind IN ('valid', 'malformed')")
    ).selectExpr(
        "*",
        "if(kind = 'valid', NULL, release_no) AS bad_release",
        "if(kind = 'valid', NULL, line_no) AS bad_line",
    )
    deduplicate = last_per_key if keep_last else first_per_key
    keys = ["org_code", "period", "bad_release", "bad_line"]
    deduplicated = deduplicate(lines, keys, LOAD_ORDER).drop("bad_release", "bad_line")
    with passing_folder(parsed.sparkSession) as staging_dir:
        path = (staging_dir / "lines").path
        deduplicated.write.partitionBy("kind").parquet(path)
        source.confirm_unchanged(releases)
        staged = staging_dir.spark.read.schema(deduplicated.schema).parquet(path)
        # Parsing accepts only valid months, so the set of periods is small enough to collect.
        periods, n_malformed = staged.agg(
            expr("collect_set(period) FILTER (WHERE kind = 'valid')"),
            expr("count_if(kind = 'malformed')"),
        ).first()
        yield Batch(
            filter_valid_lines(staged),
            periods,
            filter_malformed_lines(staged),
            n_malformed,
        )
