"""Sum an array of model statistics in a single pass over a DataFrame."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from care_trends.session import register_pickle_by_value

register_pickle_by_value(__name__)

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def sum_over_batches(df: DataFrame, measure: BatchAggregator) -> np.ndarray:
    """Return the flattened sum of ``measure`` over all Arrow batches, collecting only the result."""
    return (
        df.mapInArrow(partial(_sum_partition, measure), "position long, amount double")
        .groupBy("position")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("position")["amount"]
        .to_numpy()
    )


def _sum_partition(
    measure: BatchAggregator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_sums = np.ravel(sum(map(measure, batches), 0.0))
    yield pa.record_batch(
        {"position": np.arange(len(partial_sums)), "amount": partial_sums}
    )
