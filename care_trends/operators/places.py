"""Exact per-key row numbering and positional joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from care_trends.storage import checkpoint


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Column, output_col: str = "place"
) -> DataFrame:
    """Number the rows of each key from 0 in ascending ``order``. Null is treated as a regular key.

    A single range shuffle partitions the rows evenly, so a hot key spans many tasks. A row's number
    is its position among the key's rows in its partition plus their count in earlier partitions.
    """
    keyed_df = df.select(
        struct(*keys).alias("key"), order.alias("order"), struct("*").alias("row")
    )
    partitioned_df = checkpoint(
        keyed_df.repartitionByRange("key", "order")
        .sortWithinPartitions("key", "order")
        .withColumns(
            {"slice": spark_partition_id(), "id": monotonically_increasing_id()}
        )
        .drop("order")
    )
    running_count = F.sum("n").over(Window.partitionBy("key").orderBy("slice"))
    offsets_df = (
        partitioned_df.groupBy("key", "slice")
        .agg(count("*").alias("n"), F.min("id").alias("first_id"))
        .select(
            "key", "slice", (running_count - col("n") - col("first_id")).alias("shift")
        )
    )
    return partitioned_df.join(offsets_df, ["key", "slice"]).select(
        "row.*", expr("id + shift").alias(output_col)
    )


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Column,
    right_order: Column,
) -> DataFrame:
    """Join the n-th left row of each key to its n-th right row, using null-safe key matching."""
    join_key = struct(*keys, "place").alias("turn")
    numbered_left_df = add_row_number(left, keys, left_order).withColumn(
        "turn", join_key
    )
    numbered_right_df = (
        add_row_number(right, keys, right_order)
        .withColumn("turn", join_key)
        .drop(*keys, "place")
    )
    return numbered_left_df.join(numbered_right_df, "turn").drop("turn", "place")
