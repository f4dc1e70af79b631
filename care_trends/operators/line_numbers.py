"""Assign exact line numbers to files that are read in parallel splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, xxhash64

from care_trends.operators.joins import lookup_join
from care_trends.storage import checkpoint

# Identifies one version of a physical file, either a whole release or one of its part files.
PART_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def with_split_origin(text_df: DataFrame) -> DataFrame:
    """Select each line of a text scan with its source file ID and its split's byte offset."""
    return text_df.selectExpr(
        f"{PART_ID} AS part_id",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def add_line_numbers(lines_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Replace ``part_id``, ``split_start`` and ``row_id`` with ``file_path`` and ``line_no``.

    ``row_id`` must be consecutive within a split. ``parts_df`` maps each part to its ``part_path``
    and the ``file_path`` of its release. A first pass counts the lines in each split. Line numbers
    are then derived from per-split offsets, which avoids copying or sorting the lines. If a later
    pass reads different splits, it raises an error instead of assigning wrong numbers.
    """
    split_id = xxhash64("part_id", "split_start").alias("split_id")
    # Sort by path length first so that part 99999 precedes part 100000.
    file_window = Window.partitionBy("file_path").orderBy(
        length("part_path"), "part_path", "split_start"
    )
    offsets_df = (
        lines_df.groupBy("part_id", "split_start")
        .agg(F.min("row_id").alias("first_row"), count("*").alias("n_lines"))
        .join(parts_df, "part_id")
        .withColumn(
            "first_line", F.sum("n_lines").over(file_window) - col("n_lines") + 1
        )
        .select(split_id, "file_path", "first_row", "n_lines", "first_line")
    )
    line_no_sql = """if(row_id - first_row BETWEEN 0 AND n_lines - 1, row_id - first_row + first_line,
        raise_error('a release changed while it was being read'))"""
    keyed_df = lines_df.select("*", split_id).drop("part_id", "split_start")
    return (
        lookup_join(keyed_df, checkpoint(offsets_df), ["split_id"], "left")
        .withColumn("line_no", expr(line_no_sql))
        .drop("split_id", "row_id", "first_row", "n_lines", "first_line")
    )
