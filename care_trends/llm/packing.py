"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

For each training sequence, a subset-sum search over the remaining piece lengths finds the fullest
combination, which is then removed. Pieces of equal length are interchangeable, so the search needs
only the length histogram, whose size is bounded by the capacity, and each combination is reused
while enough pieces remain. Packing is therefore planned globally for the whole corpus, after which
Spark assigns each piece to a slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from care_trends.llm.frames import stored
from care_trends.operators.joins import broadcast_if_small
from care_trends.operators.places import add_row_number

CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_place",
    "n_places",
    "per_sequence",
    "first_sequence",
    "offset",
)


def find_best_combination(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece count per length that comes closest to ``capacity`` without exceeding it.

    Reachable sums are tracked as bitsets: bit ``s`` is 1 if the shorter lengths can sum to ``s``.
    Ties are broken in favour of longer pieces, which saves the short ones for filling gaps later.
    """
    lengths = sorted(available)
    capacity_mask = (2 << capacity) - 1
    sums, sums_before_length = 1, []
    for length in lengths:
        sums_before_length.append(sums)
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining and (sums ^ capacity_mask) >> length:
            group_size = min(group_size, remaining)
            sums |= sums << (group_size * length) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    combination, target = Counter(), sums.bit_length() - 1
    for length, reachable in zip(reversed(lengths), reversed(sums_before_length)):
        if length <= target:
            max_count = min(available[length], target // length)
            count = next(
                n
                for n in range(max_count, -1, -1)
                if reachable >> (target - n * length) & 1
            )
            combination[length] = count
            target -= count * length
    return +combination


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(combination, n_sequences)`` pairs until all pieces are allocated."""
    available = dict(histogram)
    while available:
        combination = find_best_combination(available, capacity)
        n_sequences = min(available[length] // n for length, n in combination.items())
        for length, n in combination.items():
            available[length] -= n * n_sequences
            if not available[length]:
                del available[length]
        yield combination, n_sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and contiguous ``offset``, overwriting those columns.

    Every ``length`` must be between 1 and ``capacity``. Duplicate rows each get their own slot, and
    the result is independent of the input partitioning. Other columns, such as the token ids, are
    materialised up front and joined back once the slots are assigned.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "length", xxhash64("*").alias("content"), struct("*").alias("piece")
    )
    rows = stored(rows).selectExpr(
        "*", "xxhash64(_metadata.file_name) AS file", "_metadata.row_index AS row"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = broadcast_if_small(
        pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    assignments = stored(
        add_row_number(rows.drop("piece"), ["length"], struct("content", "file", "row"))
        .join(slots, "length")
        .withColumn("turn", expr("place - first_place"))
        .filter("turn >= 0 AND turn < n_places")
        .selectExpr(
            "file",
            "row",
            "first_sequence + turn DIV per_sequence AS sequence_id",
            "`offset` + turn % per_sequence * length AS `offset`",
        )
    )
    packed = rows.join(broadcast_if_small(assignments), ["file", "row"])
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' binary ``ids`` into one row per sequence, with their ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumns({"offsets": col("pieces.offset"), "ids": concatenated_ids})
        .drop("pieces")
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table mapping each length's row-number ranges to sequences and offsets."""
    rows, n_assigned, n_sequences = [], Counter(), 0
    for combination, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in combination.items():
            rows.append(
                (length, n_assigned[length], n * repeats, n, n_sequences, offset)
            )
            n_assigned[length] += n * repeats
            offset += n * length
        n_sequences += repeats
    schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)
