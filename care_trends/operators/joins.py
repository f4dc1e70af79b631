"""Join strategies for skewed data.

Joins are null-safe (a null key matches a null key) unless noted otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 100_000
SALT_BUCKETS_PER_PARTITION = 8
MAX_PUSHDOWN_KEYS = 1000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup_df``, broadcasting it if small enough and salting otherwise.

    The size check evaluates ``lookup_df``, so checkpoint it first if it is expensive to compute.
    """
    if size_in_bytes(lookup_df) <= broadcast_bytes:
        return _join(rows, broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how)


def join_with_key_pushdown(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``keys_df``. The keys of ``rows`` must be non-null and not skewed.

    A small key set is pushed down to the scan as an IN filter, which skips most files if they are
    sorted by the key. A larger set stays on the executors and uses a regular join, with the same
    result.
    """
    collected_keys = keys_df.limit(MAX_PUSHDOWN_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_PUSHDOWN_KEYS:
        return rows.join(keys_df, key)
    filtered_df = rows.filter(col(key).isin(collected_keys[key].to_pylist()))
    return filtered_df.join(
        broadcast(rows.sparkSession.createDataFrame(collected_keys)), key
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join skewed ``rows`` to ``lookup_df``, which should have few rows per key.

    Rows with a hot key are salted with a hash of their content, so task retries are deterministic.
    The lookup rows for that key are replicated to every salt bucket. ``hot_keys_df`` is the output
    of :func:`hot_keys` and is computed from ``rows`` by default.
    """
    hot_keys_df = broadcast(
        hot_keys(rows, keys) if hot_keys_df is None else hot_keys_df
    )
    replicated_df = _join(lookup_df, hot_keys_df, keys, "left").selectExpr(
        *lookup_df.columns, "explode(sequence(0, coalesce(n_slices, 1) - 1)) AS slice"
    )
    return _join(
        _add_salt(rows, hot_keys_df, keys), replicated_df, [*keys, "slice"], how
    ).drop("slice")


def hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the keys with too many rows for one task and their salt bucket count, ``n_slices``.

    The target bucket size is at least a fixed fraction of a shuffle partition, which limits the
    number of hot keys to ``SALT_BUCKETS_PER_PARTITION`` times the number of partitions.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = rows.groupBy(*keys).agg(count("*").alias("n_rows"))
    min_bucket_size = counts_df.select(
        F.sum("n_rows") / (SALT_BUCKETS_PER_PARTITION * n_partitions)
    ).scalar()
    n_buckets = ceil(col("n_rows") / greatest(min_bucket_size, lit(rows_per_slice)))
    return counts_df.select(*keys, n_buckets.alias("n_slices")).filter("n_slices > 1")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size is within the broadcast threshold."""
    return broadcast(df) if size_in_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df``. Nested values are measured as JSON."""
    row_size = lit(8 * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_size += zeroifnull(octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_size += zeroifnull(octet_length(to_json(name)))
    return df.select(zeroifnull(F.sum(row_size))).first()[0]


def _add_salt(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    row_hash_sql = f"xxhash64({', '.join(rows.columns)})"
    return _join(rows, hot_keys_df, keys, "left").selectExpr(
        *rows.columns, f"pmod({row_hash_sql}, coalesce(n_slices, 1)) AS slice"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
