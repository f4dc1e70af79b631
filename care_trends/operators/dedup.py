"""Deduplicate rows by key and find rows whose key is not yet stored."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, xxhash64


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Partial aggregation removes duplicates before the shuffle, so this is safe for skewed keys.
    """
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order``."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def unseen(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_df``."""
    return incoming_df.join(stored_df.select(*keys), list(keys), "left_anti")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(_struct(value_cols), _struct(order)).alias("chosen")
    # This is a sort-based aggregate. Grouping by a hash first lets it compare numbers, not strings.
    return (
        rows.groupBy(xxhash64(*keys), *keys).agg(selected_row).select(*keys, "chosen.*")
    )


def _struct(col_names: Sequence[str]) -> Column:
    return expr(f"struct({', '.join(col_names)})")
