"""Column expressions for parsing published measures and deriving indicators from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, regexp_extract, split, when

from care_trends.schema import DEPARTMENTS, MEASURES

# Matches rows with at least one wait of twelve hours or more. Nulls don't match.
HAS_LONG_WAIT = "twelve_plus > 0"

_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0)? *+\z"
_ZERO_TOLERANCE = 1e-9


def parse_figure(text: Column) -> Column:
    """Parse a 64-bit integer, allowing surrounding spaces and a trailing ``.0``; else null."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")


def row_total(measures: Iterable[str]) -> Column:
    """Sum the ``measures`` columns of each row, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({measure}, 0)" for measure in measures))


def department_total(prefix: str) -> Column:
    """Sum a measure such as ``att`` or ``att_over4`` across department types."""
    return row_total(f"{prefix}_{department}" for department in DEPARTMENTS)


def emergency_total() -> Column:
    """Sum emergency admissions across department types, excluding ``other_admissions``."""
    return department_total("emergency")


def measures_array() -> Column:
    """Return the measures as one array. Array comparison is element-wise and null-safe."""
    return expr(f"array({', '.join(MEASURES)})")


def measure_name(index: Column) -> Column:
    """Return the name of the measure at a zero-based ``index``, or null if out of range."""
    return get(split(lit(",".join(MEASURES)), ","), index.cast("int"))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator / denominator)


def snap_to_zero(statistic: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(statistic) <= _ZERO_TOLERANCE, 0.0).otherwise(statistic)
