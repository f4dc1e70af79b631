"""Conversions for the publisher's month labels and paths, and for stored ``YYYY-MM`` periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    regexp_extract,
    rlike,
    substring,
    try_element_at,
    upper,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Release path template: the folder's year and month, then the release's month and year.
RELEASE_PATH_FORMAT = "%s/Monthly-AE-%s.csv"

_LABEL_PATTERN = rf"(?i)\A[^-]*+-((?:{'|'.join(MONTH_NAMES)})-[0-9]{{4}})(?:-|\z)"
_PERIOD_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_MONTH_DIGITS = ", ".join(
    f"'{name[:3].upper()}', '{number:02d}'"
    for number, name in enumerate(MONTH_NAMES, start=1)
)


def normalise_period(label: Column | str) -> Column:
    """Turn a label such as ``EDRet-AUGUST-2024`` into ``2024-08``; null if it names no month.

    The month must be spelt out, in any case. The prefix and any further pieces are ignored.
    """
    month_and_year = regexp_extract(label, _LABEL_PATTERN, 1)
    month = try_element_at(
        expr(f"map({_MONTH_DIGITS})"), upper(substring(month_and_year, 1, 3))
    )
    return concat(substring(month_and_year, -4, 4), lit("-"), month)


def is_valid_period(period: Column | str) -> Column:
    """Check that ``period`` is a valid ``YYYY-MM`` month. No table constraint enforces this."""
    return rlike(period, lit(_PERIOD_PATTERN))


def month_number(period: Column | str) -> Column:
    """Convert a period to months since January of year 0, for calendar-month arithmetic."""
    year = substring(period, 1, 4).try_cast("int")
    month = substring(period, 6, 2).try_cast("int")
    return year * 12 + month - 1


def period_from_month_number(number: Column) -> Column:
    """Convert the result of :func:`month_number` back to a ``YYYY-MM`` period."""
    year = lpad(floor(number / 12).cast("string"), 4, "0")
    month = lpad((number % 12 + 1).cast("string"), 2, "0")
    return concat(year, lit("-"), month)


def release_path(month: Column) -> Column:
    """Build the release path for the date ``month``, under the following month's folder."""
    return format_string(
        RELEASE_PATH_FORMAT,
        date_format(add_months(month, 1), "yyyy/MM"),
        date_format(month, "MMMM-yyyy"),
    )
